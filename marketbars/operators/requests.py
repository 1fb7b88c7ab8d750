"""The request log: clean symbols per call, and what each request got back."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.functions.periods import period_months, period_text


def request_symbols(requests: DataFrame) -> DataFrame:
    """One row per (request, symbol): trimmed, split on white space, upper-cased.

    Repeated log rows count once; NULL or blank text gives no row.
    ``in_basket`` marks requests naming more than one symbol.
    """
    text = F.regexp_replace(F.col("ticker"), r"^\s+|\s+$", "")
    pieces = F.filter(F.split(F.upper(text), r"\s+"), lambda s: s != "")
    base = requests.dropDuplicates(["request_id"]).select(
        "request_id",
        F.array_distinct(pieces).alias("_syms"),
        period_text(F.col("period")).alias("period"),
        "requested_at",
    )
    return base.select(
        "request_id",
        F.explode("_syms").alias("symbol"),
        "period",
        period_months(F.col("period")).alias("months"),
        (F.size("_syms") > 1).alias("in_basket"),
        "requested_at",
    )


def single_symbol(ticker_text) -> "F.Column":
    """A request's symbol: trimmed and upper-cased; NULL for blanks and baskets."""
    sym = F.upper(F.trim(ticker_text))
    return F.when((sym != "") & ~sym.contains(" "), sym)


def fetch_status(
    requests: DataFrame, bar_feed: DataFrame, basket_feed: DataFrame, errors: DataFrame
) -> DataFrame:
    """Per distinct request: ok / error / empty, last error text and bar count.

    Bars are counted per fetch with partial aggregation on each feed before
    the join, so no raw feed row is shuffled.
    """
    reqs = requests.dropDuplicates(["request_id"]).select("request_id", "ticker", "period")
    counts = (
        bar_feed.select("fetch_id")
        .unionByName(basket_feed.select("fetch_id"))
        .groupBy("fetch_id")
        .agg(F.count(F.lit(1)).alias("bars"))
        .withColumnRenamed("fetch_id", "request_id")
    )
    last_error = (
        errors.dropDuplicates(["request_id", "attempt"])
        .groupBy("request_id")
        .agg(F.max_by("error", "attempt").alias("error"))
    )
    joined = reqs.join(counts, "request_id", "left").join(last_error, "request_id", "left")
    bars = F.coalesce(F.col("bars"), F.lit(0)).cast("bigint")
    status = F.when(bars > 0, F.lit("ok")).when(F.col("error").isNotNull(), F.lit("error")).otherwise(F.lit("empty"))
    return joined.select("request_id", "ticker", "period", status.alias("status"), "error", bars.alias("bars"))


def skip_empty(requests: DataFrame, bar_feed: DataFrame, stored: DataFrame) -> DataFrame:
    """Requested single symbols that got no bars, with how many stored bars stay."""
    syms = requests.select("request_id", single_symbol(F.col("ticker")).alias("ticker")).where(
        F.col("ticker").isNotNull()
    )
    seen = bar_feed.select("ticker").distinct()
    missing = syms.join(seen, "ticker", "left_anti").groupBy("ticker").agg(
        F.count_distinct("request_id").alias("requests")
    )
    kept = stored.groupBy("ticker").agg(F.count(F.lit(1)).alias("kept_bars"))
    return missing.join(kept, "ticker", "left").select(
        "ticker", "requests", F.coalesce("kept_bars", F.lit(0)).cast("bigint").alias("kept_bars")
    )
