"""Provider-frame bookkeeping: which fetch is newest, which rows are bad, what landed late.

A fetch (one provider call) returns the whole trailing history of one
ticker, so a ticker's newest fetch replaces everything older.  The hot
ticker can hold a large share of all feed rows, so nothing here partitions
raw rows by ticker: per-fetch facts are pre-aggregated on ``fetch_id``
(map-side partial aggregation), the per-ticker choice is made over that
small fetch catalogue, and rows are then selected with a join on
``fetch_id``, which spreads the hot ticker's fetches over many tasks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketbars.operators.clean import adjust_prices, conform_bars, trading_day

# Columns whose values identify a bar inside one fetch (raw units).
VALUE_COLUMNS = ["open", "high", "low", "close", "adj_close", "volume"]


# A provider frame is one ticker's rows of one call.
FRAME_KEY = ["ticker", "fetch_id"]


def fetch_catalog(feed: DataFrame) -> DataFrame:
    """One row per frame (ticker, fetch_id): fetched_at, landed_at and row count.

    Keyed on the ticker too, so a stray row echoing another symbol under
    the same call id never makes that call count as the other ticker's.
    """
    return feed.groupBy(*FRAME_KEY).agg(
        F.max("fetched_at").alias("fetched_at"),
        F.max("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("rows"),
    )


def frame_catalog(feed: DataFrame) -> DataFrame:
    """One row per frame (fetch_id, ticker, fetched_at) with what one pass over the feed tells about it.

    Beside its rows, date span, undated rows and missing closes it holds the
    days that several of its rows share (`repeated`), so later passes only
    compare the values of rows that can repeat or contradict each other.
    """
    frame = [F.col("fetch_id"), F.col("ticker"), F.col("fetched_at")]
    day = trading_day(F.col("date")).alias("_day")
    days = feed.groupBy(*frame, day).agg(
        F.max("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col("close").isNull() | F.isnan("close")).alias("_nulls"),
    )
    return days.groupBy(*frame).agg(
        F.max("landed_at").alias("landed_at"),
        F.sum("_n").alias("rows"),
        F.min("_day").alias("first_date"),
        F.max("_day").alias("last_date"),
        F.coalesce(F.sum(F.when(F.col("_day").isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("bad_dates"),
        F.sum("_nulls").alias("null_closes"),
        F.collect_list(F.when(F.col("_n") > 1, F.col("_day"))).alias("repeated"),
    )


def newer_key(fetched_at: Column, fetch_id: Column) -> Column:
    """Sort key of fetch recency: later fetched_at first, ties to the larger id."""
    return F.struct(fetched_at.alias("fetched_at"), fetch_id.alias("fetch_id"))


def newest_fetches(catalog: DataFrame) -> DataFrame:
    """Per ticker, its newest fetch by fetched_at (ties: larger fetch_id)."""
    newest = catalog.groupBy("ticker").agg(F.max(newer_key(F.col("fetched_at"), F.col("fetch_id"))).alias("k"))
    return newest.select("ticker", F.col("k.fetch_id").alias("fetch_id"), F.col("k.fetched_at").alias("fetched_at"))


def latest_fetch_bars(feed: DataFrame, materialize: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Each ticker's newest fetch, conformed and adjusted, identical rows once.

    Rows without a parseable date are dropped; rows sharing a date with
    different values are all kept (they make the ticker's refresh invalid).
    `materialize` writes the list of newest frames and reads it back, so that
    its size is known before the feed is joined with it.
    """
    newest = newest_fetches(fetch_catalog(feed)).select(*FRAME_KEY)
    if materialize is not None:
        newest = materialize(newest)
    rows = feed.join(newest, FRAME_KEY, "left_semi")
    bars = adjust_prices(conform_bars(rows)).where(F.col("date").isNotNull())
    return bars.dropDuplicates()


def _as_is(df: DataFrame) -> DataFrame:
    return df


def feed_quarantine(
    feed: DataFrame, materialize: Callable[[DataFrame], DataFrame] = _as_is, frames: DataFrame | None = None
) -> DataFrame:
    """Feed rows that cannot enter the raw layer, with the reason.

    'bad_date' when the date text does not parse; otherwise 'conflict' when
    another row of the same fetch and day differs in a price or volume (NaN
    equals NaN).  Both sides of a conflict are listed; exact repeats and
    missing prices are not bad on their own.

    `frames` (from `frame_catalog`, if the caller has it) tells which days come
    several times.  One more pass over the feed keeps the rows of these days and
    the undated ones, usually very few, and conflicts are judged on those alone:
    by each column's smallest and largest value and non-NULL count, which folds
    copies before the shuffle.  `materialize` writes short tables and reads them
    back, so that their size is known when they are joined with the feed.
    """
    if frames is None:
        frames = materialize(frame_catalog(feed))
    # Rows of several frames under one call can share a day without either frame repeating it.
    calls = frames.groupBy("fetch_id").agg(
        (F.count(F.lit(1)) > 1).alias("_mixed"), F.flatten(F.collect_list("repeated")).alias("_repeated")
    )
    calls = materialize(calls.where(F.col("_mixed") | (F.size("_repeated") > 0)))
    day = F.col("_day")
    doubtful = F.coalesce(F.col("_mixed") | F.array_contains("_repeated", day), F.lit(False))
    rows = feed.select("fetch_id", "ticker", F.col("date").alias("raw_date"), trading_day(F.col("date")).alias("_day"), *VALUE_COLUMNS)
    rows = materialize(rows.join(calls, "fetch_id", "left").where(day.isNull() | doubtful).drop("_mixed", "_repeated"))
    aggs = [F.count(F.lit(1)).alias("_n")]
    agree = F.lit(True)
    for c in VALUE_COLUMNS:
        # Fixed-width min/max/count per column keep this a hash aggregation.
        aggs += [F.min(c).alias(f"_lo_{c}"), F.max(c).alias(f"_hi_{c}"), F.count(c).alias(f"_nn_{c}")]
        all_null = F.col(f"_nn_{c}") == 0
        all_same = (F.col(f"_nn_{c}") == F.col("_n")) & (F.col(f"_lo_{c}") == F.col(f"_hi_{c}"))
        agree = agree & (all_null | all_same)
    conflicts = rows.where(day.isNotNull()).groupBy("fetch_id", "_day").agg(*aggs).where(~agree)
    tagged = rows.join(conflicts.select("fetch_id", "_day", F.lit(True).alias("_conflict")), ["fetch_id", "_day"], "left")
    reason = F.when(day.isNull(), F.lit("bad_date")).when(F.col("_conflict"), F.lit("conflict"))
    return tagged.select("fetch_id", "ticker", "raw_date", reason.alias("reason")).where(F.col("reason").isNotNull())


def fetch_summary(feed: DataFrame, materialize: Callable[[DataFrame], DataFrame] = _as_is) -> DataFrame:
    """Per frame (fetch_id, ticker, fetched_at): rows, date span, bad dates, missing closes and repeated rows.

    The frame catalogue gives everything but the repeats.  For these a second
    pass compares whole rows, NaN equal to NaN, on the days that a frame has
    several times.  `materialize` writes the catalogue and reads it back, so
    that its size is known before the feed is joined with it.
    """
    frames = materialize(frame_catalog(feed))
    key = ["fetch_id", "ticker", "fetched_at"]
    several = frames.where((F.size("repeated") > 0) | (F.col("bad_dates") > 1)).select(*key, "repeated")
    day = trading_day(F.col("date"))
    doubtful = feed.join(several, key).where(day.isNull() | F.array_contains("repeated", day))
    copies = doubtful.groupBy(*feed.columns).agg(F.count(F.lit(1)).alias("_n"))
    repeats = copies.groupBy(*key).agg(F.sum(F.col("_n") - 1).alias("repeats"))
    counted = ["rows", "first_date", "last_date", "bad_dates", "null_closes"]
    return frames.join(repeats, key, "left").select(
        *key, *counted, F.coalesce("repeats", F.lit(0).cast("bigint")).alias("repeats")
    )


def late_fetch_report(feed: DataFrame, chunk: str = "day") -> DataFrame:
    """Frames that landed after a newer frame of the same ticker had landed.

    A frame is late when, among the ticker's frames that landed strictly
    earlier, the newest one (by fetched_at, then fetch_id) is newer than it;
    that one is reported as ``newer_fetch_id``.  No pairs of frames are
    formed: it is a running maximum in landing order.  To keep a hot ticker
    from landing in one task, the running maximum is split by landing
    `chunk` (a `date_trunc` unit): a window inside each (ticker, chunk), plus
    a prefix maximum over the ticker's earlier chunks, whose count is
    bounded by the landing calendar.
    """
    cat = fetch_catalog(feed).withColumns(
        {"_landed": F.unix_micros("landed_at"), "_chunk": F.date_trunc(chunk, F.col("landed_at"))}
    )
    me = newer_key(F.col("fetched_at"), F.col("fetch_id"))
    inside = Window.partitionBy("ticker", "_chunk").orderBy("_landed").rangeBetween(Window.unboundedPreceding, -1)
    cat = cat.withColumns({"_me": me, "_in": F.max(me).over(inside)})
    earlier = Window.partitionBy("ticker").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = (
        cat.groupBy("ticker", "_chunk")
        .agg(F.max("_me").alias("_chunk_max"))
        .withColumn("_before", F.max("_chunk_max").over(earlier))
        .select("ticker", "_chunk", "_before")
    )
    best = F.greatest(F.col("_in"), F.col("_before"))
    return (
        cat.join(chunks, ["ticker", "_chunk"])
        .withColumn("_best", best)
        .where(F.col("_best").isNotNull() & (F.col("_best") > F.col("_me")))
        .select(
            "fetch_id",
            "ticker",
            "fetched_at",
            "landed_at",
            "rows",
            F.col("_best.fetch_id").alias("newer_fetch_id"),
        )
    )
