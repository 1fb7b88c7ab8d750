"""From answered provider calls to the bars and histories they bring.

The input is what `marketbars.sources.calls.make_calls` returns: one row per
call, with its status and its bars in one array.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketbars.operators.clean import no_nan, normalized_name
from marketbars.schema import BAR_COLUMNS


class ReplyHistories(NamedTuple):
    bars: DataFrame  # new histories of the refreshed tickers, with every provider column
    report: DataFrame  # ticker, outcome ('refreshed', 'error', 'empty' or 'rejected'), reason


def _bar_columns(answered: DataFrame) -> list[Column]:
    """Every field of `bar` under its normalised name: NaN as NULL, volume a whole number."""
    columns = []
    for field in answered.schema["bars"].dataType.elementType:
        name, value = normalized_name(field.name), F.col("bar").getField(field.name)
        if isinstance(field.dataType, T.DoubleType):
            value = no_nan(value)
        columns.append((value.try_cast("bigint") if name == "volume" else value).alias(name))
    return columns


def reply_bars(answered: DataFrame) -> DataFrame:
    """One row per returned bar with its call's status; calls without bars have one row of NULLs."""
    each = answered.select("call_id", "ticker", "status", "error", F.explode_outer("bars").alias("bar"))
    rows = each.select("call_id", "ticker", "status", "error", *_bar_columns(answered))
    return rows.select("call_id", *BAR_COLUMNS, "status", "error")


def reply_histories(answered: DataFrame) -> ReplyHistories:
    """Each ticker's newest frame as its new history, if it has dated bars and no day with two versions.

    The newest frame is that of the latest 'ok' call (ties: the larger
    call_id), picked while aggregating, so a ticker called very often sends
    one frame per task.  What follows keeps the partitioning by ticker.
    """
    recency = F.struct("called_at", "call_id")
    ok = F.col("status") == "ok"
    tickers = answered.groupBy("ticker").agg(
        F.max_by(F.when(ok, F.col("bars")), F.when(ok, recency)).alias("bars"),
        F.max_by("error", F.when(F.col("status") == "error", recency)).alias("error"),
    )
    rows = tickers.select("ticker", F.explode("bars").alias("bar")).select("ticker", *_bar_columns(answered))
    rows = rows.where(F.col("date").isNotNull()).distinct()
    days = rows.groupBy("ticker", "date").agg(F.count(F.lit(1)).alias("versions"))
    verdicts = days.groupBy("ticker").agg(F.count_if(F.col("versions") > 1).alias("conflicts"))
    accepted = verdicts.where(F.col("conflicts") == 0)
    outcome = (
        F.when(F.col("conflicts") == 0, "refreshed")
        .when(F.col("bars").isNotNull(), "rejected")
        .when(F.col("error").isNotNull(), "error")
        .otherwise("empty")
    )
    reason = (
        F.when(F.col("conflicts") > 0, F.format_string("conflicting values on %d date(s)", "conflicts"))
        .when(F.col("outcome") == "rejected", "no bar has a date")
        .when(F.col("outcome") == "error", F.col("error"))
    )
    judged = tickers.join(verdicts, "ticker", "left").withColumn("outcome", outcome)
    report = judged.select("ticker", "outcome", reason.alias("reason"))
    return ReplyHistories(bars=rows.join(accepted.select("ticker"), "ticker", "left_semi"), report=report)
