"""Every version of each bar that the provider returned, with the time it held."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketbars.operators.clean import conform_bars
from marketbars.operators.refresh import day_groups

FRAME = ["fetch_id", "ticker", "fetched_at"]
VALUES = ["open", "high", "low", "close", "volume"]
# Frames of one day are compared among themselves first, so a ticker fetched very often is no single task's work.
CHUNK = "day"
# Rows of the feed that one task compares, so a task needs no more memory when the feed grows.
ROWS_PER_TASK = 250_000


def bar_versions(feed: DataFrame) -> DataFrame:
    """One row per version of a bar, numbered from 1, with values as traded.

    A version holds from the frame that brought it (`fetch_id`, `valid_from`)
    until a later frame brings other values (`valid_to`, NULL for the last).
    Frames count in the order of their calls, however late they landed.  Frames
    that contradict themselves on any day are ignored; so are undated rows.
    """
    tasks = max(feed.sparkSession.sparkContext.defaultParallelism, math.ceil(feed.count() / ROWS_PER_TASK))
    # Whole frames are dealt out once, for the comparison of their rows and for their verdict.
    dated = conform_bars(feed).where(F.col("date").isNotNull()).repartition(tasks, *FRAME)
    days = day_groups(dated, FRAME)
    # A frame has few days, so its verdict needs no second reading of the feed.
    sound = days.withColumn("_sound", F.min("agrees").over(Window.partitionBy(*FRAME))).where("_sound")
    rows = sound.select("ticker", "date", *VALUES, "fetch_id", F.col("fetched_at").alias("valid_from"))
    chunk = ["ticker", "date", "_chunk"]
    changed = _changes(rows.withColumn("_chunk", F.date_trunc(CHUNK, "valid_from")).repartition(tasks, *chunk), *chunk)
    changed = _changes(changed.drop("_chunk").repartition(tasks, "ticker", "date"), "ticker", "date")
    order = Window.partitionBy("ticker", "date").orderBy("valid_from", "fetch_id")
    return changed.select(
        "ticker",
        "date",
        F.row_number().over(order).alias("version"),
        *VALUES,
        "fetch_id",
        "valid_from",
        F.lead("valid_from").over(order).alias("valid_to"),
    )


def _changes(rows: DataFrame, *key: str) -> DataFrame:
    """Rows whose values differ from those of the row before them under the same key, and the first rows."""
    order = Window.partitionBy(*key).orderBy("valid_from", "fetch_id")
    values = F.struct(*VALUES)
    return rows.withColumn("_before", F.lag(values).over(order)).where(~F.col("_before").eqNullSafe(values)).drop("_before")


def known_at(versions: DataFrame, when: dt.datetime) -> DataFrame:
    """The bars as they were known at a time, for repeating an analysis of that day."""
    return versions.where((F.col("valid_from") <= when) & (F.col("valid_to").isNull() | (F.col("valid_to") > when)))
