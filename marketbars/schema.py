"""Column names and types of the raw-layer (Bronze) and indicator (Gold) tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Core bar columns, in storage order.
PRICE_COLUMNS = ["open", "high", "low", "close"]
BAR_COLUMNS = ["ticker", "date", *PRICE_COLUMNS, "volume"]

# Indicator columns added by the Gold job, in output order.
INDICATOR_COLUMNS = ["sma_20", "sma_50", "sma_200", "rsi_14", "daily_return", "volatility_30d"]
GOLD_COLUMNS = [*BAR_COLUMNS, *INDICATOR_COLUMNS]

BAR_SCHEMA = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
    ]
)

GOLD_SCHEMA = T.StructType(
    [*BAR_SCHEMA.fields, *(T.StructField(c, T.DoubleType()) for c in INDICATOR_COLUMNS)]
)

# Long-form provider frame as it lands (one row per returned bar).
FEED_SCHEMA = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("adj_close", T.DoubleType()),
        T.StructField("volume", T.DoubleType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)

REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("period", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
    ]
)

ERROR_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("raised_at", T.TimestampType()),
        T.StructField("error", T.StringType()),
    ]
)


def gold_projection(df: DataFrame) -> DataFrame:
    """Keep exactly the Gold columns in their fixed order.

    Intermediate columns are dropped; a missing Gold column is an error
    rather than a silently added NULL column.
    """
    missing = [c for c in GOLD_COLUMNS if c not in df.columns]
    if missing:
        raise ValueError(f"Gold columns missing from input: {missing}")
    return df.select(*GOLD_COLUMNS)


def bar_projection(df: DataFrame) -> DataFrame:
    """Keep the seven Bronze columns with their declared types."""
    missing = [c for c in BAR_COLUMNS if c not in df.columns]
    if missing:
        raise ValueError(f"bar columns missing from input: {missing}")
    return df.select(*(df[f.name].cast(f.dataType).alias(f.name) for f in BAR_SCHEMA.fields))
