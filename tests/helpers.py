"""Small helpers shared by the tests."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, SparkSession

from marketbars.schema import BAR_SCHEMA


def bars_from_closes(spark: SparkSession, series: dict[str, list[float | None]], step_days: int = 1) -> DataFrame:
    """Build bars whose open/high/low equal the close, one per `step_days`."""
    rows = []
    start = dt.date(2020, 1, 1)
    for ticker, closes in series.items():
        for i, c in enumerate(closes):
            rows.append((ticker, start + dt.timedelta(days=i * step_days), c, c, c, c, 100))
    return spark.createDataFrame(rows, BAR_SCHEMA)


def close_enough(a, b, tol: float = 1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and math.isnan(a):
        return isinstance(b, float) and math.isnan(b)
    return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
