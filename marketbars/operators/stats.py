"""Distribution summaries across tickers, using mergeable sketches.

`percentile_approx` keeps a small quantile summary per task and merges
them, so a ticker holding a large share of rows is summarised by many
tasks in parallel instead of being sorted in one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RETURN_QUANTILES = (0.05, 0.5, 0.95)
DECILES = tuple(round(0.1 * i, 1) for i in range(1, 10))

# Relative rank error of the sketch is 1 / accuracy.
DEFAULT_ACCURACY = 10_000


def approx_return_quantiles(gold: DataFrame, accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Per ticker: count of returns and approximate 5th, 50th and 95th percentiles."""
    q = F.percentile_approx("daily_return", list(RETURN_QUANTILES), accuracy)
    per = gold.where(F.col("daily_return").isNotNull()).groupBy("ticker").agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q")
    )
    return per.select("ticker", "n", *(F.col("_q")[i].alias(n) for i, n in enumerate(["p05", "p50", "p95"])))


def approx_percentiles(df: DataFrame, value: str, ps=DECILES, accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """One row per p: the number of non-NULL values and the approximate percentile."""
    agg = df.where(F.col(value).isNotNull()).agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx(value, list(ps), accuracy).alias("_q")
    )
    return agg.select(
        F.posexplode(F.arrays_zip(F.array(*(F.lit(float(p)) for p in ps)).alias("p"), F.col("_q").alias("v"))),
        "n",
    ).select(F.col("col.p").alias("p"), "n", F.col("col.v").alias("value"))


def store_coverage(bars: DataFrame) -> DataFrame:
    """Per ticker: first and last date, bar count and NULL closes."""
    return bars.groupBy("ticker").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("bars"),
        F.count_if(F.col("close").isNull()).alias("null_closes"),
    )
