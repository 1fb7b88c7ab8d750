"""The market as a whole, day by day: breadth, and a portfolio that follows the moving averages.

Tickers are windowed one by one, on one shuffle; what is left per day is
aggregated with a map-side part.  Only running sums and products see all days
together, one row per trading day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from marketbars.functions.indicators import OVERBOUGHT_LEVEL, OVERSOLD_LEVEL
from marketbars.operators.indicators import add_indicators, series_window

# How far above an average a value must lie, as a part of it, not to count as equal but for rounding.
MARGIN = 1e-6


def above(value: Column, average: Column) -> Column:
    """Whether a value exceeds an average by more than rounding; NULL if either is."""
    return value - average > average * MARGIN


def so_far() -> WindowSpec:
    """All days up to the current one."""
    return Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)


def market_breadth(bars: DataFrame) -> DataFrame:
    """Per day, how many tickers rose, fell, stood above their averages, or were overbought or oversold.

    `advance_decline` sums risers less fallers over all days so far.
    """
    close, rsi = F.col("close"), F.round("rsi_14", 6)
    days = add_indicators(bars).groupBy("date").agg(
        F.count(F.lit(1)).alias("tickers"),
        F.count_if(close > F.col("prev_close")).alias("advancers"),
        F.count_if(close < F.col("prev_close")).alias("decliners"),
        F.count_if(above(close, F.col("sma_50"))).alias("above_sma_50"),
        F.count_if(above(close, F.col("sma_200"))).alias("above_sma_200"),
        F.count_if(rsi > OVERBOUGHT_LEVEL).alias("overbought"),
        F.count_if(rsi < OVERSOLD_LEVEL).alias("oversold"),
    )
    return days.withColumn("advance_decline", F.sum(F.col("advancers") - F.col("decliners")).over(so_far()))


def trend_portfolio(bars: DataFrame) -> DataFrame:
    """Daily value of a portfolio that holds, in equal parts, the tickers whose short average was above the long one.

    A bar is held if the ticker's 50-row average exceeded its 200-row average on
    the bar before, so no decision knows the day it is for.  `market_value`
    holds every ticker.  Both start at 1, without costs.
    """
    trending = above(F.col("sma_50"), F.col("sma_200")).alias("_trending")
    series = add_indicators(bars).select("ticker", "date", "daily_return", trending)
    held = F.lag("_trending").over(series_window()) & F.col("daily_return").isNotNull()
    days = series.withColumn("_held", held).groupBy("date").agg(
        F.count_if("_held").alias("held"),
        F.coalesce(F.avg(F.when(F.col("_held"), F.col("daily_return"))), F.lit(0.0)).alias("portfolio_return"),
        F.coalesce(F.avg("daily_return"), F.lit(0.0)).alias("_market_return"),
    )
    values = days.withColumns(
        {
            "portfolio_value": F.product(1 + F.col("portfolio_return")).over(so_far()),
            "market_value": F.product(1 + F.col("_market_return")).over(so_far()),
        }
    )
    peak = F.greatest(F.lit(1.0), F.max("portfolio_value").over(so_far()))
    return values.withColumn("drawdown", F.col("portfolio_value") / peak - 1).select(
        "date", "held", "portfolio_return", "portfolio_value", "drawdown", "market_value"
    )
