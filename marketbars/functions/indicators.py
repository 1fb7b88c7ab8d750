"""Scalar expressions behind the price indicators."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Trading days per year, used to annualise a daily standard deviation.
TRADING_DAYS_PER_YEAR = 252

# RSI display thresholds.
OVERBOUGHT_LEVEL = 70.0
OVERSOLD_LEVEL = 30.0


def price_change(close: Column, prev_close: Column) -> Column:
    """Absolute change from the previous close; NULL when either side is NULL."""
    return close - prev_close


def gain(diff: Column) -> Column:
    """Positive part of a change; 0.0 for a fall, a flat day or a NULL change.

    `when/otherwise` rather than `greatest`, so a flat day gives +0.0.
    """
    return F.when(diff > 0, diff).otherwise(F.lit(0.0))


def loss(diff: Column) -> Column:
    """Magnitude of a fall; 0.0 for a rise, a flat day or a NULL change."""
    return F.when(diff < 0, -diff).otherwise(F.lit(0.0))


def simple_return(close: Column, prev_close: Column) -> Column:
    """One-bar return as a fraction; NULL on a NULL side or a zero divisor."""
    return F.try_divide(close - prev_close, prev_close)


def relative_strength(avg_gain: Column, avg_loss: Column) -> Column:
    """avg_gain / avg_loss; NULL when there was no loss in the frame."""
    return F.when(avg_loss == 0, F.lit(None).cast("double")).otherwise(F.try_divide(avg_gain, avg_loss))


def rsi_from_means(avg_gain: Column, avg_loss: Column) -> Column:
    """Relative strength index from mean gain and mean loss.

    100 when the frame holds no loss (also on a ticker's first bar and on a
    flat series), otherwise 100 - 100 / (1 + rs).
    """
    rs = relative_strength(avg_gain, avg_loss)
    return F.when(avg_loss == 0, F.lit(100.0)).otherwise(F.lit(100.0) - F.lit(100.0) / (F.lit(1.0) + rs))


def annualise(daily_std: Column, periods: int = TRADING_DAYS_PER_YEAR) -> Column:
    """Scale a per-bar standard deviation to a yearly one."""
    return daily_std * F.lit(math.sqrt(periods))


def percent_change(last: Column, prev: Column) -> Column:
    """(last - prev) / prev * 100; NULL on a NULL side or a zero divisor."""
    return F.try_divide(last - prev, prev) * F.lit(100.0)


def rsi_zone(rsi: Column) -> Column:
    """'overbought' above 70, 'oversold' below 30, else 'neutral'; NULL stays NULL."""
    return (
        F.when(rsi > OVERBOUGHT_LEVEL, F.lit("overbought"))
        .when(rsi < OVERSOLD_LEVEL, F.lit("oversold"))
        .when(rsi.isNotNull(), F.lit("neutral"))
    )
