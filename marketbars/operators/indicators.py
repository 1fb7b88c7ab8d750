"""Trailing-window indicators over many price series at once.

Every series is keyed by `key` (default ``ticker``) and ordered by `order`
(default ``date``).  All windows share one partitioning and ordering, so
Spark plans a single hash exchange on the key and a single sort, then
evaluates every frame in the same task.  Frames count rows, not calendar
days, and there is no warm-up: a short frame averages what it holds.

Rows per key are bounded by the calendar (one bar per trading day), so the
per-task window buffer stays small however many tickers the table holds;
parallelism grows with the number of tickers.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from marketbars.functions import indicators as X
from marketbars.schema import GOLD_COLUMNS

SMA_LENGTHS = (20, 50, 200)
RSI_LENGTH = 14
VOLATILITY_LENGTH = 30


def series_window(key: str = "ticker", order: str = "date") -> WindowSpec:
    """Per-series window in ascending order."""
    return Window.partitionBy(key).orderBy(order)


def trailing(n: int, key: str = "ticker", order: str = "date") -> WindowSpec:
    """The last `n` rows up to and including the current one."""
    return series_window(key, order).rowsBetween(-(n - 1), Window.currentRow)


def moving_averages(
    df: DataFrame,
    lengths: tuple[int, ...] = SMA_LENGTHS,
    key: str = "ticker",
    order: str = "date",
    price: str = "close",
) -> DataFrame:
    """Add ``sma_<n>``: the mean of the non-NULL prices among the last n rows.

    Each mean is taken over its own rows, so a huge or infinite price has no
    effect on a frame that doesn't hold it.  Rows are summed in short frames, and
    wider ones are put together from these: the last 50 rows are five times ten.
    """
    w = series_window(key, order)
    block = math.gcd(*lengths)
    frame = trailing(block, key, order)
    df = df.withColumns({f"_sum_{block}": F.sum(price).over(frame), f"_count_{block}": F.count(price).over(frame)})
    built = [block]
    for n in sorted(set(lengths) - {block}):
        part = max(m for m in built if n % m == 0)
        df = df.withColumns(
            {
                f"{total}_{n}": sum(
                    (F.coalesce(F.lag(f"{total}_{part}", back).over(w), F.lit(0)) for back in range(part, n, part)),
                    F.coalesce(f"{total}_{part}", F.lit(0)),
                )
                for total in ("_sum", "_count")
            }
        )
        built.append(n)
    means = {f"sma_{n}": F.col(f"_sum_{n}") / F.nullif(f"_count_{n}", F.lit(0)) for n in lengths}
    return df.withColumns(means).drop(*[f"{total}_{n}" for total in ("_sum", "_count") for n in built])


def previous_close(df: DataFrame, key: str = "ticker", order: str = "date", price: str = "close") -> DataFrame:
    """Add ``prev_close``: the preceding row's price, NULL on the first row."""
    return df.withColumn("prev_close", F.lag(price, 1).over(series_window(key, order)))


def _with_prev(df: DataFrame, key: str, order: str, price: str) -> DataFrame:
    return df if "prev_close" in df.columns else previous_close(df, key, order, price)


def price_change(df: DataFrame, key: str = "ticker", order: str = "date", price: str = "close") -> DataFrame:
    """Add ``prev_close`` (if absent) and ``diff = close - prev_close``."""
    df = _with_prev(df, key, order, price)
    return df.withColumn("diff", X.price_change(F.col(price), F.col("prev_close")))


def gain_loss(df: DataFrame, key: str = "ticker", order: str = "date", price: str = "close") -> DataFrame:
    """Add ``diff`` (if absent), ``gain`` and ``loss``; neither is ever NULL."""
    if "diff" not in df.columns:
        df = price_change(df, key, order, price)
    return df.withColumns({"gain": X.gain(F.col("diff")), "loss": X.loss(F.col("diff"))})


def average_gain_loss(
    df: DataFrame, length: int = RSI_LENGTH, key: str = "ticker", order: str = "date", price: str = "close"
) -> DataFrame:
    """Add ``avg_gain`` and ``avg_loss``: simple means over the last `length` rows."""
    if "gain" not in df.columns or "loss" not in df.columns:
        df = gain_loss(df, key, order, price)
    w = trailing(length, key, order)
    return df.withColumns({"avg_gain": F.avg("gain").over(w), "avg_loss": F.avg("loss").over(w)})


def rsi(
    df: DataFrame, length: int = RSI_LENGTH, key: str = "ticker", order: str = "date", price: str = "close"
) -> DataFrame:
    """Add ``rs`` and ``rsi_<length>`` from simple (not Wilder-smoothed) means."""
    if "avg_gain" not in df.columns or "avg_loss" not in df.columns:
        df = average_gain_loss(df, length, key, order, price)
    g, l_ = F.col("avg_gain"), F.col("avg_loss")
    return df.withColumns({"rs": X.relative_strength(g, l_), f"rsi_{length}": X.rsi_from_means(g, l_)})


def daily_return(df: DataFrame, key: str = "ticker", order: str = "date", price: str = "close") -> DataFrame:
    """Add ``prev_close`` (if absent) and ``daily_return`` as a fraction."""
    df = _with_prev(df, key, order, price)
    return df.withColumn("daily_return", X.simple_return(F.col(price), F.col("prev_close")))


def volatility(
    df: DataFrame,
    length: int = VOLATILITY_LENGTH,
    key: str = "ticker",
    order: str = "date",
    price: str = "close",
) -> DataFrame:
    """Add ``volatility_<length>d``: sample stddev of the last rows' returns, annualised."""
    if "daily_return" not in df.columns:
        df = daily_return(df, key, order, price)
    std = F.stddev_samp("daily_return").over(trailing(length, key, order))
    return df.withColumn(f"volatility_{length}d", X.annualise(std))


def add_indicators(df: DataFrame, key: str = "ticker", order: str = "date", price: str = "close") -> DataFrame:
    """Add every indicator and its intermediates, one projection per dependency level.

    Level 1 reads the price through windows (lag); level 2
    is row-local arithmetic; level 3 windows over level-1 and level-2
    columns (moving averages, RSI means, volatility); level
    4 is row-local again.  Catalyst collapses the two window levels onto one
    exchange and one sort because they share the same window spec.
    """
    w = series_window(key, order)
    p = F.col(price)
    df = df.withColumn("prev_close", F.lag(price, 1).over(w))
    diff = X.price_change(p, F.col("prev_close"))
    df = df.withColumns(
        {
            "diff": diff,
            "gain": X.gain(diff),
            "loss": X.loss(diff),
            "daily_return": X.simple_return(p, F.col("prev_close")),
        }
    )
    w_rsi = trailing(RSI_LENGTH, key, order)
    df = df.withColumns(
        {
            "avg_gain": F.avg("gain").over(w_rsi),
            "avg_loss": F.avg("loss").over(w_rsi),
            "volatility_30d": X.annualise(
                F.stddev_samp("daily_return").over(trailing(VOLATILITY_LENGTH, key, order))
            ),
        }
    )
    g, l_ = F.col("avg_gain"), F.col("avg_loss")
    df = df.withColumns({"rs": X.relative_strength(g, l_), "rsi_14": X.rsi_from_means(g, l_)})
    return moving_averages(df, SMA_LENGTHS, key, order, price)


def gold_metrics(bars: DataFrame) -> DataFrame:
    """Bronze bars to Gold rows: the six indicators, one row per input row."""
    return add_indicators(bars).select(*GOLD_COLUMNS)


# Rows that fix a row's indicators: the widest frame (200 rows) ends at it.
CONTEXT_ROWS = max(SMA_LENGTHS)


def newest_rows(bars: DataFrame, n: int, key: str = "ticker", order: str = "date") -> DataFrame:
    """Each series' newest `n` rows.

    Filtering a descending `row_number` lets Spark apply the per-series
    limit on the map side, before the shuffle.
    """
    w = Window.partitionBy(key).orderBy(F.col(order).desc())
    return bars.withColumn("_recent", F.row_number().over(w)).where(F.col("_recent") <= n).drop("_recent")


def gold_for_newest(bars: DataFrame, n: int = 1) -> DataFrame:
    """Gold rows for each ticker's newest `n` bars, equal to those of full Gold.

    A row's indicators depend on at most the `CONTEXT_ROWS` rows ending at
    it, so only the newest n + CONTEXT_ROWS - 1 bars are shuffled and
    windowed, however long the stored history is.
    """
    tail = newest_rows(bars, n + CONTEXT_ROWS - 1)
    return newest_rows(gold_metrics(tail), n)
