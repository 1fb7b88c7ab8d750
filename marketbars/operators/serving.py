"""Reporting queries over Gold: snapshots, recent rows, chart series and screens.

All of them keep each ticker's rows together with one hash partitioning on
the ticker, and every "latest N rows" selection filters on a descending
``row_number`` so Spark can apply a per-group limit before the shuffle.
Selections by date happen after the indicators, so a display range never
restarts a moving average.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketbars.functions import indicators as X
from marketbars.functions.formatting import label
from marketbars.functions.periods import period_window

SNAPSHOT_METRICS = ["rsi_14", "volatility_30d", "sma_50"]
SNAPSHOT_COLUMNS = ["ticker", "last_close", "prev_close", "change_pct", *SNAPSHOT_METRICS]
LABEL_COLUMNS = ["price_label", "change_label", "rsi_label", "volatility_label", "sma_50_label"]


def _newest_first(key: str = "ticker", order: str = "date"):
    return Window.partitionBy(key).orderBy(F.col(order).desc())


def chronological_series(bars: DataFrame, key: str = "ticker", order: str = "date") -> DataFrame:
    """Rows in (ticker, date) order with ``seq``, the 1-based position in the ticker.

    Range-partitioning on the ticker satisfies both the window (all rows of
    a ticker together) and the global order, so the table is shuffled once
    instead of once for the window and again for the sort.
    """
    w = Window.partitionBy(key).orderBy(order)
    ranged = bars.repartitionByRange(key).sortWithinPartitions(key, order)
    return ranged.withColumn("seq", F.row_number().over(w)).orderBy(key, order)


def default_missing_metrics(gold: DataFrame, metrics: Iterable[str] = SNAPSHOT_METRICS) -> DataFrame:
    """Gold with every named metric present: 0.0 for an absent column.

    The rule looks at columns, not values: a present column keeps its NULLs.
    """
    return gold.withColumns({m: F.lit(0.0) for m in metrics if m not in gold.columns})


def latest_snapshot(gold: DataFrame, key: str = "ticker", order: str = "date") -> DataFrame:
    """Per ticker: last and previous close, % change and the last row's metrics.

    The last row is the latest date even when its values are NULL; a
    one-row ticker has a NULL previous close.  Metric columns missing from
    an older Gold read as 0.0.
    """
    gold = default_missing_metrics(gold)
    top2 = gold.withColumn("_rn", F.row_number().over(_newest_first(key, order))).where(F.col("_rn") <= 2)
    first = F.col("_rn") == 1
    snap = top2.groupBy(key).agg(
        F.max(F.when(first, F.col("close"))).alias("last_close"),
        F.max(F.when(F.col("_rn") == 2, F.col("close"))).alias("prev_close"),
        *(F.max(F.when(first, F.col(m))).alias(m) for m in SNAPSHOT_METRICS),
    )
    return snap.select(
        key,
        "last_close",
        "prev_close",
        X.percent_change(F.col("last_close"), F.col("prev_close")).alias("change_pct"),
        *SNAPSHOT_METRICS,
    )


def snapshot_history(gold: DataFrame, key: str = "ticker", order: str = "date") -> DataFrame:
    """Per ticker and day, the snapshot as it read at that day's close, for back-tests.

    Row d holds what `latest_snapshot` gives on the ticker's history cut
    at d: d's close as the last close, the bar before it as the previous
    close, and d's metrics.  Every indicator looks only backwards, so
    cutting the history leaves d's row unchanged; one `lag` over Gold
    therefore gives every day's snapshot, and it shares the ticker
    partitioning and date order of the indicator windows (no extra shuffle).
    """
    gold = default_missing_metrics(gold)
    prev = F.lag("close").over(Window.partitionBy(key).orderBy(order))
    lagged = gold.select(key, order, F.col("close").alias("last_close"), prev.alias("prev_close"), *SNAPSHOT_METRICS)
    return lagged.select(
        key,
        order,
        "last_close",
        "prev_close",
        X.percent_change(F.col("last_close"), F.col("prev_close")).alias("change_pct"),
        *SNAPSHOT_METRICS,
    )


def format_snapshot(snapshot: DataFrame) -> DataFrame:
    """Display labels: '$' price, '%' change, RSI, volatility in %, '$' 50-row average."""
    return snapshot.select("ticker", *snapshot_labels())


def snapshot_labels() -> list[Column]:
    """The labels of a snapshot's numbers, as columns over these numbers."""
    return [
        label(F.col("last_close"), prefix="$").alias("price_label"),
        label(F.col("change_pct"), suffix="%").alias("change_label"),
        label(F.col("rsi_14")).alias("rsi_label"),
        label(F.col("volatility_30d") * 100, suffix="%").alias("volatility_label"),
        label(F.col("sma_50"), prefix="$").alias("sma_50_label"),
    ]


def snapshot_report(snapshot: DataFrame) -> DataFrame:
    """Snapshot numbers followed by their labels, one row per ticker."""
    return snapshot.select(*SNAPSHOT_COLUMNS, *snapshot_labels())


def recent_rows(gold: DataFrame, n: int = 100, key: str = "ticker", order: str = "date") -> DataFrame:
    """Each ticker's newest `n` rows, numbered ``pos`` 1..m oldest first."""
    newest = gold.withColumn("_rn", F.row_number().over(_newest_first(key, order))).where(F.col("_rn") <= n)
    pos = F.row_number().over(Window.partitionBy(key).orderBy(order))
    cols = [c for c in gold.columns if c not in (key, order)]
    return newest.withColumn("pos", pos).select(key, order, "pos", *cols)


def price_chart_series(gold: DataFrame) -> DataFrame:
    """Candlestick data plus whichever moving averages the Gold input has."""
    needed = ["ticker", "date", "open", "high", "low", "close"]
    missing = [c for c in needed if c not in gold.columns]
    if missing:
        raise ValueError(f"chart needs price columns {missing}")
    overlays = [c for c in ("sma_20", "sma_50", "sma_200") if c in gold.columns]
    return gold.select(*needed, *overlays)


def rsi_bands(gold: DataFrame) -> DataFrame:
    """RSI per bar with its zone against the 70 / 30 levels."""
    return gold.select("ticker", "date", "rsi_14", X.rsi_zone(F.col("rsi_14")).alias("zone"))


def price_history(
    bars: DataFrame, period: str, as_of: dt.date | str, tickers: Iterable[str] | None = None
) -> DataFrame:
    """Bars within a trailing period ending at `as_of`: start < date <= as_of.

    The start is `as_of` minus the period in calendar months ('5y', '6mo';
    'max' has no start).  Both bounds and the ticker list are plain
    predicates on scan columns, so they reach the Parquet reader (and prune
    ticker partitions of a partitioned store).
    """
    start, end = period_window(as_of, period)
    cond = F.col("date") <= end
    if start is not None:
        cond = cond & (F.col("date") > start)
    if tickers is not None:
        cond = cond & F.col("ticker").isin(list(tickers))
    return bars.where(cond)


def display_range(gold: DataFrame, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """Gold rows with start <= date <= end, the indicators computed beforehand."""
    return gold.where(F.col("date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))


def last_rows(gold: DataFrame, key: str = "ticker", order: str = "date") -> DataFrame:
    """Each ticker's row with the latest date."""
    return (
        gold.withColumn("_rn", F.row_number().over(_newest_first(key, order))).where(F.col("_rn") == 1).drop("_rn")
    )


def rsi_zone_screen(gold: DataFrame) -> DataFrame:
    """Tickers whose latest RSI is overbought or oversold."""
    last = last_rows(gold.select("ticker", "date", "rsi_14"))
    zoned = last.select("ticker", F.col("date").alias("last_date"), "rsi_14", X.rsi_zone(F.col("rsi_14")).alias("zone"))
    return zoned.where(F.col("zone").isin("overbought", "oversold"))


def rsi_backtest(gold: DataFrame, horizons: Iterable[int] = (5, 20, 60)) -> DataFrame:
    """Per zone and horizon, the returns after tickers entered the zone: count, mean and share of gains.

    A ticker's first bar enters nothing.  Horizons count the ticker's rows.
    RSI is rounded to 6 places first, so that noise in the last digits does
    not move a bar across a level.  The windows share the partitioning and
    order of the indicators, and only sums leave the tasks.
    """
    w = Window.partitionBy("ticker").orderBy("date")
    zoned = gold.select("ticker", "date", "close", X.rsi_zone(F.round("rsi_14", 6)).alias("zone"))
    later = [F.struct(F.lit(h).alias("horizon"), F.lead("close", h).over(w).alias("later")) for h in horizons]
    moves = zoned.select("zone", "close", F.lag("zone").over(w).alias("before"), F.array(*later).alias("ahead"))
    signals = moves.where(F.col("zone").isin("overbought", "oversold") & (F.col("zone") != F.col("before")))
    returns = signals.select("zone", "close", F.inline("ahead")).select(
        "zone", "horizon", F.try_divide(F.col("later") - F.col("close"), F.col("close")).alias("change")
    )
    return (
        returns.where(F.col("change").isNotNull())
        .groupBy("zone", "horizon")
        .agg(
            F.count("change").alias("signals"),
            F.avg("change").alias("mean_return"),
            F.avg((F.col("change") > 0).cast("double")).alias("win_share"),
        )
    )


def top_by(df: DataFrame, value: str, n: int, descending: bool, key: str = "ticker") -> DataFrame:
    """The `n` rows with the largest (or smallest) non-NULL `value`, ranked 1..n.

    Ties go to the smaller key in byte order.  `orderBy(...).limit(n)` plans
    as a distributed top-k (each task keeps n rows), so only n rows per
    task reach the final merge.
    """
    v = F.col(value).desc() if descending else F.col(value).asc()
    top = df.where(F.col(value).isNotNull()).orderBy(v, F.col(key).asc()).limit(n)
    rank = F.row_number().over(Window.orderBy(v, F.col(key).asc()))
    return top.select(rank.alias("rank"), key, value)


def top_volatility_tickers(snapshot: DataFrame, n: int = 10) -> DataFrame:
    """Tickers with the highest latest annualised volatility."""
    return top_by(snapshot, "volatility_30d", n, descending=True)


def top_movers(snapshot: DataFrame, n: int = 10) -> DataFrame:
    """Biggest risers ('up') and fallers ('down') by latest % change."""
    up = top_by(snapshot, "change_pct", n, descending=True).withColumn("direction", F.lit("up"))
    down = top_by(snapshot, "change_pct", n, descending=False).withColumn("direction", F.lit("down"))
    return up.unionByName(down).select("direction", "rank", "ticker", "change_pct")
