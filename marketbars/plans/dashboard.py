"""One ticker's dashboard page, served from Gold.

The page has four parts: headline labels, the price chart with its
moving-average overlays, the RSI series with its 70/30 zones, and the
newest 100 rows.  They lie side by side in one table with a row per Gold row
of the ticker, which one pass over the ticker's rows gives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketbars.functions import indicators as X
from marketbars.operators import serving
from marketbars.sources.store import scan_ticker


def ticker_dashboard(gold: DataFrame, ticker: str, recent: int = 100) -> DataFrame:
    """Chart and RSI series per date, the newest-rows position, and the headline labels.

    The labels are those of the ticker's last day and stand in every row.
    """
    mine = scan_ticker(gold, ticker)
    chart = serving.price_chart_series(mine).columns
    history = Window.partitionBy("ticker").orderBy("date")
    whole = history.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    change = X.percent_change(F.col("close"), F.lag("close").over(history))
    days = serving.default_missing_metrics(mine).withColumns({"last_close": F.col("close"), "change_pct": change})
    position = F.row_number().over(history) - F.greatest(F.count("*").over(whole) - recent, F.lit(0))
    return (
        days.select("*", *serving.snapshot_labels())
        .select(
            *chart,
            "rsi_14",
            X.rsi_zone(F.col("rsi_14")).alias("zone"),
            F.when(position > 0, position).cast("int").alias("recent_pos"),
            *[F.last(name).over(whole).alias(name) for name in serving.LABEL_COLUMNS],
        )
        .orderBy("date")
    )
