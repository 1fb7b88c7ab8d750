"""Corporate actions inferred from provider frames.

A provider frame carries raw prices and a close adjusted for splits and
dividends known at fetch time.  Their ratio, the adjustment factor
close / adj_close, is flat between events, drifts slightly at each
dividend, and steps by the split ratio at a split: before a 2-for-1 split
every raw price is twice its adjusted value, after it they agree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# A factor step at least this large (either way) is read as a split, not a dividend.
SPLIT_THRESHOLD = 1.2


def split_events(raw_bars: DataFrame, threshold: float = SPLIT_THRESHOLD) -> DataFrame:
    """Days where a ticker's adjustment factor steps by a split-sized ratio.

    `raw_bars` holds one frame per ticker with raw ``close`` and
    ``adj_close`` (for example `plan_refresh(feed).raw`).  Bars without a
    positive close and adjusted close are skipped, so a step is measured
    against the previous usable bar.  ``split_ratio`` is the previous factor
    over the current one: 2.0 for a 2-for-1 split, 0.1 for a 1-for-10
    reverse split.
    """
    usable = raw_bars.where((F.col("close") > 0) & (F.col("adj_close") > 0))
    factor = F.col("close") / F.col("adj_close")
    w = Window.partitionBy("ticker").orderBy("date")
    steps = usable.select(
        "ticker",
        "date",
        F.lag("close").over(w).alias("close_before"),
        "close",
        (F.lag(factor).over(w) / factor).alias("split_ratio"),
    )
    big = (F.col("split_ratio") >= threshold) | (F.col("split_ratio") <= 1.0 / threshold)
    return steps.where(big).select("ticker", "date", "split_ratio", "close_before", "close")
