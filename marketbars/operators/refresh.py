"""Planning a Bronze refresh from provider frames, and describing what it changes.

Each ticker's newest fetch is a full history that replaces the stored one.
A fetch is rejected when two of its rows share a day with different
values; rows identical after conforming count once.  The plan is lazy: it
only describes which tickers are replaced, rejected or kept, and the rows
they get, so the same plan feeds the store write, the report and the diff.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketbars.operators.clean import adjust_prices, conform_bars, trading_day
from marketbars.operators.feed import FRAME_KEY, fetch_catalog, newest_fetches
from marketbars.schema import BAR_COLUMNS, PRICE_COLUMNS

_VALUES = ["open", "high", "low", "close", "adj_close", "volume"]


class RefreshPlan(NamedTuple):
    newest: DataFrame  # ticker, fetch_id, fetched_at: each ticker's newest frame
    bars: DataFrame  # the new history of every refreshed ticker (Bronze columns)
    raw: DataFrame  # the same bars before adjustment, with adj_close
    refreshed: DataFrame  # ticker, fetch_id: newest frames accepted
    rejected: DataFrame  # ticker, fetch_id, reason: newest frames with conflicting days


def day_groups(conformed: DataFrame, frame: list[str] = FRAME_KEY) -> DataFrame:
    """One row per frame and day: the common values, or a flag if rows disagree.

    Per-column min/max/count keep this a hash aggregation with map-side
    partial aggregation.  Rows agree when each column is NULL everywhere or
    non-NULL everywhere with min == max.
    """
    aggs = [F.count(F.lit(1)).alias("_n")]
    for c in _VALUES:
        aggs += [F.min(c).alias(f"_lo_{c}"), F.max(c).alias(f"_hi_{c}"), F.count(c).alias(f"_nn_{c}")]
    grouped = conformed.groupBy(*frame, "date").agg(*aggs)
    agree: Column = F.lit(True)
    for c in _VALUES:
        all_null = F.col(f"_nn_{c}") == 0
        all_same = (F.col(f"_nn_{c}") == F.col("_n")) & (F.col(f"_lo_{c}") == F.col(f"_hi_{c}"))
        agree = agree & (all_null | all_same)
    return grouped.select(
        *frame, "date", agree.alias("agrees"), *(F.col(f"_lo_{c}").alias(c) for c in _VALUES)
    )


def _days_of(feed: DataFrame, frames: DataFrame, materialize: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """`day_groups` of some `frames` (one per ticker), which shuffles only the rows that can share a day."""
    rows = conform_bars(feed.join(frames, FRAME_KEY), keep=["_mixed", "_repeated"]).where(F.col("date").isNotNull())
    shared = F.col("_mixed") | F.array_contains("_repeated", F.col("date"))
    rows = materialize(rows.select(*FRAME_KEY, "date", *_VALUES, shared.alias("_shared")))
    alone = rows.where(~F.col("_shared")).drop("_shared").withColumn("agrees", F.lit(True))
    return alone.unionByName(materialize(day_groups(rows.where("_shared"))))


def _with_repeats(newest: DataFrame, frames: DataFrame) -> DataFrame:
    """The newest frames with the days that several of their rows share; `_mixed` if rows of two calls go by one id."""
    repeats = frames.groupBy(*FRAME_KEY).agg(
        (F.count(F.lit(1)) > 1).alias("_mixed"), F.flatten(F.collect_list("repeated")).alias("_repeated")
    )
    return newest.join(repeats, FRAME_KEY)


def plan_refresh(
    feed: DataFrame, materialize: Callable[[DataFrame], DataFrame] | None = None, frames: DataFrame | None = None
) -> RefreshPlan:
    """Choose, validate and price each ticker's newest frame.

    Per-frame facts (`frames`, from `frame_catalog` or `fetch_catalog`, if the
    caller has them) pick each ticker's newest frame, its rows are grouped per
    day, and everything else (accepted bars, refreshed and rejected tickers)
    derives from that per-day table.
    `materialize` (a function that writes a table and reads it back) is
    applied to it, to the newest-frame list and to the per-frame verdicts, so
    a job that writes bars and reports does not scan the feed again or
    re-aggregate the days for each output.  The newest-frame list then has a
    known size: while it is small, the feed is filtered where it is read and
    only the newest frames' rows are shuffled.  With a `frame_catalog` only the
    rows that share a day with others are, as a rule very few.
    A newest frame without any dated row has nothing to apply, and its
    ticker keeps its stored history.
    """
    newest = newest_fetches(fetch_catalog(feed) if frames is None else frames)
    days_known = frames is not None and "repeated" in frames.columns
    if days_known:
        newest = _with_repeats(newest, frames)
    if materialize is not None:
        # One row per ticker; the report reads it again after planning.
        newest = materialize(newest)
    if days_known:
        days = _days_of(feed, newest.select(*FRAME_KEY, "_mixed", "_repeated"), materialize or (lambda df: df))
        newest = newest.drop("_mixed", "_repeated")
    else:
        rows = feed.join(newest.select(*FRAME_KEY), FRAME_KEY, "left_semi")
        days = day_groups(conform_bars(rows).where(F.col("date").isNotNull()))
        if materialize is not None:
            days = materialize(days)
    verdicts = days.groupBy(*FRAME_KEY).agg(
        F.min(F.col("agrees").cast("int")).alias("_ok"),
        F.count_if(~F.col("agrees")).alias("_bad_days"),
    )
    if materialize is not None:
        # One row per newest frame, read by every consumer of the plan (bars,
        # report, Gold targets, rejections): kept so the per-day table is not
        # aggregated again for each of them.
        verdicts = materialize(verdicts)
    rejected = verdicts.where(F.col("_ok") == 0).select(
        *FRAME_KEY, F.format_string("conflicting values on %d date(s)", F.col("_bad_days")).alias("reason")
    )
    refreshed = verdicts.where(F.col("_ok") == 1).select(*FRAME_KEY)
    accepted = days.join(refreshed, FRAME_KEY, "left_semi").drop("agrees")
    bars = adjust_prices(accepted).select(*BAR_COLUMNS)
    return RefreshPlan(newest=newest, bars=bars, raw=accepted, refreshed=refreshed, rejected=rejected)


def validate_bars(bars: DataFrame, sample: int = 5) -> None:
    """Raise unless every (ticker, date) is non-NULL and appears once.

    Run on the bars about to be written, so a bad history never reaches the
    store.  The check is one aggregation; only a few offending keys are
    brought back for the message.
    """
    bad = (
        bars.groupBy("ticker", "date")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("ticker").isNull() | F.col("date").isNull() | (F.col("n") > 1))
        .limit(sample)
        .collect()
    )
    if bad:
        keys = ", ".join(f"({r['ticker']!r}, {r['date']}) x{r['n']}" for r in bad)
        raise ValueError(f"bars are not unique per non-NULL (ticker, date): {keys}")


def refreshed_tickers(plan: RefreshPlan) -> DataFrame:
    """Tickers whose newest frame is accepted (one row each)."""
    return plan.refreshed.select("ticker")


def apply_refresh(stored: DataFrame, plan: RefreshPlan) -> DataFrame:
    """The store after the refresh: new histories replace, all else stays."""
    kept = stored.join(refreshed_tickers(plan), "ticker", "left_anti")
    return plan.bars.unionByName(kept.select(*BAR_COLUMNS))


def refresh_report(stored: DataFrame, plan: RefreshPlan) -> DataFrame:
    """Per ticker: 'refreshed', 'rejected' or 'kept', with bar counts before and after."""
    before = stored.groupBy("ticker").agg(F.count(F.lit(1)).alias("bars_before"))
    new_counts = plan.bars.groupBy("ticker").agg(F.count(F.lit(1)).alias("_new"))
    outcomes = plan.refreshed.select("ticker", F.lit("refreshed").alias("_outcome")).unionByName(
        plan.rejected.select("ticker", F.lit("rejected").alias("_outcome"))
    )
    feed_only = plan.newest.select("ticker")
    tickers = feed_only.unionByName(stored.select("ticker")).distinct()
    joined = tickers.join(outcomes, "ticker", "left").join(before, "ticker", "left").join(new_counts, "ticker", "left")
    refreshed = F.col("_outcome") == "refreshed"
    return joined.select(
        "ticker",
        F.coalesce("_outcome", F.lit("kept")).alias("outcome"),
        F.coalesce("bars_before", F.lit(0)).cast("bigint").alias("bars_before"),
        F.when(refreshed, F.coalesce("_new", F.lit(0)))
        .otherwise(F.coalesce("bars_before", F.lit(0)))
        .cast("bigint")
        .alias("bars_after"),
    )


def _rounded(c: str) -> Column:
    return F.round(F.col(c), 6) if c in PRICE_COLUMNS else F.col(c)


def refresh_diff(stored: DataFrame, plan: RefreshPlan) -> DataFrame:
    """Bars added, removed or revised by the refresh, per ticker and day.

    Only refreshed tickers can change, so the old side is cut to them first
    (a semi join that prunes store partitions when the store is partitioned
    by ticker) before the full outer join on (ticker, date).
    """
    tickers = refreshed_tickers(plan)
    old = stored.join(tickers, "ticker", "left_semi")
    value_cols = PRICE_COLUMNS + ["volume"]
    o = old.select("ticker", "date", F.struct(*(_rounded(c).alias(c) for c in value_cols)).alias("o"), F.col("close").alias("old_close"), F.lit(True).alias("_o"))
    n = plan.bars.select("ticker", "date", F.struct(*(_rounded(c).alias(c) for c in value_cols)).alias("n"), F.col("close").alias("new_close"), F.lit(True).alias("_n"))
    j = o.join(n, ["ticker", "date"], "full")
    change = (
        F.when(F.col("_o").isNull(), F.lit("added"))
        .when(F.col("_n").isNull(), F.lit("removed"))
        .when(~F.col("o").eqNullSafe(F.col("n")), F.lit("revised"))
    )
    return j.select("ticker", "date", change.alias("change"), "old_close", "new_close").where(F.col("change").isNotNull())


def bars_after_store(
    feed: DataFrame, stored: DataFrame, materialize: Callable[[DataFrame], DataFrame] | None = None
) -> DataFrame:
    """Accepted newest-fetch bars dated after their ticker's last stored day.

    Only tickers already in the store qualify, and a ticker whose newest
    fetch has conflicting rows adds nothing.
    """
    plan = plan_refresh(feed, materialize)
    last = stored.groupBy("ticker").agg(F.max("date").alias("_last"))
    return plan.bars.join(last, "ticker").where(F.col("date") > F.col("_last")).select(*BAR_COLUMNS)
