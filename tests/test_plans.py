"""Physical plans: one shuffle for the indicators, pushed-down filters, pruned columns."""

from __future__ import annotations

import os
import shutil

from marketbars.operators import feed, serving
from marketbars.operators.indicators import gold_metrics
from marketbars.operators.refresh import plan_refresh
from marketbars.plans.refresh import keep_plan
from marketbars.sources.tables import read_table


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_snapshot_reuses_the_indicator_shuffle(spark, small_dir):
    from marketbars.sources.tables import read_table

    snap = serving.latest_snapshot(gold_metrics(read_table(spark, small_dir, "stored_bars")))
    text = plan_text(snap)
    assert text.count("Exchange hashpartitioning(ticker") == 1
    assert "SinglePartition" not in text


def test_quarantine_folds_copies_in_a_hash_aggregation_without_windows(spark, small_dir):
    text = plan_text(feed.feed_quarantine(read_table(spark, small_dir, "bar_feed")))
    assert "HashAggregate" in text
    assert "Window" not in text and "SortAggregate" not in text


def test_feed_is_read_once_for_its_frames_once_for_new_bars_and_once_for_bad_rows(spark, small_dir):
    """Rows are filtered where they are read, by short lists of known size."""
    plans = []

    def keep(df):
        plans.append(plan_text(df))
        return keep_plan(df)

    rows = read_table(spark, small_dir, "bar_feed")
    frames = keep(feed.frame_catalog(rows))
    plan = plan_refresh(rows, keep, frames)
    plans += [plan_text(plan.bars), plan_text(plan.rejected), plan_text(feed.feed_quarantine(rows, keep, frames))]
    catalogue, new_bars, bad_rows = [text for text in plans if "bar_feed.parquet" in text]
    assert "adj_close" not in catalogue
    assert "BroadcastHashJoin" in new_bars and "SortMergeJoin" not in new_bars
    assert "hashpartitioning" not in new_bars
    assert "BroadcastHashJoin" in bad_rows and "hashpartitioning" not in bad_rows
    plans.clear()
    plans.append(plan_text(feed.fetch_summary(rows, keep)))
    assert sum("bar_feed.parquet" in text for text in plans) == 2


def test_only_newest_frames_are_shuffled(spark, small_dir):
    """With a small broadcast limit, as for a large feed, the feed is still filtered where it is read."""
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "200kB")
    try:
        rows = feed.latest_fetch_bars(read_table(spark, small_dir, "bar_feed"), keep_plan)
        plan = rows._jdf.queryExecution().sparkPlan().toString()
    finally:
        spark.conf.set(limit, before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
