"""Refresh runs: provider frames into the raw-layer store, then Gold for what changed.

A run first reports what it will do, then works through batches of tickers (by
a hash of the ticker), and last notes rejected frames and unusable feed rows.
For each batch it replaces the accepted tickers' raw partitions and recomputes
Gold for those tickers and for any stored ticker that has no Gold yet.  Every
finished step is added to a journal.  Steps rewrite whole ticker partitions from
inputs that do not depend on their own earlier output, so repeating one gives
the same content.  A run that stopped anywhere is resumed by calling `refresh`
again with the same ``run_id``: it keeps the number of batches it started with,
skips finished steps and redoes the others completely.

The per-day table behind the plan is written once to a run folder under the
shared checkpoint folder, which cuts lineage so a lost executor does not force
the feed to be re-read, and lets the bars and the report share one scan.  The
folder is removed when the run ends.
"""

from __future__ import annotations

import datetime as dt
import posixpath
import uuid
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketbars.operators.feed import feed_quarantine, frame_catalog
from marketbars.operators.indicators import add_indicators, gold_metrics, newest_rows
from marketbars.operators.refresh import RefreshPlan, plan_refresh, refresh_report, refreshed_tickers, validate_bars
from marketbars.schema import BAR_COLUMNS, GOLD_COLUMNS
from marketbars.sources.notes import read_notes, write_notes
from marketbars.sources.store import append_partitioned, read_bars, read_gold, write_bars, write_gold
from marketbars.sources.workspace import Scratch, written_once

JOURNAL_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("batch", T.IntegerType()),
        T.StructField("batches", T.IntegerType()),
        T.StructField("finished_at", T.TimestampType()),
    ]
)


class RefreshOutcome(NamedTuple):
    run_id: str
    batches_run: list[int]


# Journal entries of steps that are no batches: the report, before the first, and the notes, after the last.
REPORTED = -1
NOTED = -2


def keep_plan(df: DataFrame) -> DataFrame:
    """Write one table of a refresh plan to the run folders and read it back."""
    return written_once(df, "lazy-plan")


def journal_path(raw_path: str) -> str:
    """Journal of finished batches, kept beside the raw store (ignored by its readers)."""
    return posixpath.join(raw_path, "_refresh_journal")


def quarantine_path(raw_path: str) -> str:
    """Quarantined feed rows, kept beside the raw store."""
    return posixpath.join(raw_path, "_quarantine")


def rejected_path(raw_path: str) -> str:
    """Rejected newest frames with their reason, kept beside the raw store."""
    return posixpath.join(raw_path, "_rejected")


def report_path(raw_path: str) -> str:
    """Per-ticker outcome of the latest refresh, kept beside the raw store."""
    return posixpath.join(raw_path, "_refresh_report")


def run_record(spark: SparkSession, raw_path: str, run_id: str) -> tuple[int | None, set[int]]:
    """Number of batches a run started with, None if it never did, and its finished steps."""
    try:
        journal = spark.read.schema(JOURNAL_SCHEMA).parquet(journal_path(raw_path))
        steps = journal.where(F.col("run_id") == run_id).select("batch", "batches").distinct().collect()
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        steps = []
    return (steps[0]["batches"] if steps else None), {step["batch"] for step in steps}


def record_batch(spark: SparkSession, raw_path: str, run_id: str, batch: int, batches: int) -> None:
    row = (run_id, batch, batches, dt.datetime.now(dt.timezone.utc))
    spark.createDataFrame([row], JOURNAL_SCHEMA).coalesce(1).write.mode("append").parquet(journal_path(raw_path))


def ticker_batch(batches: int):
    """Batch number of a ticker: a stable hash, so reruns split tickers the same way."""
    return F.pmod(F.xxhash64(F.col("ticker")), F.lit(batches)).cast("int")


def import_store(bars: DataFrame, raw_path: str) -> None:
    """Load an exported bar table (e.g. an earlier run's store) into the partitioned layout."""
    write_bars(bars.select(*BAR_COLUMNS), raw_path)


def gold_targets(
    spark: SparkSession, raw_path: str, gold_path: str, refreshed: DataFrame, scope: list[str] | None = None
) -> DataFrame:
    """Tickers whose Gold must be (re)built: refreshed ones and stored ones without Gold.

    `scope`, when given, limits every store read to those ticker partitions.
    """
    missing = _without_gold(read_bars(spark, raw_path, scope), read_gold(spark, gold_path, scope))
    return refreshed.unionByName(missing).distinct()


def _without_gold(raw: DataFrame, gold: DataFrame) -> DataFrame:
    """Stored tickers that have no Gold rows."""
    return raw.select("ticker").distinct().join(gold.select("ticker").distinct(), "ticker", "left_anti")


def rebuild_gold(
    spark: SparkSession, raw_path: str, gold_path: str, targets: DataFrame, scope: list[str] | None = None
) -> None:
    """Recompute and replace Gold for the target tickers from the raw store."""
    _rebuild_gold(read_bars(spark, raw_path, scope), gold_path, targets)


def _rebuild_gold(raw: DataFrame, gold_path: str, targets: DataFrame) -> None:
    write_gold(gold_metrics(raw.join(targets, "ticker", "left_semi")), gold_path)


def ingest(spark: SparkSession, feed: DataFrame, raw_path: str) -> None:
    """Feed to Bronze: replace accepted tickers' histories, report and quarantine the rest.

    Rejected frames are listed in ``_rejected`` and the feed's unusable rows
    in ``_quarantine``, both beside the store; rejected and absent tickers
    keep their stored rows.  Running it again on the same input leaves the
    same store.  The feed is read three times: for its frames, for the newest
    frames' rows, and for rows that may be unusable.
    """
    with Scratch(spark, "ingest") as scratch:
        frames = scratch.keep(frame_catalog(feed))
        plan = plan_refresh(feed, scratch.keep, frames)
        validate_bars(plan.bars)
        write_bars(plan.bars, raw_path)
        _note_unusable(feed, frames, plan, raw_path, None, scratch)


def refresh(
    spark: SparkSession,
    feed: DataFrame,
    raw_path: str,
    gold_path: str,
    run_id: str | None = None,
    batches: int = 1,
    quarantine: bool = True,
    requested: list[str] | None = None,
) -> RefreshOutcome:
    """Ingest the feed's newest fetches into the raw store, then bring Gold up to date.

    Works on an empty or absent store.  Rejected tickers keep their stored
    rows and Gold; their feed rows go to the quarantine beside the store.
    The per-ticker outcome is written to ``_refresh_report`` beside the
    store.  When `requested` names the tickers of the run, only their folders
    of the stores are read and those without any frame are reported as 'empty'.
    A resumed run goes on with the batches it started with, whatever `batches` says.
    """
    run_id = run_id or uuid.uuid4().hex
    started_with, done = run_record(spark, raw_path, run_id)
    batches = started_with or batches
    left = [batch for batch in range(batches) if batch not in done]
    if left or (quarantine and NOTED not in done):
        with Scratch(spark, "refresh") as scratch:
            frames = scratch.keep(frame_catalog(feed))
            plan = plan_refresh(feed, scratch.keep, frames)
            if REPORTED not in done:
                # Before the store changes: a resumed run finds it half replaced and must not count again.
                validate_bars(plan.bars)
                write_report(refresh_report(read_bars(spark, raw_path, requested), plan), raw_path, requested)
                record_batch(spark, raw_path, run_id, REPORTED, batches)
            if left:
                _run_batches(spark, plan, raw_path, gold_path, run_id, batches, left, requested, scratch)
            if quarantine:
                _note_unusable(feed, frames, plan, raw_path, requested, scratch)
                record_batch(spark, raw_path, run_id, NOTED, batches)
    return RefreshOutcome(run_id=run_id, batches_run=left)


def _run_batches(
    spark: SparkSession,
    plan: RefreshPlan,
    raw_path: str,
    gold_path: str,
    run_id: str,
    batches: int,
    left: list[int],
    requested: list[str] | None,
    scratch: Scratch,
) -> None:
    """Bring the raw store and Gold of the batches that are left in line with the plan."""
    # Stored tickers lacking Gold, found once per run: a batch writes only its
    # own tickers, so the set restricted to a later batch does not change, and
    # refreshed tickers are targets anyway.  Small (at most one row per ticker).
    without_gold = scratch.keep(_without_gold(read_bars(spark, raw_path, requested), read_gold(spark, gold_path, requested)))
    targets = refreshed_tickers(plan).unionByName(without_gold).distinct()
    for batch in left:
        in_batch = ticker_batch(batches) == batch
        write_bars(plan.bars.where(in_batch), raw_path)
        _rebuild_gold(read_bars(spark, raw_path, requested), gold_path, targets.where(in_batch))
        record_batch(spark, raw_path, run_id, batch, batches)


def _note_unusable(
    feed: DataFrame, frames: DataFrame, plan: RefreshPlan, raw_path: str, requested: list[str] | None, scratch: Scratch
) -> None:
    """List rejected frames and unusable feed rows beside the store."""
    _write_beside(plan.rejected, rejected_path(raw_path), requested)
    _write_beside(feed_quarantine(feed, scratch.keep, frames), quarantine_path(raw_path), requested)


def _write_beside(df: DataFrame, path: str, requested: list[str] | None) -> None:
    """Replace notes beside the store; a run for named tickers replaces only their rows."""
    old = read_notes(df.sparkSession, path, df.schema) if requested else None
    if old is not None:
        df = old.where(~F.coalesce(F.col("ticker").isin(requested), F.lit(False))).unionByName(df)
    write_notes(df, path)


def write_report(report: DataFrame, raw_path: str, requested: list[str] | None = None) -> None:
    """Write the refresh report; named tickers whose stored rows stay for want of a frame are 'empty'."""
    if requested:
        asked = report.sparkSession.createDataFrame([(t,) for t in requested], "ticker string").distinct()
        outcome = F.coalesce(F.nullif("outcome", F.lit("kept")), F.lit("empty")).alias("outcome")
        counts = [F.coalesce(name, F.lit(0).cast("bigint")).alias(name) for name in ("bars_before", "bars_after")]
        report = asked.join(report, "ticker", "left").select("ticker", outcome, *counts)
    _write_beside(report, report_path(raw_path), requested)


def read_report(spark: SparkSession, raw_path: str) -> DataFrame | None:
    """Per-ticker outcome of the latest refresh, None before the first."""
    return read_notes(spark, report_path(raw_path))


def refresh_tickers(
    spark: SparkSession, feed: DataFrame, raw_path: str, gold_path: str, tickers: list[str], **kw
) -> RefreshOutcome:
    """Manual trigger for named tickers: only their partitions are touched.

    The feed is cut to those tickers before planning (pushed to the scan),
    and the report lists each named ticker, 'empty' when it had no frame.
    """
    return refresh(spark, feed.where(F.col("ticker").isin(tickers)), raw_path, gold_path, requested=tickers, **kw)


def incremental_gold(
    spark: SparkSession, new_bars: DataFrame, raw_path: str, gold_path: str, context_rows: int = 199
) -> None:
    """Append bars that follow each ticker's stored history, then the Gold rows that the store lacks.

    What Gold lacks is read from the stores: bars after a ticker's last Gold
    day.  So a run that stopped after storing the bars is completed by the
    next one.  Each new row depends on at most the previous `context_rows`
    rows (the 200-row average is the widest frame), so only that tail of the
    analysed history is read back, via a per-ticker limit that Spark applies
    before the shuffle.  Stored Gold rows are left as they are.
    """
    with Scratch(spark, "incremental-gold") as scratch:
        append_partitioned(scratch.keep(new_bars.select(*BAR_COLUMNS)), raw_path, BAR_COLUMNS)
        raw = read_bars(spark, raw_path)
        analysed = read_gold(spark, gold_path).groupBy("ticker").agg(F.max("date").alias("_last"))
        stored = raw.groupBy("ticker").agg(F.max("date").alias("_newest"))
        is_new = F.col("_last").isNull() | (F.col("date") > F.col("_last"))
        behind = stored.join(analysed, "ticker", "left").where(F.col("_last").isNull() | (F.col("_newest") > F.col("_last")))
        rows = raw.join(scratch.keep(behind.select("ticker", "_last")), "ticker").withColumn("_new", is_new).drop("_last")
        tail = newest_rows(rows.where(~F.col("_new")), context_rows)
        fresh = add_indicators(tail.unionByName(rows.where("_new"))).where("_new")
        append_partitioned(scratch.keep(fresh.select(*GOLD_COLUMNS)), gold_path, GOLD_COLUMNS)
