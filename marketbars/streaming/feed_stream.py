"""Apply provider frames to the raw store, Gold and a snapshot table as they land.

The landing folder receives Parquet files of provider frames (a frame is
one ticker's rows of one call, never split across files).  A file stream
feeds micro-batches to `FrameApplier`, which keeps the stores equal to a
batch refresh over everything landed so far, whatever the landing order:

* A frame log (append-only: ticker, fetch_id, fetched_at, accepted)
  records every frame that won its ticker.  A ticker's current frame is the
  newest entry by (fetched_at, fetch_id); appending is idempotent, so a
  micro-batch replayed after a failure changes nothing.
* A frame replaces its ticker's raw partition only if it is newer than the
  ticker's current frame, so a late-landing older frame is ignored.  A
  newer frame with conflicting rows, or without any readable date, is
  quarantined and the ticker goes back to its base history (the store the stream started from).
* Gold and the snapshot are recomputed only for tickers that changed.
* Many tickers change with every micro-batch, so they share files in the raw
  store and in Gold: a batch writes a few files, not two per ticker.

Progress is tracked by the stream's checkpoint, so a restart neither
reprocesses finished batches nor loses landed files.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from marketbars.operators import serving
from marketbars.operators.feed import FRAME_KEY, feed_quarantine, newer_key
from marketbars.operators.indicators import gold_metrics
from marketbars.operators.refresh import plan_refresh
from marketbars.schema import BAR_SCHEMA, FEED_SCHEMA, GOLD_SCHEMA
from marketbars.sources.shared_store import gather_histories, is_shared, start_shared_store
from marketbars.sources.store import read_bars, read_gold, withdrawn, write_bars, write_gold
from marketbars.sources.workspace import Scratch

FRAME_LOG_SCHEMA = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("fetch_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("accepted", T.BooleanType()),
        T.StructField("batch_id", T.LongType()),
    ]
)

SNAPSHOT_BUCKETS = 16
LOG_BUCKETS = 64
# Every this many micro-batches the frame log is rewritten to one entry per ticker, and replaced histories are dropped.
COMPACT_EVERY = 50


def snapshot_bucket():
    return F.pmod(F.xxhash64(F.col("ticker")), F.lit(SNAPSHOT_BUCKETS)).cast("int")


def log_bucket():
    return F.pmod(F.xxhash64(F.col("ticker")), F.lit(LOG_BUCKETS)).cast("int")


def read_frame_log(spark: SparkSession, path: str, buckets: list[int] | None = None) -> DataFrame:
    """The frame log, optionally only some buckets (partition pruning)."""
    schema = T.StructType([*FRAME_LOG_SCHEMA.fields, T.StructField("bucket", T.IntegerType())])
    log = _read_or_empty(spark, path, schema)
    if buckets is not None:
        log = log.where(F.col("bucket").isin(buckets))
    return log


def current_frames(log: DataFrame) -> DataFrame:
    """Each ticker's current frame: the newest log entry by (fetched_at, fetch_id)."""
    newest = log.groupBy("ticker").agg(F.max(F.struct("fetched_at", "fetch_id", "accepted", "batch_id")).alias("_k"))
    return newest.select("ticker", "_k.fetch_id", "_k.fetched_at", "_k.accepted", "_k.batch_id")


def append_frame_log(entries: DataFrame, path: str, mode: str = "append") -> None:
    writer = entries.select(*(f.name for f in FRAME_LOG_SCHEMA.fields)).withColumn("bucket", log_bucket())
    writer = writer.repartition("bucket").write.mode(mode)
    if mode == "overwrite":
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("bucket").parquet(path)


def compact_frame_log(spark: SparkSession, path: str) -> None:
    """Rewrite the log with one entry per ticker, bucket by bucket.

    The compacted rows are written elsewhere before the overwrite, so it
    never reads the files it replaces.
    """
    with Scratch(spark, "frame-log") as scratch:
        append_frame_log(scratch.keep(current_frames(read_frame_log(spark, path))), path, mode="overwrite")


class StreamStores:
    """Paths of everything the stream maintains, all under one root."""

    def __init__(self, root: str, base_path: str):
        self.root = root
        self.base = base_path  # store the stream started from (read only)
        self.raw = posixpath.join(root, "raw")
        self.gold = posixpath.join(root, "gold")
        self.snapshot = posixpath.join(root, "snapshot")
        self.frame_log = posixpath.join(root, "frame_log")
        self.quarantine = posixpath.join(root, "quarantine")
        self.checkpoint = posixpath.join(root, "_stream_checkpoint")


def _read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err):
            return spark.createDataFrame([], schema)
        raise


def write_snapshot(snapshot: DataFrame, path: str, touched: DataFrame | None = None) -> None:
    """Replace the snapshot buckets present in `snapshot` or listed in `touched` (one file per bucket).

    Each listed bucket gets a row without a ticker, which readers skip, so
    that it is replaced even when no ticker is left in it.
    """
    rows = snapshot.withColumn("bucket", snapshot_bucket())
    if touched is not None:
        rows = rows.unionByName(touched, allowMissingColumns=True)
    (
        rows.repartition("bucket")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("bucket")
        .parquet(path)
    )


def _snapshot_rows(spark: SparkSession, path: str) -> DataFrame:
    schema = T.StructType(
        [T.StructField("ticker", T.StringType())]
        + [T.StructField(c, T.DoubleType()) for c in serving.SNAPSHOT_COLUMNS[1:]]
        + [T.StructField("bucket", T.IntegerType())]
    )
    return _read_or_empty(spark, path, schema).where(F.col("ticker").isNotNull())


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    return _snapshot_rows(spark, path).select(*serving.SNAPSHOT_COLUMNS)


def initialise_stores(spark: SparkSession, stores: StreamStores, base: DataFrame) -> None:
    """Start from a base history: raw store, its Gold and its snapshot."""
    start_shared_store(spark, stores.raw)
    start_shared_store(spark, stores.gold)
    write_bars(base, stores.raw)
    write_gold(gold_metrics(read_bars(spark, stores.raw)), stores.gold)
    write_snapshot(serving.latest_snapshot(read_gold(spark, stores.gold)), stores.snapshot)


class FrameApplier:
    """`foreachBatch` function applying one micro-batch of landed frames."""

    def __init__(self, stores: StreamStores):
        self.stores = stores

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        with Scratch(batch.sparkSession, "stream-batch") as scratch:
            self._apply(batch, batch_id, scratch)

    def _apply(self, batch: DataFrame, batch_id: int, scratch: Scratch) -> None:
        spark = batch.sparkSession
        s = self.stores
        frames = scratch.keep(batch)
        plan = plan_refresh(frames, scratch.keep)
        # A frame without any dated row has nothing to apply, but still takes the place of older ones.
        taken = plan.refreshed.select(*FRAME_KEY, F.lit(True).alias("_taken"))
        accepted = F.coalesce("_taken", F.lit(False)).alias("accepted")
        candidates = scratch.keep(plan.newest.join(taken, FRAME_KEY, "left").select(*FRAME_KEY, "fetched_at", accepted))
        touched = [r["bucket"] for r in candidates.select(log_bucket().alias("bucket")).distinct().collect()]
        # A batch that is run again after a stop must not lose against its own entries.
        log = read_frame_log(spark, s.frame_log, touched).where(F.col("batch_id") != batch_id)
        log = log.join(candidates.select("ticker"), "ticker", "left_semi")
        current = log.groupBy("ticker").agg(F.max(newer_key(F.col("fetched_at"), F.col("fetch_id"))).alias("_cur"))
        mine = newer_key(F.col("fetched_at"), F.col("fetch_id"))
        winners = scratch.keep(
            candidates.join(current, "ticker", "left")
            .where(F.col("_cur").isNull() | (mine > F.col("_cur")))
            .drop("_cur")
            .withColumn("batch_id", F.lit(batch_id).cast("long"))
        )
        accepted = winners.where("accepted").select("ticker")
        refused = winners.where(~F.col("accepted"))
        new_rows = plan.bars.join(accepted, "ticker", "left_semi")
        base = spark.read.schema(BAR_SCHEMA).parquet(s.base)
        base_rows = base.where(F.col("date").isNotNull()).join(refused.select("ticker"), "ticker", "left_semi")
        # Whole histories, so that Gold and the snapshot need nothing from the stores.
        history = scratch.keep(new_rows.unionByName(base_rows))
        # Without a base history, a refused ticker loses what an older frame brought.
        without_history = scratch.keep(withdrawn(refused.join(history.select("ticker"), "ticker", "left_anti")))
        write_bars(history.unionByName(without_history, allowMissingColumns=True), s.raw)
        set_aside = frames.join(refused.select(*FRAME_KEY), FRAME_KEY, "left_semi")
        unusable = feed_quarantine(set_aside, scratch.keep)
        unusable.write.mode("overwrite").parquet(posixpath.join(s.quarantine, f"batch_id={batch_id}"))
        fresh_gold = scratch.keep(gold_metrics(history))
        write_gold(fresh_gold.unionByName(without_history, allowMissingColumns=True), s.gold)
        self._upsert_snapshot(winners.select("ticker"), serving.latest_snapshot(fresh_gold), scratch)
        # Last of all: a frame counts as applied only when every store has it.
        append_frame_log(winners, s.frame_log)
        if batch_id > 0 and batch_id % COMPACT_EVERY == 0:
            compact_frame_log(spark, s.frame_log)
            for path, schema in ((s.raw, BAR_SCHEMA), (s.gold, GOLD_SCHEMA)):
                if is_shared(spark, path):
                    gather_histories(spark, path, schema)

    def _upsert_snapshot(self, changed: DataFrame, fresh: DataFrame, scratch: Scratch) -> None:
        s, spark = self.stores, changed.sparkSession
        touched = changed.select(snapshot_bucket().alias("bucket")).distinct()
        others = _snapshot_rows(spark, s.snapshot).join(touched, "bucket", "left_semi").join(changed, "ticker", "left_anti")
        merged = scratch.keep(others.select(*fresh.columns).unionByName(fresh))
        write_snapshot(merged, s.snapshot, touched)


def start_frame_stream(
    spark: SparkSession,
    landing_path: str,
    stores: StreamStores,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start applying landed frames; returns the running query.

    `available_now` processes what has landed and stops (a scheduled run);
    otherwise the query keeps polling the landing folder.
    """
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = (
        reader.parquet(landing_path)
        .writeStream.foreachBatch(FrameApplier(stores))
        .option("checkpointLocation", stores.checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
