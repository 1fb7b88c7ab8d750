"""Ticker-partitioned Parquet stores for raw bars (Bronze) and indicators (Gold).

Layout: ``<store>/ticker=<symbol>/part-*.parquet``.  Each write replaces
only the ticker partitions present in the written data (dynamic partition
overwrite), so one ticker can be refreshed without touching the others,
and an empty write leaves the store as it is.  Data is hash-partitioned on
the ticker and sorted by date before writing, which gives exactly one
date-sorted file per ticker and never funnels the table into one task.

Reads use a declared schema, so symbols such as ``000123.SZ`` or ``0700``
stay text instead of being inferred as numbers.  A read of named tickers
opens their folders only, however many others the store has.

A store has as many folders and files as tickers, so what each of them costs
counts most.  Their list is made by a few tasks per core, not by one task per
folder, and on a local disk files come without Hadoop's checksum files beside
them (Parquet pages have checksums of their own).  Writes are dealt to a fixed
number of tasks: adaptive execution would merge them by their bytes and leave
many tickers with few rows each to a single task.

A row without a date is no bar: it marks a ticker whose history was
withdrawn, since a partition can only be replaced by rows.  Readers skip it.

A store begun with `start_shared_store` keeps many tickers in each file instead
(see `shared_store`); the functions here read and write both kinds.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketbars.schema import BAR_COLUMNS, BAR_SCHEMA, GOLD_COLUMNS, GOLD_SCHEMA
from marketbars.sources.shared_store import is_shared, read_shared, write_shared

LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
# Has an effect on paths of the local file system only.
PLAIN_LOCAL_FILES = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


@contextmanager
def few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """Folders of a table opened inside the block are listed by four tasks per core, unless the session allows fewer."""
    before = spark.conf.get(LISTING_TASKS)
    spark.conf.set(LISTING_TASKS, min(int(before), 4 * spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set(LISTING_TASKS, before)


def _store_schema(schema: T.StructType) -> T.StructType:
    """The schema as stored: data columns first, the partition column last."""
    data = [f for f in schema.fields if f.name != "ticker"]
    return T.StructType([*data, T.StructField("ticker", T.StringType())])


def _by_ticker(df: DataFrame, columns: list[str]) -> DataFrame:
    """Whole tickers sorted by date, in at least four tasks per core."""
    spark = df.sparkSession
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 4 * spark.sparkContext.defaultParallelism)
    return df.select(*columns).repartition(tasks, "ticker").sortWithinPartitions("ticker", "date")


def write_partitioned(df: DataFrame, path: str, columns: list[str]) -> None:
    """Replace the ticker partitions present in `df`, one date-sorted file each."""
    if is_shared(df.sparkSession, path):
        write_shared(df.select(*columns), path)
        return
    (
        _by_ticker(df, columns)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .options(**PLAIN_LOCAL_FILES)
        .partitionBy("ticker")
        .parquet(path)
    )


def append_partitioned(df: DataFrame, path: str, columns: list[str]) -> None:
    """Add rows to the ticker partitions present in `df`, one new sorted file each."""
    if is_shared(df.sparkSession, path):
        added = df.select(*columns)
        before = read_partitioned(df.sparkSession, path, added.schema)
        write_shared(before.join(added.select("ticker"), "ticker", "left_semi").unionByName(added), path)
        return
    (
        _by_ticker(df, columns)
        .write.mode("append")
        .options(**PLAIN_LOCAL_FILES)
        .partitionBy("ticker")
        .parquet(path)
    )


def read_partitioned(
    spark: SparkSession, path: str, schema: T.StructType, tickers: Iterable[str] | None = None
) -> DataFrame:
    """Read a store; an absent store reads as an empty table, not an error."""
    if is_shared(spark, path):
        return read_shared(spark, path, schema, tickers).where(F.col("date").isNotNull())
    folders = [path] if tickers is None else _ticker_folders(spark, path, tickers)
    try:
        if not folders:
            return spark.createDataFrame([], schema)
        with few_listing_tasks(spark):
            df = spark.read.schema(_store_schema(schema)).option("basePath", path).parquet(*folders)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err.getCondition() or err):
            raise
        return spark.createDataFrame([], schema)
    return df.where(F.col("date").isNotNull()).select(*[f.name for f in schema.fields])


def _ticker_folders(spark: SparkSession, path: str, tickers: Iterable[str]) -> list[str]:
    """The existing partition folders of the named tickers."""
    jvm, conf = spark._jvm, spark._jsc.hadoopConfiguration()
    escaped = jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.escapePathName
    folders = [posixpath.join(path, f"ticker={escaped(ticker)}") for ticker in sorted(set(tickers)) if ticker]
    places = [jvm.org.apache.hadoop.fs.Path(folder) for folder in folders]
    return [folder for folder, place in zip(folders, places, strict=True) if place.getFileSystem(conf).exists(place)]


def withdrawn(tickers: DataFrame) -> DataFrame:
    """Rows that, once written, leave these tickers without any history."""
    return tickers.select("ticker").distinct().withColumn("date", F.lit(None).cast("date"))


def write_bars(bars: DataFrame, path: str) -> None:
    """Bronze write: replace the whole history of every ticker in `bars`."""
    write_partitioned(bars, path, BAR_COLUMNS)


def read_bars(spark: SparkSession, path: str, tickers: Iterable[str] | None = None) -> DataFrame:
    """Bronze scan, optionally of some tickers' folders only."""
    return read_partitioned(spark, path, BAR_SCHEMA, tickers)


def write_gold(gold: DataFrame, path: str) -> None:
    """Gold write: replace each written ticker's indicators with one sorted file."""
    write_partitioned(gold, path, GOLD_COLUMNS)


def read_gold(spark: SparkSession, path: str, tickers: Iterable[str] | None = None) -> DataFrame:
    """Gold scan, optionally of some tickers' folders only."""
    return read_partitioned(spark, path, GOLD_SCHEMA, tickers)


def scan_ticker(store: DataFrame, ticker: str) -> DataFrame:
    """Rows of one ticker, compared byte for byte (case and marks matter)."""
    return store.where(F.col("ticker") == F.lit(ticker))


def list_tickers(store: DataFrame) -> DataFrame:
    """Catalogue of distinct tickers that have stored rows."""
    return store.select("ticker").distinct()
