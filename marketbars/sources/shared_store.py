"""Stores whose tickers share files, for jobs that replace very many histories or do so very often.

A folder and a file per ticker suit readers of single tickers, but each of them
costs a writer some milliseconds, however short the history.  Here a write is
one folder with files of many tickers, sorted by ticker and date:
``<store>/write=<time>/part-*.parquet``.  The list in ``<store>/_tickers`` says
which writes brought which tickers, and a ticker's history is what its newest
write holds, so other tickers are neither read nor written when one is replaced.
A write is listed once it is complete: one that stopped halfway changes nothing.
"""

from __future__ import annotations

import posixpath
import time
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LISTED = "ticker string, write bigint"


def _list_path(path: str) -> str:
    return posixpath.join(path, "_tickers")


def start_shared_store(spark: SparkSession, path: str) -> None:
    """Make an empty store at `path` whose tickers will share files; one that exists stays as it is."""
    spark.createDataFrame([], LISTED).write.mode("ignore").parquet(_list_path(path))


def is_shared(spark: SparkSession, path: str) -> bool:
    place = spark._jvm.org.apache.hadoop.fs.Path(_list_path(path))
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)


def write_shared(df: DataFrame, path: str) -> None:
    """Replace the whole history of every ticker in `df`."""
    spark, number = df.sparkSession, time.time_ns()
    folder = posixpath.join(path, f"write={number}")
    df.repartition("ticker").sortWithinPartitions("ticker", "date").write.parquet(folder)
    written = spark.read.schema("ticker string").parquet(folder).distinct()
    written.withColumn("write", F.lit(number)).write.mode("append").parquet(_list_path(path))


def read_shared(spark: SparkSession, path: str, schema: T.StructType, tickers: Iterable[str] | None = None) -> DataFrame:
    """The newest history of every ticker, or of the named ones, with rows that mark a withdrawn one."""
    # The list comes first: the folders found after it hold all that it names.
    newest = spark.read.schema(LISTED).parquet(_list_path(path)).groupBy("ticker").agg(F.max("write").alias("write"))
    rows = _all_rows(spark, path, schema)
    if tickers is not None:
        rows = rows.where(F.col("ticker").isin(sorted(set(tickers))))
    return rows.join(newest, ["ticker", "write"], "left_semi").select(*schema.names)


def _all_rows(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(T.StructType([*schema.fields, T.StructField("write", T.LongType())])).parquet(path)


def gather_histories(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Copy the current histories into one new write, then empty the older writes.

    A stop in between costs nothing, since the emptied writes were replaced before.
    """
    rows = _all_rows(spark, path, schema)
    older = [row["write"] for row in rows.where(F.col("ticker").isNotNull()).select("write").distinct().collect()]
    write_shared(read_shared(spark, path, schema), path)
    # A folder is replaced by rows only; one without a ticker is in no list.
    emptied = spark.createDataFrame([(None, number) for number in older], LISTED)
    nothing = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema.fields if field.name != "ticker"]
    writer = emptied.select("ticker", *nothing, "write").coalesce(1).write.mode("overwrite")
    writer.option("partitionOverwriteMode", "dynamic").partitionBy("write").parquet(path)
