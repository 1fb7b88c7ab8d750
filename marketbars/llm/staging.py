"""Intermediate tables in the shared run folder, and running totals over a whole table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketbars.sources.workspace import new_run_dir


def saved(df: DataFrame, label: str) -> DataFrame:
    """`df` written once to a fresh folder all executors share, and read back.

    Later stages then neither repeat the work nor depend on the executors that
    did it, and the planner knows the table's real size when it picks a join.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def running_totals(df: DataFrame, order: list[str], values: dict[str, Column], label: str) -> DataFrame:
    """Add, per entry of `values`, the sum over all rows that come earlier in `order`.

    The rows are range-partitioned and sorted inside their partitions only; what
    comes before a partition is summed from one row per partition.  No task
    holds more than a partition.  `order` should tell any two rows apart; rows
    that tie come in any order among themselves.
    """
    dealt = saved(df.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()), label)
    earlier_parts = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        dealt.groupBy("_part")
        .agg(*[F.sum(value).alias(f"_{name}") for name, value in values.items()])
        .select("_part", *[F.coalesce(F.sum(f"_{name}").over(earlier_parts), F.lit(0)).alias(f"_{name}") for name in values])
    )
    earlier_rows = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    within = dealt.select("*", *[F.coalesce(F.sum(value).over(earlier_rows), F.lit(0)).alias(name) for name, value in values.items()])
    return within.join(starts, "_part").select(
        *df.columns, *[(F.col(name) + F.col(f"_{name}")).alias(name) for name in values]
    )
