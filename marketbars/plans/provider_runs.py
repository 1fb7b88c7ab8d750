"""Runs that start with provider calls, and the repair of an indicator store that fell behind."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketbars.operators.indicators import gold_metrics
from marketbars.operators.refresh import validate_bars
from marketbars.operators.replies import reply_histories
from marketbars.plans.refresh import gold_targets, rebuild_gold
from marketbars.schema import BAR_COLUMNS, BAR_SCHEMA
from marketbars.sources.store import read_bars, read_gold, read_partitioned, write_gold, write_partitioned
from marketbars.sources.workspace import written_once


def call_report_path(raw_path: str) -> str:
    """Outcome per called ticker of the latest run, kept beside the raw store."""
    return posixpath.join(raw_path, "_call_report")


def store_replies(answered: DataFrame, raw_path: str) -> DataFrame:
    """Replace the stored history of every ticker whose newest answer is usable; returns the store.

    All provider columns are stored.  Bars stored without some of them read
    as NULL there.  Why a called ticker was not refreshed stands in
    ``_call_report`` beside the store.
    """
    spark = answered.sparkSession
    # Written once: checks, store and report must see the same histories.
    histories = reply_histories(answered)
    bars = written_once(histories.bars, "reply-histories")
    validate_bars(bars)
    extra = [field for field in bars.schema if field.name not in BAR_COLUMNS]
    write_partitioned(bars, raw_path, [*BAR_COLUMNS, *(field.name for field in extra)])
    histories.report.write.mode("overwrite").parquet(call_report_path(raw_path))
    return read_partitioned(spark, raw_path, T.StructType([*BAR_SCHEMA.fields, *extra]))


def analyse_replies(answered: DataFrame, raw_path: str, gold_path: str) -> DataFrame:
    """Store what the calls returned, then analyse the refreshed tickers and those never analysed."""
    spark = answered.sparkSession
    store_replies(answered, raw_path)
    report = spark.read.parquet(call_report_path(raw_path))
    refreshed = report.where(F.col("outcome") == "refreshed").select("ticker")
    rebuild_gold(spark, raw_path, gold_path, gold_targets(spark, raw_path, gold_path, refreshed))
    return read_gold(spark, gold_path)


def outdated_tickers(raw: DataFrame, gold: DataFrame) -> DataFrame:
    """Stored tickers whose saved indicators rest on other days, prices or volumes than the raw layer has."""
    values = F.struct(*[name for name in BAR_COLUMNS if name not in ("ticker", "date")])
    both = raw.select("ticker", "date", values.alias("stored")).join(
        gold.select("ticker", "date", values.alias("saved")), ["ticker", "date"], "full"
    )
    tickers = both.groupBy("ticker").agg(
        F.bool_or(F.col("stored").isNotNull()).alias("is_stored"),
        F.bool_or(~F.col("stored").eqNullSafe(F.col("saved"))).alias("differs"),
    )
    return tickers.where("is_stored AND differs").select("ticker")


def analyse_backlog(spark: SparkSession, raw_path: str, gold_path: str) -> DataFrame:
    """Analyse the outdated tickers again and leave all others as saved; returns the tickers redone.

    Whole tickers are replaced, so a run that stopped is completed by the next
    one, and a run with nothing to do writes nothing.
    """
    redone = written_once(outdated_tickers(read_bars(spark, raw_path), read_gold(spark, gold_path)), "outdated-tickers")
    write_gold(gold_metrics(read_bars(spark, raw_path).join(redone, "ticker", "left_semi")), gold_path)
    return redone
