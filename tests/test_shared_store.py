"""Stores whose tickers share files hold the same histories as stores with a folder per ticker."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from marketbars.operators.indicators import gold_metrics
from marketbars.schema import BAR_COLUMNS, BAR_SCHEMA
from marketbars.sources import store
from marketbars.sources.shared_store import gather_histories, start_shared_store, write_shared
from marketbars.streaming.feed_stream import StreamStores, initialise_stores


def bars(spark, tickers, close, days=2):
    rows = [(t, dt.date(2024, 1, 1 + i), close, close, close, close, 1) for t in tickers for i in range(days)]
    return spark.createDataFrame(rows, BAR_SCHEMA)


def closes(df):
    return sorted((row["ticker"], row["date"].day, row["close"]) for row in df.collect())


def test_writes_replace_whole_tickers_in_both_kinds_of_store(spark, scratch_dir):
    shared, folders = os.path.join(scratch_dir, "shared"), os.path.join(scratch_dir, "folders")
    start_shared_store(spark, shared)
    assert store.read_bars(spark, shared).count() == 0
    for path in (shared, folders):
        store.write_bars(bars(spark, ["A", "a", "007", "^X=F"], 1.0, days=3), path)
        store.write_bars(bars(spark, ["a", "N"], 2.0), path)
        store.write_bars(store.withdrawn(bars(spark, ["007"], 0.0)).select("*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in BAR_SCHEMA.fields[2:]]), path)
        store.append_partitioned(bars(spark, ["N"], 3.0, days=1).withColumn("date", F.lit(dt.date(2024, 1, 9))), path, BAR_COLUMNS)
    expected = closes(store.read_bars(spark, folders))
    assert closes(store.read_bars(spark, shared)) == expected
    assert closes(store.read_bars(spark, shared, ["a", "none"])) == [row for row in expected if row[0] == "a"]
    start_shared_store(spark, shared)
    gather_histories(spark, shared, BAR_SCHEMA)
    assert closes(store.read_bars(spark, shared)) == expected
    assert spark.read.parquet(shared).where("date IS NOT NULL").count() == len(expected)


def test_a_write_that_stopped_before_it_was_listed_changes_nothing(spark, scratch_dir):
    path = os.path.join(scratch_dir, "raw")
    start_shared_store(spark, path)
    write_shared(bars(spark, ["A", "B"], 1.0), path)
    before = closes(store.read_bars(spark, path))
    bars(spark, ["A"], 5.0).write.parquet(os.path.join(path, "write=9000000000000000000"))
    assert closes(store.read_bars(spark, path)) == before


def test_files_of_a_stream_do_not_grow_with_its_tickers(spark, scratch_dir):
    stores = StreamStores(os.path.join(scratch_dir, "stream"), os.path.join(scratch_dir, "base"))
    initialise_stores(spark, stores, bars(spark, [f"T{i}" for i in range(300)], 1.0))
    for path in (stores.raw, stores.gold):
        assert len(glob.glob(os.path.join(path, "**", "*.parquet"), recursive=True)) < 50
    assert store.read_gold(spark, stores.gold).count() == 600
