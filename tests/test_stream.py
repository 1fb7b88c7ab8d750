"""The frame stream ends where a batch refresh over the same frames ends, in any landing order."""

from __future__ import annotations

import datetime as dt
import glob
import os
from itertools import permutations

from marketbars.operators import serving
from marketbars.operators.indicators import gold_metrics
from marketbars.operators.refresh import apply_refresh, plan_refresh
from marketbars.schema import BAR_SCHEMA, FEED_SCHEMA
from marketbars.sources import store
from marketbars.sources.workspace import shared_root
from marketbars.streaming.feed_stream import (
    FrameApplier,
    StreamStores,
    compact_frame_log,
    current_frames,
    initialise_stores,
    read_frame_log,
    read_snapshot,
    start_frame_stream,
)


def frame(fetch_id, ticker, fetched_min, n, close=10.0, conflict=False):
    fetched = dt.datetime(2025, 1, 1) + dt.timedelta(minutes=fetched_min)
    rows = []
    for i in range(n):
        c = close + i
        d = (dt.date(2024, 3, 1) + dt.timedelta(days=i)).isoformat()
        rows.append((fetch_id, ticker, d, c, c, c, c, c, 500.0, fetched, fetched))
    if conflict:
        first = list(rows[0])
        first[6] = first[6] + 1.0
        rows.append(tuple(first))
    return rows


def test_stream_matches_batch_refresh(spark, scratch_dir):
    base_rows = [("A", dt.date(2020, 1, 1 + i), 1.0, 1.0, 1.0, 1.0, 1) for i in range(3)]
    base_rows += [("K", dt.date(2020, 1, 1 + i), 2.0, 2.0, 2.0, 2.0, 2) for i in range(2)]
    base = spark.createDataFrame(base_rows, BAR_SCHEMA)
    base_path = os.path.join(scratch_dir, "base")
    base.write.parquet(base_path)

    # Made-up frames: the older A frame and the rejected B and C frames land last.
    first_wave = frame(2, "A", 20, 4) + frame(3, "B", 5, 3) + frame(5, "C", 1, 2)
    second_wave = frame(1, "A", 10, 5, close=50.0) + frame(4, "B", 30, 2, conflict=True) + frame(6, "C", 2, 2, conflict=True)

    stores = StreamStores(os.path.join(scratch_dir, "stream"), base_path)
    initialise_stores(spark, stores, base)
    landing = os.path.join(scratch_dir, "landing")
    spark.createDataFrame(first_wave, FEED_SCHEMA).repartition(2, "ticker", "fetch_id").write.parquet(landing)
    start_frame_stream(spark, landing, stores, max_files_per_trigger=1).awaitTermination()
    spark.createDataFrame(second_wave, FEED_SCHEMA).repartition(2, "ticker", "fetch_id").write.mode("append").parquet(landing)
    start_frame_stream(spark, landing, stores, max_files_per_trigger=1).awaitTermination()

    feed = spark.createDataFrame(first_wave + second_wave, FEED_SCHEMA)
    expected_bars = apply_refresh(base, plan_refresh(feed))
    got = sorted(map(tuple, store.read_bars(spark, stores.raw).collect()))
    assert got == sorted(map(tuple, expected_bars.collect()))
    assert {r[0] for r in got} == {"A", "K"}

    expected_gold = sorted(map(tuple, gold_metrics(expected_bars).collect()))
    assert sorted(map(tuple, store.read_gold(spark, stores.gold).collect())) == expected_gold
    snap = {r["ticker"]: r["last_close"] for r in read_snapshot(spark, stores.snapshot).collect()}
    expected_snap = {r["ticker"]: r["last_close"] for r in serving.latest_snapshot(gold_metrics(expected_bars)).collect()}
    assert snap == expected_snap
    assert not glob.glob(os.path.join(shared_root(spark), "marketbars-runs", "stream-batch-*"))

    compact_frame_log(spark, stores.frame_log)
    log = read_frame_log(spark, stores.frame_log)
    assert log.count() == log.select("ticker").distinct().count()
    current = {r["ticker"]: r["fetch_id"] for r in current_frames(log).collect()}
    assert current == {"A": 2, "B": 4, "C": 6}


def test_batch_run_again_after_a_stop_completes_every_store(spark, scratch_dir):
    base = spark.createDataFrame([("A", dt.date(2020, 1, 1), 1.0, 1.0, 1.0, 1.0, 1)], BAR_SCHEMA)
    base_path = os.path.join(scratch_dir, "base")
    base.write.parquet(base_path)
    stores = StreamStores(os.path.join(scratch_dir, "stream"), base_path)
    initialise_stores(spark, stores, base)
    batch = spark.createDataFrame(frame(2, "A", 20, 4) + frame(4, "B", 30, 2, conflict=True), FEED_SCHEMA)

    def state():
        tables = store.read_bars(spark, stores.raw), store.read_gold(spark, stores.gold), read_snapshot(spark, stores.snapshot)
        return [sorted(map(tuple, table.collect())) for table in tables] + [spark.read.parquet(stores.quarantine).count()]

    FrameApplier(stores)(batch, 0)
    whole = state()
    # Gold as it was before the batch, as if the batch had stopped ahead of it.
    store.write_gold(gold_metrics(base), stores.gold)
    FrameApplier(stores)(batch, 0)
    assert state() == whole


def test_any_landing_order_gives_the_batch_result(spark, scratch_dir):
    """A ticker for each order in which a good, a rejected and an undated frame can be called and can land."""
    landings: list[list] = [[], [], []]
    kinds = ["good", "rejected", "undated"]
    orders = [(called, landed) for called in permutations(kinds) for landed in permutations(kinds)]
    for number, (called, landed) in enumerate(orders):
        for batch, kind in enumerate(landed):
            # Made up for the test: every third frame has no readable date, every third contradicts itself.
            rows = frame(number * 3 + called.index(kind), f"T{number}", called.index(kind), 2, close=5.0 + batch, conflict=kind == "rejected")
            landings[batch] += [(*row[:2], "n/a", *row[3:]) for row in rows] if kind == "undated" else rows
    base = spark.createDataFrame([(f"T{i}", dt.date(2020, 1, 1), 1.0, 1.0, 1.0, 1.0, 1) for i in range(0, len(orders), 2)], BAR_SCHEMA)
    base = base.coalesce(1)
    stores = StreamStores(os.path.join(scratch_dir, "stream"), os.path.join(scratch_dir, "base"))
    base.write.parquet(stores.base)
    initialise_stores(spark, stores, base)
    for batch, rows in enumerate(landings):
        FrameApplier(stores)(spark.createDataFrame(rows, FEED_SCHEMA).coalesce(2), batch)
    expected = apply_refresh(base, plan_refresh(spark.createDataFrame(sum(landings, []), FEED_SCHEMA)))
    got = sorted(map(tuple, store.read_bars(spark, stores.raw).collect()))
    assert got == sorted(map(tuple, expected.collect()))
    assert sorted(map(tuple, store.read_gold(spark, stores.gold).select("ticker", "date").collect())) == [row[:2] for row in got]
