"""Storage behaviour: cold start, reruns, one-ticker refresh, empty refresh, awkward symbols, layout."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from marketbars.operators.indicators import gold_metrics
from marketbars.plans import refresh as runs
from marketbars.schema import BAR_COLUMNS, BAR_SCHEMA, FEED_SCHEMA
from marketbars.sources import notes, store, workspace

T0 = dt.datetime(2025, 1, 1)
AWKWARD = ["0700", "^IDX", "A-B", "FX=X", "000123.SZ", "abc", "ABC", "B.L"]


def bars(spark, spec: dict[str, int], start=dt.date(2024, 1, 1), close=10.0):
    rows = []
    for ticker, n in spec.items():
        for i in range(n):
            c = close + i
            rows.append((ticker, start + dt.timedelta(days=i), c, c, c, c, 100 + i))
    return spark.createDataFrame(rows, BAR_SCHEMA)


def feed_frame(spark, ticker, n, fetch_id=1, start=dt.date(2024, 6, 1)):
    rows = []
    for i in range(n):
        c = 50.0 + i
        d = (start + dt.timedelta(days=i)).isoformat()
        rows.append((fetch_id, ticker, d, c, c, c, c, c, 1000.0, T0, T0))
    return spark.createDataFrame(rows, FEED_SCHEMA)


def test_absent_store_reads_empty(spark, scratch_dir):
    missing = os.path.join(scratch_dir, "nothing")
    assert store.read_bars(spark, missing).count() == 0
    assert store.list_tickers(store.read_gold(spark, missing)).count() == 0


def test_awkward_symbols_round_trip_as_text(spark, scratch_dir):
    path = os.path.join(scratch_dir, "raw")
    store.write_bars(bars(spark, {t: 3 for t in AWKWARD}), path)
    got = sorted(r["ticker"] for r in store.list_tickers(store.read_bars(spark, path)).collect())
    assert got == sorted(AWKWARD)
    assert store.read_bars(spark, path, tickers=["0700"]).count() == 3
    assert store.read_bars(spark, path).schema["ticker"].dataType.typeName() == "string"


def test_named_tickers_are_read_from_their_own_folders(spark, scratch_dir):
    path = os.path.join(scratch_dir, "raw")
    store.write_bars(bars(spark, {t: 3 for t in AWKWARD}), path)
    some = store.read_bars(spark, path, ["FX=X", "^IDX", "NONE"])
    assert {r["ticker"] for r in some.collect()} == {"FX=X", "^IDX"}
    assert len({os.path.dirname(file) for file in some.inputFiles()}) == 2
    assert store.read_bars(spark, path, ["NONE"]).count() == store.read_bars(spark, path, []).count() == 0


def test_many_short_histories_are_written_by_several_tasks(spark, scratch_dir):
    short = bars(spark, {f"T{i}": 1 for i in range(64)})
    for write in (store.write_partitioned, store.append_partitioned):
        path = os.path.join(scratch_dir, write.__name__)
        write(short, path, BAR_COLUMNS)
        files = [os.path.basename(file) for file in glob.glob(os.path.join(path, "ticker=*", "*.parquet"))]
        assert len(files) == 64
        # A file's name holds the number of the task that wrote it.
        assert len({name.split("-")[1] for name in files}) > 8


def test_withdrawn_history_reads_as_none(spark, scratch_dir):
    path = os.path.join(scratch_dir, "raw")
    both = bars(spark, {"A": 3, "B": 2})
    store.write_bars(both, path)
    gone = store.withdrawn(both.where("ticker = 'A'"))
    store.write_bars(both.limit(0).unionByName(gone, allowMissingColumns=True), path)
    assert [r["ticker"] for r in store.list_tickers(store.read_bars(spark, path)).collect()] == ["B"]


def test_refresh_replaces_one_ticker_and_keeps_others(spark, scratch_dir):
    raw, gold = os.path.join(scratch_dir, "raw"), os.path.join(scratch_dir, "gold")
    runs.import_store(bars(spark, {"A": 30, "B": 20}), raw)
    before_b = sorted(tuple(r) for r in store.read_bars(spark, raw, ["B"]).collect())
    run_folders = os.path.join(workspace.shared_root(spark), "marketbars-runs", "refresh-*")
    before = set(glob.glob(run_folders))
    runs.refresh(spark, feed_frame(spark, "A", 5), raw, gold)
    assert set(glob.glob(run_folders)) == before
    a = store.read_bars(spark, raw, ["A"]).collect()
    assert len(a) == 5 and min(r["date"] for r in a) == dt.date(2024, 6, 1)
    assert sorted(tuple(r) for r in store.read_bars(spark, raw, ["B"]).collect()) == before_b
    # Gold exists for the refreshed ticker and for the stored one that had none.
    assert {r["ticker"] for r in store.read_gold(spark, gold).select("ticker").distinct().collect()} == {"A", "B"}


def test_empty_refresh_keeps_store(spark, scratch_dir):
    raw, gold = os.path.join(scratch_dir, "raw"), os.path.join(scratch_dir, "gold")
    runs.import_store(bars(spark, {"A": 10}), raw)
    runs.refresh(spark, spark.createDataFrame([], FEED_SCHEMA), raw, gold)
    assert store.read_bars(spark, raw).count() == 10


def test_rerun_gives_same_tables(spark, scratch_dir):
    raw, gold = os.path.join(scratch_dir, "raw"), os.path.join(scratch_dir, "gold")
    runs.import_store(bars(spark, {"A": 30, "K": 12}), raw)
    feed = feed_frame(spark, "A", 40).unionByName(feed_frame(spark, "N", 3, fetch_id=2))
    runs.refresh(spark, feed, raw, gold)
    first = (sorted(map(tuple, store.read_bars(spark, raw).collect())), sorted(map(tuple, store.read_gold(spark, gold).collect())))
    runs.refresh(spark, feed, raw, gold)
    second = (sorted(map(tuple, store.read_bars(spark, raw).collect())), sorted(map(tuple, store.read_gold(spark, gold).collect())))
    assert first == second


def test_cold_start_builds_both_stores(spark, scratch_dir):
    raw, gold = os.path.join(scratch_dir, "raw"), os.path.join(scratch_dir, "gold")
    runs.refresh(spark, feed_frame(spark, "A", 7), raw, gold)
    assert store.read_bars(spark, raw).count() == 7
    assert store.read_gold(spark, gold).count() == 7


def test_gold_layout_one_sorted_file_per_ticker(spark, scratch_dir):
    path = os.path.join(scratch_dir, "gold")
    store.write_gold(gold_metrics(bars(spark, {"A": 50, "B": 40, "^C": 30}).repartition(5)), path)
    for part in glob.glob(os.path.join(path, "ticker=*")):
        files = glob.glob(os.path.join(part, "*.parquet"))
        assert len(files) == 1, part
        dates = pq.read_table(files[0]).column("date").to_pylist()
        assert dates == sorted(dates)


def test_resume_skips_finished_batches(spark, scratch_dir):
    raw, gold = os.path.join(scratch_dir, "raw"), os.path.join(scratch_dir, "gold")
    feed = feed_frame(spark, "A", 5).unionByName(feed_frame(spark, "B", 4, fetch_id=2))
    out = runs.refresh(spark, feed, raw, gold, run_id="r1", batches=3)
    assert out.batches_run == [0, 1, 2]
    again = runs.refresh(spark, feed, raw, gold, run_id="r1", batches=3)
    assert again.batches_run == []
    assert store.read_gold(spark, gold).count() == 9


def test_incremental_gold_equals_full_recompute(spark, scratch_dir):
    raw, gold = os.path.join(scratch_dir, "raw"), os.path.join(scratch_dir, "gold")
    full = bars(spark, {"A": 260, "B": 30})
    old = full.where("date < date'2024-08-01'")
    new = full.where("date >= date'2024-08-01'")
    runs.import_store(old, raw)
    store.write_gold(gold_metrics(old), gold)
    runs.incremental_gold(spark, new, raw, gold)
    got = sorted(map(tuple, store.read_gold(spark, gold).collect()))
    expected = sorted(map(tuple, gold_metrics(full).collect()))
    assert len(got) == len(expected)
    for g, e in zip(got, expected):
        assert g[:7] == e[:7]
        assert all((x is None and y is None) or abs(x - y) < 1e-9 * max(1, abs(y)) for x, y in zip(g[7:], e[7:]))


def test_manual_refresh_reports_empty_and_rejected(spark, scratch_dir):
    raw, gold = os.path.join(scratch_dir, "raw"), os.path.join(scratch_dir, "gold")
    runs.import_store(bars(spark, {"A": 10, "R": 4, "Q": 3}), raw)
    store.write_gold(gold_metrics(store.read_bars(spark, raw)), gold)
    bad = feed_frame(spark, "R", 2, fetch_id=9)
    bad = bad.unionByName(bad.withColumn("close", F.col("close") + 1))
    feed = feed_frame(spark, "A", 3).unionByName(bad)
    runs.refresh_tickers(spark, feed, raw, gold, ["A", "R", "NONE"])
    report = {r["ticker"]: (r["outcome"], r["bars_before"], r["bars_after"]) for r in runs.read_report(spark, raw).collect()}
    assert report == {"A": ("refreshed", 10, 3), "R": ("rejected", 4, 4), "NONE": ("empty", 0, 0)}
    assert store.read_bars(spark, raw, ["R"]).count() == 4
    assert store.read_bars(spark, raw, ["Q"]).count() == 3


def test_one_ticker_run_keeps_the_notes_of_others(spark, scratch_dir):
    raw, gold = os.path.join(scratch_dir, "raw"), os.path.join(scratch_dir, "gold")
    runs.import_store(bars(spark, {"A": 10, "R": 4, "S": 2}), raw)
    bad = feed_frame(spark, "R", 2, fetch_id=9)
    feed = feed_frame(spark, "A", 3).unionByName(bad).unionByName(bad.withColumn("close", F.col("close") + 1))
    runs.refresh(spark, feed, raw, gold)
    quarantined = notes.read_notes(spark, runs.quarantine_path(raw)).count()
    runs.refresh_tickers(spark, feed, raw, gold, ["A", "S"])
    assert [r["ticker"] for r in notes.read_notes(spark, runs.rejected_path(raw)).collect()] == ["R"]
    assert notes.read_notes(spark, runs.quarantine_path(raw)).count() == quarantined > 0
    report = {r["ticker"]: (r["outcome"], r["bars_before"]) for r in runs.read_report(spark, raw).collect()}
    assert report == {"A": ("refreshed", 3), "R": ("rejected", 4), "S": ("empty", 2)}


def test_report_survives_a_stop_in_the_first_batch(spark, scratch_dir, monkeypatch):
    raw, gold = os.path.join(scratch_dir, "raw"), os.path.join(scratch_dir, "gold")
    runs.import_store(bars(spark, {"A": 10}), raw)
    with monkeypatch.context() as stopped:
        stopped.setattr(runs, "write_gold", lambda *args: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            runs.refresh(spark, feed_frame(spark, "A", 3), raw, gold, run_id="r")
    runs.refresh(spark, feed_frame(spark, "A", 3), raw, gold, run_id="r")
    assert [tuple(r) for r in runs.read_report(spark, raw).collect()] == [("A", "refreshed", 10, 3)]
    assert store.read_gold(spark, gold).count() == 3


# Every lasting write of a run with two batches: the report, bars and Gold of each batch, both notes, and the journal.
WRITES = ["write_notes", "record_batch", *["write_bars", "write_gold", "record_batch"] * 2, "write_notes", "write_notes", "record_batch"]


def everything(spark, raw, gold):
    """Both stores and all notes of a run, but for the time of writing."""
    tables = [store.read_bars(spark, raw), store.read_gold(spark, gold), runs.read_report(spark, raw)]
    tables += [notes.read_notes(spark, path(raw)) for path in (runs.rejected_path, runs.quarantine_path)]
    return [sorted(map(str, table.collect())) for table in tables]


def test_a_run_stopped_after_any_write_is_completed(spark, scratch_dir, monkeypatch):
    feed = feed_frame(spark, "A", 3).unionByName(feed_frame(spark, "B", 4, fetch_id=2)).unionByName(feed_frame(spark, "D", 2, fetch_id=3))
    bad = feed_frame(spark, "R", 2, fetch_id=9)
    feed = feed.unionByName(bad).unionByName(bad.withColumn("close", F.col("close") + 1)).coalesce(2).cache()
    stored = bars(spark, {"A": 5, "C": 3, "R": 2}).coalesce(2).cache()

    def run(stop: int | None) -> list:
        raw, gold = (os.path.join(scratch_dir, f"{name}-{stop}") for name in ("raw", "gold"))
        runs.import_store(stored, raw)
        written = []
        if stop is not None:
            with monkeypatch.context() as stopped:
                for name in set(WRITES):

                    def write(*args, _write=getattr(runs, name), _name=name):
                        _write(*args)
                        written.append(_name)
                        if len(written) > stop:
                            raise KeyboardInterrupt

                    stopped.setattr(runs, name, write)
                with pytest.raises(KeyboardInterrupt):
                    runs.refresh(spark, feed, raw, gold, run_id="r", batches=2)
            assert written == WRITES[: stop + 1]
        # Every other run is resumed with another number of batches.
        runs.refresh(spark, feed, raw, gold, run_id="r", batches=2 if stop is None else 2 + stop % 2)
        return everything(spark, raw, gold)

    whole = run(None)
    assert [len(table) for table in whole] == [14, 14, 5, 1, 4]
    for stop in range(len(WRITES)):
        assert run(stop) == whole, f"stopped after {WRITES[: stop + 1]}"


def test_a_named_run_stopped_while_it_notes_keeps_the_notes_of_others(spark, scratch_dir):
    path = os.path.join(scratch_dir, "_notes")
    assert notes.read_notes(spark, path) is None
    notes.write_notes(spark.range(2), path)
    # As left by a writer that stopped: a newer folder without a mark of success.
    spark.range(5).write.parquet(os.path.join(path, "notes-9"))
    os.remove(os.path.join(path, "notes-9", "_SUCCESS"))
    assert notes.read_notes(spark, path).count() == 2


def test_tables_of_lazy_results_can_be_removed(spark):
    workspace.remove_kept_tables(spark)
    table = workspace.written_once(spark.range(3), "lazy")
    folder = os.path.dirname(table.inputFiles()[0].removeprefix("file://"))
    assert os.path.isdir(folder)
    assert workspace.remove_kept_tables(spark) == 1 and not os.path.exists(folder)
    assert workspace.remove_kept_tables(spark) == 0


def test_next_run_adds_gold_that_a_stopped_run_left_out(spark, scratch_dir):
    raw, gold = os.path.join(scratch_dir, "raw"), os.path.join(scratch_dir, "gold")
    old, new = bars(spark, {"A": 30}), bars(spark, {"A": 4}, start=dt.date(2024, 3, 1), close=50.0)
    runs.import_store(old, raw)
    store.write_gold(gold_metrics(old), gold)
    # As left by a run that stored its bars and then stopped.
    store.append_partitioned(new, raw, BAR_COLUMNS)
    runs.incremental_gold(spark, new.limit(0), raw, gold)
    got = store.read_gold(spark, gold).orderBy("date").collect()
    want = gold_metrics(old.unionByName(new)).orderBy("date").collect()
    assert [(r["date"], r["sma_50"]) for r in got] == [(r["date"], pytest.approx(r["sma_50"])) for r in want]


def test_validate_bars_rejects_repeated_or_null_days(spark):
    from marketbars.operators.refresh import validate_bars

    good = bars(spark, {"A": 3})
    validate_bars(good)
    with pytest.raises(ValueError):
        validate_bars(good.unionByName(good.limit(1)))
    with pytest.raises(ValueError):
        validate_bars(spark.createDataFrame([("A", None, 1.0, 1.0, 1.0, 1.0, 1)], BAR_SCHEMA))


def test_newest_frame_without_dates_keeps_stored_rows(spark, scratch_dir):
    raw, gold = os.path.join(scratch_dir, "raw"), os.path.join(scratch_dir, "gold")
    runs.import_store(bars(spark, {"A": 6}), raw)
    # Made-up frame whose every date text is unparseable.
    rows = [(5, "A", text, 1.0, 1.0, 1.0, 1.0, 1.0, 10.0, T0, T0) for text in ("N/A", "", None)]
    runs.refresh(spark, spark.createDataFrame(rows, FEED_SCHEMA), raw, gold)
    assert store.read_bars(spark, raw, ["A"]).count() == 6
    report = {r["ticker"]: r["outcome"] for r in runs.read_report(spark, raw).collect()}
    assert report == {"A": "kept"}


def test_run_folders_live_under_the_shared_checkpoint_folder(spark):
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir")
    assert workspace.shared_root(spark) == root
    first = workspace.new_run_dir(spark, "refresh")
    second = workspace.new_run_dir(spark, "refresh")
    assert first.startswith(root) and second.startswith(root) and first != second


class _Conf(dict):
    def get(self, key, default=None):
        return super().get(key, default)


class _Context:
    """Stand-in for a SparkContext of a cluster session with no checkpoint folder set."""

    applicationId = "app-cluster"
    master = "yarn"

    def getConf(self):
        return _Conf()

    def getCheckpointDir(self):
        return None


class _Session:
    sparkContext = _Context()


def test_cluster_session_without_checkpoint_folder_is_refused():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        workspace.shared_root(_Session())


def test_batched_refresh_builds_gold_for_stored_tickers_in_every_batch(spark, scratch_dir):
    raw, gold = os.path.join(scratch_dir, "raw"), os.path.join(scratch_dir, "gold")
    stored = bars(spark, {t: 3 for t in ["P", "Q", "R", "S", "T", "U"]})
    runs.import_store(stored, raw)
    store.write_gold(gold_metrics(stored.where("ticker = 'P'")), gold)
    out = runs.refresh(spark, feed_frame(spark, "V", 4), raw, gold, run_id="b1", batches=4)
    assert out.batches_run == [0, 1, 2, 3]
    counts = {r["ticker"]: r["count"] for r in store.read_gold(spark, gold).groupBy("ticker").count().collect()}
    assert counts == {"P": 3, "Q": 3, "R": 3, "S": 3, "T": 3, "U": 3, "V": 4}
    batches = {r["b"] for r in spark.createDataFrame([(t,) for t in counts], "ticker string").select(runs.ticker_batch(4).alias("b")).collect()}
    assert len(batches) > 1


def test_many_folders_are_listed_by_few_tasks(spark, scratch_dir):
    path = os.path.join(scratch_dir, "raw")
    store.write_bars(bars(spark, {f"T{i}": 1 for i in range(70)}), path)
    setting = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(setting)
    spark.sparkContext.setJobGroup("listing", "opening a store")
    try:
        opened = store.read_bars(spark, path)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    stages = [stage for job in tracker.getJobIdsForGroup("listing") for stage in tracker.getJobInfo(job).stageIds]
    assert 0 < sum(tracker.getStageInfo(stage).numTasks for stage in stages) <= 4 * spark.sparkContext.defaultParallelism
    assert spark.conf.get(setting) == before
    assert opened.count() == 70
