"""Feed bookkeeping checked against brute-force versions on small made-up frames."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import pytest

from pyspark.sql import Row

from marketbars.operators import feed, requests
from marketbars.operators.refresh import plan_refresh, refresh_diff, refresh_report
from marketbars.schema import BAR_SCHEMA, FEED_SCHEMA, REQUEST_SCHEMA

NAN = float("nan")


def ts(minutes: int) -> dt.datetime:
    return dt.datetime(2025, 1, 1) + dt.timedelta(minutes=minutes)


def frame_rows(fetch_id, ticker, fetched, landed, dates, close=10.0):
    return [(fetch_id, ticker, d, close, close, close, close, close, 100.0, ts(fetched), ts(landed)) for d in dates]


@pytest.mark.parametrize("chunk", ["day", "hour"])
def test_late_fetch_report_matches_pairwise_definition(spark, chunk):
    rnd = random.Random(3)
    rows, frames = [], []
    for fid in range(1, 40):
        ticker = rnd.choice(["A", "B", "C"])
        # Landing times spread over several days, so the report crosses chunks.
        fetched, landed = rnd.randint(0, 30) * 170, rnd.randint(0, 30) * 170
        n = rnd.randint(1, 3)
        frames.append((fid, ticker, fetched, landed, n))
        rows += frame_rows(fid, ticker, fetched, landed, [f"2024-01-0{i + 1}" for i in range(n)])
    got = {r["fetch_id"]: (r["rows"], r["newer_fetch_id"]) for r in feed.late_fetch_report(spark.createDataFrame(rows, FEED_SCHEMA), chunk).collect()}
    expected = {}
    for a, b in itertools.permutations(frames, 2):
        newer = (b[2], b[0]) > (a[2], a[0])
        if a[1] == b[1] and newer and b[3] < a[3]:
            best = expected.get(a[0], (a[4], None))[1]
            cand = (b[2], b[0])
            if best is None or cand > best:
                expected[a[0]] = (a[4], cand)
    assert got == {k: (n, c[1]) for k, (n, c) in expected.items()}


def test_newest_fetch_ignores_landing_time_and_breaks_ties_by_id(spark):
    rows = (
        frame_rows(1, "A", 10, 50, ["2024-01-01", "2024-01-02"])
        + frame_rows(2, "A", 20, 5, ["2024-01-02"], close=11.0)
        + frame_rows(3, "A", 20, 6, ["2024-01-03"], close=12.0)
    )
    out = feed.latest_fetch_bars(spark.createDataFrame(rows, FEED_SCHEMA)).collect()
    assert {(r["fetch_id"], r["date"].isoformat()) for r in out} == {(3, "2024-01-03")}


def test_identical_rows_once_conflicts_reject_the_ticker(spark):
    a = frame_rows(1, "A", 10, 10, ["2024-01-01", "2024-01-01", "2024-01-02"])
    b = frame_rows(2, "B", 10, 10, ["2024-01-01"]) + frame_rows(2, "B", 10, 10, ["2024-01-01"], close=99.0)
    bad_date = frame_rows(1, "A", 10, 10, ["N/A"])
    df = spark.createDataFrame(a + b + bad_date, FEED_SCHEMA)
    plan = plan_refresh(df)
    assert sorted((r["ticker"], r["date"].isoformat()) for r in plan.bars.collect()) == [
        ("A", "2024-01-01"),
        ("A", "2024-01-02"),
    ]
    assert [r["ticker"] for r in plan.rejected.collect()] == ["B"]
    q = feed.feed_quarantine(df).collect()
    assert sorted((r["ticker"], r["reason"]) for r in q) == [("A", "bad_date"), ("B", "conflict"), ("B", "conflict")]


def test_plan_is_the_same_when_only_shared_days_are_compared(spark):
    # Made-up frames: copies, a conflict, undated rows, and two calls of C under one id that disagree on a day.
    rows = frame_rows(1, "A", 10, 10, ["2024-01-01", "2024-01-01", "2024-01-02", "N/A"], close=NAN)
    rows += frame_rows(2, "B", 10, 10, ["2024-01-01", "2024-01-02"]) + frame_rows(2, "B", 10, 10, ["2024-01-01"], close=99.0)
    rows += frame_rows(3, "C", 10, 10, ["2024-01-01"]) + frame_rows(3, "C", 20, 20, ["2024-01-01"], close=99.0)
    rows += frame_rows(4, "D", 10, 10, ["2024-01-03", "2024-01-01"]) + frame_rows(5, "E", 10, 10, [None])
    df = spark.createDataFrame(rows, FEED_SCHEMA)
    one, other = plan_refresh(df), plan_refresh(df, frames=feed.frame_catalog(df))
    for name in one._fields:
        a, b = getattr(one, name), getattr(other, name)
        assert a.columns == b.columns or name == "raw"
        assert sorted(map(str, a.collect())) == sorted(map(str, b.select(a.columns).collect())), name
    assert sorted(r["ticker"] for r in other.rejected.collect()) == ["B", "C"]


def test_nan_equals_nan_for_conflicts_and_repeats(spark):
    rows = frame_rows(1, "A", 10, 10, ["2024-01-01"], close=NAN) * 2
    df = spark.createDataFrame(rows, FEED_SCHEMA)
    assert feed.feed_quarantine(df).count() == 0
    summary = feed.fetch_summary(df).first()
    assert (summary["rows"], summary["repeats"], summary["null_closes"]) == (2, 1, 2)


def test_summary_counts_repeats_with_and_without_a_date(spark):
    # Made-up frame: one dated and one undated row come three times, one day has two different rows.
    rows = frame_rows(1, "A", 10, 10, ["2024-01-01", None, "2024-01-02"]) + frame_rows(1, "A", 10, 10, ["2024-01-01", None] * 2)
    rows += frame_rows(1, "A", 10, 10, ["2024-01-02"], close=NAN) + frame_rows(2, "B", 10, 10, ["2024-01-05"])
    got = [tuple(r) for r in feed.fetch_summary(spark.createDataFrame(rows, FEED_SCHEMA)).orderBy("fetch_id").collect()]
    first, second, fifth = (dt.date(2024, 1, d) for d in (1, 2, 5))
    assert got == [(1, "A", ts(10), 8, first, second, 3, 1, 4), (2, "B", ts(10), 1, fifth, fifth, 0, 0, 0)]


def test_refresh_diff_lists_every_kind_of_change(spark):
    days = [dt.date(2024, 1, d) for d in (1, 2, 3)]
    stored = [("A", days[0], 9.0, 9.0, 9.0, 9.0, 100), ("A", days[1], 10.0, 10.0, 10.0, 10.0, 100), ("K", days[0], 1.0, 1.0, 1.0, 1.0, 1)]
    stored += [("A", dt.date(2023, 12, 29), 8.0, 8.0, 8.0, 8.0, 100)]
    plan = plan_refresh(spark.createDataFrame(frame_rows(1, "A", 10, 10, [d.isoformat() for d in days]), FEED_SCHEMA))
    got = refresh_diff(spark.createDataFrame(stored, BAR_SCHEMA), plan).orderBy("date").collect()
    assert [tuple(r) for r in got] == [
        ("A", dt.date(2023, 12, 29), "removed", 8.0, None),
        ("A", days[0], "revised", 9.0, 10.0),
        ("A", days[2], "added", None, 10.0),
    ]


def test_refresh_report_outcomes(spark):
    stored = spark.createDataFrame(
        [("A", dt.date(2020, 1, 1), 1.0, 1.0, 1.0, 1.0, 1), ("K", dt.date(2020, 1, 1), 1.0, 1.0, 1.0, 1.0, 1)],
        BAR_SCHEMA,
    )
    rows = frame_rows(1, "A", 10, 10, ["2024-01-01", "2024-01-02"]) + frame_rows(2, "R", 10, 10, ["2024-01-01"])
    rows += frame_rows(2, "R", 10, 10, ["2024-01-01"], close=3.0)
    report = refresh_report(stored, plan_refresh(spark.createDataFrame(rows, FEED_SCHEMA)))
    got = {r["ticker"]: (r["outcome"], r["bars_before"], r["bars_after"]) for r in report.collect()}
    assert got == {"A": ("refreshed", 1, 2), "K": ("kept", 1, 1), "R": ("rejected", 0, 0)}


def test_request_symbols_split_trim_and_period(spark):
    rows = [
        (1, "  aapl  ", None, ts(0)),
        (1, "  aapl  ", None, ts(0)),
        (2, "ZQXW-A ^zqx500\tZQXUSD=X", " 5Y ", ts(1)),
        (3, "   ", "1y", ts(2)),
        (4, None, "max", ts(3)),
        (5, "msft", "6mo", ts(4)),
    ]
    out = requests.request_symbols(spark.createDataFrame(rows, REQUEST_SCHEMA)).collect()
    got = sorted((r["request_id"], r["symbol"], r["period"], r["months"], r["in_basket"]) for r in out)
    assert got == [
        (1, "AAPL", "1mo", 1, False),
        (2, "ZQXUSD=X", "5y", 60, True),
        (2, "ZQXW-A", "5y", 60, True),
        (2, "^ZQX500", "5y", 60, True),
        (5, "MSFT", "6mo", 6, False),
    ]


def test_fetch_status_of_answered_failed_and_empty_requests(spark):
    # Made-up log: request 1 failed once before it was answered, 2 failed twice, 3 got nothing; 4 is a basket.
    log = [(1, " a ", "1y", ts(0)), (1, " a ", "1y", ts(0)), (2, "B", None, ts(1)), (3, "C", "5d", ts(2)), (4, "D E", "1mo", ts(3))]
    errors = [(1, 1, "timeout", ts(0)), (2, 2, "refused", ts(2)), (2, 1, "timeout", ts(1)), (2, 2, "refused", ts(2))]
    out = requests.fetch_status(
        spark.createDataFrame(log, REQUEST_SCHEMA),
        spark.createDataFrame(frame_rows(1, "A", 1, 1, ["2024-01-01"] * 2 + ["bad"]), FEED_SCHEMA),
        spark.createDataFrame([(4, "2024-01-01")] * 2, "fetch_id long, date string"),
        spark.createDataFrame(errors, "request_id long, attempt int, error string, raised_at timestamp"),
    )
    assert sorted(map(tuple, out.collect())) == [
        (1, " a ", "1y", "ok", "timeout", 3),
        (2, "B", None, "error", "refused", 0),
        (3, "C", "5d", "empty", None, 0),
        (4, "D E", "1mo", "ok", None, 2),
    ]


def test_skip_empty_lists_symbols_without_bars(spark):
    reqs = spark.createDataFrame(
        [(1, " gone ", "5y", ts(0)), (2, "GONE", "1y", ts(1)), (3, "A", "5y", ts(2)), (4, "A B", "5y", ts(3))],
        REQUEST_SCHEMA,
    )
    bars = spark.createDataFrame(frame_rows(3, "A", 1, 1, ["2024-01-01"]), FEED_SCHEMA)
    stored = spark.createDataFrame([Row("GONE", dt.date(2020, 1, 1), 1.0, 1.0, 1.0, 1.0, 5)], BAR_SCHEMA)
    out = requests.skip_empty(reqs, bars, stored).collect()
    assert [(r["ticker"], r["requests"], r["kept_bars"]) for r in out] == [("GONE", 2, 1)]


def test_quarantine_lists_every_copy_of_a_large_group(spark):
    # Made-up frame: 250 copies of one row that conflicts with 3 copies of
    # another on the same day, and 7 copies of a row whose date does not parse.
    hot = frame_rows(5, "H", 10, 10, ["2024-03-01"]) * 250
    other = frame_rows(5, "H", 10, 10, ["2024-03-01"], close=11.0) * 3
    undated = frame_rows(5, "H", 10, 10, ["bad"]) * 7
    fine = frame_rows(5, "H", 10, 10, ["2024-03-02", "2024-03-02"])
    df = spark.createDataFrame(hot + other + undated + fine, FEED_SCHEMA)
    listed = feed.feed_quarantine(df.repartition(4))
    counts = {(r["raw_date"], r["reason"]): r["count"] for r in listed.groupBy("raw_date", "reason").count().collect()}
    assert counts == {("2024-03-01", "conflict"): 253, ("bad", "bad_date"): 7}
