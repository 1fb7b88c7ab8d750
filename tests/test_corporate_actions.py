"""Split detection from the adjustment factor, on a made-up frame."""

from __future__ import annotations

import datetime as dt

from marketbars.operators.corporate_actions import split_events


def test_split_events_finds_splits_not_dividends(spark):
    # Made-up frame: raw closes with a 2-for-1 split on day 3, a 2% dividend
    # step on day 5 and a 1-for-10 reverse split on day 7; day 6 has no close.
    rows = [
        ("A", 1, 100.0, 50.0),
        ("A", 2, 102.0, 51.0),
        ("A", 3, 51.0, 51.0),
        ("A", 4, 52.0, 52.0),
        ("A", 5, 52.0, 53.04),
        ("A", 6, None, 53.0),
        ("A", 7, 530.0, 54.06),
        ("B", 1, 10.0, 10.0),
        ("B", 2, 0.0, 10.0),
    ]
    df = spark.createDataFrame(
        [(t, dt.date(2024, 1, d), c, a) for t, d, c, a in rows], "ticker string, date date, close double, adj_close double"
    )
    got = [(r["ticker"], r["date"].day, round(r["split_ratio"], 6)) for r in split_events(df).orderBy("date").collect()]
    assert got == [("A", 3, 2.0), ("A", 7, 0.1)]
