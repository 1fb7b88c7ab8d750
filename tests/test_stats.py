"""Approximate percentiles hold the stated rank error against exact ranks."""

from __future__ import annotations

import random

from marketbars.operators import stats


def _rank_ok(values, q, got):
    s = sorted(values)
    n = len(s)
    ranks = [i + 1 for i, v in enumerate(s) if v == got]
    return any(abs(r - q * n) <= 0.01 * n + 1 for r in ranks)


def test_return_quantiles_rank_error(spark):
    rnd = random.Random(11)
    data = {t: [rnd.gauss(0, 0.02) for _ in range(rnd.randint(1, 3000))] for t in ["A", "B", "C", "D"]}
    # One ticker holds most rows, like a hot symbol.
    data["HOT"] = [rnd.gauss(0.001, 0.03) for _ in range(20000)]
    rows = [(t, v) for t, vs in data.items() for v in vs] + [("A", None)]
    df = spark.createDataFrame(rows, "ticker string, daily_return double").repartition(8)
    out = stats.approx_return_quantiles(df).collect()
    assert {r["ticker"] for r in out} == set(data)
    for r in out:
        vs = data[r["ticker"]]
        assert r["n"] == len(vs)
        for q, c in zip(stats.RETURN_QUANTILES, ["p05", "p50", "p95"]):
            assert _rank_ok(vs, q, r[c]), (r["ticker"], q)


def test_deciles_rank_error(spark):
    rnd = random.Random(5)
    vs = [rnd.random() for _ in range(5000)]
    df = spark.createDataFrame([(float(v),) for v in vs] + [(None,)], "v double")
    out = stats.approx_percentiles(df, "v").orderBy("p").collect()
    assert [r["p"] for r in out] == [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]
    for r in out:
        assert r["n"] == 5000
        assert _rank_ok(vs, r["p"], r["value"])


def test_coverage_counts_null_closes(spark):
    import datetime as dt

    rows = [("A", dt.date(2024, 1, 1), None), ("A", dt.date(2024, 1, 3), 1.0), ("B", dt.date(2024, 2, 1), 2.0)]
    df = spark.createDataFrame(rows, "ticker string, date date, close double")
    got = {r["ticker"]: (r["first_date"], r["last_date"], r["bars"], r["null_closes"]) for r in stats.store_coverage(df).collect()}
    assert got == {"A": (dt.date(2024, 1, 1), dt.date(2024, 1, 3), 2, 1), "B": (dt.date(2024, 2, 1), dt.date(2024, 2, 1), 1, 0)}
