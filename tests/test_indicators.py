"""Golden series for the indicators, worked out from the formulas by hand."""

from __future__ import annotations

import random
import re

import pytest

from marketbars.operators import indicators as ind
from tests.helpers import bars_from_closes, close_enough

NULL = None

# name: (closes, sma (short series: all three equal), rsi_14, daily_return, volatility_30d)
GOLDEN = {
    "mixed": (
        [10, 11, 9, 12, 12],
        [10, 10.5, 10, 10.5, 10.8],
        [100, 100, 33.333333, 66.666667, 66.666667],
        [NULL, 0.1, -0.181818, 0.333333, 0],
        [NULL, NULL, 3.163401, 4.094921, 3.409067],
    ),
    "rising": ([10, 11, 12], [10, 10.5, 11], [100, 100, 100], [NULL, 0.1, 0.090909], [NULL, NULL, 0.102045]),
    "falling": ([12, 11, 10], [12, 11.5, 11], [100, 0, 0], [NULL, -0.083333, -0.090909], [NULL, NULL, 0.085038]),
    "flat": ([5, 5, 5], [5, 5, 5], [100, 100, 100], [NULL, 0, 0], [NULL, NULL, 0]),
    "single": ([7], [7], [100], [NULL], [NULL]),
    "hole": (
        [10, NULL, 12, 9, 18],
        [10, 10, 11, 10.333333, 12.25],
        [100, 100, 100, 0, 75],
        [NULL, NULL, NULL, -0.25, 1],
        [NULL, NULL, NULL, NULL, 14.031215],
    ),
    "zero": (
        [10, 0, 5, 10],
        [10, 5, 5, 6.25],
        [100, 0, 33.333333, 50],
        [NULL, -1, NULL, 1],
        [NULL, NULL, NULL, 22.449944],
    ),
}


@pytest.fixture(scope="module")
def golden_rows(spark):
    series = {k: [None if c is None else float(c) for c in v[0]] for k, v in GOLDEN.items()}
    df = bars_from_closes(spark, series)
    # Shuffle the input so neither row order nor neighbouring tickers matter.
    rows = df.collect()
    random.Random(7).shuffle(rows)
    df = spark.createDataFrame(rows, df.schema).repartition(3)
    out = ind.gold_metrics(df).orderBy("ticker", "date").collect()
    by_ticker: dict[str, list] = {}
    for r in out:
        by_ticker.setdefault(r["ticker"], []).append(r)
    return by_ticker


def test_nan_close_is_not_cleaned_here_but_null_is_skipped(spark):
    # NULL keeps its place in the frame and is skipped by the means.
    df = bars_from_closes(spark, {"h": [10.0, None, 12.0]})
    rows = ind.gold_metrics(df).orderBy("date").collect()
    assert [r["sma_20"] for r in rows] == [10.0, 10.0, 11.0]


def test_ramp_frame_edges(spark):
    df = bars_from_closes(spark, {"ramp": [float(i) for i in range(1, 251)]}, step_days=3)
    last = ind.gold_metrics(df).orderBy("date").collect()[-1]
    assert last["sma_20"] == 240.5
    assert last["sma_50"] == 225.5
    assert last["sma_200"] == 150.5


def test_step_uses_simple_means_not_wilder(spark):
    closes = [20.0] + [10.0] * 39
    df = bars_from_closes(spark, {"step": closes}, step_days=3)
    rows = ind.gold_metrics(df).orderBy("date").collect()
    rsi = [r["rsi_14"] for r in rows]
    vol = [r["volatility_30d"] for r in rows]
    assert all(v == 0.0 for v in rsi[1:15])
    assert all(v == 100.0 for v in rsi[15:])
    assert all(v > 0 for v in vol[2:31])
    assert all(v == 0.0 for v in vol[31:])


def test_flat_day_gain_is_positive_zero(spark):
    df = bars_from_closes(spark, {"f": [5.0, 5.0]})
    rows = ind.gain_loss(df).orderBy("date").collect()
    import math

    assert math.copysign(1.0, rows[1]["gain"]) == 1.0
    assert math.copysign(1.0, rows[1]["loss"]) == 1.0


def test_plan_has_one_exchange_and_no_python(spark, small_dir):
    import os

    bars = spark.read.parquet(os.path.join(small_dir, "stored_bars.parquet"))
    plan = ind.gold_metrics(bars)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(ticker") == 1
    assert "SinglePartition" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_gold_for_newest_equals_full_gold_tail(spark):
    rnd = random.Random(17)
    series = {
        f"T{i}": [None if rnd.random() < 0.03 else round(rnd.uniform(1, 500), 4) for _ in range(rnd.randint(1, 600))]
        for i in range(6)
    }
    df = bars_from_closes(spark, series).repartition(4)
    full = ind.gold_metrics(df)
    for n in (1, 2, 100):
        expected = sorted(map(tuple, ind.newest_rows(full, n).collect()))
        got = sorted(map(tuple, ind.gold_for_newest(df, n).collect()))
        assert len(got) == len(expected)
        for g, e in zip(got, expected):
            assert g[:7] == e[:7]
            assert all(close_enough(x, y, 1e-12) for x, y in zip(g[7:], e[7:]))


@pytest.mark.parametrize("bad", [1e15, float("inf")])
def test_bad_price_leaves_no_trace_beyond_its_frame(spark, bad):
    closes = [5.0, bad] + [5.0] * 30
    df = ind.moving_averages(bars_from_closes(spark, {"A": closes}), lengths=(20,))
    means = [r["sma_20"] for r in df.orderBy("date").collect()]
    assert means[0] == 5.0
    assert means[21:] == [5.0] * 11


def test_no_frame_is_wider_than_its_averages_need(spark):
    """Every row of a frame is read again for every bar, so wide averages are put together from short sums."""
    plan = ind.moving_averages(bars_from_closes(spark, {"A": [1.0, 2.0]}))._jdf.queryExecution().executedPlan().toString()
    widths = {int(rows) for rows in re.findall(r"specifiedwindowframe\(RowFrame, -(\d+), currentrow", plan)}
    assert widths == {9}
