"""Snapshot, labels, chart series, bands, screens and recent rows on small made-up Gold."""

from __future__ import annotations

import datetime as dt

import pytest

from marketbars.operators import serving
from marketbars.operators.indicators import add_indicators, gold_metrics
from marketbars.plans.dashboard import ticker_dashboard
from marketbars.schema import GOLD_COLUMNS, gold_projection
from marketbars.sources import store
from tests.helpers import bars_from_closes, close_enough


@pytest.fixture(scope="module")
def gold(spark):
    return gold_metrics(bars_from_closes(spark, {"one": [7.0], "two": [10.0, 12.5], "zero": [0.0, 5.0], "up": [1.0, 2.0, 3.0]}))


def test_snapshot_one_row_and_zero_previous(gold):
    snap = {r["ticker"]: r for r in serving.latest_snapshot(gold).collect()}
    assert snap["one"]["prev_close"] is None and snap["one"]["change_pct"] is None
    assert snap["two"]["change_pct"] == 25.0
    assert snap["zero"]["change_pct"] is None
    assert snap["up"]["last_close"] == 3.0 and snap["up"]["prev_close"] == 2.0


def test_snapshot_takes_null_last_value_without_skipping(spark):
    g = gold_metrics(bars_from_closes(spark, {"h": [10.0, 11.0, None]}))
    snap = serving.latest_snapshot(g).first()
    assert snap["last_close"] is None and snap["prev_close"] == 11.0
    labels = serving.format_snapshot(serving.latest_snapshot(g)).first()
    assert labels["price_label"] is None and labels["change_label"] is None


def test_labels(spark, gold):
    rep = {r["ticker"]: r for r in serving.snapshot_report(serving.latest_snapshot(gold)).collect()}
    assert rep["two"]["price_label"] == "$12.50"
    assert rep["two"]["change_label"] == "25.00%"
    assert rep["one"]["rsi_label"] == "100.00"
    assert rep["one"]["volatility_label"] is None


def test_default_missing_metrics_looks_at_columns_not_values(spark, gold):
    older = gold.drop("rsi_14", "volatility_30d")
    out = serving.default_missing_metrics(older).collect()
    assert all(r["rsi_14"] == 0.0 and r["volatility_30d"] == 0.0 for r in out)
    kept = serving.default_missing_metrics(gold).where("ticker = 'one'").first()
    assert kept["volatility_30d"] is None


def test_chart_series_requires_prices_and_keeps_present_overlays(gold):
    assert serving.price_chart_series(gold.drop("sma_200")).columns[-2:] == ["sma_20", "sma_50"]
    with pytest.raises(ValueError):
        serving.price_chart_series(gold.drop("open"))


def test_rsi_band_edges(spark):
    df = spark.createDataFrame([("t", dt.date(2024, 1, i + 1), v) for i, v in enumerate([70.0, 30.0, 70.1, 29.9, None])], "ticker string, date date, rsi_14 double")
    assert [r["zone"] for r in serving.rsi_bands(df).orderBy("date").collect()] == ["neutral", "neutral", "overbought", "oversold", None]


def test_recent_rows_keeps_newest_in_ascending_positions(spark):
    g = gold_metrics(bars_from_closes(spark, {"ramp": [float(i) for i in range(1, 251)], "short": [1.0, 2.0]}))
    rows = serving.recent_rows(g, 100).collect()
    ramp = [r for r in rows if r["ticker"] == "ramp"]
    assert [r["pos"] for r in ramp] == list(range(1, 101))
    assert ramp[0]["close"] == 151.0 and ramp[-1]["close"] == 250.0
    assert ramp[-1]["sma_200"] == 150.5
    assert len([r for r in rows if r["ticker"] == "short"]) == 2


def test_top_by_breaks_ties_by_ticker_bytes(spark):
    snap = spark.createDataFrame([("b", 1.0), ("a", 1.0), ("C", 1.0), ("d", 2.0), ("e", None)], "ticker string, v double")
    out = serving.top_by(snap, "v", 3, descending=True).collect()
    assert [(r["rank"], r["ticker"]) for r in out] == [(1, "d"), (2, "C"), (3, "a")]


def test_top_movers_has_both_directions(spark, gold):
    out = serving.top_movers(serving.latest_snapshot(gold), 10).collect()
    assert {r["direction"] for r in out} == {"up", "down"}
    assert len(out) == 4


def test_display_range_keeps_full_history_values(spark):
    g = gold_metrics(bars_from_closes(spark, {"ramp": [float(i) for i in range(1, 61)]}))
    ranged = serving.display_range(g, dt.date(2020, 2, 20), dt.date(2020, 2, 29)).orderBy("date").collect()
    assert ranged[0]["close"] == 51.0 and ranged[0]["sma_50"] == 26.5


def test_dashboard_has_series_positions_and_labels(spark):
    g = gold_metrics(bars_from_closes(spark, {"ramp": [float(i) for i in range(1, 151)], "other": [1.0]}))
    page = ticker_dashboard(g, "ramp", recent=100).collect()
    assert len(page) == 150
    assert sum(1 for r in page if r["recent_pos"] is not None) == 100
    assert page[-1]["price_label"] == "$150.00"


def test_price_history_period_edges(spark):
    import datetime as dt

    rows = [("A", dt.date(2023, 2, 28), 1.0), ("A", dt.date(2023, 3, 1), 2.0), ("A", dt.date(2024, 2, 29), 3.0), ("B", dt.date(2024, 2, 29), 4.0)]
    df = spark.createDataFrame(rows, "ticker string, date date, close double")
    got = sorted((r["ticker"], r["date"]) for r in serving.price_history(df, " 1Y ", "2024-02-29").collect())
    # 2024-02-29 minus 12 months clips to 2023-02-28, which is excluded.
    assert got == [("A", dt.date(2023, 3, 1)), ("A", dt.date(2024, 2, 29)), ("B", dt.date(2024, 2, 29))]
    assert serving.price_history(df, "max", "2024-02-29", tickers=["A"]).count() == 3
    assert serving.price_history(df, "1mo", "2024-02-29").count() == 2


def test_snapshot_history_equals_snapshot_of_each_cut_history(spark):
    # Made-up closes with a NULL, a zero and a flat stretch.
    closes = {"a": [10.0, 11.0, None, 12.0, 0.0, 3.0, 3.0, 3.0], "b": [5.0], "c": [2.0, 1.0, 4.0]}
    bars = bars_from_closes(spark, closes)
    history = {(r["ticker"], r["date"]): r for r in serving.snapshot_history(gold_metrics(bars)).collect()}
    assert len(history) == sum(len(v) for v in closes.values())
    for day in sorted({d for _, d in history}):
        cut = serving.latest_snapshot(gold_metrics(bars.where(bars.date <= day))).collect()
        for snap in cut:
            last_day = max(d for t, d in history if t == snap["ticker"] and d <= day)
            if last_day != day:
                continue
            row = history[(snap["ticker"], day)]
            for c in serving.SNAPSHOT_COLUMNS[1:]:
                assert close_enough(row[c], snap[c]), (snap["ticker"], day, c)


def test_series_are_numbered_by_day(spark):
    # Days come in any order and with gaps; a missing close keeps its place.
    shuffled = bars_from_closes(spark, {"b": [3.0, None, 1.0], "B": [5.0]}, step_days=3).orderBy("close")
    found = serving.chronological_series(shuffled).collect()
    assert [(r["ticker"], r["seq"], r["close"]) for r in found] == [("B", 1, 5.0), ("b", 1, 3.0), ("b", 2, None), ("b", 3, 1.0)]


def test_scan_of_one_ticker_matches_it_byte_for_byte(spark):
    gold = gold_metrics(bars_from_closes(spark, {"ab": [10.0, 12.0], "AB": [1.0], "ab ": [2.0]}))
    found = store.scan_ticker(gold, "ab").orderBy("date").collect()
    assert [(r["close"], r["sma_20"], r["rsi_14"]) for r in found] == [(10.0, 10.0, 100.0), (12.0, 11.0, 100.0)]
    assert store.scan_ticker(gold, "Ab").count() == 0


def test_projection_to_gold_columns_names_what_is_missing(spark):
    full = add_indicators(bars_from_closes(spark, {"A": [10.0]}))
    assert gold_projection(full).columns == GOLD_COLUMNS
    with pytest.raises(ValueError, match=r"\['rsi_14'\]"):
        gold_projection(full.drop("rsi_14"))
