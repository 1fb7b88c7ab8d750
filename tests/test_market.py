"""Whole-market series, bar versions, portfolios and forecasts against worked values."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from marketbars.operators import forecast, market, portfolio, versions
from marketbars.schema import FEED_SCHEMA
from tests.helpers import bars_from_closes


def test_breadth(spark):
    # A rises and falls, B is flat and then lacks a close, C starts late and only falls.
    series = {"A": [10.0, 12.0, 9.0, 9.0], "B": [5.0, 5.0, None, 6.0]}
    late = bars_from_closes(spark, {"C": [0.0, 3.0, 2.0, 1.0]}).where("close > 0")
    days = market.market_breadth(bars_from_closes(spark, series).unionByName(late)).orderBy("date").collect()
    assert [tuple(day)[1:] for day in days] == [
        (2, 0, 0, 0, 0, 2, 0, 0),
        (3, 1, 0, 1, 1, 3, 0, 1),
        (3, 0, 2, 0, 0, 1, 1, -1),
        (3, 0, 1, 1, 1, 1, 1, -2),
    ]


def test_trend_portfolio_decides_a_day_ahead(spark):
    # U doubles its price after 60 bars, so its short average rises above the long one; D stays where it is.
    up = [10.0] * 60 + [20.0, 30.0, 15.0]
    days = market.trend_portfolio(bars_from_closes(spark, {"U": up, "D": [7.0] * 63})).orderBy("date").collect()
    assert [day["held"] for day in days[-4:]] == [0, 0, 1, 1] and sum(day["held"] for day in days) == 2
    assert [day["portfolio_value"] for day in days[-3:]] == pytest.approx([1, 1.5, 0.75])
    assert [day["drawdown"] for day in days[-3:]] == pytest.approx([0, 0, -0.5])
    assert [day["market_value"] for day in days[-3:]] == pytest.approx([1.5, 1.5 * 1.25, 1.5 * 1.25 * 0.75])


@pytest.mark.parametrize("chunk", ["day", "year"])
def test_versions_and_what_was_known(spark, monkeypatch, chunk):
    monkeypatch.setattr(versions, "CHUNK", chunk)
    start = dt.datetime(2025, 1, 1)

    def bar(fetch_id: int, hours: int, close: float | None, day: str = "2024-06-03") -> tuple:
        called = start + dt.timedelta(hours=hours)
        return (fetch_id, "A", day, 1.0, 1.0, 1.0, close, close, 5.0, called, start)

    # Made up for the test: a value that returns, a frame without the day, a frame that contradicts itself, and an undated row.
    rows = [bar(1, 0, 7.0), bar(2, 9, 7.0), bar(3, 20, 8.0), bar(3, 20, 8.0), bar(4, 30, 1.0, "2024-06-04"), bar(5, 40, 7.0)]
    rows += [bar(6, 50, 9.0), bar(6, 50, 9.5), bar(7, 60, float("nan")), bar(8, 70, None), bar(8, 70, 3.0, "n/a")]
    found = versions.bar_versions(spark.createDataFrame(rows, FEED_SCHEMA)).orderBy("date", "version")
    held = [(row["version"], row["close"], row["fetch_id"], row["valid_to"]) for row in found.where("date = '2024-06-03'").collect()]
    hour = [start + dt.timedelta(hours=hours) for hours in (20, 40, 60)]
    assert held == [(1, 7.0, 1, hour[0]), (2, 8.0, 3, hour[1]), (3, 7.0, 5, hour[2]), (4, None, 7, None)]
    known = versions.known_at(found, start + dt.timedelta(hours=35)).orderBy("date").collect()
    assert [(row["date"].day, row["close"]) for row in known] == [(3, 8.0), (4, 1.0)]


def test_least_variance_of_two_series():
    # Independent series with variances 1 and 4 mix best at 4 to 1; a third that only adds risk gets nothing.
    one, two = np.array([1.0, -1, 1, -1]), np.array([2.0, 2, -2, -2])
    weights = portfolio.least_variance(np.column_stack([one, two, 3 * one + two]))
    assert weights == pytest.approx([0.8, 0.2, 0])


def test_no_ticker_outside_the_mix_would_lower_its_risk(spark, monkeypatch):
    monkeypatch.setattr(portfolio, "JOINING", 3)
    draw = random.Random(2)
    shared = [draw.gauss(0, 1) for _ in range(40)]
    series = {f"T{i:02}": [draw.gauss(0, 0.2 + i / 20) + i % 3 * m for m in shared] for i in range(25)}
    rows = [(ticker, day, value) for ticker, values in series.items() for day, value in enumerate(values)]
    returns = spark.createDataFrame(rows, "ticker string, day int, daily_return double").coalesce(2).cache()
    mix = portfolio.least_risk_mix(returns, 40)
    assert sum(mix.weights.values()) == pytest.approx(1) and min(mix.weights.values()) > 0
    whole = sum(weight * np.array(series[ticker]) for ticker, weight in mix.weights.items())
    assert mix.volatility == pytest.approx(np.std(whole, ddof=1) * 252**0.5)
    lowest = min(np.cov(values, whole)[0, 1] for values in series.values())
    assert lowest >= np.var(whole, ddof=1) / 1.01
    assert portfolio.least_risk_mix(returns.limit(0), 40) is None


def test_more_tickers_than_days_can_cancel_all_risk(spark):
    draw = random.Random(3)
    rows = [(f"T{ticker:03}", day, draw.gauss(0, 0.01)) for ticker in range(200) for day in range(8)]
    returns = spark.createDataFrame(rows, "ticker string, day int, daily_return double").coalesce(2).cache()
    mix = portfolio.least_risk_mix(returns, 8)
    assert sum(mix.weights.values()) == pytest.approx(1) and min(mix.weights.values()) > 0
    assert mix.volatility < 1e-12


def test_forecasts_beat_the_last_volatility_and_know_nothing_later(spark, scratch_dir):
    draw = random.Random(4)
    series = {}
    for number in range(6):
        closes = [100.0]
        while len(closes) < 300:
            closes.append(closes[-1] * (1 + draw.gauss(0, 0.004 * (1 + number))))
        series[f"T{number}"] = closes
    bars = bars_from_closes(spark, series).coalesce(2).cache()
    day = "2020-08-01"
    forecast.learn_volatility(bars, day).save(f"{scratch_dir}/model")
    model = PipelineModel.load(f"{scratch_dir}/model")
    found = forecast.forecast_volatility(bars, model).where(F.col("date") >= day).cache()
    error = [F.avg((F.col(name) - F.col("actual")) ** 2).alias(name) for name in ("forecast", "volatility_30d")]
    errors = found.where("actual IS NOT NULL").agg(*error).first()
    assert errors["forecast"] < 0.9 * errors["volatility_30d"]
    assert found.where("actual IS NULL").count() == 6 * forecast.AHEAD and found.where("forecast IS NULL").count() == 0
    # Without the later rows, model and forecasts stay the same.
    earlier = bars.where("date <= '2020-08-20'")
    again = forecast.forecast_volatility(earlier, forecast.learn_volatility(earlier, day)).where(F.col("date") >= day)
    then = {(r["ticker"], r["date"]): r["forecast"] for r in found.collect()}
    assert all(r["forecast"] == pytest.approx(then[r["ticker"], r["date"]]) for r in again.collect())


def test_versions_are_compared_by_more_tasks_as_the_feed_grows(spark, monkeypatch):
    monkeypatch.setattr(versions, "ROWS_PER_TASK", 10)
    called = dt.datetime(2025, 1, 1)
    rows = [(i, f"T{i}", "2024-06-03", 1.0, 1.0, 1.0, 1.0, 1.0, 5.0, called, called) for i in range(400)]
    found = versions.bar_versions(spark.createDataFrame(rows, FEED_SCHEMA))
    assert found.rdd.getNumPartitions() == 40
    assert found.count() == 400
