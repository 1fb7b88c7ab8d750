"""Header normalisation, date parsing, NaN cleaning, price adjustment and basket reshaping."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from marketbars.operators import clean
from marketbars.plans.baskets import symbol_code
from marketbars.schema import FEED_SCHEMA

NAN = float("nan")
T0 = dt.datetime(2024, 1, 3, 12, 0, 0)


def feed_rows(spark, rows):
    full = [(1, "ABC", d, o, o, o, c, a, v, T0, T0) for d, o, c, a, v in rows]
    return spark.createDataFrame(full, FEED_SCHEMA)


def test_normalize_headers_lowercases_and_underscores(spark):
    df = spark.createDataFrame([(1, 2.0)], "`Adj Close` long, Volume double")
    assert clean.normalize_headers(df).columns == ["adj_close", "volume"]


def test_normalize_headers_rejects_collisions(spark):
    df = spark.createDataFrame([(1, 2)], "`Adj Close` long, adj_close long")
    with pytest.raises(ValueError):
        clean.normalize_headers(df)


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2024-01-02", dt.date(2024, 1, 2)),
        ("2024-01-02 00:00:00", dt.date(2024, 1, 2)),
        ("2024-01-02 23:30:00-05:00", dt.date(2024, 1, 2)),
        ("2024-01-02 00:00:00+09:00", dt.date(2024, 1, 2)),
        ("0000-00-00", None),
        ("N/A", None),
        ("", None),
        (None, None),
        ("2024-1-2", None),
        ("2024-02-30", None),
    ],
)
def test_trading_day(spark, text, expected):
    df = spark.createDataFrame([(text,)], "d string")
    assert df.select(clean.trading_day(F.col("d"))).first()[0] == expected


def test_conform_turns_nan_into_null_and_volume_into_bigint(spark):
    df = feed_rows(spark, [("2024-01-02", NAN, NAN, NAN, NAN), ("2024-01-03", 1.5, 2.0, 2.0, 1000.0)])
    out = clean.conform_bars(df).orderBy("date").collect()
    assert out[0]["open"] is None and out[0]["close"] is None and out[0]["volume"] is None
    assert out[1]["volume"] == 1000 and isinstance(out[1]["volume"], int)
    assert clean.conform_bars(df).schema["date"].dataType.typeName() == "date"


def test_adjust_prices_scales_by_adjusted_close(spark):
    # A 2-for-1 split before the second day: adjusted close is half the raw close.
    df = feed_rows(spark, [("2024-01-02", 20.0, 20.0, 10.0, 5.0), ("2024-01-03", 10.0, 10.0, 10.0, 7.0)])
    out = clean.adjust_prices(clean.conform_bars(df)).orderBy("date").collect()
    assert out[0]["open"] == 10.0 and out[0]["close"] == 10.0
    assert out[1]["close"] == 10.0
    assert "adj_close" not in clean.adjust_prices(clean.conform_bars(df)).columns


def test_adjust_prices_zero_or_null_close_gives_null_prices(spark):
    df = feed_rows(spark, [("2024-01-02", 1.0, 0.0, 1.0, 5.0), ("2024-01-03", 1.0, NAN, 1.0, 5.0)])
    out = clean.adjust_prices(clean.conform_bars(df)).collect()
    assert all(r["open"] is None and r["close"] is None for r in out)
    assert {r["volume"] for r in out} == {5}


def test_column_codes_follow_the_header_rule(spark):
    symbols = ["ZQXW-A", "^ZQX500", "ZQXUSD=X", "000123.SZ"]
    expected = ["zqxw_a", "zqx500", "zqxusd_x", "000123_sz"]
    assert [clean.column_code(s) for s in symbols] == expected
    df = spark.createDataFrame([(s,) for s in symbols], "s string")
    assert [r[0] for r in df.select(symbol_code(F.col("s"))).collect()] == expected


def test_flatten_headers_drops_all_null_tickers_and_keeps_single_nulls(spark):
    cols = ["fetch_id", "date"] + [f"{f}__{c}" for f in clean.BAR_FIELDS for c in ("aa", "b_x")]
    row1 = [7, "2024-01-02"] + [1.0, None, 2.0, None, 3.0, None, 4.0, None, 5.0, None, 100.0, None]
    row2 = [7, "2024-01-03"] + [1.0, 9.0, 2.0, 9.0, 3.0, 9.0, None, 9.0, 5.0, 9.0, 100.0, 900.0]
    basket = spark.createDataFrame([row1, row2], ", ".join(f"`{c}` {'long' if c == 'fetch_id' else 'string' if c == 'date' else 'double'}" for c in cols))
    out = clean.flatten_headers(basket, {"aa": "AA", "b_x": "B=X"})
    assert out.columns == ["fetch_id", "ticker", "date", "open", "high", "low", "close", "adj_close", "volume"]
    got = sorted((r["ticker"], r["date"], r["close"]) for r in out.collect())
    assert got == [("AA", "2024-01-02", 4.0), ("AA", "2024-01-03", None), ("B=X", "2024-01-03", 9.0)]


def test_flatten_headers_requires_known_codes(spark):
    basket = spark.createDataFrame([(1, "2024-01-02", 1.0)], "fetch_id long, date string, close__zz double")
    with pytest.raises(ValueError):
        clean.flatten_headers(basket, {})


def test_nan_is_not_a_value_after_conform(spark):
    df = feed_rows(spark, [("2024-01-02", NAN, NAN, NAN, NAN)])
    r = clean.conform_bars(df).first()
    assert not any(isinstance(r[c], float) and math.isnan(r[c]) for c in ("open", "close", "adj_close"))
