"""Conforming raw provider frames to the Bronze bar layout.

Provider frames land either in long form (one row per ticker and date) or
as wide basket frames whose columns are named ``field__code``.  These
operators rename headers, reshape baskets, parse dates, clean NaN and apply
the split/dividend adjustment, all as built-in column expressions.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketbars.schema import PRICE_COLUMNS

# Fields a provider returns per ticker, in output order.
BAR_FIELDS = ["open", "high", "low", "close", "adj_close", "volume"]

_DAY_PREFIX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"


def normalized_name(name: str) -> str:
    """Lower-case a header and turn each space into '_'."""
    return str(name).lower().replace(" ", "_")


def normalize_headers(df: DataFrame) -> DataFrame:
    """Rename every column to its normalised form; values are untouched.

    Raises ValueError when two headers would collide (e.g. 'Adj Close' and
    'adj_close'), instead of silently keeping one of them.
    """
    names = [normalized_name(c) for c in df.columns]
    seen: dict[str, str] = {}
    for original, new in zip(df.columns, names):
        if new in seen:
            raise ValueError(f"headers {seen[new]!r} and {original!r} both normalise to {new!r}")
        seen[new] = original
    return df.toDF(*names)


def trading_day(text: Column) -> Column:
    """Calendar day from provider date text.

    The first ten characters are read as ``yyyy-MM-dd``; any time or UTC
    offset after them is ignored, so ``2024-01-02 00:00:00-05:00`` stays on
    2024-01-02.  NULL, empty, short or invalid text gives NULL.
    """
    head = F.substring(text, 1, 10)
    return F.when(text.rlike(_DAY_PREFIX), head.try_cast("date"))


def no_nan(c: Column) -> Column:
    """NaN becomes NULL; other values pass through."""
    return F.nanvl(c, F.lit(None).cast("double"))


def conform_bars(feed: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """Typed long-form bars: DATE day, NaN-free prices, BIGINT volume.

    One output row per input row; `keep` names extra columns to carry along.
    """
    prices = [c for c in ["open", "high", "low", "close", "adj_close"] if c in feed.columns]
    carried = [c for c in ("fetched_at",) if c in feed.columns] + [c for c in keep if c != "fetched_at"]
    return feed.select(
        "fetch_id",
        "ticker",
        trading_day(F.col("date")).alias("date"),
        *(no_nan(F.col(c)).alias(c) for c in prices),
        no_nan(F.col("volume")).try_cast("bigint").alias("volume"),
        *carried,
    )


def adjust_prices(bars: DataFrame) -> DataFrame:
    """Scale open/high/low/close by adj_close / close and drop adj_close.

    The ratio is NULL when either side is NULL or the close is 0, which makes
    every adjusted price of that bar NULL.  Volume is kept as it is.  A frame
    without adj_close is already adjusted and passes through unchanged.
    """
    if "adj_close" not in bars.columns:
        return bars
    ratio = F.try_divide(F.col("adj_close"), F.col("close"))
    return bars.withColumns({c: F.col(c) * ratio for c in PRICE_COLUMNS}).drop("adj_close")


def column_code(symbol: str) -> str:
    """Header code of a ticker in a basket frame: lower case, marks as '_'.

    'ZQXW-A' -> 'zqxw_a', '^ZQX500' -> 'zqx500', 'ZQXUSD=X' -> 'zqxusd_x'.
    """
    return re.sub(r"[^0-9a-z]+", "_", symbol.lower()).strip("_")


def basket_codes(df: DataFrame, id_columns: Iterable[str] = ("fetch_id", "date")) -> list[str]:
    """Ticker codes present in a ``field__code`` header, in header order."""
    ids = set(id_columns)
    codes: list[str] = []
    for c in df.columns:
        if c in ids:
            continue
        if "__" not in c:
            raise ValueError(f"basket column {c!r} is not named field__code")
        code = c.split("__", 1)[1]
        if code not in codes:
            codes.append(code)
    return codes


def flatten_headers(
    basket: DataFrame,
    tickers: Mapping[str, str],
    id_columns: Iterable[str] = ("fetch_id", "date"),
) -> DataFrame:
    """Wide ``field__code`` frames to long rows: one per (fetch, ticker, date).

    `tickers` maps each header code to the ticker text it stands for.  A
    ticker whose six fields are all NULL on a row gives no row; a single
    missing field stays NULL.  Values and date text are copied unchanged.
    Built as one `inline` of an array of per-ticker structs, so the reshape
    is a narrow, codegen-friendly projection with no shuffle.
    """
    ids = list(id_columns)
    codes = basket_codes(basket, ids)
    unknown = [c for c in codes if c not in tickers]
    if unknown:
        raise ValueError(f"no ticker known for basket codes {unknown}")
    cols = set(basket.columns)

    def field(name: str, code: str) -> Column:
        c = f"{name}__{code}"
        return (F.col(f"`{c}`") if c in cols else F.lit(None)).cast("double").alias(name)

    entries = [
        F.struct(F.lit(tickers[code]).alias("ticker"), *(field(n, code) for n in BAR_FIELDS)) for code in codes
    ]
    long = basket.select(*ids, F.inline(F.array(*entries)))
    any_value = F.lit(False)
    for n in BAR_FIELDS:
        any_value = any_value | F.col(n).isNotNull()
    return long.where(any_value).select(*ids[:1], "ticker", *ids[1:], *BAR_FIELDS)
