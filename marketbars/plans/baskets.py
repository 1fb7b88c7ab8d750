"""Multi-ticker ("basket") provider frames into raw-layer bars.

A basket frame has one column per field and ticker, named ``field__code``.
The code is the ticker written in lower case with marks turned into '_',
so the ticker text is recovered from the basket's own request, whose
symbols are coded the same way and matched to the header.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.operators.clean import adjust_prices, basket_codes, conform_bars, flatten_headers
from marketbars.operators.requests import request_symbols
from marketbars.schema import BAR_COLUMNS


def symbol_code(symbol) -> "F.Column":
    """Spark twin of `clean.column_code`: lower case, runs of marks as '_', trimmed."""
    coded = F.regexp_replace(F.lower(symbol), r"[^0-9a-z]+", "_")
    return F.regexp_replace(coded, r"^_+|_+$", "")


def basket_ticker_map(basket: DataFrame, requests: DataFrame) -> dict[str, str]:
    """Header code -> ticker text, from the symbols of the basket requests.

    Only symbols whose code appears in the header are kept, so at most one
    row per header code reaches the driver.
    """
    codes = basket_codes(basket)
    fetches = basket.select(F.col("fetch_id").alias("request_id")).distinct()
    syms = request_symbols(requests).join(fetches, "request_id", "left_semi")
    pairs = (
        syms.select(symbol_code(F.col("symbol")).alias("code"), "symbol")
        .where(F.col("code").isin(codes))
        .distinct()
        .collect()
    )
    mapping: dict[str, str] = {}
    for r in pairs:
        if r["code"] in mapping and mapping[r["code"]] != r["symbol"]:
            raise ValueError(f"basket code {r['code']!r} matches {mapping[r['code']]!r} and {r['symbol']!r}")
        mapping[r["code"]] = r["symbol"]
    return mapping


def newest_basket_fetch(basket: DataFrame, requests: DataFrame) -> DataFrame:
    """The basket fetch whose request is newest (ties: larger id), as one fetch_id row."""
    reqs = requests.dropDuplicates(["request_id"]).select(F.col("request_id").alias("fetch_id"), "requested_at")
    fetches = basket.select("fetch_id").distinct().join(reqs, "fetch_id")
    best = fetches.agg(F.max(F.struct("requested_at", "fetch_id")).alias("k"))
    return best.select(F.col("k.fetch_id").alias("fetch_id"))


def basket_bars(basket: DataFrame, requests: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Bronze bars of every basket ticker from the newest basket fetch."""
    newest = basket.join(newest_basket_fetch(basket, requests), "fetch_id", "left_semi")
    long = flatten_headers(newest, mapping)
    bars = adjust_prices(conform_bars(long)).where(F.col("date").isNotNull())
    return bars.select(*BAR_COLUMNS)
