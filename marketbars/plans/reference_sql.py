"""Reference SQL (DuckDB dialect) stating what the jobs in `jobs.py` return.

Each constant is a query over the landing tables registered as views
under their own names (``stored_bars``, ``bar_feed``, ...).  The tests run
them in DuckDB and compare with the Spark jobs.  Shared steps are written
once as CTE fragments and composed.
"""

from __future__ import annotations


def _gold_from(source: str) -> str:
    """CTE text computing every indicator over the bars relation `source`."""
    return f"""
_lagged AS (
  SELECT *, lag(close) OVER (PARTITION BY ticker ORDER BY date) AS prev_close FROM {source}
),
_diffs AS (
  SELECT *, close - prev_close AS diff,
         CASE WHEN close - prev_close > 0 THEN close - prev_close ELSE 0.0 END AS gain,
         CASE WHEN close - prev_close < 0 THEN -(close - prev_close) ELSE 0.0 END AS loss,
         CASE WHEN prev_close = 0 THEN NULL ELSE (close - prev_close) / prev_close END AS daily_return
  FROM _lagged
),
_framed AS (
  SELECT *,
    avg(close) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS sma_20,
    avg(close) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) AS sma_50,
    avg(close) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 199 PRECEDING AND CURRENT ROW) AS sma_200,
    avg(gain) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS avg_gain,
    avg(loss) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS avg_loss,
    stddev_samp(daily_return) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
      * sqrt(252) AS volatility_30d
  FROM _diffs
),
indicators AS (
  SELECT *,
    CASE WHEN avg_loss = 0 THEN NULL ELSE avg_gain / avg_loss END AS rs,
    CASE WHEN avg_loss = 0 THEN 100.0 ELSE 100.0 - 100.0 / (1.0 + avg_gain / avg_loss) END AS rsi_14
  FROM _framed
),
gold AS (
  SELECT ticker, date, open, high, low, close, volume, sma_20, sma_50, sma_200, rsi_14, daily_return,
         volatility_30d
  FROM indicators
)"""


def _snapshot_from(gold: str) -> str:
    return f"""
_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date DESC) AS rn FROM {gold}
),
snapshot AS (
  SELECT ticker,
    max(CASE WHEN rn = 1 THEN close END) AS last_close,
    max(CASE WHEN rn = 2 THEN close END) AS prev_close,
    max(CASE WHEN rn = 1 THEN rsi_14 END) AS rsi_14,
    max(CASE WHEN rn = 1 THEN volatility_30d END) AS volatility_30d,
    max(CASE WHEN rn = 1 THEN sma_50 END) AS sma_50
  FROM _ranked WHERE rn <= 2 GROUP BY ticker
),
snap AS (
  SELECT ticker, last_close, prev_close,
    CASE WHEN prev_close = 0 THEN NULL ELSE (last_close - prev_close) / prev_close * 100.0 END AS change_pct,
    rsi_14, volatility_30d, sma_50
  FROM snapshot
)"""


_LABELS = """
    '$' || printf('%.2f', last_close) AS price_label,
    printf('%.2f', change_pct) || '%' AS change_label,
    printf('%.2f', rsi_14) AS rsi_label,
    printf('%.2f', volatility_30d * 100) || '%' AS volatility_label,
    '$' || printf('%.2f', sma_50) AS sma_50_label"""

_CONFORMED = """
conformed AS (
  SELECT fetch_id, ticker,
    CASE WHEN regexp_matches(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(substr(date, 1, 10) AS DATE) END
      AS date,
    CASE WHEN lower(CAST(open AS VARCHAR)) = 'nan' THEN NULL ELSE open END AS open,
    CASE WHEN lower(CAST(high AS VARCHAR)) = 'nan' THEN NULL ELSE high END AS high,
    CASE WHEN lower(CAST(low AS VARCHAR)) = 'nan' THEN NULL ELSE low END AS low,
    CASE WHEN lower(CAST(close AS VARCHAR)) = 'nan' THEN NULL ELSE close END AS close,
    CASE WHEN lower(CAST(adj_close AS VARCHAR)) = 'nan' THEN NULL ELSE adj_close END AS adj_close,
    try_cast(CASE WHEN lower(CAST(volume AS VARCHAR)) = 'nan' THEN NULL ELSE volume END AS BIGINT) AS volume,
    fetched_at, landed_at
  FROM bar_feed
),
adjusted AS (
  SELECT fetch_id, ticker, date,
    open * ratio AS open, high * ratio AS high, low * ratio AS low, close * ratio AS close,
    volume, fetched_at, adj_close AS raw_adj_close
  FROM (SELECT *, CASE WHEN close = 0 THEN NULL ELSE adj_close / close END AS ratio FROM conformed)
)"""

_NEWEST = """
newest AS (
  SELECT fetch_id, ticker FROM (SELECT fetch_id, ticker, max(fetched_at) AS fetched_at FROM bar_feed GROUP BY ALL)
  QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY fetched_at DESC, fetch_id DESC) = 1
),
newest_rows AS (
  SELECT DISTINCT c.fetch_id, c.ticker, c.date, c.open, c.high, c.low, c.close, c.adj_close, c.volume
  FROM conformed c JOIN newest n USING (fetch_id, ticker) WHERE c.date IS NOT NULL
),
rejected AS (
  SELECT DISTINCT fetch_id, ticker FROM (
    SELECT fetch_id, ticker, date FROM newest_rows GROUP BY fetch_id, ticker, date HAVING count(*) > 1
  )
),
accepted AS (
  SELECT ticker, date,
    open * ratio AS open, high * ratio AS high, low * ratio AS low, close * ratio AS close, volume
  FROM (SELECT *, CASE WHEN close = 0 THEN NULL ELSE adj_close / close END AS ratio FROM newest_rows)
  WHERE (fetch_id, ticker) NOT IN (SELECT (fetch_id, ticker) FROM rejected)
),
new_store AS (
  SELECT * FROM accepted
  UNION ALL
  SELECT ticker, date, open, high, low, close, volume FROM stored_bars
  WHERE ticker NOT IN (SELECT ticker FROM accepted)
)"""

_BAR_COLS = "ticker, date, open, high, low, close, volume"
_GOLD_COLS = f"{_BAR_COLS}, sma_20, sma_50, sma_200, rsi_14, daily_return, volatility_30d"

# ---- indicators over stored_bars -------------------------------------------
_STORED_INDICATORS = "WITH " + _gold_from("stored_bars")
MOVING_AVERAGES_SQL = _STORED_INDICATORS + "\nSELECT ticker, date, close, sma_20, sma_50, sma_200 FROM indicators"
PREVIOUS_CLOSE_SQL = _STORED_INDICATORS + "\nSELECT ticker, date, close, prev_close FROM indicators"
PRICE_CHANGE_SQL = _STORED_INDICATORS + "\nSELECT ticker, date, close, prev_close, diff FROM indicators"
GAIN_LOSS_SQL = _STORED_INDICATORS + "\nSELECT ticker, date, diff, gain, loss FROM indicators"
AVERAGE_GAIN_LOSS_SQL = _STORED_INDICATORS + "\nSELECT ticker, date, avg_gain, avg_loss FROM indicators"
RSI_SQL = _STORED_INDICATORS + "\nSELECT ticker, date, rs, rsi_14 FROM indicators"
DAILY_RETURN_SQL = _STORED_INDICATORS + "\nSELECT ticker, date, daily_return FROM indicators"
VOLATILITY_SQL = _STORED_INDICATORS + "\nSELECT ticker, date, volatility_30d FROM indicators"
GOLD_METRICS_SQL = _STORED_INDICATORS + "\nSELECT * FROM gold"
GOLD_SCAN_SQL = _STORED_INDICATORS + "\nSELECT * FROM gold WHERE ticker = 'ZQXW-A'"
DISPLAY_RANGE_SQL = (
    _STORED_INDICATORS + "\nSELECT * FROM gold WHERE date BETWEEN DATE '2024-01-01' AND DATE '2024-06-28'"
)
PRICE_CHART_SERIES_SQL = (
    _STORED_INDICATORS + "\nSELECT ticker, date, open, high, low, close, sma_20, sma_50, sma_200 FROM gold"
)
RSI_BANDS_SQL = (
    _STORED_INDICATORS
    + """
SELECT ticker, date, rsi_14,
  CASE WHEN rsi_14 > 70 THEN 'overbought' WHEN rsi_14 < 30 THEN 'oversold'
       WHEN rsi_14 IS NOT NULL THEN 'neutral' END AS zone
FROM gold"""
)
DEFAULT_MISSING_METRICS_SQL = (
    _STORED_INDICATORS + "\nSELECT ticker, date, 0.0 AS rsi_14, 0.0 AS volatility_30d, sma_50 FROM gold"
)
RECENT_ROWS_SQL = (
    _STORED_INDICATORS
    + f""",
_newest AS (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date DESC) AS rn FROM gold)
SELECT ticker, date, CAST(row_number() OVER (PARTITION BY ticker ORDER BY date) AS INTEGER) AS pos,
  open, high, low, close, volume, sma_20, sma_50, sma_200, rsi_14, daily_return, volatility_30d
FROM _newest WHERE rn <= 100"""
)
_STORED_SNAPSHOT = _STORED_INDICATORS + "," + _snapshot_from("gold")
LATEST_SNAPSHOT_SQL = _STORED_SNAPSHOT + "\nSELECT * FROM snap"
FORMAT_SNAPSHOT_SQL = _STORED_SNAPSHOT + f"\nSELECT ticker, {_LABELS} FROM snap"
SNAPSHOT_REPORT_SQL = _STORED_SNAPSHOT + f"\nSELECT *, {_LABELS} FROM snap"
SNAPSHOT_HISTORY_SQL = (
    _STORED_INDICATORS
    + """,
_history AS (
  SELECT ticker, date, close AS last_close, lag(close) OVER (PARTITION BY ticker ORDER BY date) AS prev_close,
    rsi_14, volatility_30d, sma_50
  FROM gold
)
SELECT ticker, date, last_close, prev_close,
  CASE WHEN prev_close = 0 THEN NULL ELSE (last_close - prev_close) / prev_close * 100.0 END AS change_pct,
  rsi_14, volatility_30d, sma_50
FROM _history"""
)
RSI_ZONE_SCREEN_SQL = (
    _STORED_INDICATORS
    + """
SELECT ticker, date AS last_date, rsi_14,
  CASE WHEN rsi_14 > 70 THEN 'overbought' ELSE 'oversold' END AS zone
FROM gold
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY date DESC) = 1 AND (rsi_14 > 70 OR rsi_14 < 30)"""
)
TOP_VOLATILITY_TICKERS_SQL = (
    _STORED_SNAPSHOT
    + """
SELECT CAST(row_number() OVER (ORDER BY volatility_30d DESC, ticker) AS INTEGER) AS rank, ticker, volatility_30d
FROM snap WHERE volatility_30d IS NOT NULL
ORDER BY volatility_30d DESC, ticker LIMIT 10"""
)
TOP_MOVERS_SQL = (
    _STORED_SNAPSHOT
    + """
SELECT * FROM (
  SELECT 'up' AS direction, CAST(row_number() OVER (ORDER BY change_pct DESC, ticker) AS INTEGER) AS rank,
         ticker, change_pct FROM snap WHERE change_pct IS NOT NULL
) WHERE rank <= 10
UNION ALL
SELECT * FROM (
  SELECT 'down' AS direction, CAST(row_number() OVER (ORDER BY change_pct ASC, ticker) AS INTEGER) AS rank,
         ticker, change_pct
  FROM snap WHERE change_pct IS NOT NULL
) WHERE rank <= 10"""
)

# ---- store reads -------------------------------------------------------------
BRONZE_SCAN_SQL = f"SELECT {_BAR_COLS} FROM stored_bars WHERE ticker = 'ZQXW-A'"
LIST_TICKERS_SQL = "SELECT DISTINCT ticker FROM stored_bars"
STORE_COVERAGE_SQL = """
SELECT ticker, min(date) AS first_date, max(date) AS last_date, count(*) AS bars,
       count(*) FILTER (WHERE close IS NULL) AS null_closes
FROM stored_bars GROUP BY ticker"""
PRICE_HISTORY_SQL = f"""
SELECT {_BAR_COLS} FROM stored_bars
WHERE date > CAST(DATE '2024-06-28' - INTERVAL 12 MONTH AS DATE) AND date <= DATE '2024-06-28'"""
CHRONOLOGICAL_SERIES_SQL = f"""
SELECT {_BAR_COLS}, CAST(row_number() OVER (PARTITION BY ticker ORDER BY date) AS INTEGER) AS seq
FROM stored_bars"""

# ---- feed hygiene ------------------------------------------------------------
_FEED = "WITH " + _CONFORMED
NORMALIZE_HEADERS_SQL = "SELECT * FROM bar_feed"
CONFORM_BARS_SQL = (
    _FEED + "\nSELECT fetch_id, ticker, date, open, high, low, close, adj_close, volume, fetched_at FROM conformed"
)
ADJUST_PRICES_SQL = (
    _FEED + "\nSELECT fetch_id, ticker, date, open, high, low, close, volume, fetched_at FROM adjusted"
)
LATEST_FETCH_BARS_SQL = (
    _FEED
    + """,
_newest AS (
  SELECT fetch_id, ticker FROM (SELECT fetch_id, ticker, max(fetched_at) AS fetched_at FROM bar_feed GROUP BY ALL)
  QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY fetched_at DESC, fetch_id DESC) = 1
)
SELECT DISTINCT fetch_id, ticker, date, open, high, low, close, volume, fetched_at
FROM adjusted WHERE (fetch_id, ticker) IN (SELECT (fetch_id, ticker) FROM _newest) AND date IS NOT NULL"""
)
FEED_QUARANTINE_SQL = """
WITH raw AS (
  SELECT fetch_id, ticker, date AS raw_date, open, high, low, close, adj_close, volume,
    CASE WHEN regexp_matches(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(substr(date, 1, 10) AS DATE) END
      AS day
  FROM bar_feed
),
conflicts AS (
  SELECT fetch_id, day FROM (
    SELECT DISTINCT fetch_id, day, open, high, low, close, adj_close, volume FROM raw WHERE day IS NOT NULL
  ) GROUP BY fetch_id, day HAVING count(*) > 1
)
SELECT fetch_id, ticker, raw_date, 'bad_date' AS reason FROM raw WHERE day IS NULL
UNION ALL
SELECT r.fetch_id, r.ticker, r.raw_date, 'conflict' FROM raw r JOIN conflicts c USING (fetch_id, day)"""
FETCH_SUMMARY_SQL = """
WITH c AS (
  SELECT *,
    CASE WHEN regexp_matches(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(substr(date, 1, 10) AS DATE) END
      AS day
  FROM bar_feed
),
d AS (
  SELECT fetch_id, ticker, fetched_at, count(*) AS n
  FROM (SELECT DISTINCT * FROM bar_feed) GROUP BY fetch_id, ticker, fetched_at
)
SELECT fetch_id, ticker, fetched_at, count(*) AS rows,
  min(day) AS first_date, max(day) AS last_date, count(*) FILTER (WHERE day IS NULL) AS bad_dates,
  count(*) FILTER (WHERE close IS NULL OR lower(CAST(close AS VARCHAR)) = 'nan') AS null_closes,
  count(*) - any_value(d.n) AS repeats
FROM c JOIN d USING (fetch_id, ticker, fetched_at) GROUP BY fetch_id, ticker, fetched_at"""
LATE_FETCH_REPORT_SQL = """
WITH f AS (
  SELECT fetch_id, any_value(ticker) AS ticker, any_value(fetched_at) AS fetched_at,
         any_value(landed_at) AS landed_at, count(*) AS rows
  FROM bar_feed GROUP BY fetch_id
),
pairs AS (
  SELECT a.fetch_id, a.ticker, a.fetched_at, a.landed_at, a.rows, b.fetch_id AS newer_fetch_id,
    row_number() OVER (PARTITION BY a.fetch_id ORDER BY b.fetched_at DESC, b.fetch_id DESC) AS rn
  FROM f a JOIN f b ON a.ticker = b.ticker
   AND (b.fetched_at > a.fetched_at OR (b.fetched_at = a.fetched_at AND b.fetch_id > a.fetch_id))
   AND b.landed_at < a.landed_at
)
SELECT fetch_id, ticker, fetched_at, landed_at, rows, newer_fetch_id FROM pairs WHERE rn = 1"""
REQUEST_SYMBOLS_SQL = """
WITH r AS (SELECT DISTINCT * FROM fetch_requests),
s AS (
  SELECT request_id, requested_at, coalesce(lower(trim(period)), '1mo') AS period,
    list_distinct(list_filter(string_split_regex(upper(regexp_replace(ticker, '^\\s+|\\s+$', '', 'g')), '\\s+'),
                              lambda x: x <> '')) AS syms
  FROM r
)
SELECT request_id, unnest(syms) AS symbol, period,
  CAST(CASE WHEN regexp_matches(period, '^[0-9]+y$') THEN CAST(regexp_extract(period, '^([0-9]+)y$', 1) AS INTEGER) * 12
       WHEN regexp_matches(period, '^[0-9]+mo$') THEN CAST(regexp_extract(period, '^([0-9]+)mo$', 1) AS INTEGER)
  END AS INTEGER) AS months,
  len(syms) > 1 AS in_basket, requested_at
FROM s"""
FETCH_WITH_STATUS_SQL = """
WITH r AS (SELECT DISTINCT request_id, ticker, period FROM fetch_requests),
b AS (
  SELECT fetch_id AS request_id, count(*) AS bars FROM (
    SELECT fetch_id FROM bar_feed UNION ALL SELECT fetch_id FROM basket_feed
  ) GROUP BY fetch_id
),
e AS (
  SELECT request_id, arg_max(error, attempt) AS error
  FROM (SELECT DISTINCT request_id, attempt, error FROM fetch_errors) GROUP BY request_id
)
SELECT r.request_id, r.ticker, r.period,
  CASE WHEN coalesce(b.bars, 0) > 0 THEN 'ok' WHEN e.error IS NOT NULL THEN 'error' ELSE 'empty' END AS status,
  e.error, coalesce(b.bars, 0) AS bars
FROM r LEFT JOIN b USING (request_id) LEFT JOIN e USING (request_id)"""
SKIP_EMPTY_SQL = """
WITH s AS (
  SELECT request_id, upper(trim(ticker, ' ')) AS ticker FROM fetch_requests
),
m AS (
  SELECT ticker, count(DISTINCT request_id) AS requests FROM s
  WHERE ticker IS NOT NULL AND ticker <> '' AND NOT contains(ticker, ' ')
    AND ticker NOT IN (SELECT DISTINCT ticker FROM bar_feed)
  GROUP BY ticker
)
SELECT m.ticker, m.requests, coalesce(k.n, 0) AS kept_bars
FROM m LEFT JOIN (SELECT ticker, count(*) AS n FROM stored_bars GROUP BY ticker) k USING (ticker)"""

_BASKET_LONG = """
_long AS (
  SELECT fetch_id, 'ZQXW-A' AS ticker, date, open__zqxw_a AS open, high__zqxw_a AS high, low__zqxw_a AS low,
         close__zqxw_a AS close, adj_close__zqxw_a AS adj_close, volume__zqxw_a AS volume FROM basket_feed
  UNION ALL
  SELECT fetch_id, '^ZQX500', date, open__zqx500, high__zqx500, low__zqx500, close__zqx500, adj_close__zqx500,
         volume__zqx500 FROM basket_feed
  UNION ALL
  SELECT fetch_id, 'ZQXUSD=X', date, open__zqxusd_x, high__zqxusd_x, low__zqxusd_x, close__zqxusd_x,
         adj_close__zqxusd_x, volume__zqxusd_x FROM basket_feed
),
flat AS (
  SELECT * FROM _long
  WHERE open IS NOT NULL OR high IS NOT NULL OR low IS NOT NULL OR close IS NOT NULL
     OR adj_close IS NOT NULL OR volume IS NOT NULL
)"""
FLATTEN_HEADERS_SQL = "WITH " + _BASKET_LONG + "\nSELECT * FROM flat"
BASKET_INGEST_SQL = (
    "WITH "
    + _BASKET_LONG
    + """,
_newest AS (
  SELECT f.fetch_id FROM (SELECT DISTINCT fetch_id FROM basket_feed) f
  JOIN (SELECT DISTINCT request_id, requested_at FROM fetch_requests) r ON r.request_id = f.fetch_id
  ORDER BY r.requested_at DESC, f.fetch_id DESC LIMIT 1
),
_c AS (
  SELECT ticker, CASE WHEN regexp_matches(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
                      THEN try_cast(substr(date, 1, 10) AS DATE) END AS date,
    CASE WHEN lower(CAST(open AS VARCHAR)) = 'nan' THEN NULL ELSE open END AS open,
    CASE WHEN lower(CAST(high AS VARCHAR)) = 'nan' THEN NULL ELSE high END AS high,
    CASE WHEN lower(CAST(low AS VARCHAR)) = 'nan' THEN NULL ELSE low END AS low,
    CASE WHEN lower(CAST(close AS VARCHAR)) = 'nan' THEN NULL ELSE close END AS close,
    CASE WHEN lower(CAST(adj_close AS VARCHAR)) = 'nan' THEN NULL ELSE adj_close END AS adj_close,
    try_cast(CASE WHEN lower(CAST(volume AS VARCHAR)) = 'nan' THEN NULL ELSE volume END AS BIGINT) AS volume
  FROM flat WHERE fetch_id IN (SELECT fetch_id FROM _newest)
)
SELECT ticker, date, open * ratio AS open, high * ratio AS high, low * ratio AS low, close * ratio AS close, volume
FROM (SELECT *, CASE WHEN close = 0 THEN NULL ELSE adj_close / close END AS ratio FROM _c)
WHERE date IS NOT NULL"""
)

# ---- refresh runs --------------------------------------------------------------
_REFRESH = "WITH " + _CONFORMED + "," + _NEWEST
INGEST_BRONZE_SQL = _REFRESH + "\nSELECT * FROM new_store"
REFRESH_ALL_SQL = _REFRESH + "," + _gold_from("new_store") + "\nSELECT * FROM gold"
COLD_START_REBUILD_SQL = _REFRESH + "," + _gold_from("accepted") + "\nSELECT * FROM gold"
SNAPSHOT_AFTER_REFRESH_SQL = (
    _REFRESH + "," + _gold_from("new_store") + "," + _snapshot_from("gold") + "\nSELECT * FROM snap"
)
REFRESH_ONE_TICKER_SQL = (
    _REFRESH
    + """,
one_store AS (
  SELECT * FROM accepted WHERE ticker = 'ZQXW-A'
  UNION ALL
  SELECT ticker, date, open, high, low, close, volume FROM stored_bars
  WHERE ticker <> 'ZQXW-A' OR 'ZQXW-A' NOT IN (SELECT ticker FROM accepted)
),"""
    + _gold_from("one_store")
    + "\nSELECT * FROM gold"
)
GOLD_INCREMENTAL_REFRESH_SQL = (
    _REFRESH
    + """,
_last AS (SELECT ticker, max(date) AS last_date FROM stored_bars GROUP BY ticker),
extended AS (
  SELECT ticker, date, open, high, low, close, volume FROM stored_bars
  UNION ALL
  SELECT a.* FROM accepted a JOIN _last l USING (ticker) WHERE a.date > l.last_date
),"""
    + _gold_from("extended")
    + "\nSELECT * FROM gold"
)
REFRESH_REPORT_SQL = (
    _REFRESH
    + """,
_before AS (SELECT ticker, count(*) AS n FROM stored_bars GROUP BY ticker),
_after AS (SELECT ticker, count(*) AS n FROM new_store GROUP BY ticker),
_all AS (SELECT ticker FROM newest UNION SELECT ticker FROM stored_bars)
SELECT t.ticker,
  CASE WHEN t.ticker IN (SELECT ticker FROM rejected) THEN 'rejected'
       WHEN t.ticker IN (SELECT ticker FROM newest) THEN 'refreshed' ELSE 'kept' END AS outcome,
  coalesce(b.n, 0) AS bars_before, coalesce(a.n, 0) AS bars_after
FROM _all t LEFT JOIN _before b USING (ticker) LEFT JOIN _after a USING (ticker)"""
)
REFRESH_DIFF_SQL = (
    _REFRESH
    + """
SELECT coalesce(o.ticker, n.ticker) AS ticker, coalesce(o.date, n.date) AS date,
  CASE WHEN o.ticker IS NULL THEN 'added' WHEN n.ticker IS NULL THEN 'removed' ELSE 'revised' END AS change,
  o.close AS old_close, n.close AS new_close
FROM stored_bars o FULL JOIN new_store n ON o.ticker = n.ticker AND o.date = n.date
WHERE o.ticker IS NULL OR n.ticker IS NULL
   OR round(o.open, 6) IS DISTINCT FROM round(n.open, 6) OR round(o.high, 6) IS DISTINCT FROM round(n.high, 6)
   OR round(o.low, 6) IS DISTINCT FROM round(n.low, 6) OR round(o.close, 6) IS DISTINCT FROM round(n.close, 6)
   OR o.volume IS DISTINCT FROM n.volume"""
)

SPLIT_EVENTS_SQL = (
    _REFRESH
    + """,
_raw AS (
  SELECT ticker, date, close, adj_close FROM newest_rows
  WHERE (fetch_id, ticker) NOT IN (SELECT (fetch_id, ticker) FROM rejected) AND close > 0 AND adj_close > 0
),
_steps AS (
  SELECT ticker, date, lag(close) OVER (PARTITION BY ticker ORDER BY date) AS close_before, close,
    lag(close / adj_close) OVER (PARTITION BY ticker ORDER BY date) / (close / adj_close) AS split_ratio
  FROM _raw
)
SELECT ticker, date, split_ratio, close_before, close FROM _steps
WHERE split_ratio >= 1.2 OR split_ratio <= 1.0 / 1.2"""
)

SERVE_SAVED_GOLD_SQL = "WITH " + _snapshot_from("saved_gold").lstrip() + f"\nSELECT *, {_LABELS} FROM snap"
RSI_BACKTEST_SQL = (
    _STORED_INDICATORS
    + """,
_zoned AS (
  SELECT ticker, date, close, CASE WHEN round(rsi_14, 6) > 70 THEN 'overbought'
    WHEN round(rsi_14, 6) < 30 THEN 'oversold' ELSE 'neutral' END AS zone
  FROM gold
),
_ahead AS (
  SELECT zone, close, lag(zone) OVER w AS before,
    lead(close, 5) OVER w AS c5, lead(close, 20) OVER w AS c20, lead(close, 60) OVER w AS c60
  FROM _zoned WINDOW w AS (PARTITION BY ticker ORDER BY date)
),
_signals AS (SELECT * FROM _ahead WHERE zone <> 'neutral' AND before <> zone AND close <> 0),
_returns AS (
  SELECT zone, 5 AS horizon, (c5 - close) / close AS r FROM _signals
  UNION ALL SELECT zone, 20, (c20 - close) / close FROM _signals
  UNION ALL SELECT zone, 60, (c60 - close) / close FROM _signals
)
SELECT zone, horizon, count(r) AS signals, avg(r) AS mean_return, avg(CASE WHEN r > 0 THEN 1.0 ELSE 0.0 END) AS win_share
FROM _returns WHERE r IS NOT NULL GROUP BY zone, horizon"""
)


def _clean(value: str) -> str:
    return f"CASE WHEN lower(CAST({value} AS VARCHAR)) = 'nan' THEN NULL ELSE {value} END"


_REPLIES = f"""
_calls AS (
  SELECT call_id, ticker, called_at, error, list_filter(bars, lambda b: b IS NOT NULL) AS bars FROM provider_replies
),
_bars AS (
  SELECT call_id, ticker, called_at, b.Date AS date, {_clean('b.Open')} AS open, {_clean('b.High')} AS high,
    {_clean('b.Low')} AS low, {_clean('b.Close')} AS close, CAST({_clean('b.Volume')} AS BIGINT) AS volume,
    {_clean('b.Dividends')} AS dividends, {_clean('b."Stock Splits"')} AS stock_splits
  FROM (SELECT call_id, ticker, called_at, unnest(bars) AS b FROM _calls WHERE error IS NULL)
)"""
PROVIDER_FETCH_STATUS_SQL = (
    "WITH "
    + _REPLIES.lstrip()
    + """
SELECT call_id, ticker, date, open, high, low, close, volume, 'ok' AS status, NULL AS error FROM _bars
UNION ALL
SELECT call_id, ticker, NULL, NULL, NULL, NULL, NULL, NULL, CASE WHEN error IS NULL THEN 'empty' ELSE 'error' END, error
FROM _calls WHERE error IS NOT NULL OR coalesce(len(bars), 0) = 0"""
)
_REPLY_STORE = (
    _REPLIES
    + """,
_newest AS (
  SELECT ticker, call_id FROM _calls WHERE error IS NULL AND len(bars) > 0
  QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY called_at DESC, call_id DESC) = 1
),
_fresh AS (
  SELECT DISTINCT ticker, date, open, high, low, close, volume, dividends, stock_splits
  FROM _bars SEMI JOIN _newest USING (ticker, call_id) WHERE date IS NOT NULL
),
_usable AS (SELECT ticker FROM _fresh GROUP BY ticker HAVING count(*) = count(DISTINCT date)),
reply_store AS (
  SELECT * FROM _fresh SEMI JOIN _usable USING (ticker)
  UNION ALL
  SELECT ticker, date, open, high, low, close, volume, NULL, NULL FROM stored_bars ANTI JOIN _usable USING (ticker)
)"""
)
PROVIDER_TO_BRONZE_SQL = "WITH " + _REPLY_STORE.lstrip() + "\nSELECT * FROM reply_store"
PROVIDER_TO_GOLD_SQL = "WITH " + _REPLY_STORE.lstrip() + "," + _gold_from("reply_store") + "\nSELECT * FROM gold"
ANALYSE_BACKLOG_SQL = (
    _STORED_INDICATORS
    + """,
_same AS (
  SELECT ticker, date, open, high, low, close, volume FROM stored_bars
  INTERSECT SELECT ticker, date, open, high, low, close, volume FROM saved_gold
),
_counts AS (
  SELECT ticker, (SELECT count(*) FROM _same s WHERE s.ticker = b.ticker) AS same, count(*) AS stored,
    (SELECT count(*) FROM saved_gold g WHERE g.ticker = b.ticker) AS saved
  FROM stored_bars b GROUP BY ticker
),
_redo AS (SELECT ticker FROM _counts WHERE same <> stored OR same <> saved)
SELECT * FROM gold SEMI JOIN _redo USING (ticker)
UNION ALL
SELECT ticker, date, open, high, low, close, volume, sma_20, sma_50, sma_200, rsi_14, daily_return, volatility_30d
FROM saved_gold ANTI JOIN _redo USING (ticker)"""
)

MARKET_BREADTH_SQL = (
    _STORED_INDICATORS
    + """,
_days AS (
  SELECT date, count(*) AS tickers,
    count(*) FILTER (WHERE close > prev_close) AS advancers, count(*) FILTER (WHERE close < prev_close) AS decliners,
    count(*) FILTER (WHERE close - sma_50 > sma_50 * 1e-6) AS above_sma_50,
    count(*) FILTER (WHERE close - sma_200 > sma_200 * 1e-6) AS above_sma_200,
    count(*) FILTER (WHERE round(rsi_14, 6) > 70) AS overbought, count(*) FILTER (WHERE round(rsi_14, 6) < 30) AS oversold
  FROM indicators GROUP BY date
)
SELECT *, CAST(sum(advancers - decliners) OVER (ORDER BY date) AS BIGINT) AS advance_decline FROM _days"""
)
TREND_PORTFOLIO_BACKTEST_SQL = (
    _STORED_INDICATORS
    + """,
_bars AS (
  SELECT date, daily_return, daily_return IS NOT NULL
    AND lag(sma_50 - sma_200 > sma_200 * 1e-6) OVER (PARTITION BY ticker ORDER BY date) AS held
  FROM gold
),
_days AS (
  SELECT date, count(*) FILTER (WHERE held) AS held, coalesce(avg(daily_return) FILTER (WHERE held), 0) AS portfolio_return,
    coalesce(avg(daily_return), 0) AS market_return
  FROM _bars GROUP BY date
),
_values AS (
  SELECT *, product(1 + portfolio_return) OVER (ORDER BY date) AS portfolio_value,
    product(1 + market_return) OVER (ORDER BY date) AS market_value
  FROM _days
)
SELECT date, held, portfolio_return, portfolio_value,
  portfolio_value / greatest(1, max(portfolio_value) OVER (ORDER BY date)) - 1 AS drawdown, market_value
FROM _values"""
)
BAR_VERSIONS_SQL = (
    "WITH "
    + _CONFORMED
    + """,
_distinct AS (
  SELECT DISTINCT fetch_id, ticker, fetched_at, date, open, high, low, close, adj_close, volume
  FROM conformed WHERE date IS NOT NULL
),
_sound AS (
  SELECT *, count(*) OVER (PARTITION BY fetch_id, ticker, fetched_at) = n_days AS sound
  FROM _distinct JOIN (
    SELECT fetch_id, ticker, fetched_at, count(DISTINCT date) AS n_days FROM _distinct GROUP BY ALL
  ) USING (fetch_id, ticker, fetched_at)
),
_ordered AS (
  SELECT *, row(open, high, low, close, volume) AS v, row_number() OVER w AS n,
    lag(row(open, high, low, close, volume)) OVER w AS before
  FROM _sound WHERE sound WINDOW w AS (PARTITION BY ticker, date ORDER BY fetched_at, fetch_id)
)
SELECT ticker, date, CAST(row_number() OVER w AS INTEGER) AS version, open, high, low, close, volume, fetch_id,
  fetched_at AS valid_from, lead(fetched_at) OVER w AS valid_to
FROM _ordered WHERE n = 1 OR v IS DISTINCT FROM before
WINDOW w AS (PARTITION BY ticker, date ORDER BY fetched_at, fetch_id)"""
)

# Query name -> reference SQL.
REFERENCE_SQL = {
}
