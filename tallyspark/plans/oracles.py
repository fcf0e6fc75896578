"""Reference SQL (DuckDB dialect) stating what some jobs return.

Tables are addressed by their names (trades, securities, price_bars,
dividend_events, watchlist, quote_ticks). Each statement is an independent
formulation written for clarity, not speed, and is used to test the Spark
job of the same name.
"""

# The price master: distinct rounded bars of all lines but each file's line 1.
PRICE_MASTER_SQL = """
SELECT DISTINCT ticker, bar_date,
       round_even(open * 100, 0) / 100 + 0.0 AS open,
       round_even(high * 100, 0) / 100 + 0.0 AS high,
       round_even(low * 100, 0) / 100 + 0.0 AS low,
       round_even(close * 100, 0) / 100 + 0.0 AS close,
       volume
FROM price_bars WHERE line_no <> 1
"""

# The dividend master: distinct (ticker, ex_date text, rounded dividend).
DIVIDEND_MASTER_SQL = """
SELECT DISTINCT ticker, ex_date, round_even(dividend * 100, 0) / 100 + 0.0 AS dividend
FROM dividend_events WHERE line_no <> 1
"""

# Price master with vendor symbols trimmed of trailing '.', 'T' and 'O'.
NORMALIZED_PRICES_SQL = f"""
SELECT regexp_replace(ticker, '[.TO]+$', '') AS ticker, bar_date, open, high, low, close, volume
FROM ({PRICE_MASTER_SQL})
"""

# Enriched trades: every ledger row with category and that day's bar.
ENRICHED_TRADES_SQL = f"""
SELECT t.entry_id, t.workbook, t.sheet, t.row_no, t.account, t.trade_time,
       CAST(t.trade_time AS DATE) AS trade_date, t.ticker, t.action, t.quantity, t.price,
       t.commission, t.currency, t.memo, t.recorded_at, s.category,
       p.open, p.high, p.low, p.close, p.volume
FROM trades t
JOIN securities s ON s.ticker = t.ticker
JOIN ({NORMALIZED_PRICES_SQL}) p ON p.ticker = t.ticker AND p.bar_date = CAST(t.trade_time AS DATE)
"""


def _running_positions_sql(group: str) -> str:
    """Pair x report-date grid with the running sum of netted flows."""
    return f"""
WITH e AS ({ENRICHED_TRADES_SQL}),
flows AS (SELECT {group} AS g, ticker, trade_date, sum(coalesce(quantity, 0)) AS flow
          FROM e WHERE {group} IS NOT NULL GROUP BY ALL),
dates AS (SELECT DISTINCT trade_date AS report_date FROM flows),
pairs AS (SELECT DISTINCT g, ticker FROM flows),
grid AS (SELECT p.g, p.ticker, d.report_date, coalesce(f.flow, 0) AS flow
         FROM pairs p CROSS JOIN dates d
         LEFT JOIN flows f ON f.g = p.g AND f.ticker = p.ticker AND f.trade_date = d.report_date)
SELECT report_date, g AS {group}, ticker,
       sum(flow) OVER (PARTITION BY g, ticker ORDER BY report_date
                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS quantity
FROM grid
"""


def _value_report_sql(group: str) -> str:
    return f"""
WITH pos AS ({_running_positions_sql(group)}),
px AS (SELECT ticker, bar_date, sum(close) AS close_sum
       FROM ({NORMALIZED_PRICES_SQL}) WHERE close IS NOT NULL GROUP BY ALL)
SELECT pos.report_date, pos.{group}, coalesce(sum(pos.quantity * px.close_sum), 0) AS market_value
FROM pos LEFT JOIN px ON px.ticker = pos.ticker AND px.bar_date = pos.report_date
GROUP BY ALL
"""


RUNNING_POSITIONS_BY_ACCOUNT_SQL = _running_positions_sql("account")
RUNNING_POSITIONS_BY_CATEGORY_SQL = _running_positions_sql("category")
ACCOUNT_VALUE_REPORT_SQL = _value_report_sql("account")
CATEGORY_VALUE_REPORT_SQL = _value_report_sql("category")

ALLOCATION_REPORT_SQL = f"""
WITH v AS ({CATEGORY_VALUE_REPORT_SQL}), t AS (SELECT sum(market_value) AS total FROM v)
SELECT report_date, category,
       CASE WHEN total = 0 THEN 0.0
            ELSE round_even(100 * market_value / total * 100, 0) / 100 + 0.0 END AS pct
FROM v, t
"""

ALLOCATION_PER_DATE_SQL = f"""
WITH v AS ({CATEGORY_VALUE_REPORT_SQL}),
t AS (SELECT report_date, sum(market_value) AS total FROM v GROUP BY ALL)
SELECT v.report_date, category,
       CASE WHEN total = 0 THEN 0.0
            ELSE round_even(100 * market_value / total * 100, 0) / 100 + 0.0 END AS pct
FROM v JOIN t USING (report_date)
"""

VALUED_POSITIONS_BY_ACCOUNT_SQL = f"""
WITH pos AS ({RUNNING_POSITIONS_BY_ACCOUNT_SQL})
SELECT pos.report_date, pos.account, pos.ticker, pos.quantity, count(*) AS close_rows,
       coalesce(sum(pos.quantity * px.close), 0) AS market_value
FROM pos JOIN ({NORMALIZED_PRICES_SQL}) px
  ON px.ticker = pos.ticker AND px.bar_date = pos.report_date
GROUP BY ALL
"""

DAILY_NET_FLOWS_BY_ACCOUNT_SQL = f"""
SELECT trade_date, account, ticker, coalesce(sum(quantity), 0) AS net_quantity
FROM ({ENRICHED_TRADES_SQL}) WHERE account IS NOT NULL GROUP BY ALL
"""

DAILY_NET_FLOWS_BY_CATEGORY_SQL = f"""
SELECT trade_date, category, ticker, coalesce(sum(quantity), 0) AS net_quantity
FROM ({ENRICHED_TRADES_SQL}) WHERE category IS NOT NULL GROUP BY ALL
"""

TRADE_LEDGER_SQL = """
SELECT account, CAST(trade_time AS DATE) AS trade_date, ticker, quantity FROM trades
"""

CATEGORIZED_TRADES_SQL = """
SELECT t.entry_id, t.account, CAST(t.trade_time AS DATE) AS trade_date, t.ticker,
       t.quantity, s.category
FROM trades t JOIN securities s ON s.ticker = t.ticker
"""

PRICED_TRADES_SQL = f"""
SELECT t.entry_id, t.account, CAST(t.trade_time AS DATE) AS trade_date, t.ticker,
       t.quantity, p.close
FROM trades t JOIN ({NORMALIZED_PRICES_SQL}) p
  ON p.ticker = t.ticker AND p.bar_date = CAST(t.trade_time AS DATE)
"""

DROPPED_TRADES_SQL = f"""
SELECT entry_id, workbook, sheet, row_no, account, CAST(trade_time AS DATE) AS trade_date,
       ticker, quantity,
       CASE WHEN ticker IS NULL THEN 'no_ticker'
            WHEN NOT EXISTS (SELECT 1 FROM securities s WHERE s.ticker = t.ticker) THEN 'no_category'
            ELSE 'no_price' END AS reason
FROM trades t
WHERE ticker IS NULL
   OR NOT EXISTS (SELECT 1 FROM securities s WHERE s.ticker = t.ticker)
   OR NOT EXISTS (SELECT 1 FROM ({NORMALIZED_PRICES_SQL}) p
                  WHERE p.ticker = t.ticker AND p.bar_date = CAST(t.trade_time AS DATE))
"""

DEDUPLICATED_LEDGER_SQL = """
SELECT entry_id, workbook, sheet, row_no, account, trade_time,
       nullif(upper(trim(ticker, ' \t\n\r')), '') AS ticker, action, quantity, price,
       commission, currency, memo, recorded_at
FROM (SELECT *, row_number() OVER (
        PARTITION BY entry_id
        ORDER BY ends_with(workbook, '_reexport.xlsx'), recorded_at, workbook, sheet, row_no
      ) AS rn FROM trades)
WHERE rn = 1
"""

LATEST_POSITIONS_SQL = f"""
WITH e AS ({ENRICHED_TRADES_SQL}),
held AS (SELECT account, ticker, sum(coalesce(quantity, 0)) AS quantity
         FROM e WHERE account IS NOT NULL GROUP BY ALL),
px AS (SELECT ticker, bar_date, max(close) AS close FROM ({NORMALIZED_PRICES_SQL})
       WHERE close IS NOT NULL GROUP BY ALL),
last AS (SELECT ticker, max(bar_date) AS last_date FROM px GROUP BY ALL)
SELECT h.account, h.ticker, h.quantity, l.last_date, px.close AS last_close,
       h.quantity * px.close AS market_value
FROM held h LEFT JOIN last l USING (ticker)
LEFT JOIN px ON px.ticker = l.ticker AND px.bar_date = l.last_date
"""

TICKER_PERFORMANCE_SQL = f"""
WITH e AS ({ENRICHED_TRADES_SQL}),
per AS (SELECT ticker, sum(coalesce(quantity, 0)) AS quantity,
               coalesce(sum(quantity * close), 0) AS net_invested FROM e GROUP BY ALL),
px AS (SELECT ticker, bar_date, max(close) AS close FROM ({NORMALIZED_PRICES_SQL})
       WHERE close IS NOT NULL GROUP BY ALL),
ends AS (SELECT ticker, arg_min(close, bar_date) AS first_close,
                arg_max(close, bar_date) AS last_close FROM px GROUP BY ALL)
SELECT per.ticker, quantity, net_invested, first_close, last_close,
       quantity * last_close AS market_value, quantity * last_close - net_invested AS gain,
       CASE WHEN first_close = 0 THEN NULL
            ELSE 100 * (last_close - first_close) / first_close END AS price_return_pct
FROM per LEFT JOIN ends USING (ticker)
"""

DAILY_RETURNS_SQL = f"""
WITH c AS (SELECT ticker, bar_date, max(close) AS close FROM ({PRICE_MASTER_SQL})
           WHERE ticker IS NOT NULL AND bar_date IS NOT NULL AND close IS NOT NULL GROUP BY ALL),
l AS (SELECT *, lag(bar_date) OVER w AS prev_date, lag(close) OVER w AS prev_close
      FROM c WINDOW w AS (PARTITION BY ticker ORDER BY bar_date))
SELECT ticker, bar_date, prev_date, close,
       CASE WHEN prev_close = 0 THEN NULL ELSE close / prev_close - 1 END AS ret
FROM l WHERE prev_date IS NOT NULL
"""

FIRST_BAR_DATES_SQL = f"""
SELECT ticker, min(bar_date) AS first_date, max(bar_date) AS last_date,
       count(DISTINCT bar_date) AS bars,
       count(DISTINCT CASE WHEN close IS NOT NULL THEN bar_date END) AS priced
FROM ({PRICE_MASTER_SQL}) WHERE ticker IS NOT NULL GROUP BY ALL
"""

PRICE_KEY_CONFLICTS_SQL = f"""
SELECT ticker, bar_date, count(*) AS rows, min(close) AS min_close, max(close) AS max_close
FROM ({PRICE_MASTER_SQL}) GROUP BY ALL HAVING count(*) >= 2
"""

TRADE_ACTIVITY_MONTHLY_SQL = """
SELECT account, CAST(date_trunc('month', trade_time) AS DATE) AS month, count(*) AS rows,
       coalesce(sum(CASE WHEN quantity > 0 THEN quantity END), 0) AS bought,
       coalesce(sum(CASE WHEN quantity < 0 THEN -quantity END), 0) AS sold,
       count(DISTINCT ticker) AS tickers
FROM trades WHERE account IS NOT NULL GROUP BY ALL
"""

DAILY_TICK_SUMMARY_SQL = """
WITH t AS (SELECT DISTINCT * FROM quote_ticks)
SELECT ticker, CAST(timezone('UTC', ts) AS DATE) AS day, count(*) AS ticks,
       CAST(coalesce(sum(size), 0) AS BIGINT) AS volume,
       CASE WHEN coalesce(sum(size), 0) = 0 THEN NULL
            ELSE sum(CASE WHEN size IS NOT NULL THEN price * size END) / sum(size) END AS vwap,
       arg_min(price, (ts, seq)) AS first_price, arg_max(price, (ts, seq)) AS last_price
FROM t GROUP BY ALL
"""

RESAMPLE_INTRADAY_BARS_SQL = """
WITH t AS (SELECT DISTINCT * FROM quote_ticks)
SELECT ticker, time_bucket(INTERVAL 1 MINUTE, ts, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS bucket_start,
       arg_min(price, (ts, seq)) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, (ts, seq)) AS close, CAST(coalesce(sum(size), 0) AS BIGINT) AS volume,
       count(*) AS ticks
FROM t GROUP BY ALL
"""

DIVIDEND_INCOME_SQL = f"""
WITH e AS ({ENRICHED_TRADES_SQL}),
flows AS (SELECT account, ticker, trade_date, sum(coalesce(quantity, 0)) AS flow
          FROM e WHERE account IS NOT NULL GROUP BY ALL),
pairs AS (SELECT DISTINCT account, ticker FROM flows),
divs AS (SELECT regexp_replace(ticker, '[.TO]+$', '') AS ticker,
                try_cast(substr(ex_date, 1, 10) AS DATE) AS ex_day, dividend AS dividend_per_share
         FROM ({DIVIDEND_MASTER_SQL})),
held AS (SELECT p.account, p.ticker, d.ex_day, d.dividend_per_share,
                (SELECT coalesce(sum(f.flow), 0) FROM flows f
                 WHERE f.account = p.account AND f.ticker = p.ticker
                   AND f.trade_date < d.ex_day) AS shares
         FROM pairs p JOIN divs d ON d.ticker = p.ticker WHERE d.ex_day IS NOT NULL)
SELECT account, ticker, ex_day, dividend_per_share, sum(shares) AS shares,
       sum(shares * dividend_per_share) AS income
FROM held WHERE shares <> 0 GROUP BY ALL
"""

ORACLE_SQL: dict[str, str] = {
    "price_master": PRICE_MASTER_SQL,
    "dividend_master": DIVIDEND_MASTER_SQL,
    "full_trade_view": ENRICHED_TRADES_SQL,
    "trade_ledger": TRADE_LEDGER_SQL,
    "categorized_trades": CATEGORIZED_TRADES_SQL,
    "priced_trades": PRICED_TRADES_SQL,
    "dropped_trades": DROPPED_TRADES_SQL,
    "daily_net_flows_by_account": DAILY_NET_FLOWS_BY_ACCOUNT_SQL,
    "daily_net_flows_by_category": DAILY_NET_FLOWS_BY_CATEGORY_SQL,
    "running_positions_by_account": RUNNING_POSITIONS_BY_ACCOUNT_SQL,
    "running_positions_by_category": RUNNING_POSITIONS_BY_CATEGORY_SQL,
    "valued_positions_by_account": VALUED_POSITIONS_BY_ACCOUNT_SQL,
    "account_value_report": ACCOUNT_VALUE_REPORT_SQL,
    "category_value_report": CATEGORY_VALUE_REPORT_SQL,
    "allocation_report": ALLOCATION_REPORT_SQL,
    "allocation_per_date": ALLOCATION_PER_DATE_SQL,
    "deduplicated_ledger": DEDUPLICATED_LEDGER_SQL,
    "latest_positions": LATEST_POSITIONS_SQL,
    "ticker_performance": TICKER_PERFORMANCE_SQL,
    "first_bar_dates": FIRST_BAR_DATES_SQL,
    "price_key_conflicts": PRICE_KEY_CONFLICTS_SQL,
    "trade_activity_monthly": TRADE_ACTIVITY_MONTHLY_SQL,
    "dividend_income": DIVIDEND_INCOME_SQL,
}
