"""Golden results on a hand-made eight-trade portfolio (all rows made up for
the test) and scalar edge cases, computed through the library operators."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tallyspark.functions.scalars import round2, trim_ticker_chars
from tallyspark.operators import enrich, holdings, market, positions
from tallyspark.sources.tables import DIVIDEND_EVENTS, PRICE_BARS, SECURITIES, TRADES

D = dt.date
FETCHED = dt.datetime(2024, 1, 10, tzinfo=dt.timezone.utc)

# (account, day, ticker, quantity)
TRADE_ROWS = [
    ("TFSA", D(2024, 1, 2), "AAA", 6.0),
    ("TFSA", D(2024, 1, 2), "AAA", 4.0),
    ("RRSP", D(2024, 1, 3), "BBB", 5.0),
    ("RRSP", D(2024, 1, 4), "MSFT", 1.0),   # price symbol trims to MSF
    ("RRSP", D(2024, 1, 4), "ZZZ", 7.0),    # no category
    ("TFSA", D(2024, 1, 5), "AAA", -4.0),
    ("TFSA", D(2024, 1, 6), "AAA", 100.0),  # Saturday, no bar
    ("RRSP", D(2024, 1, 8), "AAA", 2.0),
]

CATEGORY_ROWS = [("AAA", "Equity"), ("BBB", "Bond"), ("MSFT", "Equity")]

PRICE_ROWS = {
    "AAA.TO": [(D(2024, 1, 2), 10), (D(2024, 1, 3), 11), (D(2024, 1, 4), 12),
               (D(2024, 1, 5), 13), (D(2024, 1, 8), 14)],
    "BBB.TO": [(D(2024, 1, 2), 20), (D(2024, 1, 3), 20), (D(2024, 1, 4), 21),
               (D(2024, 1, 8), 22)],
    "MSFT": [(D(2024, 1, 4), 100)],
    "ZZZ": [(D(2024, 1, 4), 5)],
}

DIVIDEND_ROWS = {
    "AAA.TO": [("2024-01-03 00:00:00-05:00", 0.10), ("2024-01-05 00:00:00-05:00", 0.50)],
    "BBB.TO": [("2024-01-03", 0.20), ("2024-01-04 00:00:00-05:00", 0.25)],
}


def build_trades(spark, rows=TRADE_ROWS):
    out = []
    for n, (account, day, ticker, qty) in enumerate(rows):
        action = "SELL" if qty is not None and qty < 0 else "BUY"
        out.append((1000 + n, "book.xlsx", "2024", n + 2, account,
                    dt.datetime.combine(day, dt.time(10, 0)), ticker, action, qty, None, 0.0,
                    "CAD", None, FETCHED))
    return spark.createDataFrame(out, TRADES)


def build_securities(spark, rows=CATEGORY_ROWS):
    return spark.createDataFrame([(t, t, c, t, "XTSE", "CAD", D(2015, 1, 2)) for t, c in rows],
                                 SECURITIES)


def build_price_bars(spark, extra=()):
    out = []
    for symbol, bars in PRICE_ROWS.items():
        snap = f"history_{symbol}_{bars[0][0]}_max.csv"
        out.append((snap, 1) + (None,) * 8 + (FETCHED,))  # the vendor's second header line
        for line, (day, close) in enumerate(bars, start=2):
            c = float(close)
            out.append((snap, line, symbol, day, c, c, c, c, c, 1000, FETCHED))
    for symbol, day, close in extra:
        c = float(close)
        out.append((f"history_{symbol}_{day}_1mo.csv", 2, symbol, day, c, c, c, c, c, 1000, FETCHED))
    return spark.createDataFrame(out, PRICE_BARS)


def build_dividends(spark):
    out = []
    for symbol, rows in DIVIDEND_ROWS.items():
        snap = f"dividend_{symbol}_2023-01-03_max.csv"
        out.append((snap, 1, symbol, "2023-01-03", 9.99, FETCHED))  # line 1 is skipped
        for line, (ex, amount) in enumerate(rows, start=2):
            out.append((snap, line, symbol, ex, amount, FETCHED))
    return spark.createDataFrame(out, DIVIDEND_EVENTS)


def enriched_and_prices(spark, trades=None, securities=None, bars=None):
    prices = market.normalized_prices(market.price_master(bars or build_price_bars(spark)))
    e = enrich.full_trade_view(trades or build_trades(spark),
                               securities or build_securities(spark), prices)
    return e, prices


def as_table(df, key, series, value):
    out = {}
    for r in df.collect():
        out.setdefault(r[key], {})[r[series]] = round(r[value], 6)
    return out


REPORT_DATES = [D(2024, 1, 2), D(2024, 1, 3), D(2024, 1, 5), D(2024, 1, 8)]


def account_table(spark, **kw):
    e, prices = enriched_and_prices(spark, **kw)
    v = positions.value_report(e, prices, "account")
    return as_table(v, "report_date", "account", "market_value")


def test_account_value_report(spark):
    table = account_table(spark)
    assert sorted(table) == REPORT_DATES
    assert [table[d]["RRSP"] for d in REPORT_DATES] == [0, 100, 0, 138]
    assert [table[d]["TFSA"] for d in REPORT_DATES] == [100, 110, 78, 84]


def test_category_value_report_and_allocations(spark):
    e, prices = enriched_and_prices(spark)
    values = positions.value_report(e, prices, "category")
    table = as_table(values, "report_date", "category", "market_value")
    assert [table[d]["Bond"] for d in REPORT_DATES] == [0, 100, 0, 110]
    assert [table[d]["Equity"] for d in REPORT_DATES] == [100, 110, 78, 112]
    alloc = as_table(positions.allocation_all_dates(values), "report_date", "category", "pct")
    assert [alloc[d]["Bond"] for d in REPORT_DATES] == [0, 16.39, 0, 18.03]
    assert [alloc[d]["Equity"] for d in REPORT_DATES] == [16.39, 18.03, 12.79, 18.36]
    per_date = as_table(positions.allocation_per_date(values), "report_date", "category", "pct")
    assert [per_date[d]["Bond"] for d in REPORT_DATES] == [0, 47.62, 0, 49.55]
    assert [per_date[d]["Equity"] for d in REPORT_DATES] == [100, 52.38, 100, 50.45]


def test_running_positions_grid(spark):
    e, _ = enriched_and_prices(spark)
    rows = {(r.account, r.ticker, r.report_date): r.quantity
            for r in positions.running_positions(e, "account").collect()}
    assert len(rows) == 3 * 4  # three traded pairs on four report dates
    assert [rows[("TFSA", "AAA", d)] for d in REPORT_DATES] == [10, 10, 6, 6]
    assert [rows[("RRSP", "BBB", d)] for d in REPORT_DATES] == [0, 5, 5, 5]
    assert [rows[("RRSP", "AAA", d)] for d in REPORT_DATES] == [0, 0, 0, 2]


def test_revised_price_counts_twice(spark):
    bars = build_price_bars(spark, extra=[("AAA.TO", D(2024, 1, 2), 10.5)])
    table = account_table(spark, bars=bars)
    assert [table[d]["TFSA"] for d in REPORT_DATES] == [410, 220, 208, 224]


def test_second_category_counts_twice(spark):
    secs = build_securities(spark, CATEGORY_ROWS + [("BBB", "Cash")])
    table = account_table(spark, securities=secs)
    assert [table[d]["RRSP"] for d in REPORT_DATES] == [0, 200, 0, 248]


def test_short_position(spark):
    rows = list(TRADE_ROWS)
    rows[5] = ("TFSA", D(2024, 1, 5), "AAA", -14.0)
    table = account_table(spark, trades=build_trades(spark, rows))
    assert [table[d]["TFSA"] for d in REPORT_DATES] == [100, 110, -52, -56]


def test_null_quantity_counts_as_zero(spark):
    rows = list(TRADE_ROWS)
    rows[5] = ("TFSA", D(2024, 1, 5), "AAA", None)
    table = account_table(spark, trades=build_trades(spark, rows))
    assert [table[d]["TFSA"] for d in REPORT_DATES] == [100, 110, 130, 140]


def test_null_account_leaves_account_report(spark):
    rows = list(TRADE_ROWS)
    rows[2] = (None, D(2024, 1, 3), "BBB", 5.0)
    table = account_table(spark, trades=build_trades(spark, rows))
    assert D(2024, 1, 3) not in table
    assert table[D(2024, 1, 8)]["RRSP"] == 28


def test_dividend_income(spark):
    e, _ = enriched_and_prices(spark)
    dm = market.dividend_master(build_dividends(spark))
    got = sorted((r.account, r.ticker, r.ex_day, round(r.income, 6))
                 for r in holdings.dividend_income(e, dm).collect())
    assert got == [("RRSP", "BBB", D(2024, 1, 4), 1.25),
                   ("TFSA", "AAA", D(2024, 1, 3), 1.0),
                   ("TFSA", "AAA", D(2024, 1, 5), 5.0)]


def test_ticker_performance(spark):
    e, prices = enriched_and_prices(spark)
    got = {r.ticker: (r.quantity, r.net_invested, r.market_value, r.gain, r.price_return_pct)
           for r in holdings.ticker_performance(e, prices).collect()}
    assert got == {"AAA": (8, 76, 112, 36, 40), "BBB": (5, 100, 110, 10, 10)}


def test_dropped_trades_reasons(spark):
    _, prices = enriched_and_prices(spark)
    dropped = {r.ticker + "@" + str(r.trade_date): r.reason for r in enrich.dropped_trades(
        build_trades(spark), build_securities(spark), prices).collect()}
    assert dropped == {"MSFT@2024-01-04": "no_price", "ZZZ@2024-01-04": "no_category",
                       "AAA@2024-01-06": "no_price"}


@pytest.mark.parametrize("value,expected", [
    (0.125, 0.12), (0.545, 0.55), (0.575, 0.57), (1.015, 1.01), (0.004, 0.0), (-0.001, 0.0)])
def test_round_half_even_on_scaled_value(spark, value, expected):
    got = spark.range(1).select(round2(F.lit(value)).alias("r")).first().r
    assert got == expected and str(got) != "-0.0"


@pytest.mark.parametrize("symbol,expected", [
    ("MSFT", "MSF"), ("GOOGL", "GOOGL"), ("VUN.TO", "VUN"), ("XIT.TO", "XI"),
    ("BMO.TO", "BM"), ("T.TO", "")])
def test_character_trim_of_price_symbols(spark, symbol, expected):
    got = spark.range(1).select(trim_ticker_chars(F.lit(symbol)).alias("t")).first().t
    assert got == expected


def test_dividend_master_skips_line_one(spark):
    dm = market.dividend_master(build_dividends(spark))
    assert dm.count() == 4
    assert dm.where(F.col("dividend") == 9.99).count() == 0
