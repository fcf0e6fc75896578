"""Watchlist feeds, daily bars, master checks and report tables against SQL in DuckDB.

The masters and value reports that the statements build on are stated in SQL as well, so
no expected value comes from the Spark jobs."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tallyspark.operators import market as ops
from tallyspark.plans import holdings, market, reports
from tallyspark.plans.inputs import Inputs
from tallyspark.plans.oracles import (ACCOUNT_VALUE_REPORT_SQL, ALLOCATION_REPORT_SQL, CATEGORY_VALUE_REPORT_SQL,
                                      DIVIDEND_MASTER_SQL, LATEST_POSITIONS_SQL, PRICE_MASTER_SQL)
from tallyspark.sinks.publish import latest_version

from conftest import assert_same_rows, duck_query

WITH = f"""
WITH p AS ({PRICE_MASTER_SQL}), d AS (SELECT *, TRY_CAST(substr(ex_date, 1, 10) AS DATE) AS ex_day FROM ({DIVIDEND_MASTER_SQL})),
w AS (SELECT DISTINCT upper(trim(listing)) AS listing FROM watchlist WHERE listing IS NOT NULL),
t AS (SELECT DISTINCT ticker, regexp_replace(ticker, '[.TO]+$', '') AS trimmed, regexp_replace(ticker, '[.]TO$', '') AS suffix_form
      FROM p WHERE ticker IS NOT NULL),
v AS ({ACCOUNT_VALUE_REPORT_SQL})
"""

# What each job returns.
EXPECTED = {
    market.scan_snapshots: "SELECT * FROM price_bars WHERE line_no <> 1",
    market.ingest_dividends: "SELECT ticker, ex_date, dividend FROM d WHERE ticker IN (SELECT listing FROM w)",
    market.ingest_status: """
        SELECT *, CASE WHEN rows > 0 THEN 'ok' ELSE 'skipped' END AS status FROM (
            SELECT listing, 'history' AS kind, (SELECT count(*) FROM p WHERE ticker = listing AND bar_date IS NOT NULL AND close IS NOT NULL) AS rows FROM w
            UNION ALL
            SELECT listing, 'dividend', (SELECT count(*) FROM d WHERE ticker = listing AND ex_day IS NOT NULL) FROM w)""",
    market.refresh_market_data: """
        SELECT 'history' AS kind, ticker, count(*) AS rows, min(bar_date) AS first_date, max(bar_date) AS last_date FROM p GROUP BY ticker
        UNION ALL SELECT 'dividend', ticker, count(*), min(ex_day), max(ex_day) FROM d GROUP BY ticker""",
    market.snapshot_labels: """
        SELECT kind, ticker, first_date, kind || '_' || ticker || '_' || strftime(first_date, '%Y-%m-%d') || '_max.csv' AS label FROM (
            SELECT 'history' AS kind, ticker, min(bar_date) AS first_date FROM p GROUP BY ticker
            UNION ALL SELECT 'dividend', ticker, min(ex_day) FROM d GROUP BY ticker)
        WHERE ticker IS NOT NULL AND first_date IS NOT NULL""",
    market.dividend_key_conflicts: """
        SELECT ticker, ex_day, count(*) AS rows, min(dividend) AS min_dividend, max(dividend) AS max_dividend
        FROM d GROUP BY ticker, ex_day HAVING count(*) >= 2""",
    market.ticker_trim_collisions: """
        SELECT * FROM (SELECT *, count(*) OVER (PARTITION BY trimmed) - 1 AS shared_with FROM t)
        WHERE trimmed <> suffix_form OR shared_with > 0""",
    market.ticker_coverage: """
        SELECT ticker, min(bar_date) AS first_date, max(bar_date) AS last_date, count(*) AS bar_days,
               (SELECT count(*) FROM range(min(bar_date)::TIMESTAMP, max(bar_date) + INTERVAL 1 DAY, INTERVAL 1 DAY) r(x) WHERE isodow(x) < 6)
               - count(*) FILTER (isodow(bar_date) < 6) AS missing_weekdays,
               count(*) FILTER (closes = 0) AS null_close_days
        FROM (SELECT ticker, bar_date, count(close) AS closes FROM p WHERE ticker IS NOT NULL AND bar_date IS NOT NULL GROUP BY ALL)
        GROUP BY ticker""",
    reports.total_portfolio_value: """
        SELECT report_date, sum(market_value) AS market_value, count(*) FILTER (market_value <> 0) AS accounts FROM v GROUP BY report_date""",
    reports.month_end_account_values: """
        SELECT date_trunc('month', report_date)::DATE AS month, account, report_date, market_value FROM v
        WHERE report_date IN (SELECT max(report_date) FROM v GROUP BY date_trunc('month', report_date))""",
    reports.unpivot_wide_report: "SELECT report_date, account, market_value AS value FROM v WHERE market_value IS NOT NULL",
    holdings.holders_per_ticker: f"""
        SELECT ticker, count(*) FILTER (quantity > 0) AS holders, count(*) FILTER (quantity < 0) AS short_holders, sum(quantity) AS shares
        FROM ({LATEST_POSITIONS_SQL}) GROUP BY ticker""",
}


@pytest.fixture(scope="module", params=["small_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_job(spark, data_dir, job):
    assert_same_rows(job(spark, data_dir).toPandas(), duck_query(data_dir, WITH + EXPECTED[job]))


@pytest.fixture(scope="module")
def master(spark, data_dir):
    return Inputs(spark, data_dir).price_master.cache()


# Which bars ``p`` of a watchlist symbol each period keeps.
PERIODS = {
    "1d": "place <= 1", "5d": "place <= 5", "ytd": "bar_date >= date_trunc('year', day)", "max": "true",
    **{f"{n}mo": f"bar_date > day - INTERVAL {n} MONTH" for n in (1, 3, 6)},
    **{f"{n}y": f"bar_date > day - INTERVAL {n} YEAR" for n in (1, 2, 5, 10)},
}


@pytest.mark.parametrize("as_of", [dt.date(2024, 12, 31), dt.date(2023, 3, 31)])
def test_every_period(spark, data_dir, master, as_of):
    assert set(PERIODS) == set(ops.PERIODS)
    for period, kept in PERIODS.items():
        got = ops.ingest_prices(Inputs(spark, data_dir).watchlist, master, period, as_of)
        want = duck_query(data_dir, WITH + f"""
            SELECT ticker, bar_date, open, high, low, close, volume FROM (
                SELECT *, DATE '{as_of}' AS day, dense_rank() OVER (PARTITION BY ticker ORDER BY bar_date DESC) AS place
                FROM p WHERE ticker IN (SELECT listing FROM w) AND bar_date <= DATE '{as_of}') WHERE {kept}""")
        assert_same_rows(got.toPandas(), want)


# First day of the bar that holds ``bar_date``.
INTERVALS = {
    "1d": "bar_date", "5d": "DATE '1970-01-01' + CAST(floor((bar_date - DATE '1970-01-01') / 5.0) * 5 AS INTEGER)",
    "1wk": "date_trunc('week', bar_date)::DATE", "1mo": "date_trunc('month', bar_date)::DATE", "3mo": "date_trunc('quarter', bar_date)::DATE",
}


def test_every_interval(data_dir, master):
    assert set(INTERVALS) == set(ops.DAILY_INTERVALS)
    for interval, start in INTERVALS.items():
        want = duck_query(data_dir, WITH + f""",
            b AS (SELECT *, {start} AS bucket_start FROM p WHERE bar_date IS NOT NULL)
            SELECT ticker, bucket_start,
                   first(open ORDER BY bar_date, open DESC) FILTER (open IS NOT NULL) AS open, max(high) AS high, min(low) AS low,
                   first(close ORDER BY bar_date DESC, close DESC) FILTER (close IS NOT NULL) AS close, sum(volume)::BIGINT AS volume
            FROM b GROUP BY ticker, bucket_start""")
        assert_same_rows(ops.resample_daily_bars(master, interval).toPandas(), want)


def test_report_bundle(spark, data_dir):
    want = duck_query(data_dir, f"""
        SELECT 'Asset_Accounts' AS report, report_date, account AS series, market_value AS value FROM ({ACCOUNT_VALUE_REPORT_SQL})
        UNION ALL SELECT 'Asset_Values', report_date, category, market_value FROM ({CATEGORY_VALUE_REPORT_SQL})
        UNION ALL SELECT 'Asset_Allocation', report_date, category, pct FROM ({ALLOCATION_REPORT_SQL})""")
    assert_same_rows(reports.report_bundle(spark, data_dir).select(*want.columns).toPandas(), want)
    stored = latest_version(spark, Inputs(spark, data_dir).out("report_bundle"))
    one = spark.read.parquet(f"{stored}/report=Asset_Values")
    assert one.count() == (want.report == "Asset_Values").sum()


def test_stop_between_the_masters_leaves_both_old_ones(spark, small_dir):
    old = Inputs(spark, small_dir)
    root = market.publish_masters(old)
    new = Inputs(spark, small_dir)
    new.price_master = old.price_master.where("volume > 1000")
    new.dividend_master = old.dividend_master.withColumn("dividend", F.raise_error(F.lit("stopped")).cast("double"))
    with pytest.raises(Exception, match="stopped"):
        market.publish_masters(new)
    for read, want in zip(market.read_masters(new, root), (old.price_master, old.dividend_master)):
        assert_same_rows(read.toPandas(), want.toPandas())
