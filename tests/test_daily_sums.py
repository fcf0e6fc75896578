"""Account values over many days: right sums, and little to shuffle."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyspark.operators import positions
from tallyspark.plans import holdings, reports, returns
from tallyspark.sources.tables import SCHEMAS

ACCOUNTS, TICKERS, DAYS = 3000, 4, 1000


@pytest.fixture(scope="module")
def many_accounts(spark, tmp_path_factory):
    """Made-up tables: every account buys each ticker once, on any of 1,000 days."""
    folder = str(tmp_path_factory.mktemp("many-accounts"))
    ticker = F.concat(F.lit("ABC"), F.chr(F.lit(65) + F.col("t")))
    trades = spark.range(ACCOUNTS * TICKERS).withColumn("t", F.col("id") % TICKERS).select(
        F.col("id").alias("entry_id"), F.concat(F.lit("CASH-"), (F.col("id") / TICKERS).cast("int")).alias("account"),
        F.timestamp_add("DAY", (F.col("id") * 7 % DAYS).cast("int"), F.lit("2018-01-01 12:00:00").cast("timestamp_ntz")).alias("trade_time"),
        ticker.alias("ticker"), F.lit("BUY").alias("action"), (F.rand(1) * 100).alias("quantity"), F.lit(10.0).alias("price"),
        F.lit("book").alias("workbook"), F.lit("2018").alias("sheet"), F.col("id").cast("int").alias("row_no"),
        F.lit("2019-01-01 00:00:00").cast("timestamp").alias("recorded_at"))
    bars = spark.range(DAYS * TICKERS).withColumn("t", F.col("id") % TICKERS).select(
        F.lit("history").alias("snapshot"), F.col("id").cast("int").alias("line_no"), ticker.alias("ticker"),
        F.date_add(F.lit("2018-01-01").cast("date"), (F.col("id") / TICKERS).cast("int")).alias("bar_date"),
        (10 + F.rand(2)).alias("close"))
    securities = spark.range(TICKERS).withColumn("t", F.col("id")).select(ticker.alias("ticker"), F.lit("Equity").alias("category"))
    for name, table in (("trades", trades), ("price_bars", bars), ("securities", securities)):
        columns = [(F.col(f.name) if f.name in table.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in SCHEMAS[name]]
        table.select(*columns).write.parquet(f"{folder}/{name}.parquet")
    spark.createDataFrame([], SCHEMAS["dividend_events"]).write.parquet(f"{folder}/dividend_events.parquet")
    return folder


def shuffled_bytes(spark) -> int:
    sc = spark.sparkContext._jsc.sc()
    sc.listenerBus().waitUntilEmpty()
    return sc.statusStore().executorSummary("driver").totalShuffleWrite()


@pytest.mark.parametrize("job", [
    returns.account_time_weighted_return, returns.account_value_at_risk, holdings.daily_account_values,
    reports.total_portfolio_value, reports.month_end_account_values,
    reports.category_allocation_by_account, holdings.report_restatement, returns.ticker_rule_impact], ids=lambda job: job.__name__)
def test_shuffles_holdings_not_days(spark, many_accounts, job):
    before = shuffled_bytes(spark)
    job(spark, many_accounts).write.format("noop").mode("overwrite").save()
    # 3,000 accounts on 1,000 days are 24 MB of values alone.
    assert shuffled_bytes(spark) - before < 12_000_000


def test_values_only_month_ends(spark):
    """Made-up trades and closes: shares bought between two month ends count from the later one."""
    days = [dt.date(2024, 1, 3), dt.date(2024, 1, 30), dt.date(2024, 2, 5), dt.date(2024, 4, 2), dt.date(2024, 4, 9)]
    flows = spark.createDataFrame([("a", "T", day, 1.0) for day in days], "account string, ticker string, trade_date date, flow double")
    prices = spark.createDataFrame([("T", day, 10.0) for day in days], "ticker string, bar_date date, close double")
    rows = positions.account_values(flows, prices, ["account"], dates=positions.month_end_dates(flows)).collect()
    assert {(r.report_date, r.market_value) for r in rows} == {(days[1], 20.0), (days[2], 30.0), (days[4], 50.0)}


@pytest.mark.parametrize("job", [returns.account_value_at_risk, returns.account_value_projection], ids=lambda job: job.__name__)
def test_replays_days_unshuffled(spark, many_accounts, job):
    before = shuffled_bytes(spark)
    job(spark, many_accounts).write.format("noop").mode("overwrite").save()
    # The worst twentieth of the days of all accounts is 1.2 MB, and their replayed years 390 MB.
    assert shuffled_bytes(spark) - before < 2_000_000


@pytest.mark.parametrize("job", [holdings.unpriced_holdings, reports.valued_positions_by_account], ids=lambda job: job.__name__)
def test_positions_meet_days_unshuffled(spark, many_accounts, job):
    # As with price tables that are too large to broadcast.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        before = shuffled_bytes(spark)
        job(spark, many_accounts).write.format("noop").mode("overwrite").save()
        assert shuffled_bytes(spark) - before < 4_000_000
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def gaps(spark):
    """Trades on days 1, 3, 5 and 7, and closes that miss some of them."""
    def day(n):
        return dt.date(2024, 1, n)
    trades = [("a", "T", day(1), 10.0), ("a", "T", day(7), -10.0), ("b", "U", day(3), 5.0), ("c", "T", day(5), 1.0), ("c", "V", day(7), 2.0)]
    closes = [("T", day(1), 4.0), ("T", day(4), 5.0), ("T", day(5), None), ("U", day(3), 2.0), ("U", day(3), 3.0), (None, day(3), 1.0)]
    return (spark.createDataFrame(trades, "account string, ticker string, trade_date date, quantity double"),
            spark.createDataFrame(closes, "ticker string, bar_date date, close double"))


def test_unpriced_positions(gaps):
    rows = {(r.account, r.ticker, r.report_date.day, r.quantity, r.last_priced_date and r.last_priced_date.day)
            for r in positions.unpriced_positions(*gaps, "account").collect()}
    assert rows == {("a", "T", 3, 10.0, 1), ("a", "T", 5, 10.0, 4), ("b", "U", 5, 5.0, 3), ("b", "U", 7, 5.0, 3),
                    ("c", "T", 5, 1.0, 4), ("c", "T", 7, 1.0, 4), ("c", "V", 7, 2.0, None)}


def test_valued_positions(gaps):
    rows = {(r.account, r.ticker, r.report_date.day, r.quantity, r.close_rows, r.market_value)
            for r in positions.valued_positions(*gaps, "account").collect()}
    assert rows == {("a", "T", 1, 10.0, 1, 40.0), ("a", "T", 5, 10.0, 1, 0.0), ("b", "U", 3, 5.0, 2, 25.0),
                    ("c", "T", 1, 0.0, 1, 0.0), ("c", "T", 5, 1.0, 1, 0.0)}
