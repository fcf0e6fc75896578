"""Data that arrives late, in part files, or not at all."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tallyspark.operators.holdings import realized_gains_average_cost
from tallyspark.operators.market import fill_price_gaps
from tallyspark.plans import holdings, market, streams

TABLES = ["securities", "watchlist", "price_bars", "dividend_events", "trades", "quote_ticks"]


@pytest.fixture
def in_parts(spark, small_dir, tmp_path):
    """The tables as folders of several part files."""
    for name in TABLES:
        spark.read.parquet(f"{small_dir}/{name}.parquet").repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def rows_of(df) -> list[str]:
    return sorted(map(str, df.collect()))


def test_streams_read_folders_of_part_files(spark, in_parts):
    assert rows_of(streams.stream_dividend_master(spark, in_parts)) == rows_of(market.dividend_master(spark, in_parts))


def test_restatement_without_earlier_trades(spark, small_dir):
    first = dt.datetime(2010, 1, 1, tzinfo=dt.timezone.utc)
    changed = holdings.report_restatement(spark, small_dir, first)
    assert changed.where(F.col("old_value").isNotNull()).count() == 0
    assert changed.count() > 0


def test_average_cost_of_many_half_sales(spark):
    shares = cost = gain = 0.0
    rows = []
    for i in range(5000):
        rows.append(("A", "T", dt.datetime(2020, 1, 1) + dt.timedelta(minutes=2 * i), 2 * i, 10.0, 5.0 + i % 7, 1.0))
        shares, cost = shares + 10, cost + 10 * (5.0 + i % 7) + 1
        half = shares / 2
        rows.append(("A", "T", dt.datetime(2020, 1, 1) + dt.timedelta(minutes=2 * i + 1), 2 * i + 1, -half, 6.0, 0.0))
        shares, cost, gain = half, cost / 2, gain + half * 6 - cost / 2
    table = spark.createDataFrame(rows, "account string, ticker string, trade_time timestamp_ntz, entry_id long, "
                                        "quantity double, price double, commission double")
    got = realized_gains_average_cost(table).first()
    assert got["trades"] == 10_000
    assert [got["shares"], got["cost_basis"], got["realized_gain"]] == pytest.approx([shares, cost, gain])


def test_weekend_close_is_carried_to_monday(spark):
    closes = [(dt.date(2024, 1, 5), 10.0), (dt.date(2024, 1, 6), 20.0), (dt.date(2024, 1, 9), 30.0)]
    master = spark.createDataFrame([("T", day, close, close, close, close, 1) for day, close in closes],
                                   "ticker string, bar_date date, open double, high double, low double, close double, volume long")
    got = {r["bar_date"].day: (r["close"], r["filled"]) for r in fill_price_gaps(master).collect()}
    assert got == {5: (10.0, False), 8: (20.0, True), 9: (30.0, False)}
