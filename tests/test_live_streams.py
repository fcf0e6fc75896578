"""Streams that keep values and alerts current, and the table they write to."""

from __future__ import annotations

import tempfile

import pandas as pd
import pytest

from tallyspark.operators.market import daily_closes
from tallyspark.plans import holdings, streams
from tallyspark.plans.inputs import Inputs
from tallyspark.streaming import jobs
from tallyspark.streaming.keyed import BATCHES_BETWEEN_COPIES, KeyedTable

from conftest import assert_same_rows, deliver, split_table


@pytest.fixture(scope="module", params=["small_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def expected_values(held: pd.DataFrame, ticks: pd.DataFrame) -> pd.DataFrame:
    ticks = ticks.assign(ticker=ticks.ticker.str.replace(r"[.TO]+$", "", regex=True)).sort_values(["ts", "seq"])
    newest = ticks.groupby("ticker").last()
    held = held[held.quantity.round(6) != 0]
    live = held.ticker.map(newest.price)
    held = held.assign(live=live.notna(), market_value=held.quantity * live.fillna(held.last_close).fillna(0), last_tick=held.ticker.map(newest.ts))
    return held.groupby("account").agg(holdings=("ticker", "size"), live=("live", "sum"), market_value=("market_value", "sum"),
                                       last_tick=("last_tick", "max")).reset_index()


def test_live_account_values(spark, data_dir):
    ticks = Inputs(spark, data_dir).quote_ticks.toPandas()
    held = holdings.latest_positions(spark, data_dir).toPandas()
    assert_same_rows(streams.stream_live_account_values(spark, data_dir).toPandas(), expected_values(held, ticks))


def test_live_account_values_in_any_order_of_arrival(spark, small_dir):
    latest = holdings.latest_positions(spark, small_dir)
    held = latest.toPandas()
    feed, out = split_table(spark, small_dir, "quote_ticks", 3, "received_at"), tempfile.mkdtemp(prefix="tallyspark-stream-")
    for k in (3, 1, 2):
        deliver(feed, k, "quote_ticks")
        got = jobs.stream_live_account_values(spark, feed, out, latest).toPandas()
        arrived = spark.read.parquet(f"{feed}/quote_ticks*.parquet").toPandas()
        assert_same_rows(got, expected_values(held, arrived))


def expected_alerts(i: Inputs, threshold: float) -> pd.DataFrame:
    closes = daily_closes(i.price_master).where("close > 0").toPandas().sort_values("bar_date")
    series = {t: (pd.to_datetime(g.bar_date).to_numpy(), g.close.to_numpy()) for t, g in closes.groupby("ticker")}
    watched = set(i.watchlist.toPandas().listing.str.strip().str.upper())
    found = {}
    for r in i.quote_ticks.toPandas().sort_values(["ts", "seq"]).itertuples():
        day = r.ts.normalize()
        days, prices = series.get(r.ticker, ((), ()))
        k = sum(d < day.to_datetime64() for d in days[-400:]) + max(len(days) - 400, 0) if len(days) else 0
        if r.ticker not in watched or not k:
            continue
        change = round(100 * (r.price / prices[k - 1] - 1), 6)
        if abs(change) >= threshold:
            found.setdefault((r.ticker, day, "up" if change > 0 else "down"), (r.ts, prices[k - 1], r.price, change))
    return pd.DataFrame([(*key, *row) for key, row in found.items()],
                        columns=["ticker", "day", "direction", "ts", "prev_close", "price", "change_pct"])


def test_price_alerts(spark, data_dir):
    i = Inputs(spark, data_dir)
    for threshold in (2.0, 0.5):
        assert_same_rows(streams.stream_price_alerts(spark, data_dir, threshold).toPandas(), expected_alerts(i, threshold))


def test_price_alerts_of_late_ticks(spark, small_dir):
    i = Inputs(spark, small_dir)
    feed, out = split_table(spark, small_dir, "quote_ticks", 2, "received_at"), tempfile.mkdtemp(prefix="tallyspark-stream-")
    for k in (2, 1):
        deliver(feed, k, "quote_ticks")
        got = jobs.stream_price_alerts(spark, feed, out, i.watchlist, daily_closes(i.price_master), 0.5)
    assert_same_rows(got.toPandas(), expected_alerts(i, 0.5))


def test_keyed_table_survives_stops_and_repeated_batches(spark):
    folder = tempfile.mkdtemp(prefix="tallyspark-keyed-")
    rows = lambda *r: spark.createDataFrame(list(r), "k string, v long")
    table = KeyedTable(spark, folder, rows(("a", 1)).schema, ["k"])
    content = lambda: {r.k: r.v for r in table.current().collect()}
    assert content() == {}
    table.record(rows(("a", 1), ("b", 1)), 0)
    table.record(rows(("a", 2)), 1)
    table.record(rows(("a", 2)), 1)
    assert content() == {"a": 2, "b": 1}
    # A batch that was stopped while writing has no mark of success.
    spark.createDataFrame([("b", 9, 2)], "k string, v long, _batch long").write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{folder}/{3:012d}-changes-0-0")
    assert content() == {"a": 2, "b": 1}
    for batch in range(2, BATCHES_BETWEEN_COPIES + 2):
        table.record(rows(("c", batch)), batch)
    assert content() == {"a": 2, "b": 1, "c": BATCHES_BETWEEN_COPIES + 1}
    assert len(table._committed()[1]) == 3
    table.replace(rows(("d", 1)))
    assert content() == {"d": 1}
