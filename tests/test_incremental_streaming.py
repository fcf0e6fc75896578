"""Incremental and streaming jobs end equal to their batch definitions."""

from __future__ import annotations

import datetime as dt
import glob
import tempfile

import pytest
from pyspark.sql import functions as F

from tallyspark.operators import ledger as led
from tallyspark.operators import market, ticks
from tallyspark.operators.holdings import latest_positions
from tallyspark.plans.inputs import Inputs
from tallyspark.sources.tables import read_table
from tallyspark.streaming import jobs

from conftest import assert_same_rows, deliver, split_table


def test_stream_price_master_survives_restart(spark, small_dir):
    feed = split_table(spark, small_dir, "price_bars", 3, "fetched_at")
    out = tempfile.mkdtemp(prefix="tallyspark-stream-")
    deliver(feed, 1, "price_bars")
    jobs.stream_price_master(spark, feed, out)          # first run, then stop
    deliver(feed, 2, "price_bars")
    deliver(feed, 3, "price_bars")
    got = jobs.stream_price_master(spark, feed, out)    # restart from checkpoint
    want = market.price_master(read_table(spark, small_dir, "price_bars"))
    assert_same_rows(got.toPandas(), want.toPandas())


def test_stream_minute_bars_equal_batch_bars(spark, small_dir):
    feed = split_table(spark, small_dir, "quote_ticks", 3, "received_at")
    out = tempfile.mkdtemp(prefix="tallyspark-stream-")
    want = ticks.resample_intraday_bars(read_table(spark, small_dir, "quote_ticks"), "1m").toPandas()
    finished = set(want.itertuples(index=False, name=None))
    for k in (1, 2, 3):
        deliver(feed, k, "quote_ticks")
        got = jobs.stream_minute_bars(spark, feed, out)
        # What is stored stays as it is, whatever arrives later.
        stored = set(spark.read.parquet(f"{out}/table").toPandas()[list(want)].itertuples(index=False, name=None))
        assert stored and stored <= finished
    assert len(stored) < len(want)
    assert_same_rows(got.toPandas(), want)


def test_stream_vwap_windows_equal_batch_windows(spark, small_dir):
    out = tempfile.mkdtemp(prefix="tallyspark-stream-")
    got = jobs.stream_tick_vwap_windows(spark, small_dir, out).toPandas()
    t = ticks.unique_ticks(read_table(spark, small_dir, "quote_ticks"))
    minute = F.timestamp_micros(F.floor(F.unix_micros("ts") / 60_000_000) * 60_000_000)
    starts = t.select("*", F.explode(F.sequence(F.lit(0), F.lit(4))).alias("back")) \
        .withColumn("window_start", minute - F.expr("make_interval(0,0,0,0,0,back,0)"))
    want = starts.groupBy("ticker", "window_start").agg(
        F.count(F.lit(1)).alias("ticks"),
        F.coalesce(F.sum("size"), F.lit(0)).cast("bigint").alias("volume"),
        F.sum(F.col("price") * F.col("size")).alias("_n"),
        F.max("price").alias("high"), F.min("price").alias("low")).select(
        "ticker", "window_start",
        (F.col("window_start") + F.expr("INTERVAL 5 MINUTES")).alias("window_end"),
        "ticks", "volume", F.when(F.col("volume") != 0, F.col("_n") / F.col("volume")).alias("vwap"),
        "high", "low")
    assert_same_rows(got, want.toPandas())


def test_stream_running_positions_equal_latest_quantities(spark, small_dir):
    i = Inputs(spark, small_dir)
    out = tempfile.mkdtemp(prefix="tallyspark-stream-")
    got = jobs.stream_running_positions(spark, small_dir, out, i.securities, i.prices)
    want = latest_positions(i.enriched, i.prices).select("account", "ticker", "quantity")
    assert_same_rows(got.toPandas(), want.toPandas())


def test_stream_ledger_quarantine_equals_validation(spark, small_dir):
    out = tempfile.mkdtemp(prefix="tallyspark-stream-")
    got = jobs.stream_ledger_quarantine(spark, small_dir, out).toPandas()
    want = led.ledger_violations(led.with_failed_rules(Inputs(spark, small_dir).trades)).toPandas()
    assert_same_rows(got, want)
