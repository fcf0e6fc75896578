"""Named streaming jobs: each runs its stream over the tables present and
returns the resulting table.

The sink and checkpoint folders are stable per job and input folder, so
running a job again resumes from its checkpoint instead of starting over.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from tallyspark.operators.holdings import latest_positions
from tallyspark.operators.market import daily_closes
from tallyspark.plans.inputs import Inputs
from tallyspark.streaming import jobs


def _out(i: Inputs, job: str) -> str:
    tag = hashlib.sha1(i.data_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{i.out(job)}/{tag}"


def stream_price_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price master maintained from streaming snapshot lines."""
    i = Inputs(spark, data_dir)
    return jobs.stream_price_master(spark, data_dir, _out(i, "stream_price_master"))


def stream_dividend_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dividend master maintained from streaming dividend lines."""
    i = Inputs(spark, data_dir)
    return jobs.stream_dividend_master(spark, data_dir, _out(i, "stream_dividend_master"))


def stream_minute_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-minute bars by event time from streaming quote ticks."""
    i = Inputs(spark, data_dir)
    return jobs.stream_minute_bars(spark, data_dir, _out(i, "stream_minute_bars"))


def stream_tick_vwap_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sliding five-minute VWAP windows from streaming quote ticks."""
    i = Inputs(spark, data_dir)
    return jobs.stream_tick_vwap_windows(spark, data_dir, _out(i, "stream_tick_vwap_windows"))


def stream_running_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current positions from streaming ledger rows."""
    i = Inputs(spark, data_dir)
    return jobs.stream_running_positions(spark, data_dir, _out(i, "stream_running_positions"),
                                         i.securities, i.prices)


def stream_live_account_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every account's value at the newest prices from streaming quote ticks."""
    i = Inputs(spark, data_dir)
    return jobs.stream_live_account_values(spark, data_dir, _out(i, "stream_live_account_values"),
                                           latest_positions(i.enriched, i.prices), i.ticker_rule)


def stream_price_alerts(spark: SparkSession, data_dir: str, threshold: float = 2.0) -> DataFrame:
    """Watched symbols that trade far from their previous close, from streaming quote ticks."""
    i = Inputs(spark, data_dir)
    # Alerts of another threshold are other alerts, so each has its own table.
    return jobs.stream_price_alerts(spark, data_dir, f"{_out(i, 'stream_price_alerts')}/{threshold:g}",
                                    i.watchlist, daily_closes(i.price_master), threshold)


def stream_ledger_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule violations of streaming ledger rows, with quarantine and clean tables."""
    i = Inputs(spark, data_dir)
    return jobs.stream_ledger_quarantine(spark, data_dir, _out(i, "stream_ledger_quarantine"))
