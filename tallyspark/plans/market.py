"""Named jobs of market-data ingestion: masters, watchlist feeds and checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.operators import market
from tallyspark.plans.inputs import Inputs
from tallyspark.sinks import publish as pub
from tallyspark.functions.scalars import ex_day
from tallyspark.session import scratch_path
from tallyspark.sources.snapshots import discover_snapshots as find_snapshots
from tallyspark.sources.snapshots import read_vendor_lines, vendor_dividend_lines, vendor_price_lines
from tallyspark.sources.snapshots import write_snapshots as write_snapshot_files

AS_OF = dt.date(2024, 12, 31)


def scan_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price snapshot lines without each file's second header line (line 1)."""
    return market.skip_header_lines(Inputs(spark, data_dir).price_bars)


def price_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidated, rounded, deduplicated price master; publishes a new
    version that replaces the previous one for readers."""
    i = Inputs(spark, data_dir)
    return pub.publish_and_read(i.price_master, i.out("price_master"))


def dividend_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidated dividend master (line 1 of each snapshot skipped)."""
    i = Inputs(spark, data_dir)
    return pub.publish_and_read(i.dividend_master, i.out("dividend_master"))


def ingest_prices(spark: SparkSession, data_dir: str, period: str = "max",
                  as_of: dt.date = AS_OF) -> DataFrame:
    """Watchlist price bars for a period ending at ``as_of`` (default max)."""
    i = Inputs(spark, data_dir)
    return market.ingest_prices(i.watchlist, i.price_master, period, as_of)


def ingest_dividends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole dividend history of every watchlist symbol."""
    i = Inputs(spark, data_dir)
    return market.ingest_dividends(i.watchlist, i.dividend_master)


def ingest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per watchlist symbol and kind: usable rows and ok/skipped; the status
    table is published beside the masters."""
    i = Inputs(spark, data_dir)
    status = market.ingest_status(i.watchlist, i.price_master, i.dividend_master)
    return pub.publish_and_read(status, i.out("ingest_status"))


def snapshot_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot file label per (kind, ticker) from its first master date."""
    i = Inputs(spark, data_dir)
    return market.snapshot_labels(i.price_master, i.dividend_master)


def write_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the price master as one snapshot folder per label; returns
    (label, ticker, rows) of what was written."""
    i = Inputs(spark, data_dir)
    return write_snapshot_files(i.price_master, i.out("snapshots"))


def discover_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both masters as snapshot folders into a fresh folder, then find
    every history and dividend snapshot below it, one path per snapshot."""
    i = Inputs(spark, data_dir)
    root = scratch_path(spark, "snapshots")
    write_snapshot_files(i.price_master, root, "history")
    write_snapshot_files(i.dividend_master.withColumn("ex_day", ex_day("ex_date")), root, "dividend")
    return find_snapshots(spark, root)


def publish_masters(i: Inputs) -> str:
    """Write both masters as two folders of one version, committed last, so readers see
    both new masters or both old ones. Returns the folder of versions."""
    root = i.out("market_data")
    version = f"{root}/{pub.new_version_name()}"
    i.price_master.write.parquet(f"{version}/price_master")
    i.dividend_master.write.parquet(f"{version}/dividend_master")
    pub.write_text(i.spark, f"{version}/_SUCCESS", "")
    return root


def read_masters(i: Inputs, root: str) -> tuple[DataFrame, DataFrame]:
    """The price and the dividend master of the newest committed version below ``root``."""
    version = pub.latest_version(i.spark, root)
    if version is None:
        raise FileNotFoundError(f"no committed version under {root}")
    prices, dividends = i.price_master.schema, i.dividend_master.schema
    return (i.spark.read.schema(prices).parquet(f"{version}/price_master"),
            i.spark.read.schema(dividends).parquet(f"{version}/dividend_master"))


def with_published_masters(i: Inputs) -> Inputs:
    """Publish both masters and let all that follows read the published ones."""
    i.price_master, i.dividend_master = read_masters(i, publish_masters(i))
    return i


def refresh_market_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and publish both masters, and summarise them."""
    i = with_published_masters(Inputs(spark, data_dir))
    return market.master_summary(i.price_master, i.dividend_master)


def masters_from_snapshots(i: Inputs, root: str) -> Inputs:
    """Build both masters from the vendor snapshot files below ``root`` and publish them.
    Line 1 of every file is skipped, as in the tables."""
    lines = read_vendor_lines(i.spark, root).where("line_no is null or line_no != 1")
    i.price_master = market.consolidated_prices(vendor_price_lines(lines.where("kind = 'history'")))
    i.dividend_master = market.consolidated_dividends(vendor_dividend_lines(lines.where("kind = 'dividend'")))
    return with_published_masters(i)


def masters_as_one(pmaster: DataFrame, dmaster: DataFrame) -> DataFrame:
    """Both masters as one table; columns of the other kind are null."""
    history = pmaster.select(F.lit("history").alias("kind"), "ticker", F.date_format("bar_date", "yyyy-MM-dd").alias("date"),
                             "open", "high", "low", "close", "volume", F.lit(None).cast("double").alias("dividend"))
    dividends = dmaster.select(F.lit("dividend").alias("kind"), "ticker", F.col("ex_date").alias("date"), "dividend")
    return history.unionByName(dividends, allowMissingColumns=True)


def first_bar_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last bar date, bar count and priced days per vendor ticker."""
    return market.first_bar_dates(Inputs(spark, data_dir).price_master)


def price_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticker-days with more than one price-master row."""
    return market.price_key_conflicts(Inputs(spark, data_dir).price_master)


def dividend_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticker ex-days with more than one dividend-master row."""
    return market.dividend_key_conflicts(Inputs(spark, data_dir).dividend_master)


def ticker_trim_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symbols that the character-trim rule maps unlike the suffix rule or
    onto another symbol."""
    return market.ticker_trim_collisions(Inputs(spark, data_dir).price_master)


def ticker_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker: span, bar days, missing weekdays and null-close days."""
    return market.ticker_coverage(Inputs(spark, data_dir).price_master)


def resample_daily_bars(spark: SparkSession, data_dir: str, interval: str = "1wk") -> DataFrame:
    """Daily master bars aggregated to 1d/5d/1wk/1mo/3mo buckets (default 1wk)."""
    return market.resample_daily_bars(Inputs(spark, data_dir).price_master, interval)


def fill_price_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every weekday of each ticker's priced span with the last known close."""
    return market.fill_price_gaps(Inputs(spark, data_dir).price_master)
