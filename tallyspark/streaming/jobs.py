"""Structured Streaming jobs: masters, bars, positions and ledger checks.

Every job reads its table folder as a file stream, so new files dropped
into the folder are picked up by later triggers, and writes through a
checkpointed sink, so a restarted query resumes from its last committed
micro-batch without losing or repeating rows:

* append sinks use Spark's file sink, whose commit log makes each batch's
  files visible exactly once; bars and windows of ticks are appended once no
  more ticks can reach them;
* results that change as rows arrive (positions, live values, alerts) go to a
  :class:`~tallyspark.streaming.keyed.KeyedTable`, which counts a replayed
  batch once.

``run_to_completion`` drives a query with the ``availableNow`` trigger,
processing everything present and stopping; a long-running deployment uses
``processingTime`` triggers instead.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallyspark.functions.scalars import normalize_price_ticker, round2, tidy_symbol
from tallyspark.functions.times import utc_day
from tallyspark.operators import ledger as led
from tallyspark.operators.enrich import full_trade_view
from tallyspark.operators.market import (
    DIVIDEND_MASTER_COLUMNS, PRICE_MASTER_COLUMNS, skip_header_lines,
)
from tallyspark.operators.returns import closes_up_to
from tallyspark.operators.ticks import vwap
from tallyspark.sinks.publish import stage
from tallyspark.sources.tables import SCHEMAS
from tallyspark.streaming.keyed import KeyedTable


def delivered(data_dir: str, name: str) -> str:
    """Pattern that finds single files and folders of part files of a table alike."""
    return f"{data_dir.rstrip('/')}/{name}*.parquet"


def stream_table(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """The files of table ``name`` under ``data_dir`` as a stream."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(delivered(data_dir, name))


def run_to_completion(writer: DataStreamWriter, checkpoint: str) -> None:
    query = (writer.option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def final_and_open(spark: SparkSession, data_dir: str, out_dir: str, lateness: str,
                   summarize: Callable[[DataFrame], DataFrame], start: str) -> DataFrame:
    """Windows of quote ticks: the stored ones, which are final, then those still open.

    ``summarize`` turns ticks into rows of equally long windows that begin at ``start``. The
    stream stores each row once the watermark has passed its window. Windows are closed in
    the order of time, so whatever begins after the last stored one is open; it is worked
    out from the ticks since then and never stored.
    """
    rows = summarize(stream_table(spark, data_dir, "quote_ticks").withWatermark("ts", lateness))
    table = f"{out_dir}/table"
    run_to_completion(rows.writeStream.format("parquet").option("path", table), f"{out_dir}/_checkpoint")
    final = spark.read.schema(rows.schema).parquet(table)
    last = final.agg(F.unix_micros(F.max(start))).first()[0]
    ticks = spark.read.schema(SCHEMAS["quote_ticks"]).parquet(delivered(data_dir, "quote_ticks"))
    if last is None:
        return summarize(ticks)
    since = F.timestamp_micros(F.lit(last))
    return final.unionByName(summarize(ticks.where(F.col("ts") > since)).where(F.col(start) > since))


def stream_price_master(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Price master maintained from snapshot lines arriving in any order.

    Streaming deduplication keeps one state entry per distinct bar, so a
    line repeated at any distance in time is emitted once; the file sink
    appends each new distinct bar exactly once.
    """
    lines = stream_table(spark, data_dir, "price_bars")
    bars = skip_header_lines(lines).select(
        "ticker", "bar_date", round2("open").alias("open"), round2("high").alias("high"),
        round2("low").alias("low"), round2("close").alias("close"), "volume")
    table = f"{out_dir}/table"
    run_to_completion(bars.dropDuplicates(PRICE_MASTER_COLUMNS).writeStream
                      .format("parquet").option("path", table), f"{out_dir}/_checkpoint")
    return spark.read.schema(bars.schema).parquet(table)


def stream_dividend_master(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Dividend master maintained from dividend lines arriving as a stream."""
    lines = stream_table(spark, data_dir, "dividend_events")
    rows = skip_header_lines(lines).select("ticker", "ex_date",
                                           round2("dividend").alias("dividend"))
    table = f"{out_dir}/table"
    run_to_completion(rows.dropDuplicates(DIVIDEND_MASTER_COLUMNS).writeStream
                      .format("parquet").option("path", table), f"{out_dir}/_checkpoint")
    return spark.read.schema(rows.schema).parquet(table)


def unique_by_time(ticks: DataFrame) -> DataFrame:
    """Ticks without repeated ones. Copies agree in time, which lets a stream forget them
    once the watermark has passed."""
    return ticks.dropDuplicates(["seq", "ts"])


def minute_bars(ticks: DataFrame) -> DataFrame:
    """One-minute bars of ticks in a table or a stream."""
    moment = F.struct("ts", "seq", "price")
    bars = unique_by_time(ticks).groupBy("ticker", F.window("ts", "1 minute").alias("w")).agg(
        F.min(moment).alias("_first"), F.max(moment).alias("_last"), F.max("price").alias("high"),
        F.min("price").alias("low"), F.coalesce(F.sum("size"), F.lit(0)).cast("bigint").alias("volume"),
        F.count(F.lit(1)).alias("ticks"))
    return bars.select("ticker", F.col("w.start").alias("bucket_start"), F.col("_first.price").alias("open"),
                       "high", "low", F.col("_last.price").alias("close"), "volume", "ticks")


def vwap_windows(ticks: DataFrame) -> DataFrame:
    """Five-minute windows that begin every minute, of ticks in a table or a stream."""
    volume, price = vwap(F.col("price"), F.col("size"))
    windows = unique_by_time(ticks).groupBy("ticker", F.window("ts", "5 minutes", "1 minute").alias("w")).agg(
        F.count(F.lit(1)).alias("ticks"), volume.alias("volume"), price.alias("vwap"),
        F.max("price").alias("high"), F.min("price").alias("low"))
    return windows.select("ticker", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                          "ticks", "volume", "vwap", "high", "low")


def stream_minute_bars(spark: SparkSession, data_dir: str, out_dir: str,
                       lateness: str = "5 hours") -> DataFrame:
    """One-minute OHLCV bars by event time from ticks arriving out of order. A bar is stored
    once no tick within ``lateness`` can change it."""
    return final_and_open(spark, data_dir, out_dir, lateness, minute_bars, "bucket_start")


def stream_tick_vwap_windows(spark: SparkSession, data_dir: str, out_dir: str,
                             lateness: str = "1 hour") -> DataFrame:
    """Sliding 5-minute windows every minute: ticks, volume, VWAP, high, low."""
    return final_and_open(spark, data_dir, out_dir, lateness, vwap_windows, "window_start")


def stream_running_positions(spark: SparkSession, data_dir: str, out_dir: str,
                             securities: DataFrame, prices: DataFrame) -> DataFrame:
    """Current position per (account, ticker) from ledger rows streaming in,
    enriched against static categories and prices (stream-static joins)."""
    trades = stream_table(spark, data_dir, "trades")
    enriched = full_trade_view(trades, securities, prices)
    held = (enriched.where(F.col("account").isNotNull())
            .groupBy("account", "ticker")
            .agg(F.sum(F.coalesce(F.col("quantity"), F.lit(0.0))).alias("quantity")))
    table = KeyedTable(spark, f"{out_dir}/table", held.schema, ["account", "ticker"])
    run_to_completion(held.writeStream.outputMode("update").foreachBatch(table.record),
                      f"{out_dir}/_checkpoint")
    return table.current()


def newest_tick(row: Column) -> Column:
    return F.max_by(row, F.struct("ts", "seq"))


def earliest_tick(row: Column) -> Column:
    return F.min_by(row, F.struct("ts", "seq"))


def live_values(holdings: DataFrame, live: DataFrame) -> DataFrame:
    """Accounts valued at live prices, else at last closes."""
    price = F.coalesce("price", "last_close", F.lit(0.0))
    return holdings.join(live, "ticker", "left").groupBy("account").agg(
        F.count(F.lit(1)).alias("holdings"), F.count("ts").alias("live"),
        F.sum(F.col("quantity") * price).alias("market_value"), F.max("ts").alias("last_tick"))


def stream_live_account_values(spark: SparkSession, data_dir: str, out_dir: str, latest: DataFrame,
                               ticker_rule: str = "trim_chars") -> DataFrame:
    """Value of each account, kept current while ticks arrive: account, holdings, live (how
    many have a live price), market_value, last_tick.

    ``latest`` holds the current holdings with their last closes. Every run values all of
    them first; after that a batch of ticks only revalues accounts that hold one of its
    tickers. A ticker's newest tick counts, whenever it arrives, so late and repeated ticks
    change nothing.
    """
    holdings = stage(latest.where(F.round("quantity", 6) != 0)
                     .select("account", "ticker", "quantity", "last_close"), "live-holdings")
    ticks = stream_table(spark, data_dir, "quote_ticks").select(
        normalize_price_ticker("ticker", ticker_rule).alias("ticker"), "ts", "seq", "price")
    prices = KeyedTable(spark, f"{out_dir}/prices", ticks.schema, ["ticker"], newest_tick)
    valued = live_values(holdings, prices.current())
    values = KeyedTable(spark, f"{out_dir}/values", valued.schema, ["account"])
    values.replace(valued)

    def update(batch: DataFrame, batch_id: int) -> None:
        newest = batch.groupBy("ticker").agg(newest_tick(F.struct(*batch.columns)).alias("_tick"))
        moved = prices.record(newest.select("_tick.*"), batch_id)
        touched = holdings.join(moved, "ticker", "left_semi").select("account").distinct()
        values.record(live_values(holdings.join(touched, "account", "left_semi"), prices.current()), batch_id)

    run_to_completion(ticks.writeStream.foreachBatch(update), f"{out_dir}/_checkpoint")
    return values.current()


def price_moves(ticks: DataFrame, symbols: DataFrame, closes: DataFrame, threshold: float) -> DataFrame:
    """First tick of each watched ticker, day and direction that is at least ``threshold``
    percent away from the close before that day."""
    watched = ticks.join(symbols, "ticker", "left_semi").withColumn("day", utc_day("ts"))
    days = watched.select("ticker", F.date_sub("day", 1).alias("trade_date"))
    before = closes_up_to(days, closes.join(symbols, "ticker", "left_semi")).select(
        "ticker", F.date_add("trade_date", 1).alias("day"), F.col("close").alias("prev_close"))
    change = F.round(100 * (F.col("price") / F.col("prev_close") - 1), 6)
    moves = watched.join(before, ["ticker", "day"]).withColumn("change_pct", change).withColumn(
        "direction", F.when(change >= threshold, "up").when(change <= -threshold, "down"))
    row = F.struct("ticker", "day", "direction", "ts", "seq", "prev_close", "price", "change_pct")
    return (moves.where("direction is not null").groupBy("ticker", "day", "direction")
            .agg(earliest_tick(row).alias("_row")).select("_row.*"))


def stream_price_alerts(spark: SparkSession, data_dir: str, out_dir: str, watchlist: DataFrame,
                        closes: DataFrame, threshold: float = 2.0) -> DataFrame:
    """Alerts for watched symbols that trade ``threshold`` percent or more away from their
    previous close: ticker, day, direction, ts, prev_close, price, change_pct.

    ``closes`` holds one close for each ticker and bar_date. The earliest such tick of a day
    counts, so a late one can replace an alert.
    """
    symbols = watchlist.select(tidy_symbol("listing").alias("ticker")).distinct()
    closes = stage(closes.where("close > 0"), "alert-closes")
    ticks = stream_table(spark, data_dir, "quote_ticks").select("ticker", "ts", "seq", "price")
    empty = spark.createDataFrame([], ticks.schema)
    alerts = KeyedTable(spark, f"{out_dir}/table", price_moves(empty, symbols, closes, threshold).schema,
                        ["ticker", "day", "direction"], earliest_tick)

    def update(batch: DataFrame, batch_id: int) -> None:
        alerts.record(price_moves(batch, symbols, closes, threshold), batch_id)

    run_to_completion(ticks.writeStream.foreachBatch(update), f"{out_dir}/_checkpoint")
    return alerts.current().drop("seq")


def stream_ledger_quarantine(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Validate streaming ledger rows: failing rows (with their rules) go to a
    quarantine table, passing rows to a clean ledger, and one row per failed
    rule to the violations table. Each micro-batch writes its own folder,
    replaced as a whole if the batch is replayed."""
    trades = stream_table(spark, data_dir, "trades")

    def route(batch: DataFrame, batch_id: int) -> None:
        checked = led.with_failed_rules(batch).checkpoint()
        part = f"batch={batch_id:012d}"
        led.quarantine_rows(checked).write.mode("overwrite").parquet(f"{out_dir}/quarantine/{part}")
        led.clean_rows(checked).write.mode("overwrite").parquet(f"{out_dir}/clean/{part}")
        led.ledger_violations(checked).write.mode("overwrite").parquet(f"{out_dir}/violations/{part}")

    run_to_completion(trades.writeStream.foreachBatch(route), f"{out_dir}/_checkpoint")
    return spark.read.parquet(f"{out_dir}/violations").drop("batch")
