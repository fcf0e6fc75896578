"""Readers for the portfolio tables, each with a declared schema.

A declared schema keeps every job independent of type inference and makes a
drifted file fail loudly at scan time instead of producing silently wrong
columns. Only the columns a job selects are read: Parquet column pruning
and filter pushdown reach the scan because the readers stay lazy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SECURITIES = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("listing", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("exchange", T.StringType()),
    T.StructField("currency", T.StringType()),
    T.StructField("listed_on", T.DateType()),
])

WATCHLIST = T.StructType([
    T.StructField("listing", T.StringType()),
    T.StructField("list_name", T.StringType()),
    T.StructField("added_on", T.DateType()),
])

PRICE_BARS = T.StructType([
    T.StructField("snapshot", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("bar_date", T.DateType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("adj_close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
])

DIVIDEND_EVENTS = T.StructType([
    T.StructField("snapshot", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("ex_date", T.StringType()),
    T.StructField("dividend", T.DoubleType()),
    T.StructField("fetched_at", T.TimestampType()),
])

TRADES = T.StructType([
    T.StructField("entry_id", T.LongType()),
    T.StructField("workbook", T.StringType()),
    T.StructField("sheet", T.StringType()),
    T.StructField("row_no", T.IntegerType()),
    T.StructField("account", T.StringType()),
    T.StructField("trade_time", T.TimestampNTZType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("action", T.StringType()),
    T.StructField("quantity", T.DoubleType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("commission", T.DoubleType()),
    T.StructField("currency", T.StringType()),
    T.StructField("memo", T.StringType()),
    T.StructField("recorded_at", T.TimestampType()),
])

QUOTE_TICKS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("size", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "securities": SECURITIES,
    "watchlist": WATCHLIST,
    "price_bars": PRICE_BARS,
    "dividend_events": DIVIDEND_EVENTS,
    "trades": TRADES,
    "quote_ticks": QUOTE_TICKS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one portfolio table from ``data_dir/<name>.parquet``."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


class Tables:
    """Lazy access to the portfolio tables stored under one folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)
