"""Shared inputs of the named jobs: the tables and the derived masters.

Every job reads the raw tables under one data folder and derives the price
master, dividend master and enriched trades lazily, so Catalyst sees one
plan per job and prunes columns and pushes filters down to the scans.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tallyspark.operators import enrich, market
from tallyspark.session import output_root
from tallyspark.sources.tables import Tables


# Configuration key naming how price symbols become ledger tickers in every job:
# ``trim_chars`` (default) or ``suffix``.
TICKER_RULE_KEY = "tallyspark.ticker.rule"


class Inputs:
    """The tables below ``data_dir`` and what jobs derive from them. Each can be replaced
    by assignment, such as a price master by its published copy."""

    def __init__(self, spark: SparkSession, data_dir: str, ticker_rule: str | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.tables = Tables(spark, data_dir)
        self.ticker_rule = ticker_rule or spark.conf.get(TICKER_RULE_KEY, "trim_chars")

    @cached_property
    def trades(self) -> DataFrame:
        return self.tables.trades

    @cached_property
    def securities(self) -> DataFrame:
        return self.tables.securities

    @property
    def watchlist(self) -> DataFrame:
        return self.tables.watchlist

    @property
    def price_bars(self) -> DataFrame:
        return self.tables.price_bars

    @property
    def dividend_events(self) -> DataFrame:
        return self.tables.dividend_events

    @property
    def quote_ticks(self) -> DataFrame:
        return self.tables.quote_ticks

    @cached_property
    def price_master(self) -> DataFrame:
        return market.price_master(self.price_bars)

    @cached_property
    def dividend_master(self) -> DataFrame:
        return market.dividend_master(self.dividend_events)

    @cached_property
    def prices(self) -> DataFrame:
        """Price master with vendor symbols normalised to ledger tickers."""
        return market.normalized_prices(self.price_master, self.ticker_rule)

    def enriched_from(self, trades: DataFrame) -> DataFrame:
        return enrich.full_trade_view(trades, self.securities, self.prices)

    @cached_property
    def enriched(self) -> DataFrame:
        return self.enriched_from(self.trades)

    def out(self, job: str) -> str:
        """Folder a job publishes into."""
        return f"{output_root(self.spark)}/{job}"
