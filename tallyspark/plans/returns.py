"""Named jobs over returns and income: indexes, backtests, statements and risk."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.operators import analytics, income, outlook, positions, returns
from tallyspark.operators import holdings as hold
from tallyspark.operators import ledger as led
from tallyspark.plans.holdings import AS_OF
from tallyspark.plans.inputs import Inputs


def complete_dividend_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """One settled amount for each ticker and ex-day, oldest dividends included."""
    return income.complete_dividend_history(Inputs(spark, data_dir).dividend_events)


def _ledger_dividends(i: Inputs) -> DataFrame:
    return income.ledger_dividends(income.complete_dividend_history(i.dividend_events), i.ticker_rule)


def expected_dividend_income(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Dividends that each account's holdings can expect in the next twelve months."""
    i = Inputs(spark, data_dir)
    return income.expected_dividend_income(hold.positions_asof(i.enriched, i.prices, as_of), _ledger_dividends(i), as_of)


def _total_return_index(i: Inputs) -> DataFrame:
    return returns.total_return_index(i.price_master, income.complete_dividend_history(i.dividend_events))


def total_return_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Growth of 100 in each ticker, with and without dividends reinvested."""
    return _total_return_index(Inputs(spark, data_dir))


def watchlist_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Growth of each watchlist held in equal parts, rebalanced monthly."""
    i = Inputs(spark, data_dir)
    return returns.watchlist_backtest(i.watchlist, _total_return_index(i))


def monthly_account_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account's month: opening value, investments, income, gain, closing value."""
    i = Inputs(spark, data_dir)
    return returns.monthly_account_statement(led.deduplicated_ledger(i.trades), i.prices, _ledger_dividends(i))


def account_time_weighted_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly return of each account, free of the effect of purchases and sales."""
    i = Inputs(spark, data_dir)
    return returns.account_time_weighted_return(led.deduplicated_ledger(i.trades), i.prices)


def account_value_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each account's holdings could lose in a day, judged by all past days."""
    i = Inputs(spark, data_dir)
    return returns.account_value_at_risk(hold.latest_positions(i.enriched, i.prices), analytics.daily_returns(i.prices))


def account_value_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values that each account's holdings could reach in a year, from replays of past days."""
    i = Inputs(spark, data_dir)
    return outlook.account_value_projection(hold.latest_positions(i.enriched, i.prices), analytics.daily_returns(i.prices))


def lowest_risk_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mix of its own tickers with which each account would fluctuate least."""
    i = Inputs(spark, data_dir)
    return outlook.lowest_risk_mix(hold.latest_positions(i.enriched, i.prices), analytics.daily_returns(i.prices))


def index_fund_comparison(spark: SparkSession, data_dir: str, fund: str = "XQV.TO") -> DataFrame:
    """Each account's value beside what its money would have become in one index fund."""
    i = Inputs(spark, data_dir)
    history = income.complete_dividend_history(i.dividend_events)
    own = F.col("ticker") == fund
    index = returns.total_return_index(i.price_master.where(own), history.where(own))
    return returns.index_fund_comparison(led.deduplicated_ledger(i.trades), i.prices, _ledger_dividends(i), index)


def ticker_rule_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account report cells that change when price symbols only lose a final ``.TO``."""
    sides = {name: Inputs(spark, data_dir, rule) for name, rule in (("trimmed_value", "trim_chars"), ("suffix_value", "suffix"))}
    both = positions.compared_values({name: (positions.account_flows(i.enriched, ["account"]), i.prices) for name, i in sides.items()})
    apart = F.coalesce(F.abs(F.col("trimmed_value") - F.col("suffix_value")) > 0.005, F.lit(True))
    return both.where(apart).select("report_date", "account", "trimmed_value", "suffix_value")
