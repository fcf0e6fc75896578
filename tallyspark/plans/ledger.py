"""Named jobs over the trade ledger: hygiene, activity and cash flows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyspark.operators import categories as cat
from tallyspark.operators import inference
from tallyspark.operators import ledger as led
from tallyspark.operators import sketches
from tallyspark.plans.inputs import Inputs
from tallyspark.sinks import publish as pub


def deduplicated_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per broker transaction (preferred copy, ticker tidied);
    publishes the deduplicated ledger table."""
    i = Inputs(spark, data_dir)
    return pub.publish_and_read(led.deduplicated_ledger(i.trades), i.out("deduplicated_ledger"))


def ledger_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per ledger row and failed rule; publishes the failing rows
    (with their rules) to a quarantine table and the passing rows to a clean
    ledger table."""
    i = Inputs(spark, data_dir)
    checked = pub.publish_and_read(led.with_failed_rules(i.trades),
                                   i.out("ledger_validation") + "/checked")
    pub.publish(led.quarantine_rows(checked), i.out("ledger_validation") + "/quarantine")
    pub.publish(led.clean_rows(checked), i.out("ledger_validation") + "/clean")
    return led.ledger_violations(checked)


def duplicate_ledger_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions exported more than once."""
    return led.duplicate_ledger_rows(Inputs(spark, data_dir).trades)


def late_ledger_rows(spark: SparkSession, data_dir: str, lag_days: int = 30) -> DataFrame:
    """Rows recorded more than ``lag_days`` after the trade."""
    return led.late_ledger_rows(Inputs(spark, data_dir).trades, lag_days)


def trade_activity_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, shares bought and sold and tickers per account and month."""
    return led.trade_activity_monthly(Inputs(spark, data_dir).trades)


def monthly_cash_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cash bought, sold, fees and net per account, month and currency."""
    return led.monthly_cash_flows(led.deduplicated_ledger(Inputs(spark, data_dir).trades))


def approx_distinct_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct accounts per ledger ticker (exact when small)."""
    return sketches.approx_distinct_holders(Inputs(spark, data_dir).trades)


def approx_trade_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 99th percentile of trade notional per action."""
    return sketches.approx_trade_size_quantiles(Inputs(spark, data_dir).trades)



def category_map_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated ticker-to-category map; publishes the cleaned map."""
    i = Inputs(spark, data_dir)
    return pub.publish_and_read(cat.category_map_clean(i.securities), i.out("category_map_clean"))


def category_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickers mapped to more than one category."""
    return cat.category_conflicts(Inputs(spark, data_dir).securities)


def category_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggested category for traded tickers without one, from the nearest
    category centroid of price and dividend behaviour."""
    i = Inputs(spark, data_dir)
    return inference.infer_categories(i.trades, i.securities, i.price_master, i.dividend_master)


def category_inference_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leave-one-out check of the category suggestions over the categorised
    tickers: true and predicted category per ticker."""
    i = Inputs(spark, data_dir)
    return inference.leave_one_out_accuracy(i.securities, i.price_master, i.dividend_master)
