"""Named jobs over positions: holdings, performance, income and returns."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.operators import corrections, lots, positions, rebalance
from tallyspark.operators import holdings as hold
from tallyspark.operators import ledger as led
from tallyspark.operators.categories import category_map_clean
from tallyspark.plans.inputs import Inputs

AS_OF = dt.date(2024, 12, 31)


def latest_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current holdings per account and ticker at the latest close."""
    i = Inputs(spark, data_dir)
    return hold.latest_positions(i.enriched, i.prices)


def positions_asof(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Holdings as of a date valued at the latest close on or before it."""
    i = Inputs(spark, data_dir)
    return hold.positions_asof(i.enriched, i.prices, as_of)


def top_holdings_per_account(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k largest current holdings of each account."""
    i = Inputs(spark, data_dir)
    return hold.top_holdings(hold.latest_positions(i.enriched, i.prices), k)


def holders_per_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts long and short and total shares per ticker."""
    i = Inputs(spark, data_dir)
    return hold.holders_per_ticker(hold.latest_positions(i.enriched, i.prices))


def ticker_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker: shares, net invested, value, gain and price return."""
    i = Inputs(spark, data_dir)
    return hold.ticker_performance(i.enriched, i.prices)


def ticker_performance_by_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account and ticker: shares, net invested, value and gain."""
    i = Inputs(spark, data_dir)
    return hold.ticker_performance_by_account(i.enriched, i.prices)


def dividend_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dividend income per account, ticker and ex-day."""
    i = Inputs(spark, data_dir)
    return hold.dividend_income(i.enriched, i.dividend_master)


def dividend_income_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dividend income and payments per account and year."""
    i = Inputs(spark, data_dir)
    return hold.dividend_income_by_year(hold.dividend_income(i.enriched, i.dividend_master))


def unpriced_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-zero positions on report dates without a close."""
    i = Inputs(spark, data_dir)
    return positions.unpriced_positions(i.enriched, i.prices, "account")


def realized_gains_average_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Realised gain, shares and cost basis by the average-cost method."""
    i = Inputs(spark, data_dir)
    return hold.realized_gains_average_cost(led.deduplicated_ledger(i.trades))


def tax_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sale with the purchases it disposes of, first in, first out."""
    return lots.tax_lots(led.deduplicated_ledger(Inputs(spark, data_dir).trades))


def oversold_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods in which an account had sold more of a ticker than it held."""
    return corrections.oversold_positions(led.deduplicated_ledger(Inputs(spark, data_dir).trades))


def split_adjusted_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current holdings with quantities brought to today's shares."""
    i = Inputs(spark, data_dir)
    return corrections.split_adjusted_holdings(led.deduplicated_ledger(i.trades), i.prices)


def rebalancing_orders(spark: SparkSession, data_dir: str,
                       targets: dict[str, float] = rebalance.TARGETS) -> DataFrame:
    """Whole-share orders that bring each account to its target share of each category."""
    i = Inputs(spark, data_dir)
    return rebalance.rebalancing_orders(hold.latest_positions(i.enriched, i.prices),
                                        category_map_clean(i.securities), targets)


def daily_account_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every account's value on every trading day, carried forward."""
    i = Inputs(spark, data_dir)
    return hold.daily_account_values(led.deduplicated_ledger(i.trades), i.prices)


def _mwr(i: Inputs, key: str, as_of: dt.date) -> DataFrame:
    asof = hold.positions_asof(i.enriched, i.prices, as_of)
    end_values = asof.groupBy(key).agg(
        F.coalesce(F.sum("market_value"), F.lit(0.0)).alias("end_value"))
    flows = hold.trade_cash_flows(i.enriched, as_of)
    return hold.money_weighted_return(flows, end_values, key, as_of)


def account_money_weighted_return(spark: SparkSession, data_dir: str,
                                  as_of: dt.date = AS_OF) -> DataFrame:
    """Annualised money-weighted return (IRR) per account."""
    return _mwr(Inputs(spark, data_dir), "account", as_of)


def ticker_money_weighted_return(spark: SparkSession, data_dir: str,
                                 as_of: dt.date = AS_OF) -> DataFrame:
    """Annualised money-weighted return (IRR) per ticker."""
    return _mwr(Inputs(spark, data_dir), "ticker", as_of)


def report_restatement(spark: SparkSession, data_dir: str,
                       cutoff: dt.datetime = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
                       ) -> DataFrame:
    """Account report cells that change once rows recorded after the cutoff
    are included."""
    i = Inputs(spark, data_dir)
    cut = F.lit(cutoff).cast("timestamp")
    old = positions.account_flows(i.enriched_from(i.trades.where(F.col("recorded_at") < cut)), ["account"])
    new = positions.account_flows(i.enriched, ["account"])
    both = positions.compared_values({"old_value": (old, i.prices), "new_value": (new, i.prices)})
    # Sums of the same numbers in another order differ in their last bits. The smallest real
    # change, a ten-thousandth of a share times a cent, is larger in accounts up to a million.
    old_value, new_value = F.col("old_value"), F.col("new_value")
    noise = 1e-7 + 1e-12 * F.greatest(F.abs(old_value), F.abs(new_value))
    same = old_value.eqNullSafe(new_value) | F.coalesce(F.abs(old_value - new_value) <= noise, F.lit(False))
    return both.where(~same) \
        .select("report_date", "account", "old_value", "new_value")
