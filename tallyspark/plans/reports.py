"""Named jobs of the trade analysis: enrichment, positions and value reports.

Each job takes ``(spark, data_dir)``, reads the portfolio tables below
``data_dir`` and returns a DataFrame. Jobs that publish a report also write
it below the output root (see ``tallyspark.session.output_root``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.operators import enrich, positions
from tallyspark.plans.inputs import Inputs
from tallyspark.plans.market import masters_from_snapshots, with_published_masters
from tallyspark.sinks import publish as pub
from tallyspark.sinks import reports as rep
from tallyspark.sources.workbooks import scan_trade_workbooks


def trade_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ledger sheets as (account, trade_date, ticker, quantity), duplicates kept."""
    return enrich.trade_ledger(Inputs(spark, data_dir).trades)


def categorized_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger rows with their category; uncategorised trades drop out."""
    i = Inputs(spark, data_dir)
    return enrich.categorized_trades(i.trades, i.securities)


def priced_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger rows with a price-master bar on the trade day, one per bar."""
    i = Inputs(spark, data_dir)
    return enrich.priced_trades(i.trades, i.prices)


def full_trade_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ledger column with category and that day's bar (enriched trades)."""
    return Inputs(spark, data_dir).enriched


def dropped_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger rows the reports drop, with no_ticker / no_category / no_price."""
    i = Inputs(spark, data_dir)
    return enrich.dropped_trades(i.trades, i.securities, i.prices)


def daily_net_flows_by_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net shares per day, account and ticker among enriched trades."""
    return positions.net_flows(Inputs(spark, data_dir).enriched, "account") \
        .select("trade_date", "account", "ticker", "net_quantity")


def daily_net_flows_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net shares per day, category and ticker among enriched trades."""
    return positions.net_flows(Inputs(spark, data_dir).enriched, "category") \
        .select("trade_date", "category", "ticker", "net_quantity")


def running_positions_by_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running position of every traded (account, ticker) on every report date."""
    return positions.running_positions(Inputs(spark, data_dir).enriched, "account")


def running_positions_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running position of every traded (category, ticker) on every report date."""
    return positions.running_positions(Inputs(spark, data_dir).enriched, "category")


def valued_positions_by_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market value of each account position on days the ticker has a bar."""
    i = Inputs(spark, data_dir)
    return positions.valued_positions(i.enriched, i.prices, "account")


def valued_positions_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market value of each category position on days the ticker has a bar."""
    i = Inputs(spark, data_dir)
    return positions.valued_positions(i.enriched, i.prices, "category")


def account_values(i: Inputs, enriched: DataFrame | None = None) -> DataFrame:
    enriched = i.enriched if enriched is None else enriched
    return positions.account_values(positions.account_flows(enriched, ["account"]), i.prices, ["account"])


def category_values(i: Inputs) -> DataFrame:
    return positions.value_report(i.enriched, i.prices, "category")


def _publish_wide(i: Inputs, long_df: DataFrame, job: str, series: str, value: str) -> None:
    path = f"{i.out(job)}/{pub.new_version_name()}"
    rep.write_wide_csv(long_df, "report_date", series, value, path, complete=True)


def account_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market value per account on every date with a surviving trade.

    Publishes the wide form (dates down, accounts across) as CSV and returns
    the long form read back from a committed copy.
    """
    i = Inputs(spark, data_dir)
    long_df = pub.publish_and_read(account_values(i), i.out("account_value_report") + "/long")
    _publish_wide(i, long_df, "account_value_report/wide", "account", "market_value")
    return long_df


def category_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market value per asset category on every report date (wide CSV published)."""
    i = Inputs(spark, data_dir)
    long_df = pub.publish_and_read(category_values(i), i.out("category_value_report") + "/long")
    _publish_wide(i, long_df, "category_value_report/wide", "category", "market_value")
    return long_df


def allocation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category values as a rounded percent of the total over all dates."""
    i = Inputs(spark, data_dir)
    long_df = pub.publish_and_read(positions.allocation_all_dates(category_values(i)),
                                   i.out("allocation_report") + "/long")
    _publish_wide(i, long_df, "allocation_report/wide", "category", "pct")
    return long_df


def allocation_per_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each category's rounded percent of that date's total value."""
    return positions.allocation_per_date(category_values(Inputs(spark, data_dir)))


def total_portfolio_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total value over all accounts per report date, with the number of
    accounts holding non-zero value."""
    values = account_values(Inputs(spark, data_dir))
    return values.groupBy("report_date").agg(
        F.sum("market_value").alias("market_value"),
        F.count(F.when(F.col("market_value") != 0, 1)).alias("accounts"))


def month_end_account_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account's report value on the last report date of every month."""
    i = Inputs(spark, data_dir)
    flows = positions.account_flows(i.enriched, ["account"])
    values = positions.account_values(flows, i.prices, ["account"], dates=positions.month_end_dates(flows))
    return values.select(F.trunc("report_date", "month").alias("month"), "account", "report_date", "market_value")


def unpivot_wide_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the account report wide and unstack it back into long rows.

    Null cells (no row) give nothing, zero cells stay, so the round trip is
    lossless against the long report.
    """
    i = Inputs(spark, data_dir)
    long_df = account_values(i)
    labels = rep.series_labels(long_df, "account")
    with rep.case_sensitive_names(spark):
        wide = rep.to_wide(long_df, "report_date", "account", "market_value",
                           labels=labels, fill=None, index_name="report_date")
        if not labels:
            return long_df.select("report_date", "account",
                                  F.col("market_value").alias("value"))
        unpivoted = wide.unpivot("report_date", [rep.named(a) for a in labels],
                                 "account", "value")
        return unpivoted.where(F.col("value").isNotNull())


def category_allocation_by_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per report date, account and category: value and percent of the account."""
    i = Inputs(spark, data_dir)
    return positions.category_allocation_by_account(i.enriched, i.prices)


def report_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """The account, value and allocation reports as one long table,
    published as a whole, partitioned by report name."""
    i = Inputs(spark, data_dir)
    values = category_values(i)
    long_df = rep.bundle(account_values(i), positions.allocation_all_dates(values), values)
    return pub.publish_and_read(long_df, i.out("report_bundle"), partition_by=["report"])


def investment_summary(spark: SparkSession, data_dir: str,
                       workbook_stem: str = "Investment_Summary") -> DataFrame:
    """The whole run: rebuild and publish both masters, then all reports over these."""
    return publish_summary(with_published_masters(Inputs(spark, data_dir)), workbook_stem)


def publish_summary(i: Inputs, workbook_stem: str = "Investment_Summary") -> DataFrame:
    """Compute the account, allocation and category reports, publish the long bundle
    partitioned by report and write the three wide CSVs."""
    accounts = account_values(i)
    values = category_values(i)
    long_df = pub.publish_and_read(
        rep.bundle(accounts, positions.allocation_all_dates(values), values),
        i.out("investment_summary") + "/bundle", partition_by=["report"])
    run = f"{i.out('investment_summary')}/csv/{pub.new_version_name()}"
    for report, suffix in rep.REPORT_CSV_SUFFIXES.items():
        part = long_df.where(F.col("report") == report)
        rep.write_wide_csv(part, "report_date", "series", "value",
                           f"{run}/{workbook_stem}{suffix}.csv", complete=True)
    return long_df


def reports_from_files(spark: SparkSession, snapshots: str, workbooks: str, category_map: str) -> DataFrame:
    """The whole run from files alone: vendor snapshots (CSV) and ledger workbooks (.xlsx)
    at any depth below their folders, and a CSV file of tickers and categories."""
    i = Inputs(spark, snapshots)
    i = masters_from_snapshots(i, snapshots)
    # Workbooks are parsed once; the reports read the ledger several times.
    i.trades = pub.stage(scan_trade_workbooks(spark, workbooks).drop("path"), "ledger")
    i.securities = spark.read.schema("ticker string, category string").option("header", True).csv(category_map)
    return publish_summary(i)
