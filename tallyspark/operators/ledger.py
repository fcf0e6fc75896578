"""Ledger hygiene: deduplication, validation and activity summaries.

A brokerage export repeats rows verbatim and re-exports some transactions in
a separate ``_reexport`` workbook. Every per-transaction choice here is one
``min`` over a struct of the preference keys and the row, which Spark runs as
a partial-then-final hash aggregate: no window, and a transaction or account
holding a large share of rows is combined map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.scalars import month_start, tidy_ticker, trim_space
from tallyspark.functions.times import micros_between, utc_wall
from tallyspark.operators.enrich import TRADE_COLUMNS

REEXPORT_SUFFIX = "_reexport.xlsx"

# Actions whose quantity must not be negative, and the one that must not be
# positive.
INFLOW_ACTIONS = ("BUY", "DRIP", "TRANSFER_IN")
OUTFLOW_ACTIONS = ("SELL",)

# Rule names, in the order they are checked.
LEDGER_RULES = ("null_account", "null_ticker", "null_quantity", "null_trade_time",
                "ticker_not_clean", "sign_mismatch", "weekend")


def preference_key() -> Column:
    """Order of preference among copies of one transaction: original export
    before re-export, then earliest recorded, then smallest location."""
    return F.struct(
        F.col("workbook").endswith(REEXPORT_SUFFIX).alias("_reexport"),
        F.col("recorded_at").alias("_recorded"),
        F.col("workbook").alias("_wb"), F.col("sheet").alias("_sh"),
        F.col("row_no").alias("_row"))


def deduplicated_ledger(trades: DataFrame) -> DataFrame:
    """One row per entry_id: the preferred copy, with its ticker tidied."""
    best = trades.groupBy("entry_id").agg(
        F.min(F.struct(preference_key().alias("k"),
                       F.struct(*[c for c in TRADE_COLUMNS if c != "entry_id"]).alias("r")))
        .alias("best"))
    row = best.select("entry_id", "best.r.*")
    return row.withColumn("ticker", tidy_ticker("ticker")).select(*TRADE_COLUMNS)


def rule_checks(df: DataFrame) -> list[tuple[str, Column]]:
    q = F.col("quantity")
    action = F.col("action")
    return [
        ("null_account", F.col("account").isNull()),
        ("null_ticker", F.col("ticker").isNull()),
        ("null_quantity", q.isNull()),
        ("null_trade_time", F.col("trade_time").isNull()),
        ("ticker_not_clean", F.col("ticker") != F.upper(trim_space("ticker"))),
        ("sign_mismatch", ((action.isin(*OUTFLOW_ACTIONS) & (q > 0))
                           | (action.isin(*INFLOW_ACTIONS) & (q < 0)))),
        ("weekend", F.dayofweek("trade_time").isin(1, 7)),
    ]


def with_failed_rules(trades: DataFrame) -> DataFrame:
    """Add ``rules``: the names of the rules a row fails (possibly empty)."""
    checks = [F.when(F.coalesce(cond, F.lit(False)), F.lit(name))
              for name, cond in rule_checks(trades)]
    return trades.withColumn("rules", F.filter(F.array(*checks), lambda x: x.isNotNull()))


def ledger_violations(checked: DataFrame) -> DataFrame:
    """One row per ledger row and failed rule, with the row's locator."""
    return checked.select("entry_id", "workbook", "sheet", "row_no",
                          F.explode("rules").alias("rule"))


def quarantine_rows(checked: DataFrame) -> DataFrame:
    return checked.where(F.size("rules") > 0)


def clean_rows(checked: DataFrame) -> DataFrame:
    return checked.where(F.size("rules") == 0).drop("rules")


def duplicate_ledger_rows(trades: DataFrame) -> DataFrame:
    """entry_ids on several rows: row count, distinct locations, and whether
    all copies agree outside their locator (nulls equal)."""
    content = [c for c in TRADE_COLUMNS if c not in ("workbook", "sheet", "row_no")]
    return (trades.groupBy("entry_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct(F.struct("workbook", "sheet", "row_no")).alias("locations"),
        F.countDistinct(F.struct(*content)).alias("_versions"))
        .where(F.col("rows") >= 2)
        .select("entry_id", "rows", "locations", (F.col("_versions") == 1).alias("identical")))


def late_ledger_rows(trades: DataFrame, lag_days: int = 30) -> DataFrame:
    """Rows recorded more than ``lag_days`` after the trade (trade_time read
    as UTC wall time), with the whole days of delay."""
    lag = micros_between(F.col("trade_time"), utc_wall("recorded_at"))
    day_micros = 86_400_000_000
    return (trades.withColumn("_lag", lag)
            .where(F.col("_lag") > F.lit(lag_days * day_micros))
            .select("entry_id", "account", "ticker", "trade_time", "recorded_at",
                    F.floor(F.col("_lag") / day_micros).cast("int").alias("lag_days_actual")))


def trade_activity_monthly(trades: DataFrame) -> DataFrame:
    """Per account and month: rows, shares bought and sold, distinct tickers."""
    q = F.col("quantity")
    return (trades.where(F.col("account").isNotNull())
            .groupBy("account", month_start("trade_time").alias("month"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.coalesce(F.sum(F.when(q > 0, q)), F.lit(0.0)).alias("bought"),
                 F.coalesce(F.sum(F.when(q < 0, -q)), F.lit(0.0)).alias("sold"),
                 F.countDistinct("ticker").alias("tickers")))


def monthly_cash_flows(ledger: DataFrame) -> DataFrame:
    """Cash bought, sold, fees and net per account, month and currency."""
    q, p = F.col("quantity"), F.col("price")
    bought = F.coalesce(F.sum(F.when((q > 0) & p.isNotNull(), q * p)), F.lit(0.0))
    sold = F.coalesce(F.sum(F.when((q < 0) & p.isNotNull(), -q * p)), F.lit(0.0))
    fees = F.coalesce(F.sum("commission"), F.lit(0.0))
    agg = (ledger.where(F.col("account").isNotNull())
           .groupBy("account", month_start("trade_time").alias("month"), "currency")
           .agg(F.count(F.lit(1)).alias("rows"), bought.alias("bought"),
                sold.alias("sold"), fees.alias("fees")))
    return agg.withColumn("net_cash", F.col("sold") - F.col("bought") - F.col("fees"))
