"""Ledger enrichment: attach categories and same-day price bars to trades.

The reports only count trades that find both a category row (exact ticker
text) and a price-master bar on the trade day (vendor symbol normalised to a
ledger ticker). Both are inner equi-joins that keep many-to-many matches, so
a ticker with two categories or a revised bar multiplies its trades, as the
reports are defined.

Scale: the securities map is a small dimension and Spark broadcasts it when
its size statistics are under ``spark.sql.autoBroadcastJoinThreshold``,
falling back to a sort-merge join otherwise. The price join is keyed on
(ticker, day), which spreads even a very hot ticker over its trading days;
AQE's skew-join split covers a single hot day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.scalars import calendar_day

TRADE_COLUMNS = ["entry_id", "workbook", "sheet", "row_no", "account", "trade_time",
                 "ticker", "action", "quantity", "price", "commission", "currency",
                 "memo", "recorded_at"]

ENRICHED_COLUMNS = ["entry_id", "workbook", "sheet", "row_no", "account", "trade_time",
                    "trade_date", "ticker", "action", "quantity", "price", "commission",
                    "currency", "memo", "recorded_at", "category", "open", "high", "low",
                    "close", "volume"]


def with_trade_date(trades: DataFrame) -> DataFrame:
    return trades.withColumn("trade_date", calendar_day("trade_time"))


def trade_ledger(trades: DataFrame) -> DataFrame:
    """Account, trade day, ticker and signed quantity of every ledger row."""
    return trades.select("account", calendar_day("trade_time").alias("trade_date"),
                         "ticker", "quantity")


def categories(securities: DataFrame) -> DataFrame:
    return securities.select("ticker", "category")


def categorized_trades(trades: DataFrame, securities: DataFrame) -> DataFrame:
    """Trades with their category; uncategorised trades drop out."""
    joined = with_trade_date(trades).join(categories(securities), "ticker", "inner")
    return joined.select("entry_id", "account", "trade_date", "ticker", "quantity", "category")


def price_bars_by_day(prices: DataFrame) -> DataFrame:
    """Normalised price master keyed for the trade-day join."""
    return prices.select("ticker", F.col("bar_date").alias("trade_date"),
                         "open", "high", "low", "close", "volume")


def priced_trades(trades: DataFrame, prices: DataFrame) -> DataFrame:
    """Trades with a bar on the trade day, one row per matching bar."""
    joined = with_trade_date(trades).join(price_bars_by_day(prices),
                                          ["ticker", "trade_date"], "inner")
    return joined.select("entry_id", "account", "trade_date", "ticker", "quantity", "close")


def full_trade_view(trades: DataFrame, securities: DataFrame, prices: DataFrame) -> DataFrame:
    """Every ledger column with its category and that day's bar ("enriched
    trades"); ``prices`` is the price master with normalised tickers."""
    joined = (with_trade_date(trades)
              .join(categories(securities), "ticker", "inner")
              .join(price_bars_by_day(prices), ["ticker", "trade_date"], "inner"))
    return joined.select(*ENRICHED_COLUMNS)


def dropped_trades(trades: DataFrame, securities: DataFrame, prices: DataFrame) -> DataFrame:
    """Ledger rows that yield no enriched trade, with the first failing reason.

    Two semi-join flags are computed against the distinct keys of each side,
    so every ledger row is kept exactly once whatever the match counts.
    """
    t = with_trade_date(trades)
    cat_keys = securities.select("ticker").distinct().withColumn("_has_cat", F.lit(True))
    px_keys = (prices.select("ticker", F.col("bar_date").alias("trade_date")).distinct()
               .withColumn("_has_px", F.lit(True)))
    flagged = t.join(cat_keys, "ticker", "left").join(px_keys, ["ticker", "trade_date"], "left")
    reason = (F.when(F.col("ticker").isNull(), "no_ticker")
              .when(F.col("_has_cat").isNull(), "no_category")
              .when(F.col("_has_px").isNull(), "no_price"))
    return (flagged.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("entry_id", "workbook", "sheet", "row_no", "account", "trade_date",
                    "ticker", "quantity", "reason"))
