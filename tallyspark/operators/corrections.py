"""What is missing from a ledger or out of date in it: purchases and stock splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.operators.market import daily_closes, last_closes
from tallyspark.operators.returns import account_flows, held_rows

# Prices this many times the close, or this small a part of it, point to a split.
SPLIT_RATIO = 1.75


def oversold_positions(ledger: DataFrame) -> DataFrame:
    """Periods of trade days that end with less than nothing held: account, ticker,
    from_day, to_day (null while it lasts), missing_shares (at worst)."""
    days = Window.partitionBy("account", "ticker").orderBy("trade_date")
    so_far = days.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    held = account_flows(held_rows(ledger)).withColumn("held", F.round(F.sum("flow").over(so_far), 6))
    begins = (F.col("held") < 0) & (F.coalesce(F.lag("held").over(days), F.lit(0.0)) >= 0)
    short = held.withColumn("begins", begins.cast("int")).withColumn("next_day", F.lead("trade_date").over(days)).withColumn(
        "period", F.sum("begins").over(so_far)).where("held < 0")
    return short.groupBy("account", "ticker", "period").agg(
        F.min("trade_date").alias("from_day"), F.max(F.struct("trade_date", "next_day")).alias("last"),
        (-F.min("held")).alias("missing_shares")).select(
        "account", "ticker", "from_day", F.col("last.next_day").alias("to_day"), "missing_shares")


def split_factors(rows: DataFrame, closes: DataFrame) -> DataFrame:
    """Today's shares for one share traded: ticker, trade_date, factor.

    Vendors restate closes after a split, but a ledger keeps the price paid. The median price
    of a day's trades over that day's close thus tells how often a share was split since."""
    paid = rows.where("price > 0").select("ticker", "trade_date", "price").join(
        closes.where("close > 0").withColumnRenamed("bar_date", "trade_date"), ["ticker", "trade_date"])
    ratios = paid.groupBy("ticker", "trade_date").agg(F.median(F.col("price") / F.col("close")).alias("ratio"))
    from_then_on = (Window.partitionBy("ticker").orderBy(F.desc("trade_date"))
                    .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    days = rows.select("ticker", "trade_date").distinct().join(ratios, ["ticker", "trade_date"], "left").withColumn(
        "ratio", F.coalesce(F.last("ratio", True).over(from_then_on), F.lit(1.0)))
    ratio = F.col("ratio")
    return days.select("ticker", "trade_date", F.when(ratio >= SPLIT_RATIO, F.round(ratio))
                       .when(ratio <= 1 / SPLIT_RATIO, 1 / F.round(1 / ratio)).otherwise(F.lit(1.0)).alias("factor"))


def split_adjusted_holdings(ledger: DataFrame, prices: DataFrame) -> DataFrame:
    """Holdings in today's shares: account, ticker, quantity (as recorded),
    adjusted_quantity, close (the latest), market_value."""
    rows = held_rows(ledger)
    factors = split_factors(rows, daily_closes(prices))
    held = account_flows(rows).join(factors, ["ticker", "trade_date"]).groupBy("account", "ticker").agg(
        F.sum("flow").alias("quantity"), F.sum(F.col("flow") * F.col("factor")).alias("adjusted_quantity"))
    return held.join(last_closes(prices), "ticker", "left").select(
        "account", "ticker", "quantity", "adjusted_quantity", F.col("last_close").alias("close"),
        (F.col("adjusted_quantity") * F.col("last_close")).alias("market_value"))
