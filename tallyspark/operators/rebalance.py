"""Orders that bring accounts back to their target allocation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions.scalars import tidy_symbol

# Percent of an account that each category should hold.
TARGETS = {"Equity": 40.0, "Fixed Income": 30.0, "Balanced": 10.0, "Real Estate": 10.0,
           "Commodity": 5.0, "Money Market": 5.0}


def rebalancing_orders(latest: DataFrame, categories: DataFrame, targets: dict[str, float] = TARGETS) -> DataFrame:
    """Orders in whole shares: account, ticker, category, market_value, target_value,
    order_quantity (positive buys, negative sells).

    Only holdings worth something in a known category take part. Targets of categories that
    an account doesn't hold go to its other ones in proportion, and the tickers of a category
    keep their shares of it. A category without a target is sold.
    """
    known = categories.where("category is not null").select(F.col("ticker").alias("symbol"), "category")
    owned = latest.where("market_value > 0").withColumn("symbol", tidy_symbol("ticker")).join(known, "symbol")
    account, category = Window.partitionBy("account"), Window.partitionBy("account", "category")
    target = F.create_map(*[F.lit(part) for item in targets.items() for part in item])

    def wanted(name):
        return F.coalesce(F.element_at(target, name), F.lit(0.0))
    # An account's tickers are as many as there are securities at most.
    owned = owned.select("*", F.sum("market_value").over(account).alias("total"), F.collect_set("category").over(account).alias("held"),
                         F.sum("market_value").over(category).alias("in_category"))
    scale = F.aggregate("held", F.lit(0.0), lambda total, name: total + wanted(name))
    value = F.coalesce(F.try_divide(F.col("total") * wanted(F.col("category")), scale), F.lit(0.0)) * F.col("market_value") / F.col("in_category")
    shares = F.round((F.col("target_value") - F.col("market_value")) / F.col("last_close"), 6)
    return owned.withColumn("target_value", value).select(
        "account", "ticker", "category", "market_value", "target_value",
        F.when(shares < 0, F.ceil(shares)).otherwise(F.floor(shares)).cast("double").alias("order_quantity"))
