"""Approximate aggregates for dashboards over very large tables.

Quantiles use a mergeable sketch, so they run as a partial aggregate per task and
a merge per group, with memory per group independent of the group's size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Accuracy of the quantile sketch: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_holders(trades: DataFrame) -> DataFrame:
    """Distinct accounts per ticker. Pairs are made distinct before they are counted,
    so each task combines its own rows first and the counts are exact at any size."""
    rows = trades.where(F.col("ticker").isNotNull()).select("ticker", "account").distinct()
    return rows.groupBy("ticker").agg(F.count("account").alias("holders"))


def approx_quantiles(df: DataFrame, key: str, value: str, quantiles: dict[str, float]) -> DataFrame:
    """Per ``key``: exact count and sketch quantiles of ``value``.

    The Greenwald-Khanna summary returns sample values with rank error at
    most n / QUANTILE_ACCURACY, and is exact for small groups, returning the
    smallest value with at least q x n values at or below it.
    """
    rows = df.where(F.col(key).isNotNull() & F.col(value).isNotNull())
    probs = list(quantiles.values())
    agg = rows.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(value, probs, QUANTILE_ACCURACY).alias("_q"))
    return agg.select(key, "n", *[F.col("_q")[i].alias(name)
                                  for i, name in enumerate(quantiles)])


def approx_close_quantiles(pmaster: DataFrame) -> DataFrame:
    return approx_quantiles(pmaster, "ticker", "close",
                            {"p05": 0.05, "p50": 0.5, "p95": 0.95})


def approx_trade_size_quantiles(trades: DataFrame) -> DataFrame:
    notional = trades.where(F.col("quantity").isNotNull() & F.col("price").isNotNull()) \
        .select("action", F.abs(F.col("quantity") * F.col("price")).alias("notional"))
    return approx_quantiles(notional, "action", "notional", {"p50": 0.5, "p99": 0.99})
