"""The ticker-to-category map: validation and conflicts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.scalars import tidy_symbol, trim_space

# The asset categories a security may belong to.
CANONICAL_CATEGORIES = ("Equity", "Fixed Income", "Real Estate", "Money Market",
                        "Commodity", "Balanced")


def canonical_category(c: F.Column) -> F.Column:
    """Trimmed, inner spaces collapsed, matched case-insensitively against
    the canonical names; anything else is null."""
    text = F.lower(F.regexp_replace(trim_space(c), r"\s+", " "))
    expr = F.lit(None).cast("string")
    for name in CANONICAL_CATEGORIES:
        expr = F.when(text == name.lower(), F.lit(name)).otherwise(expr)
    return expr


def category_map_clean(securities: DataFrame) -> DataFrame:
    """One row per normalised ticker with its canonical category and status."""
    rows = securities.select(tidy_symbol("ticker").alias("ticker"),
                             canonical_category(F.col("category")).alias("_cat"))
    agg = rows.groupBy("ticker").agg(
        F.array_sort(F.collect_set("_cat")).alias("categories"),
        F.count(F.lit(1)).alias("source_rows"))
    n = F.size("categories")
    return agg.select(
        "ticker", F.when(n == 1, F.col("categories")[0]).alias("category"), "categories",
        F.when(n == 1, "ok").when(n > 1, "conflict").otherwise("missing").alias("status"),
        "source_rows")


def category_conflicts(securities: DataFrame) -> DataFrame:
    """Tickers (exact text) with at least two distinct non-null categories."""
    agg = securities.where(F.col("category").isNotNull()).groupBy("ticker").agg(
        F.array_sort(F.collect_set("category")).alias("categories"))
    return agg.where(F.size("categories") >= 2).select(
        "ticker", "categories", F.size("categories").cast("int").alias("n"))
