"""Category suggestions for tickers the category map does not cover.

A ticker is described by how its price and dividends behave: annualised
return and volatility, price level, dividend yield and payment frequency,
and the share of days its close does not move. Categorised tickers define a
centroid per category in standardised feature space. Every traded ticker
without a usable category gets the category with the best Gaussian score,
half the squared distance to the centroid less the log share of categorised
tickers in that category: the nearest centroid, with frequent categories
favoured when behaviour does not separate the categories clearly.

Everything is an aggregate: returns and dividends are reduced per listing
(partial aggregation), features per ticker, centroids per category. The
standardisation statistics and the centroids reach the rows as scalar
subqueries, attached as a column before any lambda reads them; the centroid
array holds at most one entry per canonical category, so it is bounded
whatever the data size.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions.scalars import ex_day, strip_listing_suffix, tidy_ticker
from tallyspark.operators.analytics import TRADING_DAYS_PER_YEAR, daily_returns
from tallyspark.operators.categories import CANONICAL_CATEGORIES, category_map_clean
from tallyspark.operators.market import daily_closes

# Behaviour features, in the order they enter the distance.
FEATURES = ("ann_return", "ann_volatility", "log_price", "dividend_yield",
            "dividends_per_year", "flat_day_share")

# A daily return smaller than this in magnitude counts as an unchanged close.
FLAT_RETURN = 1e-4

DAYS_PER_YEAR = 365.25


def ticker_features(pmaster: DataFrame, dmaster: DataFrame) -> DataFrame:
    """Behaviour features per bare ticker from the price and dividend masters.

    Listings map to bare tickers by removing the Toronto suffix; a ticker
    with several listings gets the mean of their features. Tickers need at
    least two returns to be described.
    """
    rets = daily_returns(pmaster).groupBy("ticker").agg(
        F.avg("ret").alias("_mean_ret"), F.stddev_samp("ret").alias("_sd_ret"),
        F.count("ret").alias("_n_ret"),
        F.avg((F.abs("ret") < FLAT_RETURN).cast("double")).alias("flat_day_share"))
    closes = daily_closes(pmaster).where(F.col("close") > 0).groupBy("ticker").agg(
        F.avg("close").alias("_avg_close"),
        F.min("bar_date").alias("_first"), F.max("bar_date").alias("_last"))
    divs = (dmaster.select("ticker", ex_day("ex_date").alias("day"), "dividend")
            .where(F.col("day").isNotNull() & (F.col("dividend") > 0))
            .groupBy("ticker").agg(F.countDistinct("day").alias("_n_div"),
                                   F.sum("dividend").alias("_sum_div")))
    years = F.greatest(F.datediff("_last", "_first") / DAYS_PER_YEAR, F.lit(1.0 / 12))
    per_listing = (rets.join(closes, "ticker").join(divs, "ticker", "left")
                   .where(F.col("_n_ret") >= 2)
                   .select(strip_listing_suffix(tidy_ticker("ticker")).alias("ticker"),
                           (F.col("_mean_ret") * TRADING_DAYS_PER_YEAR).alias("ann_return"),
                           (F.col("_sd_ret") * math.sqrt(TRADING_DAYS_PER_YEAR)).alias("ann_volatility"),
                           F.log("_avg_close").alias("log_price"),
                           (F.coalesce("_sum_div", F.lit(0.0)) / years / F.col("_avg_close"))
                           .alias("dividend_yield"),
                           (F.coalesce("_n_div", F.lit(0)) / years).alias("dividends_per_year"),
                           "flat_day_share"))
    return per_listing.groupBy("ticker").agg(*[F.avg(f).alias(f) for f in FEATURES])


def _feature_stats(labelled: DataFrame) -> Column:
    """Scalar subquery: mean and standard deviation of every feature over
    the labelled tickers, as one struct."""
    return labelled.select(F.struct(*(
        [F.avg(f).alias(f"{f}_mean") for f in FEATURES]
        + [F.stddev_pop(f).alias(f"{f}_sd") for f in FEATURES]))).scalar()


def standardise(features: DataFrame, stats: Column) -> DataFrame:
    """Replace each feature by its z-score; a constant feature scores 0."""
    cols = []
    for f in FEATURES:
        sd = stats[f"{f}_sd"]
        cols.append(F.when(sd > 0, (F.col(f) - stats[f"{f}_mean"]) / sd)
                    .otherwise(F.lit(0.0)).alias(f"z_{f}"))
    return features.select("*", F.array(*cols).alias("z"))


def _sq_distance(a: Column, b: Column) -> Column:
    """Squared Euclidean distance of two equally long double arrays."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: (x - y) * (x - y)),
                       F.lit(0.0), lambda acc, v: acc + v)


def _score(sq_distance: Column, n: Column, total: Column) -> Column:
    """Gaussian class score: lower is better."""
    return F.lit(0.5) * sq_distance - F.log(n / total)


def _ranked(z: Column, centroids: Column) -> Column:
    """Array of (score, distance, category) per centroid, best first."""
    def scored(c: Column) -> Column:
        d2 = _sq_distance(z, c["z"])
        return F.struct(_score(d2, c["n"], c["total"]).alias("score"),
                        F.sqrt(d2).alias("distance"), c["category"].alias("category"))
    return F.array_sort(F.transform(centroids, scored))


def labelled_features(securities: DataFrame, pmaster: DataFrame,
                      dmaster: DataFrame) -> DataFrame:
    """Features of every ticker that has exactly one canonical category."""
    cmap = category_map_clean(securities).where(F.col("status") == "ok") \
        .select("ticker", "category")
    return ticker_features(pmaster, dmaster).join(cmap, "ticker")


def infer_categories(trades: DataFrame, securities: DataFrame, pmaster: DataFrame,
                     dmaster: DataFrame) -> DataFrame:
    """Suggested category for every traded ticker without a usable one.

    Returns one row per such ticker: why it has no category (``no_row`` or
    ``missing``), whether it has enough price history to be described, the
    suggestion with its score and centroid distance, the runner-up and its
    score, the margin between the two scores, and the features. Tickers
    without price history keep a null suggestion.
    """
    cmap = category_map_clean(securities)
    traded = trades.select(tidy_ticker("ticker").alias("ticker")) \
        .where(F.col("ticker").isNotNull()).distinct()
    targets = (traded.join(cmap.select("ticker", "status"), "ticker", "left")
               .where(F.col("status").isNull() | (F.col("status") == "missing"))
               .select("ticker", F.coalesce("status", F.lit("no_row")).alias("reason")))

    feats = ticker_features(pmaster, dmaster)
    labelled = feats.join(cmap.where(F.col("status") == "ok").select("ticker", "category"),
                          "ticker")
    stats = _feature_stats(labelled)
    zl = standardise(labelled, stats)
    k = len(FEATURES)
    centroids = zl.groupBy("category").agg(
        F.count(F.lit(1)).alias("n"), *[F.avg(F.col("z")[j]).alias(f"c{j}") for j in range(k)]) \
        .where(F.col("category").isin(*CANONICAL_CATEGORIES)) \
        .withColumn("total", F.sum("n").over(Window.partitionBy()))
    centroid_array = centroids.select(F.collect_list(F.struct(
        "category", "n", "total",
        F.array(*[f"c{j}" for j in range(k)]).alias("z")))).scalar()

    described = standardise(targets.join(feats, "ticker", "left"), stats) \
        .withColumn("_c", centroid_array)
    ranked = described.withColumn(
        "_r", F.when(F.col("ann_return").isNotNull(), _ranked(F.col("z"), F.col("_c"))))
    first, second = F.col("_r")[0], F.col("_r")[1]
    return ranked.select(
        "ticker", "reason",
        F.col("ann_return").isNotNull().alias("has_history"),
        first["category"].alias("suggested_category"),
        first["score"].alias("score"),
        first["distance"].alias("distance"),
        second["category"].alias("runner_up"),
        second["score"].alias("runner_up_score"),
        (second["score"] - first["score"]).alias("margin"),
        *FEATURES)


def leave_one_out_accuracy(securities: DataFrame, pmaster: DataFrame,
                           dmaster: DataFrame) -> DataFrame:
    """Held-out check of the suggestions: each categorised ticker is
    classified by centroids computed without it.

    The centroid of a ticker's own category without the ticker is
    ``(sum - z) / (n - 1)`` and the category counts drop by one, so all
    held-out predictions come from one pass of per-category sums. A category with a single member cannot be
    predicted for that member. One row per labelled ticker with its true and
    predicted category and whether they agree.
    """
    labelled = labelled_features(securities, pmaster, dmaster)
    stats = _feature_stats(labelled)
    zl = standardise(labelled, stats)
    k = len(FEATURES)
    sums = zl.groupBy("category").agg(
        F.count(F.lit(1)).alias("n"), *[F.sum(F.col("z")[j]).alias(f"s{j}") for j in range(k)]) \
        .withColumn("total", F.sum("n").over(Window.partitionBy()))
    sum_array = sums.select(F.collect_list(F.struct(
        "category", "n", "total",
        F.array(*[f"s{j}" for j in range(k)]).alias("s")))).scalar()

    def held_out(c: Column) -> Column:
        own = c["category"] == F.col("category")
        n = F.when(own, c["n"] - 1).otherwise(c["n"])
        centroid = F.zip_with(c["s"], F.col("z"),
                              lambda s, z: (F.when(own, s - z).otherwise(s)) / n)
        d2 = _sq_distance(F.col("z"), centroid)
        return F.struct(F.when(n > 0, _score(d2, n, c["total"] - 1)).alias("score"),
                        c["category"].alias("category"))

    scored = zl.withColumn("_c", sum_array).withColumn("_r", F.array_sort(F.filter(
        F.transform(F.col("_c"), held_out), lambda s: s["score"].isNotNull())))
    return scored.select(
        "ticker", "category", F.col("_r")[0]["category"].alias("predicted"),
        F.col("_r")[0]["score"].alias("score"),
        (F.col("_r")[0]["category"] == F.col("category")).alias("correct"))
