"""Intraday quote ticks: bars, daily summaries, lateness and volume leaders.

A tick is identified by ``seq``; repeated deliveries are verbatim copies and
count once. Deduplication is one shuffle on ``seq`` (uniform however hot a
listing is); every later aggregate is partial-then-final.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions.times import seconds_between_instants, utc_day

# Bar lengths in seconds for intraday intervals.
INTRADAY_SECONDS = {
    "1m": 60, "2m": 120, "5m": 300, "15m": 900, "30m": 1800,
    "60m": 3600, "90m": 5400, "1h": 3600, "1d": 86400,
}


def unique_ticks(ticks: DataFrame) -> DataFrame:
    return ticks.dropDuplicates(["seq"])


def epoch_bucket(ts: Column, seconds: int) -> Column:
    """Start of the fixed-length bucket holding ``ts``, aligned to
    1970-01-01 00:00 UTC."""
    width = seconds * 1_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / width) * width)


def _bar_aggregates() -> list[Column]:
    first = F.min(F.struct("ts", "seq", "price"))
    last = F.max(F.struct("ts", "seq", "price"))
    return [first.alias("_first"), last.alias("_last"),
            F.max("price").alias("high"), F.min("price").alias("low"),
            F.coalesce(F.sum("size"), F.lit(0)).cast("bigint").alias("volume"),
            F.count(F.lit(1)).alias("ticks")]


def resample_intraday_bars(ticks: DataFrame, interval: str = "1m") -> DataFrame:
    """OHLC-volume bars per listing and epoch-aligned bucket of event time."""
    if interval not in INTRADAY_SECONDS:
        raise ValueError(f"unknown interval {interval!r}; expected one of {list(INTRADAY_SECONDS)}")
    rows = unique_ticks(ticks).withColumn("bucket_start",
                                          epoch_bucket(F.col("ts"), INTRADAY_SECONDS[interval]))
    agg = rows.groupBy("ticker", "bucket_start").agg(*_bar_aggregates())
    return agg.select("ticker", "bucket_start", F.col("_first.price").alias("open"),
                      "high", "low", F.col("_last.price").alias("close"), "volume", "ticks")


def vwap(price: Column, size: Column) -> tuple[Column, Column]:
    """(volume, vwap) aggregates: null sizes add nothing; vwap null at 0 volume."""
    volume = F.coalesce(F.sum(size), F.lit(0)).cast("bigint")
    notional = F.sum(F.when(size.isNotNull(), price * size))
    return volume, F.when(volume != 0, notional / volume)


def daily_tick_summary(ticks: DataFrame) -> DataFrame:
    """Per listing and UTC day: ticks, volume, VWAP, first and last price."""
    rows = unique_ticks(ticks).withColumn("day", utc_day("ts"))
    volume, vw = vwap(F.col("price"), F.col("size"))
    agg = rows.groupBy("ticker", "day").agg(
        F.count(F.lit(1)).alias("ticks"), volume.alias("volume"), vw.alias("vwap"),
        F.min(F.struct("ts", "seq", "price")).alias("_f"),
        F.max(F.struct("ts", "seq", "price")).alias("_l"))
    return agg.select("ticker", "day", "ticks", "volume", "vwap",
                      F.col("_f.price").alias("first_price"), F.col("_l.price").alias("last_price"))


def late_tick_report(ticks: DataFrame, lateness_s: float = 60.0) -> DataFrame:
    """Per listing and UTC day: ticks, late ticks, their share, the largest
    and the 99th-percentile arrival delay.

    The percentile is exact: a window per (listing, day) ranks the delays
    (sort-based and spillable) and the smallest delay whose rank reaches 99%
    of the group is kept.
    """
    rows = ticks.distinct().select(
        "ticker", utc_day("ts").alias("day"),
        seconds_between_instants("ts", "received_at").alias("delay"))
    w = Window.partitionBy("ticker", "day").orderBy("delay")
    ranked = rows.select("*", F.row_number().over(w).alias("_rank"),
                         F.count(F.lit(1)).over(Window.partitionBy("ticker", "day")).alias("_n"))
    need = F.ceil(F.col("_n") * 0.99)
    return ranked.groupBy("ticker", "day").agg(
        F.count(F.lit(1)).alias("ticks"),
        F.count(F.when(F.col("delay") > lateness_s, 1)).alias("late"),
        F.max("delay").alias("max_delay_s"),
        F.min(F.when(F.col("_rank") >= need, F.col("delay"))).alias("p99_delay_s"),
    ).select("ticker", "day", "ticks", "late",
             (F.col("late") * 100.0 / F.col("ticks")).alias("late_pct"),
             "max_delay_s", "p99_delay_s")


def volume_heavy_hitters(ticks: DataFrame, share: float = 0.05) -> DataFrame:
    """Listings carrying at least ``share`` of all tick volume.

    Exact per-listing volumes cost one partial aggregate (one running sum per
    listing per task), so the shares are exact and the total is a scalar
    subquery over the per-listing sums.
    """
    per = (unique_ticks(ticks).groupBy("ticker")
           .agg(F.sum(F.coalesce(F.col("size"), F.lit(0))).alias("_v")))
    total = per.agg(F.sum("_v")).scalar()
    return (per.where((total > 0) & (F.col("_v") >= total * share))
            .select("ticker", (F.col("_v") / total).alias("share")))


def bars_vs_ticks(summary: DataFrame, pmaster: DataFrame) -> DataFrame:
    """Last tick price per listing and day against the master close."""
    closes = (pmaster.where(F.col("close").isNotNull())
              .groupBy("ticker", F.col("bar_date").alias("day"))
              .agg(F.max("close").alias("close")))
    out = summary.select("ticker", "day", "last_price").join(closes, ["ticker", "day"], "left")
    diff = F.col("last_price") - F.col("close")
    status = (F.when(F.col("close").isNull(), "no_bar")
              .when(F.abs(diff) > 0.01 * F.col("close"), "mismatch").otherwise("ok"))
    return out.select("ticker", "day", "last_price", "close", diff.alias("diff"),
                      status.alias("status"))
