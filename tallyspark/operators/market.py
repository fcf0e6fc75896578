"""Market-data operators: snapshot consolidation, masters and their checks.

A vendor delivers prices and dividends as snapshot files; every line of every
file is a row of ``price_bars`` or ``dividend_events``. The masters are the
distinct content of those lines, which makes consolidation a single
``distinct`` shuffle with map-side pre-aggregation, independent of line order
and idempotent under reruns.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions.scalars import (
    ex_day, round2, snapshot_label, strip_listing_suffix, tidy_symbol,
    trim_ticker_chars,
)

PRICE_MASTER_COLUMNS = ["ticker", "bar_date", "open", "high", "low", "close", "volume"]
DIVIDEND_MASTER_COLUMNS = ["ticker", "ex_date", "dividend"]

# Periods a price download may cover, ending at an as-of date.
PERIODS = ("1d", "5d", "1mo", "3mo", "6mo", "1y", "2y", "5y", "10y", "ytd", "max")

# Bar lengths for daily bars: per day, 5-day blocks from 1970-01-01,
# Monday weeks, calendar months and calendar quarters.
DAILY_INTERVALS = ("1d", "5d", "1wk", "1mo", "3mo")


def skip_header_lines(snapshot_lines: DataFrame) -> DataFrame:
    """Drop line 1 of every snapshot, the vendor's second header line.

    The same rule removes the oldest dividend of a dividend snapshot, exactly
    as consolidating the raw files line by line does.
    """
    return snapshot_lines.where(F.col("line_no") != 1)


def price_master(price_bars: DataFrame) -> DataFrame:
    """Distinct rounded bars over all snapshot lines but each file's line 1.

    Repeated lines and identical overlapping bars collapse; a revised bar
    (same ticker and day, any differing value) keeps both versions.
    """
    return consolidated_prices(skip_header_lines(price_bars))


def consolidated_prices(lines: DataFrame) -> DataFrame:
    return lines.select(
        "ticker", "bar_date",
        round2("open").alias("open"), round2("high").alias("high"),
        round2("low").alias("low"), round2("close").alias("close"), "volume",
    ).distinct()


def dividend_master(dividend_events: DataFrame) -> DataFrame:
    """Distinct rounded dividends over all lines but line 1 of each snapshot.

    ``ex_date`` stays exactly as written, so one ex-day in two spellings
    gives two rows."""
    return consolidated_dividends(skip_header_lines(dividend_events))


def consolidated_dividends(lines: DataFrame) -> DataFrame:
    return lines.select("ticker", "ex_date", round2("dividend").alias("dividend")).distinct()


def normalized_prices(master: DataFrame, rule: str = "trim_chars") -> DataFrame:
    """Price master with vendor symbols turned into ledger tickers."""
    from tallyspark.functions.scalars import normalize_price_ticker
    return master.withColumn("ticker", normalize_price_ticker("ticker", rule))


def daily_close_stats(prices: DataFrame) -> DataFrame:
    """One row per (ticker, bar_date): master row count, number and sum of
    non-null closes and the largest close.

    Aggregating prices to their key first lets every valuation join a
    position to at most one price row, so no join multiplies positions and
    no aggregation is needed after the join.
    """
    return prices.groupBy("ticker", "bar_date").agg(
        F.count(F.lit(1)).alias("price_rows"),
        F.count("close").alias("close_count"),
        F.sum("close").alias("close_sum"),
        F.max("close").alias("close_max"),
    )


def daily_closes(master: DataFrame) -> DataFrame:
    """Per ticker (exact text) and bar_date, the largest non-null close."""
    return (master.where(F.col("ticker").isNotNull() & F.col("bar_date").isNotNull()
                         & F.col("close").isNotNull())
            .groupBy("ticker", "bar_date").agg(F.max("close").alias("close")))


def last_closes(prices: DataFrame) -> DataFrame:
    """Per ticker: the latest bar_date with a non-null close and the largest
    close on that date, as one max over (date, close) pairs."""
    latest = (prices.where(F.col("close").isNotNull() & F.col("bar_date").isNotNull())
              .groupBy("ticker")
              .agg(F.max(F.struct("bar_date", "close")).alias("m")))
    return latest.select("ticker", F.col("m.bar_date").alias("last_date"),
                         F.col("m.close").alias("last_close"))


def watchlist_symbols(watchlist: DataFrame) -> DataFrame:
    """Distinct cleaned watchlist symbols (trimmed, upper-cased)."""
    return (watchlist.select(tidy_symbol("listing").alias("ticker"))
            .where(F.col("ticker").isNotNull()).distinct())


def period_filter(period: str, as_of: dt.date) -> Column | None:
    """Row condition for month, year and year-to-date periods (None for max
    and for day-count periods, which need a per-ticker rank)."""
    if period not in PERIODS:
        raise ValueError(f"unknown period {period!r}; expected one of {PERIODS}")
    day = F.lit(as_of).cast("date")
    match = re.fullmatch(r"(\d+)(mo|y)", period)
    if match:
        months = int(match.group(1)) * (1 if match.group(2) == "mo" else 12)
        return F.col("bar_date") > F.add_months(day, -months)
    if period == "ytd":
        return F.col("bar_date") >= F.trunc(day, "year")
    return None


def ingest_prices(watchlist: DataFrame, master: DataFrame, period: str = "max",
                  as_of: dt.date = dt.date(2024, 12, 31)) -> DataFrame:
    """Price-master bars of the watchlist symbols for a period ending at as_of.

    ``1d``/``5d`` keep each ticker's last 1 or 5 distinct bar dates; month
    and year periods keep bar_date > as_of minus the calendar span; ``ytd``
    starts on 1 January; ``max`` keeps everything up to as_of.
    """
    symbols = watchlist_symbols(watchlist)
    rows = (master.join(symbols, "ticker", "left_semi")
            .where(F.col("bar_date") <= F.lit(as_of).cast("date")))
    cond = period_filter(period, as_of)
    if cond is not None:
        rows = rows.where(cond)
    elif period in ("1d", "5d"):
        keep = int(period[0])
        w = Window.partitionBy("ticker").orderBy(F.col("bar_date").desc())
        rows = (rows.withColumn("_rank", F.dense_rank().over(w))
                .where(F.col("_rank") <= keep).drop("_rank"))
    return rows.select(*PRICE_MASTER_COLUMNS)


def ingest_dividends(watchlist: DataFrame, dmaster: DataFrame) -> DataFrame:
    """Whole dividend history of the watchlist symbols (no period applies)."""
    return dmaster.join(watchlist_symbols(watchlist), "ticker", "left_semi") \
        .select(*DIVIDEND_MASTER_COLUMNS)


def ingest_status(watchlist: DataFrame, pmaster: DataFrame, dmaster: DataFrame) -> DataFrame:
    """Per watchlist symbol and kind: usable master rows and ok/skipped."""
    symbols = watchlist_symbols(watchlist).withColumnRenamed("ticker", "listing")
    history = (pmaster.where(F.col("bar_date").isNotNull() & F.col("close").isNotNull())
               .groupBy(F.col("ticker").alias("listing")).agg(F.count(F.lit(1)).alias("rows"))
               .withColumn("kind", F.lit("history")))
    dividend = (dmaster.where(ex_day("ex_date").isNotNull())
                .groupBy(F.col("ticker").alias("listing")).agg(F.count(F.lit(1)).alias("rows"))
                .withColumn("kind", F.lit("dividend")))
    kinds = symbols.select("listing", F.explode(F.array(F.lit("history"), F.lit("dividend"))).alias("kind"))
    counts = history.unionByName(dividend)
    out = kinds.join(counts, ["listing", "kind"], "left") \
        .withColumn("rows", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint"))
    return out.select("listing", "kind", "rows",
                      F.when(F.col("rows") > 0, "ok").otherwise("skipped").alias("status"))


def first_dates(pmaster: DataFrame, dmaster: DataFrame) -> DataFrame:
    """Earliest and latest dated row and row count per (kind, ticker)."""
    history = (pmaster.where(F.col("bar_date").isNotNull() & F.col("ticker").isNotNull())
               .groupBy("ticker").agg(F.min("bar_date").alias("first_date"),
                                      F.max("bar_date").alias("last_date"))
               .withColumn("kind", F.lit("history")))
    dividend = (dmaster.withColumn("ex_day", ex_day("ex_date"))
                .where(F.col("ex_day").isNotNull() & F.col("ticker").isNotNull())
                .groupBy("ticker").agg(F.min("ex_day").alias("first_date"),
                                       F.max("ex_day").alias("last_date"))
                .withColumn("kind", F.lit("dividend")))
    return history.unionByName(dividend)


def snapshot_labels(pmaster: DataFrame, dmaster: DataFrame, period: str = "max") -> DataFrame:
    """Snapshot file label per (kind, ticker) from the first dated row."""
    firsts = first_dates(pmaster, dmaster)
    return firsts.select("kind", "ticker", "first_date",
                         snapshot_label("kind", "ticker", "first_date", period).alias("label"))


def master_summary(pmaster: DataFrame, dmaster: DataFrame) -> DataFrame:
    """Per (kind, ticker) present in a master: rows, first and last date."""
    history = (pmaster.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("rows"), F.min("bar_date").alias("first_date"),
        F.max("bar_date").alias("last_date")).withColumn("kind", F.lit("history")))
    dividend = (dmaster.withColumn("ex_day", ex_day("ex_date")).groupBy("ticker").agg(
        F.count(F.lit(1)).alias("rows"), F.min("ex_day").alias("first_date"),
        F.max("ex_day").alias("last_date")).withColumn("kind", F.lit("dividend")))
    return history.unionByName(dividend).select("kind", "ticker", "rows", "first_date", "last_date")


def first_bar_dates(pmaster: DataFrame) -> DataFrame:
    """Per non-null ticker: first and last bar date, bar days, priced days."""
    return (pmaster.where(F.col("ticker").isNotNull())
            .groupBy("ticker").agg(
                F.min("bar_date").alias("first_date"),
                F.max("bar_date").alias("last_date"),
                F.countDistinct("bar_date").alias("bars"),
                F.countDistinct(F.when(F.col("close").isNotNull(), F.col("bar_date"))).alias("priced")))


def price_key_conflicts(pmaster: DataFrame) -> DataFrame:
    """Ticker-days holding more than one master row."""
    return (pmaster.groupBy("ticker", "bar_date")
            .agg(F.count(F.lit(1)).alias("rows"), F.min("close").alias("min_close"),
                 F.max("close").alias("max_close"))
            .where(F.col("rows") >= 2))


def dividend_key_conflicts(dmaster: DataFrame) -> DataFrame:
    """Ticker ex-days holding more than one dividend-master row."""
    return (dmaster.withColumn("ex_day", ex_day("ex_date"))
            .groupBy("ticker", "ex_day")
            .agg(F.count(F.lit(1)).alias("rows"), F.min("dividend").alias("min_dividend"),
                 F.max("dividend").alias("max_dividend"))
            .where(F.col("rows") >= 2))


def ticker_trim_collisions(pmaster: DataFrame) -> DataFrame:
    """Symbols whose character-trimmed form differs from the suffix form or
    is shared with another symbol."""
    tickers = pmaster.where(F.col("ticker").isNotNull()).select("ticker").distinct() \
        .withColumn("trimmed", trim_ticker_chars("ticker")) \
        .withColumn("suffix_form", strip_listing_suffix("ticker"))
    shared = tickers.groupBy("trimmed").agg(F.count(F.lit(1)).alias("_n"))
    return (tickers.join(shared, "trimmed")
            .withColumn("shared_with", (F.col("_n") - 1).cast("bigint"))
            .where((F.col("trimmed") != F.col("suffix_form")) | (F.col("shared_with") > 0))
            .select("ticker", "trimmed", "suffix_form", "shared_with"))


def weekdays_between(first: Column, last: Column) -> Column:
    """Number of Monday-Friday dates from first to last inclusive, in closed
    form: 5 per whole week plus the weekdays of the remaining < 7 days."""
    days = F.datediff(last, first) + 1
    weeks = F.floor(days / 7)
    rest = days - weeks * 7
    # weekday index of the first remaining day, Monday = 0
    start = (F.dayofweek(F.date_add(first, (weeks * 7).cast("int"))) + 5) % 7
    extra = F.size(F.filter(F.sequence(F.lit(0), F.greatest(rest - 1, F.lit(0)).cast("int")),
                            lambda k: ((start + k) % 7 < 5) & (k < rest)))
    return (weeks * 5 + extra).cast("bigint")


def ticker_coverage(pmaster: DataFrame) -> DataFrame:
    """Per ticker: history span, bar days, missing weekdays, null-close days."""
    per_day = (pmaster.where(F.col("ticker").isNotNull() & F.col("bar_date").isNotNull())
               .groupBy("ticker", "bar_date").agg(F.count("close").alias("_closes")))
    weekday = F.dayofweek("bar_date").between(2, 6)
    agg = per_day.groupBy("ticker").agg(
        F.min("bar_date").alias("first_date"), F.max("bar_date").alias("last_date"),
        F.count(F.lit(1)).alias("bar_days"),
        F.sum(F.when(weekday, 1).otherwise(0)).alias("_weekday_bars"),
        F.sum(F.when(F.col("_closes") == 0, 1).otherwise(0)).alias("null_close_days"))
    return agg.select(
        "ticker", "first_date", "last_date", F.col("bar_days").cast("bigint"),
        (weekdays_between(F.col("first_date"), F.col("last_date")) - F.col("_weekday_bars"))
        .cast("bigint").alias("missing_weekdays"),
        F.col("null_close_days").cast("bigint"))


def bucket_start_daily(interval: str) -> Column:
    """First calendar day of the bar bucket holding ``bar_date``."""
    d = F.col("bar_date")
    if interval == "1d":
        return d
    if interval == "5d":
        epoch = F.lit(dt.date(1970, 1, 1))
        return F.date_add(epoch, (F.floor(F.datediff(d, epoch) / 5) * 5).cast("int"))
    if interval == "1wk":
        return F.trunc(d, "week")
    if interval == "1mo":
        return F.trunc(d, "month")
    if interval == "3mo":
        return F.trunc(d, "quarter")
    raise ValueError(f"unknown interval {interval!r}; expected one of {DAILY_INTERVALS}")


def resample_daily_bars(pmaster: DataFrame, interval: str = "1wk") -> DataFrame:
    """OHLCV bars per ticker and bucket from daily master bars.

    open is taken at the earliest date with an open (largest if tied), close
    at the latest date with a close (largest if tied); both come from a
    single min/max over (date, value) structs, so the aggregation stays a
    partial-then-final hash aggregate.
    """
    rows = pmaster.where(F.col("bar_date").isNotNull()) \
        .withColumn("bucket_start", bucket_start_daily(interval))
    agg = rows.groupBy("ticker", "bucket_start").agg(
        F.min(F.when(F.col("open").isNotNull(),
                     F.struct(F.col("bar_date"), (-F.col("open")).alias("v")))).alias("_o"),
        F.max(F.when(F.col("close").isNotNull(),
                     F.struct(F.col("bar_date"), F.col("close").alias("v")))).alias("_c"),
        F.max("high").alias("high"), F.min("low").alias("low"),
        F.sum("volume").alias("volume"))
    return agg.select("ticker", "bucket_start", (-F.col("_o.v") + F.lit(0.0)).alias("open"),
                      "high", "low", F.col("_c.v").alias("close"),
                      F.col("volume").cast("bigint"))


def fill_price_gaps(pmaster: DataFrame) -> DataFrame:
    """Every weekday of each ticker's priced span, carrying the last close, also
    one from a weekend.

    The calendar of a ticker is generated from its first and last
    priced date (bounded by the calendar, not by the data volume), joined to
    the daily closes and filled with ``last(ignorenulls)`` over a window
    partitioned by ticker.
    """
    closes = daily_closes(pmaster)
    spans = closes.groupBy("ticker").agg(F.min("bar_date").alias("_first"),
                                         F.max("bar_date").alias("_last"))
    days = spans.select("ticker", F.explode(F.sequence("_first", "_last")).alias("bar_date"))
    joined = days.join(closes, ["ticker", "bar_date"], "left")
    w = (Window.partitionBy("ticker").orderBy("bar_date")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return joined.select(
        "ticker", "bar_date",
        F.last("close", ignorenulls=True).over(w).alias("close"),
        F.col("close").isNull().alias("filled")).where(F.dayofweek("bar_date").between(2, 6))
