"""Positions and valuations over report dates.

The account and category reports share one shape: net the enriched trades
per (day, group, ticker), lay every observed (group, ticker) pair over every
report date, accumulate, then value each position at that day's close.

Plan shape, chosen for scale:

* Netting is a partial-then-final hash aggregate, so a hot ticker or account
  is combined map-side before the shuffle. The netted flows are written once
  and read back (``stage``): the report dates, the intervals and the group
  universe all read that copy, so the ledger is scanned once per job.
* Report dates are distinct trade days. Their number is bounded by the
  calendar (at most 366 per year of history) rather than by ledger volume,
  so they travel as one sorted array from a scalar subquery, plus a
  broadcast (date, index) table of the same size.
* The running sum is a window over the netted flows, partitioned by
  (group, ticker): one row per pair and trade day. Each flow row then covers
  a contiguous index range of report dates, up to the pair's next trade
  day, and the pair x date grid is generated by ``explode`` at the very end,
  so grid rows are never shuffled or sorted.
* Prices are pre-aggregated to one row per (ticker, day) before valuation,
  so valuing is a many-to-one join with no aggregation after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions.scalars import safe_pct, round2
from tallyspark.operators.daily import daily_sums, each_day
from tallyspark.operators.market import daily_close_stats
from tallyspark.sinks.publish import stage


def spread(df: DataFrame, *cols: str) -> DataFrame:
    """Hash-partition rows that are about to be exploded over the session's
    shuffle partitions.

    Adaptive execution sizes partitions by shuffled bytes, and before an
    explode those are the few small interval rows, so it would pack all the
    generated work into a couple of tasks; a repartition with an explicit
    count is kept as is. Only the interval rows move.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n, *cols)


def net_flows(enriched: DataFrame, group: str) -> DataFrame:
    """Net shares per (trade_date, group, ticker); 0 when all are null."""
    return (enriched.where(F.col(group).isNotNull())
            .groupBy("trade_date", group, "ticker")
            .agg(F.coalesce(F.sum("quantity"), F.lit(0.0)).alias("net_quantity")))


def report_dates(flows: DataFrame) -> DataFrame:
    """Sorted distinct trade days of the netted flows as a one-row DataFrame
    with array column ``d``. Its size is bounded by the calendar (at most
    366 per year of history), not by ledger volume."""
    days = flows.select(F.col("trade_date").alias("_d")).distinct()
    return days.agg(F.array_sort(F.collect_list("_d")).alias("d"))


def date_slots(dates: DataFrame) -> DataFrame:
    """(day, idx) for every calendar day from the first to the last date of
    the sorted array ``d``: idx is the position of the first date on or after
    that day, so a flow on a day between dates counts from the next date.

    The table has one row per calendar day of the span, so it is bounded by
    the calendar and safe to broadcast.
    """
    return dates.select(
        F.explode(F.sequence(F.try_element_at("d", F.lit(1)), F.try_element_at("d", F.lit(-1)))).alias("day"),
        "d").select("day", F.size(F.filter("d", lambda x: x < F.col("day"))).alias("idx"))


def pair_flows(enriched: DataFrame, group: str) -> DataFrame:
    """Net flow per (group, ticker, trade_date), null quantities as 0."""
    return (enriched.where(F.col(group).isNotNull())
            .groupBy(group, "ticker", "trade_date")
            .agg(F.sum(F.coalesce(F.col("quantity"), F.lit(0.0))).alias("flow")))


def position_intervals(flows: DataFrame, keys: list[str], dates: DataFrame) -> DataFrame:
    """Constant-position intervals per ``keys`` over the date array ``d``.

    ``flows`` has columns keys + trade_date + flow; ``dates`` is a one-row
    DataFrame holding the sorted date array ``d``. A flow counts from the
    first date on or after its trade day. Output: keys, idx (first date index
    of the interval), next_idx (exclusive end), cum (position held over the
    interval) and is_first (the key's first interval).

    The running sum is a window over the netted flows only, partitioned by
    the keys: one row per key and date slot, bounded by the calendar.
    """
    n_dates = F.size(dates.select("d").scalar())
    slots = F.broadcast(date_slots(dates))
    first_day = dates.select(F.try_element_at("d", F.lit(1))).scalar()
    indexed = (flows.withColumn("day", F.greatest(F.col("trade_date"), first_day))
               .join(slots, "day", "left")
               .withColumn("idx", F.coalesce(F.col("idx"), n_dates))
               .groupBy(*keys, "idx").agg(F.sum("flow").alias("flow")))
    w = Window.partitionBy(*keys).orderBy("idx")
    return indexed.select(
        *keys, "idx",
        F.sum("flow").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        .alias("cum"),
        F.coalesce(F.lead("idx").over(w), n_dates).alias("next_idx"),
        F.lag("idx").over(w).isNull().alias("is_first"))


def positions_on_dates(flows: DataFrame, keys: list[str], dates: DataFrame,
                       from_first_date: bool = True) -> DataFrame:
    """Running sum of ``flow`` per ``keys`` on every date of ``dates``.

    Output columns: keys, k (0-based index into ``d``) and quantity. With
    ``from_first_date`` every key gets rows from the first date (zeros before
    its first flow); otherwise its rows start at its first flow. Each
    interval is exploded over its index range at the end of the plan, so the
    key x date grid is never shuffled or sorted.
    """
    intervals = spread(position_intervals(flows, keys, dates), *keys, "idx")
    if from_first_date:
        start = F.when(F.col("is_first"), F.lit(0)).otherwise(F.col("idx"))
    else:
        start = F.col("idx")
    spans = (intervals.select(*keys, "idx", "cum", "next_idx", start.alias("_start"),
                              F.explode(F.sequence(start, F.col("next_idx") - 1)).alias("k"))
             .where((F.col("k") >= F.col("_start")) & (F.col("k") < F.col("next_idx"))))
    return spans.select(*keys, "k",
                        F.when(F.col("k") < F.col("idx"), F.lit(0.0))
                        .otherwise(F.col("cum")).alias("quantity"))


def running_positions(enriched: DataFrame, group: str) -> DataFrame:
    """Running position of every observed (group, ticker) on every report
    date (the distinct trade days). Zero before a pair's first trade; may be
    negative."""
    flows = stage(pair_flows(enriched, group), f"{group}-flows")
    dates = report_dates(flows)
    grid = positions_on_dates(flows, [group, "ticker"], dates)
    return grid.select(F.element_at(dates.select("d").scalar(), F.col("k") + 1)
                       .alias("report_date"), group, "ticker", "quantity")


# Parts that the holdings of a ticker are dealt to; each part gets the ticker's days.
TICKER_SHARES = 8


def met_days(intervals: DataFrame, days: DataFrame, dates: DataFrame, group: str) -> DataFrame:
    """``intervals`` with a row for each of ``days`` that they span, as the struct ``met``.

    ``intervals`` has ``group``, ``ticker`` and the places ``low`` up to but not including
    ``high`` of the date array ``d``; ``days`` has a row for each ``ticker`` and place ``k``.
    A ticker's days travel as one list, bounded by the calendar, and each interval cuts its
    part out of it. Only intervals and lists are shuffled, never a row for each position and day.
    """
    n = F.size(dates.select("d").scalar())
    lists = days.groupBy("ticker").agg(F.array_sort(F.collect_list(
        F.struct("k", *[c for c in days.columns if c not in ("ticker", "k")]))).alias("days"))
    # For each place up to the end of ``d``, how many of the days lie before it.
    last = F.element_at("days", -1)["k"]
    before = F.concat(
        F.flatten(F.transform("days", lambda day, i: F.array_repeat(
            i, day["k"] - F.coalesce(F.get("days", i - 1)["k"], F.lit(-1))))),
        F.array_repeat(F.size("days"), n - last))
    lists = lists.select("ticker", "days", before.alias("before"),
                         F.explode(F.sequence(F.lit(0), F.lit(TICKER_SHARES - 1))).alias("share"))
    share = F.pmod(F.xxhash64(group), F.lit(TICKER_SHARES)).cast("int")
    joined = spread(intervals.where("low < high").withColumn("share", share), "ticker", "share").join(lists, ["ticker", "share"])
    first, end = F.get("before", F.col("low")), F.get("before", F.col("high"))
    return joined.select(*intervals.columns, F.explode(F.slice("days", first + 1, end - first)).alias("met"))


def valued_positions(enriched: DataFrame, prices: DataFrame, group: str) -> DataFrame:
    """Running positions that have a price-master row for their ticker that day.

    close_rows counts those rows (null closes included); market_value sums
    quantity x close over them, null closes adding nothing.
    """
    flows = stage(pair_flows(enriched, group), f"{group}-flows")
    dates = report_dates(flows)
    places = dates.select(F.posexplode("d").alias("k", "bar_date"))
    days = daily_close_stats(prices).where("ticker is not null").join(F.broadcast(places), "bar_date").select(
        "ticker", "k", F.col("bar_date").alias("report_date"), "price_rows", "close_sum")
    held = position_intervals(flows, [group, "ticker"], dates).select(
        group, "ticker", "idx", "cum", F.when(F.col("is_first"), F.lit(0)).otherwise(F.col("idx")).alias("low"),
        F.col("next_idx").alias("high"))
    quantity = F.when(F.col("met.k") < F.col("idx"), F.lit(0.0)).otherwise(F.col("cum"))
    return met_days(held, days, dates, group).select(
        "met.report_date", group, "ticker", quantity.alias("quantity"), F.col("met.price_rows").alias("close_rows"),
        F.coalesce(quantity * F.col("met.close_sum"), F.lit(0.0)).alias("market_value"))


def unpriced_days(tickers: DataFrame, prices: DataFrame, dates: DataFrame) -> DataFrame:
    """The report dates on which a ticker has no close, with its latest earlier priced date."""
    priced = daily_close_stats(prices).where("close_count > 0").join(tickers, "ticker", "left_semi").select(
        "ticker", F.col("bar_date").alias("day"), F.lit(None).cast("int").alias("k"), F.col("bar_date").alias("priced"))
    asked = tickers.crossJoin(F.broadcast(dates.select(F.posexplode("d").alias("k", "day")))).select(
        "ticker", "day", "k", F.lit(None).cast("date").alias("priced"))
    line = priced.unionByName(asked).groupBy("ticker", "day").agg(F.max("k").alias("k"), F.max("priced").alias("priced"))
    w = Window.partitionBy("ticker").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return line.withColumn("last_priced_date", F.last("priced", True).over(w)).where(
        "k is not null and priced is null").select("ticker", "k", F.col("day").alias("report_date"), "last_priced_date")


def unpriced_positions(enriched: DataFrame, prices: DataFrame, group: str) -> DataFrame:
    """Non-zero running positions on report dates whose ticker has no close that day,
    with the latest earlier priced date."""
    flows = stage(pair_flows(enriched, group), f"{group}-flows")
    dates = report_dates(flows)
    held = position_intervals(flows, [group, "ticker"], dates).where("cum != 0").select(
        group, "ticker", F.col("cum").alias("quantity"), F.col("idx").alias("low"), F.col("next_idx").alias("high"))
    days = unpriced_days(flows.select("ticker").distinct(), prices, dates)
    return met_days(held, days, dates, group).select(
        "met.report_date", group, "ticker", "quantity", "met.last_priced_date")


# Report dates per block of the blocked valuation.
VALUE_BLOCK = 64


def close_blocks(prices: DataFrame, dates: DataFrame, block: int = VALUE_BLOCK) -> DataFrame:
    """(ticker, blk, closes): per ticker and block of ``block`` report dates,
    a dense array of the day's summed non-null closes (0.0 where none)."""
    exact = dates.select(F.posexplode("d").alias("idx", "bar_date"))
    stats = (daily_close_stats(prices).where(F.col("close_count") > 0)
             .join(F.broadcast(exact), "bar_date")
             .select("ticker", "idx", "close_sum"))
    cells = stats.groupBy("ticker", F.floor(F.col("idx") / block).alias("blk")).agg(
        F.map_from_entries(F.collect_list(
            F.struct((F.col("idx") % block).cast("int").alias("j"), "close_sum"))).alias("m"))
    return cells.select("ticker", "blk", F.transform(
        F.sequence(F.lit(0), F.lit(block - 1)),
        lambda j: F.coalesce(F.element_at(F.col("m"), j), F.lit(0.0))).alias("closes"))


def value_report(enriched: DataFrame, prices: DataFrame, group: str,
                 block: int = VALUE_BLOCK) -> DataFrame:
    """Market value per report date and group, 0 where nothing is priced. Meant for few
    groups, such as categories; ``account_values`` suits many.

    Every group with a pair appears on every report date. Valuation is
    blocked over the date axis: each non-zero position interval is split at
    block boundaries, joined once per (ticker, block) to a dense array of
    closes, turned into a contribution array, and the arrays are summed slot by
    slot per (group, block) with partial aggregation. Rows per report date appear only in the final output,
    which is the report itself, so the pair x date grid is never formed.
    """
    flows = stage(pair_flows(enriched, group), f"{group}-flows")
    dates = report_dates(flows)
    d = dates.select("d").scalar()
    n = F.size(d)
    intervals = (position_intervals(flows, [group, "ticker"], dates)
                 .where((F.col("cum") != 0) & (F.col("idx") < F.col("next_idx")))
                 .select(group, "ticker", F.col("idx").alias("lo"),
                         F.col("next_idx").alias("hi"), "cum"))
    intervals = spread(intervals, group, "ticker", "lo")
    pieces = intervals.select(
        "*", F.explode(F.sequence(F.floor(F.col("lo") / block),
                                  F.floor((F.col("hi") - 1) / block))).alias("blk"))
    priced = pieces.join(close_blocks(prices, dates, block), ["ticker", "blk"], "inner")
    base = F.col("blk") * block
    contrib = F.transform("closes", lambda c, j: F.when(
        (base + j >= F.col("lo")) & (base + j < F.col("hi")), F.col("cum") * c)
        .otherwise(F.lit(0.0)))
    zeros = F.array_repeat(F.lit(0.0), block)
    # one sum per slot: a hash aggregate with map-side partial sums, so only
    # per-(group, block) partials cross the shuffle, not every piece's array
    summed = (priced.select(group, "blk", contrib.alias("v"))
              .groupBy(group, "blk").agg(*[F.sum(F.col("v")[j]).alias(f"_s{j}")
                                           for j in range(block)])
              .select(group, "blk", F.array(*[f"_s{j}" for j in range(block)]).alias("v")))
    n_blocks = F.floor((n - 1) / block)
    universe = flows.select(group).distinct().select(
        group, F.explode(F.sequence(F.lit(0).cast("bigint"), n_blocks)).alias("blk"))
    full = universe.join(summed, [group, "blk"], "left")
    cells = full.select(group, "blk", F.posexplode(F.coalesce("v", zeros)).alias("j", "market_value"))
    k = F.col("blk") * block + F.col("j")
    return cells.where(k < n).select(F.element_at(d, (k + 1).cast("int")).alias("report_date"),
                                     group, "market_value")


def account_flows(enriched: DataFrame, keys: list[str]) -> DataFrame:
    """Netted flows per ``keys``, ticker and trade day, written once for the uses below."""
    known = enriched.where(" and ".join(f"{key} is not null" for key in keys))
    return stage(known.groupBy(*keys, "ticker", "trade_date").agg(
        F.sum(F.coalesce("quantity", F.lit(0.0))).alias("flow")), "account-flows")


def held_between(flows: DataFrame, keys: list[str], dates: DataFrame, amount: str) -> DataFrame:
    """What is held from date ``low`` up to date ``high``, and a row without a ticker over all
    dates for each of ``keys``."""
    n = F.size(dates.select("d").scalar())
    held = position_intervals(flows, [*keys, "ticker"], dates).where("cum != 0").select(
        *keys, "ticker", F.col("idx").alias("low"), F.col("next_idx").alias("high"), F.col("cum").alias(amount))
    return held.unionByName(flows.select(*keys).distinct().select(
        *keys, F.lit(None).cast("string").alias("ticker"), F.lit(0).alias("low"), n.alias("high"), F.lit(0.0).alias(amount)))


def closes_on(prices: DataFrame, dates: DataFrame) -> DataFrame:
    """``ticker``, ``k`` and the day's summed non-null closes for the dates of ``d``."""
    places = dates.select(F.posexplode("d").alias("k", "bar_date"))
    return (daily_close_stats(prices).where("close_count > 0 and ticker is not null")
            .join(F.broadcast(places), "bar_date").select("ticker", "k", F.col("close_sum").alias("close")))


def month_end_dates(flows: DataFrame) -> DataFrame:
    """The last report date of every month, in the form of ``report_dates``."""
    last = flows.groupBy(F.trunc("trade_date", "month")).agg(F.max("trade_date").alias("_d"))
    return last.agg(F.array_sort(F.collect_list("_d")).alias("d"))


def account_values(flows: DataFrame, prices: DataFrame, keys: list[str], whole: str | None = None,
                   dates: DataFrame | None = None) -> DataFrame:
    """Market value per report date and ``keys``, 0 where nothing is priced, from the flows of
    ``account_flows``. All keys appear on every report date, or on each of ``dates`` if only
    some are asked for. With ``whole``, one of the keys, ``all_market_value`` is the sum over
    the rows of a date that have it in common."""
    dates = report_dates(flows) if dates is None else dates
    sums = daily_sums(held_between(flows, keys, dates, "cum"), closes_on(prices, dates), keys,
                      {"market_value": ("cum", "close")}, whole)
    d = dates.select("d").scalar()
    names = ["market_value", "all_market_value"] if whole else ["market_value"]
    return each_day(sums, keys, names).where(F.col("k") < F.size(d)).select(
        F.element_at(d, F.col("k") + 1).alias("report_date"), *keys, *names)


def compared_values(sides: dict[str, tuple[DataFrame, DataFrame]]) -> DataFrame:
    """``account_values`` of two pairs of flows and prices side by side, under the names that
    ``sides`` gives them; null where one has no such account or date.

    Both are summed in the same groups, so their rows needn't be joined."""
    names = list(sides)
    one, other = (flows for flows, _ in sides.values())
    dates = stage(report_dates(one.unionByName(other)), "report-dates")
    held, series, places = [], [], dates.select(F.posexplode("d").alias("k", "report_date"))
    for name, (flows, prices) in sides.items():
        mine = held_between(flows, ["account"], dates, name)
        held.append(mine.withColumn(f"has_{name}", F.col("ticker").isNull().cast("double")))
        series.append(closes_on(prices, dates).withColumnRenamed("close", f"close_{name}"))
        own = flows.select(F.col("trade_date").alias("report_date"), F.lit(True).alias(f"on_{name}")).distinct()
        places = places.join(own, "report_date", "left")
    held = held[0].unionByName(held[1], allowMissingColumns=True).fillna(0.0)
    series = series[0].unionByName(series[1], allowMissingColumns=True).groupBy("ticker", "k").agg(
        *[F.sum(f"close_{name}").alias(f"close_{name}") for name in names])
    figures = {name: (name, f"close_{name}") for name in names} | {f"has_{name}": (f"has_{name}", None) for name in names}
    days = each_day(daily_sums(held, series, ["account"], figures), ["account"], list(figures)).join(F.broadcast(places), "k")
    there = {name: (F.col(f"has_{name}") > 0) & F.col(f"on_{name}").isNotNull() for name in names}
    return days.where(there[names[0]] | there[names[1]]).select(
        "report_date", "account", *[F.when(there[name], F.col(name)).alias(name) for name in names])


def allocation_all_dates(category_values: DataFrame) -> DataFrame:
    """Each category value as a percent of the total over all dates, rounded.

    The total is one scalar subquery, so no single-partition window forms.
    """
    total = category_values.agg(F.sum("market_value")).scalar()
    return category_values.select(
        "report_date", "category", round2(safe_pct(F.col("market_value"), total)).alias("pct"))


def allocation_per_date(category_values: DataFrame) -> DataFrame:
    """Each category's percent of that date's total, rounded to 2 places."""
    w = Window.partitionBy("report_date")
    return category_values.select(
        "report_date", "category",
        round2(safe_pct(F.col("market_value"), F.sum("market_value").over(w))).alias("pct"))


def category_allocation_by_account(enriched: DataFrame, prices: DataFrame) -> DataFrame:
    """Per report date, account and category: value and percent of the
    account's value that date (unrounded)."""
    keys = ["account", "category"]
    return account_values(account_flows(enriched, keys), prices, keys, whole="account").select(
        "report_date", "account", "category", "market_value",
        safe_pct(F.col("market_value"), F.col("all_market_value")).alias("pct"))
