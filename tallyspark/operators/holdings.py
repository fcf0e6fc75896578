"""Holdings, performance and income per account and ticker."""

from __future__ import annotations

import datetime as dt
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark.functions.scalars import ex_day, trim_ticker_chars
from tallyspark.session import ship_by_value
from tallyspark.operators.daily import daily_sums, each_day
from tallyspark.operators.market import daily_close_stats, last_closes
from tallyspark.operators.positions import date_slots, position_intervals
from tallyspark.sinks.publish import stage

# The IRR solver and the average-cost walk run in Python workers, which need not have this package.
ship_by_value(sys.modules[__name__])


def _qty() -> F.Column:
    return F.coalesce(F.col("quantity"), F.lit(0.0))


def latest_positions(enriched: DataFrame, prices: DataFrame) -> DataFrame:
    """Current holdings per (account, ticker) valued at the latest close."""
    held = (enriched.where(F.col("account").isNotNull())
            .groupBy("account", "ticker").agg(F.sum(_qty()).alias("quantity")))
    return (held.join(last_closes(prices), "ticker", "left")
            .select("account", "ticker", "quantity", "last_date", "last_close",
                    (F.col("quantity") * F.col("last_close")).alias("market_value")))


def positions_asof(enriched: DataFrame, prices: DataFrame, as_of: dt.date) -> DataFrame:
    """Holdings as of a date, valued at the latest close on or before it."""
    day = F.lit(as_of).cast("date")
    held = (enriched.where(F.col("account").isNotNull() & (F.col("trade_date") <= day))
            .groupBy("account", "ticker").agg(F.sum(_qty()).alias("quantity")))
    closes = last_closes(prices.where(F.col("bar_date") <= day)) \
        .withColumnRenamed("last_date", "price_date").withColumnRenamed("last_close", "close")
    return (held.join(closes, "ticker", "left")
            .select("account", "ticker", "quantity", "price_date", "close",
                    (F.col("quantity") * F.col("close")).alias("market_value")))


def top_holdings(latest: DataFrame, k: int = 5) -> DataFrame:
    """The k largest holdings per account by market value (nulls last,
    ties by ticker). Each window partition is one account's tickers."""
    w = Window.partitionBy("account").orderBy(F.col("market_value").desc_nulls_last(),
                                              F.col("ticker").asc())
    ranked = latest.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select(
        "account", F.col("rank").cast("int"), "ticker", "quantity", "market_value")


def holders_per_ticker(latest: DataFrame) -> DataFrame:
    q = F.col("quantity")
    return latest.groupBy("ticker").agg(
        F.count(F.when(q > 0, 1)).alias("holders"),
        F.count(F.when(q < 0, 1)).alias("short_holders"),
        F.sum(q).alias("shares"))


def close_extremes(prices: DataFrame) -> DataFrame:
    """Per ticker: close at its earliest and latest priced date (largest
    close when several rows share the date)."""
    priced = prices.where(F.col("close").isNotNull() & F.col("bar_date").isNotNull())
    agg = priced.groupBy("ticker").agg(
        F.min(F.struct("bar_date", (-F.col("close")).alias("neg"))).alias("f"),
        F.max(F.struct("bar_date", "close")).alias("l"))
    return agg.select("ticker", (-F.col("f.neg") + F.lit(0.0)).alias("first_close"),
                      F.col("l.close").alias("last_close"))


def ticker_performance(enriched: DataFrame, prices: DataFrame) -> DataFrame:
    """Per ticker: shares, net invested at trade-day closes, value at the last
    close, gain and first-to-last price return."""
    per = enriched.groupBy("ticker").agg(
        F.sum(_qty()).alias("quantity"),
        F.coalesce(F.sum(F.col("quantity") * F.col("close")), F.lit(0.0)).alias("net_invested"))
    out = per.join(close_extremes(prices), "ticker", "left")
    mv = F.col("quantity") * F.col("last_close")
    return out.select(
        "ticker", "quantity", "net_invested", "first_close", "last_close",
        mv.alias("market_value"), (mv - F.col("net_invested")).alias("gain"),
        F.try_divide((F.col("last_close") - F.col("first_close")) * 100.0,
                     F.col("first_close")).alias("price_return_pct"))


def ticker_performance_by_account(enriched: DataFrame, prices: DataFrame) -> DataFrame:
    per = (enriched.where(F.col("account").isNotNull()).groupBy("account", "ticker").agg(
        F.sum(_qty()).alias("quantity"),
        F.coalesce(F.sum(F.col("quantity") * F.col("close")), F.lit(0.0)).alias("net_invested")))
    out = per.join(last_closes(prices).select("ticker", "last_close"), "ticker", "left")
    mv = F.col("quantity") * F.col("last_close")
    return out.select("account", "ticker", "quantity", "net_invested", "last_close",
                      mv.alias("market_value"), (mv - F.col("net_invested")).alias("gain"))


def dividend_events_by_ticker(dmaster: DataFrame) -> DataFrame:
    """Dividend-master rows with ledger tickers and ex-days."""
    return dmaster.select(trim_ticker_chars("ticker").alias("ticker"),
                          ex_day("ex_date").alias("ex_day"),
                          F.col("dividend").alias("dividend_per_share"))


def dividend_income(enriched: DataFrame, dmaster: DataFrame) -> DataFrame:
    """Income per (account, ticker, ex-day, dividend) from shares held before
    the ex-day.

    Flows and dividends of a pair are one stream ordered by day, with a
    dividend sorting before trades of its own day; a running sum then gives
    the shares held strictly before each ex-day. Each window partition is a
    single pair, bounded by its trade days and dividends.
    """
    flows = (enriched.where(F.col("account").isNotNull())
             .groupBy("account", "ticker", "trade_date")
             .agg(F.sum(_qty()).alias("flow")))
    pairs = flows.select("account", "ticker").distinct()
    divs = dividend_events_by_ticker(dmaster).where(F.col("ex_day").isNotNull())
    div_rows = pairs.join(divs, "ticker").select(
        "account", "ticker", F.col("ex_day").alias("day"), F.lit(0).alias("kind"),
        F.lit(0.0).alias("flow"), "dividend_per_share")
    flow_rows = flows.select("account", "ticker", F.col("trade_date").alias("day"),
                             F.lit(1).alias("kind"), "flow",
                             F.lit(None).cast("double").alias("dividend_per_share"))
    w = (Window.partitionBy("account", "ticker").orderBy("day", "kind")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    stream = div_rows.unionByName(flow_rows).withColumn("shares", F.sum("flow").over(w))
    paid = stream.where((F.col("kind") == 0) & (F.col("shares") != 0))
    return (paid.groupBy("account", "ticker", F.col("day").alias("ex_day"),
                         "dividend_per_share")
            .agg(F.sum("shares").alias("shares"),
                 F.sum(F.col("shares") * F.col("dividend_per_share")).alias("income")))


def dividend_income_by_year(income: DataFrame) -> DataFrame:
    return income.groupBy("account", F.year("ex_day").alias("year")).agg(
        F.sum("income").alias("income"), F.count(F.lit(1)).alias("payments"))


def realized_gains_average_cost(ledger: DataFrame) -> DataFrame:
    """Realised gain, shares and cost basis per (account, ticker) by the
    average-cost method.

    The rule is sequential, so rows of a pair are sorted into one partition and
    streamed through Python with nothing but shares, cost and gain carried along.
    """
    rows = (ledger.where(F.col("account").isNotNull() & F.col("ticker").isNotNull()
                         & F.col("quantity").isNotNull() & (F.col("quantity") != 0))
            .select("account", "ticker", "trade_time", "entry_id", "quantity",
                    F.coalesce("price", F.lit(0.0)).alias("price"),
                    F.coalesce("commission", F.lit(0.0)).alias("fee")))
    keys = ["account", "ticker"]
    return (rows.repartition(*keys).sortWithinPartitions(*keys, "trade_time", "entry_id")
            .select(*keys, "quantity", "price", "fee")
            .mapInPandas(average_cost, "account string, ticker string, trades long, shares double, "
                                       "cost_basis double, realized_gain double"))


def average_cost(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Walk through sorted trades; a pair's result leaves once its last row is seen."""
    columns = ["account", "ticker", "trades", "shares", "cost_basis", "realized_gain"]
    pair, trades, shares, cost, gain = None, 0, 0.0, 0.0, 0.0
    for batch in batches:
        done = []
        for account, ticker, quantity, price, fee in batch.itertuples(index=False, name=None):
            if pair != (account, ticker):
                if pair:
                    done.append((*pair, trades, shares, cost, gain))
                pair, trades, shares, cost, gain = (account, ticker), 0, 0.0, 0.0, 0.0
            if quantity > 0:
                cost += quantity * price + fee
            else:
                removed = cost * min(-quantity, shares) / shares if shares > 0 else 0.0
                gain += -quantity * price - fee - removed
                cost -= removed
            trades, shares = trades + 1, shares + quantity
            if shares <= 0:
                cost = 0.0
        yield pd.DataFrame(done, columns=columns)
    if pair:
        yield pd.DataFrame([(*pair, trades, shares, cost, gain)], columns=columns)


# Search range and accuracy of the money-weighted return.
IRR_LOW, IRR_HIGH, IRR_TOL = -0.99, 10.0, 1e-9

IRR_SCHEMA = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("irr", T.DoubleType()),
])


def solve_irr(amounts: np.ndarray, years: np.ndarray, end_value: float) -> float | None:
    """Rate r in [IRR_LOW, IRR_HIGH] with sum(a * (1+r)^t) = end_value,
    the root closest to 0 when there are several; None when there is none.

    Sign changes are bracketed on a grid dense near 0, then bisected.
    """
    if len(amounts) == 0:
        return None

    def f(r: float) -> float:
        return float(np.sum(amounts * np.power(1.0 + r, years)) - end_value)

    grid = np.unique(np.concatenate([
        np.linspace(IRR_LOW, 0.0, 400), np.linspace(0.0, 1.0, 400),
        np.linspace(1.0, IRR_HIGH, 400)]))
    values = np.array([f(r) for r in grid])
    roots = []
    for k in range(len(grid)):
        if values[k] == 0.0:
            roots.append(grid[k])
        if k + 1 < len(grid) and values[k] * values[k + 1] < 0:
            lo, hi, flo = grid[k], grid[k + 1], values[k]
            while hi - lo > IRR_TOL:
                mid = 0.5 * (lo + hi)
                fm = f(mid)
                if fm == 0.0:
                    lo = hi = mid
                    break
                if (fm < 0) == (flo < 0):
                    lo, flo = mid, fm
                else:
                    hi = mid
            roots.append(0.5 * (lo + hi))
    if not roots:
        return None
    return float(min(roots, key=abs))


def money_weighted_return(flows: DataFrame, end_values: DataFrame, key: str,
                          as_of: dt.date) -> DataFrame:
    """Annualised IRR per ``key`` from (key, trade_date, amount) flows and
    (key, end_value).

    Flows are first summed per key and day (same exponent), so the Python
    solver sees at most one value per calendar day of a key's history.
    """
    daily = flows.groupBy(key, "trade_date").agg(F.sum("amount").alias("amount"))
    day = F.lit(as_of).cast("date")
    per_day = daily.withColumn("t", F.datediff(day, F.col("trade_date")) / 365.0) \
        .join(end_values.select(key, "end_value"), key, "left")

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        value = pdf["end_value"].iloc[0]
        value = 0.0 if pd.isna(value) else float(value)
        r = solve_irr(pdf["amount"].to_numpy(float), pdf["t"].to_numpy(float), value)
        return pd.DataFrame({"key": [pdf[key].iloc[0]], "irr": [r]})

    irr = (per_day.select(key, "amount", "t", "end_value").groupBy(key)
           .applyInPandas(solve, IRR_SCHEMA).withColumnRenamed("key", key))
    stats = flows.groupBy(key).agg(F.count(F.lit(1)).alias("flows"),
                                   F.sum("amount").alias("invested"))
    return (end_values.join(stats, key, "left").join(irr, key, "left")
            .select(key, F.coalesce("flows", F.lit(0)).cast("bigint").alias("flows"),
                    F.coalesce("invested", F.lit(0.0)).alias("invested"), "end_value", "irr"))


def trade_cash_flows(enriched: DataFrame, as_of: dt.date) -> DataFrame:
    """BUY and SELL rows with quantity and price as cash amounts."""
    day = F.lit(as_of).cast("date")
    return (enriched.where(F.col("account").isNotNull() & (F.col("trade_date") <= day)
                           & F.col("action").isin("BUY", "SELL")
                           & F.col("quantity").isNotNull() & F.col("price").isNotNull())
            .select("account", "ticker", "trade_date",
                    (F.col("quantity") * F.col("price")
                     + F.coalesce("commission", F.lit(0.0))).alias("amount")))


def daily_account_values(ledger: DataFrame, prices: DataFrame) -> DataFrame:
    """Value of every account on every trading day from its first trade,
    carrying positions and the last known close forward.

    Trading days are the distinct priced days of the master (bounded by the
    calendar). Positions and carried closes are multiplied and summed by
    :func:`daily_sums`, so no row exists for a single position and day.
    """
    rows = ledger.where(F.col("account").isNotNull() & F.col("ticker").isNotNull()
                        & F.col("quantity").isNotNull())
    closes = (prices.where(F.col("bar_date").isNotNull() & F.col("close").isNotNull()
                           & F.col("ticker").isNotNull())
              .groupBy("ticker", "bar_date").agg(F.max("close").alias("close")))
    days = closes.select(F.col("bar_date").alias("_d")).distinct() \
        .agg(F.array_sort(F.collect_list("_d")).alias("d"))
    flows = (rows.groupBy("account", "ticker", F.to_date("trade_time").alias("trade_date"))
             .agg(F.sum("quantity").alias("flow")))
    flows = stage(flows, "account-flows")
    days = stage(days, "valuation-days")
    d = days.select("d").scalar()
    n = F.size(d)
    held = position_intervals(flows, ["account", "ticker"], days).where("cum != 0").select(
        "account", "ticker", F.col("idx").alias("low"), F.col("next_idx").alias("high"), "cum",
        F.lit(1).alias("held"), F.lit(0).alias("open"))
    # From its first day on, an account has a value even while it holds nothing.
    first_day = days.select(F.try_element_at("d", F.lit(1))).scalar()
    every = (flows.groupBy("account").agg(F.greatest(F.min("trade_date"), first_day).alias("day"))
             .join(F.broadcast(date_slots(days)), "day")
             .select("account", F.lit(None).cast("string").alias("ticker"), F.col("idx").alias("low"), n.alias("high"),
                     F.lit(0.0).alias("cum"), F.lit(0).alias("held"), F.lit(1).alias("open")))
    # Each priced day's close holds until the ticker's next one.
    priced = closes.join(F.broadcast(days.select(F.posexplode("d").alias("idx", "bar_date"))), "bar_date")
    until = F.coalesce(F.lead("idx").over(Window.partitionBy("ticker").orderBy("idx")), n)
    carried = priced.select("ticker", "close", F.lit(1).alias("known"), "idx", until.alias("until")).select(
        "ticker", "close", "known", F.explode(F.sequence("idx", F.col("until") - 1)).alias("k"))
    figures = {"market_value": ("cum", "close"), "priced": ("held", "known"), "held": ("held", None), "open": ("open", None)}
    sums = daily_sums(held.unionByName(every), carried, ["account"], figures)
    return each_day(sums, ["account"], list(figures)).where((F.col("open") > 0) & (F.col("k") < n)).select(
        "account", F.element_at(d, F.col("k") + 1).alias("value_date"), "market_value",
        (F.col("held") - F.col("priced")).cast("bigint").alias("unpriced"))
