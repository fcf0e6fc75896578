"""Tax lots, oversold periods, split factors and rebalancing against plain Python."""

from __future__ import annotations

import datetime as dt
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest

from tallyspark.operators import corrections, lots, rebalance
from tallyspark.operators.ledger import deduplicated_ledger
from tallyspark.plans import holdings
from tallyspark.plans.inputs import Inputs

from conftest import assert_same_rows


@pytest.fixture(scope="module", params=["small_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def inputs(spark, data_dir):
    return Inputs(spark, data_dir)


@pytest.fixture(scope="module")
def ledger(inputs):
    rows = deduplicated_ledger(inputs.trades).toPandas()
    rows = rows[rows.account.notna() & rows.ticker.notna() & rows.quantity.notna()]
    return rows.assign(day=rows.trade_time.dt.normalize()).sort_values(["trade_time", "entry_id"])


def match_first_in_first_out(rows: pd.DataFrame) -> pd.DataFrame:
    """Takes each sale's shares from a queue of purchases."""
    out = []
    for (account, ticker), g in rows.fillna({"price": 0.0, "commission": 0.0}).groupby(["account", "ticker"]):
        units = [(r, round(Fraction(str(r.quantity)) * 10**6)) for r in g.itertuples()]
        queue = [[r, n, n] for r, n in units if n > 0]
        for sale, n in units:
            left = -n
            while left > 0:
                lot = queue[0] if queue else None
                part = min(left, lot[1]) if lot else left
                shares, proceeds = part / 1e6, part / 1e6 * sale.price - sale.commission * part / -n
                if lot:
                    cost = shares * lot[0].price + lot[0].commission * part / lot[2]
                    out.append((account, ticker, sale.entry_id, lot[0].entry_id, sale.day, lot[0].day, shares, proceeds, cost, proceeds - cost))
                    lot[1] -= part
                    if not lot[1]:
                        queue.pop(0)
                else:
                    out.append((account, ticker, sale.entry_id, None, sale.day, None, shares, proceeds, None, None))
                left -= part
    return pd.DataFrame(out, columns=["account", "ticker", "sale_id", "buy_id", "sold_on", "bought_on", "shares", "proceeds", "cost", "gain"])


def test_tax_lots(spark, data_dir, ledger):
    got = holdings.tax_lots(spark, data_dir).toPandas()
    want = match_first_in_first_out(ledger)
    got, want = (t.assign(buy_id=t.buy_id.astype(float)) for t in (got, want))
    assert_same_rows(got, want)
    sold = -ledger[ledger.quantity < 0].set_index("entry_id").quantity
    assert np.allclose(got.groupby("sale_id").shares.sum().sort_index(), sold[sold.round(6) > 0].sort_index())


def trades(spark, *rows):
    """Trades made up for a test: quantity, price and day of January 2024."""
    return spark.createDataFrame(
        [("a", "X", k, dt.datetime(2024, 1, day), quantity, price, 0.0) for k, (quantity, price, day) in enumerate(rows)],
        "account string, ticker string, entry_id long, trade_time timestamp_ntz, quantity double, price double, commission double")


def test_lots_of_fractions_and_short_sales(spark):
    got = lots.tax_lots(trades(spark, (-0.3, 5.0, 1), (0.1, 1.0, 2), (0.2, 2.0, 3), (-1.0, 6.0, 4), (0.4, 3.0, 5))).toPandas()
    found = {(r.sale_id, None if pd.isna(r.buy_id) else int(r.buy_id)): r.shares for r in got.itertuples()}
    assert found == pytest.approx({(0, 1): 0.1, (0, 2): 0.2, (3, 4): 0.4, (3, None): 0.6})


def test_oversold_positions(spark, data_dir, ledger):
    out = []
    for (account, ticker), g in ledger.groupby(["account", "ticker"]):
        held, period = 0.0, None
        for day, flow in g.groupby("day").quantity.sum().items():
            held += flow
            if round(held, 6) < 0:
                period = period or [account, ticker, day, None, 0.0]
                period[4] = max(period[4], round(-held, 6))
            elif period:
                out.append((*period[:3], day, period[4]))
                period = None
        if period:
            out.append(tuple(period))
    got = holdings.oversold_positions(spark, data_dir).toPandas()
    assert_same_rows(got, pd.DataFrame(out, columns=list(got.columns)))


def test_oversold_period_ends_and_begins_again(spark):
    rows = corrections.oversold_positions(trades(spark, (-2.0, 1.0, 1), (-1.0, 1.0, 2), (3.0, 1.0, 3), (-5.0, 1.0, 4), (1.0, 1.0, 4)))
    assert sorted((r.from_day.day, r.to_day and r.to_day.day, r.missing_shares) for r in rows.collect()) == [(1, 3, 3.0), (4, None, 4.0)]


def test_split_adjusted_holdings(spark, data_dir, inputs, ledger):
    prices = inputs.prices.toPandas()
    closes = prices.dropna(subset=["ticker", "bar_date", "close"]).groupby(["ticker", "bar_date"]).close.max()
    close_on = {(t, pd.Timestamp(d)): c for (t, d), c in closes.items()}
    latest = {t: c for (t, _), c in closes.sort_index().items()}
    factors = {}
    for ticker, g in ledger.groupby("ticker"):
        ratio = 1.0
        for day, own in sorted(g.groupby("day"), reverse=True):
            close = close_on.get((ticker, day), 0)
            own = [p / close for p in own.price if p > 0 and close > 0]
            ratio = float(np.median(own)) if own else ratio
            factors[ticker, day] = round(ratio) if ratio >= 1.75 else 1 / round(1 / ratio) if ratio <= 1 / 1.75 else 1
    rows = ledger.assign(adjusted_quantity=[q * factors[t, d] for q, t, d in zip(ledger.quantity, ledger.ticker, ledger.day)])
    want = rows.groupby(["account", "ticker"])[["quantity", "adjusted_quantity"]].sum().reset_index()
    want["close"] = want.ticker.map(latest).astype(float)
    want["market_value"] = want.adjusted_quantity * want.close
    assert_same_rows(holdings.split_adjusted_holdings(spark, data_dir).toPandas(), want)


def test_split_factor_of_later_days_counts_for_days_without_a_close(spark):
    rows = trades(spark, (1.0, 40.0, 1), (1.0, 41.0, 2), (1.0, 10.0, 3), (1.0, None, 4))
    prices = spark.createDataFrame([("X", dt.date(2024, 1, day), 10.0) for day in (2, 3, 4)], "ticker string, bar_date date, close double")
    held = corrections.split_adjusted_holdings(rows, prices).first()
    assert (held.quantity, held.adjusted_quantity, held.market_value) == (4.0, 10.0, 100.0)


def test_rebalancing_orders(spark, data_dir, inputs):
    held = holdings.latest_positions(spark, data_dir).toPandas()
    known = {}
    for r in inputs.securities.toPandas().itertuples():
        name = " ".join(r.category.split()).title() if isinstance(r.category, str) else None
        known.setdefault(r.ticker.strip().upper(), set()).update({name} & set(rebalance.TARGETS))
    category = held.ticker.map(lambda t: next(iter(known.get(t.strip().upper(), ()))) if len(known.get(t.strip().upper(), ())) == 1 else None)
    held, out = held.assign(category=category)[(held.market_value > 0) & category.notna()], []
    for account, g in held.groupby("account"):
        scale = sum(rebalance.TARGETS[c] for c in g.category.unique())
        for r in g.itertuples():
            share = r.market_value / g[g.category == r.category].market_value.sum()
            target = g.market_value.sum() * rebalance.TARGETS[r.category] / scale * share
            out.append((account, r.ticker, r.category, r.market_value, target, float(int(round((target - r.market_value) / r.last_close, 6)))))
    got = holdings.rebalancing_orders(spark, data_dir).toPandas()
    assert_same_rows(got, pd.DataFrame(out, columns=list(got.columns)))
    sums = got.groupby("account")[["market_value", "target_value"]].sum()
    assert np.allclose(sums.market_value, sums.target_value)
