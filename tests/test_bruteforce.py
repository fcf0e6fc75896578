"""Jobs without reference SQL, checked against direct pandas computations."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from tallyspark.operators import holdings, ledger, sketches, ticks
from tallyspark.operators.holdings import solve_irr
from tallyspark.plans import holdings as holding_jobs
from tallyspark.plans.inputs import Inputs

from conftest import assert_same_rows

DIRS = ["small_dir", "odd_dir"]


@pytest.fixture(params=DIRS)
def inputs(spark, request):
    return Inputs(spark, request.getfixturevalue(request.param))


def average_cost(rows: pd.DataFrame) -> pd.DataFrame:
    out = []
    for (account, ticker), g in rows.groupby(["account", "ticker"], sort=False):
        h = c = realized = 0.0
        for r in g.sort_values(["trade_time", "entry_id"]).itertuples():
            q, p, fee = r.quantity, (0.0 if pd.isna(r.price) else r.price), \
                (0.0 if pd.isna(r.commission) else r.commission)
            if q > 0:
                h += q
                c += q * p + fee
            else:
                s = -q
                covered = min(s, max(h, 0.0))
                removed = c * covered / h if h > 0 else 0.0
                realized += s * p - fee - removed
                c -= removed
                h -= s
            if h <= 0:
                c = 0.0
        out.append((account, ticker, len(g), h, c, realized))
    return pd.DataFrame(out, columns=["account", "ticker", "trades", "shares", "cost_basis",
                                      "realized_gain"])


def test_realized_gains_average_cost(inputs):
    dedup = ledger.deduplicated_ledger(inputs.trades)
    got = holdings.realized_gains_average_cost(dedup).toPandas()
    rows = dedup.toPandas()
    rows = rows[rows.account.notna() & rows.ticker.notna() & rows.quantity.notna()
                & (rows.quantity != 0)]
    want = average_cost(rows)
    got["trades"] = got["trades"].astype("int64")
    assert_same_rows(got, want, rtol=1e-7, atol=1e-5)


def test_irr_solver_finds_root_closest_to_zero():
    # invest 100 one year before the end, worth 110 at the end: 10% a year
    r = solve_irr(np.array([100.0]), np.array([1.0]), 110.0)
    assert abs(r - 0.10) < 1e-7
    assert solve_irr(np.array([100.0]), np.array([1.0]), -5.0) is None
    assert solve_irr(np.array([]), np.array([]), 10.0) is None


def test_money_weighted_return_satisfies_its_equation(spark, small_dir):
    got = holding_jobs.account_money_weighted_return(spark, small_dir).toPandas()
    i = Inputs(spark, small_dir)
    flows = holdings.trade_cash_flows(i.enriched, holding_jobs.AS_OF).toPandas()
    flows["t"] = (pd.Timestamp(holding_jobs.AS_OF) - pd.to_datetime(flows.trade_date)).dt.days / 365
    for row in got.dropna(subset=["irr"]).itertuples():
        f = flows[flows.account == row.account]
        npv = (f.amount * (1 + row.irr) ** f.t).sum()
        assert abs(npv - row.end_value) <= 1e-4 * max(1.0, abs(row.end_value))
        assert -0.99 <= row.irr <= 10


def test_approx_quantiles_are_within_rank_bound(inputs):
    got = sketches.approx_close_quantiles(inputs.price_master).toPandas()
    pm = inputs.price_master.toPandas()
    pm = pm[pm.ticker.notna() & pm.close.notna()]
    for row in got.itertuples():
        closes = np.sort(pm[pm.ticker == row.ticker].close.to_numpy())
        n = len(closes)
        assert row.n == n
        for q, v in ((0.05, row.p05), (0.5, row.p50), (0.95, row.p95)):
            assert v in closes
            lo, hi = np.searchsorted(closes, v, "left") + 1, np.searchsorted(closes, v, "right")
            target = q * n
            if n <= 100:
                assert v == closes[max(math.ceil(target), 1) - 1]
            else:
                assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_approx_distinct_holders(inputs):
    got = sketches.approx_distinct_holders(inputs.trades).toPandas().set_index("ticker")
    t = inputs.trades.toPandas()
    exact = t[t.ticker.notna()].groupby("ticker").account.nunique()
    assert set(got.index) == set(exact.index)
    for ticker, n in exact.items():
        est = got.loc[ticker, "holders"]
        if n <= 100:
            assert est == n
        else:
            assert abs(est - n) <= 0.10 * n


def test_heavy_hitters(inputs):
    got = ticks.volume_heavy_hitters(inputs.quote_ticks).toPandas().set_index("ticker")
    q = inputs.quote_ticks.toPandas().drop_duplicates("seq")
    v = q.assign(size=q["size"].fillna(0)).groupby("ticker")["size"].sum()
    total = v.sum()
    assert set(v[v >= 0.05 * total].index) <= set(got.index)
    assert not set(v[v < 0.04 * total].index) & set(got.index)
    for t in got.index:
        assert abs(got.loc[t, "share"] - v[t] / total) <= 0.005


def test_late_tick_report_percentile(inputs):
    got = ticks.late_tick_report(inputs.quote_ticks).toPandas()
    q = inputs.quote_ticks.toPandas().drop_duplicates()
    q["delay"] = (q.received_at - q.ts).dt.total_seconds()
    ts = q.ts.dt.tz_convert("UTC") if q.ts.dt.tz is not None else q.ts
    q["day"] = ts.dt.date
    for row in got.itertuples():
        d = np.sort(q[(q.ticker == row.ticker) & (q.day == row.day)].delay.to_numpy())
        assert row.ticks == len(d)
        k = math.ceil(0.99 * len(d))
        assert row.p99_delay_s == pytest.approx(d[k - 1], abs=1e-6)
        assert row.late == int((d > 60).sum())


def test_fill_price_gaps(inputs):
    from tallyspark.operators.market import fill_price_gaps
    got = fill_price_gaps(inputs.price_master).toPandas()
    pm = inputs.price_master.toPandas()
    pm = pm[pm.ticker.notna() & pm.bar_date.notna() & pm.close.notna()]
    pm["bar_date"] = pd.to_datetime(pm.bar_date)
    want = []
    for ticker, g in pm.groupby("ticker"):
        closes = g.groupby("bar_date").close.max()
        last = None
        for d in pd.date_range(closes.index.min(), closes.index.max(), freq="D"):
            if d in closes.index:
                last = closes[d]
            if d.dayofweek < 5:
                want.append((ticker, d, last, d not in closes.index))
    want = pd.DataFrame(want, columns=["ticker", "bar_date", "close", "filled"])
    assert_same_rows(got, want)


def test_daily_account_values_bruteforce(spark, small_dir):
    i = Inputs(spark, small_dir)
    dedup = ledger.deduplicated_ledger(i.trades)
    got = holdings.daily_account_values(dedup, i.prices).toPandas()
    rows = dedup.toPandas()
    rows = rows[rows.account.notna() & rows.ticker.notna() & rows.quantity.notna()]
    rows["day"] = pd.to_datetime(rows.trade_time).dt.normalize()
    px = i.prices.toPandas()
    px = px[px.bar_date.notna() & px.close.notna() & px.ticker.notna()]
    px["bar_date"] = pd.to_datetime(px.bar_date)
    closes = px.groupby(["ticker", "bar_date"]).close.max().unstack(0).sort_index()
    days = closes.index
    carried = closes.ffill()
    want = []
    for account, g in rows.groupby("account"):
        first = g.day.min()
        flows = g.groupby(["day", "ticker"]).quantity.sum().unstack(1).fillna(0.0)
        for d in days[days >= first]:
            pos = flows[flows.index <= d].sum()
            pos = pos[pos != 0]
            value, unpriced = 0.0, 0
            for t, q in pos.items():
                c = carried[t].get(d) if t in carried else None
                if c is None or pd.isna(c):
                    unpriced += 1
                else:
                    value += q * c
            want.append((account, d, value, unpriced))
    want = pd.DataFrame(want, columns=["account", "value_date", "market_value", "unpriced"])
    assert_same_rows(got, want, rtol=1e-9, atol=1e-5)
