"""Returns, statements and income against plain pandas computations over the tables."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest

from tallyspark.operators.ledger import deduplicated_ledger
from tallyspark.plans import holdings, returns
from tallyspark.plans.inputs import TICKER_RULE_KEY, Inputs
from tallyspark.plans.reports import account_value_report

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
    return rows.assign(day=rows.trade_time.dt.normalize())


def largest_closes(master: pd.DataFrame) -> pd.DataFrame:
    """Days down, tickers across."""
    kept = master[master.ticker.notna() & master.bar_date.notna() & master.close.notna()]
    return kept.assign(day=pd.to_datetime(kept.bar_date)).pivot_table(index="day", columns="ticker", values="close", aggfunc="max")


@pytest.fixture(scope="module")
def closes(inputs):
    return largest_closes(inputs.prices.toPandas())


def half_even(x: float) -> float:
    return float(np.rint(x * 100) / 100) + 0.0


@pytest.fixture(scope="module")
def history(inputs):
    rows = inputs.dividend_events.toPandas()
    rows["ex_day"] = pd.to_datetime(rows.ex_date.str[:10], format="%Y-%m-%d", errors="coerce")
    out = []
    for (ticker, day), g in rows[rows.ex_day.notna()].groupby(["ticker", "ex_day"]):
        own = g[g.dividend.notna()]
        if len(own):
            last = own[own.fetched_at == own.fetched_at.max()].dividend.max()
            out.append((ticker, day, half_even(last), own.dividend.map(half_even).nunique() > 1, bool((g.line_no != 1).any())))
    return pd.DataFrame(out, columns=["ticker", "ex_day", "dividend", "revised", "in_master"])


def test_complete_dividend_history(spark, data_dir, history):
    assert_same_rows(returns.complete_dividend_history(spark, data_dir).toPandas(), history)
    assert not history.in_master.all()


@pytest.fixture(scope="module")
def index(inputs, history):
    out = []
    for ticker, series in largest_closes(inputs.price_master.toPandas()).items():
        series, paid, before, total = series[series > 0].dropna(), history[history.ticker == ticker], None, 100.0
        for day, close in series.items():
            dividend = paid[(paid.ex_day > before) & (paid.ex_day <= day)].dividend.sum() if before is not None else 0.0
            if before is not None:
                total *= (close + dividend) / series[before]
            out.append((ticker, day, close, dividend, 100 * close / series.iloc[0], total))
            before = day
    return pd.DataFrame(out, columns=["ticker", "bar_date", "close", "dividend", "price_index", "total_index"])


def test_total_return_index(spark, data_dir, index):
    got = returns.total_return_index(spark, data_dir).toPandas()
    assert_same_rows(got, index)
    assert (got.total_index >= got.price_index).all() and (got.total_index > got.price_index).any()


def test_watchlist_backtest(spark, data_dir, inputs, index):
    month = index.bar_date.dt.to_period("M")
    ends = index.sort_values("bar_date").groupby(["ticker", month]).total_index.last()
    lists = inputs.watchlist.toPandas().dropna(subset=["list_name", "listing"])
    symbols = lists.assign(listing=lists.listing.str.strip().str.upper()).drop_duplicates(["list_name", "listing"])
    out = []
    for name, g in symbols.groupby("list_name"):
        value = 100.0
        for m in sorted(month.unique()):
            rets = [ends[t, m] / ends[t, m - 1] - 1 for t in g.listing if (t, m) in ends.index and (t, m - 1) in ends.index]
            if rets:
                value *= 1 + np.mean(rets)
                out.append((name, m.to_timestamp(), len(rets), np.mean(rets), value))
    got = returns.watchlist_backtest(spark, data_dir).toPandas()
    assert_same_rows(got, pd.DataFrame(out, columns=["list_name", "month", "symbols", "ret", "value"]))


def positions(rows: pd.DataFrame, days: pd.DatetimeIndex) -> pd.DataFrame:
    """Shares at the end of each day of ``days``, tickers across."""
    daily = rows.pivot_table(index="day", columns="ticker", values="quantity", aggfunc="sum")
    return daily.reindex(daily.index.union(days)).fillna(0).cumsum().reindex(days)


def test_account_time_weighted_return(spark, data_dir, ledger, closes):
    filled, out = closes.ffill(), []
    for account, rows in ledger.groupby("account"):
        days = closes.index[closes.index >= rows.day.min()]
        held = positions(rows, days).reindex(columns=filled.columns).fillna(0)
        now, later = filled.loc[days].to_numpy(), filled.loc[days].shift(-1).to_numpy()
        start, end = np.nansum(held * now, 1)[:-1], np.nansum(np.where(np.isnan(now), 0, held * later), 1)[:-1]
        factor = np.where(np.abs(start) <= 0.01, 1, end / np.where(start == 0, 1, start))
        for year in sorted(set(days[1:].year)):
            own = days[1:].year == year
            low = min(start[own].min(), end[own].min()) < -0.01
            out.append((account, year, int(own.sum()), None if low else factor[own].prod() - 1))
    got = returns.account_time_weighted_return(spark, data_dir).toPandas()
    assert_same_rows(got, pd.DataFrame(out, columns=["account", "year", "days", "twr"]), rtol=1e-7)


def test_account_value_at_risk(spark, data_dir, closes):
    held = holdings.latest_positions(spark, data_dir).toPandas().dropna(subset=["market_value"])
    rets = {t: s.dropna().div(s.dropna().shift(1)) - 1 for t, s in closes.items()}
    days = sorted({d for s in rets.values() for d in s.index[1:]})
    table, out, k = pd.DataFrame(rets).reindex(days).fillna(0), [], math.ceil(len(days) / 20)
    for account, g in held.groupby("account"):
        results = np.sort(sum(value * table[t].to_numpy() if t in table else 0 for t, value in zip(g.ticker, g.market_value)))
        out.append((account, g.market_value.sum(), len(days), -results[k - 1], -results[:k].mean(), -results[0]))
    got = returns.account_value_at_risk(spark, data_dir).toPandas()
    assert_same_rows(got, pd.DataFrame(out, columns=["account", "market_value", "scenarios", "var95", "es95", "worst"]))
    assert (got.var95 <= got.es95).all() and (got.es95 <= got.worst).all()


def money_moves(rows, days, closes, history):
    """(valuation day, invested, income) of every trade and dividend of one account."""
    def counted(day):
        return days[days >= day][0] if (days >= day).any() else None
    for r in rows[rows.ticker.isin(closes.columns)].itertuples():
        before = closes[r.ticker][:r.day].dropna()
        price = r.price if not pd.isna(r.price) else before.iloc[-1] if len(before) else 0.0
        if counted(r.day) is not None:
            yield counted(r.day), r.quantity * price + (0 if pd.isna(r.commission) else r.commission), 0.0
    paid = history.assign(ticker=history.ticker.str.replace(r"[.TO]+$", "", regex=True))
    for r in paid[paid.ticker.isin(rows.ticker)].itertuples():
        shares = rows[(rows.ticker == r.ticker) & (rows.day < r.ex_day)].quantity.sum()
        if abs(shares) > 1e-9 and counted(r.ex_day) is not None:
            yield counted(r.ex_day), 0.0, shares * r.dividend


def test_monthly_account_statement(spark, data_dir, ledger, closes, history):
    filled, out = closes.ffill(), []
    for account, rows in ledger.groupby("account"):
        days = closes.index[closes.index >= rows.day.min()]
        if not len(days):
            continue
        held = positions(rows, days).reindex(columns=filled.columns).fillna(0)
        value = pd.Series(np.nansum(held * filled.loc[days], 1), days)
        money = {m: [0.0, 0.0] for m in days.to_period("M").unique()}
        for day, invested, income in money_moves(rows, days, closes, history):
            money[day.to_period("M")][0] += invested
            money[day.to_period("M")][1] += income
        opening = 0.0
        for m, closing in value.groupby(days.to_period("M")).last().items():
            invested, income = money[m]
            out.append((account, m.to_timestamp(), opening, invested, income, closing + income - opening - invested, closing))
            opening = closing
    got = returns.monthly_account_statement(spark, data_dir).toPandas()
    assert_same_rows(got, pd.DataFrame(out, columns=list(got.columns)), atol=1e-5)


@pytest.mark.parametrize("place", [0, -1])
def test_index_fund_comparison(spark, data_dir, ledger, closes, history, index, place):
    fund = sorted(index.ticker.unique())[place]
    level = index[index.ticker == fund].set_index("bar_date").total_index.reindex(closes.index).ffill().bfill()
    filled, out = closes.ffill().iloc[-1], []
    for account, rows in ledger.groupby("account"):
        days = closes.index[closes.index >= rows.day.min()]
        if len(days):
            held = rows[rows.day <= days[-1]].groupby("ticker").quantity.sum()
            moves = list(money_moves(rows, days, closes, history))
            out.append((account, sum(m[1] for m in moves), sum(m[2] for m in moves), (held * filled.reindex(held.index)).sum(),
                        sum((m[1] - m[2]) * level.iloc[-1] / level[m[0]] for m in moves)))
    got = returns.index_fund_comparison(spark, data_dir, fund).toPandas()
    assert_same_rows(got, pd.DataFrame(out, columns=["account", "invested", "income", "value", "fund_value"]), atol=1e-5)


def test_unknown_index_fund(spark, small_dir):
    got = returns.index_fund_comparison(spark, small_dir, "NO SUCH FUND").toPandas()
    assert len(got) and got.fund_value.isna().all() and got.value.notna().all()


@pytest.fixture(scope="module")
def scenarios(spark, data_dir, closes):
    """Holdings with a value, and returns with days down and tickers across."""
    held = holdings.latest_positions(spark, data_dir).toPandas().dropna(subset=["market_value"])
    rets = {t: s.dropna().div(s.dropna().shift(1)).iloc[1:] - 1 for t, s in closes.items()}
    return held, pd.DataFrame(rets, index=sorted({d for s in rets.values() for d in s.index})).reindex(columns=sorted({*rets, *held.ticker}))


def test_account_value_projection(spark, data_dir, scenarios):
    held, rets = scenarios
    factors = 1 + rets.fillna(0).to_numpy()
    drawn = np.random.default_rng(99).integers(len(factors), size=(20_000, 252))
    grown = pd.DataFrame({t: factors[:, j][drawn].prod(axis=1) for j, t in enumerate(rets) if t in set(held.ticker)})
    got = returns.account_value_projection(spark, data_dir).toPandas().set_index("account")
    assert set(got.index) == set(held.account)
    mean = pd.Series(factors.mean(0) ** 252, rets.columns)
    for account, g in held.groupby("account"):
        own, ends = got.loc[account], grown[list(g.ticker)].to_numpy() @ g.market_value.to_numpy()
        assert own.market_value == pytest.approx(g.market_value.sum(), abs=1e-6)
        assert own.expected_value == pytest.approx((g.market_value * mean[g.ticker].to_numpy()).sum(), rel=1e-9, abs=1e-6)
        for name, low, high in (("p05", 0.04, 0.06), ("p50", 0.48, 0.52), ("p95", 0.94, 0.96)):
            assert np.quantile(ends, low) - 1e-6 <= own[name] <= np.quantile(ends, high) + 1e-6
        assert own.loss_chance == pytest.approx((ends <= g.market_value.sum() - 0.01).mean(), abs=0.02)


def test_lowest_risk_mix(spark, data_dir, scenarios):
    held, rets = scenarios
    rets = rets.iloc[-250:]
    known = rets.columns[rets.notna().sum() >= 200]
    want = held[(held.market_value > 0) & held.ticker.isin(known)]
    got = returns.lowest_risk_mix(spark, data_dir).toPandas()
    assert sorted(zip(got.account, got.ticker)) == sorted(zip(want.account, want.ticker))
    values = want.set_index(["account", "ticker"]).market_value
    for account, g in got.groupby("account"):
        cov = np.atleast_2d(np.cov(rets[list(g.ticker)].fillna(0).to_numpy().T)) * 252
        now, best = values[account][g.ticker].to_numpy() / values[account].sum(), g.weight.to_numpy()
        assert best.min() >= 0 and best.sum() == pytest.approx(1)
        assert g.current_weight.to_numpy() == pytest.approx(now)
        assert g.current_volatility.to_numpy() == pytest.approx(math.sqrt(now @ cov @ now))
        assert g.lowest_volatility.to_numpy() == pytest.approx(math.sqrt(best @ cov @ best), abs=1e-9)
        # No mix varies less than this, since variance is convex.
        bound = 2 * (cov @ best).min() - best @ cov @ best
        assert math.sqrt(best @ cov @ best) <= max(math.sqrt(max(bound, 0)) * 1.001, 1e-5)


def test_expected_dividend_income(spark, data_dir, history):
    as_of = pd.Timestamp("2024-12-31")
    held = holdings.positions_asof(spark, data_dir).toPandas()
    recent = history[(history.ex_day > as_of - pd.DateOffset(months=12)) & (history.ex_day <= as_of)]
    recent = recent.assign(ticker=recent.ticker.str.replace(r"[.TO]+$", "", regex=True),
                           month=(recent.ex_day + pd.DateOffset(years=1)).dt.to_period("M").dt.to_timestamp())
    per = recent.groupby(["ticker", "month"]).dividend.agg(["count", "sum"]).reset_index()
    want = held[held.quantity.round(6) != 0].merge(per, on="ticker")
    want = pd.DataFrame({"account": want.account, "ticker": want.ticker, "month": want.month, "payments": want["count"],
                         "per_share": want["sum"], "expected_income": want.quantity * want["sum"]})
    assert_same_rows(returns.expected_dividend_income(spark, data_dir, dt.date(2024, 12, 31)).toPandas(), want)


def test_ticker_rule(spark, data_dir, inputs):
    trimmed = account_value_report(spark, data_dir).toPandas().set_index(["report_date", "account"]).market_value
    spark.conf.set(TICKER_RULE_KEY, "suffix")
    try:
        suffix = account_value_report(spark, data_dir).toPandas().set_index(["report_date", "account"]).market_value
    finally:
        spark.conf.unset(TICKER_RULE_KEY)
    both = pd.concat([trimmed.rename("trimmed_value"), suffix.rename("suffix_value")], axis=1)
    want = both[~((both.trimmed_value - both.suffix_value).abs() <= 0.005)].reset_index()
    assert_same_rows(returns.ticker_rule_impact(spark, data_dir).toPandas(), want)
