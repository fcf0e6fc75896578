"""Category suggestions, checked against a pandas computation of the same
features and scores, and by held-out accuracy on categories that behave
differently."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest

from tallyspark.operators import inference
from tallyspark.sources.tables import SCHEMAS

from conftest import assert_same_rows

# Made-up securities: three kinds of price behaviour, a few tickers each.
BEHAVIOUR = {
    "Money Market": dict(price=10.0, vol=0.0002, drift=0.0001, div_every=21),
    "Equity": dict(price=80.0, vol=0.02, drift=0.0004, div_every=0),
    "Fixed Income": dict(price=25.0, vol=0.004, drift=0.0, div_every=63),
}


def make_market(rng: np.random.Generator, listing: str, kind: str, days: int = 260):
    b = BEHAVIOUR[kind]
    start = dt.date(2020, 1, 1)
    close = b["price"] * np.cumprod(1 + b["drift"] + b["vol"] * rng.standard_normal(days))
    bars = [(listing, start + dt.timedelta(days=d), float(round(c, 2))) for d, c in enumerate(close)]
    divs = []
    if b["div_every"]:
        for d in range(b["div_every"], days, b["div_every"]):
            divs.append((listing, f"{start + dt.timedelta(days=d)} 00:00:00-05:00",
                         round(b["price"] * 0.004, 2)))
    return bars, divs


@pytest.fixture(scope="module")
def market(spark):
    rng = np.random.default_rng(7)
    securities, bars, divs = [], [], []
    for kind in BEHAVIOUR:
        for j in range(3):
            ticker = f"{kind[:2].upper()}{j}A"
            listing = ticker + (".TO" if j == 1 else "")
            securities.append((ticker, listing, kind if j != 2 else f" {kind.lower()} "))
            b, d = make_market(rng, listing, kind)
            bars += b
            divs += d
    # one unlabelled ticker of each kind, plus odd rows
    for kind in BEHAVIOUR:
        b, d = make_market(rng, f"NEW{kind[0]}", kind)
        bars += b
        divs += d
    securities.append(("NEWF", "NEWF", None))                # row without category
    bars.append(("EQ0A", dt.date(2020, 1, 5), 85.0))          # a second close that day
    bars.append(("EQ0A", dt.date(2020, 2, 5), None))          # null close
    bars.append(("EQ0A", dt.date(2020, 2, 5), None))
    divs.append(("MO0A", "2020-03-03", 0.04))                 # bare date text
    divs.append(("MO0A", "2020-03-04 00:00:00+00:00", 0.0))   # zero amount
    divs.append(("FI1A.TO", "not a date", 0.1))

    sec = spark.createDataFrame(
        [(t, l, c, "n", "XTSE", "CAD", dt.date(2020, 1, 1)) for t, l, c in securities],
        SCHEMAS["securities"])
    pm = spark.createDataFrame(
        [(t, d, c, c, c, c, 100) for t, d, c in bars],
        "ticker string, bar_date date, open double, high double, low double, close double, volume bigint")
    dm = spark.createDataFrame(divs, "ticker string, ex_date string, dividend double")
    traded = ["EQ0A", " newm ", "NEWE", "NEWF", "NEWI", "NOPX", None]
    trades = spark.createDataFrame([(t,) for t in traded], "ticker string")
    return trades, sec, pm, dm


def features_pandas(pm: pd.DataFrame, dm: pd.DataFrame) -> pd.DataFrame:
    pm = pm[pm.ticker.notna() & pm.bar_date.notna() & pm.close.notna()]
    closes = pm.groupby(["ticker", "bar_date"], as_index=False).close.max()
    rows = []
    for ticker, g in closes.groupby("ticker"):
        g = g.sort_values("bar_date")
        c = g.close.to_numpy(float)
        ret = c[1:] / c[:-1] - 1
        pos = g[g.close > 0]
        if len(ret) < 2 or pos.empty:
            continue
        years = max((pos.bar_date.max() - pos.bar_date.min()).days / 365.25, 1 / 12)
        avg_close = pos.close.mean()
        d = dm[dm.ticker == ticker].copy()
        d["day"] = pd.to_datetime(d.ex_date.str[:10], format="%Y-%m-%d", errors="coerce")
        d = d[d.day.notna() & (d.dividend > 0)]
        bare = ticker.strip().upper()
        bare = bare[:-3] if bare.endswith(".TO") else bare
        rows.append((bare, ret.mean() * 252, ret.std(ddof=1) * math.sqrt(252), math.log(avg_close),
                     d.dividend.sum() / years / avg_close, d.day.nunique() / years,
                     float(np.mean(np.abs(ret) < 1e-4))))
    return pd.DataFrame(rows, columns=["ticker", *inference.FEATURES])


def test_suggestions_match_pandas(market):
    trades, sec, pm, dm = market
    got = inference.infer_categories(trades, sec, pm, dm).toPandas()
    feats = features_pandas(pm.toPandas(), dm.toPandas())
    labels = {"MO0A": "Money Market", "MO1A": "Money Market", "MO2A": "Money Market",
              "EQ0A": "Equity", "EQ1A": "Equity", "EQ2A": "Equity",
              "FI0A": "Fixed Income", "FI1A": "Fixed Income", "FI2A": "Fixed Income"}
    lab = feats[feats.ticker.isin(labels)].copy()
    lab["category"] = lab.ticker.map(labels)
    x = lab[list(inference.FEATURES)]
    mean, sd = x.mean(), x.std(ddof=0)
    z = lambda df: ((df[list(inference.FEATURES)] - mean) / sd).to_numpy(float)
    cents = pd.DataFrame(z(lab), index=lab.category.values).groupby(level=0)
    n = lab.category.value_counts()
    want = []
    for ticker, reason in [("NEWM", "no_row"), ("NEWE", "no_row"), ("NEWF", "missing"),
                           ("NEWI", "no_row"), ("NOPX", "no_row")]:
        row = feats[feats.ticker == ticker]
        if row.empty:
            want.append((ticker, reason, False, None, None, None, None, None, None)
                        + (None,) * len(inference.FEATURES))
            continue
        zt = z(row)[0]
        scored = sorted((0.5 * float(((zt - m.to_numpy()) ** 2).sum()) - math.log(n[c] / len(lab)),
                         math.sqrt(float(((zt - m.to_numpy()) ** 2).sum())), c)
                        for c, m in cents.mean().iterrows())
        want.append((ticker, reason, True, scored[0][2], scored[0][0], scored[0][1], scored[1][2],
                     scored[1][0], scored[1][0] - scored[0][0],
                     *row.iloc[0][list(inference.FEATURES)].tolist()))
    want = pd.DataFrame(want, columns=list(got.columns))
    assert_same_rows(got, want, rtol=1e-6, atol=1e-6)
    picked = dict(zip(got.ticker, got.suggested_category))
    assert picked["NEWM"] == "Money Market"
    assert picked["NEWE"] == "Equity"
    assert picked["NEWF"] == "Fixed Income"
    assert picked["NOPX"] is None


def test_held_out_accuracy(market):
    _, sec, pm, dm = market
    got = inference.leave_one_out_accuracy(sec, pm, dm).toPandas()
    assert len(got) == 9
    assert got.correct.all(), got
