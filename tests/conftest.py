"""Shared fixtures: one local Spark session and the test-data folders.

The folder holding the sf0.001, sf0.01, sf0.1 and odd table sets comes from
the TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark.sql import SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.sources.tables import SCHEMAS, read_table, table_path


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("set TEST_DATA_DIR to the folder holding the test table sets")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tallyspark-test-")
    session = (SparkSession.builder.master("local[4]").appName("tallyspark-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.checkpoint.dir", scratch + "/checkpoints")
               .config("tallyspark.output.dir", scratch + "/out")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def mid_dir() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


def duck_query(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(data_dir, name)}')")
    return con.execute(sql).df()


def split_table(spark, data_dir, name, parts, order_col):
    """Copy one table into ``parts`` Parquet files ordered by ``order_col``,
    as successive deliveries, in a fresh folder."""
    folder = tempfile.mkdtemp(prefix="tallyspark-feed-")
    ranked = read_table(spark, data_dir, name).withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col)))
    for k in range(1, parts + 1):
        (ranked.where(F.col("_part") == k).drop("_part").coalesce(1)
         .write.parquet(f"{folder}/_stage{k}"))
    return folder


def deliver(folder, k, name):
    """Let the ``k``-th delivery of a split table arrive."""
    stage = f"{folder}/_stage{k}"
    part = next(f for f in os.listdir(stage) if f.endswith(".parquet"))
    os.rename(f"{stage}/{part}", f"{folder}/{name}-{k:03d}.parquet")


def _normalize(series: pd.Series) -> pd.Series:
    if isinstance(series.dtype, pd.DatetimeTZDtype):
        return series.dt.tz_convert("UTC").dt.tz_localize(None)
    if series.dtype == object:
        sample = next((v for v in series if v is not None and not (isinstance(v, float) and math.isnan(v))), None)
        if sample is not None and hasattr(sample, "year") and not isinstance(sample, str):
            return pd.to_datetime(series)
        if isinstance(sample, (list, tuple, np.ndarray)):
            return series.map(lambda v: None if v is None else tuple(v))
    return series


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame,
                     rtol: float = 1e-9, atol: float = 1e-6) -> None:
    """Multiset equality with float tolerance; column names must match."""
    assert list(actual.columns) == list(expected.columns)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    a = actual.apply(_normalize).reset_index(drop=True)
    e = expected.apply(_normalize).reset_index(drop=True)
    floats = [c for c in a.columns if pd.api.types.is_float_dtype(a[c]) or pd.api.types.is_float_dtype(e[c])]

    def order(df: pd.DataFrame) -> pd.DataFrame:
        keyed = df.copy()
        for c in floats:
            keyed[c] = pd.to_numeric(keyed[c]).round(4)
        keyed = keyed.astype(str)
        return df.loc[keyed.sort_values(list(keyed.columns)).index].reset_index(drop=True)

    a, e = order(a), order(e)
    for c in a.columns:
        if c in floats:
            x = pd.to_numeric(a[c]).to_numpy(float)
            y = pd.to_numeric(e[c]).to_numpy(float)
            same = np.isclose(x, y, rtol=rtol, atol=atol, equal_nan=True)
            assert same.all(), f"column {c}: {np.flatnonzero(~same)[:5]} {x[~same][:5]} vs {y[~same][:5]}"
        else:
            left = a[c].astype(str).where(a[c].notna(), "<null>")
            right = e[c].astype(str).where(e[c].notna(), "<null>")
            bad = left != right
            assert not bad.any(), f"column {c}: {list(left[bad][:5])} vs {list(right[bad][:5])}"
