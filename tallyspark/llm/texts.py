"""Running a plain Python function over whole texts, in Arrow batches.

Only the text column travels to Python: ids and any other columns of the
table stay in the JVM, so nulls, repeated ids and extra columns pass through
untouched.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

# Rows that Spark sends to Python at a time, and texts turned into Python objects of these.
BATCH_ROWS, SLICE_ROWS = 1000, 256
BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def limit_batches(spark: SparkSession) -> None:
    """Send fewer rows to Python at a time from now on: Spark's 10,000 suit numbers,
    but as many long texts fill an executor. A smaller setting stays."""
    if int(spark.conf.get(BATCH_SETTING)) > BATCH_ROWS:
        spark.conf.set(BATCH_SETTING, BATCH_ROWS)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table of ``data_dir``, in a session that is set up for texts."""
    limit_batches(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def free_name(table: DataFrame, name: str) -> str:
    """``name`` for a new column, with underscores behind it if the table has one of that name."""
    taken = {c.lower() for c in table.columns}
    while name in taken:
        name += "_"
    return name


def text_bytes(column: str = "text") -> Column:
    """The text as UTF-8 bytes; a null text counts as empty."""
    return F.coalesce(F.col(column).cast("binary"), F.lit(b""))


def per_text(returns: str) -> Callable[[Callable], Callable[[Column], Column]]:
    """Turn ``fn(bytes) -> tuple`` into a column function returning a struct
    with the fields declared in ``returns``."""
    schema = T.StructType.fromDDL(returns)
    kinds = [to_arrow_type(field.dataType) for field in schema.fields]
    names = schema.names

    def wrap(fn: Callable[[bytes], tuple]) -> Callable[[Column], Column]:
        @F.arrow_udf(schema)
        def run(values: pa.Array) -> pa.Array:
            parts = []
            for start in range(0, max(len(values), 1), SLICE_ROWS):
                rows = [fn(v) for v in values[start:start + SLICE_ROWS].to_pylist()]
                columns = list(zip(*rows)) or [[] for _ in names]
                parts.append(pa.StructArray.from_arrays(
                    [pa.array(c, kind) for c, kind in zip(columns, kinds)], names))
            return pa.concat_arrays(parts)
        return run
    return wrap
