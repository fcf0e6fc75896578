"""Tables with one row for each key that a stream keeps current.

Each micro-batch writes the rows it changes to a folder of its own, and readers take only
committed folders, one for each batch. Nothing is overwritten, so a stop in the middle of a
batch loses nothing, and a batch that runs again counts once. From time to time all rows are
written together, which keeps the number of folders that a reader opens small.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyspark.sinks.publish import list_children, path_exists

# Batches after which all rows are written together.
BATCHES_BETWEEN_COPIES = 16


def latest_batch(row: Column) -> Column:
    return F.max_by(row, "_batch")


class KeyedTable:
    """The table in ``folder``. Of several rows with the same key, ``pick`` keeps one: an
    aggregate of the whole row, by default the one that the latest batch wrote."""

    def __init__(self, spark: SparkSession, folder: str, schema: StructType, keys: list[str],
                 pick: Callable[[Column], Column] = latest_batch):
        self.spark, self.folder, self.keys, self.pick = spark, folder, keys, pick
        self.columns = schema.names
        self.stored = StructType(list(schema.fields)).add("_batch", "long")

    def _committed(self) -> tuple[int, list[str]]:
        """The last batch and the folders that hold the table: the newest full copy and one
        for each batch after it."""
        last, found = -1, {}
        for name in reversed(list_children(self.spark, self.folder)):
            batch, kind = name.split("-")[:2]
            # Batches are counted from 1 in names; 0 is the state before the first.
            batch = int(batch) - 1
            if batch in found or not path_exists(self.spark, f"{self.folder}/{name}/_SUCCESS"):
                continue
            found[batch] = f"{self.folder}/{name}"
            last = max(last, batch)
            if kind == "full":
                break
        return last, list(found.values())

    def _write(self, rows: DataFrame, batch: int, kind: str) -> DataFrame:
        name = f"{batch + 1:012d}-{kind}-{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
        path = f"{self.folder}/{name}"
        rows.select(*self.columns, F.lit(batch).cast("long").alias("_batch")).write.parquet(path)
        return self.spark.read.schema(self.stored).parquet(path).drop("_batch")

    def current(self) -> DataFrame:
        """One row for each key."""
        _, paths = self._committed()
        if not paths:
            return self.spark.createDataFrame([], self.stored).drop("_batch")
        rows = self.spark.read.schema(self.stored).parquet(*paths)
        return rows.groupBy(*self.keys).agg(self.pick(F.struct(*self.columns)).alias("_row")).select("_row.*")

    def record(self, rows: DataFrame, batch: int) -> DataFrame:
        """Write what ``batch`` changes and return it."""
        written = self._write(rows, batch, "changes")
        if (batch + 1) % BATCHES_BETWEEN_COPIES == 0:
            self._write(self.current(), batch, "full")
        return written

    def replace(self, rows: DataFrame) -> None:
        """Let ``rows`` be the whole table as of the last batch."""
        self._write(rows, self._committed()[0], "full")
