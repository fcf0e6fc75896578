"""Shuffling many small numbers as a few packed rows.

A batch of texts yields millions of hashed keys. They travel as binary arrays, one
row for each batch and key range, so Spark moves and groups whole arrays. Answers
return to the batch by its number. What a batch keeps for itself (``own`` rows)
takes the same way without being read.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from tallyspark.llm.hashing import U64

PACKED = pa.schema([("part", pa.int32()), ("batch", pa.int64()), ("own", pa.bool_()), ("data", pa.binary())])
PACKED_DDL = "part int, batch long, own boolean, data binary"


def key_ranges(spark: SparkSession) -> int:
    """Ranges that keys are dealt to. A task works through several, one at a time,
    which takes less memory and evens out what tasks get."""
    return 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))


def packed_rows(part: list[int], batch: list[int], own: bool, data: list[bytes]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(part, pa.int32()), pa.array(batch, pa.int64()), pa.array([own] * len(data)), pa.array(data, pa.binary())],
        schema=PACKED)


def by_key_range(entries: np.ndarray, batch: int, parts: int) -> pa.RecordBatch:
    """``entries`` (structured, with a ``key`` of 64 bits) dealt to ``parts`` equal
    ranges of keys; empty ranges get no row."""
    entries = entries[np.argsort(entries["key"])]
    width = (1 << 64) // parts + 1
    limits = np.arange(1, parts, dtype=U64) * U64(width)
    ends = [0, *np.searchsorted(entries["key"], limits).tolist(), len(entries)]
    full = [i for i in range(parts) if ends[i] < ends[i + 1]]
    return packed_rows(full, [batch] * len(full), False, [entries[ends[i]:ends[i + 1]].tobytes() for i in full])


def answering(answer: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]], kind: np.dtype) -> Callable[[pa.Table], pa.Table]:
    """A function over all rows of one key range. ``answer`` gets the entries of all
    batches and returns its answers with the index of the entry that each is for;
    they go back to the batches that asked. Own rows pass unread."""
    def run(rows: pa.Table) -> pa.Table:
        own = rows.filter(rows["own"])
        asked = rows.filter(pa.compute.invert(rows["own"])).sort_by("batch")
        if not len(asked):
            return own
        pieces = [np.frombuffer(x.as_buffer(), kind) for x in asked["data"]]
        ends = np.cumsum([len(x) for x in pieces])
        answers, index = answer(np.concatenate(pieces))
        order = np.argsort(index, kind="stable")
        at = [0, *np.searchsorted(index[order], ends).tolist()]
        answers = answers[order]
        full = [i for i in range(len(pieces)) if at[i] < at[i + 1]]
        batches = asked["batch"].to_pylist()
        back = packed_rows([0] * len(full), [batches[i] for i in full], False,
                           [answers[at[i]:at[i + 1]].tobytes() for i in full])
        return pa.concat_tables([own, pa.Table.from_batches([back])])
    return run


def unpack(rows: pa.Table, own: bool, kind: np.dtype) -> np.ndarray:
    """All entries in a batch's own rows or in its answers."""
    pieces = [np.frombuffer(data.as_buffer(), kind) for data, mine in zip(rows["data"], rows["own"].to_pylist()) if mine is own]
    return np.concatenate([np.zeros(0, kind), *pieces])


def slices(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.slice(start, rows)
