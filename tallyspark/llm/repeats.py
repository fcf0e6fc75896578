"""Removing passages that stand anywhere else in a corpus, byte for byte.

Every 200 bytes of every text are a suffix cut off at that depth, and those that are
equal to another are repeats. They are never sorted, but grouped by finer and finer
keys, and a group of one is left out of the next pass:

1. the first key is a piece of 64 bytes chosen by content, so that overlapping
   windows mostly share it and equal windows always have the same one;
2. the second is the whole stretch that these windows cover together. Stretches
   that are equal repeat in full, and only one of each goes on;
3. the last key is the window itself, for stretches that differ although their
   pieces are equal: the edges of repeated passages.

Keys are compared by 64-bit hashes. Texts are shuffled once, by batch, and only
keys and answers travel between the passes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.hashing import U64, mix, powers, prefix_sums, range_hash
from tallyspark.llm.packed import PACKED_DDL, answering, by_key_range, key_ranges, packed_rows, unpack
from tallyspark.llm.texts import read_table, text_bytes

# Length of a repeat, and of the piece that groups windows.
WINDOW, PIECE = 200, 64
# Text in a batch, about, and window starts that are looked at together (a power of two).
BATCH_BYTES, SLICE_STARTS = 2 << 20, 1 << 21

STRETCH = np.dtype([("key", "u8"), ("context", "u8"), ("start", "i8"), ("length", "i2"), ("times", "i1")])
VERDICT = np.dtype([("start", "i8"), ("length", "i2"), ("repeated", "?"), ("goes_on", "?")])
# A start below 0: the window is known to repeat, and nobody waits for an answer.
PLACE = np.dtype([("key", "u8"), ("start", "i8")])
SPAN = np.dtype([("start", "i8"), ("length", "i8")])


class Batch:
    """The distinct texts of a batch that can hold a window, in one array. Sorting
    them gives the same positions whenever the batch is read again."""

    def __init__(self, texts: list[bytes]):
        counts: dict[bytes, int] = {}
        for text in texts:
            counts[text] = counts.get(text, 0) + 1
        self.texts = sorted(text for text in counts if len(text) >= WINDOW)
        self.data = np.frombuffer(b"".join(self.texts), np.uint8)
        self.ends = np.cumsum([0, *map(len, self.texts)])
        self.copied = np.array([counts[text] > 1 for text in self.texts], bool)


def slide_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbouring values."""
    reach = 1
    while 2 * reach <= width:
        values, reach = np.minimum(values[:-reach], values[reach:]), 2 * reach
    rest = width - reach
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def stretches(batch: Batch) -> np.ndarray:
    """Runs of window starts that choose the same piece: the one with the least hash,
    the first of equal ones."""
    found = []
    for first in range(0, len(batch.data) - WINDOW + 1, SLICE_STARTS):
        part = batch.data[first:first + SLICE_STARTS + WINDOW - 1]
        sums = prefix_sums(part)
        pieces = mix((sums[PIECE:] - sums[:-PIECE]) * powers(len(sums))[1][:len(sums) - PIECE])
        low = U64(2 * SLICE_STARTS - 1)
        chosen = (slide_min((pieces & ~low) | np.arange(len(pieces), dtype=U64), WINDOW - PIECE + 1) & low).astype(np.int64)
        # Windows that would reach into the next text choose nothing.
        inner = np.searchsorted(batch.ends, [first, first + len(chosen)], "right")
        for end in batch.ends[inner[0]:inner[1] + 1] - first:
            chosen[max(0, end - WINDOW + 1):max(0, end)] = -1
        start = np.flatnonzero(np.diff(chosen, prepend=-2))
        end = np.append(start[1:], len(chosen))
        start, end = start[chosen[start] >= 0], end[chosen[start] >= 0]
        piece = chosen[start]
        out = np.zeros(len(start), STRETCH)
        # The least hashes are all small; mixed again, they fill the range of keys evenly.
        out["key"] = mix(pieces[piece])
        out["context"] = mix(range_hash(sums, start, end + WINDOW - 1) + (piece - start).astype(U64))
        out["start"], out["length"] = start + first, end - start
        found.append(out)
    return np.concatenate([np.zeros(0, STRETCH), *found])


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Runs of window starts, those that touch joined."""
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], (starts + lengths)[order]
    if not len(starts):
        return np.zeros(0, SPAN)
    reach = np.maximum.accumulate(ends)
    new = np.flatnonzero(np.concatenate([[True], starts[1:] > reach[:-1]]))
    out = np.zeros(len(new), SPAN)
    out["start"] = starts[new]
    out["length"] = np.append(reach[new[1:] - 1], reach[-1]) - starts[new]
    return out


def groups(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row the number of its group of equal keys, and each group's first row."""
    order = np.lexsort(keys)
    new = np.zeros(len(order), bool)
    new[:1] = True
    for key in keys:
        new[1:] |= key[order[1:]] != key[order[:-1]]
    group = np.empty(len(order), np.int64)
    group[order] = np.cumsum(new) - 1
    return group, order[new]


def ask_stretches(parts: int):
    """First pass over a batch. Stretches found twice in it are known to repeat, and
    one of them asks for all."""
    def run(key: tuple, rows: pa.Table) -> pa.Table:
        number, batch = key[0].as_py(), Batch(rows["text"].to_pylist())
        found = stretches(batch)
        copied = batch.copied[np.searchsorted(batch.ends, found["start"], "right") - 1]
        group, first = groups(found["context"], found["key"])
        times = np.bincount(group, 1 + copied, minlength=len(first))
        known = found[times[group] > 1]
        asked = found[first]
        asked["times"] = np.minimum(times, 2)
        own = packed_rows([number % parts], [number], True, [spans(known["start"], known["length"]).tobytes()])
        return pa.Table.from_batches([own, by_key_range(asked, number, parts)])
    return run


def judge_stretches(asked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    group, first = groups(asked["context"], asked["key"])
    repeated = np.bincount(group, asked["times"])[group] > 1
    piece, _ = groups(asked["key"])
    differ = np.bincount(piece[first])[piece] > 1
    goes_on = np.zeros(len(asked), bool)
    goes_on[first] = differ[first]
    index = np.flatnonzero(goes_on | (repeated & (asked["times"] < 2)))
    out = np.zeros(len(index), VERDICT)
    for name in ("start", "length"):
        out[name] = asked[name][index]
    out["repeated"], out["goes_on"] = repeated[index], goes_on[index]
    return out, index


def ask_windows(parts: int):
    """Second pass over a batch: single windows of the stretches that go on."""
    def run(key: tuple, rows: pa.Table, answers: pa.Table) -> pa.Table:
        number, known, told = key[0].as_py(), unpack(answers, True, SPAN), unpack(answers, False, VERDICT)
        on = np.sort(told[told["goes_on"]], order="start")
        asked = np.zeros(0, PLACE)
        if len(on):
            data = Batch(rows["text"].to_pylist()).data
            length = on["length"].astype(np.int64)
            start = np.repeat(on["start"] - (np.cumsum(length) - length), length) + np.arange(length.sum())
            twice, hashed = np.repeat(on["repeated"], length), np.zeros(len(start), U64)
            for first in range(0, len(data), SLICE_STARTS):
                at = slice(*np.searchsorted(start, [first, first + SLICE_STARTS]))
                if at.start < at.stop:
                    sums = prefix_sums(data[first:first + SLICE_STARTS + WINDOW - 1])
                    hashed[at] = range_hash(sums, start[at] - first, start[at] - first + WINDOW)
            group, one = groups(hashed)
            times = np.bincount(group, 1 + twice)
            asked = np.zeros(len(one), PLACE)
            asked["key"], asked["start"] = hashed[one], np.where(times > 1, -1, start[one])
            again = start[times[group] > 1]
            known = np.concatenate([known, spans(again, np.ones(len(again), np.int64))])
        told = told[told["repeated"]]
        known = spans(np.concatenate([known["start"], told["start"]]), np.concatenate([known["length"], told["length"]]))
        own = packed_rows([number % parts], [number], True, [known.tobytes()])
        return pa.Table.from_batches([own, by_key_range(asked, number, parts)])
    return run


def judge_windows(asked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    group, _ = groups(asked["key"])
    repeated = np.bincount(group, np.where(asked["start"] < 0, 2, 1))[group] > 1
    index = np.flatnonzero(repeated & (asked["start"] >= 0))
    return asked["start"][index], index


KEPT = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())])


def cut_repeats(key: tuple, rows: pa.Table, answers: pa.Table) -> pa.Table:
    """Last pass over a batch: what no repeated window covers."""
    texts = rows["text"].to_pylist()
    batch = Batch(texts)
    known, single = unpack(answers, True, SPAN), unpack(answers, False, np.dtype("i8"))
    all_spans = spans(np.concatenate([known["start"], single]), np.concatenate([known["length"], np.ones(len(single), np.int64)]))
    edge = np.zeros(len(batch.data) + 1, np.int32)
    np.add.at(edge, all_spans["start"], 1)
    np.add.at(edge, all_spans["start"] + all_spans["length"] + WINDOW - 1, -1)
    covered = np.cumsum(edge[:-1]) > 0
    made = {}
    for text, start, end in zip(batch.texts, batch.ends, batch.ends[1:]):
        mine = covered[start:end]
        if mine.any():
            made[text] = (int(mine.sum()), int(np.count_nonzero(np.diff(mine, prepend=False) & mine)),
                          batch.data[start:end][~mine].tobytes())
    result = [made.get(text, (0, 0, text)) for text in texts]
    return pa.Table.from_arrays([rows["doc_id"], pa.array(map(len, texts), pa.int64()),
                                 *[pa.array([r[i] for r in result], KEPT.types[2 + i]) for i in range(3)]], schema=KEPT)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """For every row of ``docs`` its ``doc_id``, ``n_bytes``, and the bytes ``kept``
    (UTF-8, perhaps cut inside a character) after removing each byte that is covered
    by 200 bytes which also start elsewhere, in the same text or another. ``n_removed``
    counts bytes and ``n_spans`` the runs of them.

    All repeats are judged on the texts as given. Null texts count as empty, and texts
    of under 200 bytes stay whole.
    """
    parts = key_ranges(docs.sparkSession)
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    batch = F.pmod(F.xxhash64("doc_id", "text"), F.lit(max(1, size // BATCH_BYTES)))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_bytes().alias("text"), batch.alias("batch"))
    by_batch = texts.groupBy("batch")
    told = (by_batch.applyInArrow(ask_stretches(parts), PACKED_DDL)
            .groupBy("part").applyInArrow(answering(judge_stretches, STRETCH), PACKED_DDL))
    told = (by_batch.cogroup(told.groupBy("batch")).applyInArrow(ask_windows(parts), PACKED_DDL)
            .groupBy("part").applyInArrow(answering(judge_windows, PLACE), PACKED_DDL))
    return by_batch.cogroup(told.groupBy("batch")).applyInArrow(
        cut_repeats, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def repeat_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated bytes in every document, with a digest of what is left."""
    found = remove_repeats(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
