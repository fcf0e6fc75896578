"""Hard negatives for training embeddings: rows of another label that score nearly as
high with an anchor as its best rows of the same label.

Both searches scan columns instead of rows. Each block of candidates holds one array for
every dimension, and an anchor reads these in the order of its own largest components.
After a few dimensions, the least and the largest values of the unread ones tell how far
each score can still move. Candidates that can't reach the scores wanted any more leave
the bitmap, so most are never read to the end.

Anchors are a stated set of queries. They are taken in blocks of bounded size, and each
block meets all candidates in one scan without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.neighbours import matrix
from tallyspark.sinks.publish import stage

# Anchors that one scan serves, candidates of a block, dimensions between two looks at the bitmap.
ANCHORS, BLOCK_ROWS, STEP = 20_000, 8192, 8


class Block:
    """Candidates as one array for each dimension."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.labels, self.columns = ids[order], labels[order], np.ascontiguousarray(vectors[order].T)
        self.lowest, self.highest = self.columns.min(1), self.columns.max(1)

    def scan(self, anchor: np.ndarray, rows: np.ndarray, low: float, high: float) -> tuple[np.ndarray, np.ndarray]:
        """Those of ``rows`` whose product with ``anchor`` lies from ``low`` to ``high``, and the products."""
        order = np.argsort(-np.abs(anchor), kind="stable")
        ends = np.sort(np.stack([anchor * self.lowest, anchor * self.highest])[:, order], 0)
        # What all dimensions from each place on can add, at least and at most.
        least, most = np.concatenate([ends[:, ::-1].cumsum(1)[:, ::-1], np.zeros((2, 1))], 1)
        scores = np.zeros(len(rows))
        for start in range(0, len(order), STEP):
            read = order[start:start + STEP]
            scores = scores + anchor[read] @ self.columns[np.ix_(read, rows)]
            end = min(start + STEP, len(order))
            kept = (scores + most[end] >= low) & (scores + least[end] <= high)
            if not kept.all():
                rows, scores = rows[kept], scores[kept]
            if not len(rows):
                break
        return rows, scores


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores))[:k]
    return scores[order], ids[order]


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += len(batch)
        if rows >= BLOCK_ROWS:
            yield from gathered(held)
            held, rows = [], 0
    yield from gathered(held)


def gathered(batches: list[pa.RecordBatch]) -> Iterator[Block]:
    """A block for each length of vector."""
    table = pa.Table.from_batches(batches) if batches else None
    sizes = np.array(pa.compute.list_value_length(table["vector"])) if table else np.zeros(0, int)
    for size in np.unique(sizes):
        own = table.filter(pa.array(sizes == size))
        yield Block(np.array(own["vec_id"]), np.array(own["label"]), matrix(own["vector"]))


def merge_best(found: DataFrame, keys: list[str], k: int) -> DataFrame:
    """The ``k`` best of what tasks found (``score``, ``vec_id``), numbered by ``rank``."""
    order = F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("down"), "vec_id")))
    top = found.groupBy(*keys).agg(F.slice(order, 1, k).alias("top"))
    return top.select(*keys, F.posexplode("top").alias("place", "t")).select(
        *keys, (F.col("place") + 1).alias("rank"), "t.vec_id", (-F.col("t.down")).alias("score"))


def same_label_best(rows: DataFrame, anchors: list, k: int) -> DataFrame:
    """What each task finds of the ``k`` best others with the label of each anchor."""
    shared = rows.sparkSession.sparkContext.broadcast([(r["vec_id"], r["label"], np.array(r["vector"])) for r in anchors])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = [(np.zeros(0), np.zeros(0, np.int64))] * len(shared.value)
        for block in blocks(batches):
            of_label = {label: np.flatnonzero(block.labels == label) for label in np.unique(block.labels)}
            for i, (own, label, vector) in enumerate(shared.value):
                scores, ids = kept[i]
                if label not in of_label or len(vector) != len(block.columns):
                    continue
                others = of_label[label][block.ids[of_label[label]] != own]
                found, new = block.scan(vector, others, scores[-1] if len(scores) == k else -np.inf, np.inf)
                kept[i] = best(np.concatenate([scores, new]), np.concatenate([ids, block.ids[found]]), k)
        yield from results([i for i, (s, _) in enumerate(kept) for _ in s], kept, shared.value)

    def results(index: list[int], kept: list, asked: list) -> Iterator[pa.RecordBatch]:
        if index:
            yield pa.RecordBatch.from_arrays([
                pa.array([asked[i][0] for i in index], pa.int64()), pa.array(np.concatenate([i for _, i in kept]), pa.int64()),
                pa.array(np.concatenate([s for s, _ in kept]), pa.float64())], ["anchor_id", "vec_id", "score"])
    return rows.mapInArrow(search, "anchor_id long, vec_id long, score double")


def windows_best(rows: DataFrame, anchors: list, positives: dict[int, list], k: int, low: int, high: int) -> DataFrame:
    """What each task finds of the ``k`` best rows of other labels in the window below
    each positive of each anchor."""
    shared = rows.sparkSession.sparkContext.broadcast([
        (r["vec_id"], r["label"], np.array(r["vector"]), positives[r["vec_id"]]) for r in anchors if r["vec_id"] in positives])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = {}
        for block in blocks(batches):
            other = {label: np.flatnonzero(block.labels != label) for label in {a[1] for a in shared.value}}
            for own, label, vector, wanted in shared.value:
                if len(vector) != len(block.columns):
                    continue
                held = [kept.get((own, p), (np.zeros(0), np.zeros(0, np.int64))) for p, _ in wanted]
                # A full window wants only what is as good as its last entry.
                least = [s[-1] if len(s) == k else low * score / 100 for (s, _), (_, score) in zip(held, wanted)]
                # Bounds a little wider than exact; each window is then checked in whole numbers.
                most = max(high * score / 100 for _, score in wanted)
                found, new = block.scan(vector, other[label], min(least) - 1e-6 * abs(min(least)), most + 1e-6 * abs(most))
                for (scores, ids), (positive, score) in zip(held, wanted):
                    inside = (low * score <= 100 * new) & (100 * new <= high * score)
                    if inside.any():
                        kept[own, positive] = best(np.concatenate([scores, new[inside]]),
                                                   np.concatenate([ids, block.ids[found[inside]]]), k)
        if kept:
            index = [key for key, (s, _) in kept.items() for _ in s]
            yield pa.RecordBatch.from_arrays([
                pa.array([a for a, _ in index], pa.int64()), pa.array([p for _, p in index], pa.int64()),
                pa.array(np.concatenate([i for _, i in kept.values()]), pa.int64()),
                pa.array(np.concatenate([s for s, _ in kept.values()]), pa.float64())], ["anchor_id", "positive_id", "vec_id", "score"])
    return rows.mapInArrow(search, "anchor_id long, positive_id long, vec_id long, score double")


def hard_negatives(vectors: DataFrame, is_anchor: str, positives: int = 5, negatives: int = 5,
                   low: int = 80, high: int = 100) -> DataFrame:
    """Mine ``vectors`` (``vec_id``, ``label``, ``vector``: doubles without nulls):
    anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    An anchor (a row that ``is_anchor`` holds for) has as positives its best other rows
    with its label by inner product, ties by the smaller id. Each positive gets the best
    rows of other labels that score from ``low`` to ``high`` percent of what it does.
    Rows with a null label or vector take no part. Of rows that repeat an id, one counts.
    Only vectors of equal length are compared. Anchors without positives, and positives
    without negatives, have no rows. Exact for whole numbers while products stay below 2**45.
    """
    rows = vectors.where("label is not null and vector is not null and vec_id is not null").groupBy("vec_id").agg(
        F.min(F.struct(F.col("label").cast("long").alias("label"), "vector")).alias("r"))
    rows = stage(rows.select("vec_id", "r.*"), "labelled-vectors")
    asked = rows.where(is_anchor)
    parts = max(1, -(-asked.count() // ANCHORS))
    found = None
    for part in range(parts):
        anchors = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(parts)) == part).collect()
        same = stage(merge_best(same_label_best(rows, anchors, positives), ["anchor_id"], positives), "positives")
        wanted = {}
        for r in same.collect():
            wanted.setdefault(r["anchor_id"], []).append((r["vec_id"], r["score"]))
        near = merge_best(windows_best(rows, anchors, wanted, negatives, low, high), ["anchor_id", "positive_id"], negatives)
        scores = same.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
        part_found = near.join(scores, ["anchor_id", "positive_id"]).select(
            "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
        if parts > 1:
            part_found = stage(part_found, "hard-negatives")
        found = part_found if found is None else found.union(part_found)
    return found
