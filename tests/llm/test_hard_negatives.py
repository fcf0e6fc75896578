"""Hard negatives against a full sort of all scores, on made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from tallyspark.llm import hard_negatives as mining
from tallyspark.llm.hard_negatives import hard_negatives


def expected(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, every: int, k: int = 5) -> set[tuple]:
    out = set()
    for a in np.flatnonzero(ids % every == 0):
        scores = vectors @ vectors[a]
        order = [i for i in np.lexsort((ids, -scores)) if i != a]
        for p in [i for i in order if labels[i] == labels[a]][:k]:
            fit = [i for i in order if labels[i] != labels[a] and 80 * scores[p] <= 100 * scores[i] <= 100 * scores[p]]
            out |= {(ids[a], ids[p], rank, ids[i], scores[p], scores[i]) for rank, i in enumerate(fit[:k], 1)}
    return out


@pytest.mark.parametrize("anchors", [7, 20_000])
def test_matches_full_search(spark, monkeypatch, anchors):
    monkeypatch.setattr(mining, "BLOCK_ROWS", 64)
    monkeypatch.setattr(mining, "STEP", 3)
    monkeypatch.setattr(mining, "ANCHORS", anchors)
    rng = np.random.default_rng(3)
    centres = rng.normal(0, 6, (4, 10))
    labels = rng.integers(0, 4, 500)
    vectors = np.round(centres[labels] * rng.choice([0.2, 1], (500, 1)) + rng.normal(0, 4, (500, 10)))
    vectors[40:80] = vectors[40]
    vectors[5] = 0
    labels[-1] = 9
    ids = rng.permutation(500)
    rows = [(int(i), int(label), v.tolist()) for i, label, v in zip(ids, labels, vectors)]
    odd = [(600, None, [1.0] * 10), (700, 2, None), (None, 2, [9.0] * 10), (800, 1, [5.0])]
    table = spark.createDataFrame(rows + rows[:100] + odd, "vec_id long, label int, vector array<double>").repartition(4)
    got = hard_negatives(table, "vec_id % 20 = 0")
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    found = [tuple(r) for r in got.collect()]
    assert len(found) == len(set(found))
    assert set(found) == expected(ids, labels, vectors, 20)


def test_small_tables(spark):
    table = spark.createDataFrame([(0, 1, [1.0]), (1, 1, [2.0]), (2, 2, [2.0])], "vec_id long, label int, vector array<double>")
    assert [tuple(r) for r in hard_negatives(table, "vec_id = 0").collect()] == [(0, 1, 1, 2, 2.0, 2.0)]
    assert hard_negatives(table.limit(0), "true").count() == hard_negatives(table.where("vec_id < 2"), "true").count() == 0
