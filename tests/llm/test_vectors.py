"""Vector searches and components against brute force."""

from __future__ import annotations

import numpy as np

from tallyspark.llm import neighbours
from tallyspark.llm.cover_tree import largest_products
from tallyspark.llm.neighbours import nearest_neighbours, usable_vectors


def best(ids: np.ndarray, vectors: np.ndarray, i: int, k: int) -> list[int]:
    scores = vectors @ vectors[i]
    order = [j for j in np.lexsort((ids, -scores)) if ids[j] != ids[i]]
    return ids[order[:k]].tolist()


def test_searches(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "CELL_ROWS", 100)
    rng = np.random.default_rng(1)
    vectors = np.round(rng.normal(0, 9, (600, 8)))
    vectors[50:60] = vectors[50]
    odd = [(900, None), (901, [1.0, None] + [0.0] * 6), (902, [float("nan")] * 8), (903, [])]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + odd, "vec_id long, embedding array<double>")
    usable, ids = usable_vectors(table), np.arange(600)
    assert usable.count() == 600
    exact, near = {}, {}
    for found, rows in ((exact, largest_products(usable, "vec_id % 10 = 0", 5)), (near, nearest_neighbours(usable, "vec_id % 10 = 0", 5))):
        for r in rows.orderBy("query_id", "rank").collect():
            found.setdefault(r["query_id"], []).append(r["vec_id"])
    want = {i: best(ids, vectors, i, 5) for i in range(0, 600, 10)}
    assert exact == want
    assert np.mean([len(set(near[i]) & set(want[i])) / 5 for i in want]) >= 0.9
    assert largest_products(usable.limit(0), "true").count() == nearest_neighbours(usable.limit(0), "true").count() == 0
    assert largest_products(usable.where("vec_id < 3"), "vec_id = 0", 5).count() == 2


def test_repeated_rows_take_one_place(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "CELL_ROWS", 100)
    vectors = np.round(np.random.default_rng(2).normal(0, 9, (300, 8)))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    once = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    # Every row three times, and an id that also has another vector.
    often = spark.createDataFrame(rows * 3 + [(7, (vectors[7] / 2).tolist())], once.schema)
    for search in (largest_products, nearest_neighbours):
        for r in search(often, "vec_id % 10 = 0", 5).groupBy("query_id").agg({"vec_id": "collect_set"}).collect():
            assert len(r[1]) == 5
    want = {i: best(np.arange(300), vectors, i, 5) for i in range(0, 300, 10)}
    found = {}
    for r in largest_products(spark.createDataFrame(rows * 3, once.schema), "vec_id % 10 = 0", 5).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append(r["vec_id"])
    assert found == want


def test_each_vector_length_is_searched(spark):
    rng = np.random.default_rng(4)
    rows = [(i, rng.normal(size=8 if i < 60 else 5 if i < 90 else 2 if i < 92 else 3).tolist()) for i in range(93)]
    found = nearest_neighbours(spark.createDataFrame(rows, "vec_id long, vector array<double>"), "true", 4).collect()
    met = {i: {r["vec_id"] for r in found if r["query_id"] == i} for i in range(93)}
    assert all(len(met[i]) == 4 and max(met[i]) < 60 for i in range(60))
    assert all(len(met[i]) == 4 and met[i] <= set(range(60, 90)) for i in range(60, 90))
    assert (met[90], met[91], met[92]) == ({91}, {90}, set())
