"""Exact search for the largest inner products with two cover trees.

Candidates and queries are each arranged in a cover tree: a node holds the points
within a radius of its centre, and its children do so with at most half that radius.
Both trees are walked together. No query in a node can score higher with a
candidate in another than the centres' product plus what both radii allow; if this
bound is below the worst kept score of every query in the node, the pair is passed
over with all its points.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.neighbours import matrix, rank_found, usable_vectors
from tallyspark.llm.texts import read_table

# Rows that share a tree, on average, and points that a node isn't split below.
TREE_ROWS, LEAF_ROWS = 4096, 48


@dataclass
class Node:
    """``rows`` index the points below, ``radius`` reaches all of them."""

    centre: np.ndarray
    rows: np.ndarray
    radius: float
    children: list[Node] = field(default_factory=list)


def build(points: np.ndarray, rows: np.ndarray) -> Node:
    """Cover ``rows`` with balls of half the radius around points that lie further
    apart than that, farthest first, and so on inside each ball. Balls with few
    points are gathered in one leaf when their number would exceed that of leaves."""
    centre = points[rows].mean(0)
    away = np.linalg.norm(points[rows] - centre, axis=1)
    node = Node(centre, rows, float(away.max()))
    if len(rows) <= LEAF_ROWS or node.radius == 0:
        return node
    nearest, owner = np.full(len(rows), np.inf), np.zeros(len(rows), np.int64)
    pick, limit = int(away.argmin()), 2 * len(rows) // LEAF_ROWS + 2
    for number in range(limit):
        distance = np.linalg.norm(points[rows] - points[rows[pick]], axis=1)
        closer = distance < nearest
        nearest[closer], owner[closer] = distance[closer], number
        pick = int(nearest.argmax())
        if nearest[pick] <= node.radius / 2:
            break
    groups = [rows[owner == k] for k in range(owner.max() + 1)]
    if max(map(len, groups)) == len(rows):
        return node
    node.children = [build(points, group) for group in groups if len(group)]
    return node


class Search:
    """Best ``k`` candidates of different ids for each query. ``ids`` of candidates
    ascend, so that of equal scores the earlier column wins."""

    def __init__(self, queries: np.ndarray, query_ids: np.ndarray, points: np.ndarray, ids: np.ndarray, k: int):
        self.queries, self.query_ids, self.points, self.ids = queries, query_ids, points, ids
        self.scores = np.full((len(queries), k), -np.inf)
        self.columns = np.full((len(queries), k), len(ids))
        # Number of each candidate's id, and one for places that are still free.
        self.names = np.append(np.unique(ids, return_inverse=True)[1], -1)
        self.repeated = self.names.max() + 1 < len(ids)

    def compare(self, asked: np.ndarray, rows: np.ndarray) -> None:
        k = self.scores.shape[1]
        new = self.queries[asked] @ self.points[rows].T
        new[self.query_ids[asked, None] == self.ids[rows]] = -np.inf
        scores = np.hstack([self.scores[asked], new])
        columns = np.hstack([self.columns[asked], np.broadcast_to(rows, new.shape)])
        if self.repeated:
            names = self.names[columns]
            order = np.lexsort((columns, -scores, names))
            names = np.take_along_axis(names, order, 1)
            again = np.zeros(names.shape, bool)
            again[:, 1:] = names[:, 1:] == names[:, :-1]
            scores[np.nonzero(again)[0], order[again]] = -np.inf
        order = np.lexsort((columns, -scores))[:, :k]
        self.scores[asked] = np.take_along_axis(scores, order, 1)
        self.columns[asked] = np.take_along_axis(columns, order, 1)

    def bound(self, query: Node, node: Node) -> float:
        """No pair of points below the two nodes scores higher."""
        sure = (query.centre @ node.centre + np.linalg.norm(query.centre) * node.radius
                + np.linalg.norm(node.centre) * query.radius + query.radius * node.radius)
        return float(sure + 1e-9 * abs(sure) + 1e-6)

    def walk(self, query: Node, node: Node) -> None:
        todo = [(query, node)]
        while todo:
            query, node = todo.pop()
            if self.bound(query, node) < self.scores[query.rows, -1].min():
                continue
            if not query.children and not node.children:
                self.compare(query.rows, node.rows)
            elif query.children and (not node.children or query.radius > node.radius):
                todo += [(child, node) for child in query.children]
            else:
                # The most promising child is taken from the end, first.
                todo += sorted(((query, child) for child in node.children), key=lambda pair: self.bound(*pair))


def largest_products(vectors: DataFrame, is_query: str, k: int = 10) -> DataFrame:
    """For each row of ``vectors`` (``vec_id``, ``vector``) that ``is_query`` holds for,
    the ``k`` others with the largest inner products, ties to the smaller id:
    query_id, rank, vec_id, score.

    Rows are dealt by hash to groups with a tree each, and every group of queries
    meets every group of candidates; the best of all groups are merged. Only vectors
    of equal length are compared. Rows that repeat an id count once, with the best
    score. With fewer than ``k`` others, all are returned.
    Exact for whole numbers as long as products stay below 2**53.
    """
    rows = vectors.count()
    trees, query_trees = (max(1, -(-n // TREE_ROWS)) for n in (rows, vectors.where(is_query).count()))
    own = F.pmod(F.xxhash64("vec_id", F.lit(7)), F.lit(trees))
    group = F.pmod(F.xxhash64("vec_id", F.lit(8)), F.lit(query_trees))
    every = F.sequence(F.lit(0).cast("long"), F.lit(trees - 1).cast("long"))
    every_query = F.sequence(F.lit(0).cast("long"), F.lit(query_trees - 1).cast("long"))
    keys = ["size", "tree", "query_tree"]
    candidates = vectors.select(F.size("vector").alias("size"), own.alias("tree"),
                                F.explode(every_query).alias("query_tree"), "vec_id", "vector")
    queries = vectors.where(is_query).select(F.size("vector").alias("size"), F.explode(every).alias("tree"),
                                             group.alias("query_tree"), "vec_id", "vector")
    found = pa.schema([("query_id", pa.int64()),
                       ("found", pa.list_(pa.struct([("score", pa.float64()), ("vec_id", pa.int64())])))])

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        if not len(left) or not len(right):
            return pa.Table.from_pylist([], found)
        ids = np.array(left["vec_id"])
        order = np.argsort(ids, kind="stable")
        state = Search(matrix(right["vector"]), np.array(right["vec_id"]), matrix(left["vector"])[order], ids[order], k)
        state.walk(build(state.queries, np.arange(len(right))), build(state.points, np.arange(len(left))))
        return pa.Table.from_pylist([
            {"query_id": query, "found": [{"score": s, "vec_id": state.ids[c]} for s, c in zip(scores, columns) if s > -np.inf]}
            for query, scores, columns in zip(state.query_ids, state.scores, state.columns)], found)

    met = candidates.groupBy(*keys).cogroup(queries.groupBy(*keys)).applyInArrow(
        search, "query_id long, found array<struct<score:double,vec_id:long>>")
    return rank_found(met, k)


def top_product_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 largest integer inner products of every 100th embedding, on components
    scaled by 1024 and rounded down."""
    vectors = usable_vectors(read_table(spark, data_dir, "embeddings"))
    whole = vectors.withColumn("vector", F.transform("vector", lambda x: F.floor(x * 1024).cast("double")))
    return largest_products(whole, "vec_id % 100 = 0", 10).withColumn("score", F.col("score").cast("long"))
