"""Approximate nearest neighbours along several Hilbert curves.

Vectors are projected onto a few directions at a time. A Hilbert curve through each
projection puts all rows into one order, in which near vectors mostly stand near
each other; the directions differ from curve to curve, so pairs that one curve
tears apart meet on another. Spark range-partitions the rows by curve position.
Every query is compared with the cells around its own place on each curve, and the
exact scores of all it met decide.

How wide these windows must be depends on how much structure the vectors have. The
index therefore measures it: on a bounded sample it compares windows with a full
search and takes the narrowest that find enough true neighbours. Windows are a share
of all rows, so recall holds as tables grow.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.hilbert import hilbert_keys
from tallyspark.llm.texts import read_table
from tallyspark.sinks.publish import stage

CURVES, AXES, BITS = 4, 4, 12
# Rows that the projections and the window width are fitted on, at most.
SAMPLE_ROWS = 6000
# Recall that the windows must reach on the sample.
RECALL = 0.95
# Rows in a cell, on average.
CELL_ROWS = 4096


def usable_vectors(table: DataFrame, vector: str = "embedding", keep: list[str] = []) -> DataFrame:
    """``vec_id``, ``vector`` (doubles) and the columns to ``keep``, without vectors that
    are null, empty or hold null or non-finite numbers."""
    values = F.col(vector).cast("array<double>")
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return table.where(finite & (F.size(values) > 0)).select("vec_id", values.alias("vector"), *keep)


@dataclass
class Curves:
    """Projections of all curves, the grid's steps on every axis, and the share of
    rows around a query that it is compared with."""

    axes: np.ndarray
    steps: np.ndarray
    window: float = 1.0

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Position of each vector on each curve, (n, CURVES)."""
        places = vectors @ self.axes
        cells = np.stack([np.searchsorted(s, p) for s, p in zip(self.steps, places.T)], 1)
        return np.stack([hilbert_keys(cells[:, c * AXES:(c + 1) * AXES], BITS) for c in range(CURVES)], 1)


def fit_curves(sample: np.ndarray, neighbours: int = 20, recall: float = RECALL) -> Curves:
    """Principal directions for the curves, shifted by one set of axes from curve to
    curve, grid steps that hold equal shares of rows, and the window width."""
    n, dims = sample.shape
    directions = np.linalg.eigh(np.cov(sample.T, bias=True).reshape(dims, dims))[1].T[::-1]
    axes = np.stack([directions[i % dims] for i in range(CURVES * AXES)], 1)
    steps = np.quantile(sample @ axes, np.arange(1, 1 << BITS) / (1 << BITS), axis=0).T
    curves = Curves(axes, steps)
    place = curves.keys(sample).argsort(0, kind="stable").argsort(0, kind="stable") / n
    asked = np.arange(0, n, max(1, n // 300))
    scores = sample[asked] @ sample.T
    scores[np.arange(len(asked)), asked] = -np.inf
    best = np.argsort(-scores, 1)[:, :min(neighbours, n - 1)]
    for window in np.arange(0.02, 1, 0.02):
        first = np.clip(place[asked] - window / 2, 0, 1 - window)[:, None]
        if ((place[best] >= first) & (place[best] <= first + window)).any(2).mean() >= recall:
            curves.window = float(window)
            break
    return curves


def rank_found(found: DataFrame, neighbours: int) -> DataFrame:
    """Merge what queries found in several places (``query_id``, ``found``: arrays of
    score and vec_id) and number the best, ties by the smaller id. An id counts once,
    with its best score."""
    merged = F.array_distinct(F.flatten(F.collect_list("found")))
    by_id = F.array_sort(F.transform(merged, lambda x: F.struct(x["vec_id"].alias("vec_id"), (-x["score"]).alias("s"))))
    met = found.groupBy("query_id").agg(by_id.alias("met"))
    once = F.filter("met", lambda x, i: (i == 0) | (F.get("met", i - 1)["vec_id"] != x["vec_id"]))
    order = F.array_sort(F.transform(once, lambda x: F.struct(x["s"].alias("s"), x["vec_id"].alias("vec_id"))))
    best = met.select("query_id", F.slice(order, 1, neighbours).alias("best"))
    return best.select("query_id", F.posexplode("best").alias("p", "b")).select(
        "query_id", (F.col("p") + 1).alias("rank"), "b.vec_id", (-F.col("b.s")).alias("score"))


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Equally long lists of numbers as the rows of a matrix."""
    return np.array(column.combine_chunks().flatten()).reshape(len(column), -1)


def nearest_neighbours(vectors: DataFrame, is_query: str, neighbours: int = 20) -> DataFrame:
    """For each row of ``vectors`` (``vec_id``, ``vector``) that ``is_query`` holds for,
    its ``neighbours`` best others by inner product: query_id, rank, vec_id, score.

    Zero vectors take no part. Vectors match those of their own length, which have
    curves of their own. Rows that repeat an id count once in a result. An empty table
    gives an empty result.
    """
    vectors = vectors.where(F.exists("vector", lambda x: x != 0))
    sizes = {r["n"]: r["count"] for r in vectors.groupBy(F.size("vector").alias("n")).count().collect()}
    met = [compare_cells(vectors.where(F.size("vector") == n), rows, is_query, neighbours)
           for n, rows in sorted(sizes.items()) if rows > 1]
    if not met:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    return rank_found(reduce(DataFrame.union, met), neighbours)


def compare_cells(vectors: DataFrame, n_rows: int, is_query: str, neighbours: int) -> DataFrame:
    """What each query finds in each cell near it, among ``n_rows`` vectors of one length:
    query_id, found (score and vec_id)."""
    sample = vectors.orderBy(F.xxhash64("vec_id", "vector")).limit(SAMPLE_ROWS).collect()
    curves = fit_curves(np.array([r["vector"] for r in sample]), neighbours)

    @F.arrow_udf("array<long>")
    def positions(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(list(curves.keys(np.array(batch.flatten()).reshape(len(batch), -1))), pa.list_(pa.int64()))

    n_cells = CURVES * -(-n_rows // CELL_ROWS)
    rows = vectors.select("vec_id", "vector", F.posexplode(positions("vector")).alias("curve", "key"))
    # The hash spreads rows of equal position, such as copies, over several cells.
    rows = rows.repartitionByRange(n_cells, "curve", "key", F.xxhash64("vec_id"))
    cells = stage(rows.select("curve", F.spark_partition_id().alias("cell"), "vec_id", "vector"), "curve-cells")
    spans = cells.groupBy("curve").agg(F.min("cell").alias("first"), F.max("cell").alias("last"))

    # Whole cells that cover the window, moved inwards at the ends of a curve.
    # Both sides of a cogroup need keys of one type, or equal keys go to different tasks.
    wide = F.ceil((F.col("last") - F.col("first") + 1) * curves.window).cast("int")
    low = F.greatest("first", F.least(F.col("cell") - F.expr("wide div 2"), F.col("last") - F.col("wide"))).cast("int")
    asked = (cells.where(is_query).join(F.broadcast(spans), "curve").withColumn("wide", wide)
             .select(F.col("curve").alias("on_curve"), F.col("vec_id").alias("query_id"), F.col("vector").alias("query"),
                     F.explode(F.sequence(low, F.least("last", low + F.col("wide")))).alias("near")))

    def search(candidates: pa.Table, queries: pa.Table) -> pa.Table:
        if not len(candidates) or not len(queries):
            return pa.Table.from_pylist([], found)
        ids, own = np.array(candidates["vec_id"]), np.array(queries["query_id"])
        order = np.argsort(ids, kind="stable")
        ids, points, asked = ids[order], matrix(candidates["vector"])[order], matrix(queries["query"])
        first = np.flatnonzero(np.append(True, ids[1:] != ids[:-1]))
        out = []
        for start in range(0, len(own), 256):
            scores = asked[start:start + 256] @ points.T
            scores[own[start:start + 256, None] == ids] = -np.inf
            for query, vector, line in zip(own[start:start + 256], asked[start:start + 256], scores):
                # All that tie with the last place or nearly do; then scores that don't
                # depend on which other rows stood in the matrix.
                each = line if len(first) == len(ids) else np.maximum.reduceat(line, first)
                least = np.partition(each, -neighbours)[-neighbours] if len(each) > neighbours else -np.inf
                best = np.flatnonzero((line >= least - 1e-9 * abs(least)) & (line > -np.inf) if least > -np.inf
                                      else line > -np.inf)
                exact = (points[best] * vector).sum(1)
                order = np.argsort(-exact, kind="stable")
                if len(first) < len(ids):
                    order = order[np.sort(np.unique(ids[best[order]], return_index=True)[1])]
                order = order[:neighbours]
                out.append({"query_id": query, "found": [
                    {"score": s, "vec_id": i} for s, i in zip(exact[order], ids[best[order]])]})
        return pa.Table.from_pylist(out, found)

    found = pa.schema([("query_id", pa.int64()),
                       ("found", pa.list_(pa.struct([("score", pa.float64()), ("vec_id", pa.int64())])))])
    return cells.groupBy("curve", "cell").cogroup(asked.groupBy("on_curve", "near")).applyInArrow(
        search, "query_id long, found array<struct<score:double,vec_id:long>>")


def neighbour_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest neighbours of every 20th embedding."""
    return nearest_neighbours(usable_vectors(read_table(spark, data_dir, "embeddings")), "vec_id % 20 = 0", 20)
