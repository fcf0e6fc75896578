"""Mixing sources to target weights with a splitting tree.

Every source's documents fall into blocks of about ``BLOCK_DOCS``, a random
permutation cut into pieces. A source's quota is a number of whole blocks and a
last one of which only some documents are taken, so its words come within a few
of the target. A binary tree then deals the taken blocks to output shards: each
node splits its exact block counts between its halves by one multivariate
hypergeometric draw, as if all blocks had been shuffled and cut in two. Blocks of
a shard are disjoint from every other shard's, and rows are shuffled inside it.

All draws come from fixed seeds, so a rerun or a recomputed task gives the same
mix. One row for each source passes through the driver; everything that grows
with the documents stays distributed.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.texts import free_name, read_table
from tallyspark.sinks.publish import stage

WORDS = r"[^\x20\x09-\x0D]++"
# Documents in a block, about, and blocks in a shard, which one task shuffles.
BLOCK_DOCS, SHARD_BLOCKS = 1024, 8


@dataclass(frozen=True)
class Recipe:
    """Weights go to sources by code point (null last), repeating. Together the
    sources get ``total`` times all words, but none more than ``most`` times its own."""

    weights: tuple[float, ...] = (3, 1, 2)
    total: float = 1.5
    most: float = 2.0
    seed: int = 1


def targets(sizes: Sequence[int], recipe: Recipe) -> list[float]:
    """Words for each source; what sources can't take is shared among the rest."""
    weights = [recipe.weights[i % len(recipe.weights)] for i in range(len(sizes))]
    wanted, left, free = [0.0] * len(sizes), recipe.total * sum(sizes), set(range(len(sizes)))
    while free:
        unit = left / sum(weights[i] for i in free)
        full = {i for i in free if unit * weights[i] > recipe.most * sizes[i]}
        for i in full or free:
            wanted[i] = recipe.most * sizes[i] if full else unit * weights[i]
        left -= sum(wanted[i] for i in full)
        free = free - full if full else set()
    return wanted


def deal(counts: np.ndarray, shards: int, source: np.ndarray, position: np.ndarray, seed: int) -> np.ndarray:
    """The shard of each block, given as its source's number and its position
    among that source's ``counts[source]`` taken blocks."""
    total, out = int(counts.sum()), np.zeros(len(source), np.int32)
    todo = [(0, shards, counts, np.arange(len(source)), position)]
    while todo:
        first, n, counts, rows, position = todo.pop()
        if n == 1 or not len(rows):
            out[rows] = first
            continue
        middle = first + n // 2
        room = total * middle // shards - total * first // shards
        left = np.random.default_rng([seed, first, n]).multivariate_hypergeometric(counts, room)
        goes = position < left[source[rows]]
        todo.append((first, n // 2, left, rows[goes], position[goes]))
        todo.append((middle, n - n // 2, counts - left, rows[~goes], (position - left[source[rows]])[~goes]))
    return out


def fit(group: pd.DataFrame) -> pd.DataFrame:
    """Choose documents of a source's last block that fill its ``room`` best: in
    permuted order all that still fit, then swaps that close most of the gap."""
    group = group.sort_values(["key", "size"])
    sizes, gap = group["size"].to_numpy(), int(group["room"].iloc[0])
    taken = np.zeros(len(sizes), bool)
    for i, size in enumerate(sizes):
        if size <= gap:
            taken[i], gap = True, gap - size
    while gap and taken.any() and not taken.all():
        inside, outside = np.flatnonzero(taken), np.flatnonzero(~taken)
        outside = outside[np.argsort(sizes[outside], kind="stable")]
        best = np.searchsorted(sizes[outside], sizes[inside] + gap, "right") - 1
        gain = np.where(best >= 0, sizes[outside[best]] - sizes[inside], 0)
        i = int(np.argmax(gain))
        if gain[i] <= 0:
            break
        taken[inside[i]], taken[outside[best[i]]] = False, True
        gap -= int(gain[i])
    over = np.where(taken, np.iinfo(np.int64).max, sizes)
    if gap and not taken.all() and over.min() < 2 * gap:
        taken[int(np.argmin(over))] = True
    return pd.DataFrame({"source_no": group["source_no"].iloc[:1], "block": group["block"].iloc[:1],
                         "some": [group["key"][taken].tolist()]})


def mix_sources(docs: DataFrame, recipe: Recipe = Recipe()) -> DataFrame:
    """Add a ``mix`` struct to every row of ``docs`` (columns ``source``, ``text``);
    ``mix_`` if the table has a column ``mix``.

    Its fields: ``size`` (words), ``source_size``, ``target`` and ``shards``, the
    output shard of each copy taken. Documents are taken whole, up to
    ``recipe.most`` times. Null sources are a source of their own; null and empty
    texts have size 0. Equal rows share one fate. An empty table stays empty.
    """
    return mixed(docs, recipe).select("row.*", F.col("mix").alias(free_name(docs, "mix")))


def mixed(docs: DataFrame, recipe: Recipe) -> DataFrame:
    """``row``, all columns of a document, and its ``mix``."""
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(F.struct("*").alias("row"), F.col("source"),
                       F.regexp_count(text, F.lit(WORDS)).cast("bigint").alias("size"),
                       F.xxhash64(F.lit(recipe.seed), *[c for c in ("doc_id", "text") if c in docs.columns]).alias("key"))
    sizes = stage(rows.select("source", "size", "key"), "mix-sizes")

    found = sizes.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("docs")).collect()
    found.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    wanted = targets([r["size"] for r in found], recipe)
    plan = []
    for i, (r, target) in enumerate(zip(found, wanted)):
        copies = int(target // r["size"]) if r["size"] else 0
        plan.append((r["source"], i, r["size"], target, copies, round(target) - copies * r["size"],
                     -(-r["docs"] // BLOCK_DOCS)))
    sources = stage(spark.createDataFrame(plan, "source string, source_no int, source_size long, target double, "
                                                "copies int, rest long, n_blocks long"), "mix-sources")

    def placed(df: DataFrame) -> DataFrame:
        """With the plan of a row's source, and the row's block."""
        mine = sources.withColumnRenamed("source", "own")
        return (df.join(mine, df["source"].eqNullSafe(mine["own"])).drop("own")
                .withColumn("block", F.pmod("key", "n_blocks")))

    blocks = placed(sizes).groupBy("source_no", "block", "copies", "rest", "n_blocks").agg(F.sum("size").alias("words"))
    before = F.expr("sum(words) over (partition by source_no order by block) - words")
    blocks = stage(blocks.withColumn("room", F.col("rest") - before), "mix-blocks")
    last = blocks.where("room > 0 and room <= words")
    some = (placed(sizes).join(last.select("source_no", "block", "room"), ["source_no", "block"])
            .groupBy("source_no", "block", "room", "key").agg(F.sum("size").alias("size"))
            .groupBy("source_no").applyInPandas(fit, "source_no int, block long, some array<long>"))

    whole = {r["source_no"]: r["n"] for r in blocks.where("room > 0").groupBy("source_no").agg(F.count("*").alias("n")).collect()}
    counts = np.array([p[4] * p[6] + whole.get(p[1], 0) for p in plan], np.int64)
    shards = max(1, int(counts.sum()) // SHARD_BLOCKS)

    def to_shards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            copies = batch["copies"] + (batch["room"] > 0)
            of = np.repeat(np.arange(len(batch)), copies)
            copy = np.arange(len(of)) - np.repeat(np.cumsum(copies) - copies, copies)
            one = batch.iloc[of]
            shard = deal(counts, shards, one["source_no"].to_numpy(),
                         (one["block"] + copy.to_numpy() * one["n_blocks"].to_numpy()).to_numpy(), recipe.seed)
            batch["shards"] = np.split(shard, np.cumsum(copies)[:-1])
            yield batch[["source_no", "block", "room", "words", "copies", "shards"]]

    dealt = (blocks.mapInPandas(to_shards, "source_no int, block long, room long, words long, copies int, shards array<int>")
             .join(some, ["source_no", "block"], "left"))
    # All copies in the list for whole blocks; the last one only for the documents that fit.
    spared = F.col("some").isNotNull() & ~F.array_contains("some", F.col("key"))
    taken = F.when(spared, F.slice("shards", F.lit(1), F.col("dealt_copies"))).otherwise(F.col("shards"))
    # Written first, its size is known: a small one is sent to all tasks, and texts stay where they are.
    dealt = stage(dealt.select("source_no", "block", F.col("copies").alias("dealt_copies"), "shards", "some"), "mix-shards")
    return (placed(rows).join(dealt, ["source_no", "block"])
            .select("row", F.struct("size", "source_size", "target", taken.alias("shards"), "key").alias("mix")))


def mixed_rows(docs: DataFrame, recipe: Recipe = Recipe()) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as it is taken, in their
    shards and shuffled there. Same columns as ``docs``."""
    copies = mixed(docs, recipe).select("row", F.col("mix.key").alias("key"), F.posexplode("mix.shards").alias("copy", "shard"))
    return copies.repartition("shard").sortWithinPartitions("shard", F.xxhash64("key", "copy")).select("row.*")


def mixture_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the mix takes."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return mix_sources(docs).select(
        "doc_id", "mix.size", "mix.source_size", "mix.target",
        (F.size("mix.shards") * F.col("mix.size")).alias("taken"), "mix.shards")
