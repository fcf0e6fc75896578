"""Spelling variants: words that one inserted, deleted or replaced letter turns into
each other, grouped under the form that is written most.

A word's letter counts and its length make up its vector. One edit changes these by two
at most (one letter less and another more, or one letter and the length), so near words
lie within an L1 distance of two. They are searched with k-d trees: a node knows the
least and the largest count of every letter below it, and a search passes over nodes
whose box lies farther away. The letter order of what is left decides.

Vectors are kept in unary: each letter has a bit for "at least one", "at least two" and so
on. Box distances and vector distances then are bit counts. Letters beyond the last bit
or without bits of their own only make distances smaller, so no near word is missed.

In Spark, the first splits of one such tree, fitted on a sample, divide all words into
cells. Each word searches the cells within reach, each of which has a tree of its own.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.hashing import U64
from tallyspark.sinks.publish import stage

LETTERS = r"[A-Za-zÀ-ÿ]+"
# Bits of a vector: for each of 32 columns of letters, and for the length.
COLUMNS, COUNT_BITS, LENGTH_BITS = 32, 4, 64
WORDS_OF_BITS = (COLUMNS * COUNT_BITS + LENGTH_BITS) // 64
REACH = 2
# Words that the cells are fitted on, at most; words of a cell and of a leaf, on average.
SAMPLE_WORDS, CELL_WORDS, LEAF_WORDS = 50_000, 16_384, 32
# Pairs within reach whose letters are compared at a time, about.
PAIRS = 1 << 20
# A word in a cell is at home there, at home in another part of it, or visits from another cell.
HOME, NEXT_DOOR, VISITOR = range(3)


def lower_ascii(word: Column) -> Column:
    """A-Z in lower case; other letters stay."""
    return F.when(word == F.lower(word), word).otherwise(
        F.translate(word, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))


def text_words(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``word``: one row for every run of Latin letters in each ``text``,
    A-Z lower-cased. Null texts have none."""
    return docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(LETTERS), F.lit(0))).alias("word")) \
        .withColumn("word", lower_ascii(F.col("word")))


def common_letters(words: list[str]) -> dict[int, int]:
    """Columns of the most frequent letters. All others share column 0."""
    counts = Counter(letter for word in words for letter in word)
    best = sorted(counts, key=lambda c: (-counts[c], c))[:COLUMNS - 1]
    return {ord(letter): i + 1 for i, letter in enumerate(best)}


def codes(words: list[str]) -> np.ndarray:
    """Code points of equally long words, one row for each."""
    return np.array(words).view(np.uint32).reshape(len(words), -1)


def vectors(words: list[str], columns: dict[int, int]) -> np.ndarray:
    """Letter counts and length of each word in unary, (words, WORDS_OF_BITS)."""
    size = np.array([len(word) for word in words], np.int64)
    letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    kinds, place = np.unique(letters, return_inverse=True)
    own = np.array([columns.get(int(kind), 0) for kind in kinds], np.int64)
    at = np.repeat(np.arange(len(words)), size) * COLUMNS + own[place]
    counts = np.bincount(at, minlength=len(words) * COLUMNS).reshape(-1, COLUMNS)
    steps = np.minimum(counts, COUNT_BITS).astype(U64)
    parts = ((U64(1) << steps) - U64(1)) << (np.arange(COLUMNS, dtype=U64) * U64(COUNT_BITS) % U64(64))
    halves = np.bitwise_or.reduce(parts.reshape(len(words), -1, 64 // COUNT_BITS), 2)
    length = U64(2) ** np.minimum(size, LENGTH_BITS - 1).astype(U64) - U64(1)
    return np.hstack([halves, length[:, None]])


@dataclass
class Node:
    """A box of vectors: ``least`` has the bits that all of them have, ``most`` those
    that any has. Leaves have ``rows`` (of words) or a ``cell``."""

    least: np.ndarray
    most: np.ndarray
    rows: np.ndarray | None = None
    cell: int = -1
    children: list[Node] = field(default_factory=list)

    def distance(self, points: np.ndarray) -> np.ndarray:
        """L1 distance of each vector to the box."""
        return np.bitwise_count((self.least & ~points) | (points & ~self.most)).sum(1, dtype=np.int64)


def even_split(points: np.ndarray) -> tuple[int, np.ndarray] | None:
    """The bit that divides the vectors most evenly, and which of them have it."""
    ones = np.unpackbits(np.ascontiguousarray(points).astype("<u8").view(np.uint8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    bit = int(np.abs(ones * 2 - len(points)).argmin())
    has = (points[:, bit // 64] >> U64(bit % 64)) & U64(1) == 1
    return None if has.all() or not has.any() else (bit, has)


def build(points: np.ndarray, rows: np.ndarray) -> Node:
    """A k-d tree over the vectors of ``rows``."""
    own = points[rows]
    node = Node(np.bitwise_and.reduce(own, 0), np.bitwise_or.reduce(own, 0), rows)
    split = even_split(own) if len(rows) > LEAF_WORDS else None
    if split:
        node.children = [build(points, rows[split[1]]), build(points, rows[~split[1]])]
    return node


def build_cells(points: np.ndarray, cells: int) -> Node:
    """The first splits of a tree over all vectors there can be, which give ``cells``
    leaves with about equally many of ``points``."""
    root = Node(np.zeros(WORDS_OF_BITS, U64), ~np.zeros(WORDS_OF_BITS, U64))
    leaves = [(root, points)]
    while len(leaves) < cells:
        leaves.sort(key=lambda leaf: len(leaf[1]))
        node, own = leaves.pop()
        split = even_split(own) if len(own) > 1 else None
        if not split:
            leaves.append((node, own))
            break
        bit, has = split
        word, place = divmod(bit, 64)
        # "At least three" implies "at least two"; "not two" implies "not three".
        width = COUNT_BITS if word < WORDS_OF_BITS - 1 else LENGTH_BITS
        first = place - place % width
        with_it, without = node.least.copy(), node.most.copy()
        with_it[word] |= U64(sum(1 << b for b in range(first, place + 1)))
        without[word] &= ~U64(sum(1 << b for b in range(place, first + width)))
        node.children = [Node(with_it, node.most), Node(node.least, without)]
        leaves += [(node.children[0], own[has]), (node.children[1], own[~has])]
    for number, (node, _) in enumerate(leaves):
        node.cell = number
    return root


def reached(root: Node, points: np.ndarray):
    """Leaves with the vectors that lie within reach of each: (leaf, index of vectors)."""
    todo = [(root, np.arange(len(points)))]
    while todo:
        node, asked = todo.pop()
        asked = asked[node.distance(points[asked]) <= REACH]
        if not len(asked):
            continue
        if node.children:
            todo += [(child, asked) for child in node.children]
        else:
            yield node, asked


def one_edit(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Whether rows of code points differ by one replaced letter, or by one more on the right."""
    size = left.shape[1]
    if size == right.shape[1]:
        return (left != right).sum(1) == 1
    same_start = (left == right[:, :-1]).cumprod(1, dtype=bool).sum(1)
    same_end = (left == right[:, 1:])[:, ::-1].cumprod(1, dtype=bool).sum(1)
    return same_start + same_end >= size


class Spelled:
    """Words as rows of code points, for each length apart."""

    def __init__(self, words: list[str]):
        self.size = np.array([len(word) for word in words], np.int64)
        self.place, self.codes = np.zeros(len(words), np.int64), {}
        for n in np.unique(self.size).tolist():
            own = np.flatnonzero(self.size == n)
            self.place[own] = np.arange(len(own))
            self.codes[n] = codes([words[i] for i in own])

    def near(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Which pairs of words are one edit apart, by their letters in order."""
        swap = self.size[left] > self.size[right]
        short, long = np.where(swap, right, left), np.where(swap, left, right)
        lengths = self.size[short] * (int(self.size.max()) + 1) + self.size[long]
        order, near = np.argsort(lengths, kind="stable"), np.zeros(len(left), bool)
        edges = np.flatnonzero(np.diff(lengths[order], prepend=-1, append=-1))
        for first, last in zip(edges, edges[1:]):
            a, b = int(self.size[short[order[first]]]), int(self.size[long[order[first]]])
            step = max(1, (1 << 22) // b)
            for start in range(first, last if b - a <= 1 else first, step):
                pairs = order[start:min(last, start + step)]
                near[pairs] = one_edit(self.codes[a][self.place[short[pairs]]], self.codes[b][self.place[long[pairs]]])
        return near


def near_pairs(words: list[str], points: np.ndarray, home: np.ndarray):
    """Pairs (index of any word, index of a ``home`` word) that are one edit apart."""
    spelled, held, n = Spelled(words), [], 0
    for leaf, asked in reached(build(points, np.flatnonzero(home)), points) if home.any() else []:
        apart = sum(np.bitwise_count(points[asked, w, None] ^ points[leaf.rows, w]) for w in range(WORDS_OF_BITS))
        a, b = np.nonzero(apart <= REACH)
        held.append((asked[a], leaf.rows[b]))
        n += len(a)
        if n > PAIRS:
            yield from kept_pairs(spelled, held)
            held, n = [], 0
    yield from kept_pairs(spelled, held)


def kept_pairs(spelled: Spelled, held: list[tuple]):
    if held:
        left, right = (np.concatenate(side) for side in zip(*held))
        near = spelled.near(left, right)
        yield left[near], right[near]


def search_cell(rows: pa.Table, columns: dict[int, int]) -> pa.Table:
    """How many words near each word this cell adds, and the most frequent of these as
    (-n, word): for all home words, and for others that have any."""
    words, n, role = rows["word"].to_pylist(), np.array(rows["n"]), np.array(rows["role"])
    found = list(near_pairs(words, vectors(words, columns), role == HOME))
    left, right = (np.concatenate([np.zeros(0, np.int64), *side]) for side in (list(zip(*found)) or [(), ()]))
    # Visitors come from cells that this one's words don't visit, so their pairs count for both.
    both = role[left] == VISITOR
    left, right = np.concatenate([left, right[both]]), np.concatenate([right, left[both]])
    spelling = np.zeros(len(words), np.int64)
    spelling[sorted(np.unique(right).tolist(), key=words.__getitem__)] = np.arange(len(np.unique(right)))
    order = np.lexsort((spelling[right], -n[right], left))
    left, right = left[order], right[order]
    asked, first = np.unique(left, return_index=True)
    best = np.full(len(words), -1)
    best[asked] = right[first]
    out = np.flatnonzero((role == HOME) | (best >= 0))
    best, none = best[out], pa.array(best[out] < 0)
    top = pa.StructArray.from_arrays([pa.array(-n[best], pa.int64()), pa.array([words[i] for i in best], pa.string())], ["n", "word"], mask=none)
    return pa.table({"word": rows["word"].take(pa.array(out)), "n": pa.array(n[out], pa.int64()),
                     "n_near": pa.array(np.bincount(left, minlength=len(words))[out], pa.int64()), "best": top})


def near_words(vocabulary: DataFrame) -> DataFrame:
    """For each row of ``vocabulary`` (distinct ``word``, and ``n``, how often it occurs),
    ``n_near`` other words one edit apart and the most frequent of them, ``near`` with
    ``near_n``; of equally frequent ones the first in code-point order, null if none.

    Cells with more words than planned, such as anagrams of each other, are divided by hash."""
    vocabulary = stage(vocabulary.select("word", "n").where("word is not null"), "vocabulary")
    sample = [r["word"] for r in vocabulary.select("word").orderBy(F.xxhash64("word")).limit(SAMPLE_WORDS).collect()]
    columns = common_letters(sample)
    cells = build_cells(vectors(sample, columns), -(-vocabulary.count() // CELL_WORDS)) if sample else build_cells(np.zeros((0, WORDS_OF_BITS), U64), 1)
    place = pa.list_(pa.struct([("cell", pa.int32()), ("visits", pa.bool_())]))

    @F.arrow_udf("array<struct<cell:int,visits:boolean>>")
    def places(values: pa.Array) -> pa.Array:
        points = vectors(values.to_pylist(), columns)
        met = [(asked, np.full(len(asked), leaf.cell), leaf.distance(points[asked]) == 0) for leaf, asked in reached(cells, points)]
        word, cell, home = (np.concatenate([np.zeros(0, np.int64), *side]) for side in (list(zip(*met)) or [(), (), ()]))
        own = np.zeros(len(values), np.int64)
        own[word[home == 1]] = cell[home == 1]
        # Of two cells, only one sends its words to the other; which one alternates.
        kept = (home == 1) | ((own[word] < cell) == ((own[word] + cell) % 2 == 0))
        word, cell, home = word[kept], cell[kept], home[kept]
        order = np.argsort(word, kind="stable")
        ends = np.concatenate([[0], np.cumsum(np.bincount(word, minlength=len(values)))])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(
            [pa.array(cell[order], pa.int32()), pa.array(home[order] == 0)], ["cell", "visits"])).cast(place)

    met = stage(vocabulary.select("word", "n", F.explode(places("word")).alias("p")).select("word", "n", "p.*"), "cell-words")
    parts = met.where("not visits").groupBy("cell").agg(F.ceil(F.count("*") / (2 * CELL_WORDS)).alias("parts"))
    dealt = met.join(parts, "cell").withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    here = F.pmod(F.xxhash64("word"), F.col("parts")) == F.col("part")
    role = F.when(F.col("visits"), VISITOR).when(here, HOME).otherwise(NEXT_DOOR)
    found = (dealt.select("cell", "part", "word", "n", role.alias("role")).groupBy("cell", "part")
             .applyInArrow(lambda rows: search_cell(rows, columns), "word string, n long, n_near long, best struct<n:bigint,word:string>"))
    merged = found.groupBy("word", "n").agg(F.sum("n_near").alias("n_near"), F.min("best").alias("best"))
    return merged.select("word", "n", "n_near", F.col("best.word").alias("near"), (-F.col("best.n")).alias("near_n"))


def last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root`` for each row of ``forms`` (distinct ``word``, and ``form``):
    where the forms of forms end. No chain may return to its start.

    Each round joins what is known to itself and so doubles the length of all chains."""
    known = stage(forms.select("word", F.col("form").alias("root")), "word-forms")
    while True:
        ahead = known.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = stage(known.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "word-forms")
        if further.where("moved").isEmpty():
            return further.drop("moved")
        known = further.drop("moved")


def spelling_variants(words: DataFrame, letters: int = 5, occurrences: int = 3, ratio: int = 2) -> DataFrame:
    """Group the words of a corpus by spelling: word, form, root, n, n_near, form_n.

    ``words`` has a row for each occurrence of a ``word``; nulls and other columns are
    ignored. Words with fewer ``letters`` or ``occurrences`` take no part. A word's form is
    the most frequent word one edit apart, if that occurs ``ratio`` times as often at least,
    and ``root`` is where following forms ends (the word itself without one)."""
    vocabulary = words.groupBy("word").agg(F.count("*").alias("n")).where(
        (F.length("word") >= letters) & (F.col("n") >= occurrences))
    near = near_words(vocabulary)
    taken = F.col("near_n") >= ratio * F.col("n")
    formed = stage(near.select("word", F.when(taken, F.col("near")).alias("form"), "n", "n_near",
                               F.when(taken, F.col("near_n")).alias("form_n")), "near-words")
    roots = last_forms(formed.where("form is not null"))
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
