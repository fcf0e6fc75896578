"""Secrets in texts: known formats by pattern, others by a conditional random field.

Every token is tagged as the beginning, the inside or the outside of a secret. A
linear-chain conditional random field scores tags by the token's shape (its length and
kinds of characters), by the words and shapes around it and by how much the whole text
looks like code, and by which tag follows which; the Viterbi algorithm finds the best
sequence. Secrets in known formats are pinned while it does so.

The field learns from the documents themselves: known formats in a bounded sample are
its examples. It never sees a token's own spelling, so it also finds secrets that look
and stand like those but have another name or prefix.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.hashing import IS_SPACE, U64, prefix_sums, range_hash
from tallyspark.llm.texts import free_name, per_text, read_table, text_bytes

# Known formats in the order in which equal starts are listed; texts are lower-cased for "assign".
KINDS = ("assign", "access", "hex", "tagged")
KEY_NAMES = (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key")
ASSIGN = re.compile(rb"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)""")
ACCESS = re.compile(rb"AKIA[A-Z0-9]{14,}")
HEX = re.compile(rb"[0-9a-f]{16,}")
ASSIGN_BYTES = 12
# Finds texts that may hold an example, in the JVM.
LIKELY = "AKIA[A-Z0-9]{14}|[0-9a-f]{16}"

# Kinds of characters. The first six make up words; every other visible one is a token of its own.
LOW_HEX, LOW, UPPER, DIGIT, JOINER, WIDE, SYMBOL = (1 << i for i in range(7))
KIND = np.full(256, SYMBOL, np.uint8)
KIND[0x61:0x67], KIND[0x67:0x7B], KIND[0x41:0x5B], KIND[0x30:0x3A], KIND[0x80:] = LOW_HEX, LOW, UPPER, DIGIT, WIDE
KIND[list(b"_+/-")] = JOINER
KIND[IS_SPACE] = 0
# Steps of the length, and of how often the kind changes along a token (a-z being one).
LENGTH_STEP = np.searchsorted([2, 4, 8, 12, 16, 20, 32], np.arange(41), side="right")
CHANGE_STEP = np.searchsorted([1, 3, 7], np.arange(11), side="right")

SHAPES, WORD_BITS = 1 << 11, 13
# Shapes of the token and both neighbours, words up to three before and one behind, the whole text.
SHAPE_PLACES, WORD_PLACES, FILE_KINDS = (0, -1, 1), (-3, -2, -1, 1), 64
N_WEIGHTS = len(SHAPE_PLACES) * SHAPES + (len(WORD_PLACES) << WORD_BITS) + FILE_KINDS
OUTSIDE, BEGIN, INSIDE = range(3)

# Documents with and without a known secret that training looks at, at most, the tokens
# in one of its windows, and windows from a document.
TRAIN_ROWS, WINDOW, WINDOWS = 1000, 32, 4


def known_secrets(text: bytes) -> list[tuple[int, int, int, int]]:
    """Secrets in known formats: kind (index in KINDS), start, end, and where the secret
    itself starts, all in bytes. Matches of a kind don't overlap, and what a rejected
    match covers isn't searched again."""
    found, lower = [], text.lower()
    if any(name in lower for name in KEY_NAMES):
        found += [(0, m.start(), m.end(), m.start(1)) for m in ASSIGN.finditer(lower) if m.end() - m.start(1) >= ASSIGN_BYTES]
    found += [(1, *m.span(), m.start()) for m in ACCESS.finditer(text)]
    found += [(2, *m.span(), m.start()) for m in HEX.finditer(text)]
    return found


@dataclass
class Tokens:
    """Where tokens stand in a text, their kinds of characters and their shapes."""

    text: bytes
    starts: np.ndarray
    ends: np.ndarray
    kinds: np.ndarray
    shapes: np.ndarray

    def features(self, at: np.ndarray) -> np.ndarray:
        """The weights that speak for the tags of the tokens at ``at``."""
        # Places beyond either end count as a token without shape or word.
        hashed = range_hash(prefix_sums(np.frombuffer(self.text.lower(), np.uint8)), self.starts, self.ends) >> U64(64 - WORD_BITS)
        words, shapes = (np.pad(values.astype(np.int64), 3) for values in (hashed, self.shapes))
        columns, base = [], 0
        for values, places, size in ((shapes, SHAPE_PLACES, SHAPES), (words, WORD_PLACES, 1 << WORD_BITS)):
            for place in places:
                columns.append(base + values[at + 3 + place])
                base += size
        # How much the whole text looks like code, apart for long tokens and for those with digits.
        symbols, digits = (min(3, int(8 * part.mean())) for part in (self.kinds == 0, self.kinds & DIGIT > 0))
        own = 2 * (self.kinds[at] & DIGIT > 0) + (self.ends[at] - self.starts[at] >= 8)
        columns.append(base + 4 * (4 * symbols + digits) + own)
        return np.array(columns, np.int32).T


def tokenize(text: bytes) -> Tokens:
    data = np.frombuffer(text, np.uint8)
    kind = np.zeros(len(data) + 2, np.uint8)
    kind[1:-1] = KIND[data]
    symbol = kind == SYMBOL
    in_word = (kind > 0) & ~symbol
    starts = np.flatnonzero(symbol[1:-1] | (in_word[1:-1] & ~in_word[:-2]))
    ends = np.flatnonzero(symbol[1:-1] | (in_word[1:-1] & ~in_word[2:])) + 1
    if not len(starts):
        return Tokens(text, starts, ends, starts, starts)
    coarse = np.where(kind == LOW, LOW_HEX, kind)[1:-1]
    changed = np.zeros(len(data), bool)
    changed[1:] = in_word[2:-1] & in_word[1:-2] & (coarse[1:] != coarse[:-1])
    at = np.flatnonzero(changed)
    changes = np.bincount(np.searchsorted(starts, at, side="right") - 1, minlength=len(starts))
    kinds = np.bitwise_or.reduceat(kind[1:-1], starts) & (SYMBOL - 1)
    shapes = (kinds.astype(np.int64) << 5) | (LENGTH_STEP[np.minimum(ends - starts, 40)] << 2) | CHANGE_STEP[np.minimum(changes, 10)]
    return Tokens(text, starts, ends, kinds, shapes)


def known_tags(tokens: Tokens, found: list[tuple[int, int, int, int]]) -> np.ndarray:
    """Tags of tokens that known secrets cover; others are outside."""
    tags = np.full(len(tokens.starts), OUTSIDE)
    for _, _, end, start in sorted(found, key=lambda f: f[3]):
        first, last = np.searchsorted(tokens.ends, start, side="right"), np.searchsorted(tokens.starts, end)
        if (tags[first:last] == OUTSIDE).all():
            tags[first:last] = INSIDE
            tags[first:first + 1] = BEGIN
    return tags


@dataclass
class Field:
    """Weights of all features for each tag, and of each tag (column) behind another (row).
    ``lead``, derived from these, is the most that a feature speaks for a tag other than outside."""

    weights: np.ndarray
    follow: np.ndarray
    lead: np.ndarray | None = None

    def __post_init__(self):
        if self.lead is None:
            self.lead = self.weights[:, BEGIN:].max(1) - self.weights[:, OUTSIDE]

    def tag(self, features: np.ndarray, pinned: np.ndarray) -> np.ndarray:
        """The best tags of a text. Tokens that are pinned to a tag other than outside keep it.

        A token whose features speak for outside by more than its two links to neighbours
        can change is outside in the best sequence, whatever these are. The Viterbi
        algorithm therefore runs from one such token to the next."""
        reach = 2 * (self.follow.max() - self.follow.min()) + 1e-3
        at = np.flatnonzero((sum(self.lead.take(column) for column in features.T) >= -reach) | (pinned != OUTSIDE))
        scores, tags = sum(self.weights[column] for column in features[at].T), np.full(len(pinned), OUTSIDE)
        fixed = np.flatnonzero(pinned[at] != OUTSIDE)
        if len(fixed):
            scores[fixed] = -1e6
            scores[fixed, pinned[at[fixed]]] = 0
        for places in np.split(np.arange(len(at)), np.flatnonzero(np.diff(at) > 1) + 1) if len(at) else []:
            start, end = at[places[0]], at[places[-1]] + 1
            tags[start:end] = self.best_path(scores[places], start > 0, end < len(tags))
        return tags

    def best_path(self, scores: np.ndarray, after: bool, before: bool) -> np.ndarray:
        """Viterbi's algorithm between two tokens outside, or the ends of the text."""
        best = scores[0] + (self.follow[OUTSIDE] if after else 0)
        came = np.zeros(scores.shape, np.int8)
        for i in range(1, len(scores)):
            ways = best[:, None] + self.follow
            came[i] = ways.argmax(0)
            best = ways.max(0) + scores[i]
        tags = [int((best + (self.follow[:, OUTSIDE] if before else 0)).argmax())]
        for i in range(len(scores) - 1, 0, -1):
            tags.append(int(came[i, tags[-1]]))
        return np.array(tags[::-1])


def log_sum(values: np.ndarray, axis: int) -> np.ndarray:
    top = values.max(axis, keepdims=True)
    return np.log(np.exp(values - top).sum(axis)) + top.squeeze(axis)


def fit_field(features: np.ndarray, tags: np.ndarray, steps: int = 25, rate: float = 0.5, decay: float = 1e-4) -> Field:
    """Maximise the likelihood of ``tags`` (windows, tokens), given ``features`` (windows,
    tokens, places), by gradient ascent with step sizes that shrink for each weight as it
    is updated (Adagrad). Without a secret among the tags, everything is outside."""
    field = Field(np.zeros((N_WEIGHTS, 3), np.float32), np.zeros((3, 3), np.float32))
    if not (tags != OUTSIDE).any():
        field.weights[:, OUTSIDE] = 1
        return Field(field.weights, field.follow)
    # Windows of copied passages are equal; each counts once.
    once = np.unique(np.concatenate([features.reshape(len(tags), -1), tags], 1), axis=0, return_index=True)[1]
    features, tags = features[once], tags[once]
    n, length, places = features.shape
    flat, wanted = features.ravel(), np.eye(3)[tags]
    pairs = np.einsum("nti,ntj->ij", wanted[:, :-1], wanted[:, 1:])
    past = [np.full_like(field.weights, 1e-2), np.full_like(field.follow, 1e-2)]
    for _ in range(steps):
        scores = sum(field.weights[features[:, :, place]] for place in range(places))
        ahead, behind = np.zeros((2, n, length, 3))
        ahead[:, 0] = scores[:, 0]
        for t in range(1, length):
            ahead[:, t] = log_sum(ahead[:, t - 1, :, None] + field.follow, 1) + scores[:, t]
        for t in range(length - 2, -1, -1):
            behind[:, t] = log_sum(field.follow + (scores[:, t + 1] + behind[:, t + 1])[:, None], 2)
        total = log_sum(ahead[:, -1], 1)
        off = wanted - np.exp(ahead + behind - total[:, None, None])
        linked = np.exp(ahead[:, :-1, :, None] + field.follow + (scores[:, 1:] + behind[:, 1:])[:, :, None]
                        - total[:, None, None, None]).sum((0, 1))
        slope = np.stack([np.bincount(flat, np.repeat(off[:, :, tag].ravel(), places), N_WEIGHTS) for tag in range(3)], 1)
        for values, history, change in ((field.weights, past[0], slope / n - decay * field.weights),
                                        (field.follow, past[1], (pairs - linked) / n - decay * field.follow)):
            history += change ** 2
            values += rate * change / np.sqrt(history)
    return Field(field.weights, field.follow)


def examples(text: bytes) -> tuple[bytes, bytes]:
    """Features and tags of a few windows of a text: around known secrets, around the
    longest other tokens with digits, and at a place that depends on the text alone."""
    tokens = tokenize(text)
    n = len(tokens.starts)
    if not n:
        return b"", b""
    tags = known_tags(tokens, known_secrets(text))
    long = np.where(tags == OUTSIDE, tokens.ends - tokens.starts, 0) * (
        tokens.kinds & DIGIT > 0)
    centres = [*np.flatnonzero(tags == BEGIN)[:WINDOWS - 2], int(long.argmax()), int(tokens.shapes.sum()) % n]
    # A short text is repeated to fill the window.
    first = np.array([max(0, min(centre - WINDOW // 2, n - WINDOW)) for centre in centres])
    at = ((first[:, None] + np.arange(WINDOW)) % n).ravel()
    return tokens.features(at).tobytes(), tags[at].astype(np.int8).tobytes()


def learn_secrets(docs: DataFrame, rows: int = TRAIN_ROWS) -> Field:
    """Fit the field on up to ``rows`` documents that are likely to hold a secret in a
    known format and as many others, chosen by a hash of ``doc_id``. Each gives at most
    ``WINDOWS`` windows of ``WINDOW`` tokens, so what the driver gathers is bounded."""
    likely = F.coalesce(F.col("text").rlike(LIKELY), F.lit(False))
    ids = docs.select("doc_id", likely.alias("likely")).where("doc_id is not null")
    order = F.xxhash64("doc_id")
    chosen = ids.where("likely").orderBy(order).limit(rows).union(ids.where("not likely").orderBy(order).limit(rows))
    prepared = per_text("features binary, tags binary")(examples)
    sample = (docs.join(F.broadcast(chosen.select("doc_id").distinct()), "doc_id", "left_semi")
              .select("doc_id", prepared(text_bytes()).alias("e")).select("doc_id", "e.*").collect())
    sample.sort(key=lambda r: (r["doc_id"], bytes(r["features"])))
    places = len(SHAPE_PLACES) + len(WORD_PLACES) + 1
    features = np.frombuffer(b"".join(r["features"] for r in sample), np.int32).reshape(-1, WINDOW, places)
    tags = np.frombuffer(b"".join(r["tags"] for r in sample), np.int8).reshape(-1, WINDOW)
    return fit_field(features, tags)


def find_secrets(docs: DataFrame, field: Field | None = None) -> DataFrame:
    """Add ``secrets`` to every row of ``docs``: kind, start and end (code points, end
    exclusive) of each secret in the whole ``text``, by start and then by kind.

    Kinds are ``assign`` (a value behind a name such as ``password``), ``access`` (an
    access key id), ``hex`` (16 and more hexadecimal digits), which may overlap each
    other, and ``tagged`` for what only the field found. Null and empty texts have none.
    If ``docs`` has a column ``secrets``, it stays and the new one is called ``secrets_``."""
    field = field or learn_secrets(docs)
    shared = docs.sparkSession.sparkContext.broadcast(vars(field))

    def find(text: bytes) -> tuple[list[dict]]:
        found = known_secrets(text)
        tokens = tokenize(text)
        if not len(tokens.starts):
            return ([],)
        pinned = known_tags(tokens, found)
        tags = Field(**shared.value).tag(tokens.features(np.arange(len(pinned))), pinned)
        spans = [(start, kind, end) for kind, start, end, _ in found]
        # A secret ends before the next token that is outside or begins another one.
        inside = np.concatenate([[False], tags != OUTSIDE, [False]])
        first = np.flatnonzero(inside[1:-1] & (~inside[:-2] | (tags == BEGIN)))
        for i, after in zip(first, [*first[1:], len(tags)]):
            last = i + int(np.argmax(np.append(tags[i:after] == OUTSIDE, True))) - 1
            if (pinned[i:last + 1] == OUTSIDE).all():
                spans.append((int(tokens.starts[i]), 3, int(tokens.ends[last])))
        if spans and not text.isascii():
            # Bytes that start a code point, counted up to each place.
            count = np.cumsum(np.concatenate([[0], np.frombuffer(text, np.uint8) & 0xC0 != 0x80]))
            spans = [(int(count[start]), kind, int(count[end])) for start, kind, end in spans]
        return ([{"kind": KINDS[kind], "start": start, "end": end} for start, kind, end in sorted(spans)],)
    spans = per_text("secrets array<struct<kind:string,start:bigint,end:bigint>>")(find)
    return docs.withColumn(free_name(docs, "secrets"), spans(text_bytes())["secrets"])


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of all documents: how many of each known format, a digest of these, and all spans."""
    found = find_secrets(read_table(spark, data_dir, "documents").select("doc_id", "text"))

    def of_kind(kind: str) -> Column:
        return F.filter("secrets", lambda s: s["kind"] == kind)

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    counts = [F.size(of_kind(kind)).cast("bigint").alias(f"n_{kind}") for kind in KINDS]
    return found.select(
        "doc_id", *counts[:3],
        F.sha2(written(F.filter("secrets", lambda s: s["kind"] != KINDS[3])), 256).alias("base_sha256"),
        written(F.col("secrets")).alias("spans"), counts[3])
