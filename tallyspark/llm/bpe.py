"""Byte-pair encoding with content-defined chunks that documents share.

A rolling hash over the last bytes decides where a text is cut, so passages that
stand in several documents give the same chunks wherever they begin. A task
encodes each distinct chunk once and keeps the result. Cutting may split a token,
so only the inside of a chunk is reused, between its first and last certain token
boundary (a space or line end after a visible ASCII character: no token spans
that). What lies between two insides is joined and encoded again, growing over
further chunks until such a boundary is met. The ids therefore are exactly those
of the whole text.
"""

from __future__ import annotations

import json
import os
import re
import sys
from collections.abc import Iterator
from types import ModuleType

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.hashing import BASE, U64
from tallyspark.llm.texts import SLICE_ROWS, free_name, read_table, text_bytes

# The byte-level split rule of the vocabulary, as published with it.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CERTAIN = re.compile(rb"(?<=[\x21-\x7e])(?=[ \n])")
# Bytes that decide about a cut, mean chunk length, bytes of chunks kept by a task.
WINDOW, CHUNK_BYTES, KEPT_BYTES = 8, 2048, 16 << 20


def byte_symbols() -> dict[str, int]:
    """Byte-level vocabularies write each byte as one printable character:
    visible Latin-1 characters stand for themselves, the rest follow from 256."""
    visible = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    rest = [b for b in range(256) if b not in set(visible)]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(rest)}


def cuts(text: bytes) -> list[int]:
    """Positions where the hash of the bytes before asks for a cut, with 0 and the end."""
    if len(text) <= WINDOW:
        return [0, len(text)]
    windows = np.ndarray(len(text) - WINDOW + 1, "<u8", text, strides=(1,))
    at = np.flatnonzero(windows * U64(BASE) < U64((1 << 64) // CHUNK_BYTES)) + WINDOW
    return [0, *at[at < len(text)].tolist(), len(text)]


def last_boundary(data: bytes, start: int) -> int:
    """The last certain boundary in ``data``, ``start`` being the first."""
    end = len(data)
    while True:
        end = max(data.rfind(b" ", start, end), data.rfind(b"\n", start, end))
        if end <= start or 0x21 <= data[end - 1] <= 0x7E:
            return max(end, start)


def read_vocabulary(path: str) -> tuple[dict[bytes, int], dict[str, int]]:
    """Ids of the pieces, and of special tokens, in a file of the ``tokenizers`` library."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    symbols = byte_symbols()
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    return {bytes(symbols[c] for c in token): rank
            for token, rank in spec["model"]["vocab"].items() if token not in special}, special


class Encoder:
    """Encodes with the vocabulary file of the ``tokenizers`` library.

    The merges run in ``tiktoken``, which is several times faster on words it has
    not met. Both libraries must class characters alike for that, so each new
    character is tried in both; texts with one that they treat
    differently go to ``tokenizers`` as a whole.
    """

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer

        ranks, special = read_vocabulary(path)
        self.fast = tiktoken.Encoding("byte-bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self.special = set(special)
        self.plain = Tokenizer.from_file(path)
        self.plain.no_truncation()
        self.plain.no_padding()
        self.alike: dict[str, bool] = {}
        self.chunks: dict[bytes, tuple] = {}
        self.kept = 0

    def same(self, char: str) -> bool:
        if char not in self.alike:
            probe = f"a{char}1 {char}{char} !{char}  {char}b"
            self.alike[char] = self.plain.encode(probe, add_special_tokens=False).ids == self.ids(probe).tolist()
        return self.alike[char]

    def ids(self, text: str) -> np.ndarray:
        return self.fast.encode_to_numpy(text, allowed_special=self.special, disallowed_special=())

    def chunk(self, data: bytes) -> tuple | None:
        """Bytes before the inside, the inside's ids, bytes after; None if there is no inside."""
        if data not in self.chunks:
            if self.kept > KEPT_BYTES:
                self.chunks.clear()
                self.kept = 0
            first, made = CERTAIN.search(data), None
            if first:
                start = first.start()
                end = last_boundary(data, start)
                made = (data[:start], self.ids(data[start:end].decode()), data[end:])
            self.chunks[data] = made
            self.kept += 6 * len(data) + 200
        return self.chunks[data]

    def encode(self, text: bytes) -> np.ndarray:
        whole = text.decode()
        if not all(map(self.same, set(whole))):
            return np.array(self.plain.encode(whole, add_special_tokens=False).ids, np.int32)
        at, parts, open_ = cuts(text), [], b""
        for start, end in zip(at, at[1:]):
            piece = self.chunk(text[start:end])
            if piece is None:
                open_ += text[start:end]
                continue
            before, inside, after = piece
            parts += [self.ids((open_ + before).decode()), inside]
            open_ = after
        parts.append(self.ids(open_.decode()))
        return np.concatenate(parts).astype(np.int32)


class Decoder:
    """Turns ids back into text with a table of all pieces."""

    def __init__(self, path: str):
        ranks, special = read_vocabulary(path)
        by_id = {rank: token for token, rank in ranks.items()} | {i: t.encode() for t, i in special.items()}
        pieces = [by_id.get(i, b"") for i in range(max(by_id) + 1)]
        self.bytes = np.frombuffer(b"".join(pieces), np.uint8)
        self.ends = np.cumsum([0, *map(len, pieces)])

    def decode(self, ids: np.ndarray) -> str:
        starts, sizes = self.ends[ids], self.ends[ids + 1] - self.ends[ids]
        before = np.cumsum(sizes) - sizes
        return self.bytes[np.repeat(starts - before, sizes) + np.arange(sizes.sum())].tobytes().decode(errors="replace")


def shared(kind: type, path: str):
    """The encoder or decoder of a vocabulary file, loaded once in each Python process.

    Each task gets its own copy of this module's code and globals, so what outlives a task
    is kept in a module that only this process has."""
    kept = vars(sys.modules.setdefault("_loaded_vocabularies", ModuleType("_loaded_vocabularies")))
    key = f"{kind.__name__} {path}"
    if key not in kept:
        kept[key] = kind(path)
    return kept[key]


def id_lists(found: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
    return pa.ListArray.from_arrays(ends, np.concatenate([np.zeros(0, np.int32), *found]))


def text_slices(values: Iterator[pa.Array]) -> Iterator[list[bytes]]:
    """Answers leave slice by slice, so few ids are held at a time."""
    for batch in values:
        for start in range(0, max(1, len(batch)), SLICE_ROWS):
            yield batch[start:start + SLICE_ROWS].to_pylist()


def encoder(path: str):
    """Column function from UTF-8 bytes to token ids."""
    @F.arrow_udf("array<int>")
    def encode(values: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = shared(Encoder, path)
        for texts in text_slices(values):
            yield id_lists([own.encode(text) for text in texts])
    return encode


def recoder(path: str):
    """Column function from UTF-8 bytes to token ids and the text that these stand for."""
    @F.arrow_udf("struct<ids:array<int>,decoded:string>")
    def recode(values: Iterator[pa.Array]) -> Iterator[pa.Array]:
        there, back = shared(Encoder, path), shared(Decoder, path)
        for texts in text_slices(values):
            ids = [there.encode(text) for text in texts]
            yield pa.StructArray.from_arrays([id_lists(ids), pa.array(map(back.decode, ids), pa.string())], ["ids", "decoded"])
    return recode


def decoder(path: str):
    """Column function from token ids to text."""
    @F.arrow_udf("string")
    def decode(values: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = shared(Decoder, path)
        for batch in values:
            yield pa.array([own.decode(ids.values.to_numpy()) for ids in batch], pa.string())
    return decode


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encode_texts(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Add ``ids``, the token ids of each whole ``text``. No special tokens are
    added; the string of one in a text is read as that token. A null text counts
    as empty and has no ids. ``vocabulary`` is a path that every executor has. If
    ``docs`` has a column of that name, it stays and the new one is called ``ids_``."""
    return docs.withColumn(free_name(docs, "ids"), encoder(vocabulary or default_vocabulary())(text_bytes()))


def encode_and_decode(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Add ``ids`` as ``encode_texts`` does, and ``decoded``, the text they stand for.
    One process does both, so a task loads the vocabulary once. Names that ``docs``
    already has get an underscore behind them."""
    both = docs.select(F.struct("*").alias("row"), recoder(vocabulary or default_vocabulary())(text_bytes()).alias("recoded"))
    return both.select("row.*", *[F.col("recoded")[name].alias(free_name(docs, name)) for name in ("ids", "decoded")])


def decode_ids(ids: Column, vocabulary: str | None = None) -> Column:
    """The text that token ids stand for."""
    return decoder(vocabulary or default_vocabulary())(ids)


def token_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the decoded text."""
    return token_digests(read_table(spark, data_dir, "documents").select("doc_id", "text"))


def token_digests(docs: DataFrame) -> DataFrame:
    return encode_and_decode(docs).select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
