"""Vectorised 64-bit hashes of byte ranges, words and word shingles.

A text's bytes are mapped to fixed random 64-bit values and summed with
rising powers of an odd base (modulo 2**64). The hash of any byte range then
is a difference of two prefix sums, scaled back by the inverse power, so equal
ranges hash equally wherever they stand.
"""

from __future__ import annotations

import numpy as np

U64 = np.uint64
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=U64)

# \x20 and \x09-\x0D separate words.
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_powers = [np.ones(1, U64), np.ones(1, U64)]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n of the base and of its inverse, grown on demand."""
    if len(_powers[0]) <= n:
        size = max(2 * len(_powers[0]), n + 1)
        for k, base in enumerate((BASE, INVERSE)):
            steps = np.full(size, base, U64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps, dtype=U64)
    return _powers[0], _powers[1]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value (a bijection)."""
    x = x ^ (x >> U64(33))
    x = x * U64(0xFF51AFD7ED558CCD)
    x ^= x >> U64(33)
    x *= U64(0xC4CEB9FE1A85EC53)
    x ^= x >> U64(33)
    return x


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Prefix sums over uint8 ``data`` that ``range_hash`` takes ranges from."""
    sums = np.zeros(len(data) + 1, U64)
    np.cumsum(BYTE_VALUES[data] * powers(len(data))[0][:len(data)], out=sums[1:])
    return sums


def range_hash(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the byte ranges [start, end)."""
    inverse = powers(len(sums))[1]
    return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(U64))


def word_hashes(text: bytes) -> np.ndarray:
    """One hash per white-space separated word, A-Z lower-cased."""
    data = np.frombuffer(text.lower(), np.uint8)
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~IS_SPACE[data]
    edges = np.flatnonzero(np.diff(inside))
    return range_hash(prefix_sums(data), edges[::2], edges[1::2])


def shingle_set(text: bytes, width: int = 5) -> np.ndarray:
    """Sorted distinct hashes of the ``width``-word shingles. A text with fewer
    words has its whole word sequence as the only one; without words, none."""
    words = word_hashes(text)
    if not len(words):
        return words
    width = min(width, len(words))
    n = len(words) - width + 1
    hashed = np.full(n, width, U64)
    for k in range(width):
        hashed = mix(hashed * U64(BASE) + words[k:k + n])
    return np.unique(hashed)
