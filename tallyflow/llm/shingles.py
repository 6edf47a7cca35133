"""Hashes of words and of five-word shingles, computed for many texts at once.

Words are separated by ASCII white space and compared with A to Z lower-cased.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
#: Bytes of text hashed together; longer texts are hashed alone.
BLOCK_BYTES = 1_500_000

_BYTES = np.arange(256)
_SPACE = np.isin(_BYTES, [32, 9, 10, 11, 12, 13])
_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2 ** 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_VALUE = np.where(_SPACE, np.uint64(0), mix(_LOWER + np.uint64(1)))
_FACTORS = [mix(np.array([k + 1], dtype=np.uint64))[0] | np.uint64(1) for k in range(SHINGLE_WORDS)]
_powers: dict[np.uint64, np.ndarray] = {}


def _power(base: np.uint64, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n - 1, modulo 2**64."""
    if base not in _powers or len(_powers[base]) < n:
        factors = np.full(max(n, BLOCK_BYTES), base)
        factors[0] = 1
        _powers[base] = np.multiply.accumulate(factors)
    return _powers[base][:n]


class Words(NamedTuple):
    """Words of a block of texts: text ``i`` has words ``first[i]`` to ``first[i + 1]``."""

    first: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray  # in bytes from the beginning of the block
    ends: np.ndarray
    offsets: np.ndarray  # of the texts, in bytes


def hash_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Words of the texts ``data[offsets[i]:offsets[i + 1]]`` (UTF-8 bytes)."""
    n = len(data)
    inside = np.zeros(n + 1, dtype=bool)
    inside[:n] = ~_SPACE[data]
    fresh = inside[:n].copy()
    fresh[1:] &= ~inside[:n - 1] if n else fresh[1:]
    stop = inside[:n] & ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < n)]
    fresh[edges] = inside[edges]
    stop[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(fresh), np.flatnonzero(stop) + 1
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(_VALUE[data] * _power(_BASE, n), out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * _power(_INVERSE, max(n, 1))[starts]) if n else sums[:0]
    return Words(np.searchsorted(starts, offsets), hashes, starts, ends, offsets)


def hash_shingles(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes at every word position, and the number of shingles of each text.

    The shingle at position ``p`` holds the words ``p`` to ``p + 4``.  A text of one to
    four words has one shingle with all of them.  Positions past the last shingle of a
    text are meaningless.
    """
    counts = np.diff(words.first)
    padded = np.append(words.hashes, np.zeros(SHINGLE_WORDS, dtype=np.uint64))
    total = len(words.hashes)
    shingles = np.zeros(total, dtype=np.uint64)
    for k, factor in enumerate(_FACTORS):
        shingles += padded[k:k + total] * factor
    shingles = mix(shingles)
    for i in np.flatnonzero((counts > 0) & (counts < SHINGLE_WORDS)):
        own = words.hashes[words.first[i]:words.first[i + 1]]
        shingles[words.first[i]] = mix(np.array([np.sum(own * np.array(_FACTORS[:len(own)])) + np.uint64(len(own))]))[0]
    return shingles, np.where(counts > 0, np.maximum(counts - (SHINGLE_WORDS - 1), 1), 0)


def hash_stretches(shingles: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` shingles from each place on, 0 where fewer are left."""
    n = len(shingles)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(shingles * _power(_BASE, n), out=sums[1:])
    stretches = np.zeros(n, dtype=np.uint64)
    if n >= size:
        stretches[:n - size + 1] = mix((sums[size:] - sums[:n - size + 1]) * _power(_INVERSE, n)[:n - size + 1])
    return stretches


def text_blocks(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column without nulls into blocks: first and last row, bytes, offsets."""
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, side="right")) - 1)
        last = min(last, len(texts))
        yield first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def shingle_set(text: str) -> np.ndarray:
    """Sorted distinct shingle hashes of one text."""
    data = np.frombuffer(text.encode(), dtype=np.uint8)
    shingles, counts = hash_shingles(hash_words(data, np.array([0, len(data)])))
    return np.unique(shingles[:counts[0]])
