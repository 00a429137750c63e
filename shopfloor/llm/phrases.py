"""Fingerprints of words and phrases, computed for many documents at a time.

Words are the runs of bytes other than ASCII white space. Every fingerprint
has 64 bits; texts are read whole, in blocks of bounded size.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

U64 = np.uint64
BLOCK_BYTES = 2 << 20
BLOCK_ROWS = 100_000
PIECE_BYTES = 1 << 20
BASE = 0xD6E8FEB86659FD93
SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
SPACE_BYTE = re.compile(rb"[\x09-\x0D\x20]")


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


BYTE_CODES = mix(np.arange(1, 257, dtype=U64) * U64(0x9E3779B97F4A7C15))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE**i and BASE**-i modulo 2**64 for i < size."""
    out = []
    for factor in (BASE, pow(BASE, -1, 1 << 64)):
        steps = np.full(size, factor, dtype=U64)
        steps[0] = 1
        out.append(np.multiply.accumulate(steps))
    return out[0], out[1]


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    return _powers(1 << max(21, int(size).bit_length()))


def _span_hashes(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Fingerprint of values[first:last] for each pair of bounds."""
    up, down = powers(len(values) + 1)
    sums = np.zeros(len(values) + 1, dtype=U64)
    np.cumsum(values * up[:len(values)], out=sums[1:])
    width = (last - first).astype(U64)
    return mix((sums[last] - sums[first]) * down[first] + width * U64(0xA0761D6478BD642F))


def hash_words(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprint and byte position of every word of ``data``."""
    hashes, starts, at = [], [], 0
    while at < len(data):
        end = at + PIECE_BYTES
        if end < len(data):
            cut = SPACE_BYTE.search(data, end)
            end = cut.start() if cut else len(data)
        piece = np.frombuffer(data, dtype=np.uint8, count=min(end, len(data)) - at, offset=at)
        inside = np.zeros(len(piece) + 2, dtype=np.int8)
        inside[1:-1] = ~SPACE[piece]
        edges = np.diff(inside)
        first, last = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        hashes.append(_span_hashes(BYTE_CODES[piece], first, last))
        starts.append(first + at)
        at = end
    if not hashes:
        return np.zeros(0, dtype=U64), np.zeros(0, dtype=np.int64)
    return np.concatenate(hashes), np.concatenate(starts)


def words_by_document(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Word fingerprints of all texts, and where each text's words begin (and end)."""
    hashes, starts = hash_words(b"\n".join(texts))
    ends = np.cumsum([0] + [len(t) + 1 for t in texts])
    return hashes, np.searchsorted(starts, ends)


def phrase_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Fingerprint of every run of ``length`` consecutive words."""
    first = np.arange(max(0, len(words) - length + 1))
    return _span_hashes(words, first, first + length)


def sequence_hashes(words: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Fingerprint of words[first:last] for each pair of bounds."""
    return _span_hashes(words, first, last)


def text_blocks(batches: Iterable[pa.RecordBatch], key: str, text: str = "text",
                limit: int = BLOCK_BYTES, rows: int = BLOCK_ROWS) -> Iterator[tuple[np.ndarray, list[bytes]]]:
    """Keys (integers, never NULL) and UTF-8 texts, NULL read as empty.

    A block ends with the text that takes it to ``limit`` bytes or ``rows`` texts.
    """
    ids: list[np.ndarray] = []
    texts: list[bytes] = []
    size = 0
    for batch in batches:
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        column = batch.column(text).cast(pa.large_binary())
        for i, value in enumerate(column):
            value = value.as_py() or b""
            ids.append(keys[i])
            texts.append(value)
            size += len(value) + 1
            if size >= limit or len(ids) >= rows:
                yield np.array(ids, dtype=np.int64), texts
                ids, texts, size = [], [], 0
    if ids:
        yield np.array(ids, dtype=np.int64), texts
    pa.default_memory_pool().release_unused()   # the worker process lives on beside those of later stages


def runs(*keys: np.ndarray) -> np.ndarray:
    """Start of every run of rows that are equal in all keys."""
    if not len(keys[0]):
        return np.zeros(0, dtype=np.int64)
    change = np.ones(len(keys[0]), dtype=bool)
    change[1:] = False
    for key in keys:
        change[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(change)
