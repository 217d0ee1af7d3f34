"""Vectorised views of text columns inside Arrow batches.

A batch of texts is one buffer of UTF-8 bytes with an offset per document.
Words, word hashes and word shingles of all documents in a slice are found
with a few numpy passes over that buffer instead of a loop over documents.
Slices are bounded in bytes, so memory does not depend on how many rows
Spark puts in a batch; a single longer document still comes whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)


def mix64(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def seeded(n: int, seed: int) -> np.ndarray:
    """``n`` fixed pseudo-random 64-bit words."""
    return mix64(np.arange(1, n + 1, dtype=np.uint64) * _BASE + np.uint64(seed))


def byte_table(allowed: bytes, fold_case: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Which bytes belong to words, and a random code per byte (A-Z coded as a-z if folded)."""
    member = np.zeros(256, dtype=bool)
    member[list(allowed)] = True
    codes = seeded(256, 7)
    if fold_case:
        codes[65:91] = codes[97:123]
    return member, codes


#: Words are runs of anything but ASCII white space.
BLANK_SEPARATED = bytes(b for b in range(256) if b not in b" \t\n\x0b\x0c\r")
#: Words are runs of ASCII letters, digits and all non-ASCII characters.
ALPHANUMERIC = bytes(b for b in range(256) if b >= 128 or chr(b).isalnum())


@lru_cache(maxsize=2)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    n = 1 << bits
    inverse = pow(int(_BASE), -1, 1 << 64)
    up = np.full(n, _BASE, dtype=np.uint64)
    down = np.full(n, np.uint64(inverse), dtype=np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, for positions up to ``n`` at least."""
    return _powers(max(21, int(n).bit_length()))


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text",
                limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each slice holds at most ``limit`` bytes of text, or one row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes)
        first = 0
        while first < batch.num_rows:
            before = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(first, last - first)
            first = last


def packed(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts back to back, and the n + 1 offsets of the documents (null: empty)."""
    filled = pc.fill_null(column, "").cast(pa.large_binary())
    offsets = np.frombuffer(filled.buffers()[1], dtype=np.int64)[filled.offset:filled.offset + len(filled) + 1]
    data = filled.buffers()[2]
    if data is None or not len(filled):
        return np.zeros(0, dtype=np.uint8), np.zeros(len(filled) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def running_hash(values: np.ndarray) -> np.ndarray:
    """Running polynomial hash of 64-bit values; ``span_hash`` reads the hash of any range from it."""
    up, _ = powers(len(values) + 1)
    total = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * up[:len(values)], out=total[1:])
    return total


def prefix_hash(data: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """``running_hash`` of bytes."""
    return running_hash(codes[data])


def span_hash(total: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the byte ranges, equal for equal bytes wherever they stand."""
    _, down = powers(len(total))
    return mix64((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def words(data: np.ndarray, offsets: np.ndarray, member: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word, and the n + 1 offsets of the documents into the words."""
    inside = member[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    before = np.concatenate(([False], inside[:-1])) if len(inside) else inside
    after = np.concatenate((inside[1:], [False])) if len(inside) else inside
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def shingle_hashes(word_hashes: np.ndarray, doc_words: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words, and the n + 1 offsets of the documents into them.

    A document with fewer words, but not none, gives one shingle of all its words.
    """
    n = len(word_hashes)
    counts = np.diff(doc_words)
    ends = np.repeat(doc_words[1:], counts)
    at = np.arange(n)
    factors = seeded(size, 11) | np.uint64(1)
    padded = np.concatenate((word_hashes, np.zeros(size, dtype=np.uint64)))
    total = np.zeros(n, dtype=np.uint64)
    for j in range(size):
        part = padded[j:j + n] * factors[j]
        total += np.where(at + j < ends, part, np.uint64(0)) if j else part
    first = np.zeros(n, dtype=bool)
    first[doc_words[:-1][counts > 0]] = True
    keep = (at + size <= ends) | first
    offsets = np.concatenate(([0], np.cumsum(keep)))[doc_words]
    return mix64(total[keep]), offsets
