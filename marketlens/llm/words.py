"""Words of many texts at once, as arrays of byte positions and 64-bit hashes.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return. Hashes are polynomials modulo 2**64 over random byte values, so windows of
any length are hashed from running sums.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
CHUNK_BYTES = 1 << 17
_BASE = 0x9E3779B97F4A7C15
_WINDOW_BASE = 0xD1B54A32D192ED03


class Words(NamedTuple):
    """Words in text order. start and end are byte positions in `raw`, row is the text's index."""

    raw: np.ndarray
    start: np.ndarray
    end: np.ndarray
    row: np.ndarray


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes in one array, and where each text starts, with the total last."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    if not len(texts) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]], at - at[0]


def blocks(batches: Iterator[pa.RecordBatch], texts: str = "text", size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut into runs of rows with about `size` bytes of text, one row at least."""
    for batch in batches:
        at = np.cumsum(pc.binary_length(batch.column(texts)).fill_null(0).to_numpy(zero_copy_only=False))
        first = 0
        while first < batch.num_rows:
            before = at[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(at, before + size, "right")))
            yield batch.slice(first, last - first)
            first = last


@lru_cache(4)
def byte_table(members: bytes) -> np.ndarray:
    """For each byte value, whether it is among `members`."""
    return np.isin(np.arange(256), np.frombuffer(members, np.uint8))


def split_words(texts: pa.Array, breaks: bytes = b"") -> Words:
    """All words of the texts; null texts have none. Words also end at the bytes `breaks`."""
    raw, at = text_bytes(texts)
    if not raw.size:
        none = np.zeros(0, np.int64)
        return Words(raw, none, none, none)
    solid = (raw != 32) & ((raw < 9) | (raw > 13))
    if breaks:
        solid &= ~byte_table(breaks)[raw]
    first, last = solid.copy(), solid.copy()
    first[1:] &= ~solid[:-1]
    last[:-1] &= ~solid[1:]
    filled = at[1:] > at[:-1]
    heads, tails = at[:-1][filled], at[1:][filled] - 1
    first[heads], last[tails] = solid[heads], solid[tails]
    start = np.flatnonzero(first)
    return Words(raw, start, np.flatnonzero(last) + 1, np.searchsorted(at, start, "right") - 1)


def mixed(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit values that spreads every bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(4)
def _powers(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first `size` powers of an odd base modulo 2**64, and of its inverse."""
    def powers(b: int) -> np.ndarray:
        out = np.full(size, b, np.uint64)
        out[0] = 1
        return np.cumprod(out, dtype=np.uint64)

    return powers(base), powers(pow(base, -1, 1 << 64))


def _enough(n: int) -> int:
    return max(CHUNK_BYTES + 4096, 1 << int(n).bit_length())


@lru_cache(2)
def _byte_values(fold_case: bool) -> np.ndarray:
    values = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    if fold_case:
        values[65:91] = values[97:123]
    return values


def word_hashes(words: Words, fold_case: bool = False) -> np.ndarray:
    """A hash of each word's bytes. fold_case: A-Z count as a-z."""
    out = np.empty(words.start.size, np.uint64)
    values, i = _byte_values(fold_case), 0
    while i < out.size:
        begin = words.start[i]
        j = max(i + 1, int(np.searchsorted(words.end, begin + CHUNK_BYTES, "right")))
        piece = words.raw[begin:words.end[j - 1]]
        up, down = _powers(_BASE, _enough(piece.size))
        sums = np.zeros(piece.size + 1, np.uint64)
        np.cumsum(values[piece] * up[:piece.size], out=sums[1:])
        a, b = words.start[i:j] - begin, words.end[i:j] - begin
        out[i:j] = (sums[b] - sums[a]) * down[a] + (b - a).astype(np.uint64)
        i = j
    return mixed(out)


def window_hashes(hashes: np.ndarray, size: int, base: int = _WINDOW_BASE) -> np.ndarray:
    """A hash of each run of `size` consecutive hashes, in order of where it starts."""
    n = hashes.size
    if n < size:
        return np.zeros(0, np.uint64)
    if size <= 8:
        out = hashes[:n - size + 1].copy()
        for i in range(1, size):
            out = out * np.uint64(base) + hashes[i:n - size + 1 + i]
        return mixed(out)
    up, down = _powers(base, _enough(n))
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(hashes * up[:n], out=sums[1:])
    return mixed((sums[size:] - sums[:-size]) * down[:n - size + 1])
