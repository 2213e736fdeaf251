"""Shingle sets and MinHash signatures of whole texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from marketlens.llm.words import mixed, split_words, window_hashes, word_hashes

BANDS = 32
BAND_ROWS = 5
HASHES = BANDS * BAND_ROWS
SLICE = 1 << 14


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text, ascending and end to end, and where each set starts.

    A shingle is the hash of `size` consecutive words, A-Z taken as a-z. A text with fewer words
    has one shingle, its whole word sequence; one without words has none.
    """
    words = split_words(texts)
    hashes, row = word_hashes(words, fold_case=True), words.row
    windows = window_hashes(hashes, size)
    inside = row[:len(windows)] == row[size - 1:] if len(windows) else np.zeros(0, bool)
    count = np.bincount(row, minlength=len(texts))
    short = np.flatnonzero((count > 0) & (count < size))
    begin = np.cumsum(count) - count
    whole = [window_hashes(np.append(hashes[begin[i]:begin[i] + count[i]], np.uint64(count[i])), count[i] + 1) for i in short]
    found = np.concatenate([windows[inside], *whole])
    owner = np.concatenate([row[:len(windows)][inside], short])
    if len(short):
        order = np.argsort(owner, kind="stable")
        found, owner = found[order], owner[order]
    at = np.searchsorted(owner, np.arange(len(texts) + 1))
    for a, b in zip(at[:-1].tolist(), at[1:].tolist(), strict=True):
        found[a:b].sort()
    fresh = np.ones(found.size, bool)
    fresh[1:] = (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])
    return found[fresh], np.append(0, np.cumsum(fresh))[at]


def signatures(shingles: np.ndarray, at: np.ndarray) -> np.ndarray:
    """A row of HASHES minimums per set, of which the low 16 bits are kept; empty sets have zeros."""
    out = np.zeros((len(at) - 1, HASHES), np.uint16)
    filled = np.flatnonzero(at[1:] > at[:-1])
    rng = np.random.default_rng(7)
    factors = rng.integers(1 << 63, size=HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    i = 0
    while i < len(filled):
        begin = at[filled[i]]
        j = max(i + 1, int(np.searchsorted(at[filled], begin + SLICE)))
        part = shingles[begin:at[filled[j - 1] + 1]]
        starts = at[filled[i:j]] - begin
        for k, factor in enumerate(factors):
            out[filled[i:j], k] = np.minimum.reduceat((part * factor >> np.uint64(32)).astype(np.uint32), starts)
        i = j
    return out


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One 64-bit key per band of each signature."""
    keys = np.repeat(np.arange(1, BANDS + 1, dtype=np.uint64)[None], len(signature), axis=0)
    parts = signature.reshape(len(signature), BANDS, BAND_ROWS).astype(np.uint64)
    for i in range(BAND_ROWS):
        keys = mixed(keys ^ parts[:, :, i]) + np.uint64(i + 1)
    return keys
