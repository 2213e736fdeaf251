"""Search for benchmark texts in documents, tolerating small edits.

By the q-gram lemma, a passage within k edits of a text of m characters shares at least
m - q + 1 - k * q of its q-grams, on diagonals that drift by at most k. Shared q-grams are
counted in overlapping bands of diagonals; only bands that reach the bound are aligned. Parts of
long benchmark texts are found the same way, by overlapping segments of a fixed length.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from marketlens.llm.storage import stored
from marketlens.llm.words import blocks

GRAM = 10
EDIT_SHARE = 0.05
SEGMENT, STEP = 100, 50
ITEM_CHARS = 4_000_000
TABLE_BITS = 22
TEXT_BLOCK = 2 << 20

MATCHES = "doc_id long, item_id long, start long, end long, edits long"


@lru_cache(1)
def _folded() -> np.ndarray:
    """The lower-case form of each of the first 65,536 code points; white space becomes a space."""
    table = np.arange(1 << 16, dtype=np.uint32)
    for i in range(1 << 16):
        c = chr(i)
        if c.isspace() or not i:
            table[i] = 32
        elif len(low := c.lower()) == 1:
            table[i] = ord(low)
    return table


def code_points(text: str) -> np.ndarray:
    """One number per character, equal for characters that differ only in case or kind of blank."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    folded = _folded()[np.minimum(points, 0xFFFF)]
    return np.where(points > 0xFFFF, points, folded)


def gram_hashes(points: np.ndarray) -> np.ndarray:
    """A 32-bit hash of the ten characters from each position on."""
    if len(points) < GRAM:
        return np.zeros(0, np.uint32)
    once, twice, four_times = (np.uint32(pow(0x9E3779B1, n, 1 << 32)) for n in (1, 2, 4))
    one = points * np.uint32(0x85EBCA6B) ^ points >> np.uint32(3)
    two = one[:-1] * once + one[1:]
    four = two[:-2] * twice + two[2:]
    eight = four[:-4] * four_times + four[4:]
    ten = eight[:-2] * twice + two[8:]
    return (ten ^ ten >> np.uint32(15)) * np.uint32(0x2C1B3C6D)


class ItemIndex:
    """Q-grams of a bounded set of benchmark items, and the edits that each item allows."""

    def __init__(self, items: list[tuple[int | None, str]], edit_share: float):
        self.ids = [i for i, _ in items]
        self.points = [code_points(text) for _, text in items]
        size = np.array([len(p) for p in self.points], np.int64)
        self.edits = np.minimum((size * edit_share).astype(np.int64), (size - GRAM) // GRAM)
        self.least = size - GRAM + 1 - self.edits * GRAM
        self.part_edits = min(int(SEGMENT * edit_share), (SEGMENT - GRAM) // GRAM)
        self.part_least = SEGMENT - GRAM + 1 - self.part_edits * GRAM
        self.long = size > SEGMENT
        grams = [gram_hashes(p) for p in self.points]
        hashes = np.concatenate(grams)
        order = np.argsort(hashes, kind="stable")
        self.hashes = hashes[order]
        self.item = np.repeat(np.arange(len(items)), [len(g) for g in grams])[order]
        self.at = np.concatenate([np.arange(len(g)) for g in grams])[order]
        self.known = np.zeros(1 << TABLE_BITS, bool)
        self.known[hashes >> np.uint32(32 - TABLE_BITS)] = True

    def bands(self, points: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """(item, begin, end, first diagonal) of the bands that share enough q-grams with an item's part.

        First come whole items, then segments of long ones. A band is twice as wide as the drift
        that the part's edits allow, plus two, and starts in the middle of the one before.
        """
        hashes = gram_hashes(points)
        place = np.flatnonzero(self.known[hashes >> np.uint32(32 - TABLE_BITS)])
        low, high = (np.searchsorted(self.hashes, hashes[place], side) for side in ("left", "right"))
        count = high - low
        entry = np.repeat(low - (np.cumsum(count) - count), count) + np.arange(count.sum())
        item, at = self.item[entry], self.at[entry]
        # a passage that begins before the text has negative diagonals
        diagonal = np.repeat(place, count) - at
        far = len(points) + int(max(map(len, self.points))) + 2
        found, band, shared = _counted(item, diagonal // (self.edits[item] + 1), far)
        for i in np.flatnonzero(shared >= self.least[found]):
            yield int(found[i]), 0, len(self.points[found[i]]), int(band[i] * (self.edits[found[i]] + 1))
        # a segment's q-grams lie in one of the item's wider bands, so few items need a closer look
        for one in np.unique(found[self.long[found] & (shared >= self.part_least)]):
            own, last = np.flatnonzero(item == one), len(self.points[one]) - SEGMENT
            own = own[np.argsort(at[own], kind="stable")]
            begins = np.append(np.arange(0, last, STEP), last)
            for begin in begins.tolist():
                inside = own[slice(*np.searchsorted(at[own], (begin, begin + SEGMENT - GRAM + 1)))]
                _, band, shared = _counted(item[inside], diagonal[inside] // (self.part_edits + 1), far)
                for first in band[shared >= self.part_least]:
                    yield int(one), begin, begin + SEGMENT, int(first * (self.part_edits + 1))


def _counted(item: np.ndarray, band: np.ndarray, far: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Items, bands and their numbers of q-grams; each q-gram lies in its band and in the one before."""
    key = item * 2 * far + band + far
    key, shared = np.unique(np.concatenate([key, key - 1]), return_counts=True)
    return key // (2 * far), key % (2 * far) - far, shared


def align(item: np.ndarray, points: np.ndarray, low: int, high: int, free_start: bool = True) -> tuple[int, int]:
    """Fewest edits from `item` to a passage of `points`, and where that passage ends.

    Only diagonals from low to high are filled in. The passage begins anywhere on them, or at 0
    unless free_start.
    """
    width = high - low + 1
    steps, far = np.arange(width), len(item) + len(points) + 2
    padded = np.full(len(item) + width + 1, -1, np.int64)
    begin, end = max(low, 0), min(len(points), low + len(padded))
    if end > begin:
        padded[begin - low:end - low] = points[begin:end]
    starts = steps + low
    row = np.where((starts >= 0) & (starts <= len(points)), 0 if free_start else starts, far)
    for j, c in enumerate(item, 1):
        up = np.append(row[1:], far) + 1
        row = np.minimum(row + (padded[j - 1:j - 1 + width] != c), up)
        inside = (starts + j >= 0) & (starts + j <= len(points))
        row = np.minimum.accumulate(np.where(inside, row, far) - steps) + steps
        row[~inside] = far
    best = int(row.argmin())
    return int(row[best]), best + low + len(item)


def _passage(text: np.ndarray, points: np.ndarray, low: int, high: int, k: int) -> tuple[int, int, int] | None:
    """(start, end, edits) of the passage between two diagonals that is within k edits of `text`."""
    edits, end = align(text, points, low - k, high + k)
    if edits > k:
        return None
    begin = max(0, end - len(text) - k)
    _, back = align(text[::-1], points[begin:end][::-1], -k, k, free_start=False)
    return end - back, end, edits


def find_items(points: np.ndarray, index: ItemIndex) -> list[tuple[int, int, int, int]]:
    """(item, start, end, edits) of the passages close enough to an item, the best of those that overlap.

    Elsewhere, segments of a long item that follow each other make up one passage.
    """
    found, parts = [], []
    for item, first, last, low in index.bands(points):
        text = index.points[item]
        whole = last - first == len(text)
        k = int(index.edits[item]) if whole else index.part_edits
        if not whole and any(i == item and a < low + last and low + first < b for i, a, b, _ in found):
            continue
        if match := _passage(text[first:last], points, low + first, low + first + 2 * k + 1, k):
            if whole:
                found.append((item, *match))
            else:
                parts.append((item, *match, first, last))
    found.sort()
    best: list[tuple[int, int, int, int]] = []
    for match in found:
        if best and best[-1][0] == match[0] and match[1] < best[-1][2]:
            best[-1] = min(best[-1], match, key=lambda x: x[3])
        else:
            best.append(match)
    return sorted(best + _joined(sorted(set(parts)), points, index))


def _joined(parts: list[tuple[int, int, int, int, int, int]], points: np.ndarray, index: ItemIndex) -> list[tuple[int, int, int, int]]:
    """Passages of segments (item, start, end, edits, first, last) that adjoin in the text and in the item."""
    runs: list[list[int]] = []
    for item, start, end, edits, first, last in parts:
        run = next((r for r in reversed(runs) if r[0] == item and start <= r[2] and r[4] <= first <= r[5]
                    and abs((start - first) - (r[2] - r[5])) <= 2 * index.part_edits), None)
        if run:
            run[2], run[3], run[5] = max(run[2], end), run[3] + edits, max(run[5], last)
        else:
            runs.append([item, start, end, edits, first, last])
    out = []
    for item, start, end, edits, first, last in runs:
        # the segments' own edits leave room for the whole run's, as it is made up of them
        k = edits + abs((end - start) - (last - first))
        match = _passage(index.points[item][first:last], points, start, start, k)
        out.append((item, *(match or (start, end, edits))))
    return out


def _slices(items: DataFrame, limit: int) -> Iterator[list[tuple[int | None, str]]]:
    """The items with at least ten characters, in lists of bounded size."""
    held, size = [], 0
    for item_id, text in items.select("item_id", "text").where("length(text) >= 10").toLocalIterator():
        if held and size + len(text) > limit:
            yield held
            held, size = [], 0
        held.append((item_id, text))
        size += len(text)
    if held:
        yield held


def find_benchmark(docs: DataFrame, benchmark: DataFrame, edit_share: float = EDIT_SHARE) -> DataFrame:
    """Passages of `docs` (doc_id, text) that repeat a text of `benchmark` (item_id, text).

    One row per passage: doc_id, item_id, start and end in characters, and its edits, at most
    `edit_share` of the item's length. Of items over 100 characters, parts are reported too, if
    they hold a segment of 100 characters with as few edits; every part of 150 holds one. Letter
    case and kinds of white space make no difference.
    Benchmark texts that are null or under ten characters prove nothing and are not searched;
    null documents hold nothing; repeated rows on either side are reported each; other columns
    are ignored. A benchmark over 4 million characters is searched in
    several passes, one after the other, so that neither driver nor tasks hold more of it at once.
    """
    def search(index: ItemIndex) -> DataFrame:
        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in blocks(batches, size=TEXT_BLOCK):
                rows = []
                for doc_id, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                    for item, start, end, edits in find_items(code_points(text or ""), index):
                        rows.append((doc_id, index.ids[item], start, end, edits))
                columns = list(zip(*rows, strict=True)) or [()] * 5
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], [f.split()[0] for f in MATCHES.split(", ")])

        return docs.select("doc_id", "text").mapInArrow(find, MATCHES)

    passes = [stored(search(ItemIndex(items, edit_share)), "benchmark-passages") for items in _slices(benchmark, ITEM_CHARS)]
    return reduce(DataFrame.unionAll, passes) if passes else docs.sparkSession.createDataFrame([], MATCHES)
