"""Removal of long passages that other documents hold already.

Comparing every run of 50 words would hash every word position. Here only positions in a
difference cover are hashed: of any two equal runs, wherever they begin, some position lies in
the cover for both. Equal anchors there point to the places worth a closer look, and only those
are hashed at every position and at full length.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.storage import stored
from marketlens.llm.words import Words, blocks, split_words, window_hashes, word_hashes

WINDOW = 50
PERIOD = 31
COVER = (1, 5, 11, 24, 25, 27)  # each difference modulo 31 is that of two of these
ANCHOR = WINDOW - PERIOD + 1
BROADCAST_SPANS = 2_000_000

PLACES = "hash long, doc_id long, at long"


def _first_words(words: Words, texts: int) -> np.ndarray:
    return np.searchsorted(words.row, np.arange(texts + 1))


def _windows(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of each run of `size` words within a text: its hash, its text and its position there."""
    words = split_words(texts)
    hashes = window_hashes(word_hashes(words), size)
    row = words.row[:len(hashes)]
    at = np.arange(len(hashes)) - _first_words(words, len(texts))[row]
    inside = row == words.row[size - 1:] if len(hashes) else np.zeros(0, bool)
    return hashes[inside], row[inside], at[inside]


def _places(batch: pa.RecordBatch, hashes: np.ndarray, row: np.ndarray, at: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(hashes.view(np.int64)), batch.column("doc_id").take(pa.array(row)), pa.array(at)],
        ["hash", "doc_id", "at"],
    )


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    covered = np.isin(np.arange(PERIOD), COVER)
    for batch in blocks(batches):
        hashes, row, at = _windows(batch.column("text"), ANCHOR)
        chosen = covered[at % PERIOD]
        yield _places(batch, hashes[chosen], row[chosen], at[chosen])


def _in_spans(spans: pa.Array, row: np.ndarray, at: np.ndarray, texts: int) -> np.ndarray:
    """Whether each place lies in one of its text's sorted, separate spans (begin, end)."""
    flat, owner = spans.flatten(), np.repeat(np.arange(texts), np.diff(spans.offsets))
    if not len(flat):
        return np.zeros(len(at), bool)
    begin, end = (flat.field(i).to_numpy(zero_copy_only=False) for i in (0, 1))
    far = int(max(at.max(initial=0), end.max())) + 1
    last = np.searchsorted(owner * far + begin, row * far + at, "right") - 1
    return (last >= 0) & (owner[last] == row) & (at < end[last])


def _full_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in blocks(batches):
        hashes, row, at = _windows(batch.column("text"), WINDOW)
        chosen = _in_spans(batch.column("spans"), row, at, batch.num_rows)
        yield _places(batch, hashes[chosen], row[chosen], at[chosen])


def _merged_spans(places: DataFrame, begin: Column, end: Column) -> DataFrame:
    """The union of [begin, end) over the places of each document: doc_id, begin, end."""
    own = Window.partitionBy("doc_id").orderBy("begin")
    spans = places.select("doc_id", begin.alias("begin"), end.alias("end"))
    fresh = F.coalesce(F.col("begin") > F.lag("end").over(own), F.lit(True)).cast("int")
    return (
        spans.withColumn("fresh", fresh).withColumn("span", F.sum("fresh").over(own))
        .groupBy("doc_id", "span").agg(F.min("begin").alias("begin"), F.max("end").alias("end")).drop("span")
    )


def _with_spans(docs: DataFrame, spans: DataFrame, how: str) -> DataFrame:
    """`docs` with the sorted list of its spans; they are broadcast if there are few enough."""
    lists = spans.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("begin", "end"))).alias("spans"))
    return docs.join(F.broadcast(lists) if spans.count() <= BROADCAST_SPANS else lists, "doc_id", how)


def repeated_spans(docs: DataFrame) -> DataFrame:
    """doc_id, begin and end of the word spans of `docs` that a smaller doc_id holds too.

    They are the union of all 50-word windows that also start in a document with a smaller
    doc_id. Windows count as equal by 64-bit hash.
    """
    anchors = docs.mapInArrow(_anchors, PLACES)
    shared = anchors.groupBy("hash").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low != high")
    # Stored first, so that Spark can split the join of a hash that very many places share.
    near = anchors.join(stored(shared.select("hash"), "shared-anchors"), "hash")
    at = F.col("at")
    near = stored(_merged_spans(near, F.greatest(at - (PERIOD - 1), F.lit(0)), at + 1), "shared-places")
    windows = _with_spans(docs, near, "inner").select("doc_id", "text", "spans").mapInArrow(_full_windows, PLACES)
    firsts = windows.groupBy("hash").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low != high")
    later = windows.join(stored(firsts.select("hash", "low"), "first-windows"), "hash").where("doc_id > low")
    return stored(_merged_spans(later, at, at + WINDOW), "repeated-spans")


def _kept(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, Words, np.ndarray, np.ndarray]]:
    """Each block with its words, which of them stay, and where each text's words start."""
    for batch in blocks(batches):
        words = split_words(batch.column("text"))
        first = _first_words(words, batch.num_rows)
        at = np.arange(len(words.row)) - first[words.row]
        whole = batch.column("copy").to_numpy(zero_copy_only=False) & (np.diff(first) >= WINDOW)
        spans = pa.array(batch.column("spans").to_pylist(), batch.column("spans").type).fill_null([])
        yield batch, words, ~(_in_spans(spans, words.row, at, batch.num_rows) | whole[words.row]), first


def remove_repeats(docs: DataFrame, output: Callable[[str], object] = str, kind: str = "string") -> DataFrame:
    """One row per row of `docs` (doc_id, text): doc_id, n_words, n_removed and kept.

    Every word is removed that lies in a run of 50 words which also starts in a document with a
    smaller doc_id, judged on the texts as given. kept is `output` of the remaining words joined
    by single spaces, of SQL type `kind`; by default the text itself. Null texts have no words.
    Rows without doc_id stay as they are and take nothing from others, repeated rows are treated
    alike, and other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    # equal texts need no search: all but the first are repeats from end to end
    prints = docs.where("doc_id is not null and text is not null").select(
        "doc_id", F.xxhash64("text").alias("one"), F.xxhash64(F.lit(1), "text").alias("two"), F.octet_length("text").alias("size")
    )
    same = ["one", "two", "size"]
    firsts = prints.groupBy(*same).agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low != high")
    copies = stored(prints.join(firsts, same).where("doc_id > low").select("doc_id").distinct(), "equal-texts")
    marked = copies.withColumn("copy", F.lit(True))
    marked = F.broadcast(marked) if copies.count() <= BROADCAST_SPANS else marked
    docs = docs.join(marked, "doc_id", "left").withColumn("copy", F.coalesce("copy", F.lit(False)))
    spans = repeated_spans(docs.where("not copy and doc_id is not null").select("doc_id", "text"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, words, stays, first in _kept(batches):
            data, start, end = words.raw.tobytes(), words.start.tolist(), words.end.tolist()
            kept = []
            for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
                left = (np.flatnonzero(stays[a:b]) + a).tolist()
                kept.append(output(b" ".join([data[start[i]:end[i]] for i in left]).decode()))
            removed = np.diff(np.append(0, np.cumsum(~stays))[first])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(first)), pa.array(removed), pa.array(kept)],
                ["doc_id", "n_words", "n_removed", "kept"],
            )

    return _with_spans(docs, spans, "left").select("doc_id", "text", "copy", "spans").mapInArrow(
        remove, f"doc_id long, n_words long, n_removed long, kept {kind}"
    )


def text_digest(text: str) -> str:
    """Hex SHA-256 of the text in UTF-8."""
    return hashlib.sha256(text.encode()).hexdigest()
