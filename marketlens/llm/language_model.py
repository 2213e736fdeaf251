"""Stupid-backoff scores of documents from the corpus's own word counts.

Documents are dealt into blocks. Each block sends its different words and word pairs once, as
packed hashes with counts, to the tasks that add these up, one for each range of hashes. The sums
come back in the order asked for and score the block's documents, so no task holds a whole model.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.words import blocks, split_words, window_hashes, word_hashes

BACKOFF = 0.4
LEAST_PAIRS = 2
BLOCK_WORDS = 3 << 19

ASKED = "block long, range long, size long, keys binary, counts binary"
ANSWERED = "block long, range long, size long, sums binary"
SCORED = "doc_id long, n_words long, log_score double"


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in blocks(batches):
        yield pa.RecordBatch.from_pydict({"n": [split_words(batch.column("text")).start.size]})


def _pack(values: np.ndarray) -> bytes:
    """64-bit numbers by place of their bytes, so that leading zeros take no space."""
    return pa.compress(np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8).T), "zstd", asbytes=True)


def _unpack(packed: pa.Scalar, size: int) -> np.ndarray:
    raw = np.frombuffer(pa.decompress(packed.as_buffer(), size * 8, "zstd"), np.uint8)
    return np.ascontiguousarray(raw.reshape(8, size).T).view("<u8").ravel()


def _words_and_pairs(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each word's text and hash, the places of words that follow another one, and the hashes of these pairs."""
    words = split_words(pa.concat_arrays(texts.cast(pa.large_string()).chunks))
    word, row = word_hashes(words, fold_case=True), words.row
    follows = row[1:] == row[:-1]
    return row, word, np.flatnonzero(follows) + 1, window_hashes(word, 2)[follows]


def _ask(block: int, texts: pa.ChunkedArray, ranges: int) -> pa.Table:
    """A block's different words and pairs with their counts, ascending, in one row for each range of hashes."""
    _, word, _, pair = _words_and_pairs(texts)
    keys, counts = np.unique(np.concatenate([word, pair]), return_counts=True)
    of_key = ((keys >> np.uint64(32)) * np.uint64(ranges)) >> np.uint64(32)
    found, first = np.unique(of_key, return_index=True)
    cuts = list(zip(first, [*first[1:], keys.size], strict=True)) if keys.size else []
    return pa.table({
        "block": pa.array([block] * len(cuts), pa.int64()), "range": pa.array(found.astype(np.int64)),
        "size": pa.array([b - a for a, b in cuts], pa.int64()),
        "keys": pa.array([_pack(np.diff(keys[a:b], prepend=np.uint64(0))) for a, b in cuts], pa.binary()),
        "counts": pa.array([_pack(counts[a:b]) for a, b in cuts], pa.binary()),
    })


def _answer(asked: pa.Table) -> pa.Table:
    """The sums over all blocks of what each row asks for, in its order."""
    sizes = asked.column("size").to_pylist()
    keys = np.concatenate([np.cumsum(_unpack(k, n), dtype=np.uint64) for k, n in zip(asked.column("keys"), sizes, strict=True)])
    counts = np.concatenate([_unpack(c, n) for c, n in zip(asked.column("counts"), sizes, strict=True)])
    order = np.argsort(keys, kind="stable")  # merges sorted runs
    ordered = keys[order]
    fresh = np.append(True, ordered[1:] != ordered[:-1])
    sums = np.empty_like(counts)
    sums[order] = np.add.reduceat(counts[order], np.flatnonzero(fresh))[np.cumsum(fresh) - 1]
    packed = [_pack(part) for part in np.split(sums, np.cumsum(sizes)[:-1])]
    return asked.select(["block", "range", "size"]).append_column("sums", pa.array(packed, pa.binary()))


def _score(docs: pa.Table, answers: pa.Table, total: int, backoff: float, least_pairs: int) -> pa.Table:
    row, word, after, pair = _words_and_pairs(docs.column("text"))
    at = np.unique(np.concatenate([word, pair]), return_inverse=True)[1]
    answers = answers.sort_by("range")
    sums = [_unpack(s, n.as_py()) for s, n in zip(answers.column("sums"), answers.column("size"), strict=True)]
    n = np.concatenate([np.zeros(0, np.uint64), *sums]).astype(float)[at]
    word_n, pair_n = n[:word.size], n[word.size:]
    score = np.log(word_n / max(total, 1))
    score[after] = np.where(pair_n >= least_pairs, np.log(pair_n / word_n[after - 1]), score[after] + np.log(backoff))
    return pa.table({
        "doc_id": docs.column("doc_id"), "n_words": np.bincount(row, minlength=docs.num_rows),
        "log_score": np.bincount(row, score, docs.num_rows).astype(float),
    })


def backoff_scores(docs: DataFrame, backoff: float = BACKOFF, least_pairs: int = LEAST_PAIRS, block_words: int = BLOCK_WORDS) -> DataFrame:
    """One row per row of `docs` (doc_id, text): doc_id, n_words, log_score and mean_log_score.

    log_score sums the natural logarithm of each word's score. That is the pair's count over the
    count of the word before, if the corpus has the pair at least `least_pairs` times, else
    `backoff` times the word's share of all words; a text's first word gets its share alone.
    A-Z count as a-z. Texts that are null or without words score 0 with a null mean; repeated
    rows are scored each and count each; other columns are ignored.

    A task holds about `block_words` words. Blocks exchange a row for each other one, so a corpus
    of many terabytes needs larger ones.
    """
    texts = docs.select("doc_id", "text")
    total = texts.select("text").mapInArrow(_count_words, "n long").agg(F.sum("n")).first()[0] or 0
    n_blocks = total // block_words + 1
    ranges = (n_blocks + 1) // 2
    # Both uses of the dealt texts have the same columns, so that Spark shuffles them once.
    dealt = texts.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_blocks))).repartition(n_blocks, "block")
    asked = dealt.groupBy("block").applyInArrow(lambda key, t: _ask(key[0].as_py(), t.column("text"), ranges), ASKED)
    answers = asked.groupBy("range").applyInArrow(_answer, ANSWERED)
    scored = dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        lambda d, a: _score(d, a, total, backoff, least_pairs), SCORED
    )
    return scored.withColumn("mean_log_score", F.try_divide("log_score", "n_words"))
