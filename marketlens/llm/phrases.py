"""Phrases whose words stand together more often than by chance, per language.

A phrase can only be frequent if its parts are. Frequent words are counted first, then pairs of
them, then longer phrases made of frequent pairs, each as 64-bit hashes. These candidates go to
every task as tries, in which all positions of a text advance together, and which count exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.storage import stored
from marketlens.llm.tries import PhraseTrie
from marketlens.llm.words import Words, blocks, byte_table, mixed, split_words, window_hashes, word_hashes

LEAST = 100
LONGEST = 5
TOP = 2000
BREAKS = b".,;:!?\n\x0b\x0c\r"
FILTER_BITS = 27
TRIE_PHRASES = 400_000
TALLY_KEYS = 4_000_000
SHARD_PARTS = 16

COUNTS = "lang string, key long, n long, mark long"
SPELLED = "key long, lang string, words array<string>, keys array<long>, firsts array<long>, rests array<long>, inner array<long>"


class Tally:
    """64-bit keys with their counts and the least mark of each, in ascending order."""

    def __init__(self) -> None:
        self.parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        self.size = 0

    def add(self, keys: np.ndarray, marks: np.ndarray, counts: np.ndarray | None = None) -> None:
        order = np.argsort(keys)
        keys, first = keys[order], np.zeros(0, np.int64)
        if len(keys):
            first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
            marks = np.minimum.reduceat(marks[order], first)
            counts = np.diff(np.append(first, len(keys))) if counts is None else np.add.reduceat(counts[order], first)
        self.parts.append((keys[first], marks, np.zeros(0, np.int64) if counts is None else counts))
        self.size += len(first)

    def merged(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All keys with marks and counts; they are also all that is kept."""
        if len(self.parts) != 1:
            parts, self.parts, self.size = self.parts, [], 0
            none = np.zeros(0, np.int64)
            self.add(*map(np.concatenate, zip((none.astype(np.uint64), none, none), *parts, strict=True)))
        return self.parts[0]


class KeyFilter:
    """Bits that say of every key whether it may be in a table; keys of the table always may."""

    def __init__(self, bits: np.ndarray, size: int):
        self.bits, self.shift = bits, np.uint64(64 - size)

    def has(self, keys: np.ndarray) -> np.ndarray:
        at = keys >> self.shift
        return (self.bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 > 0


def key_filter(table: DataFrame) -> KeyFilter:
    """A filter over the column key of a stored table: at least 32 bits a key up to 2**FILTER_BITS bits."""
    size = min(FILTER_BITS, max(15, int(32 * table.count()).bit_length()))
    place = F.shiftrightunsigned("key", 64 - size) + 1
    parts = table.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    bits = np.zeros((1 << size) // 8, np.uint8)
    for row in parts.collect():
        begin = (row.part - 1) * 4096
        bits[begin:begin + 4096] = np.frombuffer(row.bits, np.uint8)
    return KeyFilter(bits, size)


@lru_cache(1000)
def _lang_key(lang: str) -> int:
    return int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest(), "little")


def _marks(words: Words, keys: np.ndarray) -> np.ndarray:
    """A number from 0 to 2**32 - 1 for each word's text, which follows from the text's words."""
    heads = np.flatnonzero(np.append(True, words.row[1:] != words.row[:-1])) if len(keys) else words.row
    sums = mixed(np.add.reduceat(keys, heads)) if len(keys) else keys
    return np.repeat((sums >> np.uint64(32)).astype(np.int64), np.diff(np.append(heads, len(keys))))


def _keyed(batch: pa.RecordBatch):
    """The words of a batch, each with a key for word and language, and the piece that it is in."""
    words = split_words(batch.column("text"), BREAKS)
    langs = batch.column("lang").dictionary_encode()
    names = langs.dictionary.to_pylist()
    of_row = np.array([_lang_key(x) for x in names] or [0], np.uint64)[langs.indices.to_numpy(zero_copy_only=False)]
    keys = mixed(word_hashes(words, fold_case=True) ^ of_row[words.row])
    stops = np.cumsum(byte_table(BREAKS)[words.raw], dtype=np.int64) if len(keys) else words.row
    return words, keys, (stops[words.start] if len(keys) else stops) + words.row, names, langs.indices


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each word key, and of all words per language."""
    tally, totals = Tally(), {}
    for batch in blocks(batches):
        words, keys, _, names, langs = _keyed(batch)
        tally.add(keys, np.zeros(len(keys), np.int64))
        if tally.size > TALLY_KEYS:
            tally.merged()
        per_row = np.bincount(words.row, minlength=batch.num_rows)
        for i, n in enumerate(np.bincount(langs.to_numpy(zero_copy_only=False), per_row, len(names))):
            totals[names[i]] = totals.get(names[i], 0) + int(n)
    yield _counts(*tally.merged())
    none = pa.nulls(len(totals), pa.int64())
    yield pa.RecordBatch.from_arrays(
        [pa.array(list(totals), pa.string()), none, pa.array(list(totals.values()), pa.int64()), none], ["lang", "key", "n", "mark"]
    )


def _counts(keys: np.ndarray, marks: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.nulls(len(keys), pa.string()), pa.array(keys.astype(np.int64)), pa.array(counts), pa.array(marks)], ["lang", "key", "n", "mark"]
    )


def _runs(piece: np.ndarray, size: int) -> np.ndarray:
    """Whether `size` words from each position on are in one piece, for all positions that have so many."""
    return piece[:len(piece) - size + 1] == piece[size - 1:] if len(piece) >= size else np.zeros(0, bool)


Found = list[tuple[np.ndarray, np.ndarray]]


def _pairs(keys: np.ndarray, piece: np.ndarray, frequent: KeyFilter) -> Found:
    """All pairs of frequent words: their keys, and where they may start."""
    fine = frequent.has(keys)
    return [(window_hashes(keys, 2), _runs(piece, 2) & fine[:-1] & fine[1:])] if len(keys) > 1 else []


def _longer(keys: np.ndarray, piece: np.ndarray, frequent: KeyFilter, longest: int) -> Found:
    """The same for all phrases of 3 to `longest` words made of frequent pairs."""
    out, fine = [], frequent.has(window_hashes(keys, 2))
    for size in range(3, longest + 1):
        if len(keys) < size:
            break
        fine = fine[:len(keys) - size + 1] & frequent.has(window_hashes(keys[size - 2:], 2))
        out.append((window_hashes(keys, size), _runs(piece, size) & fine))
    return out


def _frequent(docs: DataFrame, found: Callable[[np.ndarray, np.ndarray], Found], least: int) -> DataFrame:
    """key, n and mark of the phrases that `found` takes from the words of a text, if there are `least` of them.

    mark is the least mark of a text that holds the phrase.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tally = Tally()
        for batch in blocks(batches):
            words, keys, piece, *_ = _keyed(batch)
            marks = _marks(words, keys)
            for phrases, at in found(keys, piece):
                tally.add(phrases[at], marks[:len(at)][at])
            if tally.size > TALLY_KEYS:
                merged = tally.merged()
                if tally.size > TALLY_KEYS // 2:
                    yield _counts(*merged)
                    tally = Tally()
        yield _counts(*tally.merged())

    counts = docs.mapInArrow(count, COUNTS).groupBy("key").agg(F.sum("n").alias("n"), F.min("mark").alias("mark"))
    return stored(counts.where(F.col("n") >= least), "frequent-phrases")


def _spelled(docs: DataFrame, wanted: np.ndarray, mark: np.ndarray, longest: int) -> DataFrame:
    """Words, keys and the keys of all parts of the phrases whose keys are `wanted` (ascending).

    They are read from the texts with each phrase's `mark`, so few tasks find the same phrase.
    """
    size = max(15, int(32 * len(wanted)).bit_length())
    bits = np.zeros(1 << size, bool)
    bits[wanted >> np.uint64(64 - size)] = True
    quick = KeyFilter(np.packbits(bits, bitorder="little"), size)

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        missing = np.ones(len(wanted), bool)
        for batch in blocks(batches):
            words, keys, piece, names, langs = _keyed(batch)
            marks = _marks(words, keys)
            by_size = [keys, *[window_hashes(keys, n) for n in range(2, longest + 1)]]
            rows = []
            for n in range(2, longest + 1):
                here = by_size[n - 1]
                at = np.flatnonzero(_runs(piece, n) & quick.has(here))
                place = np.minimum(np.searchsorted(wanted, here[at]), len(wanted) - 1)
                hit = (wanted[place] == here[at]) & (mark[place] == marks[at]) & missing[place]
                place, first = np.unique(place[hit], return_index=True)
                missing[place] = False
                for i in at[hit][first].tolist():
                    text = [words.raw[words.start[j]:words.end[j]].tobytes().decode().translate(_FOLD) for j in range(i, i + n)]
                    key = lambda begin, length: int(by_size[length - 1][begin].astype(np.int64))
                    rows.append((
                        key(i, n), names[langs[int(words.row[i])].as_py()], text, [key(j, 1) for j in range(i, i + n)],
                        [key(i, c) for c in range(1, n)], [key(i + c, n - c) for c in range(1, n)],
                        [key(i + j, m) for m in range(2, n) for j in range(n - m + 1)],
                    ))
            if rows:
                yield pa.RecordBatch.from_arrays([
                    pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), _SPELLED_TYPES, strict=True)
                ], [field.split()[0] for field in SPELLED.split(", ")])

    return docs.mapInArrow(spell, SPELLED).dropDuplicates(["key"])


_FOLD = {i: i + 32 for i in range(65, 91)}
_LONGS = pa.list_(pa.int64())
_SPELLED_TYPES = [pa.int64(), pa.string(), pa.list_(pa.string()), _LONGS, _LONGS, _LONGS, _LONGS]


def _shards(docs: DataFrame) -> DataFrame:
    """`docs` in as many partitions as tasks run at once, or more where each would join over SHARD_PARTS others.

    Every task sends a count for each phrase that it saw, so fewer tasks send less.
    """
    parts = docs.rdd.getNumPartitions()
    return docs.coalesce(max(docs.sparkSession.sparkContext.defaultParallelism, -(-parts // SHARD_PARTS)))


def _trie_counts(docs: DataFrame, trie: PhraseTrie) -> DataFrame:
    """key and a, the occurrences of every phrase of the trie."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(trie.base), np.int64)
        for batch in blocks(batches):
            _, keys, piece, *_ = _keyed(batch)
            total += trie.count(keys, piece)
        seen = np.flatnonzero(trie.accepts & (total > 0))
        yield pa.RecordBatch.from_arrays([pa.array(trie.name[seen]), pa.array(total[seen])], ["key", "a"])

    return _shards(docs).mapInArrow(count, "key long, a long").groupBy("key").agg(F.sum("a").alias("a"))


def _counted(docs: DataFrame, candidates: DataFrame, least: int, longest: int) -> DataFrame | None:
    """The candidates (key, mark), spelled and counted by tries of bounded size, one pass over the texts for each."""
    slices = -(-candidates.count() // TRIE_PHRASES)
    done = []
    for i in range(slices):
        part = candidates.where(F.pmod(F.xxhash64("key"), F.lit(slices)) == i).select("key", "mark").toPandas()
        if not len(part):
            continue
        keys, marks = part["key"].to_numpy().astype(np.uint64), part["mark"].to_numpy()
        order = np.argsort(keys)
        spelled = stored(_spelled(docs, keys[order], marks[order], longest), "spelled-phrases")
        rows = spelled.select("key", "keys").toPandas()
        words = np.zeros((len(rows), longest), np.uint64)
        for at, keys in enumerate(rows["keys"]):
            words[at, :len(keys)] = np.asarray(keys, np.int64).astype(np.uint64)
        counts = _trie_counts(docs, PhraseTrie(words, rows["key"].to_numpy()))
        done.append(stored(spelled.drop("keys").join(counts.where(F.col("a") >= least), "key"), "counted-phrases"))
    return reduce(DataFrame.unionAll, done) if done else None


def _scored(phrases: DataFrame, counts: DataFrame, totals: DataFrame) -> DataFrame:
    """key, l, r, n and score of each phrase at its weakest cut."""
    cuts = phrases.select("key", "lang", "a", F.posexplode(F.arrays_zip("firsts", "rests")).alias("cut", "parts"))
    sides = cuts.select("key", "lang", "a", "cut", F.col("parts.firsts").alias("one"), F.col("parts.rests").alias("two"))
    both = sides.join(counts.toDF("one", "l"), "one").join(counts.toDF("two", "r"), "two").join(F.broadcast(totals), "lang")
    wide = lambda name: F.col(name).cast("decimal(19,0)")
    both = both.withColumn("above", (wide("a") * wide("n")).cast("decimal(35,0)") * F.lit(1000).cast("decimal(4,0)"))
    both = both.withColumn("below", (wide("l") * wide("r")).cast("decimal(38,0)")).withColumn("score", F.expr("above div below"))
    weakest = F.min_by(F.struct("l", "r", "n", "score"), F.struct("score", "cut"))
    return both.groupBy("key").agg(weakest.alias("w")).select("key", "w.*")


def mine_phrases(docs: DataFrame, least: int = LEAST, longest: int = LONGEST, top: int = TOP) -> DataFrame:
    """The `top` phrases of 2 to `longest` words per lang: lang, rank, phrase, a, l, r, n, score.

    Texts (A-Z as a-z) are split at . , ; : ! ? and line breaks into pieces, and those at spaces and
    tabs into words. a counts a phrase within pieces, overlaps included, and is at least `least`. At
    the cut where its two parts, which occur l and r times, attract each other least, score is
    1000 * a * n / (l * r), rounded down, for n words of the language. Phrases that only occur inside one
    longer phrase go. Order: score and a descending, then the phrase by bytes. A null lang
    counts as `und`, a null text as empty. Repeated rows count each time; other columns are ignored.

    Different phrases or words with equal 64-bit hashes would be counted as one.
    """
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    counts = stored(docs.mapInArrow(_count_words, COUNTS).groupBy("lang", "key").agg(F.sum("n").alias("n")).where(
        F.col("key").isNull() | (F.col("n") >= least)
    ), "frequent-words")
    totals, words = counts.where("key is null").select("lang", "n"), counts.where("key is not null").select("key", "n")
    usual = key_filter(words)
    pairs = _frequent(docs, lambda keys, piece: _pairs(keys, piece, usual), least)
    joined = key_filter(pairs)
    frequent = pairs.unionAll(_frequent(docs, lambda keys, piece: _longer(keys, piece, joined, longest), least)) if longest > 2 else pairs

    phrases = _counted(docs, frequent, least, longest)
    if phrases is None:
        return docs.sparkSession.createDataFrame([], "lang string, rank long, phrase string, a long, l long, r long, n long, score long")
    longer = phrases.select(F.explode("inner").alias("key"), F.col("a").alias("within")).groupBy("key").agg(F.max("within").alias("within"))
    free = phrases.join(longer, "key", "left").where("within is null or within < a").drop("within")
    scores = _scored(free, words.unionAll(phrases.select("key", F.col("a").alias("n"))), totals)
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    rows = free.select("key", "lang", "a", F.array_join("words", " ").alias("phrase")).join(scores, "key")
    return rows.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top).select(
        "lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score"
    )
