"""Language identification with n-gram filters that answer for all languages at once.

Each language has a Bloom filter of its frequent byte n-grams. The filters are sliced by bit:
a slot holds one bit per language, so two lookups tell which languages contain an n-gram,
however many languages there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.words import blocks, mixed, text_bytes

GRAM = 5
PROFILE = 50_000
TYPICAL = 0.1
SLOTS = 1 << 20
UNKNOWN = "und"
BLOCK = 1 << 20
COUNT_BYTES = 8 << 20


@dataclass(frozen=True)
class LanguageModel:
    """slots: one bit per language and slot, in as many rows as the languages need.

    false_hits: each filter's share of unknown n-grams that it takes for known.
    """

    languages: tuple[str, ...]
    slots: np.ndarray
    false_hits: np.ndarray


def _letters() -> np.ndarray:
    """Each byte in lower case; what can't belong to a letter becomes a space."""
    table = np.full(256, 32, np.uint8)
    table[128:] = np.arange(128, 256)
    table[97:123] = np.arange(97, 123)
    table[65:91] = table[97:123]
    return table


LETTERS = _letters()


def _grams(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Blocks of whole texts: the first text's index, its n-grams, and where each text starts.

    N-grams are bytes packed into a number; those without a letter in the middle are -1.
    """
    space, gap, none = (pa.scalar(x, pa.large_string()) for x in (" ", " " * GRAM, ""))
    padded = pc.binary_join_element_wise(space, texts.cast(pa.large_string()).fill_null(""), gap, none)
    raw, at = text_bytes(padded)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(at, at[first] + BLOCK, "right")) - 1)
        piece = LETTERS[raw[at[first]:at[last]]].astype(np.int64)
        grams = np.full(piece.size, -1, np.int64)
        packed = piece[:-GRAM + 1].copy()
        for i in range(1, GRAM):
            packed = packed << 8 | piece[i:piece.size - GRAM + 1 + i]
        middle = piece[GRAM // 2:GRAM // 2 + packed.size] != 32
        grams[:packed.size][middle] = packed[middle]
        yield first, grams, at[first:last] - at[first]
        first = last


def fit_languages(docs: DataFrame, profile: int = PROFILE) -> LanguageModel:
    """Learns the languages of `docs` (text, lang) from all their texts.

    A language's filter holds the n-grams that make up at least 1/`profile` of its text, so
    there are `profile` at most, and that are not over ten times as common elsewhere. Rows
    without text or lang are left out.
    """
    known = docs.where("text is not null and lang is not null").select("lang", "text")
    sizes = {r.lang: r.n for r in known.groupBy("lang").agg(F.count("*").alias("n")).collect()}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, size=COUNT_BYTES):
            langs = batch.column(0).dictionary_encode()
            for code, lang in enumerate(langs.dictionary):
                of_lang = batch.column(1).filter(pc.equal(langs.indices, code))
                found = [g[g >= 0] for _, g, _ in _grams(of_lang)]
                grams, n = np.unique(np.concatenate(found), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang.as_py()] * len(grams), pa.string()), pa.array(grams), pa.array(n)],
                    ["lang", "gram", "n"],
                )

    counts = known.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    # every n-gram above the share has a row here, and no language can have over `profile`
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    shares = (
        counts.join(F.broadcast(totals), "lang")
        .select("lang", "gram", (F.col("n") / F.col("total")).alias("share"))
        .where(F.col("share") >= 1 / profile).toPandas()
    )
    shares = shares[shares["share"] >= TYPICAL * shares.groupby("gram")["share"].transform("max")]
    languages = tuple(sorted(sizes, key=lambda k: (-sizes[k], k)))
    bits = next((b for b in (8, 16, 32) if len(languages) <= b), 64)
    slots = np.zeros((max(1, -(-len(languages) // bits)), SLOTS), f"u{bits // 8}")
    false_hits = np.zeros(len(languages))
    for i, lang in enumerate(languages):
        places = np.concatenate(_places(shares.loc[shares["lang"] == lang, "gram"].to_numpy(np.int64)))
        slots[i // bits, places] |= slots.dtype.type(1 << i % bits)
        false_hits[i] = (np.unique(places).size / SLOTS) ** 2
    return LanguageModel(languages, slots, false_hits)


def _places(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The two slots of each n-gram."""
    h = mixed(grams.astype(np.uint64))
    return (h & np.uint64(SLOTS - 1)).astype(np.int64), (h >> np.uint64(40) & np.uint64(SLOTS - 1)).astype(np.int64)


def _has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


def shares_of(texts: pa.Array, model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """For each text and language, the share of n-grams that the language contains; and their number.

    Filters also answer yes to some n-grams they never saw; that expected part is taken off.
    """
    out, size = np.zeros((len(texts), len(model.languages))), np.ones(len(texts), np.int64)
    bits = 8 * model.slots.itemsize
    for first, grams, starts in _grams(texts):
        valid = grams >= 0
        one, two = _places(grams)
        total = np.maximum(1, np.add.reduceat(valid, starts, dtype=np.int64))
        size[first:first + len(starts)] = total
        for row, slots in enumerate(model.slots):
            found = (slots[one] & slots[two]) * valid
            for i in range(row * bits, min(len(model.languages), (row + 1) * bits)):
                hits = np.add.reduceat(found >> slots.dtype.type(i % bits) & slots.dtype.type(1), starts, dtype=np.int64)
                rate = model.false_hits[i]
                out[first:first + len(starts), i] = np.clip((hits / total - rate) / (1 - rate), 0, 1)
    return out, size


def languages_of(texts: pa.Array, model: LanguageModel) -> tuple[list[str], np.ndarray]:
    """The language of each text and the share of its n-grams that the language contains."""
    shares = shares_of(texts, model)[0] if model.languages else np.zeros((len(texts), 1))
    best = shares.argmax(axis=1)
    score = shares[np.arange(len(best)), best]
    names = [(*model.languages, UNKNOWN)[i] for i in best]
    for i, text in enumerate(texts):
        if not _has_letter(text.as_py()):
            names[i], score[i] = UNKNOWN, 0.0
    return names, score


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred and score of every row of `docs` (doc_id, text), by whole texts.

    lang_pred is the language containing most of the text's n-grams and score their share;
    equal shares go to the language with more training texts. It is `und` with score 0 if the
    text is null or has no letter, or if no language was learned. Repeated rows are answered
    each; other columns are ignored.
    """
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            names, score = languages_of(batch.column("text"), model)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(names, pa.string()), pa.array(score)], ["doc_id", "lang_pred", "score"]
            )

    return docs.select("doc_id", "text").mapInArrow(predict, "doc_id long, lang_pred string, score double")


def fit_limits(docs: DataFrame) -> dict[str, float]:
    """The least share of n-grams with which a text counts as being in each language of `docs`.

    It is half the median share of the language's texts, which few wrongly labelled ones can't
    move. The texts are dealt into two halves, copies to the same one, and each half is measured
    with filters learned from the other.
    """
    known = docs.where("text is not null and lang is not null").select("lang", "text")

    def measured(part: DataFrame, model: LanguageModel) -> DataFrame:
        def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in blocks(batches):
                shares, _ = shares_of(batch.column("text"), model)
                own = _places_of(batch.column("lang"), model)
                share = np.where(own >= 0, np.column_stack([shares, np.zeros(len(own))])[np.arange(len(own)), own], 0)
                yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array(share)], ["lang", "share"])

        return part.mapInArrow(measure, "lang string, share double")

    half = F.xxhash64("text") % 2 == 0
    one, two = known.where(half), known.where(~half)
    shares = measured(one, fit_languages(two)).unionAll(measured(two, fit_languages(one)))
    return {r.lang: r.middle / 2 for r in shares.groupBy("lang").agg(F.percentile_approx("share", 0.5).alias("middle")).collect()}


def _places_of(langs: pa.Array, model: LanguageModel) -> np.ndarray:
    """Each lang's place in the model, -1 for null and unknown ones."""
    return pc.index_in(langs, pa.array(model.languages, langs.type)).fill_null(-1).to_numpy(zero_copy_only=False)


def keep_languages(docs: DataFrame, model: LanguageModel, limits: dict[str, float]) -> DataFrame:
    """The rows of `docs` (text, lang, ...) whose text is in some language, all columns kept.

    Texts that are null or have no letter go, and so do those that hold clearly less than the
    limit of n-grams both of the given lang and of the predicted one. "Clearly" leaves room for
    chance, so that short texts stay. The predicted lang replaces a null one, and a given one
    that the text clearly isn't in while it reaches the predicted one's limit. Without a learned
    language every text with a letter stays as it is. A model learned from some 100 texts of a
    language also knows the odd ones among them, so these stay.
    """
    least = np.array([*(limits.get(lang, 0.0) for lang in model.languages), 0.0])

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            texts, given = batch.column("text"), batch.column("lang")
            letters = np.array([_has_letter(text.as_py()) for text in texts], bool)
            if not model.languages:
                yield batch.filter(pa.array(letters))
                continue
            shares, size = shares_of(texts, model)
            rows, best, own = np.arange(len(texts)), shares.argmax(axis=1), _places_of(given, model)
            # Hoeffding's bound at one in a thousand; n-grams overlap, so only every fifth counts
            chance = np.sqrt(np.log(1000) / 2 * GRAM / size)
            score = shares[rows, best]
            in_best = score + chance >= least[best]
            in_own = (own >= 0) & (shares[rows, own] + chance >= least[own])
            wrong = (own >= 0) & ~in_own & (score >= least[best])
            new = wrong | (given.is_null().to_numpy(zero_copy_only=False) & (score > 0))
            predicted = pa.array(model.languages, given.type).take(pa.array(best))
            place = batch.schema.get_field_index("lang")
            found = pc.if_else(pa.array(new), predicted, given)
            yield batch.set_column(place, batch.schema.field(place), found).filter(pa.array(letters & (in_best | in_own)))

    return docs.mapInArrow(keep, docs.schema)
