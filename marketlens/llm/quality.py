"""Quality filter whose cutoffs follow each language and source.

Fixed cutoffs fit one kind of text and misjudge the next. Here every (language, source)
group gets quantile sketches of its own measures; a document is dropped when it lies far
outside its group's usual range. The sketches merge, so groups too small to judge by use
the sketch of their whole language, and that of all documents if the language is small too.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.storage import stored

BLANKS = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"


@dataclass(frozen=True)
class Fence:
    """Usual range of a measure: quartiles widened by `reach` times their distance.

    `least` stands in for a smaller distance, so that a group of nearly equal values does
    not reject slight differences.
    """

    measure: str
    least: float
    two_sided: bool = False
    reach: float = 3.0


FENCES = (
    Fence("symbol_share", least=0.02),
    Fence("repeated_line_share", least=0.15),
    Fence("repeated_word_share", least=0.15),
    Fence("mean_word_chars", least=0.5, two_sided=True),
)
SKETCH_SIZE = 1024
LEAST_GROUP = 200


def text_measures(docs: DataFrame) -> DataFrame:
    """Counts over the whole text of each row of `docs` (doc_id, text, lang, source).

    n_words, word_chars, n_symbols, n_lines (lines with a word), n_dup_lines (such lines
    equal to an earlier one) and n_repeat_words (words inside three-word windows that the
    text holds twice or more). Null and empty texts count as zero everywhere. Three-word
    windows are compared by 64-bit hash.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    no_grams = F.array().cast("array<struct<gram:bigint,at:int>>")
    return (
        docs.select("doc_id", "lang", "source", text.alias("text"))
        .withColumn("words", F.filter(F.split("text", BLANKS), lambda w: w != ""))
        .withColumn("lines", F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")))
        .select(
            "doc_id", "lang", "source",
            F.size("words").cast("long").alias("n_words"),
            F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
            F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
            F.size("lines").cast("long").alias("n_lines"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
            F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"),
        )
        .withColumn(
            "grams",
            F.when(
                F.size("hashes") >= 3,
                F.sort_array(F.transform(
                    F.sequence(F.lit(0), F.size("hashes") - 3),
                    lambda i: F.struct(
                        F.xxhash64(F.get("hashes", i), F.get("hashes", i + 1), F.get("hashes", i + 2)).alias("gram"),
                        i.alias("at"),
                    ),
                )),
            ).otherwise(no_grams),
        )
        .withColumn("n_repeat_words", _covered_words(_repeated_positions("grams")))
        .drop("hashes", "grams")
    )


def _repeated_positions(grams: str) -> Column:
    """Ascending positions of the windows that stand next to an equal one in sorted order."""
    repeated = F.filter(
        grams,
        lambda x, i: (F.get(grams, i - 1)["gram"] == x["gram"]) | (F.get(grams, i + 1)["gram"] == x["gram"]),
    )
    return F.sort_array(F.transform(repeated, lambda x: x["at"]))


def _covered_words(starts: Column) -> Column:
    """How many words three-word windows at these ascending positions cover."""
    return F.aggregate(
        starts,
        F.struct(F.lit(-3).alias("last"), F.lit(0).cast("long").alias("n")),
        lambda seen, at: F.struct(
            at.alias("last"), (seen["n"] + F.least(F.lit(3), at - seen["last"])).alias("n")
        ),
        lambda seen: seen["n"],
    )


def usual_ranges(measured: DataFrame, fences: tuple[Fence, ...] = FENCES,
                 least_group: int = LEAST_GROUP) -> DataFrame:
    """lang, source and, for each fence, the lowest and highest usual value (low_, high_).

    One row per (language, source), nulls being values of their own.
    """
    names = [f.measure for f in fences]
    groups = measured.groupBy("lang", "source").agg(
        F.count("*").alias("n"),
        *[F.kll_sketch_agg_double(m, F.lit(SKETCH_SIZE)).alias(m) for m in names],
    )
    merged = [F.kll_merge_agg_double(m).alias(f"wide_{m}") for m in names]
    languages = groups.groupBy(F.col("lang").alias("of_lang")).agg(F.sum("n").alias("n_lang"), *merged)
    total = languages.agg(*[F.kll_merge_agg_double(f"wide_{m}").alias(f"all_{m}") for m in names])
    joined = groups.join(languages, F.col("lang").eqNullSafe(F.col("of_lang"))).join(F.broadcast(total))

    out = [F.col("lang"), F.col("source")]
    for f in fences:
        sketch = (
            F.when(F.col("n") >= least_group, F.col(f.measure))
            .when(F.col("n_lang") >= least_group, F.col(f"wide_{f.measure}"))
            .otherwise(F.col(f"all_{f.measure}"))
        )
        low, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.75))
        slack = f.reach * F.greatest(high - low, F.lit(f.least))
        out.append((low - slack if f.two_sided else F.lit(float("-inf"))).alias(f"low_{f.measure}"))
        out.append((high + slack).alias(f"high_{f.measure}"))
    return joined.select(*out)


def adaptive_quality(docs: DataFrame, fences: tuple[Fence, ...] = FENCES) -> DataFrame:
    """One row per row of `docs` (doc_id, text, lang, source) with its counts and verdict.

    base_failed: fewer than 50 words, or more than half of the words repeat in three-word
    windows. kept: false if base_failed, else whether every measure lies in the usual range
    of the document's language and source. Ranges are learned from all documents that pass
    the base rule. Null text counts as empty and fails; null languages and sources form
    groups of their own; repeated rows stay; other columns are ignored.
    """
    n = F.col("n_words")
    failed = (n < 50) | (100 * F.col("n_repeat_words") > 50 * n)
    measured = stored(
        text_measures(docs).withColumn("base_failed", failed)
        .withColumn("symbol_share", F.try_divide("n_symbols", "word_chars"))
        .withColumn("repeated_line_share", F.try_divide("n_dup_lines", "n_lines"))
        .withColumn("repeated_word_share", F.try_divide("n_repeat_words", "n_words"))
        .withColumn("mean_word_chars", F.try_divide("word_chars", "n_words")),
        "text-measures",
    )
    ranges = stored(usual_ranges(measured.where(~F.col("base_failed")), fences), "usual-ranges")
    ranges = ranges.withColumnsRenamed({"lang": "of_lang", "source": "of_source"})
    usual = F.lit(True)
    for f in fences:
        usual &= F.col(f.measure).between(F.col(f"low_{f.measure}"), F.col(f"high_{f.measure}"))
    return measured.join(
        ranges,
        F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source")),
        "left",
    ).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & F.coalesce(usual, F.lit(False))).alias("kept"),
    )
