"""Turns a table of documents into packed training sequences.

Each stage reads what the one before has written: documents without a language go, one document
of each near-duplicate group stays, documents that repeat a benchmark go, secrets are taken out
of the texts, and the rest is packed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.decontamination import find_benchmark
from marketlens.llm.language import fit_languages, fit_limits, keep_languages
from marketlens.llm.near_duplicates import near_duplicates
from marketlens.llm.packing import pack_documents
from marketlens.llm.secrets import learn_from_rules, redact_secrets
from marketlens.llm.storage import broadcast_if_small, share_library, stored

BROADCAST_IDS = 1_000_000


def _without(docs: DataFrame, doc_ids: DataFrame) -> DataFrame:
    """`docs` without the rows whose doc_id is in `doc_ids`; rows without doc_id stay."""
    gone = broadcast_if_small(stored(doc_ids.distinct(), "dropped-documents"), BROADCAST_IDS)
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns)


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in some language. Those without a lang or with a wrong one get the predicted one.

    Texts that are null, have no letter or resemble no language of the table go.
    """
    return keep_languages(docs, fit_languages(docs), fit_limits(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, that with the smallest doc_id."""
    return _without(docs, near_duplicates(docs).where("not kept").select("doc_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no text of the benchmark table."""
    return _without(docs, find_benchmark(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")).select("doc_id"))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets replaced in their texts and n_chars counted anew."""
    size = F.coalesce(F.length("text").cast("long"), F.col("n_chars"))
    return redact_secrets(docs, learn_from_rules(docs)).withColumn("n_chars", size)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens in sequences of 2048."""
    return pack_documents(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("language", identify_language),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("secrets", remove_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The result of all stages over the documents table of `sf_dir`."""
    share_library(spark)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
