"""The text jobs over a folder of tables, one function of (spark, root) each."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.decontamination import find_benchmark
from marketlens.llm.language import fit_languages, predict_languages
from marketlens.llm.language_model import backoff_scores
from marketlens.llm.near_duplicates import near_duplicates
from marketlens.llm.packing import pack_documents
from marketlens.llm.phrases import mine_phrases
from marketlens.llm.quality import adaptive_quality
from marketlens.llm.secrets import find_secrets, learn_from_rules
from marketlens.llm.sharding import assign_shards
from marketlens.llm.storage import share_library
from marketlens.llm.substrings import remove_repeats, text_digest
from marketlens.llm.urls import ListRule, judge_urls
from marketlens.llm.warc import normalise_archives, read_records, write_archives

URL_RULES = (
    ListRule("block", "net"), ListRule("allow", "example.net", "/en/"),
    ListRule("block", "example.com", "/de/"), ListRule("allow", "org", "/fr/"),
)


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    share_library(spark)
    return spark.read.parquet(f"{root}/{name}.parquet")


def _page_id(uri: str) -> Column:
    return F.regexp_extract(uri, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Text counts of every document and whether the adaptive quality filter keeps it."""
    return adaptive_quality(_table(spark, root, "documents"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of every document lies in the packed training sequences."""
    pieces = pack_documents(_table(spark, root, "documents"), os.environ["TOKENIZER_DIR"])
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """The size-bounded shard of every document."""
    return assign_shards(_table(spark, root, "documents"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page as its record in the normalised WARC archives states it."""
    records = read_records(normalise_archives(write_archives(_table(spark, root, "pages"))))
    return records.select(
        _page_id("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        _page_id("refers_to").alias("refers_to"),
    )


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every document, learned from three quarters of them."""
    docs = _table(spark, root, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = fit_languages(docs.where(~held_out))
    return predict_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every document, by four-word shingles."""
    return near_duplicates(_table(spark, root, "documents"), words=4)


def unrepeated_texts(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without the long passages of earlier ones."""
    left = remove_repeats(_table(spark, root, "documents"), output=text_digest)
    return left.withColumnRenamed("kept", "kept_sha256")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every passage of a document that repeats a benchmark text."""
    return find_benchmark(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Passwords, keys and tokens in every document."""
    docs = _table(spark, root, "documents")
    return find_secrets(docs, learn_from_rules(docs))


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """How usual every document's wording is, by word pairs of the whole table."""
    return backoff_scores(_table(spark, root, "documents"))


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The phrases of each language whose words attract each other most."""
    return mine_phrases(_table(spark, root, "documents"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's URL is blocked, by a list of hosts and paths and by rules learned from it."""
    return judge_urls(_table(spark, root, "pages"), URL_RULES)
