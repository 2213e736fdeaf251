import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(rng, n=120):
    return " ".join("".join(rng.choices("abcdeghilmnoprstu", k=rng.randint(2, 8))) for _ in range(n))


@pytest.fixture()
def folder(spark, scratch):
    """Tables with one case of each kind; the credential is made up for the test."""
    rng = random.Random(1)
    item = prose(rng, 20)
    texts = [prose(rng) for _ in range(30)]
    texts[10] = texts[2] + " more"
    texts[11] = f"{prose(rng)} {item} {prose(rng)}"
    texts[12] += ' password = "kX93mQ0aLw8ZrT5y" end'
    texts[13:16] = [None, "12 345 !", "One short text."]
    rows = [(i, t, "xx" if i % 2 else None, None, len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    return scratch, texts


def test_each_decision_takes_effect(spark, folder):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    root, texts = folder
    docs = spark.read.parquet(f"{root}/documents.parquet")
    columns = docs.columns
    seen = set(range(30))
    for (name, stage), gone in zip(corpus_pipeline.STAGES[:-1], [{13, 14}, {10}, {11}, set()], strict=True):
        docs = stage(spark, docs, root)
        assert docs.columns == columns, name
        docs = docs.cache()
        seen -= gone
        assert {r.doc_id for r in docs.collect()} == seen, name
    kept = {r.doc_id: r for r in docs.collect()}
    assert "kX93mQ0aLw8ZrT5y" not in kept[12].text and kept[12].n_chars == len(kept[12].text)
    assert all(r.text == texts[i] and r.lang == "xx" for i, r in kept.items() if i != 12)

    ids = {}
    for r in corpus_pipeline.run(spark, root).collect():
        ids.setdefault(r.doc_id, {})[r.start] = np.frombuffer(r.ids, "<u4").tolist()
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert {i: plain.decode(sum((p[s] for s in sorted(p)), [])[:-1]) for i, p in ids.items()} == {i: r.text for i, r in kept.items()}


def test_empty_table(spark, scratch):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
