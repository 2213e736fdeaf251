import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from marketlens.llm.packing import END_ID, cut_lengths, pack_documents

SCHEMA = "doc_id long, text string, ids string, start int"


@pytest.fixture(scope="module")
def folder():
    return os.environ.get("TOKENIZER_DIR") or pytest.skip("TOKENIZER_DIR is not set")


def test_round_trip_and_layout(spark, folder):
    plain = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    texts = [None, "", " ", "one", "a b  c\n\nd", "é è x  　y", "say <|endoftext|> now",
             "don't we'll 12 3!", "x" * 9000, "word " * 7000, " " * 5000 + "end"]
    texts += [f"text {i} " * (i * 7 % 400) for i in range(300)]
    df = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA)
    docs, sequences = defaultdict(dict), defaultdict(dict)
    for r in pack_documents(df, folder).collect():
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length > 0
        docs[r.doc_id][r.start] = ids
        sequences[r.sequence_id][r.offset] = r.length
    for i, t in enumerate(texts):
        whole = plain.encode(t or "", add_special_tokens=False).ids + [END_ID]
        assert sum((docs[i][s] for s in sorted(docs[i])), []) == whole
    padded = total = 0
    for pieces in sequences.values():
        at = 0
        for offset in sorted(pieces):
            assert offset == at
            at += pieces[offset]
        assert at <= 2048
        total += at
        padded += 0 if at & (at - 1) == 0 else 2048 - at
    assert padded <= 0.01 * total


def test_repeated_rows_and_null_ids(spark, folder):
    df = spark.createDataFrame([(None, "a b", "x", 1), (3, "a", "x", 1), (3, "a", "x", 1)], SCHEMA)
    got = Counter(r.doc_id for r in pack_documents(df, folder).collect() if r.start == 0)
    assert got == {None: 1, 3: 2}
    assert pack_documents(df.limit(0), folder).count() == 0


def test_every_length_is_cut_into_shares_that_fit():
    for n in range(1, 5000):
        cuts = list(cut_lengths(n))
        assert sum(length for length, _ in cuts) == n
        assert all(length * k <= 2048 for length, k in cuts)
