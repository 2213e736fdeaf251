import random
import re
from collections import Counter
from math import isclose, log

from marketlens.llm.language_model import backoff_scores

SCHEMA = "doc_id long, text string, word string, n int"


def expected(texts):
    split = [re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()) for t in texts]
    words, pairs = Counter(w for t in split for w in t), Counter(p for t in split for p in zip(t, t[1:]))
    total = sum(words.values())
    out = []
    for t in split:
        score = log(words[t[0]] / total) if t else 0.0
        for a, b in zip(t, t[1:]):
            score += log(pairs[a, b] / words[a]) if pairs[a, b] > 1 else log(0.4 * words[b] / total)
        out.append((len(t), score))
    return out


def test_scores_match_direct_counts(spark):
    rng = random.Random(3)
    texts = [" ".join(rng.choices(["A", "b", "c", "é", "dd"] + [f"w{i}" for i in range(60)], k=rng.randrange(40))) for _ in range(80)]
    texts += [None, "", " \n", "One", texts[0], "a b " * 20_000]
    df = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA)
    got = {r.doc_id: r for r in backoff_scores(df).collect()}
    for i, (n, score) in enumerate(expected(texts)):
        assert got[i].n_words == n and isclose(got[i].log_score, score, abs_tol=1e-6), i
        assert (got[i].mean_log_score is None) == (n == 0)


def test_odd_rows(spark):
    df = spark.createDataFrame([(None, "a b", "x", 1), (3, "a b", "x", 1), (3, "a b", "x", 1)], SCHEMA)
    assert len(backoff_scores(df).collect()) == 3
    assert backoff_scores(df.limit(0)).collect() == []


def test_blocks_add_up_and_texts_are_shuffled_once(spark, capsys):
    rng = random.Random(4)
    texts = [" ".join(rng.choices([f"w{i}" for i in range(90)], k=rng.randrange(30))) for _ in range(300)]
    scores = backoff_scores(spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA), block_words=500)
    got = {r.doc_id: (r.n_words, round(r.log_score, 6)) for r in scores.collect()}
    assert got == {i: (n, round(score, 6)) for i, (n, score) in enumerate(expected(texts))}
    scores.explain()
    plan = capsys.readouterr().out.split("== Initial Plan ==")[0]
    assert "ReusedExchange" in plan and "SortMergeJoin" not in plan
