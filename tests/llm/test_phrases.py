import random
import re
from collections import Counter

import numpy as np

from marketlens.llm import phrases as P
from marketlens.llm.tries import PhraseTrie


def expected(rows, least, longest=5, top=2000):
    fold = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    n, f = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(fold)):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            for size in range(1, longest + 1):
                for i in range(len(words) - size + 1):
                    f[lang, tuple(words[i:i + size])] += 1
    candidates = {x: a for x, a in f.items() if len(x[1]) > 1 and a >= least}
    inside = set()
    for (lang, w), a in candidates.items():
        for size in range(2, len(w)):
            for i in range(len(w) - size + 1):
                if a >= f[lang, w[i:i + size]]:
                    inside.add((lang, w[i:i + size]))
    out = {}
    for (lang, w), a in candidates.items():
        if (lang, w) in inside:
            continue
        cuts = [(1000 * a * n[lang] // (f[lang, w[:k]] * f[lang, w[k:]]), k) for k in range(1, len(w))]
        score, k = min(cuts)
        row = (-score, -a, " ".join(w).encode(), f[lang, w[:k]], f[lang, w[k:]])
        out.setdefault(lang, []).append(row)
    return {
        (lang, i, p.decode(), -a, left, right, n[lang], -s)
        for lang, found in out.items() for i, (s, a, p, left, right) in enumerate(sorted(found)[:top], 1)
    }


def run(spark, rows, **limits):
    df = spark.createDataFrame([(*r, "x", 1) for r in rows], "lang string, text string, phrase string, n int").repartition(3)
    found = [tuple(r) for r in P.mine_phrases(df, **limits).collect()]
    assert len(found) == len(set(found))
    return set(found)


def test_same_as_direct_counts(spark, monkeypatch):
    monkeypatch.setattr(P, "TRIE_PHRASES", 150)
    rng = random.Random(3)
    vocabulary = ["the", "The", "of", "São", "são", "a", "a", "b-c", " x", "d", "e", "f"]
    idioms = ["once upon a time", "a a a", "kick the bucket now then", "New York"]
    rows = [(None, None), ("en", ""), ("en", " .,; \n"), ("und", "new york"), ("en", "x" * 100_000)]
    for _ in range(300):
        text = [rng.choice(idioms if rng.random() < 0.15 else vocabulary) + rng.choice(["", "", "", ".", ",", " \t", "\r\n"]) for _ in range(rng.randrange(60))]
        rows.append((rng.choice(["en", "en", "pt", None, ""]), " ".join(text)))
    rows += rows[:40]
    assert run(spark, rows, least=8) == expected(rows, 8)
    assert run(spark, rows, least=20, longest=3, top=5) == expected(rows, 20, 3, 5)


def test_nothing_frequent(spark):
    assert run(spark, []) == set()
    assert run(spark, [("en", "a few words"), (None, None)]) == set()


def test_score_of_very_large_counts(spark):
    a, left, right, n = 3 * 10**11 + 7, 5 * 10**11 + 1, 9 * 10**13 + 3, 10**17 + 9
    phrases = spark.createDataFrame([(1, "en", a, [2], [3])], "key long, lang string, a long, firsts array<long>, rests array<long>")
    counts = spark.createDataFrame([(2, left), (3, right)], "key long, n long")
    totals = spark.createDataFrame([("en", n)], "lang string, n long")
    assert [tuple(r) for r in P._scored(phrases, counts, totals).collect()] == [(1, left, right, n, 1000 * a * n // (left * right))]


def test_trie_counts_all_phrases():
    rng = np.random.default_rng(1)
    text = rng.integers(1, 40, 5000).astype(np.uint64)
    piece = np.cumsum(rng.random(5000) < 0.1)
    found = {}
    for i in range(5000):
        for size in range(1, 5):
            if i + size <= 5000 and piece[i] == piece[i + size - 1]:
                phrase = tuple(text[i:i + size].tolist())
                found[phrase] = found.get(phrase, 0) + 1
    chosen = [p for p in found if len(p) > 1 and sum(p) % 3]
    table = np.array([[*p, *[0] * (4 - len(p))] for p in chosen], np.uint64)
    trie = PhraseTrie(table, np.arange(len(chosen)))
    counts = trie.count(text, piece)
    at = np.flatnonzero(trie.accepts)
    assert {chosen[i]: n for i, n in zip(trie.name[at], counts[at])} == {p: found[p] for p in chosen}
