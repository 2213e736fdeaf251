import random
import re

import pytest

from marketlens.llm.components import components
from marketlens.llm.near_duplicates import least_matches, near_duplicates

SCHEMA = "doc_id long, text string, node long, component string"


def expected(rows, size):
    """component of each doc_id by comparing all pairs."""
    sets = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))
        sets[i] = {tuple(words[j:j + size]) for j in range(max(1, len(words) - size + 1))} if words else set()
    least = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 80 * len(sets[a] | sets[b]) and least[a] < least[b]:
                    least[b], changed = least[a], True
    return {i: (len(sets[i]), least[i]) for i in sets}


def near_copies(rng, groups, copies):
    rows = []
    for _ in range(groups):
        text = [f"w{rng.randrange(5000)}" for _ in range(rng.randint(5, 200))]
        for _ in range(copies):
            copy = list(text)
            for _ in range(rng.randrange(1 + len(copy) // 25)):
                copy[rng.randrange(len(copy))] = f"x{rng.randrange(5000)}"
            rows.append(" ".join(copy))
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("size", [4, 5])
def test_same_groups_as_all_pairs(spark, size):
    texts = near_copies(random.Random(size), 12, 14) + [None, "", " \n", "one", "One", "one two", "two one", "É a", "é a",
                                                        "a b c d", "A B C D e", "z " * 9000, "z " * 8000]
    rows = list(enumerate(texts))
    df = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], SCHEMA)
    got = {r.doc_id: r for r in near_duplicates(df, size).collect()}
    assert {i: (r.n_shingles, r.component_id) for i, r in got.items()} == expected(rows, size)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got.values())


def test_odd_rows(spark):
    df = spark.createDataFrame([(None, "a b c d e f", 1, "x"), (5, "a b c d e f", 1, "x"), (5, "a b c d e f", 1, "x"),
                                (None, "only here", 1, "x"), (None, None, 1, "x")], SCHEMA)
    got = sorted(((r.doc_id or 0), (r.component_id or 0), r.kept) for r in near_duplicates(df).collect())
    assert got == [(0, 0, True), (0, 0, True), (0, 5, False), (5, 5, True), (5, 5, True)]
    assert near_duplicates(df.limit(0)).collect() == []


def test_components_of_chains_and_stars(spark):
    rng = random.Random(3)
    chain = list(range(100, 160))
    rng.shuffle(chain)
    links = list(zip(chain, chain[1:])) + [(7, i) for i in range(200, 240)] + [(1, 2), (2, 1), (3, 3)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 100 for i in range(100, 160)}, **{i: 7 for i in [7, *range(200, 240)]}, 1: 1, 2: 1}


def test_pairs_at_the_limit_are_rarely_given_up():
    rng = random.Random(1)
    needed = least_matches(0.8, 1e-3)
    lost = 0
    for _ in range(3000):
        matches = 0
        for least in needed:
            matches += sum(rng.random() < 0.8 for _ in range(32))
            if matches < least:
                lost += 1
                break
    assert lost <= 30
