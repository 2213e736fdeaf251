import hashlib
import random

from marketlens.llm.merkle import verify_rows

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, arrived string, tree string, place int"
FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]


def digest(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def leaf(values):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def tree(leaves):
    """The root over the leaves, and each leaf's siblings as (before, after) level by level."""
    proofs, nodes, owners = [[] for _ in leaves], list(leaves), [[i] for i in range(len(leaves))]
    while len(nodes) > 1:
        above, owned = [], []
        for i in range(0, len(nodes), 8):
            run = nodes[i:i + 8]
            for j in range(len(run)):
                for x in owners[i + j]:
                    proofs[x].append((run[:j], run[j + 1:]))
            above.append(digest(*run))
            owned.append(sum(owners[i:i + 8], []))
        nodes, owners = above, owned
    return nodes[0], proofs


def expected(rows):
    first = lambda x: (x is not None, x)
    groups = sorted({r[2] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    members = [sorted((r for r in rows if r[2] == g), key=lambda r: (first(r[0]), leaf(r[:5]))) for g in groups]
    trees = [tree([leaf(r[:5]) for r in m]) for m in members]
    root, upper = tree([t[0] for t in trees])
    out = []
    for m, (subroot, proofs), top in zip(members, trees, upper, strict=True):
        for r, proof in zip(m, proofs, strict=True):
            own = leaf([*r[:4], r[5]])
            for before, after in proof + top:
                own = digest(*before, own, *after)
            flat = [x for before, after in proof + top for x in before + after]
            out.append((r[0], leaf(r[:5]), subroot, root, digest(*flat), own, own == root))
    return sorted(out, key=str)


def run(spark, rows):
    df = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(3)
    return sorted(map(tuple, verify_rows(df, FIELDS, {"text": "arrived"}).collect()), key=str)


def test_same_tree_as_a_direct_build(spark):
    rng = random.Random(5)
    sizes = {"en": 600, "de": 65, None: 8, "é": 9, "fr": 1, "": 2, "a": 1, "b": 1, "c": 1, "d": 1}
    ids = rng.sample(range(10**6), sum(sizes.values()))
    rows = []
    for lang, n in sizes.items():
        for _ in range(n):
            text = rng.choice([None, "", "Été ß", "A" * 50_000, f"Text {rng.random()}"])
            arrived = text.lower() if text and rng.random() < 0.3 else text
            rows.append((ids.pop(), rng.choice([None, "src"]), lang, rng.choice([None, 7]), text, arrived))
    got = run(spark, rows)
    assert got == expected(rows)
    assert {r[-1] for r in got} == {True, False}


def test_odd_rows(spark):
    same = (3, "s", "en", 1, "a", "a")
    rows = [same] * 12 + [(None, None, None, None, None, None)] * 2 + [(None, "s", "en", 1, "b", "B"), (4, "s", "en", 1, "b", "b")]
    assert run(spark, rows) == expected(rows)
    assert run(spark, [same]) == expected([same])
    assert run(spark, []) == []
