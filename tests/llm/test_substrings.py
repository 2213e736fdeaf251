import random
import re

from marketlens.llm.substrings import COVER, PERIOD, remove_repeats

SCHEMA = "doc_id long, text string, spans string, hash int"


def expected(rows):
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in rows}
    least = {}
    for i in sorted(words):
        for j in range(len(words[i]) - 49):
            least.setdefault(tuple(words[i][j:j + 50]), i)
    out = {}
    for i, w in words.items():
        gone = set()
        for j in range(len(w) - 49):
            if least[tuple(w[j:j + 50])] < i:
                gone |= set(range(j, j + 50))
        out[i] = (len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone))
    return out


def run(spark, rows):
    df = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], SCHEMA)
    return [(r.doc_id, (r.n_words, r.n_removed, r.kept)) for r in remove_repeats(df).collect()]


def test_every_distance_is_covered():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


def test_same_words_as_a_direct_search(spark):
    rng = random.Random(4)
    fresh = lambda n: [f"é{rng.randrange(9000)}" for _ in range(n)]
    passages = [fresh(n) for n in (49, 50, 51, 77, 200, 600)]
    texts = [None, "", " \n ", "few words", "few words"]
    for _ in range(120):
        text = fresh(rng.randrange(90))
        for p in rng.choices(passages, k=rng.randrange(4)):
            cut = rng.randrange(len(p) // 2) if rng.random() < 0.4 else 0
            text += p[cut:] + fresh(rng.randrange(60))
        texts.append(rng.choice([" ", "\n", "\t "]).join(text))
    texts += [texts[20], texts[20].replace(" ", "  "), "same " * 400, "same " * 300, "same " * 400]
    rows = list(enumerate(texts))
    rng.shuffle(rows)
    assert dict(run(spark, rows)) == expected(rows)


def test_odd_rows(spark):
    text = " ".join(map(str, range(60)))
    got = run(spark, [(None, text), (4, text), (4, text), (None, None)])
    assert sorted(got, key=str) == sorted([(None, (60, 0, text)), (4, (60, 0, text)), (4, (60, 0, text)), (None, (0, 0, ""))], key=str)
    assert run(spark, []) == []
