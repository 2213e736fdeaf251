import re
from collections import Counter

import pytest

from marketlens.llm.quality import adaptive_quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, words int, lines string"


def expected_counts(text):
    text = text or ""
    words = WORD.findall(text)
    grams = Counter(zip(words, words[1:], words[2:]))
    covered = set()
    for i in range(len(words) - 2):
        if grams[tuple(words[i:i + 3])] > 1:
            covered |= {i, i + 1, i + 2}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(covered))


def run(spark, rows):
    df = spark.createDataFrame([(i, t, lang, src, 1, "x") for i, t, lang, src in rows], SCHEMA)
    return {r.doc_id: r for r in adaptive_quality(df).collect()}


def test_counts_match_a_direct_count(spark):
    texts = [None, "", "  \n\t ", "a b c a b c", "a a a a a", "x\ny\nx\n \n x\nx", "é#ü <b>|& 日本 語",
             "a\x0bb\x0cc d e", "w " * 5000, " ".join(f"w{i % 700}" for i in range(9000))]
    got = run(spark, [(i, t, None, None) for i, t in enumerate(texts)])
    for i, t in enumerate(texts):
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected_counts(t)
        n = r.n_words
        assert r.base_failed == (n < 50 or 100 * r.n_repeat_words > 50 * n)


def test_cutoffs_follow_the_group(spark):
    def prose(seed, mark=""):
        return " ".join(f"word{(i * 7 + seed) % 997}{mark}" for i in range(80))

    rows = [(i, prose(i), "en", "plain") for i in range(300)]
    rows += [(1000 + i, prose(i, "|"), "en", "tables") for i in range(300)]
    rows += [(5000, prose(5, "|"), "en", "plain"), (5001, prose(5), None, None)]
    got = run(spark, rows)
    assert all(got[i].kept for i in range(300))
    assert all(got[1000 + i].kept for i in range(300))
    assert not got[5000].kept
    assert got[5001].kept


@pytest.mark.parametrize("rows", [[], [(None, None, None, None), (1, "one", "en", None), (1, "one", "en", None)]])
def test_empty_and_odd_rows(spark, rows):
    df = spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA)
    out = adaptive_quality(df).collect()
    assert len(out) == len(rows)
    assert not any(r.kept for r in out)
