import random

from marketlens.llm.language import fit_languages, fit_limits, keep_languages, predict_languages

SCHEMA = "doc_id long, text string, lang string, score string"
SYLLABLES = {"aa": "the ing ou sh er th ea".split(), "bb": "ung sch keit ü ä ß ein".split(), "cc": "ção ão nh lh os ar".split()}


def prose(lang, n, rng):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(n))


def frame(spark, rows):
    return spark.createDataFrame([(i, t, lang, "x") for i, t, lang in rows], SCHEMA)


def test_held_out_texts_and_odd_ones(spark):
    rng = random.Random(5)
    train = [(i, prose(k, 60, rng), k) for i, k in enumerate(["aa", "bb", "cc"] * 100)]
    model = fit_languages(frame(spark, train + [(900, None, "aa"), (901, "x", None), (902, "", "bb")]))
    held = [(i, prose(k, 30, rng), k) for i, k in enumerate(["aa", "bb", "cc"] * 30)]
    odd = [(100, None, "aa"), (101, "", None), (102, "12 $%\n", None), (103, "日本", None), (104, "a", None),
           (105, prose("bb", 200_000, rng), None), (None, prose("aa", 9, rng), None)]
    got = {r.doc_id: r for r in predict_languages(frame(spark, held + odd), model).collect()}
    assert all(got[i].lang_pred == k for i, _, k in held)
    assert [got[i].lang_pred for i in (100, 101, 102)] == ["und"] * 3
    assert got[103].lang_pred in SYLLABLES and got[104].lang_pred in SYLLABLES
    assert got[105].lang_pred == "bb" and got[None].lang_pred == "aa"
    assert all(0 <= r.score <= 1 for r in got.values())


def test_nothing_learned(spark):
    model = fit_languages(frame(spark, []))
    assert predict_languages(frame(spark, [(1, "word", "en")]), model).collect()[0].lang_pred == "und"
    assert predict_languages(frame(spark, []), model).collect() == []


def test_more_languages_than_one_slot_holds(spark):
    rng = random.Random(2)
    words = {f"l{i}": ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(30)] for i in range(70)}
    rows = [(i, " ".join(rng.choices(w, k=50)), k) for i, (k, w) in enumerate(list(words.items()) * 3)]
    got = predict_languages(frame(spark, rows), fit_languages(frame(spark, rows))).collect()
    expected = {i: k for i, _, k in rows}
    assert all(r.lang_pred == expected[r.doc_id] for r in got)


def test_table_without_any_lang_is_kept(spark):
    docs = frame(spark, [(1, "some words", None), (2, "日本", None), (3, "12 — 3", None), (4, None, None)])
    got = keep_languages(docs, fit_languages(docs), fit_limits(docs)).collect()
    assert sorted((r.doc_id, r.text, r.lang) for r in got) == [(1, "some words", None), (2, "日本", None)]


def test_punctuation_beyond_ascii_is_no_language(spark):
    rng = random.Random(3)
    rows = [(i, prose("aa", 40, rng).replace(" ", " — "), "aa") for i in range(20)]
    model = fit_languages(frame(spark, rows))
    got = predict_languages(frame(spark, [(1, " — " * 9, None), (2, "“ — ” • —", None), (3, " — " * 9 + "the", None)]), model)
    assert {r.doc_id: (r.lang_pred, r.score > 0) for r in got.collect()} == {1: ("und", False), 2: ("und", False), 3: ("aa", True)}


def test_foreign_texts_go_and_wrong_langs_are_corrected(spark):
    rng = random.Random(8)
    rows = [(i, prose(k, 200, rng), k) for i, k in enumerate(["aa", "bb", "cc"] * 60)]
    foreign = " ".join("".join(rng.choices(["wz", "kx", "jy", "vq", "pf"], k=3)) for _ in range(300))
    odd = [(1000, foreign, "aa"), (1001, foreign, None), (1002, prose("bb", 200, rng), "aa"), (1003, prose("cc", 200, rng), None),
           (1004, "kxwz", "bb"), (1005, "kxwz", None)]
    train = frame(spark, rows)
    got = {r.doc_id: r.lang for r in keep_languages(frame(spark, rows + odd), fit_languages(train), fit_limits(train)).collect()}
    assert got == {i: k for i, _, k in rows} | {1002: "bb", 1003: "cc", 1004: "bb", 1005: got[1005]}


def test_limits_come_from_all_texts(spark):
    rng, letters = random.Random(6), "abcdefghijklmnopqrstuvwxyz"
    rows = []
    for lang in "abcdefgh":  # of each, one text more is in the language than not
        known = [" ".join(prose("aa", 1, rng) for _ in range(8)) for _ in range(2201)]
        rows += [(0, text, lang) for text in known + ["".join(rng.choices(letters, k=40)) for _ in range(2200)]]
    limits = fit_limits(frame(spark, rows))
    assert len(limits) == 8 and min(limits.values()) > 0.25
