import random

from marketlens.llm.decontamination import find_benchmark

DOCS = "doc_id long, text string, item_id long, start string"
ITEMS = "item_id long, text string, doc_id long"


def fewest_edits(item, text):
    """Edits from the item to its nearest passage of the text, by the full table."""
    row = [0] * (len(text) + 1)
    for i, c in enumerate(item, 1):
        new = [i]
        for j, d in enumerate(text, 1):
            new.append(min(row[j - 1] + (c != d), row[j] + 1, new[-1] + 1))
        row = new
    return min(row)


def changed(rng, text, edits):
    text = list(text)
    for _ in range(edits):
        i = rng.randrange(len(text))
        rng.choice([lambda: text.pop(i), lambda: text.insert(i, "q"), lambda: text.__setitem__(i, "z")])()
    return "".join(text)


def run(spark, docs, items):
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in docs], DOCS)
    items = spark.createDataFrame([(i, t, 1) for i, t in items], ITEMS)
    return find_benchmark(docs, items).collect()


def test_same_documents_as_full_alignment(spark):
    rng = random.Random(8)
    word = lambda: "".join(rng.choices("abcdeéf", k=rng.randint(1, 7)))
    prose = lambda n: " ".join(word() for _ in range(n))
    items = [(i, prose(rng.randint(5, 40))) for i in range(12)]
    docs = []
    for i in range(50):
        item = rng.choice(items)[1]
        inside = changed(rng, item, rng.randrange(2 + len(item) // 12)) if i % 4 else ""
        docs.append((i, prose(rng.randrange(20)) + inside[rng.choice([0, 0, 30]):] + prose(rng.randrange(20))))
    got = {}
    for r in run(spark, docs, items):
        got.setdefault((r.doc_id, r.item_id), []).append(r)
    partly = 0
    for i, text in docs:
        for j, item in items:
            edits, last = fewest_edits(item, text), len(item) - 100
            if edits <= min(int(len(item) * 0.05), (len(item) - 10) // 10):
                assert any(r.edits == edits == fewest_edits(item, text[r.start:r.end]) for r in got[i, j])
            else:  # then a segment of 100 characters has to be there
                part = last > 0 and any(fewest_edits(item[k:k + 100], text) <= 5 for k in [*range(0, last, 50), last])
                assert ((i, j) in got) == part
                partly += part
    assert partly > 2


def test_case_blanks_and_repeats(spark):
    item = "What is the answer to this question?"
    got = run(spark, [(1, f"🙂 {item.upper()}\n{item}"), (2, item.replace(" ", "\n"))], [(5, item)])
    assert sorted((r.doc_id, r.start, r.end, r.edits) for r in got) == [(1, 2, 38, 0), (1, 39, 75, 0), (2, 0, 36, 0)]


def test_odd_rows(spark):
    item = "a text of some length"
    docs = [(None, item), (1, None), (2, ""), (3, "short"), (4, item), (4, item), (5, "x" * 100_000 + item)]
    got = run(spark, docs, [(1, None), (2, ""), (3, "short"), (None, item), (9, item)])
    assert sorted((r.doc_id or 0, r.item_id or 0) for r in got) == [(0, 0), (0, 9), (4, 0), (4, 0), (4, 9), (4, 9), (5, 0), (5, 9)]
    assert run(spark, [], [(1, item)]) == [] and run(spark, [(1, item)], []) == []


def test_parts_of_long_items(spark):
    rng = random.Random(5)
    prose = lambda n: " ".join("".join(rng.choices("abcdefghiklmnoprstu", k=rng.randint(2, 8))) for _ in range(n))
    item, other = prose(300), prose(300)
    docs = [(1, f"{other[:90]}#{item[420:900]}#{other[:50]}"), (2, other[:60] + "#" + item[:160]), (3, item[-200:]), (4, f"# {item} #"),
            (5, prose(5) + item[500:540]), (6, "#" * 30 + item[200:400] + "q" + item[400:600])]
    got = {}
    for r in run(spark, docs, [(7, item)]):
        got.setdefault(r.doc_id, []).append((r.start, r.end, r.edits))
    assert sorted(got) == [1, 2, 3, 4, 6] and all(len(x) == 1 for x in got.values())
    (a, b, edits), = got[1]
    assert 91 <= a <= 141 and 521 <= b <= 571 and edits <= 10
    assert got[4] == [(2, 2 + len(item), 0)] and got[3][0][1] == 200
    (a, b, edits), = got[6]
    assert a <= 80 and b >= 381 and 1 <= edits <= 10


def test_part_of_a_medium_item(spark):
    rng = random.Random(6)
    item = "".join(rng.choices("abcdefghij ", k=240))
    (r,) = run(spark, [(1, "#" * 20 + item[:200])], [(7, item)])
    assert (r.start, r.end, r.edits) == (20, 220, 0)


def test_a_large_benchmark_is_searched_slice_by_slice(spark, monkeypatch):
    monkeypatch.setattr("marketlens.llm.decontamination.ITEM_CHARS", 50)
    items = [(i, f"text number {i} of a benchmark") for i in range(4)]
    assert sorted((r.doc_id, r.item_id) for r in run(spark, items, items) if not r.edits) == [(i, i) for i in range(4)]
