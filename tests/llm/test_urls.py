import random
import re
from itertools import combinations

from marketlens.llm.urls import ListRule, judge_urls, learn_rules, url_tokens
from pyspark.sql import functions as F

RULES = [ListRule("block", "net"), ListRule("allow", "example.net", "/en/"), ListRule("block", "example.com", "/de/"), ListRule("allow", "org", "/fr/")]
SCHEMA = "page_id long, url string, host string, tokens int"


def listed(url):
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (m[1].translate({i: i + 32 for i in range(65, 91)}), m[2]) if m else ("", "")
    fits = [r for r in RULES if ("." + host).endswith("." + r.host) and path.startswith(r.path)]
    best = max(fits, key=lambda r: len(r.name), default=None)
    return host, path, best and best.name, best and best.verdict


def tokens(host, path):
    return {f"h:{x}" for x in re.split(r"[.:@]", host) if x} | {f"p:{x}" for x in re.split(r"[/._+=&;,-]", path) if x}


def expected(rows, support, confidence):
    """Verdicts by all token combinations of the listed URLs."""
    known = [(tokens(h, p), v == "block") for h, p, r, v in (listed(u) for _, u in rows) if r]
    counts = {}
    for found, blocked in known:
        for size in range(1, len(found) + 1):
            for combination in combinations(sorted(found), size):
                n = counts.setdefault(frozenset(combination), [0, 0])
                n[0] += 1
                n[1] += blocked
    rules = [x for x, (n, hits) in counts.items() if hits >= support * len(known) and hits >= confidence * n]
    rules = [x for x in rules if not any(x < y and counts[x] == counts[y] for y in rules)]
    out = []
    for page_id, url in rows:
        host, path, rule, verdict = listed(url)
        hit = any(r <= tokens(host, path) for r in rules)
        out.append((page_id, host, path, rule, verdict or ("block" if hit else "allow")))
    return sorted(out, key=str)


def run(spark, rows, **limits):
    df = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    judged = judge_urls(df, RULES, **limits)
    return sorted((tuple(r)[:5] for r in judged.collect()), key=str)


def test_same_as_all_combinations(spark):
    rng = random.Random(9)
    rows = [
        (1, "http://net"), (2, "http://NET/"), (3, "http://a.example.net/en/x://y"), (4, "http://example.net/en"), (5, "x://planet/"),
        (6, "HTTP://A.Example.Com/de/?a=/b"), (7, "ftp://example.com#/de/"), (8, "no host/net/"), (9, ""), (None, None), (10, "http://x.net:80/en/"),
        (11, "http://é.org/fr/ü"), (12, "https://example.com/" + "a/" * 30_000), (12, "http://net"),
    ]
    for i in range(400):
        host = ".".join([rng.choice(["casino", "blog", "m", "shop"]), rng.choice(["alpha", "beta"]), rng.choice(["net", "com", "org"])])
        host = host.replace("alpha", "example") if rng.random() < 0.5 else host
        rows.append((i, f"https://{host}/{rng.choice(['en', 'de', 'fr'])}/{rng.randrange(5)}.html"))
    got = run(spark, rows, support=0.02, confidence=0.8)
    assert got == expected(rows, 0.02, 0.8)
    assert {r[4] for r in got if r[3] is None} == {"allow", "block"}


def test_every_token_of_a_long_url_counts(spark):
    many = [f"p:{i}" for i in range(40)]
    rows = [([*many, "p:x", "p:y"], True)] * 8 + [(["p:x", "p:y"], True), *[(many, False)] * 2] + [(["p:x"], False), (["p:y"], False), (None, False)] * 9
    labelled = spark.createDataFrame(rows, "tokens array<string>, blocked boolean")
    assert learn_rules(labelled, 0.2, 0.9) == [frozenset(["p:x", "p:y"])]


def test_nothing_to_learn_from(spark):
    assert run(spark, []) == []
    rows = [(1, "http://a.com/x"), (2, None)]
    assert run(spark, rows) == expected(rows, 1, 1) == [(1, "a.com", "/x", None, "allow"), (2, "", "", None, "allow")]


def test_tokens(spark):
    df = spark.createDataFrame([("a.b.a", "/b-c/b.html")], "host string, path string")
    assert df.select(url_tokens(F.col("host"), F.col("path"))).first()[0] == ["h:a", "h:b", "p:b", "p:c", "p:html"]
