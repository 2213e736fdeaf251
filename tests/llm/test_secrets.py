"""All credentials here are random strings made up for the tests."""

import hashlib
import random
import re
import string

from marketlens.llm.secrets import (all_spans, find_secrets, invented_tokens, learn_from_rules, redact_secrets, redacted,
                                    rule_spans, train_detector)

SCHEMA = "doc_id long, text string, spans string, token int"
PATTERNS = [
    (r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.I | re.A, 2, 12),
    (r"AKIA[A-Z0-9]+", 0, 0, 18),
    (r"[0-9a-f]+", 0, 0, 16),
]


def expected(text):
    found = []
    for kind, (pattern, flags, group, least) in enumerate(PATTERNS):
        found += [(m.start(), kind, m.end()) for m in re.finditer(pattern, text, flags) if len(m[group]) >= least]
    return sorted(found)


def prose(rng, n=30):
    return " ".join("".join(rng.choices("abcdefghilmnoprstu", k=rng.randint(2, 20))) for _ in range(n))


def key(rng, n=32):
    return "".join(rng.choices(string.ascii_letters + string.digits, k=n))


def test_patterns_match_their_plain_forms():
    rng = random.Random(6)
    parts = ["password", "TOKEN", "secret", "api_key", "apiKey", "ſecret", "toKen", "=", ": ", ' = "', "'", "AKIA", "AKIAABCDEFGHIJKLMN",
             "0123456789abcdef", "abcdefabcdef", "A1B2C3D4E5F6G7", "g", " ", "é", "hunter.two-and_more/="]
    for _ in range(5000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 12)))
        assert rule_spans(text) == expected(text), text


def test_network_finds_keys_without_a_pattern(spark):
    rng = random.Random(9)
    rows = [(i, f'{prose(rng)} token = "{key(rng)}" {prose(rng)}') for i in range(400)]
    unseen = [(1000 + i, f"{prose(rng)} {key(rng)} {prose(rng)}") for i in range(50)]
    clean = [(2000 + i, prose(rng, 60)) for i in range(200)]
    odd = [(5000, None), (5001, ""), (5002, "é" * 200_000), (5003, rows[0][1]), (5003, rows[0][1]), (None, rows[1][1])]
    df = spark.createDataFrame([(i, t, "x", 1) for i, t in rows + unseen + clean + odd], SCHEMA)
    detector = learn_from_rules(df)
    out = find_secrets(df, detector).collect()
    assert len(out) == 656
    got = {r.doc_id: r for r in out}
    for i, text in rows + clean + odd[:4]:
        base = ",".join(f"{('assign', 'access', 'hex')[k]}:{a}:{b}" for a, k, b in expected(text or ""))
        assert got[i].base_sha256 == hashlib.sha256(base.encode()).hexdigest()
        assert set(filter(None, base.split(","))) <= set(got[i].spans.split(","))
    assert sum(got[i].n_learned for i, _ in unseen) >= 40
    assert sum(got[i].n_learned > 0 for i, _ in clean) <= 4
    clean_texts = {r.doc_id: r for r in redact_secrets(df, detector).collect()}
    assert "[assign removed]" in clean_texts[0].text and clean_texts[0].spans == "x"
    assert clean_texts[5000].text is None and clean_texts[2001].text == dict(clean)[2001]


def test_too_few_examples_find_nothing(spark):
    detector = train_detector([], [])
    df = spark.createDataFrame([(1, "Zx9" * 10, "x", 1)], SCHEMA)
    assert [r.spans for r in find_secrets(df, detector).collect()] == [""]
    assert find_secrets(df.limit(0), learn_from_rules(df.limit(0))).collect() == []


def test_few_secrets_still_teach(spark):
    rng = random.Random(4)
    rows = [(i, f'{prose(rng)} token = "{key(rng)}" {prose(rng)}') for i in range(5)]
    unseen = [(1000 + i, f"{prose(rng)} {key(rng)} {prose(rng)}") for i in range(50)]
    clean = [(2000 + i, prose(rng, 60)) for i in range(200)]
    df = spark.createDataFrame([(i, t, "x", 1) for i, t in rows + unseen + clean], SCHEMA)
    got = {r.doc_id: r.n_learned for r in find_secrets(df, learn_from_rules(df)).collect()}
    assert sum(got[i] for i, _ in unseen) >= 40
    assert sum(got[i] > 0 for i, _ in clean) <= 10


def test_secret_at_the_end_of_a_long_token():
    rng = random.Random(7)
    detector = train_detector(invented_tokens(True) + invented_tokens(False), [True] * 400 + [False] * 400)
    path = "hooks/services/incoming/messages/channel/"
    words = lambda: " ".join(rng.choices("the hook sends every message of a channel to one address".split(), k=12))
    texts = [f"{words()} {path}{key(rng)} {words()}" for _ in range(50)]
    harmless = [f"{words()} {path}general/announcements {words()}" for _ in range(50)]
    assert sum(map(bool, all_spans(texts, detector))) >= 40
    assert sum(map(bool, all_spans(harmless, detector))) <= 5


def test_secret_beside_a_pattern_match():
    rng = random.Random(3)
    detector = train_detector(invented_tokens(True) + invented_tokens(False), [True] * 400 + [False] * 400)
    text = f"the pair AKIA{'Q7ZX' * 4}/{key(rng, 40)} opens it"
    spans, = all_spans([text], detector)
    assert [s.kind for s in spans] == [1, 3]
    assert redacted(text, spans) == "the pair [access removed] opens it"
    covered = f'password = "{key(rng, 40)}"'
    assert all_spans([covered], detector) == [rule_spans(covered)]


def test_thresholds_keep_the_recall_when_labels_overlap():
    """Secrets and others look alike here, and secrets are rare, so that no chance reaches one half."""
    tokens = invented_tokens(True, 400)
    labels = [i % 5 == 0 for i in range(400)]
    detector = train_detector(tokens, labels)
    assert 0 < max(detector.thresholds) < 0.5
    assert 0 < detector.precision < 0.5


def test_overlapping_spans_are_replaced_once():
    text = 'x token = "0123456789abcdef0123" y'
    assert redacted(text, rule_spans(text)) == 'x [assign removed]" y'
