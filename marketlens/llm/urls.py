"""Verdicts on URLs: by a list of hosts and paths, else by rules learned from what the list decides.

A listed URL becomes a set of tokens with its verdict. FP-growth finds token combinations that are
frequent among blocked URLs and mostly blocked; a URL with all tokens of such a rule is blocked.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SUPPORT = 0.002
CONFIDENCE = 0.9
BLOCKED = "blocked"


class ListRule(NamedTuple):
    """What happens to a host with all its subdomains, below a path that starts and ends with a slash."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def url_host(url: Column) -> Column:
    """What follows the first `://` up to a slash, question mark or hash, A-Z as a-z; else empty."""
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to a question mark or hash; else empty."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def listed_rule(host: Column, path: Column, rules: Sequence[ListRule]) -> tuple[Column, Column]:
    """Name and verdict of the longest rule that fits, or nulls."""
    name = verdict = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.name)):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        name = F.when(fits, rule.name).otherwise(name)
        verdict = F.when(fits, rule.verdict).otherwise(verdict)
    return name, verdict


def url_tokens(host: Column, path: Column) -> Column:
    """The different tokens of a URL: `h:` with a label of the host, `p:` with a word of the path."""
    labels = F.transform(F.split(host, r"[.:@]"), lambda x: F.concat(F.lit("h:"), x))
    words = F.transform(F.split(path, r"[/._+=&;,-]"), lambda x: F.concat(F.lit("p:"), x))
    return F.filter(F.array_distinct(F.concat(labels, words)), lambda x: F.length(x) > 2)


def learn_rules(labelled: DataFrame, support: float = SUPPORT, confidence: float = CONFIDENCE) -> list[frozenset[str]]:
    """Token sets that mark blocked URLs, from `labelled` (tokens array<string>, blocked boolean).

    At least the share `support` of all labelled URLs must be blocked and have all of a set's
    tokens, and at least `confidence` of those with the tokens must be blocked. A rule has every
    token that all its URLs share, so what is known of one path of a host says nothing about the
    others. Sets that contain another rule go, as they match nothing more.

    Every frequent token of every URL counts. Two steps keep the combinations few without losing
    a rule: a token that marks blocked URLs by itself needs no others, and of tokens that always
    come together one stands for all.
    """
    total = labelled.agg(F.count("*"), F.count(F.when(F.col("blocked"), 1))).first()
    if not total[1]:
        return []
    urls = F.sum(F.xxhash64("tokens").cast("decimal(20,0)"))  # equal for tokens of the same URLs
    frequent = (
        labelled.select("blocked", "tokens", F.explode("tokens").alias("token")).groupBy("token")
        .agg(F.count("*").alias("n"), F.count(F.when(F.col("blocked"), 1)).alias("hits"), urls.alias("urls"))
        .where(F.col("hits") >= support * total[0])
    ).collect()
    alone = [frozenset([r.token]) for r in frequent if r.hits >= confidence * r.n]
    together = {(r.n, r.hits, r.urls): r.token for r in frequent if r.hits < confidence * r.n}
    mixed = frozenset(together.values())

    def known(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            items = [
                [x for x in tokens or () if x in mixed] + [BLOCKED] * bool(hit)
                for tokens, hit in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True)
            ]
            yield pa.RecordBatch.from_arrays([pa.array(items, pa.list_(pa.string()))], ["items"])

    baskets = labelled.select("tokens", "blocked").mapInArrow(known, "items array<string>")
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=confidence).fit(baskets)
    found = model.associationRules.where(F.col("consequent") == F.array(F.lit(BLOCKED))).select("antecedent").collect()
    return _smallest(_shared_tokens(labelled, _smallest([*alone, *(frozenset(r.antecedent) for r in found)])))


def _smallest(sets: Iterable[frozenset[str]]) -> list[frozenset[str]]:
    """The sets that contain no other one, short ones first."""
    kept: list[frozenset[str]] = []
    for tokens in sorted(set(sets), key=lambda x: (len(x), sorted(x))):
        if not any(rule <= tokens for rule in kept):
            kept.append(tokens)
    return kept


def _shared_tokens(rows: DataFrame, sets: Sequence[frozenset[str]]) -> list[frozenset[str]]:
    """For each of `sets`, all tokens that the rows with its tokens have in common."""
    matches = _matcher(sets)

    def common(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared: dict[int, set[str]] = {}
        for batch in batches:
            for tokens in batch.column(0).to_pylist():
                has = set(tokens or ())
                for i in matches(has):
                    shared[i] = shared[i] & has if i in shared else has
        columns = [pa.array(list(shared), pa.int32()), pa.array(map(list, shared.values()), pa.list_(pa.string()))]
        yield pa.RecordBatch.from_arrays(columns, ["rule", "tokens"])

    parts = rows.select("tokens").mapInArrow(common, "rule int, tokens array<string>")
    in_all = F.reduce(F.collect_list("tokens"), F.first("tokens"), F.array_intersect)  # one list per task
    return [frozenset(r.tokens) for r in parts.groupBy("rule").agg(in_all.alias("tokens")).collect()]


def _matcher(sets: Sequence[frozenset[str]]) -> Callable[[set[str]], list[int]]:
    """A function that tells which of `sets` lie within given tokens.

    An index leads from one token of each set, the one that fewest sets share, to the set.
    """
    sharing = Counter(x for tokens in sets for x in tokens)
    index: dict[str, list[tuple[int, frozenset[str]]]] = {}
    for i, tokens in enumerate(sets):
        index.setdefault(min(tokens, key=lambda x: (sharing[x], x)), []).append((i, tokens))
    return lambda has: [i for x in has for i, tokens in index.get(x, ()) if tokens <= has]


def matching_rule(rows: DataFrame, rules: Sequence[frozenset[str]], tokens: str = "tokens") -> DataFrame:
    """`rows` with the column learned_rule in place of `tokens`: the first rule whose tokens a row has all, else null."""
    matches, names = _matcher(rules), [" ".join(sorted(rule)) for rule in rules]

    def first(found: list[str] | None) -> str | None:
        hits = matches(set(found or ()))
        return names[min(hits)] if hits else None

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rule = pa.array([first(x) for x in batch.column(tokens).to_pylist()], pa.string())
            yield batch.drop_columns([tokens]).append_column("learned_rule", rule)

    kept = rows.drop(tokens)
    out = kept.withColumn("learned_rule", F.lit(None).cast("string")).schema
    return rows.select(*kept.columns, tokens).mapInArrow(match, out)


def judge_urls(pages: DataFrame, rules: Sequence[ListRule], support: float = SUPPORT, confidence: float = CONFIDENCE) -> DataFrame:
    """One row per row of `pages` (page_id, url): page_id, host, path, rule, verdict (allow or block) and learned_rule.

    rule is the longest of `rules` that fits, and decides. URLs that none fits are blocked if a
    learned rule matches and allowed otherwise. A null url, or one without `://`, has an empty
    host and path and is allowed. Repeated rows are judged alike; other columns are ignored.
    """
    host, path = F.col("host"), F.col("path")
    name, verdict = listed_rule(host, path, rules)
    split = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    judged = split.select("*", name.alias("rule"), verdict.alias("listed"), url_tokens(host, path).alias("tokens"))
    labelled = judged.where("listed is not null").select("tokens", (F.col("listed") == "block").alias("blocked"))
    matched = matching_rule(judged, learn_rules(labelled, support, confidence))
    learned = F.when(F.col("rule").isNull(), F.col("learned_rule"))
    return matched.select(
        "page_id", "host", "path", "rule",
        F.coalesce("listed", F.when(learned.isNotNull(), "block").otherwise("allow")).alias("verdict"),
        learned.alias("learned_rule"),
    )
