"""Groups of near-duplicate documents.

Documents are compared as sets of word shingles. Those that agree in a band of their MinHash
signatures are candidates. A candidate pair's signatures are read batch by batch, and the pair
is given up as soon as a similarity above the limit has become too unlikely. What survives is
compared on full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.components import components
from marketlens.llm.minhash import HASHES, band_keys, shingle_sets, signatures
from marketlens.llm.storage import broadcast_if_small, stored
from marketlens.llm.words import blocks, mixed

BATCH = 32
MISS = 1e-5
STAR_ROUNDS = 2
# One block of nodes is one row: at most about this many shingles, counting NODE_SHINGLES more for each node.
BLOCK_SHINGLES = 300_000
NODE_SHINGLES = 500
BROADCAST_IDS = 1_000_000

DESCRIBED = "doc_id long, n_shingles long, set_a long, set_b long, signature binary, bands array<long>"


def _describe(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    """Size, 128-bit fingerprint, signature and band keys of each text's shingle set."""
    for batch in blocks(batches):
        found, at = shingle_sets(batch.column("text"), words)
        sums = [np.append(np.uint64(0), np.cumsum(x)) for x in (mixed(found), mixed(found ^ np.uint64(0xA5A5A5A5)))]
        signature = signatures(found, at)
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id"),
            pa.array(np.diff(at)),
            *[pa.array((x[at[1:]] - x[at[:-1]]).astype(np.int64)) for x in sums],
            pa.array([row.tobytes() for row in signature], pa.binary()),
            pa.array(list(band_keys(signature).astype(np.int64)), pa.list_(pa.int64())),
        ], [field.split()[0] for field in DESCRIBED.split(", ")])


NODES = "node long, signature binary, shingles array<long>"


def _sets(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in blocks(batches):
        found, at = shingle_sets(batch.column("text"), words)
        lists = pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), pa.array(found.astype(np.int64)))
        signature = pa.array([row.tobytes() for row in signatures(found, at)], pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), signature, lists], ["node", "signature", "shingles"])


def least_matches(similarity: float, miss: float, batch: int = BATCH, hashes: int = HASHES) -> list[int]:
    """After each batch, the fewest equal hashes that leave the pair in the race.

    Under an even prior, the chance that the true similarity reaches the limit after m of n
    hashes agreed is that of at most m successes in n + 1 draws at the limit. A pair is given
    up when that chance is below `miss`.
    """
    out = []
    for n in range(batch, hashes + 1, batch):
        chance, m = 0.0, -1
        while chance < miss:
            m += 1
            chance += comb(n + 1, m) * similarity**m * (1 - similarity) ** (n + 1 - m)
        out.append(m)
    return out


def _with_sides(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """`pairs` (a, b) with the second column of `nodes` for either side, as of_a and of_b."""
    return pairs.join(nodes.toDF("a", "of_a"), "a").join(nodes.toDF("b", "of_b"), "b")


def _likely(pairs: DataFrame, signed: DataFrame, similarity: float, miss: float) -> DataFrame:
    """The pairs whose signatures leave a similarity above the limit likely enough."""
    needed = least_matches(similarity, miss)

    def screen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            one, two = (
                np.frombuffer(b"".join(batch.column(i).to_pylist()), np.uint16).reshape(-1, HASHES) for i in (2, 3)
            )
            left, matches = np.arange(batch.num_rows), np.zeros(batch.num_rows, np.int64)
            for i, least in enumerate(needed):
                part = slice(i * BATCH, (i + 1) * BATCH)
                matches = matches + (one[left, part] == two[left, part]).sum(axis=1)
                stays = matches >= least
                left, matches = left[stays], matches[stays]
            yield batch.select([0, 1]).take(pa.array(left))

    both = _with_sides(pairs, signed.select("node", "signature"))
    return both.select("a", "b", "of_a", "of_b").mapInArrow(screen, "a long, b long")


def _confirmed(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs whose full sets are similar enough."""
    per_cent = round(100 * similarity)
    both = F.size(F.array_intersect("of_a", "of_b"))
    return (
        _with_sides(pairs, sets.select("node", "shingles"))
        .select("a", "b", both.alias("both"), (F.size("of_a") + F.size("of_b")).alias("total"))
        .where(100 * F.col("both") >= per_cent * (F.col("total") - F.col("both"))).select("a", "b")
    )


def _compare_blocks(left: pa.StructArray, right: pa.StructArray, similarity: float, needed: list[int]) -> list[tuple[int, int]]:
    """Links between the nodes of two blocks that are in different components.

    Once a link has joined two components, no more pairs between them are compared.
    """
    sides = [(x.field("node").to_numpy(), x.field("component").to_numpy(), x.field("shingles"),
              np.frombuffer(b"".join(x.field("signature").to_pylist()), np.uint16).reshape(-1, HASHES)) for x in (left, right)]
    (one, group, sets, signed), (two, others, other_sets, other_signed) = sides
    size, other_size = (np.diff(x.offsets.to_numpy()) for x in (sets, other_sets))
    near = np.minimum.outer(size, other_size) >= (similarity - 1e-9) * np.maximum.outer(size, other_size)
    a, b = np.nonzero(near & (group[:, None] != others))
    matches = np.zeros(len(a), np.int64)
    for i, least in enumerate(needed):
        part = slice(i * BATCH, (i + 1) * BATCH)
        matches = matches + (signed[a, part] == other_signed[b, part]).sum(axis=1)
        stays = matches >= least
        a, b, matches = a[stays], b[stays], matches[stays]

    joined: dict[int, int] = {}

    def component(x: int) -> int:
        while x in joined:
            x = joined[x]
        return x

    links = []
    for i in np.argsort(-matches, kind="stable").tolist():
        x, y = component(int(group[a[i]])), component(int(others[b[i]]))
        if x != y:
            ours, theirs = sets[int(a[i])].values.to_numpy(), other_sets[int(b[i])].values.to_numpy()
            both = len(np.intersect1d(ours, theirs, assume_unique=True))
            if 100 * both >= round(100 * similarity) * (len(ours) + len(theirs) - both):
                joined[x] = y
                links.append((int(one[a[i]]), int(two[b[i]])))
    return links


def _links_between_components(apart: DataFrame, sets: DataFrame, similarity: float, miss: float) -> DataFrame:
    """Links inside bands (band, node, n, component) between nodes of different components.

    One side of such a pair is outside the band's largest component. These nodes are dealt
    into blocks, and so are all nodes of the band; a task compares two blocks at a time.
    """
    needed = least_matches(similarity, miss)
    # many bands hold the same nodes, and one of them is enough
    same = apart.groupBy("band").agg(F.count("*").alias("size"), F.sum(F.xxhash64("node").cast("decimal(38,0)")).alias("nodes"))
    apart = apart.join(same.groupBy("size", "nodes").agg(F.min("band").alias("band")).select("band"), "band")
    parts = apart.groupBy("band", "component").agg(F.sum(F.col("n") + NODE_SHINGLES).alias("weight"))
    largest = stored(parts.groupBy("band").agg(
        F.max_by("component", "weight").alias("largest"), F.sum("weight").alias("total"), F.max("weight").alias("most")
    ), "open-band-sizes")
    apart = stored(apart.join(largest, "band").select(
        "band", "node", "component", (F.col("component") != F.col("largest")).alias("minor"),
        F.ceil((F.col("total") - F.col("most")) / BLOCK_SHINGLES).alias("minor_blocks"), F.ceil(F.col("total") / BLOCK_SHINGLES).alias("all_blocks"),
    ), "open-nodes")

    def side(rows: DataFrame, own: str, other: str, blocks_own: str, blocks_other: str, name: str) -> DataFrame:
        dealt = rows.select(
            "band", "node", "component", F.pmod(F.xxhash64("node"), F.col(blocks_own)).alias(own),
            F.explode(F.sequence(F.lit(0).cast("long"), F.col(blocks_other) - 1)).alias(other),
        )
        return dealt.join(sets, "node").groupBy("band", "i", "j").agg(
            F.collect_list(F.struct("node", "component", "signature", "shingles")).alias(name)
        )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [link for i in range(batch.num_rows)
                     for link in _compare_blocks(batch.column(0)[i].values, batch.column(1)[i].values, similarity, needed)]
            a, b = zip(*found, strict=True) if found else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    minor = side(apart.where("minor"), "i", "j", "minor_blocks", "all_blocks", "minor")
    every = side(apart, "j", "i", "all_blocks", "minor_blocks", "every")
    return minor.join(every, ["band", "i", "j"]).select("minor", "every").mapInArrow(compare, "a long, b long")


def _still_apart(banded: DataFrame, found: DataFrame | None) -> DataFrame:
    """The bands that hold nodes of several components, with each node's component."""
    if found is None:
        return banded.withColumn("component", F.col("node"))
    apart = banded.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    several = apart.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
    return stored(apart.join(several.select("band"), "band"), "open-bands")


def near_duplicates(docs: DataFrame, words: int = 5, similarity: float = 0.8, miss: float = MISS) -> DataFrame:
    """One row per row of `docs` (doc_id, text): doc_id, n_shingles, component_id and kept.

    Documents are linked if their sets of `words`-word shingles (A-Z as a-z; a shorter text is
    one shingle) have a Jaccard similarity of at least `similarity`, a whole per cent.
    component_id is the smallest doc_id reachable over links and kept marks the document that
    has it. Texts that are null or without words are linked with nothing. Equal sets are one
    node from the start. A row without doc_id takes its copies' component_id, and is kept
    only if no copy has a doc_id. Other columns are ignored.

    Each node first meets one leader per shared band, which settles most of a large group in
    linear work; then nodes still apart in a band are compared with each other.
    """
    docs = docs.select("doc_id", "text")
    described = stored(docs.mapInArrow(lambda batches: _describe(batches, words), DESCRIBED), "shingle-signatures")
    same_set = ["n_shingles", "set_a", "set_b"]
    classes = described.where("n_shingles > 0").groupBy(*same_set).agg(F.min("doc_id").alias("class_id"))
    classed = stored(described.select("doc_id", *same_set).join(classes, same_set, "left"), "shingle-classes").select(
        "doc_id", "n_shingles", F.coalesce("class_id", "doc_id").alias("class_id")
    )
    firsts = classes.where("class_id is not null").select(F.col("class_id").alias("doc_id"), *same_set)
    nodes = described.join(firsts, ["doc_id", *same_set], "left_semi").withColumnRenamed("doc_id", "node")

    banded = nodes.select("node", F.col("n_shingles").alias("n"), F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.count("*").alias("size"), F.min("node").alias("first")).where("size > 1")
    banded = stored(banded.join(shared.select("band"), "band"), "shared-bands")
    candidates = broadcast_if_small(stored(banded.select(F.col("node").alias("doc_id")).distinct(), "candidates"), BROADCAST_IDS)
    sets = stored(
        docs.join(candidates, "doc_id", "left_semi").mapInArrow(
            lambda batches: _sets(batches, words), NODES
        ).dropDuplicates(["node"]),
        "candidate-sets",
    )

    links, found = None, None
    for turn in range(STAR_ROUNDS):
        apart = _still_apart(banded, found)
        order = F.xxhash64("node", F.lit(turn)) if turn else F.col("node")
        leaders = apart.groupBy("band").agg(F.min_by(F.struct("node", "n", "component"), order).alias("o")).select(
            "band", F.col("o.node").alias("other"), F.col("o.n").alias("m"), F.col("o.component").alias("of_other")
        )
        near = F.least("n", "m") >= F.lit(similarity - 1e-9) * F.greatest("n", "m")
        pairs = apart.join(leaders, "band").where((F.col("component") != F.col("of_other")) & near).select(
            F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")
        ).distinct()
        likely = stored(_likely(pairs, sets, similarity, miss), "likely-pairs")
        new = stored(_confirmed(likely, sets, similarity), "links")
        links = new if links is None else links.unionAll(new)
        found = components(links)
    last = _links_between_components(_still_apart(banded, found), sets, similarity, miss)
    found = components(links.unionAll(stored(last, "links")))

    return classed.join(found, F.col("class_id") == F.col("node"), "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "class_id").alias("component_id"),
    ).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
