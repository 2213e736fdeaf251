"""A hash tree over the rows of a table, and a proof for every row.

Each group of rows has a tree of its own, whose root is a leaf of the tree over all groups. The
root fixes the whole table; a row and its proof are enough to check that the row belongs to it.
A digest is the SHA-256 of its inputs' texts, in lower-case hex.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.storage import broadcast_if_small, stored

ARITY = 8
WINDOW_ROWS = ARITY**4
BROADCAST_PARTS = 100_000
STEP = "array<struct<before:string,after:string>>"


def row_digest(*values: Column) -> Column:
    """The digest of a row's values: each is `-` if null, else its length in bytes, `:` and its text."""
    texts = [value.cast("string") for value in values]
    marked = [F.coalesce(F.concat(F.octet_length(x).cast("string"), F.lit(":"), x), F.lit("-")) for x in texts]
    return F.sha2(F.concat(*marked), 256)


def proof_digest(proof: Column) -> Column:
    """One digest over all digests of a proof, from the row upward and from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that follows from a row's digest and its proof."""
    return F.aggregate(proof, leaf, lambda own, step: F.sha2(F.concat(step["before"], own, step["after"]), 256))


def _numbered(nodes: DataFrame, order: Sequence[str]) -> DataFrame:
    """`nodes` with their place in their tree (from 0) and the tree's size.

    Rows are dealt out by range, so a tree that holds most of the table is spread over many tasks;
    counts per range then give each row its place. Equal rows are told apart by their position.
    """
    nodes = nodes.withColumn("copy", F.monotonically_increasing_id())
    keys = ["tree", *order, "copy"]
    dealt = stored(
        nodes.repartitionByRange(*keys).sortWithinPartitions(*keys).drop("copy")
        .withColumn("at", F.monotonically_increasing_id()).withColumn("part", F.shiftright("at", 33)),
        "tree-order",
    )
    whole = Window.partitionBy("tree")
    before = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = dealt.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("*").alias("n")).select(
        "tree", "part", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("n").over(whole).alias("size"),
    )
    shifts = broadcast_if_small(stored(parts, "tree-parts"), BROADCAST_PARTS)
    return dealt.join(shifts, ["tree", "part"]).withColumn("place", F.col("at") + F.col("shift")).drop("at", "part", "shift")


def _with_siblings(nodes: DataFrame) -> DataFrame:
    """`nodes` with the digests before and after each one in its run of ARITY nodes."""
    slot = F.col("place") % ARITY
    run = F.least(F.lit(ARITY), F.col("size") - F.col("place") + slot)
    rows = Window.partitionBy("tree", F.floor(F.col("place") / WINDOW_ROWS)).orderBy("place")
    before = [F.when(slot >= i, F.lag("digest", i).over(rows)) for i in range(ARITY - 1, 0, -1)]
    after = [F.when(slot + i < run, F.lead("digest", i).over(rows)) for i in range(1, ARITY)]
    return nodes.select("*", F.concat_ws("", *before).alias("before"), F.concat_ws("", *after).alias("after"))


def _levels(leaves: DataFrame) -> list[DataFrame]:
    """The nodes of all trees level by level, from numbered leaves up to the last root."""
    levels = [stored(_with_siblings(leaves), "tree-level")]
    most = levels[0].agg(F.max("size")).first()[0] or 0
    while most > 1:
        first_children = levels[-1].where((F.col("size") > 1) & (F.col("place") % ARITY == 0))
        parents = first_children.select(
            "tree", F.sha2(F.concat("digest", "after"), 256).alias("digest"),
            F.ceil(F.col("size") / ARITY).alias("size"), F.floor(F.col("place") / ARITY).alias("place"),
        )
        levels.append(stored(_with_siblings(parents), "tree-level"))
        most = -(-most // ARITY)
    return levels


def _roots(levels: list[DataFrame]) -> DataFrame:
    """tree and digest of each tree's root."""
    roots = [level.where("size = 1").select("tree", "digest") for level in levels]
    out = roots[0]
    for more in roots[1:]:
        out = out.unionAll(more)
    return out


def _proved(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """The leaves with their proofs. `above` holds tree, subroot, root and the proof of each tree's root."""
    proofs = None
    for level in reversed(levels):
        tops = level.where("size = 1").join(above, "tree")
        if proofs is None:
            proofs = tops
            continue
        parents = proofs.select("tree", F.col("place").alias("parent"), "subroot", "root", "proof")
        inner = level.where("size > 1").withColumn("parent", F.floor(F.col("place") / ARITY)).join(parents, ["tree", "parent"])
        step = F.array(F.struct("before", "after")).cast(STEP)
        proofs = tops.unionByName(inner.drop("parent").withColumn("proof", F.concat(step, "proof")), allowMissingColumns=True)
    return proofs


def prove_rows(docs: DataFrame, fields: Sequence[str], group: str = "lang", order: str = "doc_id",
               also: dict[str, Column] | None = None) -> DataFrame:
    """One row per row of `docs`: `order`, leaf, subroot, root, proof and the columns of `also`.

    leaf is the digest of the row's `fields`. Within a `group`, leaves ascend by `order`, equal ones
    by leaf, nulls first; while a level has several nodes, every 8 consecutive ones become
    one. subroot is what remains. The subroots, by group (null first, then by bytes), give root in
    the same way. proof lists, level by level, the digests before and after the row's own node.
    Repeated rows are leaves of their own. An empty table gives no rows. Other columns are ignored.
    """
    also = also or {}
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = stored(docs.select(
        tree.alias("tree"), F.col(order).alias("row"), row_digest(*[F.col(x) for x in fields]).alias("digest"),
        F.struct(F.lit(0).alias("none"), *[value.alias(name) for name, value in also.items()]).alias("also"),
    ), "tree-leaves")
    levels = _levels(_numbered(leaves, ["row", "digest"]))
    subroots = _roots(levels).select(F.lit("").alias("tree"), F.col("tree").alias("group"), "digest")
    upper = _levels(_numbered(subroots, ["group"]))
    root = _roots(upper).select(
        "tree", F.col("digest").alias("root"), F.lit(None).cast("string").alias("subroot"), F.array().cast(STEP).alias("proof")
    )
    above = _proved(upper, root).select(F.col("group").alias("tree"), F.col("digest").alias("subroot"), "root", "proof")
    return _proved(levels, stored(above, "tree-roots")).select(
        F.col("row").alias(order), F.col("digest").alias("leaf"), "subroot", "root", "proof", *[f"also.{name}" for name in also]
    )


def verify_rows(docs: DataFrame, fields: Sequence[str], received: dict[str, str], group: str = "lang",
                order: str = "doc_id") -> DataFrame:
    """Whether each row, as received, still belongs to the table: `order`, leaf, subroot, root, proof_sha256, folded_root and verified.

    `received` names, for some of the `fields`, the column with the value that arrived; the tree is
    built over the fields themselves. folded_root follows from what arrived and the row's proof.
    """
    arrived = row_digest(*[F.col(received.get(x, x)) for x in fields])
    proved = prove_rows(docs, fields, group, order, {"arrived": arrived})
    return proved.select(
        order, "leaf", "subroot", "root", proof_digest(F.col("proof")).alias("proof_sha256"),
        folded(F.col("arrived"), F.col("proof")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
