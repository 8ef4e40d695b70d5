"""A hash tree over a data set, to prove that a record belongs to it unchanged.

The records of a group (such as one source) are the leaves of a tree in which every three nodes in a
row have one parent, the last ones fewer. The roots of all groups are the leaves of one more tree,
whose root stands for the whole data set.

Trees are stored in blocks: aligned subtrees of LEVELS levels, each in one row. The blocks' roots are
dealt into blocks again, until one is left. Within a block nodes lie in van Emde Boas order, that is,
the upper half of the levels first, then the subtrees below it from left to right, each ordered
alike. A node's place follows from its level and number alone.

A proof is a text: one word for each level from the leaf up, with the digests of the node's siblings
and a dot where its own goes.
"""

from __future__ import annotations

from functools import cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratelake.llm.tables import stored
from ratelake.operators.joins import bounded_broadcast, join_null_safe

WIDTH = 3
LEVELS = 7
BLOCK = WIDTH ** (LEVELS - 1)
DIGEST = 64
# Rows broadcast at most; a proof takes up to 130 bytes a level.
BROADCAST_PROOFS = 20_000


def record_digest(*columns: Column | str) -> Column:
    """SHA-256 of a record's values, each as its length in bytes, a colon and its text, or ``-`` if
    null, so that no two different records read the same."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    fields = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*fields), 256)


def _nodes_in(levels: int) -> int:
    return (WIDTH**levels - 1) // (WIDTH - 1)


def place(levels: int, level: int, number: int) -> int:
    """Where a tree of so many levels keeps the node of a level (0 for the root) and number."""
    at = 0
    while levels > 1:
        upper = levels // 2
        if level < upper:
            levels = upper
            continue
        level -= upper
        subtree, number = divmod(number, WIDTH**level)
        levels -= upper
        at += _nodes_in(upper) + subtree * _nodes_in(levels)
    return at


@cache
def _places(levels: int, level: int) -> np.ndarray:
    return np.array([place(levels, level, i) for i in range(WIDTH**level)])


def _levels(nodes: int, siblings: int) -> int:
    """Levels of a block that holds some of its level's nodes: all, unless it is the only block."""
    if siblings > BLOCK:
        return LEVELS
    levels = 1
    while WIDTH ** (levels - 1) < nodes:
        levels += 1
    return levels


def build_block(leaves: list[str], levels: int) -> bytes:
    """The tree above the leaves. Places without a node are blank."""
    tree = np.zeros(_nodes_in(levels), f"S{DIGEST}")
    nodes = [x.encode() for x in leaves]
    for level in range(levels - 1, -1, -1):
        tree[_places(levels, level)[: len(nodes)]] = nodes
        nodes = [sha256(b"".join(nodes[i : i + WIDTH])).hexdigest().encode() for i in range(0, len(nodes), WIDTH)]
    return tree.tobytes()


def block_proofs(block: bytes, levels: int) -> list[str]:
    """The proof of each leaf up to the block's root."""
    tree = np.frombuffer(block, f"S{DIGEST}")
    proofs = [""]
    for level in range(1, levels):
        nodes = [x for x in tree[_places(levels, level)].tolist() if x]
        below = []
        for i in range(len(nodes)):
            run = nodes[i - i % WIDTH : i - i % WIDTH + WIDTH]
            run[i % WIDTH] = b"."
            above = proofs[i // WIDTH]
            below.append(b"".join(run).decode() + (" " + above if above else ""))
        proofs = below
    return proofs


def _tree(digests: Column, siblings: Column) -> Column:
    @F.arrow_udf("binary")
    def of(each: pa.Array, sizes: pa.Array) -> pa.Array:
        rows = zip(each.to_pylist(), sizes.to_pylist())
        return pa.array([build_block(x, _levels(len(x), n)) for x, n in rows], pa.binary())

    return of(digests, siblings)


def _proofs(tree: Column, nodes: Column, siblings: Column) -> Column:
    @F.arrow_udf("array<string>")
    def of(trees: pa.Array, counts: pa.Array, sizes: pa.Array) -> pa.Array:
        rows = zip(trees.to_pylist(), counts.to_pylist(), sizes.to_pylist())
        return pa.array([block_proofs(t, _levels(k, n)) for t, k, n in rows], pa.list_(pa.string()))

    return of(tree, nodes, siblings)


def numbered(rows: DataFrame, group: str, order: str, ties: str) -> DataFrame:
    """The rows with ``__number``, their place in their group from 0, and ``__siblings``, the size of
    the group. A group may span many tasks: each counts its own rows, and the counts are added up."""
    in_order = rows.repartitionByRange(group, order).sortWithinPartitions(group, order, ties)
    table = stored(in_order.withColumn("__at", F.monotonically_increasing_id())).withColumn("__task", F.shiftright("__at", 33))
    parts = table.groupBy(group, "__task").agg(F.min("__at").alias("__start"), F.count(F.lit(1)).alias("__n"))
    all_parts = Window.partitionBy(group)
    earlier = all_parts.orderBy("__task").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    starts = parts.select(
        group, "__task", (F.sum("__n").over(earlier) - F.col("__n") - F.col("__start")).alias("__shift"), F.sum("__n").over(all_parts).alias("__siblings")
    )
    joined = join_null_safe(table, bounded_broadcast(starts), [group, "__task"], "inner")
    return joined.withColumn("__number", F.col("__at") + F.col("__shift")).drop("__at", "__task", "__shift")


def hash_trees(rows: DataFrame, group: str, order: str, digest: str) -> tuple[DataFrame, DataFrame]:
    """One tree per group over the digests of its rows in ascending order (null first; equal places by
    digest). Returns the groups with their ``root``, and all rows with ``proof``, from the row's digest
    to that root. A null group is a group too; the root of a single row is its digest."""
    others = [c for c in rows.columns if c != group]
    members = numbered(rows, group, order, digest).select(
        F.col(group).alias("group"), F.col("__number").alias("number"), F.col("__siblings").alias("siblings"), F.col(digest).alias("digest"), F.struct(*others).alias("row")
    )
    stages = []
    while not stages or not stages[-1].where(F.col("siblings") > BLOCK).isEmpty():
        if stages:
            below = stages[-1].where(F.col("siblings") > BLOCK)
            root = F.substring("tree", 1, DIGEST).cast("string")
            members = below.select("group", F.col("block").alias("number"), F.ceil(F.col("siblings") / BLOCK).alias("siblings"), root.alias("digest"))
        kept = F.struct("number", *[c for c in members.columns if c in ("digest", "row")])
        blocks = members.groupBy("group", "siblings", F.floor(F.col("number") / BLOCK).alias("block")).agg(F.sort_array(F.collect_list(kept)).alias("nodes"))
        stages.append(stored(blocks.withColumn("tree", _tree(F.col("nodes.digest"), F.col("siblings")))))

    # From the top down, each block's proofs go on with the one of its root.
    tops = [s.where(F.col("siblings") <= BLOCK).select("group", "block", F.substring("tree", 1, DIGEST).cast("string").alias("root")) for s in stages]
    above = tops[-1].select("group", "block", F.lit("").alias("rest"))
    while stages:
        blocks = stages.pop()
        joined = join_null_safe(blocks, bounded_broadcast(above, BROADCAST_PROOFS), ["group", "block"], "inner")
        own = _proofs(F.col("tree"), F.size("nodes"), F.col("siblings"))
        each = joined.select("group", "rest", F.inline(F.arrays_zip(F.col("nodes").alias("node"), own.alias("own"))))
        proved = each.select("group", "node", F.concat_ws(" ", *[F.when(F.col(c) != "", F.col(c)) for c in ("own", "rest")]).alias("rest"))
        if stages:
            lone = tops[len(stages) - 1].select("group", "block", F.lit("").alias("rest"))
            above = proved.select("group", F.col("node.number").alias("block"), "rest").unionByName(lone)
    roots = tops[0]
    for more in tops[1:]:
        roots = roots.unionByName(more)
    return roots.select(F.col("group").alias(group), "root"), proved.select(F.col("group").alias(group), "node.row.*", F.col("rest").alias("proof"))


def fold(digest: Column, proof: Column) -> Column:
    """The root that a digest and a proof lead to."""
    return F.aggregate(F.filter(F.split(proof, " "), lambda x: x != ""), digest, lambda d, level: F.sha2(F.replace(level, F.lit("."), d), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all siblings in a proof, from the leaf up."""
    return F.sha2(F.translate(proof, ". ", ""), 256)


def manifest(records: DataFrame, group: str = "source", order: str = "doc_id", digest: str = "leaf") -> DataFrame:
    """All records with ``subroot``, the root of their group's tree; ``root``, that of the tree over
    all groups in ascending order (null first); and ``proof``, from the record's digest to the root.
    No records give no rows."""
    subroots, proved = hash_trees(records, group, order, digest)
    whole = stored(subroots.select(F.lit(0).alias("__all"), F.col(group), F.col("root").alias("subroot")))
    roots, of_groups = hash_trees(whole, "__all", group, "subroot")
    top = of_groups.join(F.broadcast(roots), "__all").select(group, "subroot", "root", F.col("proof").alias("__rest"))
    joined = join_null_safe(proved, bounded_broadcast(top, BROADCAST_PROOFS), [group], "inner")
    parts = [F.when(F.col(c) != "", F.col(c)) for c in ("proof", "__rest")]
    return joined.withColumn("proof", F.concat_ws(" ", *parts)).drop("__rest")
