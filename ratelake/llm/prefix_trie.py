"""The prefix tree of conversations: which opening turns they share, and what sharing them saves.

Every turn has an id of fixed width, so that a conversation is a key: the ids of its turns in order.
Keys are sorted over the whole cluster. Each task goes through its range in blocks and holds a block
in an adaptive radix tree, whose nodes grow with their branches and keep unbranched stretches as one
span. Wherever a span or branch passes the end of a turn, the tree emits a node of the prefix tree.

Only nodes on the way to a block's first or last key can reach into another block. They are marked
by a digest of their prefix and merged, with what two neighbouring blocks both counted taken off.
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratelake.llm.tables import stored
from ratelake.operators.joins import KeyTable

# A turn's id: the size of its text in bytes, then a digest of role and text.
SIZE_BYTES, TURN_BYTES = 4, 16
# Keys are dealt by their first turns only, so that the sampled splitters stay small.
SPLITTER_TURNS = 64
# Ids of conversations with equal turns travel together if they agree but for so many low bits.
RUN_BITS = 12
# Bytes of keys that a task holds in one tree.
BLOCK_BYTES = 16 << 20


def turn_id(role: Column, text: Column) -> Column:
    """A turn's id in hexadecimal; null role or text counts as empty."""
    role, text = F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))
    content = F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)
    size = F.lpad(F.hex(F.octet_length(text)), 2 * SIZE_BYTES, "0")
    return F.concat(size, F.left(F.sha2(content, 256), F.lit(2 * (TURN_BYTES - SIZE_BYTES))))


def conversation_keys(turns: DataFrame, id_column: str = "conv_id", turn_column: str = "turn", role_column: str = "role", text_column: str = "text") -> DataFrame:
    """conv_id and key of each conversation. Turns are in ascending order, null first, and equal
    numbers in the order of their ids; rows without a conversation id are left out. Only ids of
    turns are shuffled, no texts. A conversation has to fit in a row, at 16 bytes a turn."""
    known = turns.where(F.col(id_column).isNotNull()).select(
        F.col(id_column).cast("long").alias("conv_id"),
        F.struct(F.col(turn_column).alias("turn"), turn_id(F.col(role_column), F.col(text_column)).alias("id")).alias("turn"),
    )
    ordered = known.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    return ordered.select("conv_id", F.unhex(F.array_join("turns.id", "")).alias("key"))


class _Few:
    """Up to 16 branches: their bytes in order, beside the nodes."""

    def __init__(self):
        self.bytes, self.nodes = bytearray(), []

    def get(self, byte: int):
        i = self.bytes.find(byte)
        return self.nodes[i] if i >= 0 else None

    def add(self, byte: int, node):
        if len(self.nodes) == 16:
            return _Indexed(self).add(byte, node)
        i = bisect(self.bytes, byte)
        self.bytes.insert(i, byte)
        self.nodes.insert(i, node)
        return self


class _Indexed:
    """Up to 48 branches: a place in the list of nodes for each byte, 0 for none."""

    def __init__(self, few: _Few):
        self.places, self.nodes = bytearray(256), []
        for byte, node in zip(few.bytes, few.nodes):
            self.add(byte, node)

    def get(self, byte: int):
        place = self.places[byte]
        return self.nodes[place - 1] if place else None

    def add(self, byte: int, node):
        if len(self.nodes) == 48:
            return _Full(self).add(byte, node)
        self.nodes.append(node)
        self.places[byte] = len(self.nodes)
        return self


class _Full:
    """A slot for each byte."""

    def __init__(self, indexed: _Indexed):
        self.slots = [indexed.get(byte) for byte in range(256)]

    def get(self, byte: int):
        return self.slots[byte]

    def add(self, byte: int, node):
        self.slots[byte] = node
        return self

    @property
    def nodes(self) -> list:
        return [n for n in self.slots if n is not None]


class _Node:
    """``span`` is what all keys below share after the byte that leads here; ``value`` belongs to the
    key that ends here."""

    __slots__ = ("branches", "span", "value")

    def __init__(self, span: bytes, branches=None, value=None):
        self.span, self.branches, self.value = span, branches or _Few(), value


class RadixTree:
    """An adaptive radix tree over bytes."""

    def __init__(self):
        self.root = None

    def insert(self, key: bytes, value) -> None:
        """Add a key that is not in the tree."""
        if self.root is None:
            self.root = _Node(key, value=value)
            return
        node, at = self.root, 0
        while True:
            span = node.span
            if not key.startswith(span, at):
                shared = next((i for i, (a, b) in enumerate(zip(span, memoryview(key)[at:])) if a != b), len(key) - at)
                below = _Node(span[shared + 1 :], node.branches, node.value)
                node.span, node.branches, node.value = span[:shared], _Few().add(span[shared], below), None
            at += len(node.span)
            if at == len(key):
                node.value = value
                return
            following = node.branches.get(key[at])
            if following is None:
                node.branches = node.branches.add(key[at], _Node(key[at + 1 :], value=value))
                return
            node, at = following, at + 1


def prefix_digests(key: bytes) -> list[bytes]:
    """A digest of the first 0, 1, 2 ... turns."""
    running = xxhash.xxh3_128()
    out = [running.digest()]
    for at in range(0, len(key), TURN_BYTES):
        running.update(key[at : at + TURN_BYTES])
        out.append(running.digest())
    return out


def _text_bytes(key: bytes, depth: int) -> int:
    """Size of the text of the last turn at a depth; the root has none."""
    at = (depth - 1) * TURN_BYTES
    return int.from_bytes(key[at : at + SIZE_BYTES]) if depth else 0


# A node of the prefix tree. ``path`` is set if it may reach into other blocks, ``above`` if its
# parent may; saved_bytes covers its subtree.
NODE = "path binary, above binary, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_bytes long, ends_sha256 string"
_ARROW = {"binary": pa.binary(), "long": pa.int64(), "string": pa.string()}
_NODE_FIELDS = {name: _ARROW[kind] for name, kind in (f.split() for f in NODE.split(", "))}


def block_nodes(members: list[tuple]) -> list[list]:
    """Nodes of a block of distinct keys in order, each with its number of conversations, the
    smallest id and the digest of all ids."""
    tree = RadixTree()
    for member in members:
        tree.insert(member[0], member)
    first, last = members[0][0], members[-1][0]
    paths = {first: prefix_digests(first), last: prefix_digests(last)}
    # Every radix node with the place of the one above it and the depth of the byte leading to it.
    order = [(tree.root, 0, -1)]
    for i, (node, _, at) in enumerate(order):
        order.extend((n, i, at + 1 + len(node.span)) for n in node.branches.nodes)
    # What lies below each: conversations, smallest id, leaves, saved bytes, a key, the digests of an
    # outer key, and the emitted nodes whose parent comes next.
    below = [[0, None, 0, 0, b"", None, []] for _ in order]
    out = []
    for i in range(len(order) - 1, -1, -1):
        node, up, at = order[i]
        n, conv, leaves, saved, key, path, waiting = below[i]
        end = at + 1 + len(node.span)
        if node.value:
            key, own, id_, _ = node.value
            n, conv, path = n + own, id_ if conv is None else min(conv, id_), path or paths.get(key)
        for depth in range(end // TURN_BYTES, at // TURN_BYTES, -1):
            leaves = leaves or 1
            saved += (n - 1) * _text_bytes(key, depth)
            ends = node.value[3] if node.value and depth * TURN_BYTES == end else None
            here = path and path[depth]
            for row in waiting:
                row[1], row[4] = here, conv
            waiting = [[here, None, conv, depth, None, n, len(waiting), leaves, saved, ends]]
            out += waiting
        if i:
            above = below[up]
            above[0] += n
            above[1] = conv if above[1] is None else min(above[1], conv)
            above[2] += leaves
            above[3] += saved
            above[4], above[5] = key, above[5] or path
            above[6] += waiting
    return out


def seam(last: bytes, first: bytes) -> list[list]:
    """What is counted twice between the last key of a block and the first of the next, as nodes with
    negative counts."""
    depth = 0
    while last[depth * TURN_BYTES : (depth + 1) * TURN_BYTES] == first[depth * TURN_BYTES : (depth + 1) * TURN_BYTES] != b"":
        depth += 1
    paths = prefix_digests(last[: depth * TURN_BYTES])
    ends_here = len(last) == depth * TURN_BYTES
    out, saved = [], 0
    for d in range(depth, -1, -1):
        saved += _text_bytes(last, d)
        out.append([paths[d], paths[d - 1] if d else None, None, d, None, 0, -(d < depth), -ends_here, saved, None])
    return out


def _distinct_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Rows of equal keys become one, with the digest of their ids in order."""
    now = None
    for batch in batches:
        for key, n, conv, ids in zip(*(c.to_pylist() for c in batch.columns)):
            if now and now[0] == key:
                now[1] += n
                now[2] = min(now[2], conv)
                now[3].update(b"," + ids.encode())
            else:
                if now:
                    yield (*now[:3], now[3].hexdigest())
                now = [key, n, conv, sha256(ids.encode())]
    if now:
        yield (*now[:3], now[3].hexdigest())


def _range_nodes(batches: Iterator[pa.RecordBatch], block_bytes: int) -> Iterator[pa.RecordBatch]:
    """Nodes of a task's range, block by block, then a row with its first and last key."""
    schema = pa.schema([*_NODE_FIELDS.items(), ("first", pa.binary()), ("last", pa.binary())])

    def rows(nodes: list[list], edge: tuple = (None, None)) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*[(*n, *edge) for n in nodes]), schema)], schema=schema)

    first = last = None
    block, size = [], 0
    for member in _distinct_keys(batches):
        if size > block_bytes:
            yield rows(block_nodes(block))
            block, size = [], 0
        if not block and last is not None:
            yield rows(seam(last, member[0]))
        first = member[0] if first is None else first
        last = member[0]
        block.append(member)
        size += len(last) + TURN_BYTES
    if block:
        yield rows(block_nodes(block))
        yield rows([[None] * len(_NODE_FIELDS)], (first, last))


def prefix_tree(conversations: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The nodes of the prefix tree of conversations (conv_id, key), one row per distinct sequence of
    first turns, the empty one of the root included:

    * conv_id: the smallest of the conversations that start with it, and depth: its number of turns;
    * parent_conv_id: conv_id of the parent (null for the root);
    * n_convs: how many conversations start with it; n_children; n_leaves: nodes below, or itself,
      without children;
    * saved_bytes: over its subtree, the text that need not be stored or encoded again because
      conversations share it;
    * ends_sha256: digest of the ids of conversations with just these turns.

    Conversations without turns belong to the root alone. Without conversations there are no nodes.
    """
    ids = F.sort_array(F.collect_list("conv_id")).alias("ids")
    runs = conversations.groupBy("key", F.shiftright("conv_id", RUN_BITS).alias("run")).agg(ids)
    dealt = runs.select(
        "key", F.size("ids").cast("long").alias("n"), F.col("ids")[0].alias("conv_id"), F.array_join(F.col("ids").cast("array<string>"), ",").alias("ids"), "run"
    ).repartitionByRange(F.substring("key", 1, SPLITTER_TURNS * TURN_BYTES))
    in_order = dealt.sortWithinPartitions("key", "run").select("key", "n", "conv_id", "ids")
    nodes = stored(in_order.mapInArrow(lambda batches: _range_nodes(batches, block_bytes), NODE + ", first binary, last binary"))

    # One row per task: its last key meets the first of the next.
    edges = nodes.where("first is not null").select("first", F.lag("last").over(Window.orderBy("first")).alias("last"))
    seams = edges.where("last is not null").select(F.inline(_seams(F.col("last"), F.col("first"))))
    partial = nodes.where("path is not null").select(*_NODE_FIELDS).unionByName(seams)
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_bytes")]
    whole = KeyTable(
        partial.groupBy("path").agg(F.max("above").alias("above"), F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), *sums, F.max("ends_sha256").alias("ends_sha256"))
    )
    parents = whole.side("path", "conv_id").toDF("above", "merged_parent")
    inner = nodes.where("path is null and first is null").select(*_NODE_FIELDS)
    every = inner.unionByName(whole.frame.withColumn("parent_conv_id", F.lit(None).cast("long")).select(*_NODE_FIELDS))
    return every.join(parents, "above", "left").select(
        "conv_id", "depth", F.coalesce("merged_parent", "parent_conv_id").alias("parent_conv_id"),
        "n_convs", "n_children", "n_leaves", "saved_bytes", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )


def _seams(last: Column, first: Column) -> Column:
    @F.arrow_udf(f"array<struct<{', '.join(f.replace(' ', ':') for f in NODE.split(', '))}>>")
    def of(lasts: pa.Array, firsts: pa.Array) -> pa.Array:
        rows = [[dict(zip(_NODE_FIELDS, n)) for n in seam(*x)] for x in zip(lasts.to_pylist(), firsts.to_pylist())]
        return pa.array(rows, pa.list_(pa.struct(list(_NODE_FIELDS.items()))))

    return of(last, first)
