from collections import defaultdict
from hashlib import sha256

import pytest

from ratelake.llm import prefix_trie
from tests.helpers import assert_same_rows

TURNS = "conv_id long, turn long, role string, text string, key string"


def expected_nodes(conversations: dict[int, list[tuple]]) -> list[tuple]:
    """Every prefix of every conversation, counted one by one."""
    members, children, done = defaultdict(list), defaultdict(list), {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    for prefix in members:
        if prefix:
            children[prefix[:-1]].append(prefix)
    rows = []
    for prefix in sorted(members, key=len, reverse=True):
        held, below = members[prefix], children[prefix]
        leaves = sum(done[c][0] for c in below) or 1
        saved = sum(done[c][1] for c in below) + (len(held) - 1) * (len(prefix[-1][1].encode()) if prefix else 0)
        done[prefix] = leaves, saved
        ends = ",".join(str(c) for c in sorted(held) if len(conversations[c]) == len(prefix))
        parent = min(members[prefix[:-1]]) if prefix else None
        rows.append((min(held), len(prefix), parent, len(held), len(below), leaves, saved, sha256(ends.encode()).hexdigest()))
    return rows


# Made up for the test: conversations that share openings, are copies of each other, or end where
# others go on.
CONVERSATIONS = {
    **{i: [("user", "hello"), ("assistant", "hi"), ("user", f"question {i % 7}")] for i in range(60)},
    **{i: [("user", "hello")] for i in range(60, 70)},
    **{i: [("user", "hello"), ("assistant", "hi")] * (i - 69) for i in range(70, 76)},
    **{i * 10_000: [("user", "copy"), ("assistant", "of a copy")] for i in range(8, 90)},
    -5: [("user", "ünïcode"), ("", "")],
    76: [("userh", "ello")],
    77: [("user", f"turn {i}") for i in range(300)],
}


def rows_of(conversations: dict) -> list[tuple]:
    return [(conv, i, role, text, "x") for conv, turns in conversations.items() for i, (role, text) in enumerate(turns)]


@pytest.mark.parametrize("block_bytes", [100, 2_000, prefix_trie.BLOCK_BYTES])
def test_equals_counting_every_prefix(spark, block_bytes):
    turns = spark.createDataFrame(rows_of(CONVERSATIONS), TURNS).repartition(7)
    tree = prefix_trie.prefix_tree(prefix_trie.conversation_keys(turns), block_bytes)
    assert_same_rows(tree, expected_nodes(CONVERSATIONS))


def test_odd_turns(spark):
    """Null role and text are empty, null turns come first, turns without a conversation are left out."""
    rows = [(1, 2, None, "b", "x"), (1, None, "r", None, "x"), (1, 2, None, "b", "x"), (None, 1, "r", "t", "x"), (2, 0, "r", "", "x")]
    tree = prefix_trie.prefix_tree(prefix_trie.conversation_keys(spark.createDataFrame(rows, TURNS)))
    assert_same_rows(tree, expected_nodes({1: [("r", ""), ("", "b"), ("", "b")], 2: [("r", "")]}))


def test_conversations_without_turns(spark):
    keys = spark.createDataFrame([(3, b""), (1, b"")], "conv_id long, key binary")
    assert_same_rows(prefix_trie.prefix_tree(keys), expected_nodes({3: [], 1: []}))
    assert prefix_trie.prefix_tree(keys.where("false")).isEmpty()


def test_nodes_of_all_sizes_keep_their_keys():
    """Branches outgrow every layout, and keys end inside others."""
    keys = [bytes([a, b]) for a in range(256) for b in range(0, 256, 1 + a % 60)] + [bytes([a]) for a in range(0, 256, 3)] + [b"", b"\x07" * 40]
    tree = prefix_trie.RadixTree()
    for key in keys:
        tree.insert(key, key)
    found, left = [], [(tree.root, b"")]
    while left:
        node, before = left.pop()
        before += node.span
        if node.value is not None:
            assert node.value == before
            found.append(before)
        left += [(node.branches.get(b), before + bytes([b])) for b in range(256) if node.branches.get(b)]
    assert sorted(found) == sorted(keys)
