from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from ratelake.llm import manifest
from tests.helpers import assert_same_rows


def digest(*texts: str) -> str:
    return sha256("".join(texts).encode()).hexdigest()


def levels_of(leaves: list[str]) -> list[list[str]]:
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append([digest(*levels[-1][i : i + 3]) for i in range(0, len(levels[-1]), 3)])
    return levels


def proof_of(levels: list[list[str]], i: int) -> str:
    words = []
    for level in levels[:-1]:
        run = level[i - i % 3 : i - i % 3 + 3]
        run[i % 3] = "."
        words.append("".join(run))
        i //= 3
    return " ".join(words)


def expected_manifest(records: list[tuple]) -> list[tuple]:
    """(doc_id, leaf, subroot, root, proof) from trees built level by level."""
    groups = defaultdict(list)
    for doc_id, source, leaf in records:
        groups[source].append((doc_id is not None, doc_id or 0, leaf))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: levels_of([leaf for _, _, leaf in sorted(groups[s])]) for s in names}
    top = levels_of([trees[s][-1][0] for s in names])
    return [
        (doc_id if known else None, leaf, trees[s][-1][0], top[-1][0], f"{proof_of(trees[s], i)} {proof_of(top, k)}".strip())
        for k, s in enumerate(names)
        for i, (known, doc_id, leaf) in enumerate(sorted(groups[s]))
    ]


# Sizes around one, two and three blocks of the stored trees, and groups that sort after each other
# differently as text and as bytes.
SIZES = {"big": 2 * manifest.BLOCK + 1, "exact": manifest.BLOCK, "three": 3, None: 2, "": 1, "é": 1, "zz": 4, "\U0001f600": 5}


def test_equals_trees_built_level_by_level(spark):
    records = [(i * 7, source, digest(f"{source}{i}")) for source, n in SIZES.items() for i in range(n)]
    rows = spark.createDataFrame(records, "doc_id long, source string, leaf string").repartition(5)
    found = manifest.manifest(rows)
    assert_same_rows(found.select("doc_id", "leaf", "subroot", "root", "proof"), expected_manifest(records))
    folded = found.select((manifest.fold(F.col("leaf"), F.col("proof")) == F.col("root")).alias("ok"), (manifest.fold(F.sha2("leaf", 256), F.col("proof")) == F.col("root")).alias("forged"))
    assert folded.distinct().collect() == [(True, False)]


def test_odd_records(spark):
    """A null id comes first, repeated rows are leaves of their own, other columns stay."""
    records = [(None, "a", digest("n")), (1, "a", digest("x")), (1, "a", digest("x")), (1, "a", digest("y"))]
    rows = spark.createDataFrame([(*r, 5) for r in records], "doc_id long, source string, leaf string, number int")
    found = manifest.manifest(rows)
    assert_same_rows(found.select("doc_id", "leaf", "subroot", "root", "proof"), expected_manifest(records))
    assert found.where("number = 5").count() == 4
    assert manifest.manifest(rows.where("false")).isEmpty()


def test_single_record_is_the_root(spark):
    rows = spark.createDataFrame([(1, "a", digest("x"))], "doc_id long, source string, leaf string")
    assert_same_rows(manifest.manifest(rows).select("subroot", "root", "proof"), [(digest("x"), digest("x"), "")])


def test_record_digest_keeps_values_apart(spark):
    rows = spark.createDataFrame([("a", None), ("-", ""), (None, "a"), ("é", "1:b")], "x string, y string")
    expected = [("1:a-",), ("1:-0:",), ("-1:a",), ("2:é3:1:b",)]
    assert_same_rows(rows.select(manifest.record_digest("x", "y")), [(digest(t),) for (t,) in expected])


@pytest.mark.parametrize("levels", range(1, 8))
def test_every_node_has_its_own_place(levels):
    """The upper half of the levels comes first, then each subtree below it as a whole."""
    places = [manifest.place(levels, level, i) for level in range(levels) for i in range(3**level)]
    assert sorted(places) == list(range(len(places)))
    upper = levels // 2
    size = (3 ** (levels - upper) - 1) // 2
    for i in range(3**upper if levels > 1 else 0):
        start = manifest.place(levels, upper, i)
        below = [manifest.place(levels, upper + d, i * 3**d + j) - start for d in range(levels - upper) for j in range(3**d)]
        assert sorted(below) == list(range(size))
