"""Line deduplication against a plain rule, over insertions and deletions."""

import os

import pytest

from ratelake.llm import line_dedup
from ratelake.llm.cuckoo import CuckooFilter
from ratelake.llm.line_dedup import LineIndex

BLANK = " \t\n\x0b\x0c\r"


def lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text)


def expected(docs):
    """Text left of each (id, text), ids in order with null last."""
    holders = {}
    for i, t in docs:
        for line in (t or "").split("\n"):
            holders.setdefault(lower(line.strip(BLANK)), set()).add((i is None, i or 0))
    out = []
    for i, t in docs:
        lines = (t or "").split("\n")
        kept = [x for x in lines if len(k := lower(x.strip(BLANK))) < 10 or min(holders[k]) == (i is None, i or 0)]
        out.append((i, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out, key=str)


# Made up for the tests.
DOCS = [
    (3, "A common line here\nown line number three\nshort"),
    (1, "  a COMMON line here\t\nshort\nshort\n"),
    (2, None),
    (4, ""),
    (5, "ÄÖÜäöüÄÖÜ\nÄÖÜäöüÄÖÜß\nA common line here\nA common line here"),
    (6, "äöüäöüäöüß\nÄÖÜäöüÄÖÜß\nown line number three"),
    (None, "own line number three\nonly the last one has this"),
    (7, "x" * 5000 + "\n" + "x" * 5000),
    (7, "x" * 5000 + "\n" + "x" * 5000),
]


def rows(frame):
    return sorted(((r.doc_id, r.text, r.n_lines, r.n_dropped) for r in frame.collect()), key=str)


@pytest.fixture()
def table(spark):
    return spark.createDataFrame([(i, t, "c", 9) for i, t in DOCS], "doc_id long, text string, key string, n_lines int")


def test_one_insertion(spark, table):
    assert rows(LineIndex(spark).insert(table).deduplicate(table)) == expected(DOCS)


def test_insertions_and_deletions(spark, table):
    first, second = table.where("doc_id < 5"), table.where("doc_id >= 5 or doc_id is null")
    index = LineIndex(spark).insert(first).insert(second)
    assert rows(index.deduplicate(table)) == expected(DOCS)
    index.delete(table.where("doc_id in (1, 3)"))
    rest = [d for d in DOCS if d[0] not in (1, 3)]
    assert rows(index.deduplicate(table.where("doc_id is null or doc_id not in (1, 3)"))) == expected(rest)
    index.insert(table.where("doc_id in (1, 3)"))
    assert rows(index.deduplicate(table)) == expected(DOCS)


def test_growing_batches_and_reopening(spark, scratch, monkeypatch):
    """Each batch repeats lines of those before it, and outgrows the filters made so far."""
    monkeypatch.setattr(line_dedup, "SHARDS", 2)
    monkeypatch.setattr(line_dedup, "SHARD_LINES", 300)
    docs, start = [], 0
    for n in (40, 1500, 300):
        docs += [(i, f"repeated line {i % (n // 2 + 1)}\nline number {i}\nrepeated line {i // 2}") for i in range(start, start + n)]
        batch = spark.createDataFrame(docs[start:], "doc_id long, text string")
        start += n
        index = LineIndex(spark, scratch).insert(batch)
        assert rows(index.deduplicate(spark.createDataFrame(docs, batch.schema))) == expected(docs)
    assert index.shards > 2
    index = LineIndex(spark, scratch).delete(spark.range(0, 900).toDF("doc_id"))
    rest = spark.createDataFrame(docs[900:], batch.schema)
    assert rows(LineIndex(spark, scratch).deduplicate(rest)) == expected(docs[900:])


def test_unfinished_insertion_is_not_read(spark, scratch, table, monkeypatch):
    index = LineIndex(spark, scratch).insert(table.where("doc_id < 5"))
    monkeypatch.setattr(LineIndex, "_finish", lambda self: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        index.insert(table.where("doc_id >= 5 or doc_id is null"))
    monkeypatch.undo()
    index.insert(table.where("doc_id >= 5 or doc_id is null"))
    assert rows(index.deduplicate(table)) == expected(DOCS)


def test_empty_table(spark, table):
    assert LineIndex(spark).insert(table.limit(0)).deduplicate(table.limit(0)).count() == 0


def test_filter_holds_and_forgets():
    keys = [os.urandom(16) for _ in range(20_000)]
    held = CuckooFilter.for_keys(len(keys))
    assert held.add(b"".join(keys))
    assert held.contains(b"".join(keys)).all()
    held.remove(b"".join(keys[:10_000]))
    assert held.contains(b"".join(keys[10_000:])).all()
    assert held.contains(b"".join(keys[:10_000])).mean() < 0.01
    assert not CuckooFilter.for_keys(4).add(b"".join(keys[:100]))
