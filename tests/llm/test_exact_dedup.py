"""Exact deduplication against a plain dictionary, with texts frequent and rare."""

import hashlib

from ratelake.llm.exact_dedup import keep_one_per_text


def expected(rows):
    groups = {}
    for i, t in rows:
        key = "".join(c for c in t or "" if c not in " \t\n\x0b\x0c\r")
        groups.setdefault(key, []).append((-len(t or ""), i is None, i or 0, i))
    return {
        i: (min(g)[3], len(g), min(g)[3] == i, hashlib.sha256(k.encode()).hexdigest())
        for k, g in groups.items()
        for _, _, _, i in g
    }


def test_against_dictionary(spark):
    texts = [None, "", " \n", "a b", "ab", "a  b", "b a", "ä b", "äb", "\x00", "long " * 5000]
    rows = [(i, texts[i % len(texts)]) for i in range(1, 60)] + [(100 + i, f"unique {i}") for i in range(40)] + [(None, "ab")]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, __id string, group_size long")
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in keep_one_per_text(docs).collect()}
    assert got == expected(rows)


def test_empty_table(spark):
    assert keep_one_per_text(spark.createDataFrame([], "doc_id long, text string")).count() == 0
