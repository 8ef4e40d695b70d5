"""Encoding as a tree equals encoding the whole text, decoding gives the text back, and counts
per section add up."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ratelake.llm import byte_bpe, token_counts
from tests.llm.conftest import ODD_TEXTS, RANKS

WHOLE = byte_bpe.ByteBpe(RANKS.read_bytes(), leaf_chars=10**9)
TREE = byte_bpe.ByteBpe(RANKS.read_bytes(), leaf_chars=2)


@settings(max_examples=400, deadline=None)
@given(st.text(alphabet="ab're's  \n\t\r.,!1é漢 \x1c\x85", max_size=60))
def test_tree_equals_whole(text):
    assert TREE.encode(text) == WHOLE.encoding.encode_ordinary(text)
    assert WHOLE.encode(text) == WHOLE.encoding.encode_ordinary(text)
    assert TREE.decode(TREE.encode(text)) == text.encode()


def test_every_latin_character():
    for code in range(0x250):
        text = f"a{chr(code)}b {chr(code)}1 {chr(code)}{chr(code)}  {chr(code)}."
        assert TREE.encode(text) == WHOLE.encoding.encode_ordinary(text), code


def test_columns(spark, odd_docs, small_leaves):
    ids = odd_docs.select("text", byte_bpe.encode(small_leaves, F.col("text")).alias("ids"))
    rows = ids.select("text", "ids", byte_bpe.decode(small_leaves, F.col("ids")).alias("back"), byte_bpe.pack_ids(F.col("ids")).alias("packed")).collect()
    assert len(rows) == len(ODD_TEXTS)
    for r in rows:
        assert r.ids == WHOLE.encode(r.text or "")
        assert bytes(r.back) == (r.text or "").encode()
        assert bytes(r.packed) == b"".join(i.to_bytes(4, "little") for i in r.ids)
    assert ids.limit(0).select(byte_bpe.decode(small_leaves, F.col("ids"))).count() == 0


def test_line_counts_against_plain_rule(spark, odd_docs, small_leaves):
    for rule in token_counts.RULES:
        rows = token_counts.count_by_line(odd_docs, small_leaves, rule=rule).collect()
        got = {}
        for r in rows:
            got.setdefault(r.doc_id, []).append((r.char_start, r.char_end, r.n_tokens))
        for i, text in enumerate(ODD_TEXTS):
            text = text or ""
            lines = text.split("\n")
            assert [e - s for s, e, _ in got[i or None]] == [len(x) + (k < len(lines) - 1) for k, x in enumerate(lines)]
            assert sum(n for *_, n in got[i or None]) == len(WHOLE.encode(text))


def test_border_rules():
    import numpy as np

    # Tokens over characters 0-3, 3-8 and 8-9; sections begin at 0, 4 and 8.
    first, after, starts = np.array([0, 3, 8]), np.array([3, 8, 9]), np.array([0, 4, 8])
    assert token_counts.allot(first, after, starts, "start").tolist() == [2, 0, 1]
    assert token_counts.allot(first, after, starts, "most").tolist() == [1, 1, 1]


def test_fields(spark, small_leaves):
    docs = spark.createDataFrame([(1, "A title", None, "Body text. More.")], "doc_id long, title string, note string, body string")
    rows = token_counts.count_by_field(docs, small_leaves, ["title", "note", "body"]).collect()
    assert [r.field for r in rows] == ["title", "note", "body"]
    assert sum(r.n_tokens for r in rows) == len(WHOLE.encode("A title\n\nBody text. More."))
