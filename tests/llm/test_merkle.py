"""Hash-tree fingerprints: equality, likeness and the place of an edit."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ratelake.llm import merkle
from tests.llm.conftest import ODD_TEXTS

TEXTS = st.text(alphabet="ab .\n\r\x0bé", max_size=30)


@settings(max_examples=500, deadline=None)
@given(TEXTS, TEXTS)
def test_equal_exactly_for_equal_texts(a, b):
    assert (merkle.text_fingerprint(a) == merkle.text_fingerprint(b)) == (a == b)
    assert 0 <= merkle.phrase_likeness(merkle.text_fingerprint(a), merkle.text_fingerprint(b)) <= 1


def test_edit_is_located():
    text = "\n\n".join("\n".join(f"Section {s} has line {i}. It says {s * i}." for i in range(5)) for s in range(4))
    edited = text.replace("It says 6.", "It says nothing.", 1)
    a, b = merkle.text_fingerprint(text), merkle.text_fingerprint(edited)
    # Sections after the first begin with their blank line.
    assert merkle.edits(a, b) == [(2, 4, 1)]
    assert 0.9 < merkle.phrase_likeness(a, b) < 1
    assert merkle.edits(a, a) == []


def test_columns(spark, odd_docs):
    prints = odd_docs.select("text", merkle.fingerprint(F.col("text")).alias("f"))
    rows = prints.select("*", merkle.likeness(F.col("f"), F.lit(merkle.text_fingerprint("one"))).alias("l"), merkle.edit_places(F.col("f"), F.col("f")).alias("e")).collect()
    assert len(rows) == len(ODD_TEXTS)
    assert all(r.f == merkle.text_fingerprint(r.text or "") and r.e == [] for r in rows)
    assert [r.l for r in rows if r.text == "one"] == [1.0, 1.0]
