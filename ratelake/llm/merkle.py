"""Document fingerprints as hash trees.

A text is a tree: blocks that start at a blank line are sections, their lines are paragraphs, and
a paragraph is cut into phrases at sentence ends and after at most eight words. A phrase is hashed
as it stands, and every node above hashes its children. Equal roots mean equal texts; where they
differ, the differing branches lead to the edited phrases.

A fingerprint is the digest of the root, a colon, and the tree: four characters for each phrase,
``.`` after a paragraph and ``/`` after a section. It takes about a tenth of the text, and two
versions can be compared without their texts.
"""

from __future__ import annotations

import re
from base64 import urlsafe_b64encode
from collections import Counter
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

PHRASE_WORDS = 8
# Words up to a sentence end or the eighth word, with the white space around them.
_PHRASE = re.compile(rb"(?:\S++(?<![.!?])\s++){0,%d}+\S*+\s*+" % (PHRASE_WORDS - 1))
_SECTION = re.compile(rb"(?<=\n)(?=\n)")
# A phrase's digest in the fingerprint: 3 bytes, 4 characters.
_PHRASE_BYTES, _PHRASE_CHARS = 3, 4


def _digest(data: bytes) -> bytes:
    return blake2b(data, digest_size=16).digest()


def text_fingerprint(text: str) -> str:
    tree, sections = [], []
    for section in _SECTION.split(text.encode()):
        paragraphs = []
        for line in section.splitlines(keepends=True):
            phrases = [_digest(p) for p in _PHRASE.findall(line) if p]
            paragraphs.append(_digest(b"".join(phrases)))
            tree.append(urlsafe_b64encode(b"".join([p[:_PHRASE_BYTES] for p in phrases])).decode())
            tree.append(".")
        sections.append(_digest(b"".join(paragraphs)))
        tree.append("/")
    return _digest(b"".join(sections)).hex() + ":" + "".join(tree)


def _phrases(paragraphs: str) -> list[str]:
    return [paragraphs[i : i + _PHRASE_CHARS] for i in range(0, len(paragraphs), _PHRASE_CHARS)]


def phrase_likeness(one: str, other: str) -> float:
    """Share of phrases that two fingerprints have in common, from 0 to 1."""
    if one == other:
        return 1.0
    a, b = (_phrases(x.partition(":")[2].replace(".", "").replace("/", "")) for x in (one, other))
    if not a or not b:
        return 0.0
    return 2 * (Counter(a) & Counter(b)).total() / (len(a) + len(b))


def edits(one: str, other: str) -> list[tuple[int, int, int]]:
    """Where the second version has phrases that its counterpart in the first has not: (section,
    paragraph in it, phrase in it), each from 0. Equal branches are skipped whole; a paragraph
    that moved within its section is not an edit."""
    found = []
    if one == other:
        return found
    old, new = (x.partition(":")[2].split("/")[:-1] for x in (one, other))
    known = set(old)
    for s, section in enumerate(new):
        if section in known:
            continue
        before = old[s].split(".")[:-1] if s < len(old) else []
        for p, paragraph in enumerate(section.split(".")[:-1]):
            if paragraph in before:
                continue
            there = set(_phrases(before[p])) if p < len(before) else set()
            found += [(s, p, i) for i, x in enumerate(_phrases(paragraph)) if x not in there]
    return found


def fingerprint(text: Column) -> Column:
    """Fingerprint of each whole text; null counts as empty."""

    @F.arrow_udf("string")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([text_fingerprint(t or "") for t in texts.to_pylist()], pa.string())

    return of(text)


def likeness(one: Column, other: Column) -> Column:
    """:func:`phrase_likeness` of two fingerprint columns; null if either is."""

    @F.arrow_udf("double")
    def of(a: pa.Array, b: pa.Array) -> pa.Array:
        pairs = zip(a.to_pylist(), b.to_pylist())
        return pa.array([None if x is None or y is None else phrase_likeness(x, y) for x, y in pairs], pa.float64())

    return of(one, other)


def edit_places(one: Column, other: Column) -> Column:
    """:func:`edits` of two fingerprint columns; null if either is."""
    place = pa.struct([("section", pa.int32()), ("paragraph", pa.int32()), ("phrase", pa.int32())])

    @F.arrow_udf("array<struct<section:int,paragraph:int,phrase:int>>")
    def of(a: pa.Array, b: pa.Array) -> pa.Array:
        pairs = zip(a.to_pylist(), b.to_pylist())
        rows = [None if x is None or y is None else [dict(zip(("section", "paragraph", "phrase"), e)) for e in edits(x, y)] for x, y in pairs]
        return pa.array(rows, pa.list_(place))

    return of(one, other)
