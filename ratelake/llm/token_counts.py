"""Token counts per section of a document.

Each whole text is encoded once, so counts add up to the count of the whole text. The character
spans of its tokens are then joined with the spans of its sections. A token that crosses a
border counts for one section only, by a rule:

* ``start``: the section that holds its first character;
* ``most``: the section that holds most of its characters, the earlier one on a tie.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RULES = ("start", "most")
_SECTIONS = "array<struct<section:int,char_start:int,char_end:int,n_tokens:bigint>>"


def token_spans(data: np.ndarray, token_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First character, and character after the last, of each token. ``data`` is the text in
    UTF-8. A token that holds part of a character's bytes covers that character."""
    ends = np.cumsum(token_bytes)
    character = np.cumsum((data & 0xC0) != 0x80) - 1
    return character[ends - token_bytes], character[ends - 1] + 1


def allot(first: np.ndarray, after: np.ndarray, starts: np.ndarray, rule: str) -> np.ndarray:
    """Tokens per section. ``starts``: where each section begins, ascending, from 0 on."""
    at = np.searchsorted(starts, first, "right") - 1
    if rule == "most":
        for i in np.flatnonzero(at != np.searchsorted(starts, after - 1, "right") - 1):
            last = np.searchsorted(starts, after[i] - 1, "right")
            borders = np.clip(np.append(starts[at[i] : last], after[i]), first[i], after[i])
            at[i] += int(np.argmax(np.diff(borders)))
    return np.bincount(at, minlength=len(starts))


def _sections(bpe, text: str, starts: np.ndarray | None, rule: str) -> list[dict]:
    ids = bpe.encode(text)
    data = np.frombuffer(text.encode(), np.uint8)
    if starts is None:
        starts = np.append(0, (np.cumsum((data & 0xC0) != 0x80))[data == 10])
    first, after = token_spans(data, bpe.lengths[ids]) if ids else (np.zeros(0, int),) * 2
    counts = allot(first, after, starts, rule)
    ends = np.append(starts[1:], len(text))
    return [
        {"section": i, "char_start": s, "char_end": e, "n_tokens": n}
        for i, (s, e, n) in enumerate(zip(starts.tolist(), ends.tolist(), counts.tolist()))
    ]


def count_by_line(docs: DataFrame, bpe, id_column: str = "doc_id", text_column: str = "text", rule: str = "start") -> DataFrame:
    """One row per line of each text: id, section (from 0), char_start, char_end (the line break
    belongs to its line) and n_tokens. Null or empty text is one empty line without tokens.
    Repeated rows are counted each; a null id stays null."""
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")

    @F.arrow_udf(_SECTIONS)
    def lines(texts: pa.Array) -> pa.Array:
        return pa.array([_sections(bpe.value, t or "", None, rule) for t in texts.to_pylist()], _ARROW_SECTIONS)

    found = docs.select(F.col(id_column), lines(F.col(text_column)).alias("__sections"))
    return found.select(id_column, F.inline("__sections"))


def count_by_field(docs: DataFrame, bpe, fields: Sequence[str], id_column: str = "doc_id", rule: str = "start") -> DataFrame:
    """One row per field of each document, encoded as one text with a line break after each field
    but the last. Same columns as :func:`count_by_line`, and ``field``. A null field is empty."""
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")

    @F.arrow_udf(_SECTIONS)
    def parts(rows: pa.Array) -> pa.Array:
        out = []
        for row in rows.to_pylist():
            texts = [t or "" for t in row]
            starts = np.cumsum([0, *(len(t) + 1 for t in texts[:-1])])
            out.append(_sections(bpe.value, "\n".join(texts), starts, rule))
        return pa.array(out, _ARROW_SECTIONS)

    values = F.array(*[F.col(f).cast("string") for f in fields])
    found = docs.select(F.col(id_column), parts(values).alias("__sections")).select(id_column, F.inline("__sections"))
    names = F.array(*[F.lit(f) for f in fields])
    return found.withColumn("field", F.get(names, F.col("section")))


_ARROW_SECTIONS = pa.list_(
    pa.struct([("section", pa.int32()), ("char_start", pa.int32()), ("char_end", pa.int32()), ("n_tokens", pa.int64())])
)
