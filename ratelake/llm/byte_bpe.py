"""Byte-level BPE: text to token ids and back.

A text is encoded as a tree. Its two halves are encoded on their own, and where they meet a
window around the cut is encoded again. The window grows to both sides until it ends where a
non-space character is followed by a space or line break. The split pattern never matches across
such a place, so no token outside the window depends on what lies inside it, and the joined ids
equal those of the whole text. Joining is associative: any tree over the same text gives the same
ids. Decoding joins the bytes of the parts.
"""

from __future__ import annotations

import base64
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# How a text is split before byte pairs are merged; it belongs to the rank file.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Longer texts are encoded as a tree.
LEAF_CHARS = 2048
WINDOW_CHARS = 64

_STABLE = re.compile(r"(?<=\S)[ \n]")


def _stable_before(text: str, at: int) -> int:
    """The last place up to ``at`` where no token can cross, or 0."""
    width = WINDOW_CHARS
    while True:
        start = max(0, at - width)
        found = [m.start() for m in _STABLE.finditer(text, start, at + 1)]
        if found or start == 0:
            return found[-1] if found else 0
        width *= 2


def _stable_after(text: str, at: int) -> int:
    """The first place from ``at`` on where no token can cross, or the end."""
    found = _STABLE.search(text, at)
    return found.start() if found else len(text)


class ByteBpe:
    """Encoder and decoder for one rank file. Travels to the workers as the file's bytes and
    builds its tables there, once per worker."""

    def __init__(self, ranks: bytes, leaf_chars: int = LEAF_CHARS):
        self.ranks = ranks
        self.leaf_chars = max(2, leaf_chars)
        self._encoding = None

    def __getstate__(self) -> dict:
        return {"ranks": self.ranks, "leaf_chars": self.leaf_chars, "_encoding": None}

    @property
    def encoding(self):
        if self._encoding is None:
            import tiktoken

            table = {}
            for line in self.ranks.splitlines():
                if line:
                    token, rank = line.split()
                    table[base64.b64decode(token)] = int(rank)
            self.lengths = np.zeros(max(table.values()) + 1, np.int64)
            for token, rank in table.items():
                self.lengths[rank] = len(token)
            self._encoding = tiktoken.Encoding(
                "byte-bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens={}
            )
        return self._encoding

    def encode(self, text: str) -> list[int]:
        if len(text) <= self.leaf_chars:
            return self.encoding.encode_ordinary(text)
        middle = len(text) // 2
        return self._join(text, middle, self.encode(text[:middle]), self.encode(text[middle:]))

    def _join(self, text: str, cut: int, left: list[int], right: list[int]) -> list[int]:
        start, end = _stable_before(text, cut), _stable_after(text, cut)
        stale = len(text[start:cut].encode())
        keep = len(left)
        while stale > 0:
            keep -= 1
            stale -= int(self.lengths[left[keep]])
        stale = len(text[cut:end].encode())
        skip = 0
        while stale > 0:
            stale -= int(self.lengths[right[skip]])
            skip += 1
        return left[:keep] + self.encoding.encode_ordinary(text[start:end]) + right[skip:]

    def decode(self, ids: list[int]) -> bytes:
        if len(ids) <= self.leaf_chars:
            return self.encoding.decode_bytes(ids)
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])


def load_bpe(spark: SparkSession, rank_file: str, leaf_chars: int = LEAF_CHARS):
    """Read a rank file (about 1 MB, of fixed size) and hand it to all workers."""
    return spark.sparkContext.broadcast(ByteBpe(Path(rank_file).read_bytes(), leaf_chars))


def encode(bpe, text: Column) -> Column:
    """Token ids (``array<int>``) of each whole text, without special tokens. Null or empty text
    has no tokens."""

    @F.arrow_udf("array<int>")
    def ids_of(texts: pa.Array) -> pa.Array:
        each = [np.array(bpe.value.encode(t or ""), np.int32) for t in texts.to_pylist()]
        ends = np.cumsum([0, *map(len, each)], dtype=np.int32)
        flat = np.concatenate(each) if each else np.zeros(0, np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))

    return ids_of(text)


def decode(bpe, ids: Column) -> Column:
    """The bytes that token ids stand for. Null ids give null."""

    @F.arrow_udf("binary")
    def bytes_of(rows: pa.Array) -> pa.Array:
        flat, ends = rows.values.to_numpy(zero_copy_only=False), rows.offsets.to_numpy()
        known = rows.is_valid().to_pylist()
        parts = zip(known, ends[:-1], ends[1:])
        return pa.array([bpe.value.decode(flat[a:b].tolist()) if k else None for k, a, b in parts], pa.binary())

    return bytes_of(ids)


def pack_ids(ids: Column) -> Column:
    """Token ids as little-endian unsigned 32-bit integers, the usual form of training shards.
    Null ids give null."""

    @F.arrow_udf("binary")
    def packed(rows: pa.Array) -> pa.Array:
        flat = rows.values.to_numpy(zero_copy_only=False).astype("<u4")
        ends = rows.offsets.to_numpy()
        known = rows.is_valid().to_pylist()
        return pa.array(
            [flat[a:b].tobytes() if k else None for k, a, b in zip(known, ends[:-1], ends[1:])], pa.binary()
        )

    return packed(ids)
