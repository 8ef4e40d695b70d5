"""Near-duplicate documents by SetSketch.

A document is the set of its word shingles. Its sketch has registers that hold the smallest hash
of the set under many hash functions, on an exponential scale and cut to 16 bits. The steps of the
scale are so fine that unrelated sets hardly ever agree by chance. Sketches of parts merge to the
sketch of the whole by taking maxima. Similar sets agree in many registers, so
documents that agree in a whole band of registers are candidates. The likeliest similarity given
both sketches rules out most wrong candidates; the others are compared on their full sets.

Documents with equal sets are one from the start. Within a band's bucket, no list of all pairs is
made: every member is first compared with two centres. What is linked by then is one component.
Members outside the bucket's largest component are then compared with all others, in blocks of
bounded size, and each block returns only links that join components.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratelake.llm.components import components
from ratelake.llm.tables import stored
from ratelake.operators.joins import bounded_broadcast

BANDS, ROWS = 26, 5
REGISTERS = BANDS * ROWS
BASE = 1.001
# Estimates so far below the threshold are ruled out: over three standard errors.
MARGIN = 0.12
# Shingles that one side of a comparison within a bucket holds at once; a longer text is held alone.
BLOCK = 400_000

_rng = np.random.default_rng(20)
_FACTORS = _rng.integers(0, 2**32, REGISTERS, np.uint32) | np.uint32(1)
_SHIFTS = _rng.integers(0, 2**32, REGISTERS, np.uint32)


def shingles(text: bytes, words: int) -> np.ndarray:
    """Distinct hashes of all runs of ``words`` words, sorted. Words are split at white space and A-Z
    put in lower case. A text of fewer words has one shingle, a text without words none."""
    each = np.fromiter(map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64)
    if not len(each):
        return each
    n = min(words, len(each))
    total = np.full(len(each) - n + 1, n, np.uint64)
    for i in range(n):
        total = (total ^ each[i : len(each) - n + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
        total ^= total >> np.uint64(29)
    return np.unique(total)


def registers(items: np.ndarray) -> np.ndarray:
    """The sketch of a non-empty set of hashes."""
    low = np.full(REGISTERS, 2**32 - 1, np.uint32)
    mixed = (items >> np.uint64(32)).astype(np.uint32)
    for i in range(0, len(mixed), 2048):
        part = mixed[i : i + 2048]
        low = np.minimum(low, (part[None, :] * _FACTORS[:, None] + _SHIFTS[:, None]).min(axis=1))
    smallest = -np.log1p(-(low + 0.5) / 2**32)
    return np.clip(np.floor(4_000 - np.log(smallest) / np.log(BASE)), 0, 65_535).astype(np.uint16)


def likeliest_similarity(equal: np.ndarray, more: np.ndarray, less: np.ndarray, n_one: np.ndarray, n_other: np.ndarray) -> np.ndarray:
    """Jaccard similarity of greatest likelihood. ``equal``, ``more`` and ``less``: in how many
    registers the first sketch equals, exceeds and falls short of the second."""
    u = n_one / (n_one + n_other)
    v = 1 - u
    best = np.full(len(u), -np.inf)
    found = np.zeros(len(u))
    for share in np.linspace(0, 1, 51):
        j = share * np.minimum(u / v, v / u)
        above, below = (-np.log1p(-np.maximum(x, 1e-9) * (BASE - 1) / BASE) / np.log(BASE) for x in (u - v * j, v - u * j))
        fit = more * np.log(above) + less * np.log(below) + equal * np.log(np.maximum(1e-9, 1 - above - below))
        better = fit > best
        best[better], found[better] = fit[better], j[better]
    return found


def sketch(text: Column, words: int) -> Column:
    """``struct<n_shingles, digest, registers>``; digest and registers are null for an empty set."""
    fields = pa.struct([("n_shingles", pa.int64()), ("digest", pa.binary()), ("registers", pa.binary())])

    @F.arrow_udf("struct<n_shingles:bigint,digest:binary,registers:binary>")
    def of(texts: pa.Array) -> pa.Array:
        rows = []
        for t in texts.cast(pa.binary()).to_pylist():
            s = shingles(t or b"", words)
            rows.append({"n_shingles": len(s)} | ({"digest": xxhash.xxh3_128_digest(s.tobytes()), "registers": registers(s).tobytes()} if len(s) else {}))
        return pa.array(rows, fields)

    return of(text)


def _matrix(sketches: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """One row of registers per sketch."""
    return np.frombuffer(b"".join(sketches.to_pylist()), np.uint16).reshape(-1, REGISTERS)


def _similar(one: np.ndarray, other: np.ndarray, threshold: float) -> bool:
    """Whether two full sets are similar enough."""
    both = len(np.intersect1d(one, other, assume_unique=True))
    return 100 * both >= round(threshold * 100) * (len(one) + len(other) - both)


def _possible(pairs: DataFrame, sketches: DataFrame, threshold: float) -> DataFrame:
    """The pairs (a, b) whose sketches do not rule them out."""

    @F.arrow_udf("double")
    def estimate(x: pa.Array, y: pa.Array, n: pa.Array, m: pa.Array) -> pa.Array:
        one, other = (_matrix(c) for c in (x, y))
        counts = [f(one, other).sum(axis=1) for f in (np.equal, np.greater, np.less)]
        return pa.array(likeliest_similarity(*counts, n.to_numpy(), m.to_numpy()))

    a, b = (sketches.select(F.col("id").alias(c), F.col("n_shingles").alias(f"n_{c}"), F.col("registers").alias(f"r_{c}")) for c in "ab")
    both = pairs.join(a, "a").join(b, "b").where(F.least("n_a", "n_b") >= threshold * F.greatest("n_a", "n_b") - 1)
    return both.where(estimate("r_a", "r_b", "n_a", "n_b") >= threshold - MARGIN).select("a", "b")


def _linked(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """The pairs whose full sets are similar enough."""

    @F.arrow_udf("boolean")
    def similar(x: pa.Array, y: pa.Array) -> pa.Array:
        return pa.array([_similar(*(np.frombuffer(s.as_buffer(), np.uint64) for s in pair), threshold) for pair in zip(x, y)], pa.bool_())

    a, b = (sets.select(F.col("id").alias(c), F.col("items").alias(f"items_{c}")) for c in "ab")
    return pairs.join(a, "a").join(b, "b").where(similar("items_a", "items_b")).select("a", "b")


def _with_centres(members: DataFrame) -> DataFrame:
    """Distinct pairs (a, b) of each member with two centres of its bucket."""
    rank = F.struct(F.xxhash64("id").alias("order"), "id")
    centres = members.groupBy("bucket").agg(F.array(F.min(rank)["id"], F.max(rank)["id"]).alias("centres"))
    pairs = members.join(centres, "bucket").select("id", F.explode("centres").alias("centre")).where("id <> centre")
    return pairs.select(F.least("id", "centre").alias("a"), F.greatest("id", "centre").alias("b")).distinct()


def _between_components(members: DataFrame, sketches: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Links (a, b) between components of members (bucket, band, id, component) that share a bucket:
    enough of them to join all components that any link joins. Two members are compared in the
    first band that they share only."""
    size = F.greatest("n_shingles", F.lit(REGISTERS))
    sized = members.join(sketches.select("id", "n_shingles"), "id")
    parts = sized.groupBy("bucket", "component").agg(F.sum(size).alias("n"), F.count(F.lit(1)).alias("members"))
    buckets = parts.groupBy("bucket").agg(F.max(F.struct("n", "component")).alias("main"), F.sum("n").alias("n"), F.sum("members").alias("members"), F.count(F.lit(1)).alias("parts"))
    # Of up to three members, the two centres have met all.
    buckets = buckets.where("parts > 1 and members > 3")
    buckets = buckets.select("bucket", F.col("main.component").alias("main"), F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"), F.ceil((F.col("n") - F.col("main.n")) / BLOCK).cast("int").alias("stray_blocks"))
    # Each member outside the largest component meets every member once: in one cell of a grid.
    rows = members.join(buckets, "bucket")
    own, own_stray = (F.pmod(F.xxhash64("id"), F.col(c)).cast("int") for c in ("blocks", "stray_blocks"))
    every = rows.select("bucket", "band", "id", "component", own.alias("block"), F.explode(F.sequence(F.lit(0), F.col("stray_blocks") - 1)).alias("against"), F.lit(False).alias("stray"))
    strays = rows.where("component <> main").select("bucket", "band", "id", "component", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), own_stray.alias("against"), F.lit(True).alias("stray"))
    cells = every.unionByName(strays).join(sketches, "id").join(sets, "id")

    def compare(cell: pa.Table) -> pa.Table:
        one = cell.filter(cell.column("stray"))
        other = cell.filter(pa.compute.invert(cell.column("stray")))
        registers_one, registers_other = (_matrix(t.column("registers")) for t in (one, other))
        items_one, items_other = ([np.frombuffer(s.as_buffer(), np.uint64) for s in t.column("items")] for t in (one, other))
        n = other.column("n_shingles").to_numpy()
        names, group = np.unique(np.r_[one.column("component").to_numpy(), other.column("component").to_numpy()], return_inverse=True)
        group_one, group_other = group[: one.num_rows], group[one.num_rows :]
        joined = np.arange(len(names))
        band = cell.column("band")[0].as_py()
        links = []
        for i, own_items in enumerate(items_one):
            same = registers_one[i] == registers_other
            equal = same.sum(axis=1)
            near = np.flatnonzero((equal > (threshold - 2 * MARGIN) * REGISTERS) & (joined[group_other] != joined[group_one[i]]))
            near = near[same[near].reshape(-1, BANDS, ROWS).all(axis=2).argmax(axis=1) == band]
            if not len(near):
                continue
            more, less = (f(registers_one[i], registers_other[near]).sum(axis=1) for f in (np.greater, np.less))
            likely = likeliest_similarity(equal[near], more, less, np.full(len(near), len(own_items)), n[near])
            for k in near[likely >= threshold - MARGIN]:
                x, y = joined[group_one[i]], joined[group_other[k]]
                if x != y and _similar(own_items, items_other[k], threshold):
                    joined[joined == y] = x
                    links.append((group_one[i], group_other[k]))
        a, b = names[np.array(links, np.int64).reshape(-1, 2)].T
        return pa.table({"a": a, "b": b})

    id_type = members.schema["id"].dataType.simpleString()
    return cells.groupBy("bucket", "block", "against").applyInArrow(compare, f"a {id_type}, b {id_type}").distinct()


def _renamed(rows: DataFrame, column: str, joined: DataFrame) -> DataFrame:
    """The rows with the component that the node in a column belongs to by now."""
    names = joined.select(F.col("node").alias(column), F.col("component").alias("__component"))
    return rows.join(names, column, "left").withColumn(column, F.coalesce("__component", column)).drop("__component")


def near_duplicates(docs: DataFrame, words: int = 5, threshold: float = 0.8, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per input row: id, n_shingles, component_id (the smallest id that links lead to) and
    kept (whether that is the row's own).

    Links join documents whose sets of ``words``-word shingles have a Jaccard similarity of at least
    ``threshold``. A text that is null or has no words links with nothing. Rows that share an id
    count as one document; a row without an id links with nothing and is kept.
    """
    own = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    all_sketches = stored(own.select("id", sketch(F.col("text"), words).alias("s")).select("id", "s.*"))
    known = all_sketches.where("id is not null and digest is not null")
    first = known.groupBy("digest").agg(F.min(F.struct("id", "n_shingles", "registers")).alias("s"))
    sketches = stored(first.select("digest", "s.*"))

    bands = F.array(*[F.xxhash64(F.lit(i), F.substring("registers", 2 * i * ROWS + 1, 2 * ROWS)) for i in range(BANDS)])
    members = sketches.select("id", F.posexplode(bands).alias("band", "bucket"))
    shared = members.groupBy("bucket").agg(F.min("id").alias("x"), F.max("id").alias("y")).where("x <> y").select("bucket")
    members = stored(members.join(shared, "bucket").select("bucket", "band", "id"))
    sketches = sketches.drop("digest")

    candidates = bounded_broadcast(members.select("id").distinct())

    @F.arrow_udf("binary")
    def items(texts: pa.Array) -> pa.Array:
        return pa.array([shingles(t or b"", words).tobytes() for t in texts.cast(pa.binary()).to_pylist()], pa.binary())

    sets = stored(own.join(candidates, "id", "left_semi").select("id", items("text").alias("items")))

    likely = _possible(_with_centres(members), sketches, threshold)
    by_centres = stored(components(_linked(likely, sets, threshold)))
    members = stored(_renamed(members.withColumn("component", F.col("id")), "component", by_centres))
    by_blocks = stored(components(_between_components(members, sketches, sets, threshold)))

    result = all_sketches.join(first.select("digest", F.col("s.id").alias("first"), F.col("s.id").alias("component")), "digest", "left")
    result = _renamed(_renamed(result, "component", by_centres), "component", by_blocks)
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "first", "id"))
    return result.select(
        F.col("id").alias(id_column), "n_shingles", component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept")
    )
