"""Removing lines that other documents hold too, over a corpus that grows and shrinks.

An index knows which lines occur in more than one document. It consists of tables in one folder:

* ``references``: one row per document and distinct line, appended with each insertion;
* ``removed``: the documents taken out again;
* ``counts``: how many documents hold a line and the first of them, for each line an insertion or
  removal touched. The latest entry of a line counts;
* ``changes``: the lines that became repeated or ceased to be;
* ``filters``: cuckoo filters, one per shard of the lines, holding the lines that are repeated. Their
  number and size grow with the lines.

Most lines occur once. The filters recognise them, so that only the few others are looked up in
the exact counts, which decide. Because a cuckoo filter can forget, deleting a document brings
back the lines that are no longer repeated.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelake.llm.cuckoo import CuckooFilter
from ratelake.session import scratch_path
from ratelake.sinks.files import parquet_exists

MIN_CHARS = 10
# Filters at least, and repeated lines that one has room for at most; a filter takes up to six bytes a line.
SHARDS = 64
SHARD_LINES = 1 << 18
# A shard's lines are probed in so many streams, so that one very common line does not hold up a task.
STREAMS = 8
_BLANK = b" \t\n\x0b\x0c\r"
# What the index notes of each finished insertion or removal.
STEP = "step int, folder string, tables array<string>, repeated long, room long, shards int, since int"


def _key(line: bytes) -> bytes | None:
    """Hash of a line without outer white space and in lower case (A-Z); None if it is short."""
    line = line.strip(_BLANK).lower()
    if len(line) < MIN_CHARS or (len(line) < 4 * MIN_CHARS and len(line.decode()) < MIN_CHARS):
        return None
    return xxhash.xxh3_128_digest(line)


def line_keys(text: Column) -> Column:
    """The distinct keys of a text's lines of at least ten characters. Null gives none."""

    @F.arrow_udf("array<binary>")
    def of(texts: pa.Array) -> pa.Array:
        rows = [{_key(x) for x in (t or b"").split(b"\n")} - {None} for t in texts.cast(pa.binary()).to_pylist()]
        return pa.array([list(r) for r in rows], pa.list_(pa.binary()))

    return of(text)


def drop_lines(text: Column, keys: Column) -> Column:
    """The text without the lines of the given keys, with n_lines and n_dropped."""
    fields = pa.struct([("text", pa.string()), ("n_lines", pa.int64()), ("n_dropped", pa.int64())])

    @F.arrow_udf("struct<text:string,n_lines:bigint,n_dropped:bigint>")
    def of(texts: pa.Array, dropped: pa.Array) -> pa.Array:
        out = []
        for t, keys in zip(texts.cast(pa.binary()).to_pylist(), dropped.to_pylist()):
            lines = (t or b"").split(b"\n")
            kept = lines
            if keys:
                keys = set(keys)
                kept = [x for x in lines if _key(x) not in keys]
            out.append({"text": b"\n".join(kept).decode(), "n_lines": len(lines), "n_dropped": len(lines) - len(kept)})
        return pa.array(out, fields)

    return of(text, keys)


def _joined(column: pa.ChunkedArray) -> bytes:
    return b"".join(column.to_pylist())


def _shard(key: Column, shards: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(shards)).cast("int")


class LineIndex:
    """Which lines the documents inserted so far share. Ids must be comparable, and a document is
    known by its id; rows that repeat an id are one document, and a null id is a document too,
    the last in order.

    An index lasts as long as its folder, and is opened again by naming that. One writer at a time may
    change it. A change counts once all its tables are written; what an unfinished one left behind is
    not read."""

    def __init__(self, spark: SparkSession, folder: str | None = None, id_type: str = "long"):
        self.spark = spark
        self.folder = folder or scratch_path(spark, "line-index")
        self.schemas = {
            "references": f"key binary, id {id_type}",
            "removed": f"id {id_type}",
            "counts": f"key binary, n_docs long, first struct<last:boolean,id:{id_type}>",
            "changes": "key binary, repeated boolean",
            "filters": "shard int, filter binary",
        }
        self._open()

    def _open(self) -> None:
        """Read which changes were finished. Each left a row with the folder and names of its tables,
        the number of repeated lines after it, and the size of the filters."""
        path = f"{self.folder}/steps"
        steps = self.spark.read.schema(STEP).parquet(path).orderBy("step").collect() if parquet_exists(self.spark, path) else []
        self.step = steps[-1].step if steps else 0
        self.tables = {name: [f"{self.folder}/{s.folder}/{name}" for s in steps if name in s.tables] for name in self.schemas}
        self.repeated, self.room, self.shards, self.since = steps[-1][3:] if steps else (0, 0, 0, 0)

    def _start(self) -> None:
        self._open()
        self.step += 1
        self.name = f"{self.step}-{uuid.uuid4().hex[:12]}"

    def _finish(self) -> None:
        tables = [name for name, paths in self.tables.items() if f"{self.folder}/{self.name}/{name}" in paths]
        row = (self.step, self.name, tables, self.repeated, self.room, self.shards, self.since)
        self.spark.createDataFrame([row], STEP).coalesce(1).write.mode("append").parquet(f"{self.folder}/steps")

    def _read(self, name: str, paths: list[str]) -> DataFrame:
        schema = self.schemas[name] + ", step int"
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def _table(self, name: str) -> DataFrame:
        """All entries of a table, with the step that wrote them."""
        return self._read(name, self.tables[name])

    def _write(self, name: str, rows: DataFrame) -> DataFrame:
        """Write this step's entries of a table and read them back."""
        path = f"{self.folder}/{self.name}/{name}"
        rows.withColumn("step", F.lit(self.step)).write.parquet(path)
        self.tables[name].append(path)
        return self._read(name, [path]).drop("step")

    def _references(self) -> DataFrame:
        """References of the documents that are in the index now."""
        held = self._table("references")
        if not self.tables["removed"]:
            return held
        gone = self._table("removed").groupBy("id").agg(F.max("step").alias("gone"))
        return held.join(gone, held["id"].eqNullSafe(gone["id"]) & (gone["gone"] > held["step"]), "left_anti")

    def _counts(self) -> DataFrame:
        latest = self._table("counts")
        if len(self.tables["counts"]) <= 1:
            return latest.drop("step")
        return latest.groupBy("key").agg(F.max_by(F.struct("n_docs", "first"), "step").alias("v")).select("key", "v.*")

    def insert(self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> LineIndex:
        """Add documents whose ids are not in the index."""
        self._start()
        keys = docs.select(F.col(id_column).alias("id"), F.explode(line_keys(F.col(text_column))).alias("key"))
        self._refresh(self._write("references", keys.select("key", "id")))
        return self

    def delete(self, ids: DataFrame, id_column: str = "doc_id") -> LineIndex:
        """Take documents out again."""
        self._start()
        gone = self._write("removed", ids.select(F.col(id_column).alias("id")).distinct())
        held = self._table("references")
        self._refresh(held.join(gone, held["id"].eqNullSafe(gone["id"]), "left_semi"))
        return self

    def _refresh(self, touched: DataFrame) -> None:
        """Count the touched lines anew, and bring the filters up to date."""
        known = bool(self.tables["counts"])
        before = self._counts()
        held = self._references()
        keys = touched.select("key").distinct()
        if known:
            held = held.join(keys, "key", "left_semi")
        counted = held.groupBy("key").agg(
            F.count(F.lit(1)).alias("n_docs"),
            F.min(F.struct(F.col("id").isNull().alias("last"), "id")).alias("first"),
            F.max(F.struct(F.col("id").isNull().alias("last"), "id")).alias("final"),
        )
        # Repeated rows of one document are one holder.
        counted = counted.select("key", F.when(F.col("first") == F.col("final"), 1).otherwise(F.col("n_docs")).alias("n_docs"), "first")
        if known:
            counted = keys.join(counted, "key", "left").withColumn("n_docs", F.coalesce("n_docs", F.lit(0)))
            now = self._write("counts", counted)
            change = now.join(before.select("key", F.col("n_docs").alias("was")), "key", "left").select(
                "key", (F.col("n_docs") > 1).alias("repeated"), F.coalesce(F.col("was") > 1, F.lit(False)).alias("was")
            )
            change = self._write("changes", change.where("repeated <> was").drop("was"))
        else:
            # Lines held once need no entry while there is no other.
            change = self._write("counts", counted.where("n_docs > 1")).select("key", F.lit(True).alias("repeated"))
        self._update_filters(change)
        self._finish()

    def _filters(self) -> DataFrame:
        """The latest filter of each shard, since they were last built anew."""
        held = self._table("filters").where(F.col("step") >= self.since)
        return held.groupBy("shard").agg(F.max_by("filter", "step").alias("filter"))

    def _update_filters(self, change: DataFrame) -> None:
        """Enter the changed lines. When there are more repeated lines than the filters have room for,
        all are built anew from the exact counts, with twice the room they need now."""
        self.repeated += change.agg(F.sum(F.when(F.col("repeated"), 1).otherwise(-1))).first()[0] or 0
        if self.repeated > self.room or not self.since:
            self.since, self.room = self.step, 2 * self.repeated
            self.shards = max(SHARDS, 1 << math.ceil(math.log2(max(1, self.room / SHARD_LINES))))
            change = self._counts().where("n_docs > 1").select("key", F.lit(True).alias("repeated"))
        # Lines fall to shards by chance, so that one may get somewhat more than its part.
        part = self.room / self.shards
        room = math.ceil(part + 8 * math.sqrt(part) + 8)

        def updated(old: pa.Table, new: pa.Table) -> pa.Table:
            if not new.num_rows:
                return old.slice(0, 0)
            flags = new.column("repeated")
            added, removed = new.filter(flags), new.filter(pa.compute.invert(flags))
            held = CuckooFilter.from_bytes(old.column("filter")[0].as_py()) if old.num_rows else CuckooFilter.for_keys(room)
            held.remove(_joined(removed.column("key")))
            if not held.add(_joined(added.column("key"))):
                raise RuntimeError("a cuckoo filter is full below its capacity")
            return pa.table({"shard": new.column("shard")[:1], "filter": pa.array([held.to_bytes()], pa.binary())})

        change = change.select(_shard(F.col("key"), self.shards).alias("shard"), "key", "repeated")
        self._write("filters", self._filters().groupBy("shard").cogroup(change.groupBy("shard")).applyInArrow(updated, self.schemas["filters"]))

    def repeated_lines(self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
        """(id, key) of each line that the documents hold but that belongs to another one."""
        stream = F.pmod(F.xxhash64("id"), F.lit(STREAMS)).cast("int")
        lines = docs.select(F.col(id_column).alias("id"), F.explode(line_keys(F.col(text_column))).alias("key"))
        lines = lines.select(_shard(F.col("key"), max(1, self.shards)).alias("shard"), stream.alias("stream"), "id", "key", F.lit(None).cast("binary").alias("filter"))
        filters = self._filters().select(
            "shard", F.explode(F.sequence(F.lit(0), F.lit(STREAMS - 1))).alias("stream"),
            F.lit(None).cast(lines.schema["id"].dataType).alias("id"), F.lit(None).cast("binary").alias("key"), "filter",
        )

        def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            """Rows come sorted by shard, each shard's filter before its lines."""
            at, held = None, None
            for batch in batches:
                table = pa.Table.from_batches([batch])
                shards = table.column("shard").to_numpy()
                starts = [0, *((shards[1:] != shards[:-1]).nonzero()[0] + 1).tolist(), len(shards)]
                for a, b in zip(starts, starts[1:]):
                    part = table.slice(a, b - a)
                    if b > a and shards[a] != at:
                        at, held = shards[a], None
                    isfilter = part.column("filter").is_valid()
                    for data in part.filter(isfilter).column("filter").to_pylist():
                        held = CuckooFilter.from_bytes(data)
                    part = part.filter(pa.compute.invert(isfilter)).select(["id", "key"])
                    # A shard without a filter has no repeated line.
                    if held is not None and part.num_rows:
                        yield from part.filter(pa.array(held.contains(_joined(part.column("key"))))).to_batches()

        sorted_lines = lines.unionByName(filters).repartition("shard", "stream").sortWithinPartitions("shard", "stream", F.col("filter").isNull())
        likely = sorted_lines.mapInArrow(probe, lines.select("id", "key").schema)
        owner = self._counts().where("n_docs > 1").select("key", "first")
        return likely.join(owner, "key").where(~F.col("first.id").eqNullSafe(F.col("id"))).select("id", "key")

    def deduplicate(self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
        """The documents, all columns, with their texts reduced to the lines they own: those that
        are short, or that no document before holds. Adds n_lines and n_dropped. Null text counts
        as one empty line and comes back empty."""
        repeated = self.repeated_lines(docs, id_column, text_column)
        repeated = repeated.groupBy(F.col("id").alias("__holder")).agg(F.collect_list("key").alias("__keys"))
        joined = docs.join(repeated, docs[id_column].eqNullSafe(repeated["__holder"]), "left")
        done = joined.withColumn("__done", drop_lines(F.col(text_column), F.col("__keys")))
        others = [F.col("__done.text").alias(c) if c == text_column else F.col(c) for c in docs.columns if c not in ("n_lines", "n_dropped")]
        return done.select(*others, "__done.n_lines", "__done.n_dropped")
