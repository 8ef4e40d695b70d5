"""Folding landed snapshot documents into the rate history as they arrive.

The result must equal loading, in run-date order, one batch per run date made of all that run
date's documents, whenever they arrive. Each micro-batch therefore:

1. stages its documents' flattened, still raw rows (partitioned by run date); a replayed
   micro-batch stages them again, which cleaning undoes, as it drops repeated rows;
2. recomputes the batches of the run dates it touched from all their staged documents (a
   document arriving late for a run date joins that run date's batch) and records, per run
   date, the quote days it holds and whether it is refused (holds a null day);
3. for every quote day those batches hold, finds the latest accepted run date holding it in
   that small index, and rewrites the day's partition of the history table with that run's
   rows, or with the starting table's rows when no accepted batch holds the day.

Every step is a pure function of the staged documents and the starting table, so a load stopped
at any point and started again gives the same table. The state folder and the stream's checkpoint
belong together: micro-batches are ordered by their ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratelake.operators.clean import clean_quotes
from ratelake.operators.history import conform
from ratelake.operators.joins import KeyTable
from ratelake.operators.snapshots import flatten_rates
from ratelake.schemas import HISTORY_COLUMNS
from ratelake.sinks.files import parquet_exists
from ratelake.sinks.history_table import history_exists, read_history, write_days, write_history
from ratelake.sinks.layout import cluster_by
from ratelake.streaming.sources import read_stream, run_to_completion

SNAPSHOT_DOC = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("run_date", T.DateType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("base", T.StringType()),
        T.StructField("rates", T.MapType(T.StringType(), T.StringType())),
        T.StructField("provider_ts", T.LongType()),
    ]
)

# The quote days that each run date's batch holds, as of a micro-batch.
RUN_DAYS = T.StructType(
    [
        T.StructField("run_date", T.DateType()),
        T.StructField("date", T.DateType()),
        T.StructField("refused", T.BooleanType()),
        T.StructField("batch", T.LongType()),
    ]
)


class HistoryFold:
    """The state folders of one incremental load, and the per-micro-batch fold."""

    def __init__(self, spark: SparkSession, start: DataFrame, history: str, state: str):
        self.spark = spark
        self.start = start.select(*HISTORY_COLUMNS)
        self.history = history
        self.staged = f"{state.rstrip('/')}/staged"
        self.index = f"{state.rstrip('/')}/run_days"

    def ensure_table(self) -> None:
        """Create the table as it starts, if absent."""
        if not history_exists(self.spark, self.history):
            write_history(self.start, self.history)

    def _batches(self, run_dates: list, staged: DataFrame) -> DataFrame:
        """Conformed batches (with run_date) of the given run dates, from all staged rows."""
        raw = staged.where(F.col("run_date").isin(run_dates)).select("run_date", "date", "base", "currency", "rate")
        return conform(clean_quotes(raw))

    def _run_days(self, batch_id: int) -> DataFrame | None:
        """The index as the micro-batch before this one left it."""
        if not parquet_exists(self.spark, self.index):
            return None
        earlier = self.spark.read.schema(RUN_DAYS).parquet(self.index).where(F.col("batch") < batch_id)
        last = earlier.agg(F.max("batch")).first()[0]
        return None if last is None else earlier.where(F.col("batch") == last).drop("batch")

    def fold(self, docs: DataFrame, batch_id: int) -> None:
        spark = self.spark
        docs = docs.where("run_date is not null")
        run_dates = [r[0] for r in docs.select("run_date").distinct().collect()]
        if not run_dates:
            return
        # 1. Stage the documents.
        flat = flatten_rates(docs, keep=("run_date", "date", "base")).persist()
        cluster_by(flat, "run_date").write.mode("append").partitionBy("run_date").parquet(self.staged)
        flat.unpersist()
        if not parquet_exists(spark, self.staged):
            return
        staged = spark.read.parquet(self.staged)  # listed once for the rest of the fold

        # 2. Index the touched run dates: quote days held, refused or not.
        batches = self._batches(run_dates, staged).persist()
        try:
            refused = batches.groupBy("run_date").agg(F.max(F.col("date").isNull()).alias("refused"))
            days = batches.where(F.col("date").isNotNull()).select("run_date", "date").distinct()
            # Each micro-batch writes the whole index, a few rows per run date, and reads only the
            # one before its own.
            current = days.join(refused, "run_date", "right").select("run_date", "date", "refused")
            before = self._run_days(batch_id)
            if before is not None:
                current = current.unionByName(before.where(~F.col("run_date").isin(run_dates)))
            index = KeyTable(current)
            index.frame.coalesce(1).write.mode("append").parquet(f"{self.index}/batch={batch_id}")
            touched = KeyTable(days.select("date").distinct())
            if touched.rows == 0:
                return

            # 3. Rewrite the touched days from their latest accepted run, or the start table.
            winners = KeyTable(
                index.frame.where(~F.col("refused") & F.col("date").isNotNull())
                .join(touched.side(), "date", "left_semi")
                .groupBy("date")
                .agg(F.max("run_date").alias("run_date"))
            )
            rows = self.start.join(touched.side(), "date", "left_semi").join(winners.side("date"), "date", "left_anti")
            # Winning runs touched by this fold are already cleaned in ``batches``; only runs of
            # earlier folds are cleaned again from their staged documents.
            fresh = batches.join(winners.side(), ["date", "run_date"], "left_semi")
            touched_runs = {str(d) for d in run_dates}
            earlier = [
                r[0] for r in winners.frame.select("run_date").distinct().collect() if str(r[0]) not in touched_runs
            ]
            if earlier:
                fresh = fresh.unionByName(
                    self._batches(earlier, staged).join(winners.side(), ["date", "run_date"], "left_semi")
                )
            rows = rows.unionByName(fresh.select(*HISTORY_COLUMNS))
            rows = rows.persist()
            write_days(rows, self.history, touched.frame)
            rows.unpersist()
        finally:
            batches.unpersist()


def incremental_snapshot_load(
    spark: SparkSession,
    source: str,
    start: DataFrame,
    history: str,
    state: str,
    checkpoint: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Fold snapshot-document files under ``source`` into the catalog table ``history``,
    which starts as ``start`` when absent. Returns the table once the stream is drained."""
    fold = HistoryFold(spark, start, history, state)
    stream = read_stream(spark, source, SNAPSHOT_DOC, files_per_batch)
    writer = stream.writeStream.foreachBatch(fold.fold)
    fold.ensure_table()
    run_to_completion(writer, checkpoint)
    return read_history(spark, history)
