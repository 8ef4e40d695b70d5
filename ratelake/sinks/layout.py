"""Clustering rows for a write partitioned by a column (a quote day or a run date).

Each partition value gets ``ceil(rows / rows_per_file)`` buckets, chosen by a hash of the row,
and rows are hash-partitioned on (value, bucket) over at least as many tasks as the session
sets. A small value is written as one file; a value holding a large share of the rows is spread
over several tasks and files instead of landing in one. Bucketing by row content is
deterministic, so a retried task writes the same rows again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelake.operators.joins import KeyTable, join_null_safe

# Target rows per written file.
ROWS_PER_FILE = 2_000_000


def write_tasks(rows: DataFrame) -> int:
    """Number of write tasks: the session's shuffle partition count, sized for the cluster."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def cluster_by(
    rows: DataFrame,
    column: str,
    counts: KeyTable | None = None,
    rows_per_file: int = ROWS_PER_FILE,
) -> DataFrame:
    """``rows`` clustered for a write partitioned by ``column``.

    ``counts`` is a key table of (column, n_rows); when omitted it is computed from ``rows``,
    which callers should then have persisted.
    """
    if counts is None:
        counts = KeyTable(rows.groupBy(column).agg(F.count(F.lit(1)).alias("n_rows")))
    buckets = counts.frame.select(
        column, F.greatest(F.lit(1), F.ceil(F.col("n_rows") / F.lit(rows_per_file))).cast("int").alias("__buckets")
    )
    side = F.broadcast(buckets) if counts.small else buckets
    data_columns = rows.columns
    salted = join_null_safe(rows, side, [column], "left").withColumn(
        "__bucket", F.pmod(F.xxhash64(*data_columns), F.coalesce(F.col("__buckets"), F.lit(1)))
    )
    # A write by partition sorts a task's rows in memory, so the tasks grow in number with the rows.
    n_rows = counts.frame.agg(F.sum("n_rows")).first()[0] or 0
    tasks = max(write_tasks(rows), -(-n_rows // rows_per_file))
    return salted.repartition(tasks, column, "__bucket").select(*data_columns)
