"""Every version the rate history ever held of each quote day, so that it can be read as of any run date.

A load only adds the rows of its run date, in a folder of their own; nothing is rewritten. When a row
was replaced follows from the later runs that hold its day, and is worked out on reading.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratelake.operators.history import CONFORMED_QUOTES_SQL, accepted_batches, refused_runs
from ratelake.operators.joins import bounded_broadcast, join_null_safe
from ratelake.schemas import HISTORY_COLUMNS
from ratelake.sinks.layout import cluster_by

log = logging.getLogger(__name__)

STORED = "date date, base string, currency string, rate float, known_from date"


def _store(rows: DataFrame, path: str) -> None:
    """Write rows by known_from; a run date written before is replaced by its rows here."""
    held = rows.select(*HISTORY_COLUMNS, "known_from").persist()
    try:
        cluster_by(held, "known_from").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("known_from").parquet(path)
    finally:
        held.unpersist()


def start_versions(table: DataFrame, path: str) -> None:
    """Begin with the rows of a table, which were known before any load."""
    _store(table.withColumn("known_from", F.lit(None).cast("date")), path)


def add_versions(batches: DataFrame, path: str) -> list:
    """Add conformed batches, one per run_date. Those holding a null day are refused; their run dates
    are logged and returned. Adding the same batches again changes nothing."""
    refused = [r[0] for r in refused_runs(batches).orderBy("run_date").collect()]
    if refused:
        log.warning("refused %d batches holding a null quote date: %s", len(refused), refused)
    _store(accepted_batches(batches).withColumn("known_from", F.col("run_date")), path)
    return refused


def read_versions(spark: SparkSession, path: str) -> DataFrame:
    """All rows ever held: date, base, currency and rate; known_from, the run date that brought the row,
    null if it was there from the start; and known_until, the run date that replaced it, null while it
    stands. Rows without a day are never replaced."""
    rows = spark.read.schema(STORED).parquet(path)
    runs = rows.where("date is not null").select("date", "known_from").distinct()
    following = F.lead("known_from").over(Window.partitionBy("date").orderBy(F.col("known_from").asc_nulls_first()))
    ends = runs.withColumn("known_until", following).where("known_until is not null")
    return join_null_safe(rows, bounded_broadcast(ends), ["date", "known_from"], "left").select(*HISTORY_COLUMNS, "known_from", "known_until")


def history_as_of(versions: DataFrame, day: dt.date) -> DataFrame:
    """The table as it stood after all loads up to a run date."""
    begun = F.col("known_from").isNull() | (F.col("known_from") <= F.lit(day))
    standing = F.col("known_until").isNull() | (F.col("known_until") > F.lit(day))
    return versions.where(begun & standing).select(*HISTORY_COLUMNS)


# SQL stating the expected result (DuckDB, over the feed tables as views).
VERSIONED_HISTORY_SQL = f"""
WITH c AS ({CONFORMED_QUOTES_SQL}),
     a AS (SELECT * FROM c WHERE run_date NOT IN (SELECT run_date FROM c WHERE date IS NULL)),
     v AS (SELECT date, base, currency, rate, CAST(NULL AS DATE) AS known_from FROM rate_history
           UNION ALL SELECT date, base, currency, rate, run_date FROM a)
SELECT *, (SELECT min(run_date) FROM a WHERE a.date = v.date AND (v.known_from IS NULL OR a.run_date > v.known_from)) AS known_until
FROM v
"""
