"""Intermediate tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratelake.session import configure, scratch_path

# Rows that a Python worker holds at once: texts can be long, and their tokens take more room.
ROWS_PER_BATCH = 500


def corpus_session(spark: SparkSession) -> SparkSession:
    """Apply the settings that corpus jobs assume."""
    configure(spark).conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", ROWS_PER_BATCH)
    return spark


def stored(rows: DataFrame) -> DataFrame:
    """The rows, written to the shared checkpoint folder and read again. Later steps start from
    there if an executor is lost, and are planned by the table's true size."""
    path = scratch_path(rows.sparkSession, "table")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
