"""The rate history as a catalog table, with a Parquet folder for each quote day.

Anything that reads Spark tables or Parquet folders reads it. A daily load overwrites just the days
that it replaces. A rewrite of the whole table goes to a new folder first, and the table is pointed
there once it is complete, so that it shows as a whole or not at all. Folders of earlier versions
stay where they are.

The table finds its days by listing its folder, not from a list of partitions in the catalog, so that
moving it to another folder is a single change.
"""

from __future__ import annotations

import logging
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelake.operators.history import accepted_batches, refused_runs
from ratelake.operators.joins import KeyTable, join_null_safe
from ratelake.schemas import HISTORY, HISTORY_COLUMNS
from ratelake.sinks.layout import cluster_by

log = logging.getLogger(__name__)

# Folder of the rows without a day.
NO_DAY = "__HIVE_DEFAULT_PARTITION__"

_TABLE_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*(\.[A-Za-z_][A-Za-z0-9_]*)?$")


def _quoted(name: str) -> str:
    if not _TABLE_NAME.match(name):
        raise ValueError(f"invalid table name: {name!r}")
    return ".".join(f"`{part}`" for part in name.split("."))


@contextmanager
def _setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    before = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, before)


def read_history(spark: SparkSession, name: str) -> DataFrame:
    """The table's rows in (date, base, currency, rate) order."""
    spark.catalog.refreshTable(_quoted(name))
    return spark.table(_quoted(name)).select(*HISTORY_COLUMNS)


def history_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(_quoted(name))


def history_location(spark: SparkSession, name: str) -> str:
    """The folder that holds the table's days now."""
    details = spark.sql(f"DESCRIBE TABLE EXTENDED {_quoted(name)}")
    return details.where("col_name = 'Location'").first()["data_type"]


def _sql_text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def write_table(rows: DataFrame, name: str, folder: str | None = None) -> None:
    """Replace a small unpartitioned table, or create it under ``folder`` (default: the warehouse).
    Readers see the old rows until all new ones are written."""
    spark, table = rows.sparkSession, _quoted(name)
    exists = history_exists(spark, name)
    if exists:
        folder = history_location(spark, name).rpartition("/")[0]
    elif folder is None:
        folder = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/{name}"
    version = f"{folder}/{uuid.uuid4().hex}"
    rows.write.parquet(version)
    if exists:
        spark.sql(f"ALTER TABLE {table} SET LOCATION {_sql_text(version)}")
    else:
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
        spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet LOCATION {_sql_text(version)}")


def append_history(rows: DataFrame, name: str) -> None:
    """Add rows to the table and leave all it holds as it is."""
    held = rows.select(*HISTORY_COLUMNS).persist()
    try:
        # Inserts bind by position, with the partition column last.
        cluster_by(held, "date").select("base", "currency", "rate", "date").write.insertInto(_quoted(name))
    finally:
        held.unpersist()


def write_history(rows: DataFrame, name: str, folder: str | None = None) -> None:
    """Replace the whole table, or create it under ``folder`` (default: the warehouse). A write that
    fails leaves the table as it was."""
    spark, table = rows.sparkSession, _quoted(name)
    exists = history_exists(spark, name)
    if exists:
        folder = history_location(spark, name).rpartition("/")[0]
    elif folder is None:
        folder = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/{name}"
    version = f"{folder}/{uuid.uuid4().hex}"
    data = rows.select(*HISTORY_COLUMNS).persist()
    try:
        cluster_by(data, "date").write.partitionBy("date").parquet(version)
    finally:
        data.unpersist()
    place = _sql_text(version)
    if exists:
        spark.sql(f"ALTER TABLE {table} SET LOCATION {place}")
    else:
        with _setting(spark, "spark.sql.hive.manageFilesourcePartitions", "false"):
            spark.sql(f"CREATE TABLE {table} (date DATE, base STRING, currency STRING, rate FLOAT) USING parquet PARTITIONED BY (date) LOCATION {place}")


def write_days(rows: DataFrame, name: str, days: DataFrame, counts: KeyTable | None = None) -> None:
    """Replace the given days of the table by ``rows``, which hold no others; a day without rows
    becomes empty. Days are replaced when all rows are written; if that last step is cut short, the
    same load has to be run again."""
    spark = rows.sparkSession
    # Inserts bind by position, with the partition column last.
    ordered = cluster_by(rows.select(*HISTORY_COLUMNS), "date", counts).select("base", "currency", "rate", "date")
    with _setting(spark, "spark.sql.sources.partitionOverwriteMode", "dynamic"):
        ordered.write.insertInto(_quoted(name), overwrite=True)
    held = counts.frame if counts else rows
    emptied = [r[0] for r in join_null_safe(days.select("date").distinct(), held.select("date").distinct(), ["date"], "left_anti").collect()]
    location = history_location(spark, name)
    for day in emptied:
        ordered.drop("date").limit(0).write.mode("overwrite").parquet(f"{location}/date={day or NO_DAY}")


def _latest_rows(batches: DataFrame) -> tuple[list, DataFrame, KeyTable]:
    """The refused run dates; each day's rows of the latest accepted run that holds it; and those
    days with their run and number of rows."""
    refused = [r[0] for r in refused_runs(batches).orderBy("run_date").collect()]
    if refused:
        log.warning("refused %d batches holding a null quote date: %s", len(refused), refused)
    accepted = accepted_batches(batches)
    per_run = accepted.groupBy("date", "run_date").agg(F.count(F.lit(1)).alias("n_rows"))
    latest = per_run.groupBy("date").agg(F.max(F.struct("run_date", "n_rows")).alias("w"))
    winners = KeyTable(latest.select("date", "w.run_date", "w.n_rows"))
    fresh = join_null_safe(accepted, winners.side("date", "run_date"), ["date", "run_date"], "left_semi")
    return refused, fresh, winners


def load_history_batches(spark: SparkSession, name: str, batches: DataFrame) -> list:
    """Load conformed batches (rows with run_date) into the table, which is created if absent.

    Batches holding a null day are refused before any write and their run dates returned. Each day
    held by an accepted batch is replaced by the rows of the latest accepted batch holding it; other
    days are not touched, and loading the same batches again changes nothing.
    """
    if not history_exists(spark, name):
        write_history(spark.createDataFrame([], HISTORY), name)
    refused, fresh, winners = _latest_rows(batches)
    if winners.rows:
        write_days(fresh, name, winners.frame, winners)
    return refused
