"""File sinks partitioned by run date: the raw zone and the daily CSV files.

Writes overwrite only the run dates they carry (dynamic partition overwrite), so a rerun of
one day never touches another.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from ratelake.sinks.layout import cluster_by, write_tasks

log = logging.getLogger(__name__)

# CSV settings that make a write and a read an exact round trip: white space and Unicode in
# strings kept, timestamps in UTC to the microsecond, empty strings distinct from nulls.
CSV_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
    "encoding": "UTF-8",
    "quoteAll": "false",
}

# Reading back: an unquoted empty field is null and a quoted one ("") an empty string. The
# parser reports an unquoted empty field as ``nullValue``, which must therefore be a text no
# field holds; a NUL character is used.
CSV_READ_OPTIONS = {**CSV_OPTIONS, "nullValue": "\u0000", "multiLine": "true"}


def parquet_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a readable Parquet table.

    The commit marker of a finished write is checked first, which costs one file lookup;
    folders written without one are opened, which lists all their files.
    """
    try:
        spark.read.text(f"{path.rstrip('/')}/_SUCCESS")
        return True
    except AnalysisException:
        pass
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def _dynamic(writer):
    return writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")


def land_documents(docs: DataFrame, path: str) -> None:
    """Write documents (one line each) to the raw zone, partitioned by run_date. A rerun
    overwrites only the run dates it lands."""
    data = docs.select("document", "run_date").persist()
    try:
        _dynamic(cluster_by(data, "run_date").write).partitionBy("run_date").text(path)
    finally:
        data.unpersist()


def write_csv_by_run_date(rows: DataFrame, path: str, single_file: bool = True) -> None:
    """Write rows as CSV with a header, one folder per run_date, replacing only the run dates
    present. With ``single_file`` each run date is written by one task, so it gets exactly
    one file; otherwise ``rows`` are read twice and should be persisted."""
    data = rows.repartition(write_tasks(rows), "run_date") if single_file else cluster_by(rows, "run_date")
    _dynamic(data.write).options(**CSV_OPTIONS).partitionBy("run_date").csv(path)


def clear_run_dates(rows: DataFrame, path: str, run_dates: Iterable) -> list:
    """Empty the folders of ``run_dates`` that ``rows`` no longer holds.

    Each such folder is overwritten by Spark with an empty result, so a run date that now
    cleans to nothing loses its old file. Returns the run dates cleared.
    """
    wanted = {str(d) for d in run_dates}
    present = {str(r[0]) for r in rows.select("run_date").distinct().collect()}
    cleared = sorted(wanted - present)
    empty = rows.drop("run_date").limit(0)
    for day in cleared:
        empty.write.mode("overwrite").options(**CSV_OPTIONS).csv(f"{path.rstrip('/')}/run_date={day}")
    if cleared:
        log.info("cleared %d run dates with no rows left", len(cleared))
    return cleared


def write_daily_csv(rows: DataFrame, path: str, run_dates: Iterable | None = None) -> None:
    """One CSV file with a header per run_date; run dates listed in ``run_dates`` that have no
    rows are cleared."""
    write_csv_by_run_date(rows, path)
    if run_dates is not None:
        clear_run_dates(rows, path, run_dates)
