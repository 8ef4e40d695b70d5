"""Composite jobs: raw documents to validated files, validated files to the history table, and
the whole daily flow. Each handles any number of run dates in one Spark job."""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelake.operators.clean import clean_quotes
from ratelake.operators.history import accepted_batches, compare_days, conform, latest_run_wins, load_batches, missing_quotes, refused_runs
from ratelake.operators.joins import KeyTable, join_null_safe
from ratelake.operators.rates import judge_quotes
from ratelake.operators.replies import accepted_documents, judged_documents
from ratelake.operators.snapshots import flatten_rates, rate_count
from ratelake.schemas import VALIDATED_COLUMNS
from ratelake.sinks.files import clear_run_dates, land_documents, write_csv_by_run_date, write_daily_csv
from ratelake.session import checkpoint_dir
from ratelake.sinks.history_table import append_history, load_history_batches, read_history, write_days, write_history
from ratelake.sinks.layout import cluster_by
from ratelake.sources.files import read_flat_archive, read_landed_lines
from ratelake.sources.rest import fetch_quotes

log = logging.getLogger(__name__)


def snapshot_quotes(docs: DataFrame) -> DataFrame:
    """Flatten snapshot rows (run_date, date, base, rates) to one untyped row per entry."""
    return flatten_rates(docs, keep=("run_date", "date", "base"))


def validate_snapshots(docs: DataFrame, finite_only: bool = False) -> DataFrame:
    """Validated quotes of snapshot rows: flattened, then cleaned with repeats compared on
    run_date, date, base, currency and rate text (a document landed twice counts once)."""
    flat = snapshot_quotes(docs)
    return clean_quotes(flat, finite_only=finite_only).select(*VALIDATED_COLUMNS)


def gate_failures(docs: DataFrame) -> DataFrame:
    """Documents that fail the structure gate (no rates entries), with their run dates."""
    cols = [c for c in ("doc_id", "run_date", "source_file") if c in docs.columns]
    return docs.where(rate_count("rates") == 0).select(*cols)


def run_dates_of(frame: DataFrame) -> list:
    """The distinct run dates of a frame: at most one per calendar day."""
    return [r[0] for r in frame.select("run_date").distinct().collect()]


def raw_to_validated(docs: DataFrame, validated_path: str, rejects_path: str | None = None) -> DataFrame:
    """Turn snapshot rows into validated quotes and write one CSV file per run date.

    Rewriting a run date replaces its file; a run date of ``docs`` that now cleans to nothing
    loses its old file; other run dates are left alone. Documents failing the structure gate
    are logged and, with ``rejects_path``, written there. Returns the validated rows.
    """
    failures = gate_failures(docs)
    if rejects_path:
        failures.write.mode("overwrite").parquet(rejects_path)
    n_failed = failures.count()
    if n_failed:
        log.warning("%d documents failed the structure gate and give no quotes", n_failed)
    validated = validate_snapshots(docs).persist()
    write_daily_csv(validated, validated_path, run_dates=run_dates_of(docs))
    return validated


def export_uncleaned(docs: DataFrame, path: str) -> None:
    """Flatten every document without cleaning and write CSV by run date. Only the run dates of
    ``docs`` are replaced; one that has no rates any more loses its old files."""
    rows = snapshot_quotes(docs).select("run_date", "date", "base", "currency", "rate").persist()
    try:
        write_csv_by_run_date(rows, path, single_file=False)
        clear_run_dates(rows, path, run_dates_of(docs))
    finally:
        rows.unpersist()


def quarantine_quotes(validated: DataFrame, history: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Split validated quotes by whether their rate can be right, in one pass over them.

    Suspect rows go to ``path``/suspect=true, with typical_rate and reason; the others, ready to load,
    to ``path``/suspect=false, each by run date. Returns both, read back.
    """
    spark = validated.sparkSession
    judged = judge_quotes(validated.select(*VALIDATED_COLUMNS), history).withColumn("suspect", F.col("reason").isNotNull()).persist()
    try:
        cluster_by(judged, "run_date").write.mode("overwrite").partitionBy("suspect", "run_date").parquet(path)
    finally:
        judged.unpersist()
    written = spark.read.schema(judged.schema).parquet(path)
    return written.where("suspect").select(*VALIDATED_COLUMNS, "typical_rate", "reason"), written.where("not suspect").select(*VALIDATED_COLUMNS)


def validated_to_history(spark: SparkSession, validated: DataFrame, history: str) -> list:
    """Load validated quotes into the history table of that name, one batch per run date in
    run-date order, each replacing whole quote days. Returns the refused run dates."""
    return load_history_batches(spark, history, conform(validated))


def land_and_validate(spark: SparkSession, docs: DataFrame, raw_path: str, validated_path: str) -> DataFrame:
    """Land accepted documents in the raw zone and turn them into validated files. Later steps read
    the landed zone back, restricted to the run dates just landed, so that the documents are not
    computed again. Returns the validated rows, persisted."""
    docs = docs.persist()
    run_dates = run_dates_of(docs)
    land_documents(docs, raw_path)
    docs.unpersist()
    landed = read_landed_lines(spark, raw_path, run_dates, with_unusable=True).persist()
    validated = raw_to_validated(landed, validated_path)
    landed.unpersist()
    return validated


def daily_run(spark: SparkSession, replies: DataFrame, raw_path: str, validated_path: str, history: str) -> DataFrame:
    """The whole daily flow on raw replies: gate, land, parse, flatten, clean, write the
    validated files and load the history. Returns the history table after the load.

    Rerunning the same run dates changes nothing.
    """
    validated = land_and_validate(spark, accepted_documents(replies), raw_path, validated_path)
    refused = validated_to_history(spark, validated, history)
    if refused:
        log.warning("run dates refused for the history: %s", refused)
    validated.unpersist()
    return read_history(spark, history)


def import_flat_archive(spark: SparkSession, archive: str, raw_path: str, validated_path: str, run_dates: list | None = None) -> tuple[DataFrame, list[str]]:
    """Bring a flat folder of documents, whose run dates stand in the file names, into the raw zone and
    turn it into validated files, by the rules of :func:`daily_run`.

    With ``run_dates``, only their files are read. Returns the validated rows, persisted, and the
    names of files without a valid date, which are logged and left out. Files that hold no usable
    document are passed over. Importing again changes nothing.
    """
    files, undated = read_flat_archive(spark, archive, run_dates)
    left_out = [r.file for r in undated.orderBy("file").collect()]
    if left_out:
        log.warning("%d files have no valid date in their names: %s", len(left_out), left_out)
    docs = accepted_documents(files.select("run_date", F.lit(200).alias("http_status"), F.col("value").alias("body"), F.xxhash64("file").alias("response_id")))
    return land_and_validate(spark, docs, raw_path, validated_path), left_out


def fetch_and_run(spark: SparkSession, requests: DataFrame, replies_path: str, fetch_options: dict, **run) -> DataFrame:
    """:func:`daily_run` from scheduled requests (request_id, run_date, endpoint) on.

    The replies are stored in a new folder under ``replies_path`` first, so that no later step
    calls the service again. ``fetch_options`` go to ``fetch_quotes``, ``run`` to ``daily_run``.
    """
    stored = f"{replies_path}/fetch={uuid.uuid4().hex}"
    fetch_quotes(requests, **fetch_options).write.parquet(stored)
    return daily_run(spark, spark.read.parquet(stored), **run)


def rebuild_history(spark: SparkSession, docs: DataFrame, history: str) -> list:
    """Rebuild the whole history from snapshot rows and write it afresh, as a new version.

    Documents are flattened and cleaned as in :func:`raw_to_validated`, conformed, and grouped
    into one batch per run date; batches holding a null day are refused. Each quote day keeps
    the rows of the latest accepted run holding it. Returns (and logs) the refused run dates.
    """
    batches = conform(validate_snapshots(docs)).persist()
    try:
        refused = [r[0] for r in refused_runs(batches).orderBy("run_date").collect()]
        if refused:
            log.warning("refused %d run dates holding a null quote date: %s", len(refused), refused)
        write_history(latest_run_wins(accepted_batches(batches)), history)
    finally:
        batches.unpersist()
    return refused


def backfill_history(spark: SparkSession, docs: DataFrame, history: str) -> int:
    """Add quotes of landed documents for each day and base that the history table has no row of; all
    it holds stays as it is. Of several runs with the same day and base the latest counts. Quotes without
    a readable date cannot be placed: their number is logged and returned. A second backfill adds nothing.
    """
    quotes = conform(validate_snapshots(docs)).persist()
    try:
        undated = quotes.where(F.col("date").isNull()).count()
        if undated:
            log.warning("left out %d quotes without a readable date", undated)
        append_history(missing_quotes(read_history(spark, history), quotes), history)
    finally:
        quotes.unpersist()
    return undated


def repair_target(spark: SparkSession, first: str, second: str) -> DataFrame:
    """Bring the second history table back in line with the first: just the days that differ are replaced
    by the first one's rows. Returns these days with their missing_rows and surplus_rows."""
    right = read_history(spark, first)
    differing = KeyTable(compare_days(right, read_history(spark, second)))
    if differing.rows:
        fresh = join_null_safe(right, differing.side("date"), ["date"], "left_semi").persist()
        try:
            write_days(fresh, second, differing.frame)
        finally:
            fresh.unpersist()
    return differing.frame


def run_report(replies: DataFrame) -> DataFrame:
    """Per run date, what its replies came to in :func:`daily_run`: replies; landed documents; entries of
    their rates; quotes left after cleaning; whether the history refused them; and standing_quotes, those
    that no later run has replaced.

    Bodies are parsed once. The rest follows from the number of quotes per run date and quote day.
    """
    checkpoint_dir(replies.sparkSession)
    docs = judged_documents(replies).checkpoint()
    came = docs.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("replies"), F.count_if("landed").alias("landed"), F.sum(F.coalesce(F.size("rates"), F.lit(0)).cast("long")).alias("entries")
    )
    quotes = conform(validate_snapshots(docs.where("landed")))
    per_day = KeyTable(quotes.groupBy("run_date", "date").agg(F.count(F.lit(1)).alias("n"))).frame
    latest = accepted_batches(per_day).groupBy("date").agg(F.max("run_date").alias("run_date")).withColumn("stands", F.lit(True))
    left = per_day.join(latest, ["date", "run_date"], "left").groupBy("run_date").agg(
        F.sum("n").alias("quotes"), F.max(F.col("date").isNull()).alias("refused"), F.sum(F.when(F.col("stands"), F.col("n"))).alias("standing_quotes")
    )
    none = F.lit(0).cast("long")
    return came.join(left, "run_date", "left").select(
        "run_date", "replies", "landed", "entries", F.coalesce("quotes", none).alias("quotes"), F.coalesce("refused", F.lit(False)).alias("refused"),
        F.coalesce("standing_quotes", none).alias("standing_quotes"),
    )


def publish(spark: SparkSession, validated: DataFrame, targets: list[str]) -> list:
    """Load the same validated batches into several history tables, in order.

    Each target gets a complete new version, so its load shows as a whole or not at all, and is
    loaded only after the one before has succeeded. Returns the refused run dates.
    """
    batches = conform(validated).persist()
    try:
        for name in targets:
            write_history(load_batches(read_history(spark, name), batches), name)
        return [r[0] for r in refused_runs(batches).orderBy("run_date").collect()]
    finally:
        batches.unpersist()
