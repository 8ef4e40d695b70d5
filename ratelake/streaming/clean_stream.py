"""Cleaning raw quote rows as they arrive, with the result of cleaning the whole table at once.

Each micro-batch drops missing rates, removes repeats within itself, and then removes rows
already appended by earlier micro-batches: the validated zone stores a key of each row's raw
text (a SHA-256 of the six raw columns) and is partitioned by run date, and a repeat always
has the run date of its original, so the check reads only the run dates of the micro-batch.
No streaming state grows with the data, and a replayed micro-batch appends nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelake.functions.text import DEFAULT_SENTINELS, parse_quote_ts, parse_rate
from ratelake.operators.clean import dedupe_quotes, drop_missing_rates
from ratelake.schemas import RAW_QUOTE, RAW_QUOTE_COLUMNS
from ratelake.sinks.files import parquet_exists
from ratelake.sinks.layout import cluster_by
from ratelake.streaming.sources import read_stream, run_to_completion

ZONE_COLUMNS = ["run_date", "source_file", "date", "base", "currency", "rate"]


def raw_row_key(columns=RAW_QUOTE_COLUMNS):
    """SHA-256 of a row's raw text; null and the text "null" differ."""
    return F.sha2(F.to_json(F.array(*[F.col(c).cast("string") for c in columns])), 256)


def keyed_rates(batch: DataFrame, sentinels=DEFAULT_SENTINELS) -> DataFrame:
    """The distinct rows of a micro-batch whose rate is above zero, with their keys."""
    unique = dedupe_quotes(drop_missing_rates(batch.select(*RAW_QUOTE_COLUMNS), sentinels))
    keyed = unique.withColumn("row_key", raw_row_key())
    return keyed.withColumn("rate", parse_rate("rate")).where(F.col("rate") > 0)


def append_clean_batch(batch: DataFrame, zone: str, sentinels=DEFAULT_SENTINELS) -> None:
    """Clean one micro-batch and append its new rows to the validated zone."""
    spark = batch.sparkSession
    kept = keyed_rates(batch, sentinels).persist()
    try:
        run_dates = [r[0] for r in kept.select("run_date").distinct().collect()]
        if not run_dates:
            return
        fresh = kept
        if parquet_exists(spark, zone):
            seen = spark.read.parquet(zone).where(F.col("run_date").isin(run_dates)).select("run_date", "row_key")
            fresh = kept.join(seen, ["run_date", "row_key"], "left_anti")
        typed = fresh.withColumn("date", parse_quote_ts("date")).select(*ZONE_COLUMNS, "row_key").persist()
        cluster_by(typed, "run_date").write.mode("append").partitionBy("run_date").parquet(zone)
        typed.unpersist()
    finally:
        kept.unpersist()


def stream_clean_quotes(
    spark: SparkSession,
    source: str,
    zone: str,
    checkpoint: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Clean raw quote files under ``source`` into the validated zone at ``zone``.

    Returns the zone's rows (run_date, source_file, date, base, currency, rate).
    """
    stream = read_stream(spark, source, RAW_QUOTE, files_per_batch)
    writer = stream.writeStream.foreachBatch(lambda df, _epoch: append_clean_batch(df, zone))
    run_to_completion(writer, checkpoint)
    return read_validated_zone(spark, zone)


def read_validated_zone(spark: SparkSession, zone: str) -> DataFrame:
    return spark.read.parquet(zone).select(*ZONE_COLUMNS)
