"""Landing accepted replies as they arrive.

The gate is a row-wise map, so the stream needs no state; the landed documents go to Spark's
file sink, whose commit log makes each micro-batch appear exactly once, also after a restart.
The streaming zone keeps each document with its response id, as Parquet partitioned by run
date; readers that go through Spark see only committed files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratelake.operators.replies import accepted_documents
from ratelake.schemas import REPLY
from ratelake.streaming.sources import read_stream, run_to_completion


def stream_land_responses(
    spark: SparkSession,
    source: str,
    zone: str,
    checkpoint: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Gate reply files under ``source`` and append each accepted document once to ``zone``.

    Returns the landed rows: response_id, run_date, document.
    """
    replies = read_stream(spark, source, REPLY, files_per_batch)
    docs = accepted_documents(replies)
    writer = docs.writeStream.format("parquet").option("path", zone).partitionBy("run_date").outputMode("append")
    run_to_completion(writer, checkpoint)
    return spark.read.parquet(zone).select("response_id", "run_date", "document")
