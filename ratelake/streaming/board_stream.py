"""A board of current rates, kept up to date while replies arrive.

The newest quote of each pair is a grouped maximum, which Spark keeps as state in the checkpoint: one
row per pair, whatever order or batches the replies come in. After each batch the whole board is
written anew, and the table then switches to it at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelake.functions.text import parse_quote_ts, parse_rate
from ratelake.operators.rates import is_usable
from ratelake.operators.replies import assess_replies
from ratelake.schemas import REPLY
from ratelake.sinks.history_table import write_table
from ratelake.streaming.sources import read_stream, run_to_completion


def newest_quotes(replies: DataFrame) -> DataFrame:
    """Per base and currency, the valid quote with the latest instant: quoted_at, rate and response_id.
    Of equal instants the reply fetched last counts, then the one with the greatest id. Quotes without a
    base, an instant or a finite rate above zero are left out."""
    accepted = assess_replies(replies).where(F.col("reject_reason").isNull())
    quotes = accepted.select(
        parse_quote_ts("parsed.date").alias("quoted_at"), F.col("parsed.base").alias("base"), "fetched_at", "response_id", F.explode("parsed.rates").alias("currency", "text")
    ).withColumn("rate", parse_rate("text"))
    valid = quotes.where(F.col("base").isNotNull() & F.col("quoted_at").isNotNull() & is_usable(F.col("rate")))
    newest = valid.groupBy("base", "currency").agg(F.max(F.struct("quoted_at", "fetched_at", "response_id", "rate")).alias("q"))
    return newest.select("base", "currency", "q.quoted_at", "q.rate", "q.response_id")


def live_rate_board(spark: SparkSession, source: str, board: str, checkpoint: str, folder: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Fold all reply files under ``source`` that are new into the table ``board``, and return it. A
    restart goes on from ``checkpoint``."""
    newest = newest_quotes(read_stream(spark, source, REPLY, files_per_batch))
    run_to_completion(newest.writeStream.outputMode("complete").foreachBatch(lambda rows, _: write_table(rows, board, folder)), checkpoint)
    spark.catalog.refreshTable(board)
    return spark.table(board)
