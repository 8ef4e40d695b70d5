"""Gating quote-service replies and turning accepted bodies into snapshot rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelake.functions.replies import FETCH_FAILED, reply_is_accepted, status_ok, with_parsed_reply
from ratelake.functions.text import single_line, strip_bom, utc_day

ACCEPTED = "accepted"


def assess_replies(replies: DataFrame) -> DataFrame:
    """Add ``reject_reason`` (null when accepted) and the parsed body ``parsed``.

    Checks run in order: fetch_failed (status null or not 2xx), not_json, no_rates,
    bad_rates (rates null, not an object, or empty). Bodies of failed fetches are not parsed.
    """
    assessed = with_parsed_reply(replies, F.when(status_ok("http_status"), F.col("body")))
    reason = F.when(~status_ok("http_status"), F.lit(FETCH_FAILED)).otherwise(F.col("parsed.verdict"))
    return assessed.withColumn("reject_reason", reason)


def validate_responses(replies: DataFrame) -> DataFrame:
    """One verdict per reply: response_id, run_date, reject_reason (null when accepted)."""
    return assess_replies(replies).select("response_id", "run_date", "reject_reason")


def accepted_documents(replies: DataFrame) -> DataFrame:
    """Replies to land: 2xx with a JSON object holding a top-level ``rates`` key, whatever its
    value. ``document`` is the body without its byte-order mark, on one line."""
    assessed = assess_replies(replies)
    accepted = assessed.where(status_ok("http_status") & reply_is_accepted(F.col("parsed.verdict")))
    return accepted.select(
        "response_id",
        "run_date",
        single_line(strip_bom("body")).alias("document"),
    )


def parse_snapshot_bodies(replies: DataFrame) -> DataFrame:
    """Snapshot rows of fully accepted replies: response_id, run_date, date, base, rates."""
    assessed = assess_replies(replies).where(F.col("reject_reason").isNull())
    return assessed.select(
        "response_id",
        "run_date",
        F.col("parsed.date").alias("date"),
        F.col("parsed.base").alias("base"),
        F.col("parsed.rates").alias("rates"),
    )


def parse_documents(lines: DataFrame, text_column: str = "value", with_unusable: bool = False) -> DataFrame:
    """Snapshot rows from landed document text; documents without usable rates give none, or with
    ``with_unusable`` a row whose rates are null or empty.

    Keeps every other column of ``lines`` and adds date, base and rates.
    """
    parsed = with_parsed_reply(lines, text_column, "__doc")
    verdict = F.col("__doc.verdict")
    kept = parsed.where(reply_is_accepted(verdict) if with_unusable else verdict.isNull())
    others = [c for c in lines.columns if c != text_column]
    return kept.select(
        *others,
        F.col("__doc.date").alias("date"),
        F.col("__doc.base").alias("base"),
        F.col("__doc.rates").alias("rates"),
    )


def judged_documents(replies: DataFrame) -> DataFrame:
    """Every reply's run_date, whether it is ``landed``, and the date, base and rates of those that are."""
    landed = status_ok("http_status") & reply_is_accepted(F.col("parsed.verdict"))
    return assess_replies(replies).select(
        "run_date", F.coalesce(landed, F.lit(False)).alias("landed"), *[F.when(landed, F.col(f"parsed.{c}")).alias(c) for c in ("date", "base", "rates")]
    )


def response_reject_counts(replies: DataFrame) -> DataFrame:
    """Replies per run date and verdict (the reject reason, or ``accepted``)."""
    verdicts = validate_responses(replies).select(
        "run_date", F.coalesce("reject_reason", F.lit(ACCEPTED)).alias("verdict")
    )
    return verdicts.groupBy("run_date", "verdict").agg(F.count(F.lit(1)).alias("replies"))


def fetch_outcomes_by_day(requests: DataFrame, replies: DataFrame) -> DataFrame:
    """Per run date of the requests: requests, attempts, succeeded, failed, late replies.

    Replies are first reduced to one row per request (map-side partial aggregation), so the
    join that follows moves one row per request, not one per attempt.
    """
    assessed = assess_replies(replies).select(
        "request_id",
        F.col("reject_reason").isNull().cast("int").alias("ok"),
        utc_day("fetched_at").alias("fetched_day"),
        "run_date",
    )
    per_request = assessed.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max("ok").alias("ok"),
        F.sum((F.col("fetched_day") > F.col("run_date")).cast("int")).alias("late"),
    )
    joined = requests.select("request_id", "run_date").join(per_request, "request_id", "left")
    return joined.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("requests"),
        F.coalesce(F.sum("attempts"), F.lit(0)).cast("long").alias("attempts"),
        F.coalesce(F.sum("ok"), F.lit(0)).cast("long").alias("succeeded"),
        (F.count(F.lit(1)) - F.coalesce(F.sum("ok"), F.lit(0))).cast("long").alias("failed"),
        F.coalesce(F.sum("late"), F.lit(0)).cast("long").alias("late_replies"),
    )
