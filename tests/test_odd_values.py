"""Values that a feed seldom holds: each must neither stop a job nor change on the way."""

import json

from pyspark.sql import functions as F

from ratelake.functions.replies import NOT_JSON
from ratelake.functions.text import parse_quote_ts, utc_day
from ratelake.operators.replies import parse_snapshot_bodies, validate_responses
from ratelake.plans import jobs
from ratelake.sinks.files import write_csv_by_run_date
from ratelake.sources.files import read_landed_lines, read_validated_csv


def replies(spark, bodies):
    rows = [(i, b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "response_id long, body string").selectExpr(
        "response_id", "date'2025-01-02' run_date", "200 http_status", "body"
    )


def test_one_odd_reply_does_not_stop_the_others(spark):
    nested = '{"rates": {"A": ' + "[" * 20_000 + "]" * 20_000 + "}}"
    frame = replies(spark, ['{"rates": {"A": "\\ud800"}}', nested, '{"rates": {"A": "1.50"}}'])
    verdicts = {r.response_id: r.reject_reason for r in validate_responses(frame).collect()}
    assert verdicts == {0: None, 1: NOT_JSON, 2: None}
    assert {r.response_id: r.rates["A"] for r in parse_snapshot_bodies(frame).collect()} == {0: "�", 2: "1.50"}


def test_line_break_after_a_date_is_no_date(spark):
    frame = spark.createDataFrame([("2025-06-12",), ("2025-06-12\n",), ("2025-06-12 ",)], "t string")
    assert [r[0] is None for r in frame.select(parse_quote_ts("t")).collect()] == [False, True, True]


def test_last_microsecond_of_a_far_day(spark):
    frame = spark.sql("select timestamp'9999-12-31 23:59:59.999999' t union all select timestamp'1900-01-01 00:00:00.000001'")
    assert sorted(str(r[0]) for r in frame.select(utc_day("t")).collect()) == ["1900-01-01", "9999-12-31"]


def test_csv_keeps_line_breaks(spark, scratch):
    rows = spark.createDataFrame([("A\nB", 1.0), ("C,\"D\"", 2.0)], "currency string, rate double").selectExpr(
        "date'2025-01-02' run_date", "timestamp'2025-01-01 00:00:00' date", "'USD' base", "currency", "rate"
    )
    write_csv_by_run_date(rows, scratch + "/csv")
    assert {r.currency for r in read_validated_csv(spark, scratch + "/csv", ["date", "base", "currency", "rate"]).collect()} == {"A\nB", 'C,"D"'}


def test_every_refused_run_date_is_logged(spark, scratch, caplog, history):
    rows = spark.range(30).select(
        F.expr("date_add(date'2025-01-01', cast(id as int))").alias("run_date"), F.lit(None).cast("timestamp").alias("date"),
        F.lit("USD").alias("base"), F.lit("EUR").alias("currency"), F.lit(1.0).alias("rate"),
    )
    refused = jobs.validated_to_history(spark, rows, history)
    assert len(refused) == 30
    assert all(repr(d) in caplog.text for d in refused)


def test_daily_run_reads_its_own_run_dates_and_reports_empty_documents(spark, scratch, caplog, history):
    bodies = [json.dumps({"date": "2025-01-01", "base": "USD", "rates": r}) for r in ({"EUR": "1.5"}, {})]
    table = jobs.daily_run(spark, replies(spark, bodies), scratch + "/raw", scratch + "/csv", history)
    assert [(r.currency, r.rate) for r in table.collect()] == [("EUR", 1.5)]
    assert "1 documents failed the structure gate" in caplog.text
    day = table.sparkSession.sql("select date'2025-01-02'").first()[0]
    plan = read_landed_lines(spark, scratch + "/raw", [day])._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(run_date" in plan or "PartitionFilters: [run_date" in plan or "PartitionFilters: [(run_date" in plan
