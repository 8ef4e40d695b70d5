"""Composite jobs against plain rules."""

import datetime as dt

from pyspark.sql import functions as F

from ratelake.operators import history as hist
from ratelake.operators import replies as reply_ops
from ratelake.operators.snapshots import rate_count
from ratelake.plans import jobs
from ratelake.sinks.history_table import read_history, write_history
from ratelake.sinks.files import CSV_READ_OPTIONS
from tests.helpers import assert_same_rows, bag
from tests.plain_rules import py_batches, replay


def odd(spark, data_dir, name):
    return spark.read.parquet(str(data_dir / "odd" / f"{name}.parquet"))


def test_rebuild_equals_loading_onto_empty_table(spark, data_dir, history):
    docs = odd(spark, data_dir, "snapshot_docs")
    refused = jobs.rebuild_history(spark, docs, history)
    batches = py_batches(docs.collect())
    assert_same_rows(read_history(spark, history), replay([], batches))
    assert refused == sorted({run for run, day, *_ in batches if day is None})


def test_daily_run_equals_loading_run_by_run(spark, data_dir, scratch, history):
    replies = odd(spark, data_dir, "quote_responses")
    start = odd(spark, data_dir, "rate_history")
    write_history(start, history)
    paths = dict(raw_path=f"{scratch}/raw", validated_path=f"{scratch}/validated", history=history)
    got = jobs.daily_run(spark, replies, **paths).collect()
    expected = replay(start.collect(), py_batches(reply_ops.parse_snapshot_bodies(replies).collect()))
    assert bag(got) == bag(expected)
    # Rerunning the same replies changes nothing.
    assert bag(jobs.daily_run(spark, replies, **paths).collect()) == bag(expected)


def test_publish_loads_both_targets_alike(spark, data_dir, history):
    validated = odd(spark, data_dir, "validated_quotes")
    start = odd(spark, data_dir, "rate_history")
    targets = [f"{history}_1", f"{history}_2"]
    for t in targets:
        write_history(start, t)
    jobs.publish(spark, validated, targets)
    expected = replay(start.collect(), [tuple(r) for r in hist.conform(validated).collect()])
    for t in targets:
        assert_same_rows(read_history(spark, t), expected)


def test_quarantine_splits_all_rows(spark, data_dir, scratch):
    """Suspect and remaining rows together are the validated quotes."""
    validated = odd(spark, data_dir, "validated_quotes")
    suspects, ready = jobs.quarantine_quotes(validated, odd(spark, data_dir, "rate_history"), f"{scratch}/judged")
    assert suspects.count() and ready.count()
    columns = ["run_date", "date", "base", "currency", "rate"]
    assert_same_rows(ready.unionByName(suspects.select(*columns)), validated.select(*columns).collect())


def test_export_clears_run_dates_without_rates(spark, scratch):
    schema = "run_date date, date string, base string, rates map<string,string>"
    day = dt.date(2025, 6, 12)
    jobs.export_uncleaned(spark.createDataFrame([(day, "d", "USD", {"EUR": "1"})], schema), scratch + "/out")
    jobs.export_uncleaned(spark.createDataFrame([(day, "d", "USD", {})], schema), scratch + "/out")
    assert spark.read.options(**CSV_READ_OPTIONS).schema("date string, base string, currency string, rate string, run_date date").csv(scratch + "/out").isEmpty()


def test_export_uncleaned_round_trip(spark, data_dir, scratch):
    docs = odd(spark, data_dir, "snapshot_docs")
    jobs.export_uncleaned(docs, f"{scratch}/export")
    rows = jobs.snapshot_quotes(docs).select("run_date", "date", "base", "currency", "rate")
    back = (
        spark.read.schema("date string, base string, currency string, rate string, run_date date")
        .options(**CSV_READ_OPTIONS)
        .csv(f"{scratch}/export")
        .select("run_date", "date", "base", "currency", "rate")
    )
    assert bag(back.collect()) == bag(rows.collect())
    assert back.count() == docs.select(F.sum(rate_count("rates"))).first()[0]
