"""Incremental jobs equal their batch forms, however the input is split, and survive a
restart."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from ratelake.operators import replies as reply_ops
from ratelake.operators.clean import clean_quotes
from ratelake.streaming import history_stream
from ratelake.streaming.clean_stream import stream_clean_quotes
from ratelake.streaming.history_stream import incremental_snapshot_load
from ratelake.streaming.land_stream import stream_land_responses
from tests.helpers import assert_same_rows
from tests.plain_rules import py_batches, replay


def split_table(df, folder, parts, key):
    """Write a table as ``parts`` files by hashing ``key``, one file per part."""
    for part in range(parts):
        df.where(F.abs(F.hash(key)) % parts == part).coalesce(1).write.mode("append").parquet(folder)
    assert len(glob.glob(os.path.join(folder, "*.parquet"))) == parts


def test_stream_clean_equals_batch_and_restarts(spark, data_dir, scratch):
    flat = spark.read.parquet(str(data_dir / "odd" / "flat_quotes.parquet"))
    # Whole repeated rows land in different files, so repeats cross micro-batches.
    source = f"{scratch}/source"
    split_table(flat.union(flat.limit(50)), source, 4, "currency")
    zone, cp = f"{scratch}/zone", f"{scratch}/cp"
    got = stream_clean_quotes(spark, source, zone, cp, files_per_batch=1)
    expected = clean_quotes(flat).collect()
    assert_same_rows(got, expected)
    # A restart with nothing new changes nothing.
    again = stream_clean_quotes(spark, source, zone, cp, files_per_batch=1)
    assert_same_rows(again, expected)


def test_stream_land_equals_batch(spark, data_dir, scratch):
    replies = spark.read.parquet(str(data_dir / "odd" / "quote_responses.parquet"))
    source = f"{scratch}/source"
    split_table(replies, source, 3, "response_id")
    zone, cp = f"{scratch}/zone", f"{scratch}/cp"
    got = stream_land_responses(spark, source, zone, cp, files_per_batch=1)
    expected = reply_ops.accepted_documents(replies).collect()
    assert_same_rows(got, expected)
    assert_same_rows(stream_land_responses(spark, source, zone, cp, files_per_batch=1), expected)


def test_incremental_load_equals_batch(spark, data_dir, scratch, history):
    folder = data_dir / "odd"
    docs = spark.read.parquet(str(folder / "snapshot_docs.parquet"))
    start = spark.read.parquet(str(folder / "rate_history.parquet"))
    source = f"{scratch}/source"
    # Documents of one run date are spread over several files and micro-batches.
    split_table(docs, source, 4, "doc_id")
    state, cp = f"{scratch}/state", f"{scratch}/cp"
    got = incremental_snapshot_load(spark, source, start, history, state, cp, files_per_batch=1)
    expected = replay(start.collect(), py_batches(docs.collect()))
    assert_same_rows(got, expected)
    again = incremental_snapshot_load(spark, source, start, history, state, cp, files_per_batch=1)
    assert_same_rows(again, expected)


def test_incremental_load_handles_late_and_refusing_documents(spark, scratch, history):
    """Documents are made up for the test and arrive one per micro-batch, out of order."""
    import datetime as dt
    import time

    from ratelake.schemas import HISTORY
    from ratelake.streaming.history_stream import SNAPSHOT_DOC

    D = dt.date
    start_rows = [(D(2025, 6, 12), "USD", "GBP", 9.0), (D(2025, 6, 10), "USD", "GBP", 8.0)]
    start = spark.createDataFrame(start_rows, HISTORY)
    docs = [
        (1, D(2025, 6, 12), "a", "2025-06-12", "USD", {"EUR": "1.0"}, None),
        (2, D(2025, 6, 13), "b", "2025-06-12", "USD", {"EUR": "2.0", "JPY": "na"}, None),
        (3, D(2025, 6, 13), "c", "yesterday", "USD", {"EUR": "3.0"}, None),  # refuses run 2025-06-13
        (4, D(2025, 6, 11), "d", "2025-06-12 00:00:00+00", "USD", {"EUR": "4.0"}, None),  # older run
        (5, D(2025, 6, 14), "e", "2025-06-10", "EUR", {}, None),  # no rates: gives nothing
    ]
    source = f"{scratch}/source"
    for doc in docs:
        spark.createDataFrame([doc], SNAPSHOT_DOC).coalesce(1).write.mode("append").parquet(source)
        time.sleep(1.1)  # distinct modification times keep the arrival order
    state, cp = f"{scratch}/state", f"{scratch}/cp"
    got = incremental_snapshot_load(spark, source, start, history, state, cp, files_per_batch=1)
    assert sorted((r["date"], r["currency"], r["rate"]) for r in got.collect()) == [
        (D(2025, 6, 10), "GBP", 8.0),
        (D(2025, 6, 12), "EUR", 1.0),
    ]


@pytest.mark.parametrize("name", ["clean_quotes", "write_days"])
def test_incremental_load_resumes_after_a_stop(spark, data_dir, scratch, monkeypatch, history, name):
    """The second micro-batch stops once its documents are staged, or just before its load."""
    folder = data_dir / "odd"
    docs = spark.read.parquet(str(folder / "snapshot_docs.parquet"))
    start = spark.read.parquet(str(folder / "rate_history.parquet"))
    source = f"{scratch}/source"
    split_table(docs, source, 3, "doc_id")
    args = (spark, source, start, history, f"{scratch}/state", f"{scratch}/cp")
    real, calls = getattr(history_stream, name), []

    def stopping(*a, **k):
        calls.append(1)
        if len(calls) == 2:
            raise RuntimeError("stopped")
        return real(*a, **k)

    monkeypatch.setattr(history_stream, name, stopping)
    with pytest.raises(Exception, match="stopped"):
        incremental_snapshot_load(*args, files_per_batch=1)
    monkeypatch.undo()
    got = incremental_snapshot_load(*args, files_per_batch=1)
    assert_same_rows(got, replay(start.collect(), py_batches(docs.collect())))
