"""History loads against a literal, one-batch-at-a-time replay."""

import glob
import os
import datetime as dt

import pytest
from pyspark.sql import functions as F

from ratelake.operators import history as hist
from ratelake.schemas import HISTORY
from ratelake.sinks.history_table import history_location, load_history_batches, read_history, write_days, write_history
from ratelake.sinks.layout import cluster_by
from tests.helpers import assert_same_rows, bag
from tests.plain_rules import replay

D = dt.date
BATCH_SCHEMA = "run_date date, date date, base string, currency string, rate float"

TABLE = [
    (D(2025, 6, 11), "USD", "EUR", 1.0),
    (D(2025, 6, 12), "USD", "EUR", 2.0),
    (D(2025, 6, 12), "GBP", "EUR", 3.0),
    (D(2025, 6, 12), "GBP", "EUR", 3.0),
    (None, "USD", "EUR", 9.0),
    (D(2025, 6, 14), None, "EUR", None),
]
BATCHES = [
    (D(2025, 6, 12), D(2025, 6, 12), "USD", "THB", 5.0),
    (D(2025, 6, 13), D(2025, 6, 12), "USD", "JPY", 6.0),
    (D(2025, 6, 13), D(2025, 6, 13), "USD", "JPY", 6.0),
    (D(2025, 6, 13), D(2025, 6, 13), "USD", "JPY", 6.0),
    (D(2025, 6, 15), D(2025, 6, 11), "USD", "EUR", float("nan")),
    (D(2025, 6, 15), None, "USD", "EUR", 1.0),  # refuses the whole 2025-06-15 batch
    (D(2025, 6, 16), D(2025, 6, 14), "USD", "CHF", 0.75),
    (D(2025, 6, 10), D(2025, 6, 14), "USD", "CHF", 0.5),  # older run, never wins
]


def frames(spark):
    return spark.createDataFrame(TABLE, HISTORY), spark.createDataFrame(BATCHES, BATCH_SCHEMA)


def test_load_batches_equals_sequential_replay(spark):
    table, batches = frames(spark)
    expected = replay(TABLE, BATCHES)
    assert_same_rows(hist.load_batches(table, batches), expected, ["date", "base", "currency", "rate"])
    assert_same_rows(hist.replay_in_order(table, batches), expected, ["date", "base", "currency", "rate"])


def test_load_by_day_and_base_equals_replay(spark):
    table, batches = frames(spark)
    expected = replay(TABLE, BATCHES, keys=("date", "base"))
    got = hist.load_batches(table, batches, keys=hist.DAY_AND_BASE_KEYS)
    assert_same_rows(got, expected, ["date", "base", "currency", "rate"])


def test_odd_tables_replay(spark, data_dir):
    folder = str(data_dir / "odd")
    table = spark.read.parquet(f"{folder}/rate_history.parquet")
    batches = hist.conform(spark.read.parquet(f"{folder}/validated_quotes.parquet"))
    expected = replay([tuple(r) for r in table.collect()], [tuple(r) for r in batches.collect()])
    cols = ["date", "base", "currency", "rate"]
    assert_same_rows(hist.load_batches(table, batches), expected, cols)
    assert_same_rows(hist.replay_in_order(table, batches), expected, cols)


def test_replace_by_date_fixture(spark):
    """Table rows of a batch day go, whatever their base; other days stay; twice equals once."""
    table, _ = frames(spark)
    batch = spark.createDataFrame([(D(2025, 6, 12), "USD", "THB", 5.0), (None, "USD", "XXX", 1.0)], HISTORY)
    once = hist.replace_by_keys(table, batch)
    expected = [r for r in TABLE if r[0] != D(2025, 6, 12)] + [(D(2025, 6, 12), "USD", "THB", 5.0), (None, "USD", "XXX", 1.0)]
    assert_same_rows(once, expected)
    # Idempotence holds for rows that have a day; null-day rows are appended on every load.
    dated = batch.where(F.col("date").isNotNull())
    once_dated = hist.replace_by_keys(table, dated)
    assert bag(hist.replace_by_keys(once_dated, dated).collect()) == bag(once_dated.collect())
    by_base = hist.replace_by_keys(table, batch, hist.DAY_AND_BASE_KEYS)
    kept_gbp = [r for r in TABLE if not (r[0] == D(2025, 6, 12) and r[1] == "USD")]
    assert_same_rows(by_base, kept_gbp + [(D(2025, 6, 12), "USD", "THB", 5.0), (None, "USD", "XXX", 1.0)])


def test_empty_batch_changes_nothing(spark):
    table, _ = frames(spark)
    empty = spark.createDataFrame([], HISTORY)
    assert_same_rows(hist.replace_by_keys(table, empty), TABLE)


def test_latest_run_groups(spark):
    rows = [
        (D(2025, 1, 2), D(2025, 1, 1), "USD", "EUR", 1.0),
        (D(2025, 1, 3), D(2025, 1, 1), "GBP", "EUR", 2.0),
        (D(2025, 1, 2), None, "USD", "EUR", 3.0),
        (D(2025, 1, 4), None, "USD", "EUR", 4.0),
        (D(2025, 1, 4), None, "USD", "EUR", 4.0),
        (D(2025, 1, 5), D(2025, 1, 1), "usd", "EUR", 5.0),
    ]
    df = spark.createDataFrame(rows, BATCH_SCHEMA)
    by_day = hist.latest_run_wins(df)
    assert_same_rows(by_day, [(D(2025, 1, 1), "usd", "EUR", 5.0), (None, "USD", "EUR", 4.0), (None, "USD", "EUR", 4.0)])
    by_base = hist.latest_run_wins(df, hist.DAY_AND_BASE_KEYS)
    assert_same_rows(
        by_base,
        [
            (D(2025, 1, 1), "USD", "EUR", 1.0),
            (D(2025, 1, 1), "GBP", "EUR", 2.0),
            (D(2025, 1, 1), "usd", "EUR", 5.0),
            (None, "USD", "EUR", 4.0),
            (None, "USD", "EUR", 4.0),
        ],
    )


def test_parquet_table_load_matches_transform(spark, history):
    table, batches = frames(spark)
    write_history(table, history)
    refused = load_history_batches(spark, history, batches)
    assert refused == [D(2025, 6, 15)]
    expected = replay(TABLE, BATCHES)
    assert_same_rows(read_history(spark, history), expected)
    load_history_batches(spark, history, batches)  # a second identical load changes nothing
    assert_same_rows(read_history(spark, history), expected)


def test_missing_table_is_created(spark, history):
    _, batches = frames(spark)
    load_history_batches(spark, history, batches.where(F.col("run_date") == D(2025, 6, 12)))
    assert_same_rows(read_history(spark, history), [(D(2025, 6, 12), "USD", "THB", 5.0)])


def test_refused_single_batch(spark):
    table, batches = frames(spark)
    with pytest.raises(hist.RefusedBatch):
        hist.load_one_batch(table, batches.where(F.col("run_date") == D(2025, 6, 15)))


def test_preview_order(spark):
    rows = [
        (D(2025, 1, 2), D(2025, 1, 1), "USD", "EUR", float("nan")),
        (D(2025, 1, 2), D(2025, 1, 1), "USD", "EUR", 2.0),
        (D(2025, 1, 2), None, "USD", "EUR", 3.0),
        (D(2025, 1, 2), D(2025, 1, 1), None, "EUR", 3.0),
        (D(2025, 1, 2), D(2025, 1, 1), "USD", "EUR", None),
        (D(2025, 1, 1), D(2025, 1, 1), "USD", "EUR", 2.0),
        (D(2025, 1, 2), D(2025, 1, 3), "AUD", "EUR", 2.0),
    ]
    got = [tuple(r) for r in hist.preview(spark.createDataFrame(rows, BATCH_SCHEMA)).collect()]
    assert [g[1:4] for g in got] == [
        (None, "USD", "EUR"),
        (D(2025, 1, 1), None, "EUR"),
        (D(2025, 1, 1), "USD", "EUR"),
        (D(2025, 1, 1), "USD", "EUR"),
        (D(2025, 1, 1), "USD", "EUR"),
    ]
    assert got[2][4] is None and got[3][4] == 2.0 and got[3][0] == D(2025, 1, 1)


def test_any_reader_sees_the_table(spark, history, scratch):
    """After every load and rewrite, the catalog and a plain read of the folder agree."""
    table, batches = frames(spark)
    write_history(table, history, f"{scratch}/it's here")
    for step in (lambda: load_history_batches(spark, history, batches), lambda: write_history(read_history(spark, history), history)):
        step()
        expected = replay(TABLE, BATCHES)
        assert_same_rows(spark.table(history).select("date", "base", "currency", "rate"), expected)
        assert_same_rows(spark.read.parquet(history_location(spark, history)).select("date", "base", "currency", "rate"), expected)
    assert spark.conf.get("spark.sql.sources.partitionOverwriteMode").lower() == "static"


def test_days_can_become_empty(spark, history):
    table, _ = frames(spark)
    write_history(table, history)
    days = table.where("date is not null").select("date").distinct()
    write_days(table.where("false"), history, days)
    assert_same_rows(read_history(spark, history), [r for r in TABLE if r[0] is None])


def data_files(spark, history):
    folder = history_location(spark, history).removeprefix("file:")
    return {f: os.path.getmtime(f) for f in glob.glob(f"{folder}/**/*.parquet", recursive=True)}


def test_load_writes_only_the_days_it_replaces(spark, history):
    table, batches = frames(spark)
    write_history(table, history)
    before = data_files(spark, history)
    load_history_batches(spark, history, batches)
    after = data_files(spark, history)
    written = {os.path.basename(os.path.dirname(f)) for f in after.keys() - before.keys()}
    kept = {f: t for f, t in before.items() if os.path.basename(os.path.dirname(f)) not in written}
    assert kept.items() <= after.items()
    assert written == {f"date={r[0]}" for r in hist.accepted_batches(batches).select("date").distinct().collect()}


def test_failed_write_leaves_the_table_as_it_was(spark, history):
    table, batches = frames(spark)
    write_history(table, history)
    failing = F.when(F.col("currency").isNotNull(), F.raise_error(F.lit("stopped"))).otherwise(F.col("rate"))
    with pytest.raises(Exception, match="stopped"):
        load_history_batches(spark, history, batches.withColumn("rate", failing.cast("float")))
    with pytest.raises(Exception, match="stopped"):
        write_history(table.withColumn("rate", failing.cast("float")), history)
    assert_same_rows(read_history(spark, history), TABLE)
    load_history_batches(spark, history, batches)
    assert_same_rows(read_history(spark, history), replay(TABLE, BATCHES))


def test_rows_without_a_day_are_split_over_tasks(spark):
    rows = spark.range(1000).select(F.lit(None).cast("date").alias("date"), "id")
    clustered = cluster_by(rows, "date", rows_per_file=100)
    assert clustered.select(F.spark_partition_id()).distinct().count() > 1
    assert clustered.count() == 1000


def test_write_tasks_grow_with_the_rows(spark):
    rows = spark.range(1000).select(F.date_add(F.lit(D(2025, 1, 1)), (F.col("id") % 100).cast("int")).alias("date"), "id")
    assert cluster_by(rows, "date", rows_per_file=20).rdd.getNumPartitions() == 50
