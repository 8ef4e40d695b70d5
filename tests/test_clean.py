"""Cleaning raw quote rows."""

import datetime as dt
import math

from pyspark.sql import functions as F

from ratelake.operators import clean as ops
from ratelake.schemas import RAW_QUOTE
from tests.helpers import assert_same_rows


def raw(spark, rates, date="2025-06-12 00:00:00+00"):
    rows = [(dt.date(2025, 6, 12), "f.json", date, "USD", f"C{i}", r) for i, r in enumerate(rates)]
    return spark.createDataFrame(rows, RAW_QUOTE)


def test_edge_cases(spark, ansi):
    dropped = [None, "", "  ", "na", " na ", "NA", "N/A", "1,000", "\t", "0", "-0.0", "-1.5", "-inf", "1e-400"]
    kept = {" 1.5 ": 1.5, "+2": 2.0, ".5": 0.5, "1e-3": 0.001, "NaN": float("nan"), "Infinity": float("inf"), "1e400": float("inf")}
    df = raw(spark, dropped + list(kept))
    out = {r["currency"]: r["rate"] for r in ops.clean_quotes(df).collect()}
    assert len(out) == len(kept)
    finite = ops.clean_quotes(df, finite_only=True).collect()
    assert all(math.isfinite(r["rate"]) and r["rate"] > 0 for r in finite)
    assert len(finite) == 4


def test_dedupe_before_parse(spark):
    rows = [(dt.date(2025, 6, 12), "f", "2025-06-12", "USD", "EUR", r) for r in ("1.0", "1.0", "1.00")]
    df = spark.createDataFrame(rows, RAW_QUOTE)
    assert [r["rate"] for r in ops.clean_quotes(df).collect()] == [1.0, 1.0]


def test_tasks_compare_a_bounded_number_of_rows(spark, monkeypatch):
    monkeypatch.setattr(ops, "ROWS_PER_TASK", 50)
    df = raw(spark, map(str, range(1, 1001)))
    cleaned = ops.clean_quotes(df.union(df))
    per_task = [r["count"] for r in cleaned.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(per_task) == 1000 and max(per_task) <= 100


def test_large_tables_are_dealt_to_a_bounded_number_of_tasks(spark, monkeypatch):
    """With more, each task of the shuffle would sort its whole input split in memory."""
    monkeypatch.setattr(ops, "ROWS_PER_TASK", 1)
    unique = ops.dedupe_quotes(raw(spark, map(str, range(1, 301))))
    assert unique.rdd.getNumPartitions() == 200 and unique.count() == 300


def test_finite_rates_of_large_tables_take_a_bounded_number_of_tasks(spark, monkeypatch):
    monkeypatch.setattr(ops, "ROWS_PER_TASK", 1)
    finite = ops.clean_quotes(raw(spark, ["nan", "1e400", *map(str, range(1, 301))]), finite_only=True)
    assert finite.rdd.getNumPartitions() == 200 and finite.count() == 300


def test_reject_counts_laws(spark, data_dir):
    for folder in ("odd", "sf0.001"):
        df = spark.read.parquet(str(data_dir / folder / "flat_quotes.parquet"))
        counts = ops.clean_reject_counts(df)
        totals = {r["run_date"]: r["n"] for r in counts.groupBy("run_date").agg(F.sum("rows").alias("n")).collect()}
        inputs = {r["run_date"]: r["count"] for r in df.groupBy("run_date").count().collect()}
        assert totals == inputs
        kept = {r["run_date"]: r["rows"] for r in counts.where("outcome = 'kept'").collect()}
        cleaned = {r["run_date"]: r["count"] for r in ops.clean_quotes(df).groupBy("run_date").count().collect()}
        assert kept == cleaned


def test_reject_counts_small(spark):
    df = raw(spark, [None, "", "na", "x", "0", "2", "2", "2"])
    got = {(r["outcome"], r["rows"]) for r in ops.clean_reject_counts(df).collect()}
    # C5..C7 differ in currency, so they are not repeats of each other.
    assert got == {("missing", 1), ("blank", 1), ("sentinel", 1), ("not_number", 1), ("not_positive", 1), ("kept", 3)}
    dup = spark.createDataFrame([(dt.date(2025, 1, 1), "f", "d", "USD", "EUR", "2")] * 3, RAW_QUOTE)
    assert {(r["outcome"], r["rows"]) for r in ops.clean_reject_counts(dup).collect()} == {("kept", 1), ("duplicate", 2)}


def test_rate_conflicts(spark):
    rows = [
        (dt.date(2025, 6, 12), "a", "2025-06-12", "USD", "EUR", "1.0"),
        (dt.date(2025, 6, 12), "b", "2025-06-12", "USD", "EUR", "1.00"),
        (dt.date(2025, 6, 12), "c", "2025-06-12T10:00:00Z", "USD", "EUR", "NaN"),
        (dt.date(2025, 6, 12), "a", "2025-06-12", "USD", "JPY", "150"),
        (dt.date(2025, 6, 12), "a", None, "USD", "CHF", "1"),
        (dt.date(2025, 6, 12), "b", None, "USD", "CHF", "2"),
    ]
    out = ops.rate_conflicts(ops.clean_quotes(spark.createDataFrame(rows, RAW_QUOTE))).collect()
    assert len(out) == 1
    r = out[0]
    assert (r["currency"], r["n_values"], r["n_rows"], r["min_rate"]) == ("EUR", 2, 3, 1.0) and math.isnan(r["max_rate"])


def test_drop_missing_keeps_repeats(spark, data_dir):
    df = spark.read.parquet(str(data_dir / "odd" / "flat_quotes.parquet"))
    expected = [r for r in df.collect() if r["rate"] is not None and r["rate"].strip(" ") not in ("", "na")]
    assert_same_rows(ops.drop_missing_rates(df), expected)
