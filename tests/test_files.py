"""File sinks and sources: exact CSV round trips, one file per run date, the raw zone."""

import datetime as dt
import glob
import gzip
import os

import pytest
from pyspark.sql import functions as F

from ratelake.operators import replies as reply_ops
from ratelake.plans import jobs
from ratelake.schemas import VALIDATED_QUOTE
from ratelake.sinks.files import CSV_OPTIONS, land_documents, write_daily_csv
from ratelake.sinks.layout import write_tasks
from ratelake.sources.files import read_document_files, read_flat_archive, read_landed_lines, read_validated_csv, scan_document_files
from tests.helpers import assert_same_rows

D = dt.date
TS = dt.datetime

ODD_ROWS = [
    (D(2025, 6, 12), TS(2025, 6, 12, 0, 0), " USD", "EUR​", 1.0753000000000001),
    (D(2025, 6, 12), TS(2025, 6, 12, 0, 0), "USD", "ＢＤＴ", float("nan")),
    (D(2025, 6, 12), None, "usd", " eur ", float("inf")),
    (D(2025, 6, 12), TS(2025, 6, 12, 10, 0, 0, 123456), "USD", "EUR", 1e300),
    (D(2025, 6, 12), TS(2025, 6, 12, 10, 0, 0, 123456), "USD", "EUR", 1e300),
    (D(2025, 6, 13), TS(2025, 6, 13), "", "a,b\"c", 5e-324),
    (D(2025, 6, 13), TS(2025, 6, 13), None, "X", 2.0),
]


def csv_files(path, run_date):
    return glob.glob(os.path.join(path, f"run_date={run_date}", "*.csv"))


def test_csv_round_trip_one_file_per_day(spark, scratch):
    df = spark.createDataFrame(ODD_ROWS, VALIDATED_QUOTE)
    path = f"{scratch}/validated"
    write_daily_csv(df, path)
    assert len(csv_files(path, "2025-06-12")) == 1 and len(csv_files(path, "2025-06-13")) == 1
    assert_same_rows(read_validated_csv(spark, path), ODD_ROWS, ["run_date", "date", "base", "currency", "rate"])


def test_rewrite_replaces_and_clears(spark, scratch):
    df = spark.createDataFrame(ODD_ROWS, VALIDATED_QUOTE)
    path = f"{scratch}/validated"
    write_daily_csv(df, path)
    newer = [(D(2025, 6, 12), TS(2025, 6, 12), "USD", "EUR", 3.0)]
    write_daily_csv(spark.createDataFrame(newer, VALIDATED_QUOTE), path, run_dates=[D(2025, 6, 12)])
    assert_same_rows(read_validated_csv(spark, path), newer + ODD_ROWS[5:])
    # 2025-06-13 now cleans to nothing: its file goes, 2025-06-12 stays.
    write_daily_csv(spark.createDataFrame([], VALIDATED_QUOTE), path, run_dates=[D(2025, 6, 13)])
    assert_same_rows(read_validated_csv(spark, path), newer)


def test_csv_header_bound_by_name_and_refused_when_incomplete(spark, scratch):
    df = spark.createDataFrame(ODD_ROWS, VALIDATED_QUOTE)
    path = f"{scratch}/reordered"
    df.select("rate", "currency", "date", "base", "run_date").write.options(
        header=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False,
        timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    ).partitionBy("run_date").csv(path)
    assert_same_rows(read_validated_csv(spark, path), ODD_ROWS, ["run_date", "date", "base", "currency", "rate"])
    bad = f"{scratch}/bad"
    df.select("rate", "currency", "base", "run_date").write.option("header", True).partitionBy("run_date").csv(bad)
    with pytest.raises(ValueError):
        read_validated_csv(spark, bad)


def test_files_with_different_headers_are_read_together(spark, scratch):
    """Two files of one folder order their columns differently, and one of them holds a line break."""
    path = f"{scratch}/mixed files"
    df = spark.createDataFrame(ODD_ROWS + [(D(2025, 6, 14), None, "a\nb", "date,base", 1.0)], VALIDATED_QUOTE)
    for columns, days in ((["rate", "currency", "date", "base"], "day(run_date) = 12"), (["date", "base", "currency", "rate"], "day(run_date) > 12")):
        df.where(days).select(*columns, "run_date").write.options(**CSV_OPTIONS).mode("append").partitionBy("run_date").csv(path)
    assert_same_rows(read_validated_csv(spark, path), df.collect())


def test_flat_archive_import(spark, scratch):
    """Files are made up for the test: dated, undated, impossible, repeated and unreadable ones."""
    body = '{{"date": "2025-01-0{}",\n "base": "USD", "rates": {{"EUR": "{}", "JPY": "na"}}}}'
    files = {
        "quotes_1_2025-06-12.json": body.format(1, 1.5),
        "quotes_2_2025-06-12.json": body.format(2, 2.5),
        "quotes_3_2025-06-13.json": body.format(3, 3.5),
        "quotes_4_2025-06-13.json": "{ not json",
        "quotes_5_2025-02-30.json": body.format(5, 5.5),
        "quotes_6.json": body.format(6, 6.5),
        "quotes_7_12025-06-12.json": body.format(7, 7.5),
    }
    os.makedirs(f"{scratch}/archive")
    for name, text in files.items():
        with open(f"{scratch}/archive/{name}", "w") as out:
            out.write(text)
    args = (spark, f"{scratch}/archive", f"{scratch}/raw", f"{scratch}/validated")
    expected = [(D(2025, 6, 12), TS(2025, 1, 1), "USD", "EUR", 1.5), (D(2025, 6, 12), TS(2025, 1, 2), "USD", "EUR", 2.5), (D(2025, 6, 13), TS(2025, 1, 3), "USD", "EUR", 3.5)]
    for _ in range(2):
        rows, left_out = jobs.import_flat_archive(*args)
        assert_same_rows(rows, expected)
        assert left_out == ["quotes_5_2025-02-30.json", "quotes_6.json", "quotes_7_12025-06-12.json"]
        assert_same_rows(read_validated_csv(spark, f"{scratch}/validated"), expected)
        assert read_landed_lines(spark, f"{scratch}/raw").count() == 3
    files, _ = read_flat_archive(spark, f"{scratch}/archive", [D(2025, 6, 13), "2025-06-14"])
    assert sorted(r.file for r in files.select("file").collect()) == ["quotes_3_2025-06-13.json", "quotes_4_2025-06-13.json"]


def test_document_files_are_parsed_once(spark, scratch):
    rows = [("2025-06-12", 7, '{"date": "d", "base": "b", "rates": {"X": 1.50}}'), ("2025-06-12", 8, "[]"), ("2025-06-13", 9, "")]
    spark.createDataFrame(rows, "run_date string, response_id long, value string").write.partitionBy("run_date", "response_id").text(f"{scratch}/docs")
    good, rejects = scan_document_files(spark, f"{scratch}/docs", "run_date date, response_id long")
    assert_same_rows(good.select("run_date", "response_id", "base", F.to_json("rates")), [(D(2025, 6, 12), 7, "b", '{"X":"1.50"}')])
    assert {r.response_id for r in rejects.collect()} <= {8, 9}
    assert "ArrowEvalPython" not in good._jdf.queryExecution().toString()


def test_many_document_files_take_few_tasks(spark, scratch):
    """However many files there are; packed ones are read too. The documents are made up for the test."""
    for k in range(150):
        os.makedirs(f"{scratch}/docs/run_date=2025-06-{k % 3 + 10}", exist_ok=True)
        with (gzip.open if k % 50 == 7 else open)(f"{scratch}/docs/run_date=2025-06-{k % 3 + 10}/{k}.json{'.gz' * (k % 50 == 7)}", "wb") as out:
            out.write(b'{"rates": {"X": "%d\xc3\xa9"}}' % k)
    # One task per file, as a large table of small files would get one for every few dozen.
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1")
    try:
        assert read_document_files(spark, f"{scratch}/docs").rdd.getNumPartitions() == write_tasks(spark.range(1))
        good, rejects = scan_document_files(spark, f"{scratch}/docs")
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert_same_rows(good.select("run_date", F.col("rates")["X"]), [(D(2025, 6, k % 3 + 10), f"{k}é") for k in range(150)])
    assert rejects.count() == 0


def test_landed_lines_round_trip(spark, data_dir, scratch):
    replies = spark.read.parquet(str(data_dir / "odd" / "quote_responses.parquet"))
    raw = f"{scratch}/raw"
    land_documents(reply_ops.accepted_documents(replies), raw)
    got = read_landed_lines(spark, raw).select("run_date", "date", "base", F.to_json("rates").alias("r")).collect()
    want = reply_ops.parse_snapshot_bodies(replies).select("run_date", "date", "base", F.to_json("rates").alias("r")).collect()
    assert sorted(map(tuple, got), key=str) == sorted(map(tuple, want), key=str)
    # Landing again overwrites only the run dates landed: nothing doubles.
    land_documents(reply_ops.accepted_documents(replies), raw)
    assert read_landed_lines(spark, raw).count() == len(want)


def test_raw_to_validated_files(spark, data_dir, scratch):
    docs = spark.read.parquet(str(data_dir / "odd" / "snapshot_docs.parquet"))
    path = f"{scratch}/validated"
    validated = jobs.raw_to_validated(docs, path)
    assert_same_rows(read_validated_csv(spark, path), validated.collect())
    for day in {r["run_date"] for r in validated.select("run_date").distinct().collect()}:
        assert len(csv_files(path, day)) == 1
