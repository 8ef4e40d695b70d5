"""Shapes of the physical plans: shuffles, Python nodes, pushdown and broadcasts."""

import datetime as dt
import re

import pytest


from ratelake.operators import replies as reply_ops
from ratelake.operators.snapshots import select_run_dates
from ratelake.plans import catalog
from ratelake.sinks.files import land_documents
from ratelake.streaming.clean_stream import keyed_rates


def plan(df) -> str:
    df.collect()  # final adaptive plan
    text = df._jdf.queryExecution().executedPlan().toString()
    return text.split("== Initial Plan ==")[0]


def hash_exchanges(text: str) -> int:
    return len(re.findall(r"Exchange hashpartitioning", text))


@pytest.fixture(scope="module")
def folder(data_dir):
    return str(data_dir / "sf0.01")


def test_cleaning_shuffles_once_and_stays_in_jvm(spark, folder):
    text = plan(catalog.clean_quotes(spark, folder))
    assert hash_exchanges(text) == 1
    assert "Python" not in text


@pytest.mark.parametrize("name", ["dedupe_quotes", "clean_quotes", "clean_quotes_finite"])
def test_whole_rows_are_compared_only_after_the_shuffle(spark, folder, name):
    above, below = plan(getattr(catalog, name)(spark, folder)).split("Exchange hashpartitioning")
    assert "HashAggregate" in above and "Aggregate" not in below


def test_stream_compares_rows_only_after_the_shuffle(spark, folder):
    batch = spark.read.parquet(f"{folder}/flat_quotes.parquet")
    above, below = plan(keyed_rates(batch)).split("Exchange hashpartitioning")
    assert "HashAggregate" in above and "Aggregate" not in below


def test_history_loads_broadcast_key_tables(spark, folder):
    for name in ("replace_by_date", "replay_loads_in_order", "latest_run_wins"):
        text = plan(getattr(catalog, name)(spark, folder))
        assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text, name
        assert "Python" not in text, name


def test_reply_parsing_runs_once(spark, folder):
    text = plan(catalog.parse_snapshot_bodies(spark, folder))
    assert text.count("ArrowEvalPython") == 1
    assert len(re.findall(r"_parse_bodies_batch\(", text)) == 1


def test_run_date_range_reaches_the_scan(spark, folder):
    text = plan(catalog.select_run_dates(spark, folder))
    assert re.search(r"PushedFilters: \[[^\]]*run_date", text)


def test_run_date_range_prunes_raw_zone_partitions(spark, data_dir, scratch):
    replies = spark.read.parquet(str(data_dir / "odd" / "quote_responses.parquet"))
    land_documents(reply_ops.accepted_documents(replies), f"{scratch}/raw")
    zone = spark.read.schema("value string, run_date date").text(f"{scratch}/raw")
    picked = select_run_dates(zone, dt.date(2023, 1, 1), dt.date(2024, 12, 31))
    text = plan(picked)
    assert re.search(r"PartitionFilters: \[[^\]]*run_date", text)
    assert all(dt.date(2023, 1, 1) <= r["run_date"] <= dt.date(2024, 12, 31) for r in picked.collect())


def test_reports_project_only_needed_columns(spark, folder):
    text = plan(catalog.history_gaps(spark, folder))
    scans = re.findall(r"ReadSchema: struct<([^>]*)>", text)
    assert scans and all("rate" not in s and "currency" not in s for s in scans)


def test_structure_gate_counts_null_maps_as_zero_in_any_mode(spark, data_dir, ansi):
    from ratelake.operators.snapshots import structure_gate

    docs = spark.createDataFrame(
        [(1, None, None), (2, None, {}), (3, None, {"A": None})], "doc_id long, run_date date, rates map<string,string>"
    )
    got = {r["doc_id"]: (r["n_rates"], r["passed"]) for r in structure_gate(docs).collect()}
    assert got == {1: (0, False), 2: (0, False), 3: (1, True)}
