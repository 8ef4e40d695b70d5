"""Queries against SQL stating their expected result, run by DuckDB over the same tables."""

import duckdb
import pytest

from ratelake.operators import clean, history, rates, reports, snapshots
from ratelake.plans import catalog
from ratelake.sinks import versions
from ratelake.sources.tables import FEED_TABLES
from tests.helpers import bag

CASES = {
    "drop_missing_rates": clean.DROP_MISSING_RATES_SQL,
    "dedupe_quotes": clean.DEDUPE_QUOTES_SQL,
    "structure_gate": snapshots.STRUCTURE_GATE_SQL,
    "flatten_rates": snapshots.FLATTEN_RATES_SQL,
    "select_run_dates": snapshots.SELECT_RUN_DATES_SQL,
    "conform_quotes": history.CONFORMED_QUOTES_SQL,
    "batch_dates": history.BATCH_DATES_SQL,
    "latest_run_wins": history.LATEST_RUN_PER_DAY_SQL,
    "latest_run_per_base": history.LATEST_RUN_PER_DAY_AND_BASE_SQL,
    "replace_by_date": history.REPLACE_BY_DATE_SQL,
    "replace_by_date_and_base": history.REPLACE_BY_DATE_AND_BASE_SQL,
    "validated_to_history": history.LOADED_HISTORY_SQL,
    "replay_loads_in_order": history.LOADED_HISTORY_SQL,
    "load_history_table": history.LOADED_LATEST_BATCH_SQL,
    "publish_to_targets": history.PUBLISHED_TARGETS_SQL,
    "history_duplicates": reports.HISTORY_DUPLICATES_SQL,
    "daily_coverage": reports.DAILY_COVERAGE_SQL,
    "history_gaps": reports.HISTORY_GAPS_SQL,
    "currency_drift": reports.CURRENCY_DRIFT_SQL,
    "rate_as_of": reports.RATE_AS_OF_SQL,
    "latest_rates": reports.LATEST_RATES_SQL,
    "rerun_dates": reports.RERUN_DATES_SQL,
    "history_load_changes": history.LOAD_CHANGES_SQL,
    "refused_run_dates": reports.REFUSED_RUN_DATES_SQL,
    "rate_history_summary": reports.RATE_HISTORY_SUMMARY_SQL,
    "cross_rate_check": rates.CROSS_RATE_CHECK_SQL,
    "monthly_rates": rates.MONTHLY_RATES_SQL,
    "home_currency_rates": rates.RATES_IN_BAHT_SQL,
    "versioned_history": versions.VERSIONED_HISTORY_SQL,
    "quarantine_suspect_quotes": rates.SUSPECT_QUOTES_SQL,
}

# Averages depend on the order of their terms in the last digits.
AVERAGES = {"average_rate", "typical_rate"}


def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in FEED_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def comparable(rows, columns):
    """Averages to 12 digits, and instants without their zone, which is UTC on both sides."""

    def one(column, value):
        if column in AVERAGES and value is not None:
            return float(f"{value:.12g}")
        return value.replace(tzinfo=None) if getattr(value, "tzinfo", None) else value

    return [tuple(map(one, columns, r)) for r in rows]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, data_dir, scale, name):
    folder = str(data_dir / scale)
    df = getattr(catalog, name)(spark, folder)
    got = [tuple(v if not hasattr(v, "items") else tuple(sorted(v.items())) for v in r) for r in df.collect()]
    cur = duck(folder).execute(CASES[name])
    want = [tuple(v if not isinstance(v, dict) else tuple(sorted(v.items())) for v in r) for r in cur.fetchall()]
    cols = [d[0] for d in cur.description]
    assert cols == df.columns
    assert bag(comparable(got, cols)) == bag(comparable(want, cols)), (len(got), len(want))
