"""History reports against plain-Python computations over the odd tables."""

import datetime as dt
import math
from collections import defaultdict

import pytest

from ratelake.operators import reports
from ratelake.operators.history import conform
from ratelake.operators.snapshots import run_date_lag
from tests.helpers import assert_same_rows

D = dt.date


@pytest.fixture(scope="module")
def history(spark, data_dir):
    return spark.read.parquet(str(data_dir / "odd" / "rate_history.parquet"))


def greatest(values):
    return float("nan") if any(math.isnan(v) for v in values) else max(values)


def test_history_gaps(history):
    days = defaultdict(set)
    for r in history.collect():
        if r["date"] is not None and r["base"] is not None:
            days[r["base"]].add(r["date"])
    expected = []
    for base, present in days.items():
        ordered = sorted(present)
        for a, b in zip(ordered, ordered[1:]):
            if (b - a).days > 1:
                expected.append((base, a + dt.timedelta(1), b - dt.timedelta(1), (b - a).days - 1))
    assert_same_rows(reports.history_gaps(history), expected)


def test_currency_drift(history):
    sets = defaultdict(lambda: defaultdict(set))
    for r in history.collect():
        if r["date"] is not None and r["base"] is not None and r["currency"] is not None:
            sets[r["base"]][r["date"]].add(r["currency"])
    expected = []
    for base, by_day in sets.items():
        ordered = sorted(by_day)
        for prev, day in zip(ordered, ordered[1:]):
            expected += [(base, day, c, "added") for c in by_day[day] - by_day[prev]]
            expected += [(base, day, c, "removed") for c in by_day[prev] - by_day[day]]
    assert_same_rows(reports.currency_drift(history), expected)


@pytest.mark.parametrize("day", [D(2025, 6, 30), None])
def test_rate_as_of(history, day):
    groups = defaultdict(list)
    for r in history.collect():
        if None in (r["date"], r["base"], r["currency"], r["rate"]):
            continue
        if day is None or r["date"] <= day:
            groups[(r["base"], r["currency"])].append((r["date"], r["rate"]))
    expected = []
    for (base, cur), rows in groups.items():
        last = max(d for d, _ in rows)
        on_last = [v for d, v in rows if d == last]
        expected.append((base, cur, last, greatest(on_last), len(on_last)))
    assert_same_rows(reports.rate_as_of(history, day), expected)


def test_daily_coverage_and_duplicates(history):
    rows = history.collect()
    cov = defaultdict(lambda: [set(), 0, 0])
    keys = defaultdict(list)
    for r in rows:
        keys[(r["date"], r["base"], r["currency"])].append(r["rate"])
        if r["date"] is None:
            continue
        c = cov[(r["date"], r["base"])]
        if r["currency"] is not None:
            c[0].add(r["currency"])
        c[1] += 1
        c[2] += r["rate"] is None
    assert_same_rows(reports.daily_coverage(history), [(d, b, len(s), n, m) for (d, b), (s, n, m) in cov.items()])
    dups = []
    for k, rates in keys.items():
        if len(rates) > 1:
            distinct = {("NaN" if math.isnan(v) else v) for v in rates if v is not None}
            dups.append((*k, len(rates), len(distinct)))
    assert_same_rows(reports.history_duplicates(history), dups)


def test_rerun_dates(spark, data_dir):
    validated = spark.read.parquet(str(data_dir / "odd" / "validated_quotes.parquet"))
    days = conform(validated).collect()
    runs = defaultdict(list)
    for r in days:
        if r["date"] is not None:
            runs[r["date"]].append(r["run_date"])
    expected = [(d, len(set(v)), min(v), max(v), len(v)) for d, v in runs.items() if len(set(v)) > 1]
    assert_same_rows(reports.rerun_dates(validated), expected)


def test_run_date_lag_sums_to_documents(spark, data_dir):
    docs = spark.read.parquet(str(data_dir / "odd" / "snapshot_docs.parquet"))
    lags = run_date_lag(docs).collect()
    assert sum(r["docs"] for r in lags) == docs.count()
