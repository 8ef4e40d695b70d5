"""The rate history: conforming batches and replacing whole quote days.

A daily load deletes every table row of each quote day its batch holds and appends the batch.
Applied in run-date order, a series of such loads leaves, for each quote day held by some
accepted batch, that day's rows of the latest such batch, and every other day as it was. The
functions here compute that end state in one set-based job: a grouped ``max(run_date)`` per
day (partially aggregated, so a hot day costs no more than a cold one), then semi and anti
joins against that small key table, which is broadcast behind a checked row count. No step
groups a whole day's rows into one task.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelake.functions.text import to_rate_type, utc_day
from ratelake.operators.joins import KeyTable, bounded_broadcast, join_null_safe
from ratelake.schemas import HISTORY_COLUMNS

log = logging.getLogger(__name__)

DAY_KEYS = ("date",)
DAY_AND_BASE_KEYS = ("date", "base")


class RefusedBatch(ValueError):
    """A batch holds a null quote day and cannot be loaded."""


def conform(validated: DataFrame, rate_type: str = "float") -> DataFrame:
    """Validated quotes in the table's types: date as its UTC day, rate as a 4-byte float
    (nearest, ties to even; NaN and infinities kept). ``run_date`` passes through."""
    cols = []
    if "run_date" in validated.columns:
        cols.append("run_date")
    cols += [
        utc_day("date").alias("date"),
        "base",
        "currency",
        to_rate_type("rate", rate_type).alias("rate"),
    ]
    return validated.select(*cols)


def batch_dates(batch: DataFrame) -> DataFrame:
    """The distinct quote days a batch holds: the days a load replaces. A null day is a row."""
    day = utc_day("date") if dict(batch.dtypes)["date"] == "timestamp" else F.col("date")
    return batch.select(day.alias("date")).distinct()


def preview(batch: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows in a repeatable order: date, base, currency, rate, run_date, each
    ascending with nulls first (NaN sorts after every number)."""
    order = [F.col(c).asc_nulls_first() for c in ("date", "base", "currency", "rate", "run_date") if c in batch.columns]
    return batch.orderBy(*order).limit(n)


def latest_run(batches: DataFrame, keys: Sequence[str] = DAY_KEYS) -> DataFrame:
    """Keep, per key (a quote day, or a day and base), the rows of the greatest run_date
    carrying it; null keys form their own group. Repeats stay."""
    winners = batches.groupBy(*keys).agg(F.max("run_date").alias("run_date"))
    kept = join_null_safe(batches, bounded_broadcast(winners), [*keys, "run_date"], "left_semi")
    return kept


def latest_run_wins(conformed: DataFrame, keys: Sequence[str] = DAY_KEYS) -> DataFrame:
    """The latest run per quote day (or per ``keys``), in the table's four columns."""
    return latest_run(conformed, keys).select(*HISTORY_COLUMNS)


def replace_by_keys(table: DataFrame, batch: DataFrame, keys: Sequence[str] = DAY_KEYS) -> DataFrame:
    """Merge a batch into the table: drop table rows whose key occurs in the batch, append the
    batch. Keys match only when non-null and equal, so table rows with a null key stay, and
    batch rows with one delete nothing. Applying the same batch twice equals applying it once.
    """
    key_table = batch.select(*keys).where(
        F.expr(" AND ".join(f"`{k}` IS NOT NULL" for k in keys))
    ).distinct()
    kept = table.join(bounded_broadcast(key_table), list(keys), "left_anti")
    return kept.select(*HISTORY_COLUMNS).unionByName(batch.select(*HISTORY_COLUMNS))


def refused_runs(batches: DataFrame) -> DataFrame:
    """Run dates whose batch holds a null quote day; such batches are refused whole."""
    return batches.where(F.col("date").isNull()).select("run_date").distinct()


def accepted_batches(batches: DataFrame) -> DataFrame:
    """Batch rows of run dates that are not refused."""
    return batches.join(bounded_broadcast(refused_runs(batches)), "run_date", "left_anti")


def load_batches(table: DataFrame, batches: DataFrame, keys: Sequence[str] = DAY_KEYS) -> DataFrame:
    """The table after loading every batch (one per run_date) in ascending run-date order.

    ``batches`` are conformed rows with run_date. A batch holding a null day is refused
    whole. For each key held by an accepted batch the result has that key's rows of the
    latest such batch; every other table row stays, repeats and null days included.
    """
    accepted = accepted_batches(batches)
    winners = KeyTable(accepted.groupBy(*keys).agg(F.max("run_date").alias("run_date")))
    fresh = join_null_safe(accepted, winners.side(), [*keys, "run_date"], "left_semi")
    kept = table.join(winners.side(*keys), list(keys), "left_anti")
    return kept.select(*HISTORY_COLUMNS).unionByName(fresh.select(*HISTORY_COLUMNS))


def load_changes(table: DataFrame, batches: DataFrame) -> DataFrame:
    """What :func:`load_batches` would change: date, base, currency and rate of each row whose number
    differs, with rows_before and rows_after. A changed rate shows as one row gone and one added.

    Only the days that a load replaces are compared, by adding up counts of either side.
    """
    accepted = accepted_batches(batches)
    winners = KeyTable(accepted.groupBy("date").agg(F.max("run_date").alias("run_date")))
    fresh = accepted.join(winners.side(), ["date", "run_date"], "left_semi")
    replaced = table.join(winners.side("date"), "date", "left_semi")
    before, after = F.lit(1).alias("before"), F.lit(0).alias("after")
    sides = replaced.select(*HISTORY_COLUMNS, before, after).unionByName(fresh.select(*HISTORY_COLUMNS, after.alias("before"), before.alias("after")))
    counted = sides.groupBy(*HISTORY_COLUMNS).agg(F.sum("before").alias("rows_before"), F.sum("after").alias("rows_after"))
    return counted.where("rows_before <> rows_after")


def compare_days(first: DataFrame, second: DataFrame) -> DataFrame:
    """The days on which two history tables differ: date, missing_rows (how many rows the second one
    lacks) and surplus_rows (how many it has too many). Repeats count; rows without a day form one group.

    Equal rows of both sides are added up first, so that a busy day is compared by many tasks.
    """
    sides = first.select(*HISTORY_COLUMNS, F.lit(1).alias("n")).unionByName(second.select(*HISTORY_COLUMNS, F.lit(-1).alias("n")))
    off = sides.groupBy(*HISTORY_COLUMNS).agg(F.sum("n").alias("n")).where("n <> 0")
    missing, surplus = F.greatest(F.col("n"), F.lit(0)), F.greatest(-F.col("n"), F.lit(0))
    return off.groupBy("date").agg(F.sum(missing).alias("missing_rows"), F.sum(surplus).alias("surplus_rows"))


def missing_quotes(table: DataFrame, batches: DataFrame) -> DataFrame:
    """Rows of conformed batches for each day and base that the table has no row of, taken from the
    latest run holding them. Rows without a day are left out; a null base is a base of its own."""
    latest = latest_run(batches.where(F.col("date").isNotNull()), DAY_AND_BASE_KEYS)
    held = table.where(F.col("date").isNotNull()).select(*DAY_AND_BASE_KEYS).distinct()
    return join_null_safe(latest, bounded_broadcast(held), DAY_AND_BASE_KEYS, "left_anti").select(*HISTORY_COLUMNS)


def replay_in_order(table: DataFrame, batches: DataFrame) -> DataFrame:
    """The daily loads replayed one run date after another, stated as one query.

    The starting table counts as a load older than every run; a row survives when its load
    is the latest one holding its day. Null days are never replaced. Equal to
    :func:`load_batches` with day keys, computed with a single union and one grouped max.
    """
    initial = F.lit("0001-01-01").cast("date")
    stamped = table.select(*HISTORY_COLUMNS, initial.alias("loaded_by")).unionByName(
        accepted_batches(batches).select(*HISTORY_COLUMNS, F.col("run_date").alias("loaded_by"))
    )
    latest = bounded_broadcast(
        stamped.where(F.col("date").isNotNull()).groupBy("date").agg(F.max("loaded_by").alias("loaded_by"))
    )
    survives = stamped.join(latest, ["date", "loaded_by"], "left_semi")
    untouched = stamped.where(F.col("date").isNull())
    return survives.unionByName(untouched).select(*HISTORY_COLUMNS)


def load_one_batch(table: DataFrame, batch: DataFrame) -> DataFrame:
    """The table after one run's batch replaces its quote days.

    Raises :class:`RefusedBatch` when the batch holds a null day; an empty batch changes
    nothing.
    """
    if batch.where(F.col("date").isNull()).limit(1).count() > 0:
        raise RefusedBatch("batch holds a null quote date")
    return replace_by_keys(table, batch, DAY_KEYS)


def latest_run_batch(validated: DataFrame) -> DataFrame:
    """The rows of the greatest run_date present: one run's batch."""
    last = validated.agg(F.max("run_date").alias("run_date"))
    return validated.join(F.broadcast(last), "run_date", "left_semi")


# SQL stating the expected result (DuckDB, over the feed tables as views). Validated quotes conformed to the
# table's types: the UTC day, and the double narrowed to a float (out of range is infinite).
CONFORMED_QUOTES_SQL = """
SELECT run_date,
       CAST(timezone('UTC', date) AS DATE) AS date,
       base,
       currency,
       CASE WHEN isnan(rate) THEN CAST('NaN' AS FLOAT)
            WHEN rate >= 3.4028235677973366e38 THEN CAST('Infinity' AS FLOAT)
            WHEN rate <= -3.4028235677973366e38 THEN CAST('-Infinity' AS FLOAT)
            ELSE CAST(rate AS FLOAT) END AS rate
FROM validated_quotes
"""

BATCH_DATES_SQL = f"SELECT DISTINCT date FROM ({CONFORMED_QUOTES_SQL})"

LATEST_RUN_PER_DAY_SQL = f"""
WITH c AS ({CONFORMED_QUOTES_SQL}),
     m AS (SELECT date, max(run_date) AS run_date FROM c GROUP BY date)
SELECT c.date, c.base, c.currency, c.rate
FROM c JOIN m ON c.date IS NOT DISTINCT FROM m.date AND c.run_date = m.run_date
"""

LATEST_RUN_PER_DAY_AND_BASE_SQL = f"""
WITH c AS ({CONFORMED_QUOTES_SQL}),
     m AS (SELECT date, base, max(run_date) AS run_date FROM c GROUP BY date, base)
SELECT c.date, c.base, c.currency, c.rate
FROM c JOIN m ON c.date IS NOT DISTINCT FROM m.date AND c.base IS NOT DISTINCT FROM m.base
             AND c.run_date = m.run_date
"""

REPLACE_BY_DATE_SQL = f"""
WITH b AS ({LATEST_RUN_PER_DAY_SQL})
SELECT * FROM rate_history t
WHERE t.date IS NULL OR t.date NOT IN (SELECT date FROM b WHERE date IS NOT NULL)
UNION ALL
SELECT * FROM b
"""

REPLACE_BY_DATE_AND_BASE_SQL = f"""
WITH b AS ({LATEST_RUN_PER_DAY_AND_BASE_SQL})
SELECT * FROM rate_history t
WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.date = t.date AND b.base = t.base)
UNION ALL
SELECT * FROM b
"""

# Every run date's batch loaded in run-date order: refused batches skipped, each day taken
# from its latest accepted batch, other days as they were.
LOADED_HISTORY_SQL = f"""
WITH c AS ({CONFORMED_QUOTES_SQL}),
     refused AS (SELECT DISTINCT run_date FROM c WHERE date IS NULL),
     a AS (SELECT * FROM c WHERE run_date NOT IN (SELECT run_date FROM refused)),
     w AS (SELECT date, max(run_date) AS run_date FROM a GROUP BY date)
SELECT * FROM rate_history t
WHERE t.date IS NULL OR t.date NOT IN (SELECT date FROM w)
UNION ALL
SELECT a.date, a.base, a.currency, a.rate FROM a JOIN w USING (date, run_date)
"""

LOAD_CHANGES_SQL = f"""
WITH b AS (SELECT date, base, currency, rate, 1 AS before, 0 AS after FROM rate_history),
     a AS (SELECT date, base, currency, rate, 0 AS before, 1 AS after FROM ({LOADED_HISTORY_SQL}))
SELECT date, base, currency, rate, CAST(sum(before) AS BIGINT) AS rows_before, CAST(sum(after) AS BIGINT) AS rows_after
FROM (SELECT * FROM b UNION ALL SELECT * FROM a)
GROUP BY date, base, currency, rate HAVING sum(before) <> sum(after)
"""

# The latest run date's batch alone, refused whole when it holds a null day.
LOADED_LATEST_BATCH_SQL = f"""
WITH c AS ({CONFORMED_QUOTES_SQL}),
     b AS (SELECT * FROM c WHERE run_date = (SELECT max(run_date) FROM c)),
     refused AS (SELECT count(*) > 0 AS yes FROM b WHERE date IS NULL)
SELECT * FROM rate_history t
WHERE (SELECT yes FROM refused) OR t.date IS NULL OR t.date NOT IN (SELECT date FROM b)
UNION ALL
SELECT date, base, currency, rate FROM b WHERE NOT (SELECT yes FROM refused)
"""

PUBLISHED_TARGETS_SQL = f"""
SELECT 1 AS target, * FROM ({LOADED_HISTORY_SQL})
UNION ALL
SELECT 2 AS target, * FROM ({LOADED_HISTORY_SQL})
"""
