"""Reports over the rate history and the validated batches.

Every report first reduces rows to small per-key summaries with grouped aggregation (which
Spark combines map-side, so a hot base such as USD costs little), and only then applies
windows, which then see at most one row per (base, day).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratelake.functions.text import utc_day


def history_duplicates(history: DataFrame) -> DataFrame:
    """Keys (date, base, currency; nulls are a group value) held more than once: n_rows and
    n_rates, the distinct non-null rates (NaN is one value)."""
    return (
        history.groupBy("date", "base", "currency")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.countDistinct("rate").alias("n_rates"))
        .where(F.col("n_rows") > 1)
    )


def daily_coverage(history: DataFrame) -> DataFrame:
    """Per quote day and base (null base is a group): currencies quoted, rows, null rates."""
    return (
        history.where(F.col("date").isNotNull())
        .groupBy("date", "base")
        .agg(
            F.countDistinct("currency").alias("n_currencies"),
            F.count(F.lit(1)).alias("n_rows"),
            F.sum(F.col("rate").isNull().cast("long")).alias("n_missing_rates"),
        )
    )


def _present_days(history: DataFrame, *keys: str) -> DataFrame:
    cols = ["base", "date", *keys]
    cond = " AND ".join(f"`{c}` IS NOT NULL" for c in cols)
    return history.where(F.expr(cond)).select(*cols).distinct()


def history_gaps(history: DataFrame) -> DataFrame:
    """Per base, each maximal run of absent days strictly between its first and last day."""
    days = _present_days(history)
    by_base = Window.partitionBy("base").orderBy("date")
    with_next = days.withColumn("next_day", F.lead("date").over(by_base))
    gaps = with_next.where(F.datediff("next_day", "date") > 1)
    return gaps.select(
        "base",
        F.date_add("date", 1).alias("gap_start"),
        F.date_sub("next_day", 1).alias("gap_end"),
        (F.datediff("next_day", "date") - 1).cast("int").alias("days"),
    )


def currency_drift(history: DataFrame) -> DataFrame:
    """Currencies added to or removed from each base's quotes between consecutive present days.

    Present days are linked with a window over (base, day) pairs. Each day's currency set is
    then full-outer-joined with the previous present day's set, moved forward to the day: a
    currency only on the day's side was added, one only on the previous side was removed. The
    join keys (base, day, currency) spread a hot base over many keys.
    """
    quoted = _present_days(history, "currency")
    days = quoted.select("base", "date").distinct()
    by_base = Window.partitionBy("base").orderBy("date")
    links = days.withColumn("prev_day", F.lag("date").over(by_base)).where(F.col("prev_day").isNotNull())

    current = quoted.join(links.select("base", "date"), ["base", "date"], "left_semi").withColumn("now", F.lit(True))
    previous = (
        quoted.withColumnRenamed("date", "prev_day")
        .join(links, ["base", "prev_day"])
        .select("base", "date", "currency", F.lit(True).alias("before"))
    )
    both = current.join(previous, ["base", "date", "currency"], "full")
    change = F.when(F.col("before").isNull(), F.lit("added")).when(F.col("now").isNull(), F.lit("removed"))
    return both.select("base", "date", "currency", change.alias("change")).where(F.col("change").isNotNull())


def rate_as_of(history: DataFrame, day: dt.date | str | None = None) -> DataFrame:
    """Per base and currency, the latest date on or before ``day`` (no limit when None), the
    greatest rate on that date (NaN counts as greatest) and the rows on that date."""
    usable = history.where(F.expr("date IS NOT NULL AND base IS NOT NULL AND currency IS NOT NULL AND rate IS NOT NULL"))
    if day is not None:
        usable = usable.where(F.col("date") <= F.lit(day).cast("date"))
    per_day = usable.groupBy("base", "currency", "date").agg(
        F.max("rate").alias("rate"), F.count(F.lit(1)).alias("n_rows")
    )
    latest = per_day.groupBy("base", "currency").agg(
        F.max(F.struct("date", "rate", "n_rows")).alias("last")
    )
    return latest.select(
        "base",
        "currency",
        F.col("last.date").alias("as_of"),
        F.col("last.rate").alias("rate"),
        F.col("last.n_rows").alias("n_rows"),
    )


def latest_rates(history: DataFrame) -> DataFrame:
    """The current rate of every base and currency: :func:`rate_as_of` with no day limit."""
    return rate_as_of(history, None)


def rerun_dates(validated: DataFrame) -> DataFrame:
    """Quote days delivered by more than one run: n_runs, first_run, last_run, n_rows."""
    keyed = validated.where(F.col("date").isNotNull()).select(utc_day("date").alias("quote_day"), "run_date")
    per_run = keyed.groupBy("quote_day", "run_date").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_run.groupBy("quote_day")
        .agg(
            F.count(F.lit(1)).alias("n_runs"),
            F.min("run_date").alias("first_run"),
            F.max("run_date").alias("last_run"),
            F.sum("n").cast("long").alias("n_rows"),
        )
        .where(F.col("n_runs") > 1)
    )


def refused_run_dates(validated: DataFrame) -> DataFrame:
    """Run dates whose batch a history load refuses, as it holds a row without a date: its rows,
    undated_rows, and quote_days, the days that stay unreplaced."""
    day = utc_day("date")
    return (
        validated.groupBy("run_date")
        .agg(F.count(F.lit(1)).alias("rows"), F.sum(F.col("date").isNull().cast("long")).alias("undated_rows"), F.countDistinct(day).alias("quote_days"))
        .where("undated_rows > 0")
    )


def rate_history_summary(history: DataFrame) -> DataFrame:
    """Per base (null is one): first and last day, number of days present and of currencies ever
    quoted. Rows count whatever their rate; those without a date count for the currencies only."""
    return history.groupBy("base").agg(
        F.min("date").alias("first_day"), F.max("date").alias("last_day"), F.countDistinct("date").alias("days"), F.countDistinct("currency").alias("currencies")
    )


# SQL stating the expected result (DuckDB, over the feed tables as views).
REFUSED_RUN_DATES_SQL = """
SELECT run_date, count(*) AS rows, count(*) - count(date) AS undated_rows,
       count(DISTINCT CAST(timezone('UTC', date) AS DATE)) AS quote_days
FROM validated_quotes GROUP BY run_date HAVING count(*) > count(date)
"""

RATE_HISTORY_SUMMARY_SQL = """
SELECT base, min(date) AS first_day, max(date) AS last_day, count(DISTINCT date) AS days,
       count(DISTINCT currency) AS currencies
FROM rate_history GROUP BY base
"""

HISTORY_DUPLICATES_SQL = """
SELECT date, base, currency, count(*) AS n_rows, count(DISTINCT rate) AS n_rates
FROM rate_history GROUP BY date, base, currency HAVING count(*) > 1
"""

DAILY_COVERAGE_SQL = """
SELECT date, base, count(DISTINCT currency) AS n_currencies, count(*) AS n_rows,
       count(*) - count(rate) AS n_missing_rates
FROM rate_history WHERE date IS NOT NULL GROUP BY date, base
"""

HISTORY_GAPS_SQL = """
WITH d AS (SELECT DISTINCT base, date FROM rate_history WHERE date IS NOT NULL AND base IS NOT NULL),
     n AS (SELECT base, date, lead(date) OVER (PARTITION BY base ORDER BY date) AS nxt FROM d)
SELECT base, date + 1 AS gap_start, nxt - 1 AS gap_end, CAST(nxt - date - 1 AS INTEGER) AS days
FROM n WHERE nxt - date > 1
"""

CURRENCY_DRIFT_SQL = """
WITH q AS (SELECT DISTINCT base, date, currency FROM rate_history
           WHERE date IS NOT NULL AND base IS NOT NULL AND currency IS NOT NULL),
     d AS (SELECT DISTINCT base, date FROM q),
     l AS (SELECT base, date, lag(date) OVER (PARTITION BY base ORDER BY date) AS prev FROM d)
SELECT q.base, q.date, q.currency, 'added' AS change
FROM q JOIN l ON q.base = l.base AND q.date = l.date
WHERE l.prev IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM q p WHERE p.base = q.base AND p.date = l.prev AND p.currency = q.currency)
UNION ALL
SELECT l.base, l.date, p.currency, 'removed' AS change
FROM l JOIN q p ON p.base = l.base AND p.date = l.prev
WHERE NOT EXISTS (SELECT 1 FROM q c WHERE c.base = l.base AND c.date = l.date AND c.currency = p.currency)
"""

_AS_OF_TEMPLATE = """
WITH u AS (SELECT * FROM rate_history
           WHERE date IS NOT NULL AND base IS NOT NULL AND currency IS NOT NULL AND rate IS NOT NULL {limit}),
     l AS (SELECT base, currency, max(date) AS as_of FROM u GROUP BY base, currency)
SELECT l.base, l.currency, l.as_of, max(u.rate) AS rate, count(*) AS n_rows
FROM l JOIN u ON u.base = l.base AND u.currency = l.currency AND u.date = l.as_of
GROUP BY l.base, l.currency, l.as_of
"""
RATE_AS_OF_SQL = _AS_OF_TEMPLATE.format(limit="AND date <= DATE '2025-06-30'")
LATEST_RATES_SQL = _AS_OF_TEMPLATE.format(limit="")

RERUN_DATES_SQL = """
WITH k AS (SELECT CAST(timezone('UTC', date) AS DATE) AS quote_day, run_date
           FROM validated_quotes WHERE date IS NOT NULL)
SELECT quote_day, count(DISTINCT run_date) AS n_runs, min(run_date) AS first_run,
       max(run_date) AS last_run, count(*) AS n_rows
FROM k GROUP BY quote_day HAVING count(DISTINCT run_date) > 1
"""
