"""Cleaning raw quote rows: missing rates, repeats, malformed and non-positive rates.

The order is fixed: the missing-rate filter, then whole-row deduplication on the raw text,
then parsing. ``1.0`` and ``1.00`` are therefore two rows that become equal after parsing,
and both stay. Catalyst moves the positive-rate filter below the deduplication, so only
surviving rows are shuffled, once, before they are compared.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelake.functions.text import DEFAULT_SENTINELS, is_missing_rate, parse_quote_ts, parse_rate, utc_day

# Rows that one task compares as a whole, up to MAX_TASKS tasks; they take some 100 to 200 MB.
ROWS_PER_TASK = 250_000
# With more partitions than this (spark.shuffle.sort.bypassMergeThreshold), a shuffle sorts each
# input split in memory, which takes far more than the rows compared by a task.
MAX_TASKS = 200


def drop_missing_rates(quotes: DataFrame, sentinels: Iterable[str] = DEFAULT_SENTINELS) -> DataFrame:
    """Keep rows whose rate is present: not null, not blank, not a sentinel (case matters)."""
    return quotes.where(~is_missing_rate("rate", sentinels))


def spread_by_content(rows: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """``rows`` dealt out so that equal ones (in ``columns``, by default all) meet in one task, with
    about ``ROWS_PER_TASK`` rows each, or more where that would take over ``MAX_TASKS`` tasks.

    Grouping whole rows keeps every distinct row of a task in memory. Few rows repeat, so grouping
    them before the shuffle as well would hold a whole input split and save nothing. The rows are
    counted first; streams, which cannot be, are left to the session's partition count.
    """
    if rows.isStreaming:
        return rows
    tasks = max(rows.sparkSession.sparkContext.defaultParallelism, min(MAX_TASKS, -(-rows.count() // ROWS_PER_TASK)))
    return rows.repartition(tasks, *(columns or rows.columns))


def dedupe_quotes(quotes: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per distinct raw row, comparing ``columns`` (all columns by default) exactly."""
    spread = spread_by_content(quotes, columns)
    if columns is None:
        return spread.distinct()
    return spread.dropDuplicates(list(columns))


def clean_quotes(
    quotes: DataFrame,
    sentinels: Iterable[str] = DEFAULT_SENTINELS,
    finite_only: bool = False,
    dedupe_on: Sequence[str] | None = None,
) -> DataFrame:
    """Drop missing, sentinel, malformed and non-positive rates and repeated rows; type rate
    (double) and date (UTC timestamp, null when unparsable). Other columns pass through.

    NaN counts as above zero and stays unless ``finite_only`` is set, which also drops
    infinities. ``dedupe_on`` names the columns that make rows repeats (default: all).
    """
    present = drop_missing_rates(quotes, sentinels)
    unique = dedupe_quotes(present, dedupe_on)
    typed = unique.withColumn("rate", parse_rate("rate"))
    kept = typed.where(F.col("rate") > 0)
    if finite_only:
        kept = kept.where(~F.isnan("rate") & (F.col("rate") != F.lit(float("inf"))))
    return kept.withColumn("date", parse_quote_ts("date"))


# Outcomes of clean_reject_counts, in the order the stages run.
MISSING, BLANK, SENTINEL, DUPLICATE, NOT_NUMBER, NOT_POSITIVE, KEPT = (
    "missing",
    "blank",
    "sentinel",
    "duplicate",
    "not_number",
    "not_positive",
    "kept",
)


def clean_reject_counts(quotes: DataFrame, sentinels: Iterable[str] = DEFAULT_SENTINELS) -> DataFrame:
    """Per run date, how many rows each cleaning stage removes and how many survive.

    One aggregation over whole rows does it: a group of n identical rows is removed whole by
    an early stage, or else gives n - 1 duplicates and one row assessed by the parse stages.
    """
    cols = quotes.columns
    groups = spread_by_content(quotes).groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
    rate = F.col("rate")
    trimmed = F.trim(rate)
    value = parse_rate(rate)
    sentinel_list = list(sentinels)
    first = (
        F.when(rate.isNull(), F.lit(MISSING))
        .when(trimmed == "", F.lit(BLANK))
        .when(trimmed.isin(*sentinel_list), F.lit(SENTINEL))
        .when(value.isNull(), F.lit(NOT_NUMBER))
        .when(~(value > 0), F.lit(NOT_POSITIVE))
        .otherwise(F.lit(KEPT))
    )
    early = is_missing_rate(rate, sentinel_list)
    pairs = F.array(
        F.struct(first.alias("outcome"), F.when(early, F.col("n")).otherwise(F.lit(1)).alias("rows")),
        F.struct(F.lit(DUPLICATE).alias("outcome"), F.when(early, F.lit(0)).otherwise(F.col("n") - 1).alias("rows")),
    )
    return (
        groups.select("run_date", F.inline(pairs))
        .where(F.col("rows") > 0)
        .groupBy("run_date", "outcome")
        .agg(F.sum("rows").cast("long").alias("rows"))
    )


def rate_conflicts(cleaned: DataFrame) -> DataFrame:
    """Quote keys that one run reports with more than one distinct rate after cleaning.

    Keys are (run_date, UTC quote day, base, currency); rows with a null date are left out.
    NaN counts as one value and as the greatest.
    """
    keys = ["run_date", "quote_day", "base", "currency"]
    keyed = cleaned.where(F.col("date").isNotNull()).withColumn("quote_day", utc_day("date"))
    # Two grouped steps instead of a distinct count: per (key, value), then per key. Grouping
    # puts every NaN in one group.
    per_value = keyed.groupBy(*keys, "rate").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_value.groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("n_values"),
            F.sum("n").cast("long").alias("n_rows"),
            F.min("rate").alias("min_rate"),
            F.max("rate").alias("max_rate"),
        )
        .where(F.col("n_values") > 1)
    )


# SQL stating the expected result (DuckDB, over the feed tables as views) for the filters that need no parsing.
DROP_MISSING_RATES_SQL = """
SELECT * FROM flat_quotes
WHERE rate IS NOT NULL AND trim(rate, ' ') NOT IN ('', 'na')
"""

DEDUPE_QUOTES_SQL = "SELECT DISTINCT * FROM flat_quotes"
