"""Working with the rates of the history: usable daily rates, conversion, cross checks, months, and
quotes that cannot be right.

Everything starts from one rate per day, base and currency, found by a grouped maximum. That table
grows with the calendar and the number of pairs, not with the rows quoted or converted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratelake.operators.joins import bounded_broadcast, join_null_safe

# How far the product of both directions of a pair may be from 1.
CROSS_RATE_LIMIT = 0.005
# A rate is suspect from so many times its pair's typical rate, up or down.
SUSPECT_FACTOR = 10.0

INFINITY = float("inf")


def is_usable(rate: Column) -> Column:
    """True for a finite rate above zero."""
    return F.coalesce(~F.isnan(rate) & (rate > 0) & (rate < INFINITY), F.lit(False))


def daily_rates(history: DataFrame) -> DataFrame:
    """The greatest usable rate of each date, base and currency; rows lacking one of these are left
    out. Codes are compared exactly."""
    known = history.where(F.col("date").isNotNull() & F.col("base").isNotNull() & F.col("currency").isNotNull())
    return known.where(is_usable(F.col("rate"))).groupBy("date", "base", "currency").agg(F.max("rate").alias("rate"))


def convert_amounts(sales: DataFrame, history: DataFrame, into: str = "USD") -> DataFrame:
    """Sales (with sold_on, currency and amount) with ``rate_date``, the latest day up to sold_on that
    has a usable rate of ``into`` in the currency, its ``rate``, and ``converted``, the amount divided by
    it. Without such a day, or without sold_on, all three are null.

    The days on which something was sold, once per currency, join the days with rates on one timeline,
    along which the last rate is carried forward. So a busy currency costs no more than a quiet one.
    """
    rates = daily_rates(history.where(F.col("base") == into)).select("currency", F.col("date").alias("day"), F.struct(F.col("date").alias("rate_date"), "rate").alias("known"))
    days = sales.select("currency", F.col("sold_on").alias("day")).where("currency is not null and day is not null").distinct()
    timeline = rates.unionByName(days.withColumn("known", F.lit(None).cast(rates.schema["known"].dataType)))
    day_by_day = timeline.groupBy("currency", "day").agg(F.first("known", ignorenulls=True).alias("known"))
    carried = F.last("known", ignorenulls=True).over(Window.partitionBy("currency").orderBy("day"))
    as_of = day_by_day.select("currency", F.col("day").alias("sold_on"), carried.alias("__known"))
    joined = sales.join(bounded_broadcast(as_of), ["currency", "sold_on"], "left")
    return joined.select(*sales.columns, "__known.*", (F.col("amount") / F.col("__known.rate").cast("double")).alias("converted"))


def cross_rate_check(history: DataFrame, limit: float = CROSS_RATE_LIMIT) -> DataFrame:
    """Per date and pair of codes quoted both ways: the rate from the first code (by code point) to the
    second, the reverse_rate, their product as ratio, and whether it is off 1 by more than ``limit``."""
    one, other = F.least("base", "currency"), F.greatest("base", "currency")
    quoted = daily_rates(history).where(F.col("base") != F.col("currency"))
    pairs = quoted.groupBy("date", one.alias("one"), other.alias("other")).agg(
        F.max(F.when(F.col("base") < F.col("currency"), F.col("rate"))).alias("rate"),
        F.max(F.when(F.col("base") > F.col("currency"), F.col("rate"))).alias("reverse_rate"),
    )
    ratio = F.col("rate").cast("double") * F.col("reverse_rate").cast("double")
    both = pairs.where("rate is not null and reverse_rate is not null")
    return both.select("date", F.col("one").alias("base"), F.col("other").alias("currency"), "rate", "reverse_rate", ratio.alias("ratio"), (F.abs(ratio - 1) > limit).alias("inconsistent"))


def monthly_rates(history: DataFrame) -> DataFrame:
    """Per base, currency and calendar month with a usable rate: the number of such days, the average,
    lowest and highest daily rate, and the closing rate, that of the last such day."""
    month = F.trunc("date", "month").alias("month")
    return daily_rates(history).groupBy("base", "currency", month).agg(
        F.count(F.lit(1)).alias("days"),
        F.avg(F.col("rate").cast("double")).alias("average_rate"),
        F.min("rate").alias("lowest_rate"),
        F.max("rate").alias("highest_rate"),
        F.max_by("rate", "date").alias("closing_rate"),
    )


def rates_in(history: DataFrame, home: str) -> DataFrame:
    """The history restated in a home currency: per date and currency its ``rate``, in units per unit of
    ``home``, and ``routes``, the number of bases that quoted both that day. Each base gives one rate, its
    rate of the currency divided by that of the home currency; their median counts."""
    daily = daily_rates(history)
    legs = daily.where(F.col("currency") == home).select("date", "base", F.col("rate").cast("double").alias("home_rate"))
    routes = daily.join(bounded_broadcast(legs), ["date", "base"]).withColumn("route", F.col("rate").cast("double") / F.col("home_rate"))
    return routes.groupBy("date", "currency").agg(F.median("route").alias("rate"), F.count(F.lit(1)).alias("routes"))


def typical_rates(history: DataFrame) -> DataFrame:
    """The exact median of each pair's usable rates, over all days, repeated rows counted; null codes
    are codes of their own. It is read off the counts of equal rates in ascending order, so a pair's
    rows are added up before they meet."""
    counts = history.where(is_usable(F.col("rate"))).groupBy("base", "currency", F.col("rate").cast("double").alias("rate")).agg(F.count(F.lit(1)).alias("n"))
    pair = Window.partitionBy("base", "currency")
    upto = F.sum("n").over(pair.orderBy("rate").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = counts.select("base", "currency", "rate", "n", upto.alias("upto"), F.sum("n").over(pair).alias("total"))
    # The middle two of ``total`` rows; the same one twice if total is odd.
    low, high = F.floor((F.col("total") + 1) / 2), F.floor(F.col("total") / 2) + 1
    holds = [F.max(F.when((F.col("upto") >= at) & (F.col("upto") - F.col("n") < at), F.col("rate"))) for at in (low, high)]
    return placed.groupBy("base", "currency").agg((holds[0] / 2 + holds[1] / 2).alias("typical_rate"))


def judge_quotes(validated: DataFrame, history: DataFrame, factor: float = SUSPECT_FACTOR) -> DataFrame:
    """Validated quotes with their pair's typical_rate and a ``reason`` if they are suspect: not_finite,
    too_high (above ``factor`` times the typical rate) or too_low (below that part of it)."""
    joined = join_null_safe(validated, bounded_broadcast(typical_rates(history)), ["base", "currency"], "left")
    rate, typical = F.col("rate"), F.col("typical_rate")
    reason = (
        F.when(F.isnan(rate) | (F.abs(rate) == INFINITY), F.lit("not_finite"))
        .when(rate > typical * factor, F.lit("too_high"))
        .when(rate < typical / factor, F.lit("too_low"))
    )
    return joined.select(*validated.columns, "typical_rate", reason.alias("reason"))


# SQL stating the expected result (DuckDB, over the feed tables as views).
_DAILY = """
SELECT date, base, currency, max(rate) AS rate FROM rate_history
WHERE date IS NOT NULL AND base IS NOT NULL AND currency IS NOT NULL AND isfinite(rate) AND rate > 0
GROUP BY date, base, currency
"""

CROSS_RATE_CHECK_SQL = f"""
WITH d AS ({_DAILY})
SELECT a.date, a.base, a.currency, a.rate, b.rate AS reverse_rate,
       CAST(a.rate AS DOUBLE) * CAST(b.rate AS DOUBLE) AS ratio,
       abs(CAST(a.rate AS DOUBLE) * CAST(b.rate AS DOUBLE) - 1) > 0.005 AS inconsistent
FROM d a JOIN d b ON a.date = b.date AND a.base = b.currency AND a.currency = b.base AND a.base < a.currency
"""

MONTHLY_RATES_SQL = f"""
WITH d AS ({_DAILY})
SELECT base, currency, CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS days,
       avg(CAST(rate AS DOUBLE)) AS average_rate, min(rate) AS lowest_rate, max(rate) AS highest_rate,
       arg_max(rate, date) AS closing_rate
FROM d GROUP BY base, currency, month
"""

RATES_IN_BAHT_SQL = f"""
WITH d AS ({_DAILY})
SELECT d.date, d.currency, median(CAST(d.rate AS DOUBLE) / CAST(h.rate AS DOUBLE)) AS rate, count(*) AS routes
FROM d JOIN d h ON d.date = h.date AND d.base = h.base AND h.currency = 'THB' GROUP BY d.date, d.currency
"""

SUSPECT_QUOTES_SQL = """
WITH t AS (SELECT base, currency, median(CAST(rate AS DOUBLE)) AS typical_rate FROM rate_history
           WHERE isfinite(rate) AND rate > 0 GROUP BY base, currency)
SELECT v.run_date, v.date, v.base, v.currency, v.rate, t.typical_rate,
       CASE WHEN NOT isfinite(v.rate) THEN 'not_finite' WHEN v.rate > 10 * t.typical_rate THEN 'too_high'
            ELSE 'too_low' END AS reason
FROM validated_quotes v
LEFT JOIN t ON v.base IS NOT DISTINCT FROM t.base AND v.currency IS NOT DISTINCT FROM t.currency
WHERE NOT isfinite(v.rate) OR v.rate > 10 * t.typical_rate OR v.rate < t.typical_rate / 10
"""
