"""Snapshot documents: the structure gate, flattening to long form, run-date selection."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratelake.functions.text import parse_quote_ts, utc_day


def rate_count(rates: Column | str = "rates") -> Column:
    """Entries in a rates map, null values included; 0 for a null map."""
    rates = F.col(rates) if isinstance(rates, str) else rates
    return F.when(rates.isNull(), F.lit(0)).otherwise(F.size(rates)).cast("int")


def structure_gate(docs: DataFrame) -> DataFrame:
    """Per document: n_rates and ``passed`` (at least one entry). Failing documents give no
    quotes downstream."""
    n = rate_count("rates")
    return docs.select("doc_id", "run_date", n.alias("n_rates"), (n > 0).alias("passed"))


def flatten_rates(docs: DataFrame, keep: tuple[str, ...] | None = None) -> DataFrame:
    """One row per rates entry: the document's other columns, currency and rate (null kept).

    Documents whose rates is null or empty give no row. ``keep`` names the columns carried
    along (default: every column but rates).
    """
    carried = [c for c in docs.columns if c != "rates"] if keep is None else list(keep)
    return docs.select(*carried, F.explode("rates").alias("currency", "rate"))


def struct_to_map(rates: Column | str) -> Column:
    """A struct of per-currency fields as a currency -> text map, without naming any field.

    Going through JSON keeps the plan the same size whatever the number of fields, and works
    for field names that differ only in case or hold a dot. Null fields are left out.
    """
    rates = F.col(rates) if isinstance(rates, str) else rates
    return F.from_json(F.to_json(rates), T.MapType(T.StringType(), T.StringType()))


def flatten_struct_rates(docs: DataFrame, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Flatten rates held as a struct (one field per currency) into currency and rate rows;
    fields whose value is null give no row."""
    as_map = docs.select(*keep, struct_to_map("rates").alias("rates"))
    flat = as_map.select(*keep, F.explode("rates").alias("currency", "rate"))
    return flat.where(F.col("rate").isNotNull())


def select_run_dates(docs: DataFrame, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """Documents whose run date (the landing folder's, not the quote date) lies in
    [start, end]. On a layout partitioned by run_date this prunes partitions; on Parquet files
    it is pushed to the scan."""
    start_lit = F.lit(start).cast("date")
    end_lit = F.lit(end).cast("date")
    return docs.where((F.col("run_date") >= start_lit) & (F.col("run_date") <= end_lit))


def run_date_lag(docs: DataFrame) -> DataFrame:
    """Documents per lag_days = run_date - UTC quote day; unreadable dates give a null lag."""
    quote_day = utc_day(parse_quote_ts("date"))
    lagged = docs.select(F.datediff("run_date", quote_day).alias("lag_days"))
    return lagged.groupBy("lag_days").agg(F.count(F.lit(1)).alias("docs"))


# SQL stating the expected result (DuckDB, over the feed tables as views).
STRUCTURE_GATE_SQL = """
SELECT doc_id, run_date,
       CAST(coalesce(cardinality(rates), 0) AS INTEGER) AS n_rates,
       coalesce(cardinality(rates), 0) > 0 AS passed
FROM snapshot_docs
"""

FLATTEN_RATES_SQL = """
SELECT doc_id, run_date, date, base, unnest(map_keys(rates)) AS currency, unnest(map_values(rates)) AS rate
FROM snapshot_docs
WHERE cardinality(rates) > 0
"""

SELECT_RUN_DATES_SQL = """
SELECT * FROM snapshot_docs WHERE run_date BETWEEN DATE '2023-01-01' AND DATE '2024-12-31'
"""
