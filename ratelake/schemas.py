"""Declared schemas of each stage. Reads always pass one, so nothing is inferred."""

from pyspark.sql import types as T

# A snapshot document: quote date and base as the provider wrote them, rates as currency -> text.
SNAPSHOT = T.StructType(
    [
        T.StructField("date", T.StringType()),
        T.StructField("base", T.StringType()),
        T.StructField("rates", T.MapType(T.StringType(), T.StringType())),
    ]
)

# One row per (document, currency), still untyped.
RAW_QUOTE = T.StructType(
    [
        T.StructField("run_date", T.DateType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("base", T.StringType()),
        T.StructField("currency", T.StringType()),
        T.StructField("rate", T.StringType()),
    ]
)

# A validated quote, as written to the daily CSV files.
VALIDATED_QUOTE = T.StructType(
    [
        T.StructField("run_date", T.DateType()),
        T.StructField("date", T.TimestampType()),
        T.StructField("base", T.StringType()),
        T.StructField("currency", T.StringType()),
        T.StructField("rate", T.DoubleType()),
    ]
)

# The rate history table: no key is enforced.
HISTORY = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("base", T.StringType()),
        T.StructField("currency", T.StringType()),
        T.StructField("rate", T.FloatType()),
    ]
)

HISTORY_COLUMNS = [f.name for f in HISTORY.fields]
VALIDATED_COLUMNS = [f.name for f in VALIDATED_QUOTE.fields]
RAW_QUOTE_COLUMNS = [f.name for f in RAW_QUOTE.fields]

# A reply of the quote service, one row per HTTP attempt.
REPLY = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("request_id", T.LongType()),
        T.StructField("run_date", T.DateType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("endpoint", T.StringType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)
