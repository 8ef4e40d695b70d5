"""Rate and quote-date text parsing, with ANSI mode on and off."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from ratelake.functions.text import parse_quote_ts, parse_rate, utc_day

INF = float("inf")
NAN = float("nan")

RATE_CASES = [
    ("1.075", 1.075),
    (" 1.5 ", 1.5),
    ("\t2.5\t", 2.5),
    ("+2", 2.0),
    (".5", 0.5),
    ("1.", 1.0),
    ("1e-3", 0.001),
    ("1E+3", 1000.0),
    ("-1.5", -1.5),
    ("-0.0", -0.0),
    ("0", 0.0),
    ("1e400", INF),
    ("-1e400", -INF),
    ("1e-400", 0.0),
    ("NaN", NAN),
    ("-nan", NAN),
    ("Infinity", INF),
    ("+INF", INF),
    ("-infinity", -INF),
    ("0.123456789012345678901234567890", 0.12345678901234568),
    ("na", None),
    ("NA", None),
    ("N/A", None),
    ("1,000", None),
    ("1.2.3", None),
    ("1_000", None),
    ("1.5d", None),
    ("0x1p3", None),
    ("", None),
    ("  ", None),
    ("\t", None),
    (".", None),
    ("e5", None),
    ("--1", None),
    (None, None),
]


def same(a, b):
    if a is None or b is None:
        return a is None and b is None
    if math.isnan(b):
        return math.isnan(a)
    return a == b and math.copysign(1, a) == math.copysign(1, b)


def test_parse_rate(spark, ansi):
    df = spark.createDataFrame([(t,) for t, _ in RATE_CASES], "rate string")
    got = {r["rate"]: r["value"] for r in df.select("rate", parse_rate("rate").alias("value")).collect()}
    for text, expected in RATE_CASES:
        assert same(got[text], expected), (text, got[text], expected)


UTC = dt.timezone.utc
DATE_CASES = [
    ("2025-06-12", dt.datetime(2025, 6, 12), dt.date(2025, 6, 12)),
    ("2025-06-12 00:00:00+00", dt.datetime(2025, 6, 12), dt.date(2025, 6, 12)),
    ("2025-06-12 23:30:00-05", dt.datetime(2025, 6, 13, 4, 30), dt.date(2025, 6, 13)),
    ("2025-06-12T01:30:00+07", dt.datetime(2025, 6, 11, 18, 30), dt.date(2025, 6, 11)),
    ("2025-06-12T10:15:30Z", dt.datetime(2025, 6, 12, 10, 15, 30), dt.date(2025, 6, 12)),
    ("2025-06-12 10:15", dt.datetime(2025, 6, 12, 10, 15), dt.date(2025, 6, 12)),
    ("2025-06-12 10:15:30.1234567+0530", dt.datetime(2025, 6, 12, 4, 45, 30, 123456), dt.date(2025, 6, 12)),
    ("2025-06-12 10:15:30+05:30", dt.datetime(2025, 6, 12, 4, 45, 30), dt.date(2025, 6, 12)),
    ("2025-06-12 10:15:30.123456789012Z", dt.datetime(2025, 6, 12, 10, 15, 30, 123456), dt.date(2025, 6, 12)),
    ("2025-06-12 10:15:30.5", dt.datetime(2025, 6, 12, 10, 15, 30, 500000), dt.date(2025, 6, 12)),
    ("2025-02-30", None, None),
    ("2025-13-01", None, None),
    ("2025-06-12 25:00:00+00", None, None),
    ("2025-06-12 10:61", None, None),
    ("12/06/2025", None, None),
    ("yesterday", None, None),
    ("", None, None),
    (None, None, None),
]


def test_parse_quote_dates(spark, ansi):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(t,) for t, _, _ in DATE_CASES], "date string")
        ts = parse_quote_ts("date")
        rows = df.select("date", F.unix_micros(ts).alias("micros"), utc_day(ts).alias("day")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    got = {r["date"]: (r["micros"], r["day"]) for r in rows}
    for text, instant, day in DATE_CASES:
        micros = None if instant is None else int(instant.replace(tzinfo=UTC).timestamp() * 1_000_000)
        assert got[text] == (micros, day), text


@pytest.mark.parametrize("value,expected", [(16234.567891, 16234.568359375), (1e39, INF), (-1e39, -INF)])
def test_float_narrowing(spark, value, expected):
    from ratelake.functions.text import to_rate_type

    got = spark.createDataFrame([(value,)], "rate double").select(to_rate_type("rate").alias("r")).first()["r"]
    assert got == expected
