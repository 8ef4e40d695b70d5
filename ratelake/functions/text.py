"""Strict parsing of rate and quote-date text, as JVM-side column expressions.

Spark's own casts accept more than a quote feed should (``1.5d``, ``0x1p3``, ``2025`` as a
timestamp) and, with ANSI mode on, raise on junk. These expressions first check the text
against the accepted grammar and only then convert it, so junk becomes null in any mode.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Rate text: a decimal numeral with optional sign, point, fraction and exponent.
DECIMAL_NUMERAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
NOT_A_NUMBER = r"^[+-]?nan\z"
POSITIVE_INFINITY = r"^\+?inf(inity)?\z"
NEGATIVE_INFINITY = r"^-inf(inity)?\z"
# White space stripped from rate text before it is read as a number.
WHITE_SPACE = " \t\n\r\f\u000b"

# Quote date text: YYYY-MM-DD, then optionally a space or T with HH:MM[:SS[.fraction]] and an
# optional zone (Z, +-HH, +-HH:MM, +-HHMM). No zone, or Z, means UTC. Groups: year, month,
# day, hour, minute, second, fraction, offset.
QUOTE_DATE = (
    r"^([0-9]{4})-([0-9]{2})-([0-9]{2})"
    r"(?:[ T]([0-9]{2}):([0-9]{2})(?::([0-5][0-9])(?:\.([0-9]+))?)?"
    r"(?:Z|([+-][0-9]{2}(?::?[0-9]{2})?))?)?\z"
)

# The provider's sentinel for a missing rate; case matters.
DEFAULT_SENTINELS = ("na",)

MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing_rate(rate: Column | str, sentinels: Iterable[str] = DEFAULT_SENTINELS) -> Column:
    """True when the rate is null or, trimmed of spaces (U+0020), empty or a sentinel."""
    rate = _col(rate)
    trimmed = F.trim(rate)
    return rate.isNull() | (trimmed == F.lit("")) | trimmed.isin(*list(sentinels))


def parse_rate(rate: Column | str) -> Column:
    """Rate text as the nearest double, or null when the text is not a number.

    A number is, once surrounding white space is removed, a decimal numeral, or nan, inf or
    infinity in any case with an optional sign. Overflow gives a signed infinity and
    underflow zero.
    """
    text = F.btrim(_col(rate), F.lit(WHITE_SPACE))
    lowered = F.lower(text)
    return (
        F.when(text.rlike(DECIMAL_NUMERAL), text.try_cast("double"))
        .when(lowered.rlike(NOT_A_NUMBER), F.lit(float("nan")))
        .when(lowered.rlike(POSITIVE_INFINITY), F.lit(float("inf")))
        .when(lowered.rlike(NEGATIVE_INFINITY), F.lit(float("-inf")))
        .otherwise(F.lit(None).cast("double"))
    )


# Steps that rewrite a quote date of the accepted form into yyyy-MM-dd HH:mm:ss.fraction+HH:MM.
_CANONICAL_STEPS = (
    (r"^([0-9]{4}-[0-9]{2}-[0-9]{2})$", "$1 00:00"),  # a bare day is midnight
    (r"^([0-9]{4}-[0-9]{2}-[0-9]{2})T", "$1 "),  # T separator
    (r"^(.{16})(?![0-9:])", "$1:00"),  # seconds
    (r"^(.{19})(?![.0-9])", "$1.0"),  # fraction
    (r"^(.{20}[0-9]{9})[0-9]+", "$1"),  # beyond nanoseconds, truncated
    (r"^(.{20}[0-9]+)$", "$1+00:00"),  # no zone is UTC
    (r"Z$", "+00:00"),
    (r"([+-][0-9]{2})$", "$1:00"),
    (r"([+-][0-9]{2})([0-9]{2})$", "$1:$2"),
)
_CANONICAL_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSSSSSXXX"


def parse_quote_ts(text: Column | str) -> Column:
    """Quote date text as a UTC instant, or null when it is not a date of the accepted form.

    Impossible days, out-of-range times and other layouts give null. Text of the accepted
    form is rewritten step by step into one canonical layout and parsed strictly; each step
    is used once, so the expression stays cheap wherever the optimizer copies it.
    """
    canonical = F.regexp_extract(_col(text), QUOTE_DATE, 0)  # empty unless of the accepted form
    for pattern, replacement in _CANONICAL_STEPS:
        canonical = F.regexp_replace(canonical, pattern, replacement)
    return F.try_to_timestamp(canonical, F.lit(_CANONICAL_FORMAT))


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar day of an instant, whatever the session time zone."""
    micros = F.unix_micros(_col(ts))
    # The division is exact only for whole days: a double cannot hold every microsecond.
    midnight = micros - F.pmod(micros, F.lit(MICROS_PER_DAY))
    return F.date_from_unix_date((midnight / F.lit(MICROS_PER_DAY)).cast("int"))


def to_rate_type(rate: Column | str, rate_type: str = "float") -> Column:
    """Narrow a double rate to the history table's type; ``float`` rounds to nearest, ties to even."""
    return _col(rate).cast(rate_type)


def strip_bom(text: Column | str) -> Column:
    """Remove one leading byte-order mark."""
    return F.regexp_replace(_col(text), r"^\uFEFF", "")


def single_line(text: Column | str) -> Column:
    """Replace every carriage return and line feed by one space, so a document fits one line."""
    return F.regexp_replace(_col(text), r"[\r\n]", " ")


def run_date_or_today(run_date: Column | str) -> Column:
    """The given run date, or today (resolved once per query) when it is null."""
    return F.coalesce(_col(run_date).cast("date"), F.current_date())
