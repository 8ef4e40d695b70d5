"""Column expressions shared by the operators. All run inside the JVM except reply parsing."""

from ratelake.functions.text import (
    is_missing_rate,
    parse_quote_ts,
    parse_rate,
    single_line,
    strip_bom,
    to_rate_type,
    utc_day,
)
from ratelake.functions.replies import reply_is_accepted, with_parsed_reply

__all__ = [
    "is_missing_rate",
    "parse_quote_ts",
    "parse_rate",
    "reply_is_accepted",
    "single_line",
    "strip_bom",
    "to_rate_type",
    "utc_day",
    "with_parsed_reply",
]
