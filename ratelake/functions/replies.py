"""Judging and parsing the body of a quote-service reply.

Spark's JSON reader rewrites numbers (``1.50`` becomes ``1.5``, ``9.9e-99`` becomes
``9.9E-99``) and keeps a repeated key twice, while the rate history must hold each rate exactly
as the provider wrote it. Bodies are therefore parsed by a small Arrow-batched pandas UDF with
the standard ``json`` module, which keeps number text verbatim; everything around it (status
checks, the map, flattening, cleaning) stays in the JVM.
"""

from __future__ import annotations

import json
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's code with the tasks, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Verdicts, in the order the checks run.
FETCH_FAILED = "fetch_failed"
NOT_JSON = "not_json"
NO_RATES = "no_rates"
BAD_RATES = "bad_rates"

PARSED_REPLY = T.StructType(
    [
        T.StructField("verdict", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("base", T.StringType()),
        T.StructField("rates_json", T.StringType()),
    ]
)

_BOM = "\ufeff"


class _Number(str):
    """A JSON number kept as the text it was written with."""


def _reject_constant(name: str):
    raise ValueError(f"not a JSON value: {name}")


def _compact(value) -> str:
    """Compact JSON text of a nested value, numbers as written."""
    if isinstance(value, _Number):
        return str(value)
    if isinstance(value, dict):
        return "{" + ",".join(json.dumps(k, ensure_ascii=False) + ":" + _compact(v) for k, v in value.items()) + "}"
    if isinstance(value, list):
        return "[" + ",".join(_compact(v) for v in value) + "]"
    return json.dumps(value, ensure_ascii=False)


def _as_text(value):
    if value is None:
        return None
    if isinstance(value, _Number):
        return str(value)
    if isinstance(value, str):
        return value
    return _compact(value)


def _storable(text: str) -> str:
    """The text with each half of a split surrogate pair, which UTF-8 cannot hold, as U+FFFD."""
    return text.encode("utf-16", "surrogatepass").decode("utf-16", "replace")


def assess_body(body):
    """(verdict, date, base, rates as a JSON object of texts) for one body.

    The verdict is None for a usable document, else the first failed check: not_json,
    no_rates or bad_rates. Values nested too deeply to be read are not_json. date and base are the top-level values when they are strings.
    """
    if body is None:
        return (NOT_JSON, None, None, None)
    text = body[1:] if body.startswith(_BOM) else body
    try:
        value = json.loads(
            text.strip(),
            parse_float=_Number,
            parse_int=_Number,
            parse_constant=_reject_constant,
        )
    except (ValueError, RecursionError):
        return (NOT_JSON, None, None, None)
    if not isinstance(value, dict) or "rates" not in value:
        return (NO_RATES, None, None, None)
    date, base = (_storable(x) if type(x) is str else None for x in (value.get("date"), value.get("base")))
    rates = value["rates"]
    if not isinstance(rates, dict):
        return (BAD_RATES, date, base, None)
    try:
        texts = _storable(json.dumps({k: _as_text(v) for k, v in rates.items()}, ensure_ascii=False))
    except RecursionError:
        return (NOT_JSON, None, None, None)
    return (BAD_RATES if not rates else None, date, base, texts)


def _parse_bodies_batch(bodies: pd.Series) -> pd.DataFrame:
    rows = [assess_body(None if pd.isna(b) else b) for b in bodies]
    return pd.DataFrame(rows, columns=["verdict", "date", "base", "rates_json"])


# Declared nondeterministic only so that the optimizer neither copies the call into pushed-down
# filters nor evaluates it twice: each body is parsed once.
_parse_bodies = F.pandas_udf(_parse_bodies_batch, PARSED_REPLY).asNondeterministic()


def with_parsed_reply(frame: DataFrame, body: Column | str, name: str = "parsed") -> DataFrame:
    """Add column ``name``: struct (verdict, date, base, rates) of a reply body.

    rates maps each key of the ``rates`` object, case kept, to its value as text: strings
    unchanged, numbers as written, JSON null as null, nested values as compact JSON. A repeated
    key keeps its last value. The body is parsed once per row.
    """
    body = F.col(body) if isinstance(body, str) else body
    raw = f"__{name}_raw"
    with_raw = frame.withColumn(raw, _parse_bodies(body))
    parsed = F.struct(
        F.col(f"{raw}.verdict").alias("verdict"),
        F.col(f"{raw}.date").alias("date"),
        F.col(f"{raw}.base").alias("base"),
        F.from_json(F.col(f"{raw}.rates_json"), "map<string,string>").alias("rates"),
    )
    return with_raw.withColumn(name, parsed).drop(raw)


def status_ok(status: Column | str) -> Column:
    """True for a 2xx HTTP status; a null status (network error) is not ok."""
    status = F.col(status) if isinstance(status, str) else status
    return status.isNotNull() & status.between(200, 299)


def reply_is_accepted(verdict: Column | str) -> Column:
    """Accepted for landing: the body is a JSON object with a top-level ``rates`` key."""
    verdict = F.col(verdict) if isinstance(verdict, str) else verdict
    return verdict.isNull() | (verdict == F.lit(BAD_RATES))
