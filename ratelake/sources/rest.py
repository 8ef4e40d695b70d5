"""The quote service as a source: one HTTP GET per scheduled request, run on executors.

Requests are spread over a bounded number of partitions (which caps concurrent calls to the
service) and fetched with ``mapInPandas``. Each attempt gives one row with its status, body
and error; retries of 429, 5xx and network errors add rows. The API key is added on the
executor from an environment variable and never appears in a column or an error text.
"""

from __future__ import annotations

import datetime as dt
import html
import json
import os
import re
import sys
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratelake.functions.replies import BAD_RATES, assess_body
from ratelake.functions.text import run_date_or_today

# Ship this module's code with the tasks, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

REPLY_ROW = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("run_date", T.DateType()),
        T.StructField("endpoint", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)

# (url, timeout seconds) -> (status or None, body or None, error or None); None instead of the three
# when there is nothing more to ask, which ends the request.
Transport = Callable[[str, float], tuple | None]


def http_get(url: str, timeout: float) -> tuple:
    """GET ``url``; an HTTP error keeps its status and body, a network error its message."""
    try:
        with urllib.request.urlopen(url, timeout=timeout) as reply:
            return reply.status, reply.read().decode("utf-8", errors="replace"), None
    except urllib.error.HTTPError as exc:
        body = exc.read().decode("utf-8", errors="replace") if exc.fp else None
        return exc.code, body, None
    except Exception as exc:  # network errors, timeouts, bad URLs
        return None, None, f"{type(exc).__name__}: {exc}"


def _with_key(url: str, key: str | None, param: str) -> str:
    if not key:
        return url
    sep = "&" if urllib.parse.urlparse(url).query else "?"
    return f"{url}{sep}{urllib.parse.urlencode({param: key})}"


def _scrub(text: str | None, key: str | None) -> str | None:
    """The text without the key, as it is or as addresses, JSON and HTML write it."""
    if text is None or not key:
        return text
    quote, quote_plus = urllib.parse.quote, urllib.parse.quote_plus
    forms = {key, quote(key), quote(key, safe=""), quote_plus(key), json.dumps(key)[1:-1], html.escape(key)}
    forms |= {form.replace("/", "\\/") for form in forms}
    return re.sub("|".join(map(re.escape, sorted(forms, key=len, reverse=True))), "***", text, flags=re.IGNORECASE)


def fetch_quotes(
    requests: DataFrame,
    transport: Transport | None = None,
    key_env: str | None = None,
    key_provider: Callable[[], str | None] | None = None,
    key_param: str = "access_key",
    timeout: float = 10.0,
    max_attempts: int = 1,
    backoff: float = 1.0,
    concurrency: int = 8,
    transport_for: Callable[[tuple], Transport] | None = None,
    until_accepted: bool = False,
) -> DataFrame:
    """Fetch every request (request_id, run_date, endpoint) and keep every attempt. An attempt's
    response_id follows from its request, run date and number.

    ``transport`` replaces the HTTP client (for tests or another protocol); ``transport_for`` makes
    one for each request from its row, which then has all columns of ``requests``. The API key comes
    from ``key_provider``, called on the executor, or else from the executor's environment
    variable ``key_env``.

    Up to ``max_attempts`` times, a request is tried again after 429, 5xx and network errors; with
    ``until_accepted`` also after a reply that holds no document to land.
    """
    env_name = key_env

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        if key_provider is not None:
            key = key_provider()
        else:
            key = os.environ.get(env_name) if env_name else None
        for batch in batches:
            out = []
            for req in batch.itertuples(index=False):
                get = transport_for(req) if transport_for else transport or http_get
                for attempt in range(1, max_attempts + 1):
                    reply = get(_with_key(req.endpoint, key, key_param), timeout)
                    if reply is None:
                        break
                    status, body, error = reply
                    out.append(
                        (
                            req.request_id,
                            attempt,
                            req.run_date,
                            req.endpoint,
                            dt.datetime.now(dt.timezone.utc).replace(tzinfo=None),
                            status,
                            _scrub(body, key),
                            _scrub(error, key),
                        )
                    )
                    retry = status is None or status == 429 or status >= 500
                    if until_accepted:
                        retry = status is None or not 200 <= status < 300 or assess_body(body)[0] not in (None, BAD_RATES)
                    if not retry or attempt == max_attempts:
                        break
                    time.sleep(backoff * attempt)
            yield pd.DataFrame(out, columns=[f.name for f in REPLY_ROW.fields]).astype(
                {"http_status": "Int32", "attempt": "int32"}
            )

    asked = requests.withColumn("run_date", run_date_or_today("run_date"))
    spread = (asked if transport_for else asked.select("request_id", "run_date", "endpoint")).repartition(concurrency)
    replies = spread.mapInPandas(fetch, REPLY_ROW)
    return replies.select(F.xxhash64("request_id", "run_date", "attempt").alias("response_id"), "*")
