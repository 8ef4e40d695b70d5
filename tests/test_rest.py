"""The quote-service source with an injected transport. Replies and the key are made up for
the tests."""

import datetime as dt
import html
import json
from urllib.parse import quote, quote_plus

import pytest

from ratelake.plans import jobs
from ratelake.session import s3_options
from ratelake.sources.rest import _scrub, _with_key, fetch_quotes, http_get

KEY = "made-up-key-123"


def test_every_attempt_is_kept_and_key_never_shows(spark):
    calls = {}

    def transport(url, timeout):
        base = url.split("base=")[1].split("&")[0]
        calls[base] = calls.get(base, 0) + 1
        assert "access_key=" in url
        if base == "EUR":
            return 200, '{"base": "EUR", "rates": {"USD": "1.1"}}', None
        if base == "GBP" and calls[base] == 1:
            return 503, "<html>busy</html>", None
        if base == "GBP":
            return 200, '{"base": "GBP", "rates": {"USD": "1.3"}}', None
        return None, None, f"ConnectionError: failed for {url}"

    def key():
        return KEY

    requests = spark.createDataFrame(
        [
            (1, dt.date(2025, 6, 12), "https://quotes.example/latest?base=EUR"),
            (2, dt.date(2025, 6, 12), "https://quotes.example/latest?base=GBP"),
            (3, None, "https://quotes.example/latest?base=JPY"),
        ],
        "request_id long, run_date date, endpoint string",
    )
    rows = fetch_quotes(requests, transport=transport, key_provider=key, max_attempts=2, backoff=0).collect()
    by_request = {}
    for r in rows:
        by_request.setdefault(r["request_id"], []).append(r)
    assert [r["http_status"] for r in by_request[1]] == [200]
    assert sorted(r["http_status"] for r in by_request[2]) == [200, 503]
    assert len(by_request[3]) == 2 and all(r["http_status"] is None for r in by_request[3])
    assert by_request[3][0]["run_date"] is not None
    for r in rows:
        for value in (r["body"], r["error"], r["endpoint"]):
            assert value is None or KEY not in value


def test_from_requests_to_history(spark, scratch, history):
    def transport(url, timeout):
        if url.endswith("EUR"):
            return 200, '{"date": "2025-06-12", "base": "EUR", "rates": {"USD": "1.5", "JPY": "na"}}', None
        return 503, "<html>busy</html>", None

    day = dt.date(2025, 6, 12)
    requests = spark.createDataFrame(
        [(1, day, "https://quotes.example/EUR"), (2, day, "https://quotes.example/GBP")],
        "request_id long, run_date date, endpoint string",
    )
    paths = {f"{name}_path": f"{scratch}/{name}" for name in ("raw", "validated")}
    loaded = jobs.fetch_and_run(spark, requests, f"{scratch}/replies", {"transport": transport}, history=history, **paths)
    assert [tuple(r) for r in loaded.collect()] == [(day, "EUR", "USD", 1.5)]


def test_requests_are_tried_until_a_document_comes(spark):
    """Each request has replies of its own; asking ends with the first document or the last reply."""
    day = dt.date(2025, 6, 12)
    good, useless = '{"rates": null}', '{"error": "no rates"}'
    rows = [(1, day, "https://q/a", [useless, "<html>", good, good]), (2, day, "https://q/b", [useless, useless]), (3, day, "https://q/c", [])]
    requests = spark.createDataFrame(rows, "request_id long, run_date date, endpoint string, bodies array<string>")

    def transport_for(request):
        left = iter(request.bodies)
        return lambda url, timeout: next(((200, body, None) for body in left), None)

    replies = fetch_quotes(requests, transport_for=transport_for, until_accepted=True, max_attempts=10, backoff=0).collect()
    assert sorted((r.request_id, r.attempt, r.body) for r in replies) == [(1, 1, useless), (1, 2, "<html>"), (1, 3, good), (2, 1, useless), (2, 2, useless)]


@pytest.mark.parametrize("key", ["ab/cd+ef== gh", 'quote"and&<tag>', "ünï/côde", "plain"])
def test_no_form_of_the_key_shows(key):
    """Keys are made up. Errors and replies may hold the key as it was sent, or written for JSON or HTML."""
    sent = _with_key("quotes.example/latest?base=EUR", key, "access_key")
    _, _, error = http_get(sent, 1.0)
    for text in (error, sent, sent.lower(), json.dumps({"key": key}), json.dumps({"key": key}).replace("/", "\\/"), html.escape(key), quote(key), key):
        clean = _scrub(text, key)
        assert "***" in clean
        assert not any(form in clean for form in (key, quote(key), quote(key, safe=""), quote_plus(key), quote_plus(key).lower(), html.escape(key)))


def test_key_helpers():
    assert _with_key("https://q/latest?base=USD", "k", "access_key") == "https://q/latest?base=USD&access_key=k"
    assert _with_key("https://q/latest", None, "access_key") == "https://q/latest"
    assert _scrub("error at https://q?access_key=k1", "k1") == "error at https://q?access_key=***"


def test_s3_options():
    opts = s3_options("http://store:9000", "made-up-access", "made-up-secret", path_style=True, ssl=False)
    assert opts["spark.hadoop.fs.s3a.endpoint"] == "http://store:9000"
    assert opts["spark.hadoop.fs.s3a.path.style.access"] == "true"
    assert opts["spark.hadoop.fs.s3a.connection.ssl.enabled"] == "false"
