"""The statements of a relational load, run by DuckDB in memory."""

import datetime as dt

import duckdb
import pytest

from ratelake.sinks.jdbc import replace_statements


def test_statements_replace_whole_days():
    con = duckdb.connect()
    con.execute('CREATE TABLE "rates_staging" ("date" DATE, "base" VARCHAR, "currency" VARCHAR, "rate" REAL)')

    def load(*rows):
        con.execute("DELETE FROM rates_staging")
        con.executemany("INSERT INTO rates_staging VALUES (?, ?, ?, ?)", rows)
        for sql in replace_statements("rates", "rates_staging"):
            con.execute(sql)
        return con.execute("SELECT * FROM rates ORDER BY ALL").fetchall()

    first, second = dt.date(2025, 6, 11), dt.date(2025, 6, 12)
    before = [(first, "USD", "EUR", 1.0), (second, "USD", "EUR", 2.0), (second, "USD", "GBP", 3.0)]
    assert load(*before) == before
    batch = (second, "EUR", "JPY", 4.0)
    assert load(batch) == [before[0], batch]
    assert load(batch) == [before[0], batch]


def test_names_cannot_carry_sql():
    with pytest.raises(ValueError):
        replace_statements('rates"; DROP TABLE x', "s")
