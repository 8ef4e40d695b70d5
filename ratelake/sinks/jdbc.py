"""Loading a batch into a relational table: parallel staging, then one transaction.

Spark's JDBC writer cannot delete, so the batch is first written in parallel to a staging
table; then one connection on the Spark driver deletes the batch's days from the target and
inserts the staged rows in a single transaction, so a failure leaves the target as it was.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame

from ratelake.schemas import HISTORY_COLUMNS

_IDENTIFIER = re.compile(r"^[A-Za-z_][A-Za-z0-9_]{0,62}$")

# Column types of the target table; the rate is a 4-byte REAL.
COLUMN_TYPES = {"date": "DATE", "base": "VARCHAR(64)", "currency": "VARCHAR(64)", "rate": "REAL"}


def quote_identifier(name: str) -> str:
    """A validated, double-quoted SQL identifier. Quoted names keep their case."""
    if not _IDENTIFIER.match(name):
        raise ValueError("invalid table identifier")
    return f'"{name}"'


def replace_statements(table: str, staging: str) -> list[str]:
    """SQL that creates the table if absent and replaces the quote days that the staged rows hold."""
    target, staged = quote_identifier(table), quote_identifier(staging)
    columns = ", ".join(map(quote_identifier, HISTORY_COLUMNS))
    types = ", ".join(f"{quote_identifier(c)} {COLUMN_TYPES[c]}" for c in HISTORY_COLUMNS)
    return [
        f"CREATE TABLE IF NOT EXISTS {target} ({types})",
        f'DELETE FROM {target} WHERE "date" IN (SELECT "date" FROM {staged})',
        f"INSERT INTO {target} ({columns}) SELECT {columns} FROM {staged}",
    ]


def load_jdbc(batch: DataFrame, url: str, table: str, properties: dict, staging: str | None = None) -> None:
    """Replace the batch's quote days in ``table`` in one transaction.

    The batch must be conformed and hold no null day. Tables are named as the database stores them,
    for PostgreSQL usually in lower case. Credentials travel only in ``properties``; errors raised
    here never include them.
    """
    staging = staging or f"{table}_staging"
    statements = replace_statements(table, staging)
    rows = batch.select(*HISTORY_COLUMNS)
    if not rows.where("date IS NULL").isEmpty():
        raise ValueError("batch holds a null quote date")
    types = ", ".join(f"{c} {COLUMN_TYPES[c]}" for c in HISTORY_COLUMNS)
    rows.write.mode("overwrite").option("createTableColumnTypes", types).jdbc(url, quote_identifier(staging), properties=properties)
    jvm = batch.sparkSession.sparkContext._jvm
    props = jvm.java.util.Properties()
    for key, value in properties.items():
        props.setProperty(key, str(value))
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        try:
            for sql in statements:
                stmt.executeUpdate(sql)
            conn.commit()
        except Exception:
            conn.rollback()
            raise RuntimeError(f"load into {table} failed and was rolled back") from None
        finally:
            stmt.close()
    finally:
        conn.close()
