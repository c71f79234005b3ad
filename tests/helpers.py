"""Comparing results with SQL and looking at plans."""

import contextlib
import io
from collections import Counter

import duckdb

TABLES = ["access_log", "profile_responses", "topic_records", "catalog_views", "order_attributes", "attribute_themes"]


def normalise(value):
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if getattr(value, "tzinfo", None) is not None:
        return value.replace(tzinfo=None)
    return value


def bag(rows) -> Counter:
    """Rows as an order-insensitive multiset of plain tuples."""
    return Counter(tuple(normalise(v) for v in row) for row in rows)


def duckdb_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{tables_dir}/{name}.parquet'")
    return con.execute(sql).fetchall()


def plan_text(df) -> str:
    """The formatted physical plan, as ``explain`` prints it."""
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode="formatted")
    return buffer.getvalue()


def assert_same_rows(df, tables_dir: str, sql: str) -> None:
    got = bag(df.collect())
    want = bag(duckdb_rows(tables_dir, sql))
    assert got == want, f"only in Spark: {list((got - want).items())[:3]}; only in SQL: {list((want - got).items())[:3]}"
