"""Compare a Spark result with the same result stated in SQL and run by DuckDB."""

from __future__ import annotations

import decimal

import duckdb

from haulbook.sources.schemas import TABLES

TABLE_NAMES = (*TABLES[:12], "plan_boxes", "card_charges", "route_distances")


def _norm(value):
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, decimal.Decimal):
        return value.normalize()
    return value


def canonical(rows) -> list[str]:
    return sorted(repr(tuple(_norm(v) for v in row)) for row in rows)


def duckdb_rows(root: str, sql: str):
    con = duckdb.connect()
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return columns, cur.fetchall()


def assert_same(df, root: str, sql: str) -> None:
    columns, expected = duckdb_rows(root, sql)
    assert df.columns == columns
    got = canonical(df.collect())
    want = canonical(expected)
    assert len(got) == len(want)
    assert got == want
