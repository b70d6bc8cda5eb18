"""Comparing Spark results with DuckDB results row by row."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ["listing_lines", "census_lines", "keyed_lines", "point_lines", "run_specs"]


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    if v is not None and type(v).__name__ == "Decimal":
        return float(v)
    return v


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_df, sql_columns, sql_rows, rel: float = 1e-9) -> None:
    """Same columns and the same multiset of rows, doubles compared with a relative tolerance."""
    assert list(spark_df.columns) == list(sql_columns)
    left = sorted((tuple(_norm(v) for v in r) for r in spark_df.collect()), key=repr)
    right = sorted((tuple(_norm(v) for v in r) for r in sql_rows), key=repr)
    assert len(left) == len(right), f"{len(left)} rows from Spark, {len(right)} from SQL"
    bad = [(a, b) for a, b in zip(left, right) if not _close(a, b, rel)]
    assert not bad, f"{len(bad)} differing rows, first: {bad[0]}"
