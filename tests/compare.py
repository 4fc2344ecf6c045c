"""Order-insensitive comparison of a Spark result with rows from DuckDB."""

from __future__ import annotations

import math
from collections import Counter

import duckdb

TABLES = ["patent_records", "cite_edges", "cite_delivery_lines", "cited_by_lines",
          "country_names", "book_lines", "raw_files"]


def duck_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalise(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def _near(a: tuple, b: tuple) -> bool:
    """Equal but for floats that summing in another order may move by a last digit."""
    return len(a) == len(b) and all(
        math.isclose(x, y, rel_tol=1e-12, abs_tol=2e-9) if isinstance(x, float) and isinstance(y, float) else x == y
        for x, y in zip(a, b))


def compare(spark_rows, duck_rows) -> str | None:
    """None when the bags match, else a short description of the difference."""
    a, b = normalise(spark_rows), normalise(duck_rows)
    if a == b:
        return None
    left, right = (sorted((x - y).elements(), key=repr) for x, y in ((a, b), (b, a)))
    if len(left) == len(right) and all(map(_near, left, right)):
        return None
    return (f"spark {sum(a.values())} rows, duckdb {sum(b.values())} rows; "
            f"only in spark: {left[:5]}; only in duckdb: {right[:5]}")
