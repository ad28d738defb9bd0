"""Compare Spark results with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import os

import duckdb

PROJECT_TABLES = ["listings", "artists", "artist_dump", "noise_runs", "user_comments"]


def duck_for(tables_dir: str):
    con = duckdb.connect()
    for t in PROJECT_TABLES:
        p = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def normalize(value, digits: int = 6):
    if isinstance(value, float):
        return round(value, digits)
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v, digits) for v in value)
    if hasattr(value, "toArray"):
        return tuple(round(float(v), digits) for v in value.toArray())
    return value


def as_bag(rows, digits: int = 6):
    from collections import Counter

    return Counter(tuple(normalize(v, digits) for v in r) for r in rows)


def assert_same_rows(spark_df, con, sql: str, digits: int = 6):
    got = as_bag([tuple(r) for r in spark_df.collect()], digits)
    exp = as_bag(con.execute(sql).fetchall(), digits)
    assert got == exp, f"only spark: {list((got - exp).items())[:3]}; only sql: {list((exp - got).items())[:3]}"
