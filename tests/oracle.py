"""Comparing a Spark job with reference SQL run by DuckDB over the same tables."""

import math
import os

import duckdb

TABLES = ["store_b_raw", "store_c_raw", "store_l_raw", "search_requests", "search_hits", "web_pages",
          "feed_lines", "genre_lookup", "format_lookup", "marked_lines"]


def duck(base_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    return v


def rows_of_sql(base_dir: str, sql: str, columns: list[str]) -> list[tuple]:
    rel = duck(base_dir).sql(sql)
    got = rel.fetchall()
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return sorted((tuple(_norm(r[i]) for i in idx) for r in got), key=repr)


def rows_of_df(df) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=repr)


def assert_same(df, base_dir: str, sql: str):
    expected = rows_of_sql(base_dir, sql, df.columns)
    got = rows_of_df(df)
    assert len(got) == len(expected), (len(got), len(expected))
    mismatched = [(a, b) for a, b in zip(got, expected) if a != b]
    assert not mismatched, mismatched[:5]
