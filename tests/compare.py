"""Helpers to compare a Spark result with a DuckDB statement of it, as multisets."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ["train_numeric", "train_categorical", "train_date", "event_feed"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = f"{data_dir}/{t}.parquet"
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "item"):
        return norm(v.item())
    return v


def rows_of(columns: list[str], rows) -> list[tuple]:
    return sorted((tuple(norm(r[i]) for i in range(len(columns))) for r in rows), key=repr)


def spark_rows(df, columns: list[str]):
    return rows_of(columns, [tuple(r[c] for c in columns) for r in df.select(*columns).collect()])


def duck_rows(con, sql: str):
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def assert_same(df, con, sql: str) -> None:
    cols, raw = duck_rows(con, sql)
    assert sorted(df.columns) == sorted(cols), (df.columns, cols)
    expected = rows_of(cols, raw)
    got = spark_rows(df, cols)
    assert len(got) == len(expected), (len(got), len(expected))
    diff = [(g, e) for g, e in zip(got, expected) if g != e]
    assert not diff, diff[:5]
