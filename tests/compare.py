"""Helpers that compare a Spark result with DuckDB SQL over the same tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
from pyspark.sql import DataFrame


def duckdb_rows(folder: str, sql: str, tables: tuple[str, ...]) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, list):
        return tuple(sorted((_norm(x) for x in v), key=repr))
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def normalise(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same(df: DataFrame, folder: str, sql: str, tables: tuple[str, ...]) -> None:
    s_names, s_rows = spark_rows(df)
    d_names, d_rows = duckdb_rows(folder, sql, tables)
    assert s_names == d_names, (s_names, d_names)
    a, b = normalise(s_rows), normalise(d_rows)
    if a != b:
        only_s = [r for r in a if r not in set(b)][:5]
        only_d = [r for r in b if r not in set(a)][:5]
        raise AssertionError(f"{len(a)} vs {len(b)} rows; only spark {only_s}; only sql {only_d}")
