"""Helpers for comparing a Spark result with a DuckDB reference result."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ["command_log", "servers", "jobs", "job_steps", "script_files", "snapshots"]


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the tables of ``folder`` as views."""
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def normalized(rows):
    return sorted((tuple(_norm(v) for v in row) for row in rows), key=_key)


def spark_rows(df, columns):
    return [tuple(r[c] for c in columns) for r in df.collect()]


def duckdb_rows(con, sql):
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    return names, rel.fetchall()


def diff(spark_df, con, sql, limit=5):
    """Return ``None`` when equal as multisets, else a short description."""
    names, ref = duckdb_rows(con, sql)
    missing_cols = [c for c in spark_df.columns if c not in names]
    if missing_cols or len(names) != len(spark_df.columns):
        return f"columns differ: spark={spark_df.columns} reference={names}"
    got = normalized(spark_rows(spark_df, names))
    want = normalized(ref)
    if got == want:
        return None
    got_set, want_set = set(got), set(want)
    extra = [r for r in got if r not in want_set][:limit]
    lost = [r for r in want if r not in got_set][:limit]
    return f"rows spark={len(got)} reference={len(want)}; only spark: {extra}; only reference: {lost}"
