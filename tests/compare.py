"""Comparing a Spark result with a DuckDB reference query over the same Parquet files."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

RAW_TABLES = ["tickets", "agents", "sheet_export_lines", "sla_targets"]


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_same(spark_df, folder: str, sql: str):
    spark_rows = [tuple(r) for r in spark_df.collect()]
    names, ref_rows = duckdb_rows(folder, sql)
    assert spark_df.columns == names, (spark_df.columns, names)
    a, b = normalized(spark_rows), normalized(ref_rows)
    if a != b:
        sa, sb = set(a), set(b)
        only_spark = [r for r in a if r not in sb][:5]
        only_ref = [r for r in b if r not in sa][:5]
        raise AssertionError(
            f"{len(a)} vs {len(b)} rows; only in Spark: {only_spark}; only in reference: {only_ref}"
        )
