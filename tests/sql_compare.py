"""Helpers to compare a job's result with DuckDB SQL over the same table folder."""

from __future__ import annotations

import datetime
import math
import os

import duckdb


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in sorted(os.listdir(data_dir)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{data_dir}/{f}/**' )"
                        if os.path.isdir(os.path.join(data_dir, f))
                        else f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{data_dir}/{f}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return None
        # Large variances differ between engines past 9 significant digits.
        return float(f"{v:.9g}") if abs(v) >= 1e6 else round(v, 6)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dict):
        v = list(v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(records) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in records), key=repr)


def assert_same(spark_df, con, sql: str) -> None:
    rel = con.sql(sql)
    assert spark_df.columns == rel.columns
    got = rows_of(spark_df.collect())
    want = rows_of(rel.fetchall())
    missing, extra = list(set(want) - set(got))[:5], list(set(got) - set(want))[:5]
    assert got == want, f"missing {missing} extra {extra}"
