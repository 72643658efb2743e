"""Helpers: run DuckDB statements over the same Parquet tables and compare
results with Spark as multisets."""

import math
import os
from decimal import Decimal

import duckdb


def duck(data_dir):
    con = duckdb.connect()
    for f in os.listdir(data_dir):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(data_dir, f)}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def rows(seq):
    return sorted((tuple(_norm(x) for x in r) for r in seq), key=repr)


def assert_same(spark_df, con, sql):
    got = rows(spark_df.collect())
    res = con.execute(sql)
    want = rows(res.fetchall())
    assert [c.lower() for c in spark_df.columns] == [d[0].lower() for d in res.description]
    assert got == want
