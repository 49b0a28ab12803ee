"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb


def duck_rows(sql: str, folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.10g}")
    if isinstance(v, Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def canon(rows):
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_matches(df, sql: str, folder: str, *, check_columns: bool = True):
    cols, expected = duck_rows(sql, folder)
    got = [tuple(r) for r in df.collect()]
    if check_columns:
        assert list(df.columns) == list(cols), (df.columns, cols)
    ce, cg = canon(expected), canon(got)
    if ce != cg:
        missing = list((ce - cg).items())[:5]
        extra = list((cg - ce).items())[:5]
        raise AssertionError(
            f"{len(got)} rows vs {len(expected)} expected; "
            f"missing {missing}; unexpected {extra}")
    return len(got)
