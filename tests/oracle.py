"""Compare a Spark job with reference SQL run by DuckDB over the same tables."""

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("posts", "frontier", "responses", "dictionary", "irregular_forms", "score_requests", "web_queries", "documents", "pages", "events")


def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return "<null-or-nan>"
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (float, np.floating)):
        return round(float(v), 6)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if v is pd.NaT:
        return "<null-or-nan>"
    return v


def rows_of(records):
    return sorted((tuple(_norm(v) for v in r) for r in records), key=repr)


def spark_rows(df, columns):
    return rows_of([tuple(r[c] for c in columns) for r in df.select(*columns).collect()])


def duck_rows(con, sql, columns):
    result = con.sql(sql)
    names = result.columns
    idx = [names.index(c) for c in columns]
    return rows_of([tuple(r[i] for i in idx) for r in result.fetchall()])
