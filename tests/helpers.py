"""Comparison helpers: a Spark result against DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

import duckdb

TABLES = ("labeled_photos", "photo_features", "head_weights", "tuning_trials", "step_scores")


def duck(tables_dir: Path, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        p = Path(tables_dir) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, places):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places) + 0.0
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x, places) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x, places) for x in v)
    return v


def rows_of(df, places=6):
    return sorted((tuple(_norm(x, places) for x in r) for r in df.collect()), key=repr)


def assert_same_rows(spark_df, tables_dir, sql, places=6):
    cols, drows = duck(tables_dir, sql)
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    got = rows_of(spark_df, places)
    want = sorted((tuple(_norm(x, places) for x in r) for r in drows), key=repr)
    assert len(got) == len(want), (len(got), len(want))
    assert got == want
