"""Quarantine sink: rows a job refuses, stored with the reason, in a fresh folder of their own."""

from __future__ import annotations

from pyspark.sql import DataFrame

from kiln.session import fresh_dir


def write_quarantine(rows: DataFrame, kind: str, root: str | None = None) -> str:
    """Write refused rows to a new directory below the shared root and return its path."""
    path = fresh_dir(rows.sparkSession, f"quarantine-{kind}", root)
    rows.write.parquet(path)
    return path


def write_apart(rows: DataFrame, good_col: str, kind: str, root: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Good and refused rows, told apart by the boolean ``good_col``, which is dropped.

    One write computes every row once and sends the two kinds to folders of their own, where both are read back.
    """
    path = fresh_dir(rows.sparkSession, kind, root)
    rows.write.partitionBy(good_col).parquet(path)
    stored = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return stored.where(good_col).drop(good_col), stored.where(f"not {good_col}").drop(good_col)
