"""Session helpers: shared scratch storage and fresh, never-reused directories."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

CACHE_ROOT_CONF = "kiln.cache.root"


def shared_root(spark: SparkSession) -> str:
    """The shared folder every executor can reach: ``kiln.cache.root`` if set, else the checkpoint dir.

    A cluster names its shared storage in ``spark.checkpoint.dir``; the library never falls back to a
    machine-local temporary folder, so a session without either setting is an error.
    """
    root = spark.conf.get(CACHE_ROOT_CONF, None)
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "no shared storage configured: set spark.checkpoint.dir (or kiln.cache.root) "
            "to a folder all executors can reach"
        )
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, kind: str, root: str | None = None) -> str:
    """A new directory name below the shared root that no other call returns."""
    base = (root or shared_root(spark)).rstrip("/")
    return f"{base}/kiln-{kind}-{uuid.uuid4().hex}"


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """The session with another value of a setting, which gets its old one back afterwards."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)
