"""Keyed uniform numbers: the only source of randomness in the library.

``keyed_uniform('split', photo_id)`` is a number in [0, 1) that depends only on the seed, the purpose
and the key values, so splits, shards, shuffles and augmentation are repeatable, independent of
partitioning and row order, and unchanged when rows are appended. Each decision uses its own
purpose string so that, for example, split and shard are not correlated.

Definition: the first 8 hex digits of ``md5('seed:purpose:k1:k2:...')`` read as an unsigned integer,
divided by 2^32. Numbers are written in decimal.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 12345
TWO_POW_32 = 4294967296.0


def _as_col(k) -> Column:
    if isinstance(k, Column):
        return k
    if isinstance(k, str):
        return F.col(k)
    return F.lit(k)


def keyed_uniform(purpose: str, *keys, seed: int = DEFAULT_SEED) -> Column:
    """Uniform double in [0, 1) keyed by ``(seed, purpose, *keys)``; keys are columns, names or literals."""
    parts = [F.lit(str(seed)), F.lit(purpose)] + [_as_col(k).cast("string") for k in keys]
    digest = F.md5(F.concat_ws(":", *parts))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(TWO_POW_32)


def keyed_bucket(purpose: str, n: int, *keys, seed: int = DEFAULT_SEED) -> Column:
    """``floor(u(purpose, *keys) * n)`` as an int in ``0 .. n-1``."""
    return F.floor(keyed_uniform(purpose, *keys, seed=seed) * F.lit(n)).cast("int")
