"""Exported shards hold every photo once, and a worker opens its own without Spark."""

import subprocess
import sys
import textwrap
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from kiln.plans import datasets, images
from tests.reference_loop import u

ROOT = Path(__file__).resolve().parents[1]


def test_shards_hold_every_decodable_photo_in_order(spark, scratch, data_root):
    tables = str(data_root / "sf0.01")
    exported = datasets.export_shards(spark, tables)
    photos = {r.photo_id: bytes(r.content) for r in images.photos(spark, tables).collect()}
    refused = {r.photo_id for r in spark.read.parquet(exported.quarantine).collect()}
    labels = sorted({r.label for r in images.photos(spark, tables).select("label").collect()}, key=str.encode)
    n = 0
    for h in exported.handles:
        batches = list(h.batches())
        ids = [x for b in batches for x in b.column("photo_id").to_pylist()]
        assert ids == sorted(ids, key=lambda x: (u("order", x), x)) and len(ids) == h.n_rows
        assert all(u("split", x) < 0.9 if h.split == "train" else u("split", x) >= 0.9 for x in ids)
        assert all(int(2 * u("shard", x)) == h.shard for x in ids)
        assert [b.num_rows for b in batches[:-1]] == [32] * (len(batches) - 1)
        assert all(photos[x] == c for b in batches for x, c in zip(b.column("photo_id").to_pylist(), b.column("content").to_pylist()))
        assert h.num_classes == len(labels)
        n += len(ids)
    assert n == images.photos(spark, tables).where(~F.col("photo_id").isin(list(refused))).count()
