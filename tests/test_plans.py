"""Physical plans: pruning, broadcast lookups, shard partition pruning and cache handles."""

import pytest
from pyspark.sql import functions as F

from kiln.operators import feeds, labels
from kiln.plans import datasets, prepare
from kiln.sources.cache import DatasetHandle


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_vocabulary_scan_reads_only_the_label(spark, data_root):
    photos = prepare.scan_labeled_table(spark, str(data_root / "sf0.01"))
    plan = _plan(labels.label_vocabulary(photos))
    assert "ReadSchema: struct<label:string>" in plan


def test_label_lookup_is_a_broadcast_join(spark, data_root):
    df = prepare.encode_labels(spark, str(data_root / "sf0.01"))
    df.collect()
    plan = _plan(df)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_reading_one_shard_prunes_partitions(spark, data_root, scratch):
    sharded = prepare.shard_rows(spark, str(data_root / "sf0.01"))
    path = scratch + "/shards"
    feeds.write_shards(sharded, path)
    one = feeds.read_shard(spark, path, "train", 1)
    plan = _plan(one)
    assert "PartitionFilters: [isnotnull(split" in plan and "(split#" in plan and "= train)" in plan and "= 1)" in plan
    assert one.count() == sharded.where((F.col("split") == "train") & (F.col("shard") == 1)).count()


def test_materialized_dataset_rows_round_trip(spark, data_root):
    tables = str(data_root / "sf0.01")
    handles = {r.split: r for r in datasets.materialize_dataset(spark, tables).collect()}
    split = prepare.random_split(spark, tables)
    for name, h in handles.items():
        stored = sorted(r.photo_id for r in spark.read.parquet(h.path).collect())
        assert stored == sorted(r.photo_id for r in split.where(F.col("split") == name).collect())
        assert h.n_rows == len(stored)
