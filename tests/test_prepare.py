"""Preparation jobs against their reference SQL, plus properties the SQL cannot state."""

import pytest

from kiln.plans import prepare

def test_each_split_in_two_nonempty_partitions(spark, data_root):
    df = prepare.repartition_splits(spark, str(data_root / "sf0.01"))
    sizes = df.rdd.mapPartitions(lambda it: [sum(1 for _ in it)]).collect()
    splits = df.rdd.mapPartitions(lambda it: [sorted({r["split"] for r in it})]).collect()
    assert len(sizes) == 4 and all(s > 0 for s in sizes)
    assert all(len(s) == 1 for s in splits)


def test_null_label_fails_naming_column(spark):
    from kiln.operators.labels import label_vocabulary

    df = spark.createDataFrame([(1, "a"), (2, None)], "photo_id bigint, label string")
    with pytest.raises(Exception, match="label"):
        label_vocabulary(df).collect()


def test_unseen_label_fails(spark):
    from kiln.operators.labels import encode_labels

    df = spark.createDataFrame([(1, "a"), (2, "b")], "photo_id bigint, label string")
    vocab = spark.createDataFrame([("a", 0)], "label string, label_index int")
    with pytest.raises(Exception, match="not in vocabulary"):
        encode_labels(df, vocab).collect()


def test_code_point_order(spark):
    from kiln.operators.labels import label_vocabulary

    labs = ["anemone", " lotus", "Zinnia", "Lavender", "ærenpris", "iris", "iris "]
    df = spark.createDataFrame([(i, x) for i, x in enumerate(labs)], "photo_id bigint, label string")
    got = [r.label for r in label_vocabulary(df).orderBy("label_index").collect()]
    assert got == sorted(labs, key=lambda s: s.encode("utf-8"))


def test_declared_schema_mismatch_names_column(spark, tmp_path):
    from kiln.sources.labeled import SchemaMismatch, scan_labeled_table

    p = str(tmp_path / "t.parquet")
    spark.createDataFrame([(1, "x")], "photo_id string, label string").write.parquet(p)
    with pytest.raises(SchemaMismatch, match="photo_id"):
        scan_labeled_table(spark, p)


def test_empty_shard_with_steps_fails(spark):
    from kiln.operators import feeds

    df = spark.createDataFrame([(1, "val", 0)], "photo_id bigint, split string, shard int")
    with pytest.raises(ValueError, match="empty"):
        feeds.repeat_epochs(df, shards=2)


def test_split_partitions_differ_by_at_most_one_row(spark, data_root):
    df = prepare.repartition_splits(spark, str(data_root / "sf0.1"))
    sizes = df.rdd.mapPartitions(lambda it: [sum(1 for _ in it)]).collect()
    assert len(sizes) == 4
    assert abs(sizes[0] - sizes[1]) <= 1 and abs(sizes[2] - sizes[3]) <= 1
    assert sum(sizes) == prepare.scan_labeled_table(spark, str(data_root / "sf0.1")).count()
