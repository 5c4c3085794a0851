"""Jobs that prepare the labelled photo table: scan, vocabulary, split, shards, batches and feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiln.operators import feeds, labels, splits
from kiln.plans import table_path
from kiln.session import fresh_dir
from kiln.sources import labeled

BATCH_SIZE = 32
EPOCHS = 5
WORKERS = 2
ROW_CAP = 1000


def _photos(spark: SparkSession, tables_dir: str) -> DataFrame:
    return labeled.scan_labeled_table(spark, table_path(tables_dir, "labeled_photos"))


def _split(df: DataFrame) -> DataFrame:
    return splits.random_split(df, "photo_id")


def scan_labeled_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The labelled photo table with its six declared columns, unchanged."""
    return _photos(spark, tables_dir)


def project_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Only photo_id, content and label."""
    return labeled.project_columns(_photos(spark, tables_dir))


def distinct_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct labels of the whole table, exact match."""
    return labels.distinct_labels(_photos(spark, tables_dir))


def count_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The number of classes, which sizes the head."""
    return labels.count_classes(_photos(spark, tables_dir))


def label_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct labels numbered from 0 in code-point order."""
    return labels.label_vocabulary(_photos(spark, tables_dir))


def encode_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each row's class index from the whole-table vocabulary."""
    photos = _photos(spark, tables_dir)
    vocab = labels.label_vocabulary(photos)
    return labels.encode_labels(photos.select("photo_id", "label"), vocab)


def limit_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 1,000 rows with the smallest photo_id."""
    return splits.limit_rows(_photos(spark, tables_dir).select("photo_id", "label"), ROW_CAP, ["photo_id"])


def random_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """photo_id and its keyed 90/10 split."""
    return _split(_photos(spark, tables_dir).select("photo_id"))


def repartition_splits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each split held in exactly two partitions."""
    return splits.repartition_splits(_split(_photos(spark, tables_dir).select("photo_id", "label")), 2)


def count_split_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per split."""
    return splits.count_split_rows(_split(_photos(spark, tables_dir).select("photo_id")))


def plan_steps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Steps per epoch of each split at batch size 32 on one and two workers."""
    return splits.plan_steps(_split(_photos(spark, tables_dir).select("photo_id")), BATCH_SIZE, (1, WORKERS))


def split_step_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per (split, label) with the label's index and the split's steps per epoch on one worker.

    One aggregation over (split, label); the vocabulary and the split totals are windows over its
    few output rows (at most two per class), since every label of the table occurs in some split.
    """
    photos = _photos(spark, tables_dir).select("photo_id", labels.checked_label("label").alias("label"))
    counts = _split(photos).groupBy("split", "label").agg(F.count(F.lit(1)).alias("n"))
    label_index = (F.dense_rank().over(Window.orderBy("label")) - 1).cast("int")
    split_total = F.sum("n").over(Window.partitionBy("split"))
    steps = F.floor(split_total / F.lit(BATCH_SIZE)).cast("bigint")
    steps = F.when(F.col("split") == "val", F.greatest(steps, F.lit(1).cast("bigint"))).otherwise(steps)
    return counts.select("split", "label", label_index.alias("label_index"), F.col("n").cast("bigint"), steps.alias("steps"))


def _sharded(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feeds.shard_rows(_split(_photos(spark, tables_dir).select("photo_id")), WORKERS)


def shard_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """photo_id with its split and one of two worker shards, stored partitioned by split and shard.

    The rows are read back from the stored layout, where a worker's filter on its (split, shard)
    lists and reads only that partition's files.
    """
    path = fresh_dir(spark, "shards")
    feeds.write_shards(_sharded(spark, tables_dir), path)
    return spark.read.parquet(path).select("photo_id", "split", F.col("shard").cast("int"))


def shard_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows each of two workers receives from each split."""
    sharded = _sharded(spark, tables_dir)
    return sharded.groupBy("split", "shard").agg(F.count(F.lit(1)).alias("n"))


def batch_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Step and slot of each row in its (split, shard) at batch size 32, keyed shuffled order."""
    return feeds.batch_rows(_sharded(spark, tables_dir), BATCH_SIZE).select("photo_id", "split", "shard", "step", "slot")


def repeat_epochs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five epochs of full batches per shard from a wrapping iterator, one row per draw."""
    draws = feeds.repeat_epochs(_sharded(spark, tables_dir), EPOCHS, BATCH_SIZE, WORKERS)
    return draws.select("split", "shard", "epoch", "step", "slot", "photo_id")
