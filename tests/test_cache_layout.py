"""Cached splits lie in two partitions each, which many tasks write and read."""

from pyspark.sql import functions as F

from kiln.plans import datasets


def test_no_task_holds_a_whole_partition(spark, scratch):
    rows = spark.range(0, 4_000, 1, 8).select(
        F.col("id").alias("photo_id"), F.lit("p").alias("path"), F.lit(0).cast("timestamp").alias("modified_at"),
        F.lit(1).cast("bigint").alias("length"), F.lit(b"x").alias("content"), F.lit("rose").alias("label"),
    )
    rows.write.parquet(f"{scratch}/labeled_photos.parquet")
    handles = datasets.cached_splits(spark, scratch)
    assert sum(h.n_rows for h in handles.values()) == 4_000
    for handle in handles.values():
        assert handle.open(spark).columns == ["photo_id", "content", "label", "label_index"]
        stored = spark.read.parquet(handle.path).withColumn("file", F.input_file_name())
        sizes = {r["partition"]: r["count"] for r in stored.groupBy("partition").count().collect()}
        assert set(sizes) == {0, 1} and abs(sizes[0] - sizes[1]) <= 1
        largest = stored.groupBy("file").count().agg(F.max("count")).first()[0]
        assert largest <= handle.n_rows / 4
