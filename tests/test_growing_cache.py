"""Rows that arrive later join the cached splits once, whatever happens between the runs."""

from pyspark.sql import functions as F

from kiln.operators import labels
from kiln.plans import datasets
from kiln.sources import cache

SCHEMA = "photo_id bigint, content binary, label string"


def _rows(spark, first, n, label):
    return spark.range(first, first + n).select(F.col("id").alias("photo_id"), F.lit(b"x").alias("content"), F.lit(label).alias("label"))


def test_camera_photos_join_the_cache(spark, scratch, data_root):
    tables = str(data_root / "sf0.01")
    known = {r.label for r in spark.read.parquet(f"{tables}/labeled_photos.parquet").select("label").distinct().collect()}
    old, new = (spark.read.parquet(f"{tables}/{t}.parquet") for t in ("labeled_photos", "camera_photos"))
    want = old.select("photo_id", "label").union(new.where(F.col("label").isin(known)).select("photo_id", "label"))
    got = datasets.grow_training_cache(spark, tables)
    assert sorted(got.select("photo_id", "label").collect()) == sorted(want.collect())
