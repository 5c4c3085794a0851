"""Hot keys: a content or a group of copies holding a third of the rows is split across tasks."""

from pyspark.sql import functions as F

from kiln.operators import feeds
from kiln.sources import images as decoding
from tests.pngs import png


def _hot_table(spark, n=90):
    hot = png(2, 2, [1, 2, 3] * 4, 2)
    rows = [(i, hot if i % 3 == 0 else png(1, 1, [i % 256, 0, 0], 2), "x") for i in range(n)]
    return spark.createDataFrame(rows, "photo_id bigint, content binary, label string").repartition(6)


def test_salted_join_gives_the_same_rows(spark, scratch, monkeypatch):
    df = _hot_table(spark)
    plain = sorted((r.photo_id, bytes(r.data)) for r in decoding.decode_images(df, keep=("photo_id",)).images.collect())
    monkeypatch.setattr(decoding, "BROADCAST_PIXEL_BYTES", -1)
    monkeypatch.setattr(decoding, "HOT_KEY_ROWS", 4)
    # Tiny test data would otherwise be coalesced into one partition after the exchange.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    result = decoding.decode_images(df, keep=("photo_id",))
    raw = result.raw
    plan = raw._jdf.queryExecution().executedPlan().toString()
    assert "salt" in plan
    salted = sorted((r.photo_id, bytes(r.data)) for r in result.images.collect())
    assert salted == plain and len(plain) == 90
    tasks = raw.where(F.col("photo_id") % 3 == 0).select(F.spark_partition_id().alias("p")).distinct().count()
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert tasks > 1


def test_copies_spread_over_range_partitions(spark):
    rows = [(7, "train", 0)] * 300 + [(i, "train", 0) for i in range(100, 200)]
    df = spark.createDataFrame(rows, "photo_id bigint, split string, shard int")
    ranked, sizes = feeds.rank_within_groups(df, ["split", "shard"], feeds.order_key("photo_id"), num_partitions=8)
    assert sizes == {("train", 0): 400}
    pos = sorted(r.pos for r in ranked.collect())
    assert pos == list(range(400))
    copies = ranked.where(F.col("photo_id") == 7)
    assert copies.select(F.spark_partition_id()).distinct().count() > 1
    p = sorted(r.pos for r in copies.collect())
    assert p == list(range(p[0], p[0] + 300))
