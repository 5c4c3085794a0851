"""Connected components of a graph of pairs, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.sources.cache import store_table


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Links every node's neighbours to the least node around it: its larger ones, or the others and itself.

    The least neighbour is an aggregate joined back, so a node with very many neighbours is no single group.
    """
    if larger:
        around = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        around = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = around.groupBy("a").agg(F.min("b").alias("least"))
    joined = around.join(least.select("a", F.least("a", "least").alias("least")), "a")
    if larger:
        out = joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        out = joined.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(least.select("a", F.col("least").alias("b")))
    return out.where("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, its least reachable node, for every node of ``edges`` (a, b).

    Nulls and loops link nothing; repeated pairs count once. Each round is written below the session's shared
    folder, so lost executors don't repeat earlier rounds. The driver sees two numbers a round.
    """
    spark = edges.sparkSession
    edges = edges.select("a", "b").where("a <> b")
    before = None
    while True:
        edges = spark.read.parquet(store_table(_star(_star(edges, True), False), "components"))
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            break
        before = state
    roots = edges.select(F.col("b").alias("node")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots.withColumn("component", F.col("node")))
