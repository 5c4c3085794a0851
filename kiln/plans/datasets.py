"""Jobs that build the reusable training caches of the labelled photo table."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.operators import feeds, labels, splits
from kiln.plans import images as photo_jobs
from kiln.plans import table_path
from kiln.session import fresh_dir
from kiln.sources import cache
from kiln.sources.images import Decoder
from kiln.sources.labeled import scan_labeled_table
from kiln.sources.shards import ShardHandle

PARTITIONS_PER_SPLIT = 2
BATCH_SIZE = 32
WORKERS = 2
#: Where rows with unknown labels go instead of a split.
REFUSED = "refused"


def _photos(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_labeled_table(spark, table_path(tables_dir, "labeled_photos"))


def cached_splits(spark: SparkSession, tables_dir: str) -> dict[str, cache.DatasetHandle]:
    """Vocabulary, keyed 90/10 split and both splits cached in one write, two stored partitions each; a handle per split."""
    photos = _photos(spark, tables_dir).select("photo_id", "content", "label")
    encoded = labels.encode_labels(photos, labels.label_vocabulary(photos))
    rows = splits.deal_splits(splits.random_split(encoded, "photo_id"), PARTITIONS_PER_SPLIT)
    return cache.materialize_splits(rows, name="training-cache", partition_col="partition")


def build_training_cache(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows of both cached splits, read back through the saved handles."""
    return cache.open_splits(spark, cached_splits(spark, tables_dir)).select("photo_id", "content", "label", "label_index", "split")


@dataclass
class GrownCache:
    """A cache with the rows that were added: a handle per split, and the table and filter of refused rows."""

    handles: dict[str, cache.DatasetHandle]
    refused: DataFrame


def grow_cache(handles: dict[str, cache.DatasetHandle], arriving: DataFrame, folder: str) -> GrownCache:
    """Add the rows of a stream (photo_id, content, label) to cached splits, as far as it has arrived.

    Labels are numbered as in the cache; rows with other labels are refused, as new classes would renumber old ones.
    ``folder`` holds the added rows and the stream's progress: called again with it, also after a failure, the
    function adds only what is new. Cached files stay as they are.
    """
    spark = arriving.sparkSession
    cached = cache.open_splits(spark, handles)
    rows = labels.encode_labels(arriving.select("photo_id", "content", "label"), cached.select("label", "label_index").distinct(), allow_unknown=True)
    split = F.when(F.col("label_index").isNull(), F.lit(REFUSED)).otherwise(splits.split_column("photo_id"))
    added = f"{folder.rstrip('/')}/rows"
    query = (
        rows.withColumn("split", split).writeStream.format("parquet").partitionBy("split")
        .option("path", added).option("checkpointLocation", f"{folder.rstrip('/')}/progress").trigger(availableNow=True).start()
    )
    query.awaitTermination()
    more = spark.read.schema(cached.schema).parquet(added)
    counts = {r.split: r["count"] for r in more.groupBy("split").count().collect()}
    grown = {s: replace(h, n_rows=h.n_rows + counts.get(s, 0), added=added) for s, h in handles.items()}
    return GrownCache(grown, more.where(F.col("split") == REFUSED).drop("split", "label_index"))


def grow_training_cache(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training cache after photos from cameras were added to it as a stream."""
    path = table_path(tables_dir, "camera_photos")
    # A stream of files reads a folder; as a pattern, the name may also be that of one file.
    arriving = spark.readStream.schema(spark.read.parquet(path).schema).parquet(f"{path[:-1]}[{path[-1]}]")
    grown = grow_cache(cached_splits(spark, tables_dir), arriving, fresh_dir(spark, "added-photos"))
    return cache.open_splits(spark, grown.handles).select("photo_id", "content", "label", "label_index", "split")


@dataclass
class ExportedShards:
    """A handle for each worker's shard of each split, and where photos that don't decode are listed."""

    handles: list[ShardHandle]
    quarantine: str


def export_shards(spark: SparkSession, tables_dir: str, decoder: Decoder | None = None) -> ExportedShards:
    """Store the photos that decode, as they are, in shards that two outside workers open without Spark."""
    photos = _photos(spark, tables_dir)
    vocabulary = labels.label_vocabulary(photos)
    decoded = photo_jobs.decode_rows(photos, keep=("photo_id", "content", "label"), decoder=decoder)
    rows = labels.encode_labels(decoded.raw.select("photo_id", "content", "label"), vocabulary).drop("label")
    rows = feeds.shard_rows(splits.random_split(rows, "photo_id"), WORKERS)
    return ExportedShards(feeds.export_shards(rows, vocabulary.count(), BATCH_SIZE, WORKERS), decoded.quarantine)


def export_photo_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Path, rows, steps and classes of every exported shard."""
    handles = export_shards(spark, tables_dir).handles
    schema = "split string, shard int, path string, n_rows bigint, steps bigint, num_classes int"
    return spark.createDataFrame([(h.split, h.shard, h.path, h.n_rows, h.steps, h.num_classes) for h in handles], schema)


def materialize_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both splits stored under a fresh directory of the cache root; one handle row per split."""
    rows = splits.random_split(_photos(spark, tables_dir).select("photo_id", "content", "label"), "photo_id")
    return cache.handles_frame(spark, cache.materialize_splits(rows, name="dataset"))
