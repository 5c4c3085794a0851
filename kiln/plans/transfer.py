"""End-to-end jobs: labelled photo files to cached features, a trained head and its history.

Unless the caller brings a frozen model, each photo becomes three features: the per-channel means of
the preprocessed image (a global average pool). A caller may also bring an image decoder and a learning
rate. Features are computed in the same fused pass that
decodes, crops, resizes and normalizes, and the full 224 x 224 tensor is never materialized.
Features are cached under the cache root before training, so every epoch, trial and worker reads
the cache instead of decoding again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.operators import feeds, images as im, labels, splits, training
from kiln.plans import images as photo_jobs
from kiln.operators.features import QUADRANT_MEANS
from kiln.plans.head import best_rate, run_trials, store_best_rate, trial_rates, tune_result
from kiln.sources import cache
from kiln.sources.images import Decoder

BATCH_SIZE = 32
EPOCHS = 5
WORKERS = 2
TRIALS = 2
DIM = 3


def _vocabulary(photos: DataFrame) -> tuple[DataFrame, list]:
    vocab = labels.label_vocabulary(photos)
    vocab = photos.sparkSession.read.schema(vocab.schema).parquet(cache.store_table(vocab, "vocabulary"))
    labs = [r.label for r in vocab.orderBy("label_index").collect()]
    return vocab, labs


def _finish(rows: DataFrame, vocab: DataFrame) -> DataFrame:
    rows = labels.encode_labels(rows, vocab)
    return splits.random_split(rows, "photo_id").select("photo_id", "split", "label_index", "features")


def model_features(photos: DataFrame, model: im.FrozenModel | None, steps=()) -> DataFrame:
    """``photo_id, label, features`` of decoded photos: channel means after ``steps``, or the model's output.

    A model gets images of one size, 224 x 224.
    """
    if model is None:
        return im.transform_images(photos, list(steps), ("pool", im.SYMMETRIC_POOL), keep=("photo_id", "label"))
    return im.transform_images(photos, photo_jobs.HWC_STEPS, ("model", model), keep=("photo_id", "label"))


def labelled_features(photos: DataFrame, features: DataFrame) -> tuple[DataFrame, list]:
    """``features`` with split and label index, numbered over all labels of ``photos``, and the labels by index."""
    vocab, labs = _vocabulary(photos)
    return _finish(features, vocab), labs


def pooled_feature_rows(
    spark: SparkSession, tables_dir: str, steps=(), decoder: Decoder | None = None, model: im.FrozenModel | None = None
) -> tuple[DataFrame, list]:
    """``photo_id, split, label_index, features`` of every decodable photo, and the labels by index."""
    decoded = photo_jobs.decoded_photos(spark, tables_dir, decoder)
    return labelled_features(photo_jobs.photos(spark, tables_dir), model_features(decoded, model, steps))


def cached_features(rows: DataFrame) -> dict:
    """Store both splits in one pass over ``rows``, in the partitions they have, and return their handles."""
    return cache.materialize_splits(rows, name="features")


def cache_pooled_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pooled stand-in features of both splits, written once and read back through their handles."""
    rows, _ = pooled_feature_rows(spark, tables_dir)
    handles = cached_features(rows)
    return cache.open_splits(spark, handles).select("photo_id", "split", "label_index", "features")


def train_on_cache(spark, handles, labs, shards: int, lrs=None, dim: int = DIM) -> training.TrainResult:
    settings = training.SGDSettings(shards=shards)
    train = handles["train"].open(spark)
    feed = training.store_feed(train, shards)
    val = handles["val"].open(spark) if "val" in handles else train.limit(0)
    val = feeds.shard_rows(val, shards).select("shard", "label_index", "features")
    try:
        return training.train_heads(feed, val, labs, dim, settings, lrs=lrs)
    finally:
        feed.release()


def fit_on_photos(
    spark: SparkSession, tables_dir: str, shards: int = 1, steps=(),
    decoder: Decoder | None = None, model: im.FrozenModel | None = None, lr: float | None = None,
) -> tuple[training.TrainResult, str]:
    """Decode, extract features, cache them and train a head; its history and the path of its checkpoint 0."""
    rows, labs = pooled_feature_rows(spark, tables_dir, steps, decoder, model)
    result = train_on_cache(
        spark, cached_features(rows), labs, shards, lrs=None if lr is None else [lr], dim=model.size if model else DIM
    )
    return result, result.store_weights(spark)


def transfer_learning_end_to_end(
    spark: SparkSession, tables_dir: str, decoder: Decoder | None = None, model: im.FrozenModel | None = None, lr: float | None = None
) -> DataFrame:
    """Decode, pool, cache, then train the head on one worker; returns the epoch history."""
    return fit_on_photos(spark, tables_dir, decoder=decoder, model=model, lr=lr)[0].history_frame(spark)


def distributed_transfer_learning(
    spark: SparkSession, tables_dir: str, decoder: Decoder | None = None, model: im.FrozenModel | None = None, lr: float | None = None
) -> DataFrame:
    """As the end-to-end job, trained on two workers with averaged gradients (the rate counts twice)."""
    return fit_on_photos(spark, tables_dir, WORKERS, decoder=decoder, model=model, lr=lr)[0].history_frame(spark)


def keras_transfer_learning(
    spark: SparkSession, tables_dir: str, decoder: Decoder | None = None, model: im.FrozenModel | None = None, lr: float | None = None
) -> DataFrame:
    """Every photo resized to 224 x 224, scaled to -1..1 and pooled; head trained on one worker."""
    return fit_on_photos(spark, tables_dir, 1, photo_jobs.HWC_STEPS, decoder, model, lr)[0].history_frame(spark)


@dataclass
class AugmentedFeatures:
    """Stored features: of training photos for every epoch, and of validation photos; and where refused files are listed."""

    train: DataFrame
    val: DataFrame
    labels: list
    dim: int
    quarantine: str


def augmented_features(
    spark: SparkSession, tables_dir: str, decoder: Decoder | None = None, model: im.FrozenModel | None = None, epochs: int = EPOCHS
) -> AugmentedFeatures:
    """Features of photos cropped and flipped afresh each epoch for training, and center-cropped for validation.

    Both are 224 x 224. A training photo's pixels cross to Python once for all epochs. Without a model, the features are the
    channel means of normalized tensors.
    """
    photos = photo_jobs.photos(spark, tables_dir)
    vocab, labs = _vocabulary(photos)
    decoded = photo_jobs.decode_rows(photos, decoder=decoder)
    rows = splits.random_split(decoded.raw, "photo_id")
    output = ("model", model) if model else ("pool", im.CHW_POOL)
    train = rows.where(F.col("split") == "train").withColumn("draws", im.augmentation_draws(epochs))
    train = im.transform_images(train, photo_jobs.TRAIN_CHW_STEPS, output, ("photo_id", "label", "epoch"), "draws")
    val = im.transform_images(rows.where(F.col("split") == "val"), photo_jobs.VAL_CHW_STEPS, output, ("photo_id", "label"))
    stored = [spark.read.parquet(cache.store_table(labels.encode_labels(x, vocab).drop("label"), "augmented-features")) for x in (train, val)]
    return AugmentedFeatures(*stored, labs, model.size if model else DIM, decoded.quarantine)


def train_on_augmented(found: AugmentedFeatures, shards: int = 1, lrs: list[float] | None = None) -> training.TrainResult:
    """Heads trained so that the draws of an epoch see that epoch's crops and flips; one for each rate."""
    feed = training.store_feed(found.train, shards, epoch_col="epoch")
    try:
        return training.train_heads(feed, feeds.shard_rows(found.val, shards), found.labels, found.dim, training.SGDSettings(shards=shards), lrs)
    finally:
        feed.release()


def augmented_transfer_learning(
    spark: SparkSession, tables_dir: str, decoder: Decoder | None = None, model: im.FrozenModel | None = None, lr: float | None = None
) -> DataFrame:
    """History of a head trained on augmented photos; ``fit_on_augmented`` also says where the head is."""
    return fit_on_augmented(spark, tables_dir, decoder=decoder, model=model, lr=lr)[0].history_frame(spark)


def fit_on_augmented(
    spark: SparkSession, tables_dir: str, shards: int = 1,
    decoder: Decoder | None = None, model: im.FrozenModel | None = None, lr: float | None = None,
) -> tuple[training.TrainResult, str]:
    """Train a head on augmented photos; its history and the path of its checkpoint 0."""
    result = train_on_augmented(augmented_features(spark, tables_dir, decoder, model), shards, None if lr is None else [lr])
    return result, result.store_weights(spark)


@dataclass
class PhotoModel:
    """A head fitted on a frozen model: its checkpoint 0, the trials and rate behind it, and where refused files are listed."""

    result: training.TrainResult
    head: str
    trials: DataFrame
    lr: float
    quarantine: str


def fit_best_on_augmented(
    spark: SparkSession, tables_dir: str, decoder: Decoder | None = None, model: im.FrozenModel | None = None, shards: int = WORKERS, trials: int = TRIALS
) -> PhotoModel:
    """Search the learning rate on augmented photos, then train at the best one; all runs share one set of features."""
    rates = [(r.trial_id, r.lr) for r in trial_rates(spark, trials).orderBy("trial_id").collect()]
    found = augmented_features(spark, tables_dir, decoder, model)
    tried = tune_result(spark, rates, run_trials(lambda: train_on_augmented(found, 1, [lr for _, lr in rates])))
    lr = best_rate(spark, store_best_rate(tried))
    result = train_on_augmented(found, shards, [lr])
    return PhotoModel(result, result.store_weights(spark), tried, lr, found.quarantine)


def fit_photo_model(spark: SparkSession, tables_dir: str, decoder: Decoder | None = None, model: im.FrozenModel = QUADRANT_MEANS) -> DataFrame:
    """The head that two workers train on augmented photos at the best rate found, and that rate."""
    fitted = fit_best_on_augmented(spark, tables_dir, decoder, model)
    return fitted.result.weights_frame(spark).withColumn("lr", F.lit(fitted.lr))


def search_rate(
    spark: SparkSession, tables_dir: str, decoder: Decoder | None = None, model: im.FrozenModel | None = None
) -> tuple[DataFrame, str]:
    """Learning-rate trials of the end-to-end job, side by side on one shared cache, and the path of the best one's rate."""
    rates = [(r.trial_id, r.lr) for r in trial_rates(spark, TRIALS).orderBy("trial_id").collect()]
    rows, labs = pooled_feature_rows(spark, tables_dir, decoder=decoder, model=model)
    handles = cached_features(rows)
    result = run_trials(lambda: train_on_cache(spark, handles, labs, 1, lrs=[lr for _, lr in rates], dim=model.size if model else DIM))
    trials = tune_result(spark, rates, result, EPOCHS)
    return trials, store_best_rate(trials)


def tune_transfer_learning(
    spark: SparkSession, tables_dir: str, decoder: Decoder | None = None, model: im.FrozenModel | None = None
) -> DataFrame:
    """Two learning-rate trials of the end-to-end job; the best has the lowest validation loss."""
    return search_rate(spark, tables_dir, decoder, model)[0]
