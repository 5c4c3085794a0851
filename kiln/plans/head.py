"""Jobs over cached features (``photo_features``) and saved heads (``head_weights``).

Valid feature rows hold exactly 64 finite values; other rows are quarantined and left out.
"""

from __future__ import annotations

import math
import warnings
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.functions.keys import keyed_uniform
from kiln.functions.scoring import valid_vector
from kiln.operators import feeds, labels, metrics, scoring, splits, training
from kiln.operators.scoring import Head
from kiln.operators.states import read_states
from kiln.plans import table_path
from kiln.session import fresh_dir
from kiln.sources.cache import store_table
from kiln.sources.quarantine import write_quarantine

DIM = 64
WARM_START = 9001
TRAINED = 9002
BATCH_SIZE = 32
EPOCHS = 5
WORKERS = 2
TRIALS = 2


def _features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "photo_features")).select("photo_id", "label", "features")


def valid_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature rows with 64 finite values."""
    return _features(spark, tables_dir).where(valid_vector("features", DIM))


def checked_features(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, str]:
    """Feature rows with 64 finite values, and the path of a table of the others with the reason."""
    reason = (
        F.when(F.col("features").isNull(), F.lit("features is null"))
        .when(F.size("features") != DIM, F.lit(f"features does not hold {DIM} values"))
        .otherwise(F.lit("features holds a non-finite value"))
    )
    refused = _features(spark, tables_dir).where(~valid_vector("features", DIM))
    path = write_quarantine(refused.select("photo_id", F.lit("features").alias("field"), reason.alias("reason")), "features")
    return valid_features(spark, tables_dir), path


def _head(spark: SparkSession, tables_dir: str, checkpoint: int) -> Head:
    return scoring.load_head(spark, table_path(tables_dir, "head_weights"), checkpoint)


def _with_checkpoint_labels(df: DataFrame, head: Head) -> DataFrame:
    spark = df.sparkSession
    return labels.encode_labels(df, head.vocabulary(spark))


def predict_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logits and first-maximum prediction of each valid row under checkpoint 9002."""
    head = _head(spark, tables_dir, TRAINED)
    rows, _ = checked_features(spark, tables_dir)
    return scoring.score_rows(rows, head, label_index_col=None, keep=("photo_id",), logits=True)


def cross_entropy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each valid row's loss under checkpoint 9002 and its class index there."""
    head = _head(spark, tables_dir, TRAINED)
    rows = _with_checkpoint_labels(valid_features(spark, tables_dir), head)
    return scoring.score_rows(rows, head, keep=("photo_id", "label_index")).select("photo_id", "label_index", "loss")


def _scored_splits(spark: SparkSession, tables_dir: str, shards: int | None) -> DataFrame:
    head = _head(spark, tables_dir, TRAINED)
    rows = splits.random_split(_with_checkpoint_labels(valid_features(spark, tables_dir), head), "photo_id")
    keep = ("split", "label_index")
    if shards:
        rows = feeds.shard_rows(rows, shards)
        keep = ("split", "shard", "label_index")
    return scoring.score_rows(rows, head, keep=keep)


def evaluate_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, mean loss and accuracy of each split under checkpoint 9002, one exact pass."""
    return scoring.evaluate_scored(_scored_splits(spark, tables_dir, None)).select("split", "n", "loss", "accuracy")


def evaluate_model_sharded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per split, the unweighted mean over two shards of each shard's loss and accuracy."""
    return scoring.evaluate_sharded(_scored_splits(spark, tables_dir, WORKERS))


def score_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of every draw of five wrapped validation epochs on two workers under checkpoint 9002.

    Rows are scored once and then expanded into their draws, since the weights are fixed.
    """
    head = _head(spark, tables_dir, TRAINED)
    rows = splits.random_split(_with_checkpoint_labels(valid_features(spark, tables_dir), head), "photo_id")
    val = feeds.shard_rows(rows.where(F.col("split") == "val"), WORKERS)
    scored = scoring.score_rows(val, head, keep=("photo_id", "split", "shard", "label_index"))
    draws = feeds.repeat_epochs(scored, EPOCHS, BATCH_SIZE, WORKERS)
    return draws.select("epoch", "shard", "step", "slot", "photo_id", "label_index", "prediction", "loss")


def wrapped_validation_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per epoch, the nominal formulas over the wrapped two-worker validation feed, shard-averaged."""
    draws = score_feed(spark, tables_dir).withColumn("split", F.lit("val"))
    batches = draws.groupBy("epoch", "shard", "step").agg(
        F.avg("loss").alias("batch_loss"), F.sum(metrics.correct()).alias("n_correct"), F.count(F.lit(1)).alias("n")
    )
    per_shard = batches.groupBy("epoch", "shard").agg(
        F.avg("batch_loss").alias("loss"),
        (F.sum("n_correct") / (F.count(F.lit(1)) * F.lit(BATCH_SIZE))).alias("accuracy"),
    )
    return per_shard.groupBy("epoch").agg(F.avg("loss").alias("loss"), F.avg("accuracy").alias("accuracy"))


def _train_rows(spark: SparkSession, tables_dir: str, head: Head | None):
    rows = valid_features(spark, tables_dir)
    if head is None:
        vocab = labels.label_vocabulary(_features(spark, tables_dir))
        labs = [r.label for r in vocab.orderBy("label_index").collect()]
        rows = labels.encode_labels(rows, vocab)
    else:
        labs = head.labels
        rows = _with_checkpoint_labels(rows, head)
    return splits.random_split(rows, "photo_id"), labs


def average_gradients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean head gradient at checkpoint 9001 over step 0 of two workers (64 draws)."""
    head = _head(spark, tables_dir, WARM_START)
    rows, labs = _train_rows(spark, tables_dir, head)
    feed = training.first_draws(rows.where(F.col("split") == "train"), WORKERS, BATCH_SIZE)
    grad = training.mean_gradient(feed, head, 0, BATCH_SIZE)
    feed.release()
    return Head.from_packed(grad, labs).to_long_frame(spark, "grad")


def sgd_two_steps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weights after the first two momentum SGD steps from zero on one worker."""
    rows, labs = _train_rows(spark, tables_dir, None)
    feed = training.first_draws(rows.where(F.col("split") == "train"), 1, 2 * BATCH_SIZE)
    head = training.sgd_steps(feed, labs, DIM, 2, training.SGDSettings(shards=1))
    feed.release()
    return head.to_long_frame(spark, "weight")


def continue_head(spark: SparkSession, tables_dir: str, checkpoint: int = TRAINED, steps: int = 1) -> tuple[Head, str]:
    """The head after more momentum SGD steps from a saved checkpoint, and the path where it is saved under the same number."""
    start = _head(spark, tables_dir, checkpoint)
    rows, labs = _train_rows(spark, tables_dir, start)
    feed = training.first_draws(rows.where(F.col("split") == "train"), 1, steps * BATCH_SIZE)
    head = training.sgd_steps(feed, labs, DIM, steps, training.SGDSettings(shards=1), init=start)
    feed.release()
    return head, head.save(spark, checkpoint)


def warm_start_step(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weights after one momentum SGD step resumed from checkpoint 9002."""
    return continue_head(spark, tables_dir)[0].to_long_frame(spark, "weight")


def _fit(spark: SparkSession, tables_dir: str, shards: int, lrs=None, epochs: int = EPOCHS, states: str | None = None) -> training.TrainResult:
    rows, labs = _train_rows(spark, tables_dir, None)
    feed = training.store_feed(rows.where(F.col("split") == "train"), shards)
    val = feeds.shard_rows(rows.where(F.col("split") == "val"), shards)
    try:
        return training.train_heads(feed, val, labs, DIM, training.SGDSettings(shards=shards, epochs=epochs), lrs=lrs, states=states)
    finally:
        feed.release()


def fit_head(
    spark: SparkSession, tables_dir: str, shards: int = 1, lr: float | None = None, epochs: int = EPOCHS, states: str | None = None
) -> tuple[training.TrainResult, str]:
    """Train a head on cached features at ``lr`` (0.001 by default); its history and the path of its checkpoint 0.

    With a folder for ``states``, every epoch's whole state is saved there, and a run that finds some continues from the last.
    """
    result = _fit(spark, tables_dir, shards, None if lr is None else [lr], epochs, states)
    return result, result.store_weights(spark)


def resume_training(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The states of a two-worker training that stops after two epochs and is finished by a second run.

    The second run gets nothing but the features and the folder of saved states.
    """
    states = fresh_dir(spark, "training")
    fit_head(spark, tables_dir, WORKERS, epochs=2, states=states)
    fit_head(spark, tables_dir, WORKERS, states=states)
    return read_states(spark, states).drop("trial")


def train_linear_head(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History of the head trained on one worker: batch 32, 5 epochs, rate 0.001, momentum 0.9.

    The final weights are stored as a checkpoint; ``fit_head`` returns where.
    """
    return fit_head(spark, tables_dir)[0].history_frame(spark)


def train_linear_head_distributed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History of the head trained on two workers with averaged gradients (rate 0.002 effective).

    Both workers start from the same zero state; the final weights are stored as a table.
    """
    return fit_head(spark, tables_dir, WORKERS)[0].history_frame(spark)


def trial_rates(spark: SparkSession, trials: int, low: float = -10.0, high: float = -4.0) -> DataFrame:
    """Trials ``0 .. n-1`` with ``lr = exp(low + (high - low) * u('lr', trial_id))``."""
    return spark.range(trials).select(
        F.col("id").cast("int").alias("trial_id"),
        F.exp(F.lit(low) + F.lit(high - low) * keyed_uniform("lr", F.col("id"))).alias("lr"),
    )


def run_trials(train: Callable[[], training.TrainResult]) -> training.TrainResult | None:
    """What ``train`` returns, or None, with a warning that says why, if the data can't train these trials.

    Other errors are no result of a trial and are passed on.
    """
    try:
        return train()
    except training.TrainingError as error:
        warnings.warn(f"the trials failed: {error}", stacklevel=2)
        return None


def tune_result(spark: SparkSession, rates: list, result: training.TrainResult | None, epochs: int = EPOCHS) -> DataFrame:
    """Trials with their final validation loss, status and the best flag; all failed without a result."""
    final = {r[0]: r[3] for r in result.history if r[1] == epochs - 1 and r[2] == "val"} if result else {}
    rows = []
    for t, lr in rates:
        loss = final.get(t, float("nan"))
        status = "ok" if loss is not None and not math.isnan(loss) else "fail"
        rows.append((t, lr, loss, status))
    ok = [r for r in rows if r[3] == "ok"]
    best = min(ok, key=lambda r: (r[2], r[0]))[0] if ok else None
    out = [(t, lr, loss, status, t == best) for t, lr, loss, status in rows]
    return spark.createDataFrame(out, "trial_id int, lr double, loss double, status string, best boolean")


def store_best_rate(trials: DataFrame) -> str:
    """Save the best trial's ``trial_id, lr`` as a table a training job can read its rate from."""
    return store_table(trials.where(F.col("best")).select("trial_id", "lr"), "best-rate")


def search_rate(spark: SparkSession, tables_dir: str, trials: int = TRIALS) -> tuple[DataFrame, str]:
    """Learning-rate trials trained side by side on one shared feed, and the path of the best one's rate."""
    rates = [(r.trial_id, r.lr) for r in trial_rates(spark, trials).orderBy("trial_id").collect()]
    found = tune_result(spark, rates, run_trials(lambda: _fit(spark, tables_dir, 1, lrs=[lr for _, lr in rates])))
    return found, store_best_rate(found)


def tune_learning_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two learning-rate trials; the best has the lowest validation loss."""
    return search_rate(spark, tables_dir)[0]


def best_rate(spark: SparkSession, path: str) -> float:
    """The rate that a search has stored at ``path``. Fails if none of its trials succeeded."""
    best = spark.read.parquet(path).first()
    if best is None:
        raise training.TrainingError("no learning-rate trial succeeded")
    return best.lr


def fit_at_best_rate(spark: SparkSession, tables_dir: str, shards: int = WORKERS) -> tuple[training.TrainResult, str, float]:
    """Search the learning rate, then train a head at the best one: the result, the path of its checkpoint 0, and the rate."""
    lr = best_rate(spark, search_rate(spark, tables_dir)[1])
    return *fit_head(spark, tables_dir, shards, lr), lr


def train_at_best_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The head trained on two workers at the rate that the learning-rate search picks, and that rate."""
    result, _, lr = fit_at_best_rate(spark, tables_dir)
    return result.weights_frame(spark).withColumn("lr", F.lit(lr))


@dataclass
class WorkerBatches:
    """Collated mini-batches, the folder that holds them by split and shard, and where refused rows are listed."""

    batches: DataFrame
    path: str
    quarantine: str


def collate_batches(spark: SparkSession, tables_dir: str, shards: int = WORKERS, batch_size: int = BATCH_SIZE) -> WorkerBatches:
    """Store the mini-batches of both splits so that each worker reads only its own folder."""
    valid, quarantine = checked_features(spark, tables_dir)
    rows = labels.encode_labels(valid, labels.label_vocabulary(_features(spark, tables_dir)))
    placed = feeds.batch_rows(feeds.shard_rows(splits.random_split(rows, "photo_id"), shards), batch_size)
    packed = feeds.pack_batches(placed, ["photo_id", "label_index", "features"])
    packed = packed.select(
        "split", "shard", "step", F.size("batch").alias("n"), F.col("batch.photo_id").alias("photo_ids"),
        F.col("batch.label_index").alias("label_indexes"), F.flatten("batch.features").alias("features"),
    )
    path = fresh_dir(spark, "worker-batches")
    feeds.write_shards(packed, path)
    return WorkerBatches(spark.read.schema(packed.schema).parquet(path).select(*packed.columns), path, quarantine)


def worker_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collated mini-batches of both splits for two workers."""
    return collate_batches(spark, tables_dir).batches
