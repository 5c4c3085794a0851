"""Epoch metrics from scored rows: losses, accuracy, shard averages, final epochs and best trials.

A scores frame has one row per scored draw: ``trial_id, epoch, split, shard, step, slot, photo_id,
label_index, prediction, loss`` (``trial_id`` is optional for a single run). Two families of
formulas are offered:

* ``nominal``: the formulas a classic per-batch training loop reports. Training loss is the sum of row losses over
  ``S * B`` (``S`` steps, ``B`` rows per step), accuracy is correct rows over ``S * B``, and
  validation loss is the unweighted mean of batch means. A short batch skews them.
* ``rows``: plain per-row means. Both agree when every batch is full.

Every metric is an aggregation whose groups are (trial, epoch, split[, shard]); partial
aggregation runs map-side, so only one small row per group and partition is shuffled. Spark's
``avg`` and ``sum`` propagate NaN, so a diverged trial reports NaN rather than a partial mean.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SCORE_COLUMNS = ("trial_id", "epoch", "split", "shard", "step", "slot", "photo_id", "label_index", "prediction", "loss")


def correct() -> Column:
    return (F.col("prediction") == F.col("label_index")).cast("int")


def distinct_scores(scores: DataFrame) -> DataFrame:
    """Rows equal in every column count once: a retried task may have logged a batch twice."""
    return scores.dropDuplicates()


def with_trials(scores: DataFrame, trials: DataFrame, cols=("batch_size",)) -> DataFrame:
    """Scores of trials present in ``trials``, with trial settings attached.

    The trial table is small; Spark broadcasts it when its estimated size is under
    ``spark.sql.autoBroadcastJoinThreshold`` and shuffles it otherwise.
    """
    return distinct_scores(scores).join(trials.select("trial_id", *cols), on="trial_id", how="inner")


def shard_epoch_stats(scored: DataFrame, keys=("trial_id", "epoch", "split", "shard")) -> DataFrame:
    """Per (trial, epoch, split, shard): rows, correct rows, loss sum and mean, steps ``1 + max(step)``."""
    group = [*keys, "batch_size"] if "batch_size" in scored.columns else list(keys)
    return scored.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(correct()).alias("n_correct"),
        F.sum("loss").alias("loss_sum"),
        F.avg("loss").alias("loss_mean"),
        (F.max("step") + 1).alias("steps"),
    )


def train_epoch_loss(scored: DataFrame) -> DataFrame:
    """``loss_rows`` (mean row loss) and ``loss_nominal`` (shard mean of loss sum over ``S*B``) per epoch."""
    train = scored.where(F.col("split") == "train")
    per_shard = shard_epoch_stats(train).withColumn(
        "nominal", F.col("loss_sum") / (F.col("steps") * F.col("batch_size"))
    )
    rows = train.groupBy("trial_id", "epoch").agg(F.avg("loss").alias("loss_rows"))
    nominal = per_shard.groupBy("trial_id", "epoch").agg(F.avg("nominal").alias("loss_nominal"))
    return rows.join(nominal, ["trial_id", "epoch"]).select("trial_id", "epoch", "loss_rows", "loss_nominal")


def validation_epoch_loss(scored: DataFrame) -> DataFrame:
    """``loss_nominal`` (shard mean of the mean of batch means) and ``loss_rows`` per epoch."""
    val = scored.where(F.col("split") == "val")
    batches = val.groupBy("trial_id", "epoch", "shard", "step").agg(F.avg("loss").alias("batch_loss"))
    shards = batches.groupBy("trial_id", "epoch", "shard").agg(F.avg("batch_loss").alias("shard_loss"))
    nominal = shards.groupBy("trial_id", "epoch").agg(F.avg("shard_loss").alias("loss_nominal"))
    rows = val.groupBy("trial_id", "epoch").agg(F.avg("loss").alias("loss_rows"))
    return nominal.join(rows, ["trial_id", "epoch"]).select("trial_id", "epoch", "loss_nominal", "loss_rows")


def epoch_accuracy(scored: DataFrame) -> DataFrame:
    """``accuracy_rows`` (correct over rows) and ``accuracy_nominal`` (shard mean of correct over ``S*B``)."""
    per_shard = shard_epoch_stats(scored).withColumn(
        "nominal", F.col("n_correct") / (F.col("steps") * F.col("batch_size"))
    )
    return per_shard.groupBy("trial_id", "epoch", "split").agg(
        (F.sum("n_correct") / F.sum("n")).alias("accuracy_rows"),
        F.avg("nominal").alias("accuracy_nominal"),
    )


def average_shard_metrics(scored: DataFrame, keys=("trial_id", "epoch", "split")) -> DataFrame:
    """Unweighted mean over the shards present of each shard's mean loss and accuracy."""
    per_shard = shard_epoch_stats(scored, (*keys, "shard")).withColumn("acc", F.col("n_correct") / F.col("n"))
    return per_shard.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_shards"),
        F.avg("loss_mean").alias("loss"),
        F.avg("acc").alias("accuracy"),
    )


def epoch_metric_history(scored: DataFrame) -> DataFrame:
    """Per (trial, epoch, split): rows scored, mean loss and accuracy."""
    return scored.groupBy("trial_id", "epoch", "split").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("loss").alias("loss"),
        F.avg(correct().cast("double")).alias("accuracy"),
    )


def confusion_counts(scored: DataFrame) -> DataFrame:
    """Per (trial, epoch, split), rows for each (true class, predicted class) pair that occurs."""
    return scored.groupBy("trial_id", "epoch", "split", "label_index", "prediction").agg(F.count(F.lit(1)).alias("n"))


def final_epoch_metrics(scored: DataFrame, split: str = "val") -> DataFrame:
    """Metrics of each trial's last epoch with rows of ``split``: the last, not the best."""
    per_epoch = (
        scored.where(F.col("split") == split)
        .groupBy("trial_id", "epoch")
        .agg(F.avg("loss").alias("loss"), F.avg(correct().cast("double")).alias("accuracy"))
    )
    last = per_epoch.groupBy("trial_id").agg(
        F.max_by(F.struct("epoch", "loss", "accuracy"), F.col("epoch")).alias("m")
    )
    return last.select("trial_id", "m.epoch", "m.loss", "m.accuracy")


def best_trial(final: DataFrame, trials: DataFrame) -> DataFrame:
    """Per study, the ``ok`` trial with the lowest non-NaN final loss; ties go to the lower trial_id."""
    eligible = final.join(trials.select("trial_id", "study", "lr", "status"), "trial_id").where(
        (F.col("status") == "ok") & ~F.isnan("loss") & F.col("loss").isNotNull()
    )
    best = eligible.groupBy("study").agg(
        F.min_by(F.struct("trial_id", "lr", "loss"), F.struct("loss", "trial_id")).alias("b")
    )
    return best.select("study", "b.trial_id", "b.lr", "b.loss")


def learning_rate_schedule(trials: DataFrame, decay_every: int = 7, decay: float = 0.1) -> DataFrame:
    """Per trial and epoch: ``lr * shards * decay^floor(epoch / decay_every)`` and ``batch_size * shards``."""
    exploded = trials.where(F.col("epochs") >= 1).select(
        "trial_id", "lr", "shards", "batch_size", F.explode(F.sequence(F.lit(0), F.col("epochs") - 1)).alias("epoch")
    )
    return exploded.select(
        "trial_id",
        F.col("epoch").cast("int"),
        (F.col("lr") * F.col("shards") * F.pow(F.lit(decay), F.floor(F.col("epoch") / decay_every))).alias("effective_lr"),
        (F.col("batch_size") * F.col("shards")).cast("int").alias("effective_batch"),
    )
