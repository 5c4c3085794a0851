"""Jobs over the per-row scores that tuning trials logged (``step_scores``, ``tuning_trials``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.operators import metrics
from kiln.plans import table_path


def _scored(spark: SparkSession, tables_dir: str, cols=("batch_size",)) -> DataFrame:
    scores = spark.read.parquet(table_path(tables_dir, "step_scores")).select(*metrics.SCORE_COLUMNS)
    trials = spark.read.parquet(table_path(tables_dir, "tuning_trials"))
    return metrics.with_trials(scores, trials, cols)


def _trials(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "tuning_trials"))


def train_epoch_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training loss per trial and epoch, nominal and per row."""
    return metrics.train_epoch_loss(_scored(spark, tables_dir))


def validation_epoch_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation loss per trial and epoch, mean of batch means and per row."""
    return metrics.validation_epoch_loss(_scored(spark, tables_dir))


def epoch_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy per trial, epoch and split, nominal and per row."""
    return metrics.epoch_accuracy(_scored(spark, tables_dir))


def average_shard_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unweighted shard means of loss and accuracy, as a distributed run reduces them."""
    return metrics.average_shard_metrics(_scored(spark, tables_dir, ()))


def final_epoch_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation metrics of each trial's last logged epoch."""
    return metrics.final_epoch_metrics(_scored(spark, tables_dir, ()))


def best_trial(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per study, the successful trial with the lowest final validation loss."""
    final = metrics.final_epoch_metrics(_scored(spark, tables_dir, ()))
    return metrics.best_trial(final, _trials(spark, tables_dir))


def epoch_metric_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, loss and accuracy per trial, epoch and split."""
    return metrics.epoch_metric_history(_scored(spark, tables_dir, ()))


def learning_rate_schedule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Effective rate and batch per trial and epoch under worker scaling and step decay."""
    return metrics.learning_rate_schedule(_trials(spark, tables_dir))


def confusion_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confusion counts (true class, predicted class) per trial, epoch and split."""
    return metrics.confusion_counts(_scored(spark, tables_dir, ()))


def misclassified_photos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Photos that finished trials get wrong in their last validation, most useful for checking labels.

    Logged rows that repeat count once. ``n_trials`` scored the photo, ``n_wrong`` of them wrongly at least once, and
    ``loss`` is the mean over all its rows.
    """
    done = _trials(spark, tables_dir).where("status = 'ok'").select("trial_id")
    scores = spark.read.parquet(table_path(tables_dir, "step_scores")).where("split = 'val'").join(done, "trial_id", "left_semi")
    last = scores.groupBy("trial_id").agg(F.max("epoch").alias("epoch"))
    scores = scores.join(last, ["trial_id", "epoch"], "left_semi").distinct()
    wrong = F.col("prediction") != F.col("label_index")
    photos = scores.groupBy("photo_id", "trial_id").agg(F.max(wrong).alias("wrong"), F.sum("loss").alias("loss"), F.count("*").alias("n"))
    photos = photos.groupBy("photo_id").agg(
        F.count("*").alias("n_trials"), F.count_if("wrong").alias("n_wrong"), (F.sum("loss") / F.sum("n")).alias("loss")
    ).where("n_wrong > 0")
    files = spark.read.parquet(table_path(tables_dir, "labeled_photos")).select("photo_id", "path", "label")
    files = files.join(photos, "photo_id", "left_semi").dropDuplicates(["photo_id"])
    return photos.join(files, "photo_id", "left").select("photo_id", "path", "label", "n_trials", "n_wrong", "loss")
