"""Labels for newly uploaded photos, from a head trained on a frozen model of the caller's own."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.operators import scoring
from kiln.operators.images import FrozenModel
from kiln.plans import images as photo_jobs
from kiln.plans import table_path, transfer
from kiln.sources.images import Decoder

RATE = 0.01


def _cell_means():
    def predict(images: np.ndarray) -> np.ndarray:
        n, height, width, _ = images.shape
        cells = images.reshape(n, 2, height // 2, 4, width // 4, 3)
        return cells.mean((2, 4)).reshape(n, -1) / 127.5 - 1

    return predict


#: A small model to start with: the mean colour of each of 2 x 4 cells, from -1 to 1.
CELL_MEANS = FrozenModel(_cell_means, 24)


@dataclass
class LabelledPhotos:
    """New photos with their predicted labels, the saved head, and where refused files of both tables are listed."""

    photos: DataFrame
    head: str
    refused: tuple[str, str]


def label_new_photos(
    known: DataFrame, new: DataFrame, decoder: Decoder | None = None, model: FrozenModel = CELL_MEANS, lr: float = RATE
) -> LabelledPhotos:
    """Train a head on ``known`` photos, save it, and label ``new`` ones with the head as loaded again.

    Both tables hold photo_id, label, path and content. The head learns from nine tenths of the photos that
    decode; fewer than one batch of them is an error. ``photos`` has one row for each new photo that decodes:
    photo_id, its own label (never used), predicted_label and its probability.
    """
    spark = known.sparkSession
    old_photos = photo_jobs.decode_rows(known, decoder=decoder)
    rows, labels = transfer.labelled_features(known, transfer.model_features(old_photos.raw, model))
    result = transfer.train_on_cache(spark, transfer.cached_features(rows), labels, 1, lrs=[lr], dim=model.size)
    path = result.store_weights(spark)

    head = scoring.load_head(spark, path, 0)
    new_photos = photo_jobs.decode_rows(new, "camera-photos", decoder=decoder)
    scored = scoring.score_rows(transfer.model_features(new_photos.raw, model), head, label_index_col=None, keep=("photo_id", "label"), logits=True)
    largest = F.array_max("logits")
    total = F.aggregate("logits", F.lit(0.0), lambda x, logit: x + F.exp(logit - largest))
    names = head.vocabulary(spark).select(F.col("label").alias("predicted_label"), F.col("label_index").alias("prediction"))
    out = scored.withColumn("probability", 1 / total).join(F.broadcast(names), "prediction")
    return LabelledPhotos(out.select("photo_id", "label", "predicted_label", "probability"), path, (old_photos.quarantine, new_photos.quarantine))


def classify_new_photos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted label and its probability for every photo from a camera that decodes."""
    new = spark.read.parquet(table_path(tables_dir, "camera_photos"))
    return label_new_photos(photo_jobs.photos(spark, tables_dir), new).photos
