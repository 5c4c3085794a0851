"""Jobs that shape examples for a trainer: declared tensor fields, output order, pairs, transforms."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from kiln.operators import features as fx
from kiln.operators import images as im
from kiln.operators import labels, tensors
from kiln.operators.tensors import TensorField
from kiln.plans import images as photo_jobs
from kiln.plans import table_path
from kiln.sources.images import Decoder
from kiln.sources.quarantine import write_quarantine

FEATURES = TensorField("features", "float32", (64,), False)
LABEL_INDEX = TensorField("label_index", "int32", (), False)


def _encoded_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    feats = spark.read.parquet(table_path(tables_dir, "photo_features")).select("photo_id", "label", "features")
    return labels.encode_labels(feats, labels.label_vocabulary(feats))


def declare_tensor_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose features hold exactly 64 floats, with shape metadata; the others are quarantined."""
    rows = _encoded_features(spark, tables_dir).select("photo_id", "features", "label_index")
    good, bad = tensors.declare_tensor_fields(rows, [FEATURES, LABEL_INDEX])
    write_quarantine(bad, "tensor-fields")
    return good


def select_output_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """features then label_index, with the consumed photo_id and label dropped."""
    return tensors.select_output_fields(_encoded_features(spark, tables_dir), ["photo_id", "label"], ["features", "label_index"])


def feature_label_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """photo_id with an (input, target) pair per example."""
    return tensors.feature_label_pairs(_encoded_features(spark, tables_dir))


def byte_histogram(pdf: pd.DataFrame) -> pd.DataFrame:
    """A batch transform: each file's byte count and how often each byte value occurs in all of it."""
    out = pdf.copy()
    out["n_bytes"] = pdf["content"].map(len).astype("int64")
    out["histogram"] = pdf["content"].map(lambda b: np.bincount(np.frombuffer(b, np.uint8), minlength=256).astype(np.int64))
    return out


def transform_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The byte-histogram transform over whole files, with declared fields; an empty file has only zeros."""
    photos = photo_jobs.photos(spark, tables_dir).select("photo_id", "label", "content")
    edits = [TensorField("n_bytes", "int64", (), False), TensorField("histogram", "int64", (256,), False)]
    good, bad = tensors.transform_batches(photos, byte_histogram, edits, ["photo_id", "label", "n_bytes", "histogram"], id_col="photo_id")
    write_quarantine(bad, "transform")
    return good


def extract_features(spark: SparkSession, tables_dir: str, decoder: Decoder | None = None, model: im.FrozenModel = fx.QUADRANT_MEANS) -> DataFrame:
    """A frozen model's output for each photo: quadrant means of normalized tensors, unless the caller brings another.

    Photos are resized to 256 on the short side and center-cropped to 224, as for validation. The model runs where they
    are, so no tensor leaves its task.
    """
    decoded = photo_jobs.decoded_photos(spark, tables_dir, decoder)
    return im.transform_images(decoded, photo_jobs.VAL_CHW_STEPS, ("model", model), keep=("photo_id",))
