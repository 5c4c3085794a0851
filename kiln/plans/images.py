"""Jobs that decode the labelled photos and turn them into pixels, tensors and pooled features."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.operators import images as im
from kiln.operators import labels, splits
from kiln.operators.tensors import TensorField, attach
from kiln.plans import table_path
from kiln.sources import images as decoding
from kiln.sources.images import Decoder
from kiln.sources.labeled import scan_labeled_table
from kiln.sources.quarantine import write_quarantine

SIZE = 224
SHORT_SIDE = 256
CROP_SIZE = 16
EPOCHS = 5
CHW_FIELD = TensorField("features", "float32", (3, SIZE, SIZE), False)
HWC_FIELD = TensorField("features", "float32", (SIZE, SIZE, 3), False)


def photos(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_labeled_table(spark, table_path(tables_dir, "labeled_photos"))


def decode_rows(rows: DataFrame, kind: str = "photos", keep=("photo_id", "label"), decoder: Decoder | None = None) -> decoding.DecodedImages:
    """Decode photo files; those that do not decode go to a quarantine table (photo_id, path), whose path is returned too."""
    result = decoding.decode_images(rows, tuple(dict.fromkeys([*keep, "path"])), decoder=decoder)
    result.quarantine = write_quarantine(result.failed.select("photo_id", "path"), kind)
    return result


def decoded_photos(spark: SparkSession, tables_dir: str, decoder: Decoder | None = None, split: str | None = None) -> DataFrame:
    """Decodable rows, of one split if named, in the decoder's layout, ready for the fused image operators."""
    rows = photos(spark, tables_dir)
    if split:
        rows = splits.random_split(rows, "photo_id").where(F.col("split") == split).drop("split")
    return decode_rows(rows, decoder=decoder).raw


def _with_label_index(spark: SparkSession, tables_dir: str, df: DataFrame) -> DataFrame:
    return labels.encode_labels(df, labels.label_vocabulary(photos(spark, tables_dir)))


def decode_images(spark: SparkSession, tables_dir: str, decoder: Decoder | None = None) -> DataFrame:
    """RGB pixels of every decodable row."""
    return decode_rows(photos(spark, tables_dir), decoder=decoder).images.select("photo_id", "label", "height", "width", "channels", "data")


def decode_images_jpeg(spark: SparkSession, tables_dir: str, decoder: Decoder | None = None) -> DataFrame:
    """RGB pixels and channel means of every complete photo file from a camera, mostly JPEG."""
    files = spark.read.parquet(table_path(tables_dir, "camera_photos"))
    rows = decode_rows(files, "camera-photos", decoder=decoder).images

    @F.arrow_udf("array<double>")
    def channel_means(data: pa.Array) -> pa.Array:
        return pa.array([np.frombuffer(x.as_buffer(), np.uint8).reshape(-1, 3).mean(0) for x in data], pa.list_(pa.float64()))

    return rows.select("photo_id", "label", "height", "width", "data", channel_means("data").alias("channel_means"))


def validate_photo_content(spark: SparkSession, tables_dir: str, decoder: Decoder | None = None) -> DataFrame:
    """Rows whose content is not a decodable image, also written to a quarantine table."""
    failed = decoding.decode_images(photos(spark, tables_dir), keep=("photo_id", "path", "length"), decoder=decoder).failed
    write_quarantine(failed, "photos")
    return failed


def resize_exact(spark: SparkSession, tables_dir: str, decoder: Decoder | None = None) -> DataFrame:
    """Every decodable photo resized to 224 x 224, aspect ratio ignored (bicubic)."""
    return im.transform_images(decoded_photos(spark, tables_dir, decoder), [("resize", SIZE, SIZE, "bicubic")])


def resize_short_side(spark: SparkSession, tables_dir: str, decoder: Decoder | None = None) -> DataFrame:
    """Every decodable photo scaled so its short side is 256 (bilinear)."""
    return im.transform_images(decoded_photos(spark, tables_dir, decoder), [("short_side", SHORT_SIDE, "bilinear")])


def center_crop(spark: SparkSession, tables_dir: str, decoder: Decoder | None = None) -> DataFrame:
    """The central 16 x 16 window of every decodable photo, black-padded when smaller."""
    return im.transform_images(decoded_photos(spark, tables_dir, decoder), [("center_crop", CROP_SIZE)])


def random_crop_boxes(spark: SparkSession, tables_dir: str, decoder: Decoder | None = None) -> DataFrame:
    """The keyed crop box of every training photo for each of five epochs (reads only sizes)."""
    train = decoded_photos(spark, tables_dir, decoder, "train").select("photo_id", "height", "width")
    train = train.select("photo_id", F.explode(im.augmentation_draws(EPOCHS)).alias("draw"))
    return train.select("photo_id", "draw.*").drop("flipped")


def random_resized_crop(spark: SparkSession, tables_dir: str, decoder: Decoder | None = None) -> DataFrame:
    """Each training photo's keyed box for each epoch, resized to 224 x 224 (bilinear)."""
    return im.transform_images(augmented_photos(spark, tables_dir, EPOCHS, decoder), TRAIN_CHW_STEPS[:2], keep=("photo_id", "epoch"), each="draws")


def random_horizontal_flip(spark: SparkSession, tables_dir: str, decoder: Decoder | None = None) -> DataFrame:
    """Training photos mirrored left to right where ``u('flip', id, epoch) < 0.5``, five epochs."""
    train = augmented_photos(spark, tables_dir, EPOCHS, decoder)
    return im.transform_images(train, TRAIN_CHW_STEPS[2:], keep=("photo_id", "epoch", "flipped"), each="draws")


def to_chw_tensor(spark: SparkSession, tables_dir: str, decoder: Decoder | None = None) -> DataFrame:
    """Channel-first float tensors ``p / 255`` of every decodable photo."""
    return im.transform_images(decoded_photos(spark, tables_dir, decoder), [], ("chw", (0.0, 0.0, 0.0), (1.0, 1.0, 1.0)))


def normalize_channels(spark: SparkSession, tables_dir: str, decoder: Decoder | None = None) -> DataFrame:
    """Channel-first tensors normalized per channel with the fixed mean and deviation."""
    return im.transform_images(decoded_photos(spark, tables_dir, decoder), [], ("chw", im.CHW_MEAN, im.CHW_STD))


def to_hwc_tensor(spark: SparkSession, tables_dir: str, decoder: Decoder | None = None) -> DataFrame:
    """Channel-last float tensors keeping the 0 to 255 range."""
    return im.transform_images(decoded_photos(spark, tables_dir, decoder), [], ("hwc", 1.0, 0.0))


def scale_symmetric(spark: SparkSession, tables_dir: str, decoder: Decoder | None = None) -> DataFrame:
    """Channel-last float tensors ``p / 127.5 - 1``."""
    return im.transform_images(decoded_photos(spark, tables_dir, decoder), [], ("hwc", *im.SYMMETRIC))


def global_average_pool(spark: SparkSession, tables_dir: str, decoder: Decoder | None = None) -> DataFrame:
    """Per channel, the mean of ``p / 127.5 - 1`` over all pixels: the stand-in frozen features."""
    return im.transform_images(decoded_photos(spark, tables_dir, decoder), [], ("pool", im.SYMMETRIC_POOL), keep=("photo_id", "label"))


TRAIN_CHW_STEPS = [
    ("crop", "crop_top", "crop_left", "crop_height", "crop_width"),
    ("resize", SIZE, SIZE, "bilinear"),
    ("flip", "flipped"),
]
VAL_CHW_STEPS = [("short_side", SHORT_SIDE, "bilinear"), ("center_crop", SIZE)]
HWC_STEPS = [("resize", SIZE, SIZE, "bicubic")]


def augmented_photos(spark: SparkSession, tables_dir: str, epochs: int, decoder: Decoder | None = None) -> DataFrame:
    """Training photos, each once, with the crop box and flip of every epoch in ``draws``."""
    return decoded_photos(spark, tables_dir, decoder, "train").withColumn("draws", im.augmentation_draws(epochs))


def preprocess_chw_train(spark: SparkSession, tables_dir: str, decoder: Decoder | None = None) -> DataFrame:
    """Augmented, normalized channel-first 224 x 224 tensors of the training photos, epoch 0."""
    train = _with_label_index(spark, tables_dir, augmented_photos(spark, tables_dir, 1, decoder))
    out = im.transform_images(train, TRAIN_CHW_STEPS, ("chw", im.CHW_MEAN, im.CHW_STD), ("photo_id", "epoch", "label_index"), "draws")
    return attach(out.select("photo_id", "epoch", "features", "label_index"), CHW_FIELD)


def preprocess_chw_val(spark: SparkSession, tables_dir: str, decoder: Decoder | None = None) -> DataFrame:
    """Resized, center-cropped, normalized channel-first 224 x 224 tensors of the validation photos."""
    val = _with_label_index(spark, tables_dir, decoded_photos(spark, tables_dir, decoder, "val"))
    out = im.transform_images(val, VAL_CHW_STEPS, ("chw", im.CHW_MEAN, im.CHW_STD), keep=("photo_id", "label_index"))
    return attach(out.select("photo_id", "features", "label_index"), CHW_FIELD)


def preprocess_hwc(spark: SparkSession, tables_dir: str, decoder: Decoder | None = None) -> DataFrame:
    """Channel-last 224 x 224 tensors in -1 to 1 of the photos of both splits."""
    rows = _with_label_index(spark, tables_dir, decoded_photos(spark, tables_dir, decoder))
    out = im.transform_images(rows, HWC_STEPS, ("hwc", *im.SYMMETRIC), keep=("photo_id", "label_index"))
    return attach(out.select("photo_id", "features", "label_index"), HWC_FIELD)
