"""Pixel and tensor values of the photo jobs, against a plain and slow version of every step."""

import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from kiln.operators.images import FrozenModel
from kiln.operators.scoring import load_head
from kiln.plans import images, tensors, transfer
from tests.reference_loop import train, u

MEAN, STD = np.array([0.485, 0.456, 0.406]), np.array([0.229, 0.224, 0.225])


def decoder(content):
    """Made-up files for these tests: two bytes of height and width, then RGB bytes."""
    return np.frombuffer(content, np.uint8, offset=2).reshape(content[0], content[1], 3) if content else None


def _tables(spark, scratch, photos):
    rows = [(i, f"/{i}", len(c), bytearray(c), label) for i, label, c in photos]
    df = spark.createDataFrame(rows, "photo_id bigint, path string, length bigint, content binary, label string")
    df.withColumn("modified_at", F.lit("2024-05-01").cast("timestamp")).write.parquet(f"{scratch}/labeled_photos.parquet")
    return scratch


def _encoded(img):
    return bytes(img.shape[:2]) + img.tobytes()


@pytest.fixture()
def photos(spark, scratch):
    rng = np.random.default_rng(3)
    made = {}
    for i in range(24):
        h, w = rng.integers(20, 60, 2)
        y, x = np.mgrid[:h, :w]
        waves = [np.sin(x / rng.uniform(4, 9) + y / rng.uniform(4, 9) + c) for c in range(3)]
        made[i] = (127 + 110 * np.stack(waves, 2)).astype(np.uint8)
    return made, _tables(spark, scratch, [(i, "ab"[i % 2], _encoded(x)) for i, x in made.items()])


def _weights(n_in, n_out, kind):
    """Dense filter weights: a triangle or a cubic around each output pixel's centre, wider when shrinking."""
    scale = max(n_in / n_out, 1)
    out = np.zeros((n_out, n_in))
    for o in range(n_out):
        d = np.abs((np.arange(n_in) + 0.5 - (o + 0.5) * n_in / n_out) / scale)
        if kind == "bilinear":
            out[o] = np.maximum(0, 1 - d)
        else:
            out[o] = np.where(d < 1, 1.5 * d**3 - 2.5 * d**2 + 1, np.where(d < 2, -0.5 * d**3 + 2.5 * d**2 - 4 * d + 2, 0))
        out[o] /= out[o].sum()
    return out


def _resized(img, height, width, kind="bilinear"):
    rows = np.einsum("oi,iwc->owc", _weights(img.shape[0], height, kind), img.astype(float))
    return np.clip(np.einsum("oi,hic->hoc", _weights(img.shape[1], width, kind), rows), 0, 255)


def _box(i, epoch, height, width):
    for k in range(10):
        v = [u("crop", i, epoch, k, j) for j in range(4)]
        area, ratio = height * width * (0.08 + 0.92 * v[0]), math.exp(math.log(3 / 4) + math.log(16 / 9) * v[1])
        w, h = round(math.sqrt(area * ratio)), round(math.sqrt(area / ratio))
        if 0 < w <= width and 0 < h <= height:
            return int(v[2] * (height - h + 1)), int(v[3] * (width - w + 1)), h, w
    raise AssertionError("no box fits")


def _augmented(img, i, epoch, flip=True):
    top, left, h, w = _box(i, epoch, *img.shape[:2])
    out = _resized(img[top : top + h, left : left + w], 224, 224)
    return out[:, ::-1] if flip and u("flip", i, epoch) < 0.5 else out


def _validation(img):
    h, w = img.shape[:2]
    size = (256, 256 * w // h) if h < w else (256 * h // w, 256)
    out = _resized(img, *size)
    top, left = (round((s - 224) / 2) for s in size)
    return out[top : top + 224, left : left + 224]


def _pixels(row):
    return np.frombuffer(row.data, np.uint8).reshape(row.height, row.width, 3).astype(float)


def _levels(row):
    """Pixel levels behind a normalized channel-first tensor."""
    return (np.array(row.features).reshape(3, 224, 224).transpose(1, 2, 0) * STD + MEAN) * 255


def test_resized_and_cropped_pixels(spark, photos):
    made, tables = photos
    for r in images.resize_short_side(spark, tables, decoder).collect():
        h, w = made[r.photo_id].shape[:2]
        assert (r.height, r.width) == ((256, 256 * w // h) if h <= w else (256 * h // w, 256))
        assert np.abs(_pixels(r) - _resized(made[r.photo_id], r.height, r.width)).max() <= 1
    crops = images.random_resized_crop(spark, tables, decoder).collect()
    assert sorted((r.photo_id, r.epoch) for r in crops) == [(i, e) for i in made if u("split", i) < 0.9 for e in range(5)]
    assert all(np.abs(_pixels(r) - _augmented(made[r.photo_id], r.photo_id, r.epoch, False)).max() <= 1 for r in crops)


def test_tensor_values(spark, photos):
    made, tables = photos
    for r in images.normalize_channels(spark, tables, decoder).collect():
        want = ((made[r.photo_id] / 255 - MEAN) / STD).transpose(2, 0, 1)
        assert np.allclose(r.features, want.reshape(-1), atol=1e-5)
    for r in images.to_hwc_tensor(spark, tables, decoder).collect():
        assert (np.array(r.features) == made[r.photo_id].reshape(-1)).all()


def test_preprocessed_tensors(spark, photos):
    made, tables = photos
    rows = images.preprocess_chw_train(spark, tables, decoder).collect()
    assert sorted(r.photo_id for r in rows) == [i for i in made if u("split", i) < 0.9]
    assert all(r.label_index == r.photo_id % 2 and np.abs(_levels(r) - _augmented(made[r.photo_id], r.photo_id, 0)).max() <= 1 for r in rows)
    rows = images.preprocess_chw_val(spark, tables, decoder).collect()
    assert sorted(r.photo_id for r in rows) == [i for i in made if u("split", i) >= 0.9]
    assert all(np.abs(_levels(r) - _validation(made[r.photo_id])).max() <= 1 for r in rows)
    for r in images.preprocess_hwc(spark, tables, decoder).collect():
        want = _resized(made[r.photo_id], 224, 224, "bicubic")
        # Both passes of the filter round, and its negative weights add to the first one's error.
        assert np.abs((np.array(r.features).reshape(224, 224, 3) + 1) * 127.5 - want).max() <= 1.25
    for r in tensors.extract_features(spark, tables, decoder).collect():
        x = ((_validation(made[r.photo_id]) / 255 - MEAN) / STD).transpose(2, 0, 1)
        want = [x[c, a : a + 112, b : b + 112].mean() for c in range(3) for a in (0, 112) for b in (0, 112)]
        assert np.allclose(r.features, want, atol=0.01)


def test_the_best_rate_trains_the_final_head(spark, scratch):
    # Photos of one colour look the same after any crop and flip, so a plain loop over their colours gives the same heads.
    def colour(i):
        return np.frombuffer(hashlib.md5(str(i).encode()).digest()[:3], np.uint8) // 2 + np.array([0, 0, 100 * (i % 2)], np.uint8)

    tables = _tables(spark, scratch, [(i, "ab"[i % 2], _encoded(np.full((6, 6, 3), colour(i), np.uint8))) for i in range(150)])
    model = FrozenModel(lambda: lambda x: x.mean((2, 3), dtype=np.float64), 3, (tuple(MEAN), tuple(STD)))
    fitted = transfer.fit_best_on_augmented(spark, tables, decoder, model)

    ids = {"train": [i for i in range(150) if u("split", i) < 0.9], "val": [i for i in range(150) if u("split", i) >= 0.9]}
    data = []
    for split in ("train", "val"):
        x = np.array([((colour(i) / 255 - MEAN) / STD).astype(np.float32) for i in ids[split]], np.float64)
        data += [np.array(ids[split]), x, np.array(ids[split]) % 2]
    rates = [math.exp(-10 + 6 * u("lr", t)) for t in (0, 1)]
    losses = [[r for r in train(*data, 2, lr=lr)[0] if r[:2] == (4, "val")][0][2] for lr in rates]
    trials = sorted(fitted.trials.collect())
    assert np.allclose([r.loss for r in trials], losses, rtol=1e-5) and [r.best for r in trials] == [x == min(losses) for x in losses]
    best = rates[int(np.argmin(losses))]
    _, want = train(*data, 2, lr=best, shards=2)
    assert fitted.lr == pytest.approx(best)
    saved = load_head(spark, fitted.head, 0)
    assert np.allclose(saved.packed(), want, atol=2e-3 * np.abs(want).max()) and saved.labels == ["a", "b"]
