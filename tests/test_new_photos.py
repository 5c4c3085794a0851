"""Photo jobs with a decoder, a frozen model and a learning rate of the caller's own."""

import numpy as np
import pytest

from kiln.operators import training
from kiln.operators.images import FrozenModel
from kiln.operators.scoring import load_head
from kiln.plans import images, new_photos, transfer

SCHEMA = "photo_id bigint, label string, path string, content binary"


def one_colour(content):
    """Made-up files for these tests: three bytes that are the colour of a 4 x 4 photo."""
    return np.full((4, 4, 3), np.frombuffer(content, np.uint8)) if len(content) == 3 else None


def mean_colour():
    return lambda photos: photos.mean((1, 2)) / 255


def photos(spark, first, n):
    rows = []
    for i in range(first, first + n):
        colour = bytes([200 + i % 50, 10, 10]) if i % 2 else bytes([10, 10, 200 + i % 50])
        rows.append((i, "rose" if i % 2 else "iris", f"/{i}", bytearray(colour)))
    return spark.createDataFrame(rows + rows[:1], SCHEMA)


def test_new_photos_get_the_label_of_their_colour(spark, scratch):
    bad = spark.createDataFrame([(-1, "iris", "/empty", bytearray()), (-2, "iris", "/none", None), (-3, "iris", "/text", bytearray(b"text"))], SCHEMA)
    known, new = photos(spark, 0, 80), photos(spark, 1000, 20)
    out = new_photos.label_new_photos(known.union(bad), new.union(bad), one_colour, FrozenModel(mean_colour, 3), lr=0.5)
    rows = out.photos.collect()
    assert sorted(r.photo_id for r in rows) == sorted([1000, *range(1000, 1020)])
    assert all(r.predicted_label == r.label and 0.5 < r.probability <= 1 for r in rows)
    for path in out.refused:
        assert sorted(r.photo_id for r in spark.read.parquet(path).collect()) == [-3, -2, -1]
    head = load_head(spark, out.head, 0)
    assert head.labels == ["iris", "rose"] and head.dim == 3
    colour = {r.photo_id: np.array(list(r.content)) / 255 for r in new.collect()}
    for r in rows:
        z = head.weights @ colour[r.photo_id] + head.bias
        assert r.probability == pytest.approx(np.exp(z.max()) / np.exp(z).sum())


def test_a_model_must_give_its_stated_size(spark, scratch):
    decoded = images.decode_rows(photos(spark, 0, 3), decoder=one_colour).raw
    with pytest.raises(Exception, match="the model gave"):
        transfer.model_features(decoded, FrozenModel(mean_colour, 5)).collect()


def test_camera_photos_are_labelled(spark, scratch, data_root):
    tables = str(data_root / "sf0.01")
    rows = new_photos.classify_new_photos(spark, tables).collect()
    assert sorted(r.photo_id for r in rows) == sorted(r.photo_id for r in images.decode_images_jpeg(spark, tables).select("photo_id").collect())
    labels = {r.label for r in images.photos(spark, tables).select("label").distinct().collect()}
    assert all(r.predicted_label in labels and 1 / len(labels) <= r.probability <= 1 for r in rows)


def test_only_validation_photos_are_decoded_for_validation(spark, scratch, data_root):
    rows = images.preprocess_chw_val(spark, str(data_root / "sf0.01")).count()
    staged = spark.read.parquet(f"{scratch}/kiln-images-*/manifest")
    refused = spark.read.parquet(f"{scratch}/kiln-quarantine-photos-*")
    assert 0 < rows and staged.count() == rows + refused.count() < images.photos(spark, str(data_root / "sf0.01")).count() / 4


def test_first_draws_are_those_of_the_whole_feed(spark, scratch):
    rows = spark.range(500).selectExpr("id as photo_id", "cast(id % 3 as int) as label_index", "array(id / 500, id % 7) as features")
    weights = np.random.default_rng(1).normal(size=(1, 3, 3))
    few, all_rows = training.first_draws(rows, 2, 64), training.store_feed(rows, 2)
    assert few.blocks.map(lambda block: len(block.labels) // 8).sum() == 128 and few.sizes == all_rows.sizes
    for step in (0, 1):
        a, b = (training.step_gradient(feed, weights, step, 32)[0] for feed in (few, all_rows))
        assert np.allclose(a, b)
