"""Image kernels (laws that hold bit for bit), decoding of made-up files, and image jobs."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kiln.operators import images as im
from kiln.plans import images as jobs
from kiln.session import setting
from kiln.sources.images import decode_images
from tests.pngs import png

sizes = st.integers(min_value=1, max_value=40)
filters = st.sampled_from(["nearest", "bilinear", "bicubic"])


def _img(rng, h, w):
    return rng.integers(0, 256, size=(h, w, 3), dtype=np.uint8)


@settings(max_examples=60, deadline=None)
@given(sizes, sizes, sizes, sizes, filters, st.integers(0, 255))
def test_constant_image_stays_constant(h, w, oh, ow, kind, c):
    img = np.full((h, w, 3), c, dtype=np.uint8)
    out = im.resize(img, oh, ow, kind)
    assert out.shape == (oh, ow, 3) and (out == c).all()


@settings(max_examples=60, deadline=None)
@given(sizes, sizes, sizes, sizes, st.sampled_from(["bilinear", "bicubic"]), st.integers(0, 2**32 - 1))
def test_flipping_input_flips_output(h, w, oh, ow, kind, seed):
    img = _img(np.random.default_rng(seed), h, w)
    assert (im.resize(img[:, ::-1], oh, ow, kind) == im.resize(img, oh, ow, kind)[:, ::-1]).all()


@pytest.mark.parametrize("kind", ["nearest", "bilinear", "bicubic"])
def test_same_size_is_identity(kind):
    img = _img(np.random.default_rng(1), 224, 224)
    assert (im.resize(img, 224, 224, kind) == img).all()
    w = im.resize_weights(17, 17, kind)
    assert (w == np.eye(17, dtype=np.int64) * im.WEIGHT_ONE).all()


def test_weights_sum_to_one_and_mirror():
    for n_in, n_out in [(20, 224), (360, 224), (75, 256), (7, 3)]:
        w = im.resize_weights(n_in, n_out, "bicubic")
        assert (w.sum(axis=1) == im.WEIGHT_ONE).all()
        assert (w == w[::-1, ::-1]).all()


def test_weights_are_those_of_each_row_alone():
    for n, size, kind in [(50, 224, "bicubic"), (7, 5, "bilinear"), (300, 31, "bicubic"), (1, 9, "bilinear")]:
        kernel, _ = im.FILTERS[kind]
        scale = n / size
        for i, row in enumerate(im.resize_weights(n, size, kind)[: size // 2]):
            f = kernel((np.arange(n) + 0.5 - (i + 0.5) * scale) / max(scale, 1.0))
            want = np.round(f / f.sum() * im.WEIGHT_ONE).astype(int)
            want[np.argmax(want)] += im.WEIGHT_ONE - want.sum()
            assert (row == want).all()


@pytest.mark.parametrize("kind", ["bilinear", "bicubic"])
def test_resizing_sums_are_exact_in_half_the_memory(kind):
    for size, out in ((1, 5), (50, 224), (700, 224), (333, 16)):
        weights, x = im.resize_weights(size, out, kind), np.random.default_rng(size).choice(np.array([0, 1, 254, 255], np.uint8), (size, 3, 3))
        sums = (weights @ x.reshape(size, -1).astype(np.int64) + im.WEIGHT_ONE // 2) // im.WEIGHT_ONE
        assert (im._apply(weights, x).reshape(out, -1) == np.clip(sums, 0, 255)).all()
        assert (np.abs(weights).sum(1) * 255 + im.WEIGHT_ONE < 1 << 24).all()


def test_pooling_adds_every_pixel():
    img = np.random.default_rng(5).integers(0, 256, (31, 17, 3)).astype(np.uint8)
    for own in (img, img[:, ::-1], img[4:9, 2:11]):
        assert np.allclose(im.pooled(own, [(1.0, 0.0)] * 3), own.astype(float).mean((0, 1)), rtol=1e-12)


def test_every_level_is_scaled_as_in_float64():
    img = np.random.default_rng(4).integers(0, 256, (40, 60, 3)).astype(np.uint8)[:, ::-1]
    mean, std = np.array(im.CHW_MEAN), np.array(im.CHW_STD)
    first = im.channel_first(img, im.CHW_MEAN, im.CHW_STD)
    assert first.dtype == np.float32 and (first == ((img / 255.0 - mean) / std).astype(np.float32).transpose(2, 0, 1)).all()
    last = im.channel_last(img, *im.SYMMETRIC)
    assert last.dtype == np.float32 and (last == (img.astype(float) * im.SYMMETRIC[0] + im.SYMMETRIC[1]).astype(np.float32)).all()


def test_a_crop_box_draws_each_number_once(spark):
    # One expression hashes a key for each of a try's four numbers, and for nothing else.
    assert str(im.crop_box()).count("md5") == 4
    assert str(im.augmentation_draws(5)).count("md5") == 5  # and one for the flip


def test_short_side_sizes():
    assert im.short_side_size(20, 75, 256) == (256, 960)
    assert im.short_side_size(75, 20, 256) == (960, 256)
    assert im.short_side_size(50, 50, 256) == (256, 256)
    assert im.short_side_size(256, 300, 256) == (256, 300)


def test_center_crop_odd_margin_rounds_half_to_even_and_pads():
    img = np.arange(5 * 8 * 3, dtype=np.uint8).reshape(5, 8, 3)
    out = im.center_crop(img, 3)
    # top = round(1.0) = 1, left = round(2.5) = 2 (half to even)
    assert (out == img[1:4, 2:5]).all()
    small = np.full((2, 3, 3), 9, dtype=np.uint8)
    padded = im.center_crop(small, 4)
    assert padded.shape == (4, 4, 3)
    assert (padded[1:3, 0:3] == 9).all() and padded[0].sum() == 0 and padded[:, 3].sum() == 0


def test_normalization_constants():
    zero = np.zeros((1, 1, 3), np.uint8)
    full = np.full((1, 1, 3), 255, np.uint8)
    assert np.allclose(im.channel_first(zero, im.CHW_MEAN, im.CHW_STD).reshape(-1), [-2.117904, -2.035714, -1.804444], atol=1e-6)
    assert np.allclose(im.channel_first(full, im.CHW_MEAN, im.CHW_STD).reshape(-1), [2.248908, 2.428571, 2.640000], atol=1e-6)
    assert im.channel_last(zero, *im.SYMMETRIC).min() == -1.0 and im.channel_last(full, *im.SYMMETRIC).max() == 1.0


def test_pool_of_grey_gives_equal_channels():
    img = np.repeat(np.random.default_rng(3).integers(0, 256, (9, 7, 1), dtype=np.uint8), 3, axis=2)
    f = im.pooled(img, im.SYMMETRIC_POOL)
    assert f[0] == f[1] == f[2] and -1 <= f[0] <= 1


def _decode(spark, contents):
    df = spark.createDataFrame([(i, c, "x") for i, c in enumerate(contents)], "photo_id bigint, content binary, label string")
    result = decode_images(df, keep=("photo_id",))
    return {r.photo_id: r for r in result.images.collect()}, sorted(r.photo_id for r in result.failed.collect())


def test_decode_converts_to_rgb(spark, scratch):
    rgb = png(2, 1, [10, 20, 30, 40, 50, 60], 2)
    grey = png(2, 1, [10, 200], 0)
    rgba = png(1, 1, [10, 20, 30, 40], 6)
    # Made up for the test: bytes that are no image, and a PNG cut short.
    junk = b"<html>not an image</html>"
    cut = rgb[: len(rgb) - 20]
    ok, failed = _decode(spark, [rgb, grey, rgba, junk, cut, b""])
    assert bytes(ok[0].data) == bytes([10, 20, 30, 40, 50, 60]) and (ok[0].height, ok[0].width) == (1, 2)
    assert bytes(ok[1].data) == bytes([10, 10, 10, 200, 200, 200])
    assert bytes(ok[2].data) == bytes([10, 20, 30]) and ok[2].channels == 3
    assert failed == [3, 4, 5]


def test_files_are_read_without_code_for_each_and_the_session_keeps_its_settings(spark, scratch, monkeypatch):
    seen, name = [], "spark.sql.codegen.factoryMode"
    before = spark.conf.get(name, None)

    def watched(session, key, value):
        seen.append((key, value))
        return setting(session, key, value)

    monkeypatch.setattr("kiln.sources.images.setting", watched)
    rows = [(i, "x", png(3, 2, [i] * 18, 2)) for i in range(3)]
    found = decode_images(spark.createDataFrame(rows, "photo_id long, label string, content binary")).images.collect()
    assert {r.photo_id: bytes(r.data) for r in found} == {i: bytes([i] * 18) for i in range(3)}
    assert seen == [(name, "NO_CODEGEN")] and spark.conf.get(name, None) == before


def test_decode_jpeg_keeps_size(spark, scratch):
    jvm = spark.sparkContext._jvm
    image = jvm.java.awt.image.BufferedImage(16, 8, 1)
    for x in range(16):
        for y in range(8):
            image.setRGB(x, y, (100 << 16) | (150 << 8) | 200)
    out = jvm.java.io.ByteArrayOutputStream()
    jvm.javax.imageio.ImageIO.write(image, "jpg", out)
    ok, failed = _decode(spark, [bytes(out.toByteArray())])
    r = ok[0]
    assert (r.height, r.width) == (8, 16) and not failed
    px = np.frombuffer(r.data, np.uint8).reshape(8, 16, 3).astype(int)
    assert np.abs(px - np.array([100, 150, 200])).max() <= 8


def test_decoded_and_quarantined_cover_every_row(spark, data_root):
    tables = str(data_root / "sf0.01")
    decoded = jobs.decode_images(spark, tables).count()
    failed = jobs.validate_photo_content(spark, tables).count()
    assert decoded + failed == jobs.photos(spark, tables).count()


def test_flip_twice_is_identity(spark, data_root):
    tables = str(data_root / "odd")
    flipped = jobs.random_horizontal_flip(spark, tables)
    again = im.transform_images(flipped, [("flip", "flipped")], keep=("photo_id", "epoch"))
    base = jobs.decode_images(spark, tables).select("photo_id", "data").dropDuplicates(["photo_id"])
    pairs = again.join(base.withColumnRenamed("data", "orig"), "photo_id")
    assert pairs.where(F.col("data") != F.col("orig")).count() == 0 and pairs.count() > 0


def test_image_job_shapes(spark, data_root):
    tables = str(data_root / "sf0.001")
    for r in jobs.resize_exact(spark, tables).collect():
        assert (r.height, r.width, len(r.data)) == (224, 224, 224 * 224 * 3)
    for r in jobs.center_crop(spark, tables).collect():
        assert len(r.data) == 16 * 16 * 3
    for r in jobs.to_chw_tensor(spark, tables).collect():
        v = np.array(r.features, dtype=np.float64) * 255
        assert np.allclose(v, np.round(v), atol=1e-4) and v.min() >= 0 and v.max() <= 255.0001
    pre = jobs.preprocess_chw_train(spark, tables)
    assert pre.schema["features"].metadata["tensor"]["shape"] == [3, 224, 224]
    assert all(len(r.features) == 150528 for r in pre.collect())
    for r in jobs.global_average_pool(spark, tables).collect():
        assert all(-1 <= x <= 1 for x in r.features)


def test_a_model_gets_one_batch_of_normalized_tensors():
    images = [np.random.default_rng(i).integers(0, 256, (6, 8, 3), np.uint8)[:, :: 1 - 2 * i] for i in (0, 1)]
    model = im.FrozenModel(lambda: None, 12, (im.CHW_MEAN, im.CHW_STD))
    want = ((np.stack(images) / 255.0 - im.CHW_MEAN) / im.CHW_STD).astype(np.float32).transpose(0, 3, 1, 2)
    assert (model.input(images) == want).all()
    assert (im.FrozenModel(lambda: None, 12).input(images) == np.stack(images)).all()
