"""Column forms agree with the NumPy kernels; batch packing; vector pairs."""

import numpy as np
import pytest

from kiln.functions import scoring
from kiln.functions import tensors as T
from kiln.operators import feeds, images as im


@pytest.fixture()
def small_images(spark):
    rng = np.random.default_rng(5)
    rows = []
    for i, (h, w) in enumerate([(2, 3), (4, 1), (3, 3)]):
        img = rng.integers(0, 256, (h, w, 3), dtype=np.uint8)
        rows.append((i, h, w, img.tobytes()))
    return rows, spark.createDataFrame(rows, "photo_id bigint, height int, width int, data binary")


def test_tensor_columns_match_numpy(small_images):
    rows, df = small_images
    out = df.select(
        "photo_id", "height", "width",
        T.to_hwc("data").alias("hwc"),
        T.to_chw("data", "height", "width").alias("chw"),
    )
    out = out.select("*", T.scale_symmetric("hwc").alias("sym"),
                     T.normalize_chw("chw", "height", "width", im.CHW_MEAN, im.CHW_STD).alias("norm"),
                     T.channel_means("hwc").alias("pool"))
    got = {r.photo_id: r for r in out.collect()}
    for i, h, w, data in rows:
        img = np.frombuffer(data, np.uint8).reshape(h, w, 3)
        r = got[i]
        assert np.array_equal(np.array(r.hwc), im.channel_last(img).reshape(-1))
        assert np.allclose(r.chw, im.channel_first(img).reshape(-1))
        assert np.allclose(r.sym, im.channel_last(img, *im.SYMMETRIC).reshape(-1))
        assert np.allclose(r.norm, im.channel_first(img, im.CHW_MEAN, im.CHW_STD).reshape(-1), atol=1e-6)
        assert np.allclose(r.pool, img.reshape(-1, 3).mean(axis=0))


def test_crop_offsets_round_half_to_even(spark):
    df = spark.createDataFrame([(5,), (6,), (7,), (8,)], "side int")
    got = [r.o for r in df.select(T.center_crop_offset("side", 3).alias("o")).collect()]
    assert got == [1, 2, 2, 2]


def test_scoring_columns(spark):
    df = spark.createDataFrame([([1.0, 2.0, 3.0], 2), ([1000.0, 1000.0], 1)], "z array<double>, y int")
    out = df.select(scoring.argmax_first("z").alias("p"), scoring.cross_entropy("z", "y").alias("l")).collect()
    assert out[0].p == 2 and out[0].l == pytest.approx(0.407606, abs=1e-6)
    assert out[1].p == 0 and out[1].l == pytest.approx(0.693147, abs=1e-6)


def test_pack_batches_orders_slots(spark):
    rows = spark.createDataFrame([("train", 0, 0, s, 100 + s) for s in (2, 0, 1)], "split string, shard int, step int, slot int, photo_id bigint")
    batch = feeds.pack_batches(rows, ["photo_id"]).first().batch
    assert [b.photo_id for b in batch] == [100, 101, 102]
