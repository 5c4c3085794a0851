"""Edge cases: empty tables, one class, too few rows, more shards than rows, odd weights."""

import numpy as np
import pytest

from kiln.operators import labels, training
from kiln.operators.scoring import Head

SCHEMA = "photo_id bigint, label string"


def test_single_class_vocabulary(spark):
    df = spark.createDataFrame([(i, "clover") for i in range(5)], SCHEMA)
    assert [tuple(r) for r in labels.label_vocabulary(df).collect()] == [("clover", 0)]


def _feature_rows(spark, n, dim=3, classes=2):
    rng = np.random.default_rng(0)
    rows = [(i, int(i % classes), rng.normal(size=dim).astype(np.float32).tolist()) for i in range(n)]
    return spark.createDataFrame(rows, "photo_id bigint, label_index int, features array<float>")


def test_fewer_rows_than_one_batch_fails_clearly(spark, scratch):
    feed = training.store_feed(_feature_rows(spark, 20), 1)
    with pytest.raises(ValueError, match="no full step"):
        training.train_heads(feed, None, ["a", "b"], 3, training.SGDSettings())


def test_more_shards_than_rows_fails_on_the_empty_shard(spark, scratch):
    feed = training.store_feed(_feature_rows(spark, 17), 16)
    assert any(feed.sizes.get(k, 0) == 0 for k in range(16))
    with pytest.raises(ValueError, match="shard .* is empty"):
        training.train_heads(feed, None, ["a", "b"], 3, training.SGDSettings(shards=16, batch_size=1))


def test_too_few_rows_for_the_workers_fails_clearly(spark, scratch):
    feed = training.store_feed(_feature_rows(spark, 3), 8)
    with pytest.raises(ValueError, match="no full step"):
        training.train_heads(feed, None, ["a", "b"], 3, training.SGDSettings(shards=8, batch_size=1))


def test_small_shard_wraps_within_a_batch(spark, scratch):
    # 5 rows, batch 8: every step draws some rows twice; the gradient weights them by their draws.
    rows = _feature_rows(spark, 5)
    feed = training.store_feed(rows, 1)
    head = Head.zeros(["a", "b"], 3)
    grad = training.mean_gradient(feed, head, 0, 8)
    pdf = rows.toPandas()
    from tests.reference_loop import u

    order = sorted(range(5), key=lambda j: (u("order", int(pdf.photo_id[j])), int(pdf.photo_id[j])))
    x1 = np.hstack([np.stack(pdf.features.map(np.array)).astype(np.float64), np.ones((5, 1))])
    y = pdf.label_index.to_numpy()
    want = np.zeros((2, 4))
    for t in range(8):
        j = order[t % 5]
        p = np.full(2, 0.5)
        p[y[j]] -= 1
        want += np.outer(p, x1[j]) / 8
    assert np.allclose(grad, want)


def test_decay_every_seven_epochs(spark):
    s = training.SGDSettings(shards=2)
    assert s.rate(0.001, 6) == pytest.approx(0.002) and s.rate(0.001, 7) == pytest.approx(0.0002)
    assert s.rate(0.001, 14) == pytest.approx(0.00002)
