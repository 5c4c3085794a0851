"""End-to-end photo jobs learn something at the larger scale, and tuning reports every trial."""

import math

import pytest

from kiln.plans import transfer

JOBS = ["transfer_learning_end_to_end", "keras_transfer_learning", "augmented_transfer_learning", "distributed_transfer_learning"]


def _classes(spark, tables):
    return spark.read.parquet(str(tables / "labeled_photos.parquet")).select("label").distinct().count()


@pytest.mark.slow
@pytest.mark.parametrize("name", JOBS)
def test_validation_loss_drops_below_chance(spark, data_root, name):
    tables = data_root / "sf0.1"
    hist = {(r.epoch, r.split): r for r in getattr(transfer, name)(spark, str(tables)).collect()}
    assert sorted(hist) == [(e, s) for e in range(5) for s in ("train", "val")]
    assert hist[(4, "val")].loss < math.log(_classes(spark, tables))


@pytest.mark.slow
def test_tuning_trials_share_one_cache(spark, data_root):
    tables = data_root / "sf0.1"
    rows = {r.trial_id: r for r in transfer.tune_transfer_learning(spark, str(tables)).collect()}
    assert sorted(rows) == [0, 1]
    assert all(r.status == "ok" and r.loss < math.log(_classes(spark, tables)) for r in rows.values())
    assert sum(r.best for r in rows.values()) == 1


def test_cache_round_trip_keeps_rows(spark, data_root):
    tables = data_root / "sf0.001"
    cached = transfer.cache_pooled_features(spark, str(tables))
    assert cached.columns == ["photo_id", "split", "label_index", "features"]
    assert all(len(r.features) == 3 for r in cached.collect())
