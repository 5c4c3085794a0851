"""Training leaves a head that evaluation loads, and failed searches are reported."""

import math

import numpy as np
import pytest

from kiln.operators.scoring import Head, load_head
from kiln.plans import head, history
from tests.reference_loop import train, u
from tests.test_training import _features


def test_a_saved_head_is_loaded_again(spark, scratch):
    saved = Head(np.arange(6.0).reshape(2, 3), np.array([0.5, -1.0]), ["a", "b"])
    back = load_head(spark, saved.save(spark, 7), 7)
    assert back.labels == saved.labels and (back.packed() == saved.packed()).all()


def test_trials_without_a_full_step_fail(spark, scratch, data_root):
    with pytest.warns(UserWarning, match="no full step"):
        rows = head.tune_learning_rate(spark, str(data_root / "sf0.001")).collect()
    assert [(r.trial_id, r.status, r.best) for r in rows] == [(0, "fail", False), (1, "fail", False)]


def test_jobs_return_where_their_results_lie(spark, scratch, data_root):
    tables = str(data_root / "sf0.01")
    moved, path = head.continue_head(spark, tables)
    assert (load_head(spark, path, head.TRAINED).packed() == moved.packed()).all()
    trials, path = head.search_rate(spark, tables)
    best = trials.where("best").first()
    assert head.best_rate(spark, path) == best.lr
    result, path, lr = head.fit_at_best_rate(spark, tables)
    assert lr == best.lr and (load_head(spark, path, 0).packed() == result.heads[0].packed()).all()
    found = head.collate_batches(spark, tables)
    own = spark.read.parquet(f"{found.path}/split=train/shard=1")
    assert own.count() == found.batches.where("split = 'train' and shard = 1").count() > 0
    refused = {r.photo_id for r in spark.read.parquet(found.quarantine).collect()}
    kept = {x for r in found.batches.collect() for x in r.photo_ids}
    everyone = {r.photo_id for r in spark.read.parquet(f"{tables}/photo_features.parquet").collect()}
    assert kept | refused == everyone and not kept & refused


def test_only_failures_of_training_are_results(spark):
    def broken():
        raise OSError("a table is gone")

    with pytest.raises(OSError):
        head.run_trials(broken)


def test_searched_rates_match_a_plain_loop(spark, scratch, data_root):
    tables = data_root / "sf0.01"
    (ids, x, y), (val_ids, val_x, val_y), k = _features(tables / "photo_features.parquet")
    rows = sorted(head.tune_learning_rate(spark, str(tables)).collect())
    for t, r in enumerate(rows):
        assert r.lr == pytest.approx(math.exp(-10 + 6 * u("lr", t)))
        history, _ = train(ids, x, y, val_ids, val_x, val_y, k, lr=r.lr)
        assert r.loss == pytest.approx(history[-1][2], rel=1e-9) and history[-1][:2] == (4, "val")
    best = min(rows, key=lambda r: r.loss)
    _, want = train(ids, x, y, val_ids, val_x, val_y, k, lr=best.lr, shards=2)
    final = sorted(head.train_at_best_rate(spark, str(tables)).collect())
    assert np.allclose([[*r.weights, r.bias] for r in final], want, rtol=1e-9, atol=1e-12) and {r.lr for r in final} == {best.lr}


def test_worker_batches_hold_every_valid_row_once(spark, scratch, data_root):
    tables = str(data_root / "sf0.01")
    rows = head.worker_batches(spark, tables).collect()
    assert sum(r.n for r in rows) == head.valid_features(spark, tables).count()
    assert all(len(r.photo_ids) == len(r.label_indexes) == r.n and len(r.features) == 64 * r.n for r in rows)
    last = {}
    for r in rows:
        last[r.split, r.shard] = max(last.get((r.split, r.shard), 0), r.step)
    assert all(r.n == 32 or r.step == last[r.split, r.shard] for r in rows)


def test_misclassified_photos_match_a_plain_count(spark, data_root):
    tables = data_root / "sf0.1"
    scores = spark.read.parquet(str(tables / "step_scores.parquet")).toPandas().drop_duplicates()
    trials = spark.read.parquet(str(tables / "tuning_trials.parquet")).toPandas()
    scores = scores[(scores.split == "val") & scores.trial_id.isin(trials[trials.status == "ok"].trial_id)]
    scores = scores[scores.epoch == scores.groupby("trial_id").epoch.transform("max")]
    expected = {}
    for photo, rows in scores.groupby("photo_id"):
        wrong = rows[rows.prediction != rows.label_index]
        if len(wrong):
            expected[photo] = (rows.trial_id.nunique(), wrong.trial_id.nunique(), pytest.approx(rows.loss.mean()))
    found = {r.photo_id: (r.n_trials, r.n_wrong, r.loss) for r in history.misclassified_photos(spark, str(tables)).collect()}
    assert found == expected
