"""The Spark trainer against a plain NumPy loop, plus learning and error cases."""

import math
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from kiln.operators import states, training
from kiln.plans import head
from kiln.session import fresh_dir
from tests.reference_loop import train, u


def _features(path):
    t = pq.read_table(path).to_pydict()
    rows = [
        (i, lab, f) for i, lab, f in zip(t["photo_id"], t["label"], t["features"])
        if f is not None and len(f) == 64 and all(math.isfinite(v) for v in f)
    ]
    labels = sorted(set(t["label"]), key=lambda s: s.encode())
    index = {lab: k for k, lab in enumerate(labels)}
    tr = [r for r in rows if u("split", r[0]) < 0.9]
    va = [r for r in rows if u("split", r[0]) >= 0.9]
    pack = lambda rs: (np.array([r[0] for r in rs]), np.array([r[2] for r in rs], dtype=np.float32).astype(np.float64),
                       np.array([index[r[1]] for r in rs]))
    return pack(tr), pack(va), len(labels)


@pytest.mark.parametrize("shards,job", [(1, "train_linear_head"), (2, "train_linear_head_distributed")])
def test_trainer_matches_numpy_loop(spark, data_root, shards, job):
    tables = data_root / "sf0.01"
    (ids, x, y), (vids, vx, vy), k = _features(tables / "photo_features.parquet")
    want, _ = train(ids, x, y, vids, vx, vy, k, shards=shards)
    got = sorted(tuple(r) for r in getattr(head, job)(spark, str(tables)).collect())
    want = sorted(want)
    assert [(g[0], g[1]) for g in got] == [(w[0], w[1]) for w in want]
    for g, w in zip(got, want):
        assert g[2] == pytest.approx(w[2], rel=1e-9, abs=1e-12)
        assert g[3] == pytest.approx(w[3], rel=1e-9, abs=1e-12)


@pytest.mark.slow
def test_head_learns_at_scale(spark, data_root):
    tables = data_root / "sf0.1"
    hist = {(r.epoch, r.split): r for r in head.train_linear_head(spark, str(tables)).collect()}
    k = spark.read.parquet(str(tables / "photo_features.parquet")).select("label").distinct().count()
    assert hist[(4, "val")].accuracy >= 0.6
    assert hist[(4, "val")].loss < math.log(k)


def test_a_step_runs_only_the_blocks_it_needs(spark, data_root, monkeypatch):
    from pyspark.sql import functions as F

    monkeypatch.setattr(training, "BLOCK_BYTES", 1)  # blocks of 32 rows
    tables = data_root / "sf0.01"
    rows, _ = head._train_rows(spark, str(tables), None)
    feed = training.store_feed(rows.where(F.col("split") == "train"), 2)
    assert feed.blocks.getNumPartitions() == sum(-(-n // 32) for n in feed.sizes.values())
    assert feed.holding(0, 32, None) == [0, feed.first_block[(1,)]]
    held = feed.blocks.context.runJob(feed.blocks, lambda blocks: [(b.shard, b.first, len(b.labels) // 8) for b in blocks], feed.holding(40, 32, None))
    wrapped = {k: {(40 + i) % n // 32 * 32 for i in range(32)} for k, n in feed.sizes.items()}
    assert {(k, first) for k, first, _ in held} == {(k, first) for k, firsts in wrapped.items() for first in firsts}
    feed.release()
    (ids, x, y), (vids, vx, vy), k = _features(tables / "photo_features.parquet")
    want, _ = train(ids, x, y, vids, vx, vy, k, shards=2)
    got = sorted(tuple(r) for r in head.train_linear_head_distributed(spark, str(tables)).collect())
    for g, w in zip(got, sorted(want)):
        assert g[:2] == w[:2] and g[2] == pytest.approx(w[2], rel=1e-9) and g[3] == pytest.approx(w[3], rel=1e-9)


def test_small_steps_are_taken_in_a_row(spark, scratch, monkeypatch):
    rng, runs = np.random.default_rng(3), []
    rows = spark.createDataFrame([(i, i % 3, rng.normal(i % 3, 1, 4).tolist()) for i in range(400)], "photo_id long, label_index int, features array<double>")

    def trained():
        feed = training.store_feed(rows, 2)
        found = training.train_heads(feed, None, ["a", "b", "c"], 4, training.SGDSettings(batch_size=8, epochs=3, shards=2), lrs=[0.01, 0.1])
        feed.release()
        return [*np.ravel([x[3:] for x in found.history]), *np.ravel([x.packed() for x in found.heads])]

    take = training.take_steps
    monkeypatch.setattr(training, "take_steps", lambda *a: runs.append(a[6]) or take(*a))
    in_a_row = trained()
    assert runs == [25, 25, 25]  # one job for each epoch, not for each step
    monkeypatch.setattr(training, "BLOCK_BYTES", 1)
    monkeypatch.setattr(training, "RUN_BLOCKS", 2)  # runs of four steps, which begin and end inside blocks
    in_short_runs = trained()
    assert runs[3:] == [4, 4, 4, 4, 4, 4, 1] * 3
    monkeypatch.setattr(training, "RUN_BLOCKS", 0)
    in_jobs = trained()
    np.testing.assert_allclose(in_a_row, in_jobs, rtol=1e-9)
    np.testing.assert_allclose(in_short_runs, in_jobs, rtol=1e-9)


def test_a_stopped_run_ends_like_one_without_a_stop(spark, scratch, data_root):
    tables = str(data_root / "sf0.01")
    resumed = head.resume_training(spark, tables).orderBy("epoch", "class_index").collect()
    whole_folder = fresh_dir(spark, "whole")
    result, _ = head.fit_head(spark, tables, 2, states=whole_folder)
    whole = states.read_states(spark, whole_folder).drop("trial").orderBy("epoch", "class_index").collect()
    assert resumed == whole and sorted({(r.epoch, r.steps_done) for r in whole}) == [(e, (e + 1) * whole[0].steps_done) for e in range(5)]
    last = [r for r in whole if r.epoch == 4]
    assert (np.array([[*r.weights, r.bias] for r in last]) == result.heads[0].packed()).all()


def test_a_state_cut_short_is_passed_over(spark, scratch):
    folder = fresh_dir(spark, "states")
    assert states.TrainingState.last(spark, folder) is None
    rng = np.random.default_rng(0)
    saved = [states.TrainingState(e, 7 * (e + 1), rng.normal(size=(2, 3, 5)), rng.normal(size=(2, 3, 5)), ["a", "b", "c"]) for e in (0, 1)]
    first, second = (Path(x.save(spark, folder)) for x in saved)
    back = states.TrainingState.last(spark, folder)
    assert (back.epoch, back.steps_done, back.labels) == (1, 14, ["a", "b", "c"])
    assert (back.packed == saved[1].packed).all() and (back.velocity == saved[1].velocity).all()
    (second / "_SUCCESS").unlink()
    assert states.TrainingState.last(spark, folder).epoch == 0 and first.name in states.saved_states(spark, folder)[0]
    with pytest.raises(ValueError, match="steps"):
        back.check(["a", "b", "c"], (2, 3, 5), 8)
