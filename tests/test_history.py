"""Metric jobs over logged scores against their reference SQL and the hand-checked cases."""

import math

import pytest

from kiln.operators import metrics

SCHEMA = ("trial_id bigint, epoch int, split string, shard int, step int, slot int, photo_id bigint, "
          "label_index int, prediction int, loss double, batch_size int")


def _scores(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_short_batch_formulas(spark):
    # B = 2; batches [1, 3] and [5]; two rows correct.
    rows = [
        (1, 0, "train", 0, 0, 0, 10, 1, 1, 1.0, 2),
        (1, 0, "train", 0, 0, 1, 11, 1, 1, 3.0, 2),
        (1, 0, "train", 0, 1, 0, 12, 1, 0, 5.0, 2),
    ]
    df = _scores(spark, rows)
    tl = metrics.train_epoch_loss(df).first()
    assert tl.loss_nominal == pytest.approx(2.25) and tl.loss_rows == pytest.approx(3.0)
    acc = metrics.epoch_accuracy(df).first()
    assert acc.accuracy_nominal == pytest.approx(0.5) and acc.accuracy_rows == pytest.approx(2 / 3)
    val = _scores(spark, [r[:2] + ("val",) + r[3:] for r in rows])
    vl = metrics.validation_epoch_loss(val).first()
    assert vl.loss_nominal == pytest.approx(3.5) and vl.loss_rows == pytest.approx(3.0)


def test_shard_mean_is_unweighted(spark):
    rows = [(1, 0, "val", 0, 0, i, i, 0, 0, 1.0, 4) for i in range(3)] + [(1, 0, "val", 1, 0, 0, 9, 0, 0, 3.0, 4)]
    out = metrics.average_shard_metrics(_scores(spark, rows)).first()
    assert out.loss == pytest.approx(2.0) and out.n_shards == 2


def test_final_epoch_is_last_not_best(spark):
    rows = [(1, e, "val", 0, 0, 0, 1, 0, 0, l, 1) for e, l in enumerate([0.9, 0.4, 0.6])]
    assert metrics.final_epoch_metrics(_scores(spark, rows)).first().loss == pytest.approx(0.6)


def test_best_trial_skips_nan_and_breaks_ties_low(spark):
    final = spark.createDataFrame([(0, 4, 0.5, 1.0), (1, 4, math.nan, 0.0), (2, 4, 0.5, 1.0)],
                                  "trial_id bigint, epoch int, loss double, accuracy double")
    trials = spark.createDataFrame([(t, "s", 0.01 * (t + 1), "ok") for t in range(3)],
                                   "trial_id bigint, study string, lr double, status string")
    assert metrics.best_trial(final, trials).first().trial_id == 0


def test_nan_loss_propagates_but_accuracy_counts(spark):
    rows = [
        (1, 0, "val", 0, 0, 0, 10, 1, 1, float("nan"), 2),
        (1, 0, "val", 0, 0, 1, 11, 1, 0, 1.0, 2),
    ]
    df = _scores(spark, rows)
    hist = metrics.epoch_metric_history(df).first()
    assert math.isnan(hist.loss) and hist.accuracy == pytest.approx(0.5) and hist.n == 2
    assert math.isnan(metrics.average_shard_metrics(df).first().loss)


def test_copies_of_a_logged_batch_count_once(spark):
    row = (1, 0, "train", 0, 0, 0, 10, 1, 1, 2.0, 1)
    df = metrics.distinct_scores(_scores(spark, [row, row]))
    assert metrics.epoch_metric_history(df).first().n == 1
