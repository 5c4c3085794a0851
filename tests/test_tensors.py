"""Tensor field declarations, batch transforms and batched feature extraction."""

import numpy as np
import pytest

from kiln.operators import features as fx


def _square(pdf):
    out = pdf.copy()
    out["grid"] = pdf["v"].map(lambda v: np.full((2, 2), v, dtype=np.float32))
    return out


def _wrong(pdf):
    out = pdf.copy()
    out["grid"] = pdf["v"].map(lambda v: np.zeros(3, dtype=np.float32))
    return out


def test_extract_features_runs_model_per_batch(spark):
    rows = [(i, (np.arange(12, dtype=np.float32) + i).tolist()) for i in range(5)]
    df = spark.createDataFrame(rows, "photo_id bigint, features array<float>")
    out = fx.extract_features(df, fx.channel_mean_model, "features", (3, 2, 2), "emb", batch_size=2)
    got = {r.photo_id: r.emb for r in out.collect()}
    for i, x in rows:
        assert np.allclose(got[i], np.array(x).reshape(3, 4).mean(axis=1))
