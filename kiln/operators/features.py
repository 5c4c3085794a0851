"""Frozen feature extractors run over tensor columns in batches.

``extract_features`` wraps Spark's ``predict_batch_udf``: the model is built once per Python
worker by ``make_model`` and called on NumPy batches reshaped to the declared input shape. Full
224 x 224 tensors are large (602,112 bytes a row), so keep
``spark.sql.execution.arrow.maxRecordsPerBatch`` small for such columns; when the tensors come
straight from images, prefer calling the model inside the image pass (``transform_images`` with
a ``model`` output) so tensors never cross the Arrow boundary at all.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from kiln.operators.images import CHW_MEAN, CHW_STD, FrozenModel


def extract_features(
    df: DataFrame,
    make_model,
    input_col: str = "features",
    input_shape: tuple = (3, 224, 224),
    output_col: str = "embedding",
    batch_size: int = 32,
) -> DataFrame:
    """Add ``output_col``: the frozen model's output for each row's tensor, computed in batches.

    ``make_model()`` returns a function from an ``(n, *input_shape)`` float array to an ``(n, d)``
    array; it is called once per worker, so weights load once. The model is never trained here.
    """
    udf = predict_batch_udf(
        make_model,
        return_type=T.ArrayType(T.FloatType()),
        batch_size=batch_size,
        input_tensor_shapes=[list(input_shape)],
    )
    return df.withColumn(output_col, udf(input_col))


def channel_mean_model():
    """Stand-in frozen backbone: the mean of each channel of a channel-first tensor."""

    def predict(x: np.ndarray) -> np.ndarray:
        return x.reshape(x.shape[0], x.shape[1], -1).mean(axis=2).astype(np.float32)

    return predict


def quadrant_mean_model():
    """Stand-in frozen backbone: for each channel of a channel-first tensor, the means of its four quadrants."""

    def predict(x: np.ndarray) -> np.ndarray:
        n, channels, height, width = x.shape
        # Rows are added up first, which runs along memory.
        columns = x.reshape(n, channels, 2, height // 2, 2, width // 2).sum(3, dtype=np.float64)
        return columns.mean(-1).reshape(n, -1) / (height // 2)

    return predict


#: The quadrant means of normalized photos, 12 features.
QUADRANT_MEANS = FrozenModel(quadrant_mean_model, 12, (CHW_MEAN, CHW_STD))
