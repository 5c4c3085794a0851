"""A linear head over feature vectors: loading checkpoints, scoring rows and evaluating splits.

Scoring runs NumPy inside ``mapInArrow``: each Arrow batch becomes one matrix product, far cheaper
than per-element array lambdas. The head itself (``K`` classes by ``D`` inputs) is a model, not
data; it is read once, checked against a size bound and shipped to tasks inside the closure.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Largest head (classes x inputs) shipped to tasks with each job.
MAX_HEAD_PARAMETERS = 50_000_000


@dataclass
class Head:
    """Weights ``(K, D)``, biases ``(K,)`` and the label of each class index."""

    weights: np.ndarray
    bias: np.ndarray
    labels: list = field(default_factory=list)

    @property
    def num_classes(self) -> int:
        return int(self.weights.shape[0])

    @property
    def dim(self) -> int:
        return int(self.weights.shape[1])

    @classmethod
    def zeros(cls, labels: list, dim: int) -> "Head":
        return cls(np.zeros((len(labels), dim)), np.zeros(len(labels)), list(labels))

    def packed(self) -> np.ndarray:
        """``(K, D + 1)`` with the bias as the last column."""
        return np.concatenate([self.weights, self.bias[:, None]], axis=1)

    @classmethod
    def from_packed(cls, packed: np.ndarray, labels: list) -> "Head":
        return cls(packed[:, :-1].copy(), packed[:, -1].copy(), list(labels))

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """The checkpoint layout: ``class_index, label, weights, bias``."""
        rows = [(k, self.labels[k], [float(x) for x in self.weights[k]], float(self.bias[k])) for k in range(self.num_classes)]
        return spark.createDataFrame(rows, "class_index int, label string, weights array<double>, bias double")

    def save(self, spark: SparkSession, checkpoint_id: int = 1, root: str | None = None) -> str:
        """Write the head as a checkpoint that :func:`load_head` reads; returns the path."""
        from kiln.sources.cache import store_table

        rows = self.to_frame(spark).select(F.lit(checkpoint_id).cast("bigint").alias("checkpoint_id"), "*", F.current_timestamp().alias("saved_at"))
        return store_table(rows, "head", root)

    def to_long_frame(self, spark: SparkSession, value_col: str = "weight") -> DataFrame:
        """One row per ``(class_index, dim)``; ``dim = D`` is the bias."""
        p = self.packed()
        rows = [(k, j, float(p[k, j])) for k in range(p.shape[0]) for j in range(p.shape[1])]
        return spark.createDataFrame(rows, f"class_index int, dim int, {value_col} double")

    def vocabulary(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(list(zip(self.labels, range(self.num_classes))), "label string, label_index int")


def load_head(spark: SparkSession, path: str, checkpoint_id: int) -> Head:
    """Read one checkpoint of a saved head (rows ``class_index, label, weights, bias``).

    Repeated rows of a class are copies and count once. Class indexes must run 0 to K-1.
    """
    rows = (
        spark.read.parquet(path)
        .where(F.col("checkpoint_id") == checkpoint_id)
        .select("class_index", "label", "weights", "bias")
        .dropDuplicates(["class_index"])
        .orderBy("class_index")
        .limit(MAX_HEAD_PARAMETERS)
        .collect()
    )
    if not rows:
        raise ValueError(f"checkpoint {checkpoint_id} not found in {path}")
    idx = [r.class_index for r in rows]
    if idx != list(range(len(rows))):
        raise ValueError(f"checkpoint {checkpoint_id} class indexes are not 0..K-1")
    weights = np.array([r.weights for r in rows], dtype=np.float64)
    if weights.size > MAX_HEAD_PARAMETERS:
        raise ValueError("head too large to ship to tasks")
    return Head(weights, np.array([r.bias for r in rows], dtype=np.float64), [r.label for r in rows])


def feature_matrix(col: pa.Array, dim: int) -> np.ndarray:
    """An Arrow list column of equal-length vectors as a float64 ``(n, dim)`` matrix."""
    if isinstance(col, pa.ChunkedArray):
        col = col.combine_chunks()
    if col.null_count:
        raise ValueError("null feature vector reached scoring; filter with valid_vector first")
    values = col.flatten().to_numpy(zero_copy_only=False).astype(np.float64, copy=False)
    n = len(col)
    if values.size != n * dim:
        raise ValueError(f"feature vectors must all hold {dim} values")
    return values.reshape(n, dim)


def softmax_stats(z: np.ndarray, y: np.ndarray | None):
    """Prediction (first maximum), probabilities and cross-entropy for logits ``z`` (n, K)."""
    pred = np.argmax(z, axis=1).astype(np.int32)
    m = z.max(axis=1, keepdims=True)
    e = np.exp(z - m)
    s = e.sum(axis=1, keepdims=True)
    p = e / s
    loss = None
    if y is not None:
        loss = (m[:, 0] + np.log(s[:, 0])) - z[np.arange(len(z)), y]
    return pred, p, loss


def _list_array(mat: np.ndarray) -> pa.Array:
    n, k = mat.shape
    offsets = pa.array(np.arange(0, (n + 1) * k, k, dtype=np.int32))
    return pa.ListArray.from_arrays(offsets, pa.array(mat.reshape(-1), type=pa.float64()))


def score_rows(
    df: DataFrame,
    head: Head,
    features_col: str = "features",
    label_index_col: str | None = "label_index",
    keep: tuple[str, ...] = (),
    logits: bool = False,
) -> DataFrame:
    """Add ``prediction`` (and ``loss`` when labels are given, ``logits`` on request) to valid rows.

    ``df`` must hold only valid vectors of length ``head.dim``; see ``valid_vector``.
    """
    W = head.weights
    b = head.bias
    dim = head.dim
    keep = tuple(keep)
    fields = [df.schema[c] for c in keep]
    if logits:
        fields.append(T.StructField("logits", T.ArrayType(T.DoubleType(), False)))
    fields.append(T.StructField("prediction", T.IntegerType()))
    if label_index_col:
        fields.append(T.StructField("loss", T.DoubleType()))
    schema = T.StructType(fields)
    cols = list(dict.fromkeys([*keep, features_col] + ([label_index_col] if label_index_col else [])))

    def run(batches):
        for rb in batches:
            if rb.num_rows == 0:
                continue
            x = feature_matrix(rb.column(features_col), dim)
            z = x @ W.T + b
            y = rb.column(label_index_col).to_numpy(zero_copy_only=False).astype(np.int64) if label_index_col else None
            pred, _, loss = softmax_stats(z, y)
            arrays = [rb.column(c) for c in keep]
            if logits:
                arrays.append(_list_array(z))
            arrays.append(pa.array(pred, type=pa.int32()))
            if label_index_col:
                arrays.append(pa.array(loss, type=pa.float64()))
            yield pa.RecordBatch.from_arrays(arrays, schema=pa.schema([pa.field(f.name, _arrow_type(f.dataType)) for f in fields]))

    return df.select(*cols).mapInArrow(run, schema)


def _arrow_type(dt):
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(dt)


def evaluate_scored(scored: DataFrame, keys=("split",)) -> DataFrame:
    """Rows, mean loss and accuracy per group of scored rows; each row counts once."""
    return scored.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("loss").alias("loss"),
        F.avg((F.col("prediction") == F.col("label_index")).cast("double")).alias("accuracy"),
    )


def evaluate_sharded(scored: DataFrame, keys=("split",), shard_col: str = "shard") -> DataFrame:
    """Per group, unweighted means over its non-empty shards of each shard's mean loss and accuracy."""
    per_shard = evaluate_scored(scored, (*keys, shard_col))
    return per_shard.groupBy(*keys).agg(F.avg("loss").alias("loss"), F.avg("accuracy").alias("accuracy"))
