"""Label vocabulary: distinct labels, class count, 0-based indexes and the lookup join.

Labels match exactly (case, spaces and code points all count). Spark compares strings by their
UTF-8 bytes, which is ascending Unicode code-point order, so the vocabulary needs no collation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kiln.sources.cache import store_table

# A vocabulary up to this many labels is broadcast to the lookup join; a larger one is shuffled.
BROADCAST_VOCABULARY_ROWS = 200_000


def checked_label(label_col: str = "label") -> Column:
    """The label column, failing the job on a null with an error naming the column."""
    c = F.col(label_col)
    return F.when(c.isNull(), F.raise_error(F.lit(f"null value in label column '{label_col}'"))).otherwise(c)


def distinct_labels(df: DataFrame, label_col: str = "label") -> DataFrame:
    """Distinct labels of the whole table; reads only the label column and aggregates map-side first."""
    return df.select(checked_label(label_col).alias(label_col)).distinct()


def count_classes(df: DataFrame, label_col: str = "label") -> DataFrame:
    """One row ``num_classes``: the number of distinct labels, which sizes the classifier head."""
    return distinct_labels(df, label_col).agg(F.count(F.lit(1)).alias("num_classes"))


def label_vocabulary(df: DataFrame, label_col: str = "label", index_col: str = "label_index") -> DataFrame:
    """Number the distinct labels from 0 in ascending code-point order.

    The ranking window runs over the distinct labels only (one row per class), never over the table.
    """
    w = Window.orderBy(F.col(label_col))
    return distinct_labels(df, label_col).select(
        label_col, (F.row_number().over(w) - 1).cast("int").alias(index_col)
    )


def bounded_broadcast(small: DataFrame, max_rows: int) -> tuple[DataFrame, bool]:
    """Mark ``small`` for broadcast if it holds at most ``max_rows`` rows, else leave it for a shuffle join.

    ``small`` is written once, so that neither the check nor the join computes it again.
    """
    small = small.sparkSession.read.schema(small.schema).parquet(store_table(small, "lookup"))
    fits = small.limit(max_rows + 1).count() <= max_rows
    return (F.broadcast(small) if fits else small), fits


def encode_labels(
    df: DataFrame,
    vocabulary: DataFrame,
    label_col: str = "label",
    index_col: str = "label_index",
    max_broadcast_rows: int = BROADCAST_VOCABULARY_ROWS,
    allow_unknown: bool = False,
) -> DataFrame:
    """Add ``index_col``: the vocabulary index of exactly this label.

    A missing or null label fails the job, or gets a null index with ``allow_unknown``.
    """
    vocab, _ = bounded_broadcast(vocabulary.select(label_col, index_col), max_broadcast_rows)
    joined = df.join(vocab, on=label_col, how="left")
    idx = F.col(index_col)
    lab = F.col(label_col)
    if allow_unknown:
        return joined.select(*df.columns, idx)
    guarded = (
        F.when(lab.isNull(), F.raise_error(F.lit(f"null value in label column '{label_col}'")))
        .when(idx.isNull(), F.raise_error(F.concat(F.lit(f"label column '{label_col}' value not in vocabulary: "), lab)))
        .otherwise(idx)
    )
    return joined.select(*df.columns, guarded.alias(index_col))
