"""Reading labelled tables with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The labelled photo table: one row per labelled image file.
LABELED_PHOTOS_SCHEMA = T.StructType(
    [
        T.StructField("photo_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("modified_at", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
        T.StructField("label", T.StringType()),
    ]
)


class SchemaMismatch(ValueError):
    """A declared column is missing from a table or has another type."""


def check_declared_columns(df: DataFrame, declared: T.StructType) -> None:
    """Raise :class:`SchemaMismatch` naming the first declared column that is missing or mistyped.

    Only the schema is inspected, so no data is read.
    """
    actual = {f.name: f.dataType for f in df.schema.fields}
    for field in declared.fields:
        if field.name not in actual:
            raise SchemaMismatch(f"declared column '{field.name}' is missing; table has {sorted(actual)}")
        if actual[field.name] != field.dataType:
            raise SchemaMismatch(
                f"declared column '{field.name}' has type {actual[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )


def scan_labeled_table(
    spark: SparkSession,
    path: str,
    schema: T.StructType = LABELED_PHOTOS_SCHEMA,
    fmt: str = "parquet",
    options: dict | None = None,
) -> DataFrame:
    """Load a labelled table and return its declared columns, in declared order, unchanged.

    Parquet is the default; any other format name (``delta``, ``orc``...) is passed to Spark as is.
    The declared columns and types are checked before any data is read. Later selections prune
    columns all the way into the scan.
    """
    reader = spark.read.format(fmt)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    df = reader.load(path)
    check_declared_columns(df, schema)
    return df.select(*[F.col(f.name) for f in schema.fields])


def project_columns(df: DataFrame, id_col: str = "photo_id", payload_col: str = "content", label_col: str = "label") -> DataFrame:
    """Keep only the row key, the payload and the label, in that order."""
    return df.select(id_col, payload_col, label_col)
