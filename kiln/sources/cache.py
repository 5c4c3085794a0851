"""Dataset caches: write splits once under the cache root and reopen them through handles.

Every call writes to a new directory of its own (never reused), both splits in one action with
``partitionBy``, so the two splits always come from the same input. A handle records the path,
schema and row count and is saved next to the data, so a later session (or a restarted driver)
reopens the cache without recomputing it. ``delete`` removes only the directory the call made.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kiln.session import fresh_dir

# Directories this process wrote; only these may be deleted through a handle.
_WRITTEN: set = set()


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file where Spark writes its tables."""
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    jvm = spark.sparkContext._jvm
    data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    stream.close()
    return bytes(data).decode("utf-8")


@dataclass
class DatasetHandle:
    """A stored dataset: where it lives, its schema and its row count.

    ``added`` names a table of rows that joined the dataset later, under the split they belong to.
    """

    name: str
    path: str
    schema: T.StructType
    n_rows: int
    added: str | None = None

    def open(self, spark: SparkSession) -> DataFrame:
        """Read the stored rows back with the recorded schema; nothing upstream is recomputed."""
        rows = spark.read.schema(self.schema).parquet(self.path).select(*self.schema.names)
        if self.added is None:
            return rows
        more = spark.read.parquet(self.added).where(F.col("split") == self.name.rpartition(":")[2])
        return rows.unionByName(more.select(*self.schema.names))

    def to_json(self) -> str:
        return json.dumps({"name": self.name, "path": self.path, "schema": self.schema.jsonValue(), "n_rows": self.n_rows, "added": self.added})

    @classmethod
    def from_json(cls, text: str) -> "DatasetHandle":
        d = json.loads(text)
        return cls(d["name"], d["path"], T.StructType.fromJson(d["schema"]), int(d["n_rows"]), d.get("added"))

    def save(self, spark: SparkSession, handle_path: str) -> None:
        write_text(spark, handle_path, self.to_json())

    @classmethod
    def load(cls, spark: SparkSession, handle_path: str) -> "DatasetHandle":
        return cls.from_json(read_text(spark, handle_path))

    def delete(self, spark: SparkSession) -> None:
        """Remove the stored rows (this handle's own directory), if this process wrote them.

        A handle reopened from a saved file refers to data another run wrote; it is left alone.
        """
        if self.path not in _WRITTEN:
            raise PermissionError(f"{self.path} was not written by this process; not deleting it")
        fs, p = _fs(spark, self.path)
        fs.delete(p, True)
        _WRITTEN.discard(self.path)


def materialize_splits(
    df: DataFrame,
    split_col: str = "split",
    root: str | None = None,
    name: str = "dataset",
    partition_col: str | None = None,
) -> dict[str, DatasetHandle]:
    """Write every split of ``df`` in one action to a fresh directory; return a handle per split.

    Rows are written by the tasks that hold them. With ``partition_col`` (see ``deal_splits``) each split is stored
    in partitions, ``<split>/<partition_col>=<n>``, which any number of tasks fill and read.
    Handles are saved as ``<dir>/_handles/<split>.json``.
    """
    spark = df.sparkSession
    base = fresh_dir(spark, name, root)
    folders = [split_col] if partition_col is None else [split_col, partition_col]
    df.write.partitionBy(*folders).parquet(base)
    schema = T.StructType([f for f in df.schema.fields if f.name not in folders])
    counts = {r[0]: r[1] for r in spark.read.parquet(base).groupBy(split_col).count().collect()}
    handles = {}
    for split, n in sorted(counts.items()):
        h = DatasetHandle(f"{name}:{split}", f"{base}/{split_col}={split}", schema, int(n))
        h.save(spark, f"{base}/_handles/{split}.json")
        _WRITTEN.add(h.path)
        handles[split] = h
    return handles


def handles_frame(spark: SparkSession, handles: dict[str, DatasetHandle]) -> DataFrame:
    """One row per split: ``split, path, n_rows``."""
    return spark.createDataFrame(
        [(k, h.path, h.n_rows) for k, h in sorted(handles.items())], "split string, path string, n_rows bigint"
    )


def open_splits(spark: SparkSession, handles: dict[str, DatasetHandle], split_col: str = "split") -> DataFrame:
    """All splits read back through their handles, with the split column restored."""
    frames = [h.open(spark).withColumn(split_col, F.lit(k)) for k, h in sorted(handles.items())]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def store_table(df: DataFrame, kind: str, root: str | None = None, partition_by: tuple[str, ...] = ()) -> str:
    """Write ``df`` once to a fresh directory below the cache root and return the path."""
    path = fresh_dir(df.sparkSession, kind, root)
    df.write.partitionBy(*partition_by).parquet(path)
    return path
