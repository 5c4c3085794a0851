"""Shards as a training worker opens them: Parquet files and a small handle, read with PyArrow and without Spark."""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs

#: Name of the handle that lies in a shard's folder; readers of the folder's rows pass over it.
HANDLE = "_shard.json"


def open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """PyArrow's file system for a folder that Spark wrote, and the folder's name there."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    if "://" not in path:
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


@dataclass
class ShardHandle:
    """One worker's rows of one split: its folder, columns and rows, and the batches it takes per epoch."""

    split: str
    shard: int
    path: str
    columns: list[str]
    n_rows: int
    steps: int
    num_classes: int

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @classmethod
    def load(cls, path: str) -> "ShardHandle":
        """The handle that lies in the shard's folder ``path``."""
        files, folder = open_folder(path)
        with files.open_input_stream(f"{folder}/{HANDLE}") as stream:
            return cls(**json.loads(stream.read()))

    def batches(self, columns: list[str] | None = None) -> Iterator[pa.Table]:
        """The shard's mini-batches in order, each with its rows in order; a few rows are in memory at a time."""
        columns = columns or self.columns
        files, folder = open_folder(self.path)
        names = [x.path for x in files.get_file_info(fs.FileSelector(folder)) if x.path.endswith(".parquet")]
        runs = [_steps(files, name, [*dict.fromkeys([*columns, "step", "slot"])]) for name in names]
        for _, parts in groupby(heapq.merge(*runs, key=itemgetter(0)), itemgetter(0)):
            yield pa.concat_tables([rows for _, rows in parts]).sort_by("slot").select(columns)


def _steps(files: fs.FileSystem, name: str, columns: list[str]) -> Iterator[tuple[int, pa.Table]]:
    """The rows of each step in one file, whose rows are in order of steps; a long step may come in pieces."""
    with pq.ParquetFile(files.open_input_file(name)) as file:
        for batch in file.iter_batches(256, columns=columns):
            step = batch.column("step").to_numpy()
            starts = np.flatnonzero(np.diff(step, prepend=-1))
            for a, b in zip(starts, [*starts[1:], len(step)]):
                yield int(step[a]), pa.Table.from_batches([batch.slice(a, b - a)])
