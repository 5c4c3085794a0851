"""Saved training states: all that a run needs to go on after a stop."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from kiln.session import fresh_dir

SCHEMA = (
    "trial int, epoch int, steps_done bigint, class_index int, label string, "
    "weights array<double>, bias double, momentum array<double>"
)


@dataclass
class TrainingState:
    """Heads and momentum (trials, classes, inputs + 1) after ``epoch``, and the steps taken since the start."""

    epoch: int
    steps_done: int
    packed: np.ndarray
    velocity: np.ndarray
    labels: list

    def check(self, labels: list, shape: tuple, steps_per_epoch: int) -> None:
        """Refuse to continue on other classes, inputs or trials, or on a feed of another length."""
        if self.labels != list(labels) or self.packed.shape != shape:
            raise ValueError(f"the saved state has other classes, inputs or trials: {self.packed.shape}, not {shape}")
        if self.steps_done != (self.epoch + 1) * steps_per_epoch:
            raise ValueError(f"the saved state took {self.steps_done} steps in {self.epoch + 1} epochs, but an epoch has {steps_per_epoch} now")

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """One row per trial and class; the last value of ``momentum`` is the bias's."""
        rows = [
            (t, self.epoch, self.steps_done, k, label, w[:-1].tolist(), float(w[-1]), v.tolist())
            for t in range(len(self.packed)) for k, (label, w, v) in enumerate(zip(self.labels, self.packed[t], self.velocity[t]))
        ]
        return spark.createDataFrame(rows, SCHEMA)

    def save(self, spark: SparkSession, folder: str) -> str:
        """Write the state to a folder of its own below ``folder``; returns its path."""
        path = fresh_dir(spark, f"epoch-{self.epoch}", folder)
        self.to_frame(spark).coalesce(1).write.parquet(path)
        return path

    @classmethod
    def last(cls, spark: SparkSession, folder: str) -> "TrainingState | None":
        """The state after the latest epoch that was saved whole, or None."""
        complete = saved_states(spark, folder)
        if not complete:
            return None
        rows = spark.read.schema(SCHEMA).parquet(complete[max(complete)]).orderBy("trial", "class_index").collect()
        trials = rows[-1].trial + 1
        packed = np.array([[*r.weights, r.bias] for r in rows]).reshape(trials, len(rows) // trials, -1)
        velocity = np.array([r.momentum for r in rows]).reshape(packed.shape)
        return cls(rows[0].epoch, rows[0].steps_done, packed, velocity, [r.label for r in rows if r.trial == 0])


def saved_states(spark: SparkSession, folder: str) -> dict[int, str]:
    """The path of each epoch's state below ``folder`` that was written to its end (marked by ``_SUCCESS``)."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/kiln-epoch-*/_SUCCESS")
    files = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = [status.getPath().getParent() for status in files.globStatus(pattern) or []]
    return {int(path.getName().split("-")[2]): path.toString() for path in found}


def read_states(spark: SparkSession, folder: str) -> DataFrame:
    """Every state saved below ``folder``, one row per epoch, trial and class."""
    return spark.read.schema(SCHEMA).parquet(*saved_states(spark, folder).values())
