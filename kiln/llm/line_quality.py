"""Text quality, line by line: a conditional random field tells good lines from bad ones, and a text's score is their mean.

Each line is described by its own shape and that of its neighbours. As whole texts are labelled, all their lines are taken to
have the text's label when the model learns; what it learns about single lines and about neighbours then carries over to texts
that mix both. A text's score is the marginal probability that a line is good, averaged over its lines by length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm.chains import Chains, minimum
from kiln.llm.words import WHITE_SPACE, RangeHasher, inside_word, window_hashes, word_ranges

#: Labelled texts that the model learns from: those whose ids have the least hashes.
SAMPLE = 4000
#: Texts are read in steps of so many bytes, so that temporary arrays stay small.
STEP = 1 << 20
#: What a line's neighbours add to its description, by place in ``LineReader.own``.
SHARED = slice(2, 9)
FEATURES = 10 + 2 * 7


class LineReader:
    """Features of the lines of one text at a time."""

    def __init__(self) -> None:
        self.hasher, self.inside = RangeHasher(), inside_word(WHITE_SPACE)
        kinds = np.full(256, 4)  # anything else: punctuation and symbols
        kinds[list(b"abcdefghijklmnopqrstuvwxyz")], kinds[128:] = 0, 0
        kinds[list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")], kinds[list(b"0123456789")], kinds[list(WHITE_SPACE)] = 1, 2, 3
        self.kinds = kinds

    def own(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each line's description, and its length in bytes with its end."""
        ends = np.append(np.flatnonzero(data == 10), len(data))
        n = len(ends)
        kinds = np.zeros((n, 5))
        for at in range(0, len(data), STEP):
            piece = data[at : at + STEP]
            first, last = np.searchsorted(ends, (at, at + len(piece) - 1))
            line = np.searchsorted(ends[first : last + 1], np.arange(at, at + len(piece)))
            kinds[first : last + 1] += np.bincount(line * 5 + self.kinds[piece], minlength=5 * (last - first + 1)).reshape(-1, 5)
        size = np.diff(ends, prepend=-1)
        starts, stops = word_ranges(data, self.inside)
        words = self.hasher(data, starts, stops)
        line = np.searchsorted(ends, starts)
        count = np.bincount(line, minlength=n)
        threes = window_hashes(words, 3)
        whole = line[2:] == line[: len(threes)] if len(threes) else np.empty(0, bool)
        ink = np.maximum(kinds.sum(1) - kinds[:, 3], 1)
        return np.stack([
            np.ones(n), np.log1p(count) / 5, ink / np.maximum(count, 1) / 10, kinds[:, 1] / ink, kinds[:, 2] / ink, kinds[:, 4] / ink,
            _repeated(line, words, n), _repeated(line[: len(threes)][whole], threes[whole], n), _seen_before(line, words, n), count < 3,
        ], 1), size

    def __call__(self, text: pa.Buffer | None) -> tuple[np.ndarray, np.ndarray]:
        """Features of each line and its neighbours, and its weight. A null or empty text is one empty line."""
        own, size = self.own(np.frombuffer(text or b"", np.uint8))
        around = np.pad(own[:, SHARED], ((1, 1), (0, 0)))
        return np.hstack([own, around[:-2], around[2:]]), size


def _repeated(line: np.ndarray, items: np.ndarray, lines: int) -> np.ndarray:
    """For each line, the share of its ``items`` that repeat another one in it."""
    order = np.lexsort((items, line))
    again = (np.diff(items[order]) == 0) & (np.diff(line[order]) == 0)
    return np.bincount(line[order][1:][again], minlength=lines) / np.maximum(np.bincount(line, minlength=lines), 1)


def _seen_before(line: np.ndarray, words: np.ndarray, lines: int) -> np.ndarray:
    """For each line, whether an earlier one holds the same words in order."""
    out = np.zeros(lines, bool)
    if len(words):
        first = np.flatnonzero(np.diff(line, prepend=-1))
        place = np.arange(len(words)) - np.repeat(first, np.diff(np.append(first, len(words))))
        odd = (2 * place + 1).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) | np.uint64(1)
        _, earliest = np.unique(np.add.reduceat(words * odd, first), return_index=True)
        again = np.ones(len(first), bool)
        again[earliest] = False
        out[line[first]] = again
    return out


@dataclass
class LineModel:
    """What lines are judged by: weights of their features, and rewards for neighbours that are both bad, or both good."""

    weights: np.ndarray
    stay: np.ndarray

    def good(self, chains: Chains) -> np.ndarray:
        """The probability that each line is good, given all lines of its text."""
        return chains.marginals(self.weights, self.stay)[0]


def fit(texts: DataFrame, labels: DataFrame, sample: int = SAMPLE, steps: int = 40, text_col: str = "text", id_col: str = "doc_id") -> LineModel:
    """Learn from ``texts`` whose ids ``labels`` (id; label, 1 good or 0 bad) hold, at most ``sample`` of them.

    The sample is drawn from the labels by a hash of their ids, so only chosen texts leave their place. Features stay with the
    executors; each step of the search is a job that returns a gradient. Other labels and null ids are passed over. Without
    labelled texts, the model gives every line one half.
    """
    known = labels.where(F.col("label").isin(0, 1) & F.col("id").isNotNull()).select("id", F.col("label").cast("double").alias("label"))
    chosen = F.broadcast(known.orderBy(F.xxhash64("id"), "id", "label").limit(sample))
    rows = texts.select(F.col(id_col).alias("of"), F.col(text_col).alias("text")).join(chosen, F.col("of") == F.col("id"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = LineReader()
        for batch in batches:
            for label, text in zip(batch.column(0), batch.column(1)):
                yield pa.RecordBatch.from_arrays([pa.array([label.as_py()]), pa.array([reader(text.as_buffer())[0].tobytes()], pa.binary())], ["label", "lines"])

    def joined(parts: Iterator) -> Iterator[tuple[np.ndarray, Chains]]:
        """All texts of a partition as one set of chains."""
        found = [(x.label, np.frombuffer(x.lines).reshape(-1, FEATURES)) for x in parts]
        if found:
            labels, lines = zip(*found)
            yield np.array(labels), Chains(np.concatenate(lines), np.array([len(x) for x in lines]))

    chains = rows.select("label", "text").mapInArrow(describe, "label double, lines binary").rdd.mapPartitions(joined).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        sums = chains.map(lambda x: (len(x[0]), x[1].features.shape[0], x[1].features.sum(0), (x[1].features ** 2).sum(0))).collect()
        if not sums:
            return LineModel(np.zeros(FEATURES), np.zeros(2))
        texts_seen, lines, total, squares = (sum(x) for x in zip(*sums))
        scale = np.sqrt(squares / lines)
        scale[scale == 0] = 1.0

        def loss(x: np.ndarray) -> tuple[float, np.ndarray]:
            weights, stay = x[:-2] / scale, x[-2:]
            parts = chains.map(lambda c: c[1].loss(c[0], weights, stay)).collect()
            value, slope = sum(v for v, _ in parts) / texts_seen, sum(s for _, s in parts) / texts_seen
            return value + 1e-3 * x @ x, np.r_[slope[:-2] / scale, slope[-2:]] + 2e-3 * x

        found = minimum(loss, np.zeros(FEATURES + 2), steps)
    finally:
        chains.unpersist()
    return LineModel(found[:-2] / scale, found[-2:])


def line_scores(docs: DataFrame, model: LineModel, text_col: str = "text", lines: bool = False) -> DataFrame:
    """``docs`` with ``score``, from 0 to 1: the share of each text, by length, that is in good lines as ``model`` sees them.

    With ``lines``, the probability of every line comes too, in ``good_lines``. Null and empty texts are one empty line. A column
    of ``docs`` named like a new one is replaced.
    """

    @F.arrow_udf("score double, good_lines array<float>")
    def judge(texts: pa.Array) -> pa.Array:
        reader = LineReader()
        scores, probabilities = [], []
        for at in range(0, len(texts), 256):
            read = [reader(x.as_buffer()) for x in texts[at : at + 256]]
            lengths = np.array([len(size) for _, size in read])
            good = model.good(Chains(np.concatenate([x for x, _ in read]), lengths))
            starts = np.cumsum(lengths) - lengths
            size = np.concatenate([size for _, size in read])
            scores.append(np.clip(np.add.reduceat(good * size, starts) / np.add.reduceat(size, starts), 0, 1))
            probabilities += np.split(good.astype(np.float32), starts[1:]) if lines else [None] * len(read)
        return pa.StructArray.from_arrays([pa.array(np.concatenate(scores) if scores else [], pa.float64()), pa.array(probabilities, pa.list_(pa.float32()))], ["score", "good_lines"])

    judged = docs.withColumn("score", judge(text_col))
    return judged.withColumns({"good_lines": F.col("score.good_lines"), "score": F.col("score.score")}) if lines else judged.withColumn("score", F.col("score.score"))


def document_scores(spark: SparkSession, tables: str) -> DataFrame:
    """A quality score for every document, learned from labels outside the quarter that is held out to measure it."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    labels = spark.read.parquet(f"{tables}/labels.parquet").where(~held_out).select(F.col("doc_id").alias("id"), F.col("quality").alias("label"))
    model = fit(docs, labels)
    scored = line_scores(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
