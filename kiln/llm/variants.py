"""Spelling variants: words that differ in one letter, found through a trie of letter counts.

A word's letters fall into groups; how often each group occurs in it is the word's path through the trie. One inserted,
deleted or replaced letter adds at most one letter to a group and takes at most one from another, so a depth-first search
that may spend one surplus and one deficit reaches every variant. The words at its leaves are compared letter by letter.

The trie is cut below its first levels: each branch is searched by a task of its own, and large branches by several.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.sources.cache import store_table

#: Letter groups, told by a letter's last four bits, in the order of the trie's levels: common letters come first.
LEVELS = (5, 1, 9, 14, 15, 4, 2, 3, 12, 8, 13, 0, 7, 6, 11, 10)
#: Levels that decide which task searches a branch.
TOP = 4
#: Words in a piece of a branch, and word pairs that are compared at once.
PIECE, PAIRS = 20_000, 1 << 18
#: Different words that a task counts before it passes them on.
HELD = 500_000


def word_counts(docs: DataFrame, text_col: str = "text", min_length: int = 6, min_count: int = 5) -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts, for words of ``min_length`` letters that occur ``min_count`` times.

    Words are maximal runs of the letters A to Z and U+00C0 to U+00FF, with A to Z lower-cased. Null texts have none.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = re.compile(f"[a-zÀ-ÿ]{{{min_length},}}").findall
        counts: Counter = Counter()

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                if text.is_valid:
                    counts.update(find(text.as_buffer().to_pybytes().lower().decode()))  # bytes lower-case A to Z only
                if len(counts) > HELD:
                    yield rows()
                    counts.clear()
        yield rows()

    found = docs.select(F.col(text_col).alias("text")).mapInArrow(count, "word string, n bigint")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


class Words:
    """Words as flat letters, and their letter counts by trie level."""

    def __init__(self, words: list[str]) -> None:
        self.letters = np.frombuffer("".join(words).encode("latin-1"), np.uint8)
        self.lengths = np.fromiter(map(len, words), np.int64, len(words))
        self.starts = np.cumsum(self.lengths) - self.lengths
        place = np.empty(16, np.int64)
        place[list(LEVELS)] = np.arange(16)
        row = np.repeat(np.arange(len(words)), self.lengths)
        self.counts = np.bincount(row * 16 + place[self.letters & 15], minlength=16 * len(words)).reshape(-1, 16)
        self.shortest = int(self.lengths.min()) if len(words) else 0

    def ends(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """The first ``n`` letters of each word as one number, and the last ``n``."""
        everyone, digits = np.arange(len(self.lengths)), 256 ** np.arange(n)
        return self.padded(everyone, n) @ digits, self.padded(everyone, n, True) @ digits

    def padded(self, rows: np.ndarray, width: int, from_end: bool = False) -> np.ndarray:
        """The letters of some words from left to right, or from the end; zeros follow."""
        k = np.arange(width)
        at = (self.starts + self.lengths - 1)[rows, None] - k if from_end else self.starts[rows, None] + k
        return np.where(k < self.lengths[rows, None], self.letters[np.clip(at, 0, len(self.letters) - 1)], 0)


def one_edit_apart(a: Words, rows_a: np.ndarray, b: Words, rows_b: np.ndarray) -> np.ndarray:
    """For each pair of words, whether exactly one inserted, deleted or replaced letter turns one into the other."""
    out = np.zeros(len(rows_a), bool)
    shorter = np.minimum(a.lengths[rows_a], b.lengths[rows_b])
    differ = np.abs(a.lengths[rows_a] - b.lengths[rows_b])
    order = np.argsort(shorter, kind="stable")
    at = 0
    while at < len(order):
        # As many pairs as fit the bound, however long their words are.
        end = at + max(1, (16 * PAIRS) // int(shorter[order[min(at + PAIRS, len(order)) - 1]] + 1))
        some = order[at : min(end, at + PAIRS)]
        at += len(some)
        x, y, width = rows_a[some], rows_b[some], int(shorter[some].max()) + 1
        unlike = a.padded(x, width) != b.padded(y, width)
        ahead, behind = unlike.argmax(1), (a.padded(x, width, True) != b.padded(y, width, True)).argmax(1)
        # Equal beginnings and ends must cover the shorter word, but for a replaced letter.
        replaced = (differ[some] == 0) & (ahead + behind + 1 == shorter[some]) & unlike.any(1)
        out[some] = replaced | ((differ[some] == 1) & (ahead + behind >= shorter[some]))
    return out


def search_trie(index: Words, queries: Words) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``queries`` and of ``index`` that are one edit apart."""
    order = np.lexsort(index.counts.T[::-1])
    rows, wanted, found = index.counts[order], queries.counts, []
    # One edit leaves half of the shorter word as it was, before or after it. This tells most anagrams apart at once.
    half = min(6, min(index.shortest, queries.shortest) // 2)
    (head, tail), (query_head, query_tail) = index.ends(half), queries.ends(half)

    def leaf(q: np.ndarray, words: np.ndarray) -> None:
        possible = (query_head[q] == head[words]) | (query_tail[q] == tail[words])
        q, words = q[possible], words[possible]
        near = one_edit_apart(queries, q, index, words)
        found.append((q[near], words[near]))

    def walk(a: int, b: int, level: int, q: np.ndarray, surplus: np.ndarray, deficit: np.ndarray) -> None:
        """Go on with the queries ``q`` that reach the node of ``rows[a:b]``, and what each has spent."""
        if level == 16 or (b - a) * len(q) <= 4096:
            step = max(1, PAIRS // (b - a))
            for i in range(0, len(q), step):
                more = rows[None, a:b, level:] - wanted[q[i : i + step], None, level:]
                over, under = np.maximum(more, 0).sum(2), np.maximum(-more, 0).sum(2)
                x, y = np.nonzero((over + surplus[i : i + step, None] <= 1) & (under + deficit[i : i + step, None] <= 1))
                if len(x):
                    leaf(q[i + x], order[a + y])
            return
        column = rows[a:b, level]
        cuts = [0, *(np.flatnonzero(np.diff(column)) + 1), b - a]
        for start, end in zip(cuts, cuts[1:]):
            more = column[start] - wanted[q, level]
            on = (more == 0) | ((more == 1) & ~surplus) | ((more == -1) & ~deficit)
            if on.any():
                walk(a + start, a + end, level + 1, q[on], surplus[on] | (more[on] == 1), deficit[on] | (more[on] == -1))

    everyone = np.arange(len(wanted))
    if len(rows) and len(everyone):
        walk(0, len(rows), 0, everyone, np.zeros(len(everyone), bool), np.zeros(len(everyone), bool))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.empty(0, int), np.empty(0, int))


def near_words(words: DataFrame) -> DataFrame:
    """Each pair of ``words`` (word, n) that are one edit apart, once: ``a``, ``n_a``, ``b`` and ``n_b``."""

    @F.arrow_udf("bigint")
    def branch(column: pa.Array) -> pa.Array:
        return pa.array(Words(column.to_pylist()).counts[:, :TOP] @ (1 << 16 * np.arange(TOP)))

    placed = words.withColumn("key", branch("word"))
    sizes = placed.groupBy("key").agg(F.ceil(F.count("*") / PIECE).alias("pieces"))
    index = placed.join(sizes, "key").select("key", F.pmod(F.xxhash64("word"), "pieces").alias("piece"), F.lit(0).alias("role"), "word", "n")
    # Variants stand in the same branch or in one that differs by a surplus and a deficit at most. Seen from the other word, a
    # difference is its reverse, so only one of the two is asked for.
    unit = [1 << 16 * i for i in range(TOP)]
    steps = [0, *unit, *(unit[i] - unit[j] for i in range(TOP) for j in range(i + 1, TOP))]
    asked = placed.select(F.explode(F.array(*[F.col("key") + F.lit(x).cast("bigint") for x in steps])).alias("key"), F.col("key").alias("own"), "word", "n")
    asked = asked.join(sizes, "key").select(
        "key", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("pieces") - 1)).alias("piece"),
        F.when(F.col("key") == F.col("own"), 1).otherwise(2).alias("role"), "word", "n",
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, held, index = None, [], None
        for batch in batches:
            place = np.stack([batch.column(i).to_numpy() for i in range(3)], 1)
            starts = np.flatnonzero(np.r_[True, (place[1:] != place[:-1]).any(1)]) if len(place) else []
            for a, b in zip(starts, [*starts[1:], len(place)]):
                if tuple(place[a, :2]) != cell:
                    cell, held, index = tuple(place[a, :2]), [], None
                rows = batch.slice(a, b - a)
                if place[a, 2] == 0:
                    held.append(rows)
                    continue
                if index is None:
                    table = pa.Table.from_batches(held).combine_chunks()
                    index, names, n = Words(table["word"].to_pylist()), table["word"], table["n"]
                q, w = search_trie(index, Words(rows.column("word").to_pylist()))
                out = pa.table([rows.column("word").take(pa.array(q)), rows.column("n").take(pa.array(q)), names.take(pa.array(w)), n.take(pa.array(w))],
                               names=["a", "n_a", "b", "n_b"])
                if place[a, 2] == 1:  # both words ask in their common branch
                    out = out.filter(pa.compute.less(out["a"], out["b"]))
                yield from out.to_batches()

    cells = index.unionByName(asked).repartition("key", "piece").sortWithinPartitions("key", "piece", "role")
    return cells.mapInArrow(search, "a string, n_a bigint, b string, n_b bigint")


def spelling_variants(words: DataFrame, ratio: int = 5) -> DataFrame:
    """For each of ``words`` (word, n; no word twice) the more common spelling that it may stand for.

    ``n_near`` counts the words one edit apart. ``form`` is the most frequent of them (ties: the first in code-point order) if it
    occurs ``ratio`` times as often or more, with ``form_n`` its count; else both are null. ``root`` is where the forms of forms
    end, the word itself if it has none.
    """
    spark = words.sparkSession
    pairs = spark.read.parquet(store_table(near_words(words), "near-words"))
    both = pairs.select(F.col("a").alias("word"), F.struct((-F.col("n_b")).alias("less"), F.col("b").alias("near")).alias("near"))
    both = both.unionByName(pairs.select(F.col("b").alias("word"), F.struct((-F.col("n_a")).alias("less"), F.col("a").alias("near")).alias("near")))
    best = both.groupBy("word").agg(F.count("*").alias("n_near"), F.min("near").alias("best"))
    common = -F.col("best.less") >= ratio * F.col("n")
    found = words.join(best, "word", "left").select(
        "word", F.when(common, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(common, -F.col("best.less")).alias("form_n"),
    )
    found = spark.read.parquet(store_table(found, "forms"))

    # Counts grow with every form, so chains end; each round doubles the distance that roots look ahead.
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved"))
        roots = spark.read.parquet(store_table(roots, "roots"))
        if roots.where("moved").isEmpty():
            break
        roots = roots.drop("moved")
    return found.join(roots.select("word", "root"), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
