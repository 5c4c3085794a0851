"""Hard negatives: for an anchor and a row like it, the rows of other labels that score just below that positive.

Scores are exact inner products of whole-number vectors. Rows and anchors are packed into blocks; every block of rows meets
every block of anchors once for the positives, and once more, when these are known, for the negatives in their windows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from kiln.llm.residues import primes_for, products, residues
from kiln.sources.cache import store_table

#: Rows in a block, anchors in a block, and anchors that are scored at once.
ROWS, ANCHORS, STEP = 16_384, 2_048, 128


def labelled_vectors(rows: DataFrame, scale: float = 256.0, id_col: str = "vec_id", label_col: str = "label", vector_col: str = "embedding") -> DataFrame:
    """``id``, ``label`` and ``vector``: floor(scale * x) for each component x.

    Rows without an id, label or vector, or with a null or non-finite component, are left out. Of rows that share an id, the one
    with the least label and vector counts.
    """
    x = F.transform(vector_col, lambda v: v.cast("double") * scale)
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    whole = F.struct(F.col(label_col).alias("label"), F.transform(x, lambda v: F.floor(v)).alias("vector"))
    kept = rows.where(F.coalesce(finite, F.lit(False)) & F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
    return kept.select(F.col(id_col).alias("id"), whole.alias("whole")).groupBy("id").agg(F.min("whole").alias("whole")).select("id", "whole.*")


def _packed(rows: DataFrame, size: int, width: int, more: tuple[str, ...] = ()) -> DataFrame:
    """``rows`` as blocks of up to ``size``: a number, and each column's values in one array or binary."""
    parts = max(1, -(-rows.count() // size))
    fields = {c: rows.schema[c].dataType.simpleString() for c in ("id", "label", *more)}

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, size):
                some = batch.slice(at, size)
                vectors = np.zeros((len(some), width), np.int64)
                lists = some.column("vector")
                lengths = np.diff(lists.offsets.to_numpy())
                vectors[np.repeat(np.arange(len(some)), lengths), np.concatenate([np.arange(n) for n in lengths])] = lists.flatten().to_numpy()
                columns = [some.column("block").slice(0, 1), *[pa.array([some.column(c).to_pylist()], pa.list_(some.column(c).type)) for c in fields]]
                yield pa.RecordBatch.from_arrays([*columns, pa.array([vectors.tobytes()], pa.binary())], ["block", *fields, "vectors"])

    dealt = rows.repartition(parts).withColumn("block", F.spark_partition_id())
    schema = ", ".join(["block int", *[f"{c} array<{t}>" for c, t in fields.items()], "vectors binary"])
    return rows.sparkSession.read.parquet(store_table(dealt.select("block", *fields, "vector").mapInArrow(pack, schema), "vector-blocks"))


Select = Callable[[np.ndarray, dict, dict], tuple[np.ndarray, ...]]


def _meet(anchors: DataFrame, rows: DataFrame, width: int, primes: tuple[int, ...], select: Select, schema: str) -> DataFrame:
    """What ``select`` finds in the scores of every block of ``anchors`` with every block of ``rows``."""
    last = anchors.agg(F.coalesce(F.max("block"), F.lit(0))).first()[0]
    asked = anchors.select(*[F.col(c).alias(f"anchor_{c}") for c in anchors.columns])
    cells = rows.drop("block").withColumn("anchor_block", F.explode(F.sequence(F.lit(0), F.lit(last)))).join(asked, "anchor_block")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {c: batch.column(c)[i] for c in batch.schema.names if c != "anchor_block"}
                tables = {c: np.frombuffer(row.pop(c).as_buffer(), np.int64).reshape(-1, width) for c in ("vectors", "anchor_vectors")}
                block = {c: np.array(x.as_py(), None if c != "anchor_positives" else object) for c, x in row.items()}
                near = residues(tables["vectors"], primes)
                for at in range(0, len(tables["anchor_vectors"]), STEP):
                    own = {c.removeprefix("anchor_"): x[at : at + STEP] for c, x in block.items() if c.startswith("anchor_")}
                    scores = products(residues(tables["anchor_vectors"][at : at + STEP], primes), near, primes)
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in select(scores, own, block)], names)

    names = [x.split()[0] for x in schema.split(", ")]
    return cells.mapInArrow(score, schema)


def best_in_windows(owner: np.ndarray, scores: np.ndarray, ids: np.ndarray, windows: np.ndarray, low: np.ndarray, high: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """For window i, the ``k`` best candidates of owner ``windows[i]`` with 100 times their score from ``low[i]`` to 100 * ``high[i]``.

    Returns window and candidate numbers. Higher scores come first, then smaller ids.
    """
    order = np.lexsort((ids, -scores, owner))
    owner, scores = owner[order], scores[order]
    # Candidates in order have rising keys, so a window's first one is found by bisection.
    span = int(max(np.abs(scores).max(initial=0), np.abs(high).max(initial=0))) + 1
    keys = owner * (2 * span + 1) + (span - scores)
    first = np.searchsorted(keys, windows * (2 * span + 1) + (span - high))
    at = first[:, None] + np.arange(k)
    there = at < len(keys)
    at = np.minimum(at, max(len(keys) - 1, 0))
    if not len(keys):
        return np.empty(0, int), np.empty(0, int)
    there &= (owner[at] == windows[:, None]) & (100 * scores[at] >= low[:, None])
    window, place = np.nonzero(there)
    return window, order[at[window, place]]


def hard_negatives(rows: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5, floor: int = 80) -> DataFrame:
    """Up to ``negatives`` rows for each of ``anchors`` and each of its positives; both tables hold id, label and vector.

    An anchor's positives are the ``positives`` other rows of its label with the highest scores. Negatives have other labels and
    score from ``floor`` percent of the positive's score up to that score; so a negative positive score has none. The
    best come first, ties by smaller id. Columns: ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id`` and both scores.
    """
    spark = rows.sparkSession
    size = rows.agg(F.max(F.size("vector")), F.max(F.aggregate("vector", F.lit(0).cast("decimal(38,0)"), lambda s, x: (s + x * x).cast("decimal(38,0)")))).first()
    width, largest = max(size[0] or 0, 1), int(size[1] or 0)
    primes = primes_for(largest)  # no inner product exceeds the largest square of a norm
    blocks = _packed(rows, ROWS, width)
    kind = rows.schema["id"].dataType.simpleString()

    def alike(scores: np.ndarray, own: dict, block: dict) -> tuple[np.ndarray, ...]:
        same = (own["label"][:, None] == block["label"]) & (own["id"][:, None] != block["id"])
        if same.shape[1] > positives:
            # Only scores that reach the k-th best can be among the best; ties are settled below.
            least = np.partition(np.where(same, scores, np.iinfo(np.int64).min), -positives, axis=1)[:, -positives, None]
            same &= scores >= least
        a, r = np.nonzero(same)
        everyone, top = np.arange(len(scores)), np.full(len(scores), largest)
        window, found = best_in_windows(a, scores[a, r], block["id"][r], everyone, np.full(len(scores), -100 * largest), top, positives)
        a, r = a[found], r[found]
        return own["id"][a], block["id"][r], scores[a, r]

    found = _meet(_packed(anchors, ANCHORS, width), blocks, width, primes, alike, f"anchor_id {kind}, positive_id {kind}, positive_score bigint")
    order = W.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    best = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= positives)
    best = best.groupBy("anchor_id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    best = spark.read.parquet(store_table(best, "positives"))
    known = anchors.join(best.withColumnRenamed("anchor_id", "id"), "id")

    def unlike(scores: np.ndarray, own: dict, block: dict) -> tuple[np.ndarray, ...]:
        window = np.repeat(np.arange(len(scores)), [len(x) for x in own["positives"]])
        ids, high = (np.array([p[c] for x in own["positives"] for p in x]) for c in ("positive_id", "positive_score"))
        low = floor * high
        top, bottom = (np.array([f(p["positive_score"] for p in x) for x in own["positives"]])[:, None] for f in (max, min))
        a, r = np.nonzero((own["label"][:, None] != block["label"]) & (scores <= top) & (100 * scores >= floor * bottom))
        w, found = best_in_windows(a, scores[a, r], block["id"][r], window, low, high, negatives)
        a, r = a[found], r[found]
        return own["id"][a], ids[w], high[w], block["id"][r], scores[a, r]

    schema = f"anchor_id {kind}, positive_id {kind}, positive_score bigint, negative_id {kind}, negative_score bigint"
    found = _meet(_packed(known, ANCHORS, width, ("positives",)), blocks, width, primes, unlike, schema)
    order = W.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def mined_negatives(spark: SparkSession, rows: DataFrame, every: int = 100) -> DataFrame:
    """Hard negatives of the rows (vec_id, label, embedding) whose id is divisible by ``every``, among all rows."""
    vectors = spark.read.parquet(store_table(labelled_vectors(rows), "labelled-vectors"))
    return hard_negatives(vectors, vectors.where(F.col("id") % every == 0))
