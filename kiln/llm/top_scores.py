"""Exact top-k search by inner product over an impact-ordered index of whole-number vectors.

An index block holds the postings (dimension, row, value) of up to ``BLOCK`` vectors in segments of falling
impact, the size of the value. A search adds up whole segments, largest impacts first. After each it knows how
much the rest could still add to any score. A query stops once its possible rows hold fewer values than the segments
left; those rows are scored exactly.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from kiln.sources.cache import store_table

#: Vectors in an index block, queries that meet a block at once, and queries scored in one step.
BLOCK, BATCH, STEP = 4096, 4096, 256
#: The least size of a value in each segment.
IMPACTS = (8, 4, 2, 0)


def whole_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", scale: float = 64.0) -> DataFrame:
    """``id`` and ``vector``: floor(scale * x) for each component x.

    Vectors that are null or hold a null or non-finite component are left out. Of rows that share an id, the one
    with the least vector counts.
    """
    x = F.transform(F.col(vector_col), lambda v: v.cast("double") * scale)
    whole = F.transform(x, lambda v: F.floor(v))
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    rows = vectors.where(F.coalesce(finite, F.lit(False))).select(F.col(id_col).alias("id"), whole.alias("vector"))
    return rows.where("id is not null").groupBy("id").agg(F.min("vector").alias("vector"))


def _table(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows; a shorter one counts as if zeros followed."""
    rows = [np.array(x, np.int64) for x in vectors.to_pylist()]
    out = np.zeros((len(rows), width), np.int64)
    for i, x in enumerate(rows):
        out[i, : len(x)] = x[:width]
    return out


def build_index(vectors: DataFrame) -> DataFrame:
    """One row per block and impact segment of ``vectors`` (id, vector), in ``BLOCK`` rows a block or so.

    ``ids`` are the block's vectors; posting i says that vector ``rows[i]`` has ``vals[i]`` in dimension ``dims[i]``.
    """
    blocks = vectors.count() // BLOCK + 1
    kind = vectors.schema["id"].dataType.simpleString()

    def build(group: pa.Table) -> pa.Table:
        group = group.sort_by("id")
        ids, lists = group["id"].to_pylist(), group["vector"].to_pylist()
        table = _table(group["vector"], max(map(len, lists)))
        size, out, above = np.abs(table), [], np.inf
        for impact in IMPACTS:
            rows, dims = np.nonzero((size >= max(impact, 1)) & (size < above))
            out.append((group["block"][0].as_py(), impact, ids, rows, dims, table[rows, dims]))
            above = impact
        kinds = [pa.int64(), pa.int32(), pa.list_(group["id"].type), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.list_(pa.int64())]
        return pa.table([pa.array(list(x), k) for x, k in zip(zip(*out), kinds)], names=["block", "impact", "ids", "rows", "dims", "vals"])

    placed = vectors.select(F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block"), "id", "vector")
    schema = f"block bigint, impact int, ids array<{kind}>, rows array<int>, dims array<int>, vals array<bigint>"
    return placed.groupBy("block").applyInArrow(build, schema)


class Segment(NamedTuple):
    """A block's values of one impact, a row for each vector and zero elsewhere, and what is known of lesser impacts."""

    values: np.ndarray
    #: 1 where a lesser value stands, each row's norm over these, and their number.
    lesser: np.ndarray
    norms: np.ndarray
    left: int


def segments_of(tables: list[np.ndarray]) -> list[Segment]:
    """``tables`` of values by falling impact as segments."""
    rest, out = sum(tables), []
    for table in tables:
        rest = rest - table
        out.append(Segment(table.astype(float), (rest != 0).astype(float), np.sqrt((rest.astype(float) ** 2).sum(1)), np.count_nonzero(rest)))
    return out


def best_of_block(queries: np.ndarray, own: np.ndarray, whole: np.ndarray, segments: list[Segment], k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each query the rows of a block, ``whole``, that may be among its ``k`` best, and their exact scores.

    ``own`` is the row that a query may not find, or -1. By the Cauchy-Schwarz inequality, what is not yet added
    changes a score by at most the norm of the row's rest times that of the query in the same dimensions.
    """
    found: list[tuple[np.ndarray, np.ndarray]] = [None] * len(queries)
    asked, scores, going = queries.astype(float), np.zeros((len(queries), len(whole))), np.arange(len(queries))
    for no, segment in enumerate(segments):
        scores += asked @ segment.values.T
        if no == 0 and len(segments) > 1:
            continue  # the largest impacts alone never suffice
        slack = np.sqrt(asked**2 @ segment.lesser.T) * segment.norms + 0.5
        mine = np.flatnonzero(own[going] >= 0), own[going][own[going] >= 0]
        low = scores - slack
        low[mine] = -np.inf
        least = np.partition(low, -k, axis=1)[:, -k, None] if len(whole) > k else -np.inf
        possible = scores + slack >= least
        possible[mine] = False
        stops = (possible.sum(1) * whole.shape[1] < segment.left) | (segment.left == 0)
        for i in np.flatnonzero(stops):
            rows = np.flatnonzero(possible[i])
            found[going[i]] = rows, whole[rows] @ queries[going[i]]
        going, asked, scores = going[~stops], asked[~stops], scores[~stops]
        if not len(going):
            break
    return found


def search(index: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of the ``k`` best rows for each of ``queries`` (id, vector).

    Scores are inner products; ties go to the smaller id. A query doesn't find its own id. With fewer rows than ``k``
    all are returned. Batches of queries meet every block; a task holds one block and one batch.
    """
    kind = queries.schema["id"].dataType.simpleString()
    batches = queries.count() // BATCH + 1
    last = index.agg(F.coalesce(F.max("block"), F.lit(0))).first()[0]
    segments = index.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(batches - 1))))
    asked = queries.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(batches)).cast("int"))
    asked = asked.withColumn("block", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(last).cast("bigint"))))

    def meet(block: pa.Table, batch: pa.Table) -> pa.Table:
        names, kinds = ["query_id", "vec_id", "score"], [batch["id"].type, batch["id"].type, pa.int64()]
        found: list[tuple] = []
        if len(block) and len(batch):
            block = block.sort_by([("impact", "descending")])
            ids = np.array(block["ids"][0].as_py())
            width = 1 + max([0, *(int(max(x.as_py(), default=0)) for x in block["dims"])])
            planes = []
            for rows, dims, values in zip(block["rows"], block["dims"], block["vals"]):
                plane = np.zeros((len(ids), width), np.int64)
                plane[rows.values.to_numpy(), dims.values.to_numpy()] = values.values.to_numpy()
                planes.append(plane)
            whole, parts = sum(planes), segments_of(planes)
            place = {x: i for i, x in enumerate(ids.tolist())}
            for at in range(0, len(batch), STEP):
                some = batch.slice(at, STEP)
                names_of = some["id"].to_pylist()
                own = np.array([place.get(x, -1) for x in names_of])
                for name, (rows, scores) in zip(names_of, best_of_block(_table(some["vector"], width), own, whole, parts, k)):
                    best = np.lexsort((ids[rows], -scores))[:k]
                    found.append((np.full(len(best), name), ids[rows[best]], scores[best]))
        columns = [np.concatenate(x) for x in zip(*found)] if found else [[], [], []]
        return pa.table([pa.array(x, t) for x, t in zip(columns, kinds)], names=names)

    pairs = segments.groupBy("block", "part").cogroup(asked.groupBy("block", "part"))
    scored = pairs.applyInArrow(meet, f"query_id {kind}, vec_id {kind}, score bigint")
    order = W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 vectors with the highest scores for every vector whose id is divisible by 20."""
    vectors = whole_vectors(spark.read.parquet(f"{tables}/embeddings.parquet"))
    vectors = spark.read.parquet(store_table(vectors, "whole-vectors"))
    index = spark.read.parquet(store_table(build_index(vectors), "impact-index"))
    return search(index, vectors.where("id % 20 = 0"), 20)
