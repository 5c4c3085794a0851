"""Groups of near copies: MinHash banding, sketches, exact confirmation and connected components.

Texts are linked when the Jaccard similarity of their five-word shingles is at least a given percentage.
Banded minima bring such texts into common buckets. In a bucket, parity sketches bound from below how many
shingles two texts differ in, which rules out nearly all pairs that aren't linked; of the others, a bucket
returns only enough pairs to hold its groups together. Those are confirmed on the full shingle sets.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm.components import connected_components
from kiln.llm.words import WHITE_SPACE, RangeHasher, inside_word, mixed, window_hashes, word_ranges
from kiln.sources.cache import store_table

SHINGLE = 5
#: Minima in a band, and how often all bands may miss a pair exactly at the threshold.
ROWS, MISSED = 5, 5e-7
#: Members that one bucket compares at once; larger buckets are compared tile by tile.
TILE = 4096
#: Ids that may be sent to all executors (16 MB); more are joined by a shuffle.
FEW = 2_000_000


def bands_needed(similarity: int, rows: int = ROWS) -> int:
    """How many bands of ``rows`` minima find pairs from ``similarity`` percent up; 25 for 85 percent."""
    if not 50 < similarity <= 100:
        raise ValueError(f"similarity is a percentage above 50, not {similarity}")
    return 1 if similarity == 100 else math.ceil(math.log(MISSED) / math.log(1 - (similarity / 100) ** rows))


class Shingler:
    """Shingle hashes of one text at a time, and what is kept of them."""

    def __init__(self, similarity: int, rows: int = ROWS) -> None:
        self.hasher, self.inside = RangeHasher(), inside_word(WHITE_SPACE)
        self.rows, bands = rows, bands_needed(similarity, rows)
        random = mixed(np.arange(1, 2 * bands * rows + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)).astype(np.uint32)
        self.factors, self.offsets = random[::2, None] | np.uint32(1), random[1::2, None]
        self.band_no = np.arange(bands, dtype=np.uint64)

    def shingles(self, text: pa.Buffer | None) -> np.ndarray:
        """Sorted distinct hashes of the runs of five words; of the whole text if it is shorter."""
        data = np.frombuffer((text or pa.py_buffer(b"")).to_pybytes().lower(), np.uint8)  # of A to Z only
        words = self.hasher(data, *word_ranges(data, self.inside))
        return np.unique(window_hashes(words, min(SHINGLE, len(words)))) if len(words) else np.empty(0, np.uint64)

    def bands(self, shingles: np.ndarray) -> np.ndarray:
        """A key for each band: a hash of its minima under universal hash functions."""
        x = (shingles >> np.uint64(32)).astype(np.uint32)
        least = np.full(len(self.factors), 0xFFFFFFFF, np.uint32)
        for at in range(0, len(x), 1024):
            least = np.minimum(least, (self.factors * x[None, at : at + 1024] + self.offsets).min(1))
        return mixed(window_hashes(least.astype(np.uint64), self.rows)[:: self.rows] + self.band_no).view(np.int64)

    def sketch(self, shingles: np.ndarray) -> bytes:
        """Whether each of 4 to 8 bits a shingle is hit an odd number of times.

        Two sketches differ in no more bits than their sets differ in shingles. Half a sketch combined with
        the other half is the sketch of half the size.
        """
        bits = max(256, 1 << (4 * len(shingles) - 1).bit_length())
        hit = np.bincount((shingles & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
        return np.packbits(hit.astype(np.uint8), bitorder="little").tobytes()


def probable_links(sizes: np.ndarray, sketches: list[bytes], groups: np.ndarray, all_pairs: bool, similarity: int) -> list[tuple[int, int]]:
    """Pairs of members of different groups whose sketches allow a link.

    Either all of them, or as few as join the same groups: then a pair joins the groups of its members.
    """
    found = []
    groups = groups.copy()
    widths = np.array([len(x) for x in sketches])
    for width in np.unique(widths):
        # Linked sets differ in size by less than half, so their sketches have equal widths or one is twice the other.
        own, near = np.flatnonzero(widths == width), np.flatnonzero((widths == width) | (widths == 2 * width))
        table = np.empty((len(near), width // 8), np.uint64)
        for row, i in enumerate(near):
            bits = np.frombuffer(sketches[i], np.uint64)
            table[row] = bits if len(bits) == width // 8 else bits[: width // 8] ^ bits[width // 8 :]
        place = np.searchsorted(near, own)
        for i, at in zip(own, place):
            later = (widths[near] > width) | (near > i)
            later &= groups[near] != groups[i]
            others = np.flatnonzero(later)
            if not len(others):
                continue
            differ = np.bitwise_count(table[others] ^ table[at]).sum(1, dtype=np.int64)
            allowed = differ * (100 + similarity) <= (100 - similarity) * (sizes[near[others]] + sizes[i])
            others, differ = near[others[allowed]], differ[allowed]
            if all_pairs:
                found += [(int(i), int(j)) for j in others]
                continue
            for j in others[np.argsort(differ, kind="stable")]:
                if groups[j] != groups[i]:
                    found.append((int(i), int(j)))
                    groups[groups == groups[j]] = groups[i]
    return found


def _compare(members: DataFrame, all_pairs: bool, similarity: int) -> DataFrame:
    """``key``, ``a`` and ``b``: the probable links in each bucket of ``members`` (key, cell, id, part, size, sketch)."""
    kind = members.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, rows, out = None, [], []
        schema = None

        def links() -> None:
            if len(rows) > 1:
                ids, parts, sizes, sketches = zip(*rows)
                _, groups = np.unique(np.array(parts), return_inverse=True)
                out.extend((bucket[0], *sorted((ids[i], ids[j]))) for i, j in probable_links(np.array(sizes), list(sketches), groups, all_pairs, similarity))

        for batch in batches:
            schema = schema or pa.schema([("key", pa.int64()), ("a", batch.schema.field("id").type), ("b", batch.schema.field("id").type)])
            for key, cell, *row in zip(*[c.to_pylist() for c in batch.columns]):
                if (key, cell) != bucket:
                    links()
                    bucket, rows = (key, cell), []
                rows.append(row)
            if len(out) > 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(x, k.type) for x, k in zip(zip(*out), schema)], schema=schema)
                out.clear()
        links()
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(x, k.type) for x, k in zip(zip(*out), schema)], schema=schema)

    dealt = members.select("key", "cell", "id", "part", "size", "sketch").repartition("key", "cell").sortWithinPartitions("key", "cell", "id")
    return dealt.mapInArrow(run, f"key bigint, a {kind}, b {kind}")


def _confirm(pairs: DataFrame, shingle_sets: Callable[[DataFrame], DataFrame], similarity: int) -> DataFrame:
    """``a``, ``b`` and ``linked`` for each pair, from the full shingle sets (id, shingles) of the ids in it."""
    full = shingle_sets(pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct())
    full = full.sparkSession.read.parquet(store_table(full, "shingle-sets"))

    @F.arrow_udf("boolean")
    def linked(a: pa.Array, b: pa.Array) -> pa.Array:
        out = []
        for x, y in zip(a, b):
            x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
            both = len(np.intersect1d(x, y, assume_unique=True))
            out.append(100 * both >= similarity * (len(x) + len(y) - both))
        return pa.array(out, pa.bool_())

    a, b = (full.select(F.col("id").alias(x), F.col("shingles").alias(f"{x}_set")) for x in "ab")
    return pairs.join(a, "a").join(b, "b").select("a", "b", linked("a_set", "b_set").alias("linked"))


def linked_groups(sets: DataFrame, shingle_sets: Callable[[DataFrame], DataFrame], similarity: int) -> DataFrame:
    """``node`` and ``component``, its least reachable id, for every one of ``sets`` that is linked with another.

    ``sets`` is a stored table of distinct shingle sets (id, size, bands, sketch); ``shingle_sets`` gives the full
    set (id, shingles) of each row of a table of ids.
    """
    spark = sets.sparkSession
    keys = sets.select("id", F.explode("bands").alias("key"))
    shared = keys.groupBy("key").agg(F.count("*").alias("members")).where("members > 1")
    tiles = F.ceil(F.col("members") / TILE)
    own = F.pmod(F.xxhash64("id"), tiles)
    cells = F.transform(F.sequence(F.lit(0), tiles - 1), lambda x: F.least(x, own) * tiles + F.greatest(x, own))
    members = keys.join(shared, "key").select("key", "id", F.explode(cells).alias("cell"))
    members = members.join(sets.select("id", "size", "sketch"), "id")

    links = spark.read.parquet(store_table(_compare(members.withColumn("part", F.col("id")), False, similarity), "probable-links"))
    checked = spark.read.parquet(store_table(_confirm(links.select("a", "b").distinct(), shingle_sets, similarity), "links"))
    groups = connected_components(checked.where("linked"))
    refuted = checked.where("not linked")
    if not refuted.isEmpty():
        # A bucket counted on a link that isn't one: it now returns every probable link between different groups.
        again = links.join(refuted, ["a", "b"], "left_semi").select("key").distinct()
        members = members.join(again, "key", "left_semi").join(groups.withColumnRenamed("node", "id"), "id", "left")
        more = _compare(members.withColumn("part", F.coalesce("component", "id")), True, similarity).select("a", "b").distinct()
        more = spark.read.parquet(store_table(more.join(refuted, ["a", "b"], "left_anti"), "probable-links"))
        groups = connected_components(checked.unionByName(_confirm(more, shingle_sets, similarity)).where("linked"))
    return groups


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: int = 85) -> DataFrame:
    """The group of near copies, alike by ``similarity`` percent or more, that each row of ``docs`` belongs to.

    Columns: the id, ``n_shingles``, ``component_id`` (the least id reachable over links, itself included) and
    ``kept``, true for the row with that id. Words are runs of anything but ASCII white space, with A to Z
    lower-cased. A text of fewer than five words is one shingle; a null, empty or blank text has none and is
    linked with nothing. Ids should be unique: rows that repeat one are compared by one of their texts.
    A row without an id links nothing, but belongs to the group of a row with the same shingles.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler(similarity)
        salt = np.uint64(0xD6E8FEB86659FD93)
        for batch in batches:
            rows = []
            for text in batch.column(1):
                x = shingler.shingles(text.as_buffer())
                if not len(x):
                    rows.append((0, None, None, None))
                    continue
                same = np.array([mixed(x).sum(), mixed(x ^ salt).sum()], np.uint64).tobytes()
                rows.append((len(x), same, shingler.bands(x), shingler.sketch(x)))
            kinds = [pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.binary()]
            columns = [pa.array(x, k) for x, k in zip(zip(*rows), kinds)] if rows else [pa.array([], k) for k in kinds]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["id", "size", "same", "bands", "sketch"])

    schema = f"id {kind}, size bigint, same binary, bands array<bigint>, sketch binary"
    shingled = spark.read.parquet(store_table(texts.mapInArrow(features, schema), "shingles"))

    # Texts with equal sets are one text from here on, named by their least id.
    one = shingled.where("size > 0 and id is not null").groupBy("same").agg(F.min("id").alias("id"), *[F.first(x).alias(x) for x in ("size", "bands", "sketch")])
    one = spark.read.parquet(store_table(one, "distinct-sets"))

    def shingle_sets(ids: DataFrame) -> DataFrame:
        def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            shingler = Shingler(similarity)
            for batch in batches:
                found = [shingler.shingles(x.as_buffer()).tobytes() for x in batch.column(1)]
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], ["id", "shingles"])

        needed = texts.join(F.broadcast(ids) if ids.count() <= FEW else ids, "id", "left_semi").dropDuplicates(["id"])
        return needed.mapInArrow(sets, f"id {kind}, shingles binary")

    groups = linked_groups(one, shingle_sets, similarity)
    named = one.select("same", "id").join(groups.withColumnRenamed("node", "id"), "id", "left")
    named = named.select("same", F.coalesce("component", "id").alias("component"))
    out = shingled.select("id", "size", "same").join(named, "same", "left")
    component = F.coalesce("component", "id")
    return out.select(F.col("id").alias(id_col), F.col("size").alias("n_shingles"), component.alias("component_id"), (F.col("id") == component).alias("kept"))


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: int = 85) -> DataFrame:
    """One row of ``docs`` for each group of near copies, that with the least id, with all its columns.

    Rows without an id are all kept.
    """
    named, unnamed = docs.where(F.col(id_col).isNotNull()), docs.where(F.col(id_col).isNull())
    kept = near_copies(named, id_col, text_col, similarity).where("kept").select(id_col).distinct()
    return named.join(kept, id_col, "left_semi").dropDuplicates([id_col]).unionByName(unnamed)


def document_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with its group of near copies, linked from 85 percent."""
    return near_copies(spark.read.parquet(f"{tables}/documents.parquet"), similarity=85)
