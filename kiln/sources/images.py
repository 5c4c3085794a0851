"""Decoding encoded image bytes (PNG, JPEG) held in a binary column into RGB pixels.

Spark's built-in ``image`` source decodes files with the JVM's ImageIO, so the default route
stages each distinct content as a file named by its SHA-256 in a fresh folder below the shared
root. One pass reads every content once, shuffles no bytes and records a manifest of ``(kept
columns, hash)``. The files are read with ``spark.read.format('image')``, and the pixels joined
back by hash. Spark's driver lists staged files, so a large table is staged in rounds, each for a
share of the hashes; a round's files are deleted before the next one. Identical bytes under
different ids are decoded once, and a hot content shared by many rows is still one file; the join
back keeps such a content from landing on one task (see :func:`join_pixels`).

A user-supplied ``decoder`` (bytes -> ``(H, W, C)`` uint8 array, or ``None`` for
bytes that are not an image) runs inside ``mapInArrow`` instead, with no staging and no join.

The image source yields BGR(A) or grey rows, and ``height = -1`` for bytes it cannot decode.
Output pixels are always 8-bit RGB, row-major, top row first: grey ``g`` becomes ``(g, g, g)``
and alpha is dropped, not blended. Only complete PNG or JPEG files are staged (signature and
end marker), since the codec tolerates some files that are cut short.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kiln.session import fresh_dir, setting
from kiln.sources.quarantine import write_apart

#: What a caller's own decoder does: encoded bytes to pixels, or None if they are no image.
Decoder = Callable[[bytes], "np.ndarray | None"]

# File signatures: PNG starts with 8 fixed bytes, JPEG with its start-of-image marker and another marker.
PNG_SIGNATURE = bytes([0x89, 0x50, 0x4E, 0x47, 0x0D, 0x0A, 0x1A, 0x0A])
JPEG_SIGNATURE = bytes([0xFF, 0xD8, 0xFF])


def _has_end_chunk(b: bytes) -> bool:
    """Whether a PNG's chunks lead to its IEND chunk, whatever follows it."""
    at = 8
    while at + 12 <= len(b):
        size = int.from_bytes(b[at : at + 4], "big")
        if b[at + 4 : at + 8] == b"IEND":
            return True
        at += 12 + size
    return False


def _has_end_marker(b: bytes) -> bool:
    """Whether a JPEG's segments and scans lead to its end-of-image marker, whatever follows it."""
    at = 2
    while (at := b.find(b"\xff", at)) >= 0 and at + 1 < len(b):
        marker = b[at + 1]
        if marker == 0xD9:
            return True
        if marker == 0xFF:  # a fill byte before a marker
            at += 1
        elif marker in (0x00, 0x01) or 0xD0 <= marker <= 0xD8:  # scan data, or a marker without a segment
            at += 2
        else:
            at += 2 + int.from_bytes(b[at + 2 : at + 4], "big")
    return False


def is_complete_image_file(b: bytes | None) -> bool:
    """True for bytes that start like a PNG or JPEG and hold all of it; more bytes may follow.

    The image codec decodes some files that are cut short; this structural check rejects them.
    """
    if not b:
        return False
    if b[:8] == PNG_SIGNATURE:
        return _has_end_chunk(b)
    return b[:3] == JPEG_SIGNATURE and _has_end_marker(b)


def codec_content(b: bytes) -> bytes:
    """The file as the image codec should read it.

    The codec keeps the low byte of 16-bit grey samples. Such a PNG has the same bytes as one with 8-bit grey
    and alpha, so its header is changed to say that, and the high byte is read as grey.
    """
    if b[:8] != PNG_SIGNATURE or b[12:16] != b"IHDR" or (b[24], b[25]) != (16, 0):
        return b
    header = b[12:24] + bytes([8, 4]) + b[26:29]
    return b[:12] + header + zlib.crc32(header).to_bytes(4, "big") + b[33:]


PIXEL_FIELDS = [
    T.StructField("height", T.IntegerType()),
    T.StructField("width", T.IntegerType()),
    T.StructField("channels", T.IntegerType()),
    T.StructField("data", T.BinaryType()),
]


def to_rgb(pixels: np.ndarray, channels: int, bgr: bool) -> np.ndarray:
    """``(H, W, channels)`` uint8 to ``(H, W, 3)`` RGB: grey is repeated, alpha dropped."""
    if channels == 1:
        return np.repeat(pixels[:, :, :1], 3, axis=2)
    rgb = pixels[:, :, :3]
    return rgb[:, :, ::-1] if bgr else rgb


# Staged files that exist, and are listed, at once.
FILES_PER_ROUND = 50_000
# A pixel table up to this size on disk is broadcast to the rows that need it.
BROADCAST_PIXEL_BYTES = 64 * 1024 * 1024
# Rows per task for one content shared by many rows; hotter contents are salted across tasks.
HOT_KEY_ROWS = 10_000
# Most hot contents salted individually; rows of any others still join exactly, unsalted.
MAX_HOT_KEYS = 100_000
SALT_SEED = 12345


def _on_file_system(spark, path: str):
    """Spark's file system for ``path``, and the path in full, with its scheme."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return files, files.makeQualified(p)


def _path_bytes(spark, path: str) -> int:
    files, p = _on_file_system(spark, path)
    return int(files.getContentSummary(p).getLength())


def worker_uri(spark, path: str) -> str:
    """``path`` as tasks must name it to write where Spark reads: with its scheme, as PyArrow spells it."""
    uri = _on_file_system(spark, path)[1].toString()
    return uri.replace("s3a://", "s3://", 1)


def join_pixels(rows: DataFrame, pixels: DataFrame, pixel_bytes: int) -> DataFrame:
    """Rows joined to their pixels by content hash, so that no task expands a hot content alone.

    A small pixel table is broadcast and the rows, dealt round-robin, stream past it. A large
    one is joined by sort-merge on ``(key, salt)``: a content shared by more than
    ``HOT_KEY_ROWS`` rows has its pixel row copied once per salt and its rows spread over the
    salts with a seeded random draw, so its output is produced by many tasks.
    """
    spark = rows.sparkSession
    if pixel_bytes <= BROADCAST_PIXEL_BYTES:
        # The narrow rows are dealt round-robin first, so the image work after the join runs on
        # many tasks even when the input had few partitions or one content dominates.
        parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
        return rows.repartition(parts).join(F.broadcast(pixels), "key", "inner")
    hot = (
        rows.where(F.col("key").isNotNull()).groupBy("key").count()
        .where(F.col("count") > HOT_KEY_ROWS).orderBy(F.desc("count")).limit(MAX_HOT_KEYS).collect()
    )
    if not hot:
        return rows.hint("merge").join(pixels, "key", "inner")
    salts = spark.createDataFrame([(r["key"], -(-r["count"] // HOT_KEY_ROWS)) for r in hot], "key string, salts int")
    n = F.coalesce(F.col("salts"), F.lit(1))
    salted_rows = rows.join(F.broadcast(salts), "key", "left").withColumn(
        "salt", F.floor(F.rand(SALT_SEED) * n).cast("int")
    ).drop("salts")
    salted_pixels = pixels.join(F.broadcast(salts), "key", "left").withColumn(
        "salt", F.explode(F.sequence(F.lit(0), n - 1))
    ).drop("salts")
    return salted_rows.hint("merge").join(salted_pixels, ["key", "salt"], "inner").drop("salt")


def staging_rounds(n_rows: int) -> int:
    """Rounds that stage ``n_rows`` contents; a tenth is left free, as hashes don't fill rounds quite evenly."""
    return max(1, -(-n_rows * 10 // (FILES_PER_ROUND * 9)))


def _file_writer(stage: str, turn: int):
    """For use in a task: a function that writes a content as ``files-<turn>/<key>``.

    A file is written under a unique temporary name and renamed into place, so tasks (or task
    retries) that meet the same content concurrently never expose a partial file.
    """
    from pyarrow import fs

    if stage.startswith("file:"):  # the path after it is taken as it is, not as an encoded URI
        filesystem, base = fs.LocalFileSystem(), "/" + stage.removeprefix("file:").lstrip("/")
    else:
        filesystem, base = fs.FileSystem.from_uri(stage)

    def write(key: str, content: bytes) -> None:
        tmp = f"{base}/tmp-{uuid.uuid4().hex}"
        with filesystem.open_output_stream(tmp) as out:
            out.write(codec_content(content))
        filesystem.move(tmp, f"{base}/files-{turn}/{key}")

    return write


def _stager(stage: str, content_col: str, keep: list[str], arrow_schema: pa.Schema, rounds: int):
    """Task function: the manifest's rows, with hash and round; a null hash says that the image is incomplete.

    Contents of round 0 are staged at once. Others travel with the manifest, once a task, until their round.
    """

    def run(batches):
        write, met = _file_writer(stage, 0), set()
        for rb in batches:
            keys, turns, later = [], [], []
            for b in rb.column(content_col).to_pylist():
                key = hashlib.sha256(b).hexdigest() if is_complete_image_file(b) else None
                turn = int(key[:12], 16) % rounds if key else 0
                is_new = key is not None and key not in met
                if is_new:
                    met.add(key)
                    if turn == 0:
                        write(key, b)
                keys.append(key), turns.append(turn), later.append(b if is_new and turn else None)
            cols = [rb.column(c) for c in keep] + [pa.array(keys, pa.string()), pa.array(later, pa.binary()), pa.array(turns, pa.int32())]
            yield pa.RecordBatch.from_arrays(cols, schema=arrow_schema)

    return run


def _stage_round(contents: DataFrame, stage: str, turn: int) -> None:
    """Write the files of a later round from ``contents`` (key, content)."""

    def run(batches):
        write = _file_writer(stage, turn)
        for rb in batches:
            for key, content in zip(rb.column("key").to_pylist(), rb.column("content").to_pylist()):
                write(key, content)
            yield rb.slice(0, 0)

    contents.mapInArrow(run, contents.schema).write.format("noop").mode("overwrite").save()


def _decode_files(spark, folder: str, pixels: str) -> None:
    """Append the pixels of every image file in ``folder`` to the table ``pixels``."""
    img = F.col("image")
    # The reader plans a task for some 30 files, however small they are; a few tasks for each core do.
    images = spark.read.format("image").option("dropInvalid", False).load(folder).coalesce(4 * spark.sparkContext.defaultParallelism)
    found = images.where((img["height"] > 0) & (img["width"] > 0) & img["nChannels"].isin(1, 3, 4)).select(
        F.element_at(F.split(img["origin"], "/"), -1).alias("key"),
        img["height"].alias("height"),
        img["width"].alias("width"),
        img["nChannels"].alias("channels"),
        F.lit(True).alias("bgr"),
        img["data"].alias("data"),
    )
    # The reader makes a converter for each file; generating code for each takes several times as long as decoding a photo.
    with setting(spark, "spark.sql.codegen.factoryMode", "NO_CODEGEN"):
        found.write.mode("append").parquet(pixels)


RAW_FIELDS = [
    T.StructField("height", T.IntegerType()),
    T.StructField("width", T.IntegerType()),
    T.StructField("channels", T.IntegerType()),
    T.StructField("bgr", T.BooleanType()),
    T.StructField("data", T.BinaryType()),
]


def raw_to_rgb(height: int, width: int, channels: int, bgr: bool, data: bytes) -> np.ndarray:
    """A raw pixel row (codec layout) as an ``(H, W, 3)`` RGB array."""
    px = np.frombuffer(data, dtype=np.uint8).reshape(height, width, channels)
    return to_rgb(px, channels, bgr)


# Bytes of pixels that a task converts at once; their copies take a few times as much.
PIECE_BYTES = 8 * 1024 * 1024


def in_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``PIECE_BYTES``, as a batch of 10,000 photos would fill a task's memory with copies."""
    for rb in batches:
        rows = max(1, rb.num_rows * PIECE_BYTES // max(rb.nbytes, 1))
        for at in range(0, rb.num_rows, rows):
            yield rb.slice(at, rows)


def rgb_frame(raw: DataFrame, keep: list[str]) -> DataFrame:
    """Raw pixel rows converted to 8-bit RGB rows ``keep, height, width, channels = 3, data``."""
    from kiln.operators.scoring import _arrow_type

    fields = [raw.schema[c] for c in keep] + PIXEL_FIELDS
    schema = T.StructType(fields)
    arrow_schema = pa.schema([pa.field(f.name, _arrow_type(f.dataType)) for f in fields])

    def run(batches):
        for rb in in_pieces(batches):
            d = rb.to_pydict()
            data = [
                raw_to_rgb(h, w, c, b, x).tobytes()
                for h, w, c, b, x in zip(d["height"], d["width"], d["channels"], d["bgr"], d["data"])
            ]
            cols = [rb.column(c) for c in keep] + [
                rb.column("height"), rb.column("width"), pa.array([3] * rb.num_rows, pa.int32()), pa.array(data, pa.binary())
            ]
            yield pa.RecordBatch.from_arrays(cols, schema=arrow_schema)

    return raw.select(*keep, "height", "width", "channels", "bgr", "data").mapInArrow(run, schema)


def _user_decoded(decoder, content_col: str, keep: list[str], schema: T.StructType):
    from kiln.operators.scoring import _arrow_type

    arrow_schema = pa.schema([pa.field(f.name, _arrow_type(f.dataType)) for f in schema.fields])

    def run(batches):
        for rb in batches:
            cols = {c: rb.column(c).to_pylist() for c in keep}
            out = {c: [] for c in keep}
            out.update({"height": [], "width": [], "channels": [], "bgr": [], "data": [], "_ok": []})
            for i, b in enumerate(rb.column(content_col).to_pylist()):
                px = None
                if b:
                    try:
                        px = decoder(b)
                    except Exception:
                        px = None
                for c in keep:
                    out[c].append(cols[c][i])
                if px is None:
                    out["height"].append(None), out["width"].append(None), out["channels"].append(None)
                    out["bgr"].append(None), out["data"].append(None), out["_ok"].append(False)
                    continue
                px = np.asarray(px, dtype=np.uint8)
                if px.ndim == 2:
                    px = px[:, :, None]
                rgb = np.ascontiguousarray(to_rgb(px, px.shape[2], bgr=False))
                out["height"].append(rgb.shape[0]), out["width"].append(rgb.shape[1]), out["channels"].append(3)
                out["bgr"].append(False), out["data"].append(rgb.tobytes()), out["_ok"].append(True)
            yield pa.RecordBatch.from_pydict(out, schema=arrow_schema)

    return run


@dataclass
class DecodedImages:
    """Decoded rows and the rows that failed.

    ``raw`` keeps the codec's pixel layout (``height, width, channels, bgr, data``: 1, 3 or 4
    channels, blue first where ``bgr``); image operators convert it to RGB inside their own pass.
    ``images`` is the same rows as 8-bit RGB (``height, width, channels = 3, data``). ``quarantine`` is the path
    of the table of failed rows, where a job has written one.
    """

    raw: DataFrame
    failed: DataFrame
    stage: str | None
    keep: list
    quarantine: str | None = None

    @property
    def images(self) -> DataFrame:
        return rgb_frame(self.raw, self.keep)


def decode_images(
    df: DataFrame,
    keep: tuple[str, ...] = ("photo_id", "label"),
    content_col: str = "content",
    decoder: Decoder | None = None,
    root: str | None = None,
) -> DecodedImages:
    """Decode ``content_col`` into RGB pixels.

    ``failed`` holds the ``keep`` columns of every row that does not decode. Now the contents are staged,
    and each staged file is decoded once into a pixel table (JVM only), at most ``FILES_PER_ROUND`` at a time;
    the returned frames join the tables lazily. Staged files are deleted once their pixels are stored. With a
    ``decoder`` one job decodes every row once, and writes pixels and failed rows to folders of their own.
    """
    keep = list(keep)
    columns = dict.fromkeys([*keep, content_col])
    spark = df.sparkSession
    if decoder is not None:
        fields = [df.schema[c] for c in keep] + RAW_FIELDS + [T.StructField("_ok", T.BooleanType())]
        out = df.select(*columns).mapInArrow(_user_decoded(decoder, content_col, keep, T.StructType(fields)), T.StructType(fields))
        good, failed = write_apart(out, "_ok", "decoded", root)
        return DecodedImages(good, failed.select(*keep), None, keep)

    from kiln.operators.scoring import _arrow_type

    stage, rounds = fresh_dir(spark, "images", root), staging_rounds(df.count())
    kept = [df.schema[c] for c in keep] + [T.StructField("key", T.StringType())]
    manifest_schema = T.StructType([*kept, T.StructField("content_later", T.BinaryType()), T.StructField("staging_round", T.IntegerType())])
    arrow_schema = pa.schema([pa.field(f.name, _arrow_type(f.dataType)) for f in manifest_schema.fields])
    files, folders = _on_file_system(spark, stage)[0], [_on_file_system(spark, f"{stage}/files-{turn}")[1] for turn in range(rounds)]
    files.mkdirs(folders[0])
    staged = df.select(*columns).mapInArrow(_stager(worker_uri(spark, stage), content_col, keep, arrow_schema, rounds), manifest_schema)
    staged.write.partitionBy("staging_round").parquet(f"{stage}/manifest")
    manifest = spark.read.schema(manifest_schema).parquet(f"{stage}/manifest")
    for turn, folder in enumerate(folders):
        if turn:
            files.mkdirs(folder)
            contents = manifest.where((F.col("staging_round") == turn) & F.col("content_later").isNotNull())
            _stage_round(contents.select("key", F.col("content_later").alias("content")), worker_uri(spark, stage), turn)
        _decode_files(spark, folder.toString(), f"{stage}/pixels")
        files.delete(folder, True)
    rows = manifest.select(*keep, "key")
    if rounds > 1:  # the contents have served their turn
        rows.write.parquet(f"{stage}/rows")
        rows = spark.read.parquet(f"{stage}/rows")
        files.delete(_on_file_system(spark, f"{stage}/manifest")[1], True)
    pixels = spark.read.schema(T.StructType([T.StructField("key", T.StringType()), *RAW_FIELDS])).parquet(f"{stage}/pixels")
    pixel_bytes = _path_bytes(spark, f"{stage}/pixels")
    decoded = join_pixels(rows, pixels, pixel_bytes).select(*keep, "height", "width", "channels", "bgr", "data")
    # Rows without a complete file share the null key; they have failed already and stay out of the join.
    undecoded = rows.where("key is not null").join(pixels.select("key"), "key", "left_anti")
    failed = rows.where("key is null").select(*keep).unionByName(undecoded.select(*keep))
    return DecodedImages(decoded, failed, stage, keep)
