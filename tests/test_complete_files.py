"""Which image files are complete, and how 16-bit grey is read. The files are made up for the tests."""

import struct
import zlib

import pyarrow as pa

from kiln.sources import images
from kiln.sources.images import codec_content, decode_images, is_complete_image_file

SIGNATURE = b"\x89PNG\r\n\x1a\n"


def png(width: int, height: int, depth: int, colour: int, rows: bytes) -> bytes:
    def chunk(kind: bytes, data: bytes) -> bytes:
        return struct.pack(">I", len(data)) + kind + data + struct.pack(">I", zlib.crc32(kind + data))

    header = struct.pack(">IIBBBBB", width, height, depth, colour, 0, 0, 0)
    return SIGNATURE + chunk(b"IHDR", header) + chunk(b"IDAT", zlib.compress(rows)) + chunk(b"IEND", b"")


GREY_16 = png(2, 1, 16, 0, b"\x00" + b"\x12\x34" + b"\xab\xcd")
RGB = png(1, 1, 8, 2, b"\x00\x01\x02\x03")
JPEG = b"\xff\xd8\xff\xe0\x00\x04ab\xff\xda\x00\x02\x11\xff\x00\x22\xff\xd0\x33\xff\xd9"


def test_bytes_after_the_end_do_not_matter():
    for whole in (RGB, JPEG):
        assert is_complete_image_file(whole) and is_complete_image_file(whole + b"\x00\x00") and is_complete_image_file(whole + b"\n")
    assert not any(map(is_complete_image_file, (None, b"", b"text", RGB[:-12], RGB[:20], JPEG[:-2], JPEG[:5])))


def test_an_end_marker_inside_a_segment_is_not_the_end():
    assert not is_complete_image_file(b"\xff\xd8\xff\xe0\x00\x06\xff\xd9\xff\xd9")


def test_other_files_are_read_as_they_are():
    assert codec_content(RGB) == RGB and codec_content(JPEG) == JPEG


def test_16_bit_grey_keeps_its_high_byte(spark, scratch):
    rows = [(1, "a", GREY_16), (2, "b", RGB + b"\n"), (3, "c", RGB[:-12])]
    found = decode_images(spark.createDataFrame(rows, "photo_id long, label string, content binary"))
    pixels = {r.photo_id: bytes(r.data) for r in found.images.collect()}
    assert pixels == {1: b"\x12\x12\x12\xab\xab\xab", 2: b"\x01\x02\x03"}
    assert [r.photo_id for r in found.failed.collect()] == [3]


def test_large_tables_are_staged_in_rounds(spark, scratch, monkeypatch):
    dots = [png(1, 1, 8, 2, b"\x00" + bytes([i, 2, 3])) for i in range(60)]
    rows = [(i, dots[i % 60] if i % 7 else b"no image") for i in range(150)] + [(150, None)]
    photos = spark.createDataFrame(rows, "photo_id long, content binary").repartition(3)
    listed, decode = [], images._decode_files

    def count_files(session, folder, pixels):
        files, path = images._on_file_system(session, folder)
        listed.append(len(files.listStatus(path)))
        decode(session, folder, pixels)

    monkeypatch.setattr(images, "_decode_files", count_files)
    monkeypatch.setattr(images, "FILES_PER_ROUND", 30)
    found = decode_images(photos, keep=("photo_id",))
    assert len(listed) == 6 and sum(listed) == 60 and max(listed) <= 30
    assert sorted((r.photo_id, r.data[0]) for r in found.images.collect()) == [(i, i % 60) for i in range(150) if i % 7]
    assert sorted(r.photo_id for r in found.failed.collect()) == [*range(0, 150, 7), 150]
    files, stage = images._on_file_system(spark, found.stage)
    assert {x.getPath().getName() for x in files.listStatus(stage)} == {"rows", "pixels"}


def test_many_small_files_are_decoded_by_few_tasks(spark, scratch):
    most = 4 * spark.sparkContext.defaultParallelism
    dots = [(i, png(1, 1, 8, 2, b"\x00" + bytes([i % 256, i // 256, 3]))) for i in range(most + 20)]
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1")  # the reader plans a task for each file
    try:
        found = decode_images(spark.createDataFrame(dots, "photo_id long, content binary"), keep=("photo_id",))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    files, pixels = images._on_file_system(spark, f"{found.stage}/pixels")
    assert sum(x.getPath().getName().startswith("part-") for x in files.listStatus(pixels)) <= most
    assert found.images.count() == len(dots)


def test_pixels_are_converted_in_small_pieces():
    photos = pa.record_batch({"photo_id": range(100), "data": [bytes(1 << 20)] * 99 + [bytes(20 << 20)]})
    pieces = list(images.in_pieces(iter([photos, photos.slice(0, 0)])))
    assert pa.Table.from_batches(pieces)["photo_id"].to_pylist() == list(range(100))
    assert max(len(x) for x in pieces) <= 8
