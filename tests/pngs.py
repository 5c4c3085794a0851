"""Small PNG files built with zlib and struct, for decoding tests."""

import struct
import zlib


def _chunk(kind: bytes, data: bytes) -> bytes:
    return struct.pack(">I", len(data)) + kind + data + struct.pack(">I", zlib.crc32(kind + data) & 0xFFFFFFFF)


def png(width: int, height: int, pixels: list, color_type: int) -> bytes:
    """``pixels`` is a flat list of samples, row-major; colour type 0 grey, 2 RGB, 6 RGBA."""
    per = {0: 1, 2: 3, 6: 4}[color_type]
    raw = b""
    for y in range(height):
        row = pixels[y * width * per:(y + 1) * width * per]
        raw += b"\x00" + bytes(row)
    header = struct.pack(">IIBBBBB", width, height, 8, color_type, 0, 0, 0)
    return b"\x89PNG\r\n\x1a\n" + _chunk(b"IHDR", header) + _chunk(b"IDAT", zlib.compress(raw)) + _chunk(b"IEND", b"")
