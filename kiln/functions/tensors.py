"""Column forms of the index and arithmetic tensor operators, for flat array and binary columns.

These run inside the JVM with no Python worker. Higher-order array functions are interpreted
rather than compiled, so for full-size images the fused NumPy pass in ``kiln.operators.images``
is faster; these forms suit small tensors and plans that must stay in SQL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def pixel_values(data) -> Column:
    """An 8-bit pixel byte string as ``array<int>`` of 0..255 values, in byte order."""
    d = _c(data)
    return F.transform(
        F.sequence(F.lit(1), F.length(d)),
        lambda i: F.conv(F.hex(F.substring(d, i, 1)), 16, 10).cast("int"),
    )


def to_hwc(data) -> Column:
    """RGB bytes (row-major, channel last) as channel-last floats 0..255."""
    return F.transform(pixel_values(data), lambda v: v.cast("float"))


def to_chw(data, height, width, scale: float = 1.0 / 255.0) -> Column:
    """RGB bytes as channel-first floats: index ``c*H*W + y*W + x`` holds ``p(y, x, c) * scale``."""
    d, h, w = _c(data), _c(height), _c(width)
    hw = h * w
    return F.transform(
        F.sequence(F.lit(0), hw * 3 - 1),
        lambda i: (
            F.conv(F.hex(F.substring(d, ((i % hw) * 3 + F.floor(i / hw)).cast("int") + 1, 1)), 16, 10).cast("double")
            * F.lit(scale)
        ).cast("float"),
    )


def scale_symmetric(arr) -> Column:
    """``x / 127.5 - 1`` for every element."""
    return F.transform(_c(arr), lambda x: (x.cast("double") / 127.5 - 1.0).cast("float"))


def normalize_chw(arr, height, width, mean, std) -> Column:
    """Channel-first ``(x - mean[c]) / std[c]`` with ``c = i div (H*W)``; ``x`` already scaled to 0..1."""
    hw = _c(height) * _c(width)
    m = F.array(*[F.lit(float(v)) for v in mean])
    s = F.array(*[F.lit(float(v)) for v in std])
    return F.transform(
        _c(arr),
        lambda x, i: ((x.cast("double") - F.element_at(m, F.floor(i / hw).cast("int") + 1))
                      / F.element_at(s, F.floor(i / hw).cast("int") + 1)).cast("float"),
    )


def channel_means(arr, channels: int = 3, channel_last: bool = True) -> Column:
    """Per-channel mean of a flat tensor (global average pooling) as ``array<double>``."""
    a = _c(arr)
    n = F.size(a)

    def mean_of(c):
        pick = (lambda x, i: F.when(i % channels == c, x.cast("double")).otherwise(0.0)) if channel_last else (
            lambda x, i: F.when(F.floor(i * channels / n) == c, x.cast("double")).otherwise(0.0)
        )
        return F.aggregate(F.transform(a, pick), F.lit(0.0), lambda acc, v: acc + v) / (n / channels)

    return F.array(*[mean_of(c) for c in range(channels)])


def center_crop_offset(side, size: int) -> Column:
    """``round((side - size) / 2)`` with halves to even: the first kept row or column."""
    return F.bround((_c(side) - F.lit(size)) / 2.0, 0).cast("int")


def mirrored_column(x, width) -> Column:
    """Column index ``W - 1 - x``: where a horizontal flip reads pixel column ``x`` from."""
    return _c(width) - 1 - _c(x)
