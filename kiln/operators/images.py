"""Image operators: resizing, crops, flips, tensor layouts, normalization and pooling.

Images are rows ``height, width, data`` of 8-bit RGB, row-major, or raw decoder rows that also
carry ``channels`` and ``bgr`` (converted to RGB at the start of the pass). Per-image work runs
NumPy inside ``mapInArrow``; a list of steps is fused into one pass so intermediate images never
leave the Python worker, and pooled outputs never materialize the full tensor. Crop boxes and
flip decisions are Column expressions of the row key, computed in the JVM.

Resizing is separable with integer weights (2^14 per output pixel) applied in float32, which is
exact for integers of that size, so a constant image stays constant, a same-size resize is the identity and,
for the bilinear and bicubic filters, flipping the input flips the output bit for bit. Filters use half-pixel centres and widen their
support when shrinking (antialiasing).
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kiln.functions.keys import DEFAULT_SEED, keyed_uniform
from kiln.sources.images import PIECE_BYTES, in_pieces, raw_to_rgb

# Per-channel normalization of the channel-first pipeline (R, G, B).
CHW_MEAN = (0.485, 0.456, 0.406)
CHW_STD = (0.229, 0.224, 0.225)
WEIGHT_ONE = 1 << 14
# What an 8-bit sample can be.
LEVELS = np.arange(256, dtype=np.float64)
# Output rows per Arrow batch for full-size tensors (a 224 x 224 x 3 float tensor is 602,112 bytes).
TENSOR_ROWS_PER_BATCH = 16


def _triangle(d):
    return np.maximum(0.0, 1.0 - np.abs(d))


def _cubic(d, a=-0.5):
    x = np.abs(d)
    return np.where(
        x < 1.0,
        (a + 2) * x**3 - (a + 3) * x**2 + 1,
        np.where(x < 2.0, a * x**3 - 5 * a * x**2 + 8 * a * x - 4 * a, 0.0),
    )


FILTERS = {"bilinear": (_triangle, 1.0), "bicubic": (_cubic, 2.0)}


def _symmetric_row(q: np.ndarray) -> np.ndarray:
    """The middle output row: make it its own mirror image while keeping the sum at 2^14."""
    q = (q + q[::-1]) // 2
    diff = WEIGHT_ONE - q.sum()
    n = len(q)
    if n % 2:
        q[n // 2] += diff
    else:
        k = int(np.argmax(q[: n // 2]))
        q[k] += diff // 2
        q[n - 1 - k] += diff // 2
    return q


# Weight matrices already built in this process, by (in_size, out_size, filter).
_WEIGHTS: dict = {}


def resize_weights(in_size: int, out_size: int, kind: str = "bilinear") -> np.ndarray:
    """Integer weights ``(out_size, in_size)``: each row sums to 2^14, mirrored rows are mirrored."""
    key = (in_size, out_size, kind)
    if key not in _WEIGHTS:
        if len(_WEIGHTS) > 512:
            _WEIGHTS.clear()
        _WEIGHTS[key] = _build_weights(in_size, out_size, kind)
    return _WEIGHTS[key]


def _build_weights(in_size: int, out_size: int, kind: str) -> np.ndarray:
    w = np.zeros((out_size, in_size), dtype=np.int64)
    scale = in_size / out_size
    half = (out_size + 1) // 2
    if kind == "nearest":
        for i in range(half):
            w[i, min(int(math.floor((i + 0.5) * scale)), in_size - 1)] = WEIGHT_ONE
    else:
        kernel, support = FILTERS[kind]
        widen = max(scale, 1.0)
        centre = (np.arange(half) + 0.5) * scale
        f = kernel((np.arange(in_size) + 0.5 - centre[:, None]) / widen)
        total = f.sum(1)
        bare = np.flatnonzero(total == 0)
        f[bare] = 0.0
        f[bare, np.minimum(centre[bare].astype(np.int64), in_size - 1)] = total[bare] = 1.0
        q = np.round(f / total[:, None] * WEIGHT_ONE).astype(np.int64)
        own = np.arange(out_size // 2)
        q[own, np.argmax(q[own], 1)] += WEIGHT_ONE - q[own].sum(1)
        if out_size % 2:
            q[-1] = _symmetric_row(q[-1])
        w[:half] = q
    for i in range(half, out_size):
        w[i] = w[out_size - 1 - i, ::-1]
    return w


def _apply(weights: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Weighted sums along the first axis, rounded half up and clipped to 0..255.

    A row's weights add up to less than 2^16 without their signs, so in units of 2^-14 all sums stay below 2^24, where
    float32 holds every integer. Sums of weights that are not negative need no clipping.
    """
    shares = weights.astype(np.float32)
    shares /= WEIGHT_ONE
    s = shares @ x.reshape(x.shape[0], -1).astype(np.float32)
    s += np.float32(0.5)
    if shares.min() < 0:
        np.clip(s, 0, 255, out=s)
    return s.astype(np.uint8).reshape((weights.shape[0],) + x.shape[1:])


def resize(img: np.ndarray, out_h: int, out_w: int, kind: str = "bilinear") -> np.ndarray:
    """Resize an ``(H, W, 3)`` uint8 image, horizontal pass first, rounding to 8 bits between passes."""
    h, w = img.shape[:2]
    if (h, w) == (out_h, out_w):
        return img
    tmp = _apply(resize_weights(w, out_w, kind), img.transpose(1, 0, 2)).transpose(1, 0, 2)
    return _apply(resize_weights(h, out_h, kind), tmp)


def short_side_size(h: int, w: int, size: int) -> tuple[int, int]:
    """Output ``(height, width)``: the short side becomes ``size``, the long ``floor(size * long / short)``."""
    if h <= w:
        return size, (size * w) // h
    return (size * h) // w, size


def center_crop(img: np.ndarray, size: int) -> np.ndarray:
    """The central ``size x size`` window; a short side is padded with black first."""
    h, w = img.shape[:2]
    if h < size or w < size:
        ph, pw = max(size - h, 0), max(size - w, 0)
        img = np.pad(img, ((ph // 2, ph - ph // 2), (pw // 2, pw - pw // 2), (0, 0)))
        h, w = img.shape[:2]
    top = int(round((h - size) / 2))
    left = int(round((w - size) / 2))
    return img[top : top + size, left : left + size]


def channel_first(img: np.ndarray, mean=(0.0, 0.0, 0.0), std=(1.0, 1.0, 1.0), out: np.ndarray | None = None) -> np.ndarray:
    """CHW ``(p / 255 - mean[c]) / std[c]``, computed in float64 for each of the 256 levels and rounded once to float32."""
    if out is None:
        out = np.empty((3, *img.shape[:2]), np.float32)
    for c, (m, s) in enumerate(zip(mean, std)):
        # Every byte is a level, so nothing is clipped; the mode spares a check of each index.
        np.take(((LEVELS / 255.0 - m) / s).astype(np.float32), img[:, :, c], out=out[c], mode="clip")
    return out


def channel_last(img: np.ndarray, scale: float = 1.0, shift: float = 0.0) -> np.ndarray:
    """HWC ``p * scale + shift``, computed in float64 and rounded once to float32."""
    return (img.astype(np.float64) * scale + shift).astype(np.float32)


def pooled(img: np.ndarray, affine: list[tuple[float, float]]) -> np.ndarray:
    """Per channel, the mean over pixels of ``p * a + b``, exact from integer sums, in float64."""
    columns = img.reshape(len(img), -1).sum(axis=0, dtype=np.int64)
    sums = columns.reshape(-1, 3).sum(axis=0).astype(np.float64)
    n = img.shape[0] * img.shape[1]
    return np.array([sums[c] / n * a + b for c, (a, b) in enumerate(affine)])


CHW_POOL = [(1.0 / 255.0 / s, -m / s) for m, s in zip(CHW_MEAN, CHW_STD)]
SYMMETRIC = (1.0 / 127.5, -1.0)
SYMMETRIC_POOL = [SYMMETRIC] * 3


@dataclass(frozen=True)
class FrozenModel:
    """A caller's own model, used as it is: ``make()`` is called once per task and loads it.

    It returns a function from ``(n, height, width, 3)`` RGB bytes to ``(n, size)`` numbers. With ``normalized``, a mean and
    a deviation per channel, the function gets channel-first tensors instead: ``(n, 3, height, width)`` floats.
    """

    make: Callable[[], Callable[[np.ndarray], np.ndarray]]
    size: int
    normalized: tuple | None = None

    def input(self, images: list[np.ndarray]) -> np.ndarray:
        """What the function gets for RGB images of one size."""
        if self.normalized is None:
            return np.stack(images)
        if len({img.shape for img in images}) > 1:
            raise ValueError("a model gets images of one size")
        batch = np.empty((len(images), 3, *images[0].shape[:2]), np.float32)
        for img, own in zip(images, batch):
            channel_first(img, *self.normalized, out=own)
        return batch

    def checked(self, features: np.ndarray, n: int) -> np.ndarray:
        features = np.asarray(features, np.float64)
        if features.shape != (n, self.size):
            raise ValueError(f"the model gave {features.shape} for {n} images, not ({n}, {self.size})")
        return features


# ---- steps -------------------------------------------------------------------------------------
# A step is a tuple; parameters named as strings are read from the row's columns.
#   ("crop", top, left, height, width)      crop a box
#   ("resize", height, width, filter)       resize to a fixed size
#   ("short_side", size, filter)            resize so the short side is ``size``
#   ("center_crop", size)                   central window, black padding when smaller
#   ("flip", flag)                          mirror left to right where the flag is true
# An output is one of:
#   ("pixels",)                             height, width, data (RGB bytes)
#   ("chw", mean, std)                      features: CHW float32 normalized
#   ("hwc", scale, shift)                   features: HWC float32 p * scale + shift
#   ("pool", affine)                        features: 3 float64 channel means of p * a + b
#   ("model", FrozenModel)                  features: the model's output for images of one size


def _arg(v, row):
    return row[v] if isinstance(v, str) else v


def run_steps(img: np.ndarray, steps, row) -> np.ndarray:
    for step in steps:
        op = step[0]
        if op == "crop":
            t, l, h, w = (int(_arg(v, row)) for v in step[1:5])
            img = img[t : t + h, l : l + w]
        elif op == "resize":
            img = resize(img, int(_arg(step[1], row)), int(_arg(step[2], row)), step[3])
        elif op == "short_side":
            oh, ow = short_side_size(img.shape[0], img.shape[1], int(step[1]))
            img = resize(img, oh, ow, step[2])
        elif op == "center_crop":
            img = center_crop(img, int(step[1]))
        elif op == "flip":
            if _arg(step[1], row):
                img = img[:, ::-1]
        else:
            raise ValueError(f"unknown image step {op}")
    return img


def _output_fields(output) -> list[T.StructField]:
    kind = output[0]
    if kind == "pixels":
        return [T.StructField("height", T.IntegerType()), T.StructField("width", T.IntegerType()), T.StructField("data", T.BinaryType())]
    if kind in ("chw", "hwc"):
        return [T.StructField("height", T.IntegerType()), T.StructField("width", T.IntegerType()),
                T.StructField("features", T.ArrayType(T.FloatType(), False))]
    if kind in ("pool", "model"):
        return [T.StructField("features", T.ArrayType(T.DoubleType(), False))]
    raise ValueError(f"unknown image output {kind}")


def transform_images(
    df: DataFrame, steps, output=("pixels",), keep: tuple[str, ...] = ("photo_id",), each: str | None = None
) -> DataFrame:
    """Run ``steps`` on every image and emit ``keep`` columns plus the ``output`` fields, in one pass.

    ``each`` names an array of structs, whose fields serve as columns too: a photo then gives one row for each of
    them, and its pixels cross to Python once.
    """
    from kiln.operators.scoring import _arrow_type

    keep = list(keep)
    inner = {f.name: f for f in df.schema[each].dataType.elementType.fields} if each else {}
    params = sorted({v for s in steps for v in s[1:] if isinstance(v, str) and v in df.columns and v not in inner})
    fields = [inner[c] if c in inner else df.schema[c] for c in keep] + _output_fields(output)
    schema = T.StructType(fields)
    arrow_schema = pa.schema([pa.field(f.name, _arrow_type(f.dataType)) for f in fields])
    raw = "bgr" in df.columns and "channels" in df.columns
    cols = list(dict.fromkeys([c for c in keep if c not in inner] + params + ([each] if each else []) + ["height", "width", "data"] + (["channels", "bgr"] if raw else [])))
    kind = output[0]
    chunk = TENSOR_ROWS_PER_BATCH if kind in ("chw", "hwc", "model") else 1024

    def emit(out, model=None):
        if model:
            out["features"] = list(output[1].checked(model(output[1].input(out["features"])), len(out["features"])))
        arrays = [pa.array(out[f.name], type=arrow_schema.field(f.name).type) for f in fields]
        return pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

    def run(batches):
        model = output[1].make() if kind == "model" else None
        for rb in in_pieces(batches):
            data = rb.to_pydict()
            out, size = {f.name: [] for f in fields}, 0
            for i in range(rb.num_rows):
                row = {c: data[c][i] for c in cols}
                if raw:
                    whole = raw_to_rgb(row["height"], row["width"], row["channels"], row["bgr"], row["data"])
                else:
                    whole = np.frombuffer(row["data"], dtype=np.uint8).reshape(row["height"], row["width"], 3)
                for own in row[each] or () if each else ({},):
                    values = {**row, **own}
                    img = run_steps(whole, steps, values)
                    for c in keep:
                        out[c].append(values[c])
                    if kind in ("pixels", "chw", "hwc"):
                        out["height"].append(img.shape[0]), out["width"].append(img.shape[1])
                    if kind == "pixels":
                        out["data"].append(np.ascontiguousarray(img).tobytes())
                        size += img.nbytes
                    elif kind == "chw":
                        out["features"].append(channel_first(img, output[1], output[2]).reshape(-1))
                    elif kind == "hwc":
                        out["features"].append(channel_last(img, output[1], output[2]).reshape(-1))
                    elif kind == "model":
                        out["features"].append(img)
                    else:
                        out["features"].append(pooled(img, output[1]))
                    if len(out[fields[0].name]) >= chunk or size >= PIECE_BYTES:
                        yield emit(out, model)
                        out, size = {f.name: [] for f in fields}, 0
            if out[fields[0].name]:
                yield emit(out, model)

    return df.select(*cols).mapInArrow(run, schema)


# ---- keyed augmentation as Column expressions --------------------------------------------------


def flip_flag(id_col: str = "photo_id", epoch: str | Column = "epoch", p: float = 0.5, seed: int = DEFAULT_SEED) -> Column:
    """True where ``u('flip', id, epoch) < p``."""
    return keyed_uniform("flip", id_col, epoch, seed=seed) < F.lit(p)


def crop_box(
    id_col: str = "photo_id",
    epoch: str | Column = "epoch",
    height: str = "height",
    width: str = "width",
    scale=(0.08, 1.0),
    ratio=(3.0 / 4.0, 4.0 / 3.0),
    tries: int = 10,
    seed: int = DEFAULT_SEED,
) -> Column:
    """The keyed random-resized-crop box ``struct(top, left, height, width)`` of an image and epoch.

    Try ``i`` draws ``v(i, j) = u('crop', id, epoch, i, j)``: area ``H*W*(s0 + (s1-s0)*v0)``, log-uniform
    ratio ``exp(ln r0 + ln(r1/r0)*v1)``, ``w = round(sqrt(area*r))``, ``h = round(sqrt(area/r))`` (halves to
    even). The first box that fits takes ``top = floor(v2*(H-h+1))``, ``left = floor(v3*(W-w+1))``;
    if none fits, a central box clamped to the ratio range.
    """
    H = F.col(height).cast("double")
    W = F.col(width).cast("double")

    def draws(i):
        return F.struct(*[keyed_uniform("crop", id_col, epoch, i, F.lit(j), seed=seed).alias(f"v{j}") for j in range(4)])

    def sides(v):
        area = H * W * (F.lit(scale[0]) + F.lit(scale[1] - scale[0]) * v["v0"])
        r = F.exp(F.lit(math.log(ratio[0])) + F.lit(math.log(ratio[1] / ratio[0])) * v["v1"])
        return F.struct(F.bround(F.sqrt(area * r), 0).alias("w"), F.bround(F.sqrt(area / r), 0).alias("h"), v["v2"].alias("v2"), v["v3"].alias("v3"))

    def box(t):
        return F.struct(
            F.floor(t["v2"] * (H - t["h"] + 1)).cast("int").alias("top"),
            F.floor(t["v3"] * (W - t["w"] + 1)).cast("int").alias("left"),
            t["h"].cast("int").alias("height"),
            t["w"].cast("int").alias("width"),
        )

    # Each stage is a transform of its own: what a lambda gets is computed once, however often it is used.
    sized = F.transform(F.transform(F.sequence(F.lit(0), F.lit(tries - 1)), draws), sides)
    fitting = F.filter(sized, lambda t: (t["w"] > 0) & (t["w"] <= W) & (t["h"] > 0) & (t["h"] <= H))
    first = F.try_element_at(F.transform(F.slice(fitting, 1, 1), box), F.lit(1))
    aspect = W / H
    fw = F.when(aspect < F.lit(ratio[0]), W).when(aspect > F.lit(ratio[1]), F.bround(H * F.lit(ratio[1]), 0)).otherwise(W)
    fh = F.when(aspect < F.lit(ratio[0]), F.bround(W / F.lit(ratio[0]), 0)).when(aspect > F.lit(ratio[1]), H).otherwise(H)
    fallback = F.struct(
        F.floor((H - fh) / 2).cast("int").alias("top"),
        F.floor((W - fw) / 2).cast("int").alias("left"),
        fh.cast("int").alias("height"),
        fw.cast("int").alias("width"),
    )
    return F.coalesce(first, fallback)


def augmentation_draws(epochs: int, id_col: str = "photo_id", seed: int = DEFAULT_SEED) -> Column:
    """For each epoch from 0, a struct of ``epoch``, the keyed crop box (``crop_top`` and so on) and ``flipped``."""

    def boxed(epoch: Column) -> Column:
        return F.struct(epoch.alias("epoch"), crop_box(id_col, epoch, seed=seed).alias("box"))

    def draw(own: Column) -> Column:
        sides = [own["box"][x].alias(f"crop_{x}") for x in ("top", "left", "height", "width")]
        return F.struct(own["epoch"].alias("epoch"), *sides, flip_flag(id_col, own["epoch"], seed=seed).alias("flipped"))

    return F.transform(F.transform(F.sequence(F.lit(0), F.lit(epochs - 1)), boxed), draw)
