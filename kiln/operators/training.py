"""Synchronous data-parallel momentum SGD for a linear softmax head, with Spark doing every pass.

How a run is laid out:

1. The training rows are ranked once per shard (``u('order', id)``, then ``id``) and stored under
   the shared root with their position, so the lineage is cut and a lost executor rereads files.
2. From there they are packed into blocks: NumPy-ready bytes of neighbouring positions.
3. Step ``g`` of shard ``k`` reads draws ``t = g*B .. g*B + B - 1``, i.e. positions ``t mod n_k``:
   a contiguous (possibly wrapping) range. The iterator wraps and is never reset, so leftover rows
   start the next epoch. A step averages the shards' batch gradients and applies
   ``v = momentum * v + g``, ``w = w - rate * v``.
4. A step needs the weights of the one before, so small steps gain nothing from more tasks. As many as
   ``RUN_BLOCKS`` blocks hold are taken in a row by one task, which reads only those blocks and hands the
   weights on to the next run. Neither jobs nor results grow with the number of steps.
5. A step too large for that is one Spark job over the blocks that hold it, kept by the executors. Each
   task returns partial sums (gradient, loss, correct draws) for its rows, the way MLlib's
   ``treeAggregate`` does, and the driver adds a handful of ``K x (D+1)`` arrays.
6. After each epoch one exact pass scores the validation rows, and the whole state can be saved, from
   which a later run continues.

Several heads (the trials of a learning-rate search) train side by side: every step job scores
the same batch under each head's weights, so trials share one scan instead of one scan each.
The driver only ever holds weights and sums of scalars.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from kiln.functions.keys import DEFAULT_SEED
from kiln.operators.feeds import order_key, rank_within_groups, shard_column
from kiln.operators.scoring import Head, feature_matrix, softmax_stats
from kiln.operators.states import TrainingState
from kiln.sources.cache import store_table

# Bytes of features in a block. A step's tasks read whole blocks, so this bounds what a step moves.
BLOCK_BYTES = 512 * 1024
# Blocks of rows that one task works through step by step. Larger steps are spread over tasks.
RUN_BLOCKS = 16


class TrainingError(ValueError):
    """The data can't train a head as asked: too few rows for one step, or a worker without rows."""


@dataclass
class SGDSettings:
    """Training settings; defaults are batch 32, 5 epochs, rate 0.001, momentum 0.9, one worker."""

    batch_size: int = 32
    epochs: int = 5
    lr: float = 0.001
    momentum: float = 0.9
    shards: int = 1
    decay_every: int = 7
    decay: float = 0.1
    seed: int = DEFAULT_SEED

    def rate(self, lr: float, epoch: int) -> float:
        """Effective rate: scaled by the worker count, cut by ``decay`` every ``decay_every`` epochs."""
        return lr * self.shards * self.decay ** (epoch // self.decay_every)


@dataclass
class StoredFeed:
    """Rows in feed order, packed into blocks of neighbouring positions; ``sizes[shard] = n``.

    Partition ``first_block[group] + pos // block_rows`` of ``packed`` holds a position; a group is a shard, or an
    epoch and a shard if every epoch has rows of its own.
    """

    packed: DataFrame
    block_rows: int
    first_block: dict
    sizes: dict
    per_epoch: bool

    @cached_property
    def blocks(self) -> RDD:
        """The blocks as executors keep them, for steps that many tasks share."""
        return self.packed.rdd.persist(StorageLevel.MEMORY_AND_DISK)

    @cached_property
    def folder(self) -> str:
        """Where the blocks are stored, each in a folder of its own, for runs of steps."""
        return store_table(self.packed.withColumn("block", F.spark_partition_id()), "blocks", partition_by=("block",))

    def release(self) -> None:
        """Drop the executors' copies; what they were made from stays."""
        if "blocks" in self.__dict__:
            self.blocks.unpersist()

    def holding(self, start: int, batch: int, epoch: int | None) -> list[int]:
        """The partitions that hold one step's draws."""
        found = set()
        for k, n in self.sizes.items():
            first = self.first_block[(epoch, k) if self.per_epoch else (k,)]
            lo, hi = (0, n - 1) if batch >= n else (start % n, (start + batch - 1) % n)
            for a, b in [(lo, hi)] if lo <= hi else [(lo, n - 1), (0, hi)]:
                found.update(range(first + a // self.block_rows, first + b // self.block_rows + 1))
        return sorted(found)


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows as one binary block for each batch and shard: labels, features and, if given, the first position."""
    for batch in batches:
        if not batch.num_rows:
            continue
        shard = batch.column("shard").to_numpy(zero_copy_only=False)
        label = batch.column("label_index").to_numpy(zero_copy_only=False).astype(np.int64)
        values = batch.column("features")
        if values.null_count:
            raise ValueError("null feature vector reached training; filter with valid_vector first")
        dim = len(values.flatten()) // len(values)
        x = feature_matrix(values, dim)
        for k in np.unique(shard):
            own = np.flatnonzero(shard == k)
            first = batch.column("pos")[int(own[0])].as_py() if "pos" in batch.schema.names else 0
            block = [[int(k)], [first], [label[own].tobytes()], [x[own].tobytes()]]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(block, (pa.int32(), pa.int64(), pa.binary(), pa.binary()))],
                                             ["shard", "first", "labels", "features"])


BLOCK_SCHEMA = "shard int, first bigint, labels binary, features binary"


def _feed(ranked: DataFrame, sizes: dict, epoch_col: str | None = None) -> StoredFeed:
    """Pack ``ranked`` rows (shard, pos, label_index, features) of ``sizes[group]`` rows a group into blocks."""
    groups = ([epoch_col] if epoch_col else []) + ["shard"]
    one = ranked.select(F.size("features")).first()
    block_rows = max(32, BLOCK_BYTES // (8 * max(one[0], 1))) if one else 32
    first_block, blocks = {}, 0
    for group in sorted(sizes):
        first_block[group] = blocks
        blocks += -(-sizes[group] // block_rows)
    group_key = F.concat_ws(":", *[F.col(c).cast("string") for c in groups])
    if first_block:
        starts = F.create_map(*[F.lit(x) for g, n in first_block.items() for x in (":".join(map(str, g)), n)])[group_key]
    else:
        starts = F.lit(0)
    at = (starts + F.floor(F.col("pos") / block_rows)).cast("int")
    dealt = ranked.select("shard", "pos", "label_index", "features", at.alias("block")).repartitionById(max(blocks, 1), "block")
    packed = dealt.sortWithinPartitions("pos").drop("block").mapInArrow(_packed, BLOCK_SCHEMA)
    by_shard: dict = {}
    for group, n in sizes.items():
        by_shard[group[-1]] = max(by_shard.get(group[-1], 0), n)
    return StoredFeed(packed, block_rows, first_block, by_shard, epoch_col is not None)


def store_feed(
    rows: DataFrame,
    shards: int,
    id_col: str = "photo_id",
    seed: int = DEFAULT_SEED,
    epoch_col: str | None = None,
) -> StoredFeed:
    """Rank ``rows`` within each shard (and epoch, for per-epoch features), store them and pack them.

    ``rows`` needs ``id_col``, ``label_index`` and ``features``. With ``epoch_col`` every epoch
    holds its own copy of each row (augmented features) and takes the same positions.
    """
    groups = ([epoch_col] if epoch_col else []) + ["shard"]
    sharded = rows.withColumn("shard", shard_column(id_col, shards, seed)).select(*groups, id_col, "label_index", "features")
    ranked, sizes = rank_within_groups(sharded, groups, order_key(id_col, seed))
    return _feed(ranked, sizes, epoch_col)


def first_draws(rows: DataFrame, shards: int, draws: int, id_col: str = "photo_id", seed: int = DEFAULT_SEED) -> StoredFeed:
    """A feed for steps that draw at most ``draws`` rows of each shard: only the first rows in feed order are kept.

    Every task keeps its own first rows before any are exchanged; nothing is stored.
    """
    sharded = rows.withColumn("shard", shard_column(id_col, shards, seed))
    sizes = {r.shard: r["count"] for r in sharded.groupBy("shard").count().collect()}
    order = Window.partitionBy("shard").orderBy(*order_key(id_col, seed))
    first = sharded.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= draws)
    first = first.select("shard", (F.col("rank") - 1).cast("bigint").alias("pos"), "label_index", "features")
    feed = _feed(first, {(k,): min(n, draws) for k, n in sizes.items()})
    feed.sizes = sizes
    return feed


def _features(block: Row) -> tuple[np.ndarray, np.ndarray]:
    """Labels and features of a block, with a last column of ones for the bias."""
    y = np.frombuffer(block.labels, np.int64)
    x = np.frombuffer(block.features, np.float64).reshape(len(y), -1)
    return y, x


def _with_ones(x: np.ndarray, dim: int) -> np.ndarray:
    if x.shape[1] != dim:
        raise ValueError(f"feature vectors must all hold {dim} values")
    return np.hstack([x, np.ones((len(x), 1))])


def _partial_step(packed: np.ndarray, sizes: dict, start: int, batch: int) -> Callable[[Iterator[Row]], Iterator[tuple]]:
    """Task function: per block, its shard and sums of draws, losses, correct draws and gradients for one step."""

    def run(blocks: Iterator[Row]) -> Iterator[tuple]:
        for block in blocks:
            y, x = _features(block)
            n, pos = sizes[block.shard], np.arange(block.first, block.first + len(y))
            times = (start + batch - 1 - pos) // n - (start - 1 - pos) // n
            drawn = np.flatnonzero(times)
            if not len(drawn):
                continue
            y, times = y[drawn], times[drawn]
            x = _with_ones(x[drawn], packed.shape[2] - 1)
            loss, right, grad = [], [], np.empty_like(packed)
            for t, weights in enumerate(packed):
                pred, p, losses = softmax_stats(x @ weights.T, y)
                loss.append(np.dot(times, losses))
                right.append(np.dot(times, pred == y))
                p[np.arange(len(y)), y] -= 1.0
                grad[t] = (p * times[:, None]).T @ x
            yield block.shard, int(times.sum()), np.array(loss), np.array(right, float), grad

    return run


def _partial_pass(packed: np.ndarray) -> Callable[[Iterator[Row]], Iterator[tuple]]:
    """Task function: per shard, its row count, loss sums and correct rows of an exact pass."""

    def run(blocks: Iterator[Row]) -> Iterator[tuple]:
        sums: dict = {}
        for block in blocks:
            y, x = _features(block)
            x = _with_ones(x, packed.shape[2] - 1)
            stats = [softmax_stats(x @ weights.T, y) for weights in packed]
            own = len(y), np.array([loss.sum() for _, _, loss in stats]), np.array([float((pred == y).sum()) for pred, _, _ in stats])
            sums[block.shard] = tuple(a + b for a, b in zip(sums[block.shard], own)) if block.shard in sums else own
        return iter([(k, *v) for k, v in sorted(sums.items())])

    return run


def step_gradient(feed: StoredFeed, packed: np.ndarray, global_step: int, batch_size: int, epoch: int | None = None):
    """Mean gradient over the shards' batches of one step, with each shard's loss and correct sums.

    Returns ``(grad (T, K, D+1), {shard: (draws, loss_sum (T,), correct (T,))})``.
    """
    start = global_step * batch_size
    run = _partial_step(packed, feed.sizes, start, batch_size)
    per_shard: dict = {}
    for shard, *sums in feed.blocks.context.runJob(feed.blocks, run, feed.holding(start, batch_size, epoch)):
        per_shard[shard] = [a + b for a, b in zip(per_shard[shard], sums)] if shard in per_shard else sums
    for k in feed.sizes:
        if k not in per_shard or per_shard[k][0] != batch_size:
            raise RuntimeError(f"shard {k} produced {per_shard.get(k, [0])[0]} draws for step {global_step}, expected {batch_size}")
    grad = sum(per_shard[k][3] / batch_size for k in feed.sizes) / len(feed.sizes)
    return grad, {k: tuple(per_shard[k][:3]) for k in feed.sizes}


def _steps_in_a_row(
    packed: np.ndarray, velocity: np.ndarray, rates: np.ndarray, momentum: float, sizes: dict, start: int, steps: int, batch: int
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Task function: weights and velocity after ``steps`` steps from draw ``start`` on, and each shard's sums of losses and correct draws."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = sorted((row["shard"], row["first"], row["labels"], row["features"]) for rb in batches for row in rb.to_pylist())
        draws = start + np.arange(steps * batch)
        ys, xs = [], []
        for k in sorted(sizes):
            own = [block[1:] for block in blocks if block[0] == k]
            first, lengths = np.array([b[0] for b in own]), np.array([len(b[1]) // 8 for b in own])
            pos = draws % sizes[k]
            block = np.searchsorted(first, pos, "right") - 1
            if not own or (block < 0).any() or (pos - first[block] >= lengths[block]).any():
                raise RuntimeError(f"the stored feed lacks rows of shard {k}")
            at = (np.cumsum(lengths) - lengths)[block] + pos - first[block]
            ys.append(np.frombuffer(b"".join(b[1] for b in own), np.int64)[at].reshape(steps, batch))
            xs.append(np.frombuffer(b"".join(b[2] for b in own), np.float64).reshape(lengths.sum(), -1)[at].reshape(steps, batch, -1))
        y, x = np.concatenate(ys, 1), np.concatenate(xs, 1)
        w, v, rows = packed.copy(), velocity.copy(), np.arange(y.shape[1])
        sums = np.zeros((2, len(w), len(sizes)))
        for own_y, own_x in zip(y, x):
            own_x, grad = _with_ones(own_x, w.shape[2] - 1), np.empty_like(w)
            for t, weights in enumerate(w):
                pred, p, losses = softmax_stats(own_x @ weights.T, own_y)
                sums[0, t] += losses.reshape(-1, batch).sum(1)
                sums[1, t] += (pred == own_y).reshape(-1, batch).sum(1)
                p[rows, own_y] -= 1.0
                grad[t] = p.T @ own_x
            v = momentum * v + grad / len(rows)
            w = w - rates[:, None, None] * v
        yield pa.RecordBatch.from_arrays([pa.array([a.tobytes()], pa.binary()) for a in (w, v, sums)], ["weights", "velocity", "sums"])

    return run


def take_steps(
    feed: StoredFeed, packed: np.ndarray, velocity: np.ndarray, rates: np.ndarray, momentum: float,
    global_step: int, steps: int, batch_size: int, epoch: int | None = None,
) -> tuple[np.ndarray, np.ndarray, dict]:
    """Weights and velocity after ``steps`` steps in a row, and ``{shard: (draws, loss_sum (T,), correct (T,))}``; one task takes them."""
    start = global_step * batch_size
    held = [f"{feed.folder}/block={b}" for b in feed.holding(start, steps * batch_size, epoch)]
    run = _steps_in_a_row(packed, velocity, rates, momentum, feed.sizes, start, steps, batch_size)
    blocks = SparkSession.active().read.schema(BLOCK_SCHEMA).parquet(*held).coalesce(1)
    after = blocks.mapInArrow(run, "weights binary, velocity binary, sums binary").collect()[0]
    loss, right = np.frombuffer(after.sums).reshape(2, len(packed), len(feed.sizes))
    stats = {k: (steps * batch_size, loss[:, i], right[:, i]) for i, k in enumerate(sorted(feed.sizes))}
    return np.frombuffer(after.weights).reshape(packed.shape), np.frombuffer(after.velocity).reshape(packed.shape), stats


def exact_pass(rows: RDD, packed: np.ndarray) -> dict:
    """``{shard: (n, loss_sum (T,), correct (T,))}`` over every row of packed ``rows`` once."""
    out: dict = {}
    for shard, *sums in rows.mapPartitions(_partial_pass(packed)).collect():
        out[shard] = [a + b for a, b in zip(out[shard], sums)] if shard in out else sums
    return out


@dataclass
class TrainResult:
    """Per-trial history rows ``(trial, epoch, split, loss, accuracy)`` of the epochs run, and final heads."""

    history: list
    heads: list
    labels: list

    def history_frame(self, spark: SparkSession, trial: int | None = 0) -> DataFrame:
        rows = [r[1:] for r in self.history if trial is None or r[0] == trial]
        return spark.createDataFrame(rows, "epoch int, split string, loss double, accuracy double")

    def weights_frame(self, spark: SparkSession, trial: int = 0) -> DataFrame:
        return self.heads[trial].to_frame(spark)

    def store_weights(self, spark: SparkSession, trial: int = 0, root: str | None = None) -> str:
        """Save the final head as a checkpoint numbered like its trial; returns the path for ``load_head``."""
        return self.heads[trial].save(spark, trial, root)


def _shard_means(stats: dict, T: int, denom=None):
    """Unweighted means over shards of per-shard mean loss and accuracy, for each head."""
    loss = np.zeros(T)
    acc = np.zeros(T)
    ks = [k for k, v in stats.items() if v[0] > 0]
    if not ks:
        return np.full(T, np.nan), np.full(T, np.nan)
    for k in ks:
        n, l, c = stats[k]
        d = denom if denom is not None else n
        loss += l / d
        acc += c / d
    return loss / len(ks), acc / len(ks)


def train_heads(
    train_feed: StoredFeed,
    val_rows: DataFrame | None,
    labels: list,
    dim: int,
    settings: SGDSettings,
    lrs: list[float] | None = None,
    init: list[Head] | None = None,
    steps_per_epoch: int | None = None,
    states: str | None = None,
) -> TrainResult:
    """Train one head per learning rate in ``lrs`` side by side on the same feed.

    ``val_rows`` (with ``shard``, ``label_index``, ``features``) is scored once after every epoch.
    Raises when an epoch has no steps (``floor(N / (B * W)) = 0``) or a shard is empty.

    ``states`` names a folder for the whole training state after every epoch. If it holds complete states
    already, the run continues after the last one, and ends as a run without a stop would have.
    """
    lrs = list(lrs or [settings.lr])
    T, K, D1 = len(lrs), len(labels), dim + 1
    n_train = sum(train_feed.sizes.values())
    S = steps_per_epoch if steps_per_epoch is not None else n_train // (settings.batch_size * settings.shards)
    if S <= 0:
        raise TrainingError(f"{n_train} training rows give no full step of {settings.batch_size} x {settings.shards}")
    for k in range(settings.shards):
        if train_feed.sizes.get(k, 0) == 0:
            raise TrainingError(f"training shard {k} is empty")
    spark = SparkSession.active()
    state = TrainingState.last(spark, states) if states else None
    if state is None:
        packed = np.stack([h.packed() for h in init]) if init else np.zeros((T, K, D1))
        state = TrainingState(-1, 0, packed, np.zeros_like(packed), list(labels))
    state.check(labels, (T, K, D1), S)
    val = val_rows.select("shard", "label_index", "features").mapInArrow(_packed, BLOCK_SCHEMA).rdd if val_rows is not None else None
    if val is not None:
        val.persist(StorageLevel.MEMORY_AND_DISK)
    history: list = []
    try:
        for epoch in range(state.epoch + 1, settings.epochs):
            state = _run_epoch(train_feed, val, settings, lrs, S, state, history)
            if states:
                state.save(spark, states)
    finally:
        if val is not None:
            val.unpersist()
    heads = [Head.from_packed(state.packed[t], labels) for t in range(T)]
    return TrainResult(history, heads, list(labels))


def _run_epoch(train_feed: StoredFeed, val: RDD | None, settings: SGDSettings, lrs: list, S: int, state: TrainingState, history: list) -> TrainingState:
    """The state after one more epoch; adds the epoch's metrics to ``history``."""
    T, epoch = len(lrs), state.epoch + 1
    packed, velocity = state.packed, state.velocity
    rates = np.array([settings.rate(lr, epoch) for lr in lrs])
    tr_stats: dict = {}
    in_a_row = max(1, RUN_BLOCKS * train_feed.block_rows // (settings.batch_size * settings.shards))
    for s in range(0, S, in_a_row):
        if in_a_row > 1:
            packed, velocity, stats = take_steps(
                train_feed, packed, velocity, rates, settings.momentum, epoch * S + s, min(in_a_row, S - s), settings.batch_size, epoch
            )
        else:
            grad, stats = step_gradient(train_feed, packed, epoch * S + s, settings.batch_size, epoch)
            velocity = settings.momentum * velocity + grad
            packed = packed - rates[:, None, None] * velocity
        for k, (d, l, c) in stats.items():
            d0, l0, c0 = tr_stats.get(k, (0, np.zeros(T), np.zeros(T)))
            tr_stats[k] = (d0 + d, l0 + l, c0 + c)
    tl, ta = _shard_means(tr_stats, T)
    if val is not None:
        vl, va = _shard_means(exact_pass(val, packed), T)
    for t in range(T):
        history.append((t, epoch, "train", float(tl[t]), float(ta[t])))
        if val is not None:
            history.append((t, epoch, "val", float(vl[t]), float(va[t])))
    return TrainingState(epoch, (epoch + 1) * S, packed, velocity, state.labels)


def sgd_steps(
    train_feed: StoredFeed,
    labels: list,
    dim: int,
    steps: int,
    settings: SGDSettings,
    init: Head | None = None,
) -> Head:
    """The head after ``steps`` momentum SGD steps from ``init`` (zeros by default), velocity from 0."""
    packed = (init.packed() if init else np.zeros((len(labels), dim + 1)))[None].copy()
    velocity = np.zeros_like(packed)
    S = max(1, sum(train_feed.sizes.values()) // (settings.batch_size * settings.shards))
    for g in range(steps):
        epoch = g // S
        grad, _ = step_gradient(train_feed, packed, g, settings.batch_size, epoch)
        velocity = settings.momentum * velocity + grad
        packed = packed - settings.rate(settings.lr, epoch) * velocity
    return Head.from_packed(packed[0], labels)


def mean_gradient(train_feed: StoredFeed, head: Head, global_step: int, batch_size: int) -> np.ndarray:
    """The step's gradient ``(K, D+1)`` at ``head``: the mean of the shards' batch means."""
    grad, _ = step_gradient(train_feed, head.packed()[None], global_step, batch_size)
    return grad[0]
