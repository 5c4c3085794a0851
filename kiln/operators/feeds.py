"""Shards, mini-batches and wrapped epoch feeds.

Positions inside a (split, shard) group follow ``u('order', id)``, then ``id``. Ranking uses a
range exchange over the whole ordering key, so a huge group is spread over many tasks instead of
being sorted by one. Ranked rows are written once, and per-partition row counts turn places into positions,
the way ``zipWithIndex`` works.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kiln.functions.keys import DEFAULT_SEED, keyed_bucket, keyed_uniform
from kiln.session import fresh_dir
from kiln.sources.cache import store_table, write_text
from kiln.sources.shards import HANDLE, ShardHandle

# Row counts by partition and group are broadcast up to this many; more are joined by a shuffle.
BROADCAST_COUNTS = 1_000_000
TIE_SEED = 12345


def _cols(xs) -> list[Column]:
    return [F.col(x) if isinstance(x, str) else x for x in xs]


def rank_within_groups(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list,
    pos_col: str = "pos",
    num_partitions: int | None = None,
    global_order: bool = True,
) -> tuple[DataFrame, dict[tuple, int]]:
    """Add ``pos_col``, the 0-based rank of each row within its group by ``order_cols``.

    Returns the ranked frame and the group sizes ``{group values: n}``. Rows whose ordering keys
    are equal take consecutive positions in an unspecified order, so only rows that are copies of
    one another should tie.

    The rows are written once, in order, with the number of their partition and their place in it. Counts and
    positions both come from that table, so a lost executor can't change them, and nothing stays in memory.

    With ``global_order=False`` rows are not exchanged: each partition is sorted locally and ranks
    follow (partition, local order). Positions are still dense and distinct within a group, which
    is all a round-robin deal needs.
    """
    spark = df.sparkSession
    out_cols = list(df.columns)
    keys = _cols(group_cols) + _cols(order_cols)
    if global_order:
        # Copies of one row share every ordering key; a seeded draw (fixed per input partition and
        # row order) breaks their ties so the range exchange can split even a huge group of copies.
        keys = keys + [F.col("_tie")]
        df = df.withColumn("_tie", F.rand(TIE_SEED))
        df = df.repartitionByRange(num_partitions, *keys) if num_partitions else df.repartitionByRange(*keys)
    placed = df.sortWithinPartitions(*keys).select(
        *[F.col(f"`{c}`") for c in out_cols], F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)).alias("_row"),
    )
    placed = spark.read.schema(placed.schema).parquet(store_table(placed, "ranked"))

    counts = placed.groupBy("_part", *group_cols).agg(F.count("*").alias("_n"), F.min("_row").alias("_first"))
    groups = counts.groupBy(*group_cols).agg(F.sum("_n").alias("_n"), F.count("*").alias("_parts")).collect()
    sizes = {tuple(r[c] for c in group_cols): r["_n"] for r in groups}
    before = F.sum("_n").over(Window.partitionBy(*group_cols).orderBy("_part")) - F.col("_n")
    shift = counts.select(
        F.col("_part").alias("_of_part"), *[F.col(c).alias(f"_of_{i}") for i, c in enumerate(group_cols)],
        (before - F.col("_first")).alias("_shift"),
    )
    if sum(r["_parts"] for r in groups) <= BROADCAST_COUNTS:
        shift = F.broadcast(shift)
    same = F.col("_part") == F.col("_of_part")
    for i, c in enumerate(group_cols):
        same = same & F.col(c).eqNullSafe(F.col(f"_of_{i}"))
    out = placed.join(shift, same)
    return out.select(*[F.col(f"`{c}`") for c in out_cols], (F.col("_row") + F.col("_shift")).cast("bigint").alias(pos_col)), sizes


def shard_column(id_col: str | Column, shards: int, seed: int = DEFAULT_SEED) -> Column:
    """``floor(u('shard', id) * shards)``: a worker slice that ignores split, partitioning and row order."""
    return keyed_bucket("shard", shards, id_col, seed=seed)


def shard_rows(df: DataFrame, shards: int = 2, id_col: str = "photo_id", seed: int = DEFAULT_SEED, shard_col: str = "shard") -> DataFrame:
    """Add ``shard_col``; shards are disjoint and together cover every split."""
    return df.withColumn(shard_col, shard_column(id_col, shards, seed))


def write_shards(df: DataFrame, path: str, partition_cols: tuple[str, ...] = ("split", "shard")) -> None:
    """Store rows partitioned by split and shard, so that reading one shard lists and reads only its files."""
    df.write.mode("errorifexists").partitionBy(*partition_cols).parquet(path)


def read_shard(spark, path: str, split: str, shard: int) -> DataFrame:
    """Read one worker's slice; the filter prunes every other partition directory."""
    return spark.read.parquet(path).where((F.col("split") == split) & (F.col("shard") == shard))


def order_key(id_col: str, seed: int = DEFAULT_SEED) -> list[Column]:
    """The keyed shuffle order: ``u('order', id)``, ties broken by ``id``."""
    return [keyed_uniform("order", id_col, seed=seed), F.col(id_col)]


def batch_rows(
    df: DataFrame,
    batch_size: int = 32,
    id_col: str = "photo_id",
    group_cols: tuple[str, ...] = ("split", "shard"),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add ``step`` and ``slot``: rows in keyed shuffled order, ``batch_size`` per step, last batch short."""
    ranked, _ = rank_within_groups(df, list(group_cols), order_key(id_col, seed), pos_col="_pos")
    return ranked.withColumn("step", (F.col("_pos") / batch_size).cast("int")).withColumn(
        "slot", (F.col("_pos") % batch_size).cast("int")
    ).drop("_pos")


def export_shards(
    df: DataFrame, num_classes: int, batch_size: int = 32, shards: int = 2, id_col: str = "photo_id", splits: tuple[str, ...] = ("train", "val")
) -> list[ShardHandle]:
    """Store ``df`` (with ``split`` and ``shard``) as mini-batches that outside workers open; one handle for each shard.

    Every shard has a folder of its own, also an empty one. Files hold the other columns, ``step`` and ``slot``, in order
    of steps. The handle lies beside them.
    """
    spark = df.sparkSession
    base = fresh_dir(spark, "worker-shards")
    placed = batch_rows(df, batch_size, id_col)
    placed.sortWithinPartitions("split", "shard", "step", "slot").write.partitionBy("split", "shard").parquet(base)
    counts = {(r.split, r.shard): r["count"] for r in spark.read.schema(placed.schema).parquet(base).groupBy("split", "shard").count().collect()}
    steps = feed_steps({s: sum(n for (split, _), n in counts.items() if split == s) for s in splits}, batch_size, shards)
    columns = [c for c in placed.columns if c not in ("split", "shard")]
    handles = []
    for split in splits:
        for shard in range(shards):
            path = f"{base}/split={split}/shard={shard}"
            n = counts.get((split, shard), 0)
            if not n:
                spark.createDataFrame([], placed.select(*columns).schema).coalesce(1).write.parquet(path)
            handles.append(ShardHandle(split, shard, path, columns, n, steps[split], num_classes))
            write_text(spark, f"{path}/{HANDLE}", handles[-1].to_json())
    return handles


def pack_batches(rows: DataFrame, value_cols: list[str], keys=("split", "shard", "step")) -> DataFrame:
    """One row per mini-batch: ``keys`` and ``batch``, the batch's rows ordered by ``slot``.

    A group is one batch, so it holds at most the batch size of rows.
    """
    packed = rows.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("slot", *value_cols))).alias("batch"))
    return packed


def _group_map(sizes: dict[tuple, int], cols: list[str], value) -> Column:
    """A literal map from a group's key text to ``value(group)`` looked up for each row."""
    pairs = []
    for g in sizes:
        pairs += [F.lit("\u0001".join(str(x) for x in g)), F.lit(value(g))]
    key = F.concat_ws("\u0001", *[F.col(c).cast("string") for c in cols])
    return F.create_map(*pairs)[key] if pairs else F.lit(None)


def feed_steps(split_sizes: dict[str, int], batch_size: int, shards: int, min_one_splits=("val",)) -> dict[str, int]:
    """Steps per epoch of each split: ``floor(N / (B * W))``, at least 1 for validation splits."""
    out = {}
    for split, n in split_sizes.items():
        s = n // (batch_size * shards)
        out[split] = max(s, 1) if split in min_one_splits else s
    return out


def repeat_epochs(
    df: DataFrame,
    epochs: int = 5,
    batch_size: int = 32,
    shards: int = 2,
    id_col: str = "photo_id",
    split_col: str = "split",
    shard_col: str = "shard",
    seed: int = DEFAULT_SEED,
    splits: tuple[str, ...] = ("train", "val"),
    min_one_splits: tuple[str, ...] = ("val",),
) -> DataFrame:
    """One row per draw of a wrapping, never-reset iterator per (split, shard).

    Draw ``t`` (0 to ``E*S*B - 1``) reads position ``t mod n``; ``epoch = t div (S*B)``,
    ``step = (t div B) mod S``, ``slot = t mod B``. A row at position ``p`` yields the draws
    ``p, p + n, ...``, generated with ``sequence`` and ``explode`` on its own task, so the feed grows
    with ``E*S*B`` and never gathers a shard. ``S = 0`` gives no rows; an empty shard with ``S > 0``
    raises.
    """
    ranked, sizes = rank_within_groups(df, [split_col, shard_col], order_key(id_col, seed), pos_col="_pos")
    split_n = {s: 0 for s in splits}
    for (split, _), n in sizes.items():
        split_n[split] = split_n.get(split, 0) + n
    steps = feed_steps(split_n, batch_size, shards, min_one_splits)
    for split, s in steps.items():
        if s > 0:
            for k in range(shards):
                if sizes.get((split, k), 0) == 0:
                    raise ValueError(f"shard {k} of split '{split}' is empty but the feed needs {s} steps per epoch")
    n_col = _group_map(sizes, [split_col, shard_col], lambda g: sizes[g])
    s_col = _group_map(sizes, [split_col, shard_col], lambda g: steps[g[0]])
    draws = ranked.withColumn("_n", n_col.cast("bigint")).withColumn("_s", s_col.cast("bigint"))
    total = F.col("_s") * F.lit(epochs * batch_size).cast("bigint")
    draws = draws.where(F.col("_pos") < total)
    draws = draws.withColumn("_t", F.explode(F.sequence(F.col("_pos"), total - F.lit(1).cast("bigint"), F.col("_n"))))
    t = F.col("_t")
    sb = F.col("_s") * F.lit(batch_size)
    return draws.select(
        *[c for c in df.columns],
        (t / sb).cast("int").alias("epoch"),
        (F.floor(t / F.lit(batch_size)) % F.col("_s")).cast("int").alias("step"),
        (t % F.lit(batch_size)).cast("int").alias("slot"),
    )
