"""Mixing of sources to target weights by a low-discrepancy schedule of equal blocks.

The mix is a row of slots. Slot ``i`` stands at the point ``frac(i * golden ratio)`` of [0, 1), where every
source owns an interval as long as its share, so each stretch of the mix holds all sources in about their
shares. A source's documents, shuffled by a hash, form a tape that may run twice; its slots cut the tape
into equal blocks. Only narrow rows are sorted, and no source is ever held by one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from kiln.operators.feeds import rank_within_groups
from kiln.sources.cache import store_table

WEIGHTS = (5.0, 2.0, 1.0)
#: Words of the whole mix for each word of the input, and the most that a source may be repeated.
SHARE, REPEATS = 1.5, 2
#: Words in a slot, about.
BLOCK = 4096
#: Rows or slots that one window group orders.
RUN = 8192
#: Golden ratio as a fraction of 2^31; products with it stay below 2^62.
STEP, TURN = 1327217885, 1 << 31
#: Cells, at least, that the interval [0, 1) is cut into, to find a point's source by an equality join.
CELLS = 1024


def count_words(text: Column) -> Column:
    """Runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, repeats: int = REPEATS) -> DataFrame:
    """One row per source of ``sizes`` (source, size): its number, ``source_size`` and ``target``.

    Sources count in code-point order, null last, and take the weights in turn. They split ``share`` times
    all words by weight; none gets more than ``repeats`` times its own, and what is left over is split
    again among the others.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked, _ = rank_within_groups(sources, [], [F.col("source").isNull(), "source"], "place")
    turn = F.array(*[F.lit(float(w)) for w in weights])
    ranked = ranked.select(
        "source", (F.col("place") + 1).alias("source_no"), "source_size",
        F.element_at(turn, (F.col("place") % len(weights) + 1).cast("int")).alias("weight"), (F.col("source_size") * repeats).alias("cap"),
    )
    ranked = sizes.sparkSession.read.schema(ranked.schema).parquet(store_table(ranked, "mix-sources"))
    level = fill_level(ranked, share)
    target = F.col("cap").cast("double") if level is None else F.least(F.col("cap").cast("double"), F.col("weight") * F.lit(level))
    return ranked.select("source", "source_no", "source_size", target.alias("target"))


def fill_level(sources: DataFrame, share: float) -> float | None:
    """Words for each unit of weight at which ``sources`` take ``share`` of all words, none more than its cap; None if all are at it.

    What is taken grows with the level in straight pieces, ever less steeply. So Newton's method comes from below and ends exactly, when
    no further source reaches its cap. Each step sums up the sources by weight, and nothing is put in order.
    """
    level, still_open = 0.0, None
    while True:
        is_open = F.col("cap") > F.col("weight") * F.lit(level)
        sums = sources.groupBy("weight").agg(
            F.count_if(is_open).alias("open"), F.sum(F.when(is_open, 0).otherwise(F.col("cap"))).alias("full"), F.sum("source_size").alias("words")
        )
        found = sorted(sums.collect())
        count = sum(x.open for x in found)
        if count == still_open:
            return level
        if not count:
            return None
        left = share * sum(x.words for x in found) - sum(x.full for x in found)
        level, still_open = left / sum(x.open * x.weight for x in found), count


def _with_rank(rows: DataFrame, group: str, run: Column, order: list, amount: Column, name: str) -> DataFrame:
    """``rows`` with the sum of ``amount`` over all earlier rows of the group, ordered by run and then ``order``.

    A window sorts one run at a time; runs are counted first and only their totals are summed per group.
    """
    rows = rows.withColumn("run", run).withColumn("amount", amount)
    totals = rows.groupBy(group, "run").agg(F.sum("amount").alias("total"))
    earlier = W.partitionBy(group).orderBy("run").rowsBetween(W.unboundedPreceding, -1)
    totals = totals.select(group, "run", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("base"))
    within = W.partitionBy(group, "run").orderBy(*order)
    rows = rows.withColumn("place", F.row_number().over(within))
    rows = rows.withColumn("within", F.coalesce(F.sum("amount").over(within.rowsBetween(W.unboundedPreceding, -1)), F.lit(0)))
    return rows.join(totals, [group, "run"]).withColumn(name, F.col("base") + F.col("within")).drop("amount", "base", "within")


def slot_schedule(targets: DataFrame, slots: int) -> DataFrame:
    """``slot``, ``source_no`` and ``rank``: which source fills each slot, and its how manieth that is.

    A source too small to own one of the ``slots`` points gets one slot after them.
    """
    spark = targets.sparkSession
    owners = targets.where("target > 0").select("source_no", F.round("target").cast("bigint").alias("whole"), F.lit(0).alias("all"))
    n, total = owners.agg(F.count("*"), F.sum("whole")).first()
    # Whole words add up exactly, so one source's share of [0, 1) begins where that of the one before it ends.
    owners = _with_rank(owners, "all", F.floor(F.col("source_no") / RUN), ["source_no"], F.col("whole"), "before").where("whole > 0")
    low, high = F.col("before") / F.lit(total), (F.col("before") + F.col("whole")) / F.lit(total)
    # As many cells as sources: a point then meets about two of them, however small they are.
    cells = max(CELLS, n)
    first, last = F.floor(F.col("low") * cells), F.least(F.floor(F.col("high") * cells), F.lit(cells - 1))
    owners = owners.select("source_no", low.alias("low"), high.alias("high"))
    owners = owners.select("*", F.explode(F.sequence(F.floor(first / CELLS), F.floor(last / CELLS))).alias("row"))
    within = F.sequence(F.greatest(first, F.col("row") * CELLS), F.least(last, F.col("row") * CELLS + CELLS - 1))
    owners = owners.select("source_no", "low", "high", F.explode(within).alias("cell"))
    point = (F.col("slot") % TURN * STEP % TURN) / F.lit(float(TURN))
    points = spark.range(slots).select(F.col("id").alias("slot")).withColumn("point", point)
    points = points.withColumn("cell", F.floor(F.col("point") * cells))
    owned = points.join(owners, "cell").where("point >= low and point < high").select("slot", "source_no")
    small = targets.where("target > 0").join(owned.select("source_no").distinct(), "source_no", "left_anti")
    owned = owned.unionByName(small.select((F.col("source_no") + slots).alias("slot"), "source_no"))
    return _with_rank(owned, "source_no", F.floor(F.col("slot") / RUN), ["slot"], F.lit(1), "rank").select("slot", "source_no", "rank")


def schedule_mix(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
    weights: Sequence[float] = WEIGHTS, share: float = SHARE, repeats: int = REPEATS, block: int = BLOCK,
) -> DataFrame:
    """Every row of ``docs`` with the pieces of it that the mix takes.

    Columns: the id, ``size`` (words), ``source_size``, ``target`` (words the mix takes of its source),
    ``taken`` (words it takes of this row, repeats counted), ``copies`` (times it takes the row from its
    start) and ``pieces``: ``slot``, ``begin`` (words into the row) and ``length``, in slot order. The taken
    words of a source are its target, rounded. A null text has no words and gives no pieces; a row without
    words has one copy. A null source is a source. Repeated rows are rows of their own. A source's tape is
    ordered by a hash of the id, so reruns agree.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), count_words(F.col(text_col)).alias("size"))
    sizes = spark.read.parquet(store_table(rows, "mix-sizes"))  # texts are read once
    targets = spark.read.parquet(store_table(source_targets(sizes, weights, share, repeats), "mix-targets"))
    n_rows, n_words = sizes.agg(F.count("*"), F.sum("size")).first()

    schedule = slot_schedule(targets, max(1, round(share * (n_words or 0) / block)))
    slots = schedule.groupBy("source_no").agg(F.count("*").alias("slots"))
    whole = F.round("target").cast("bigint")
    targets = targets.join(slots, "source_no", "left").withColumn("whole", whole)
    targets = targets.withColumn("step", F.greatest(F.lit(1), F.ceil(F.col("whole") / F.coalesce("slots", F.lit(1)))))

    tape = sizes.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
    order = F.xxhash64("id")
    tape = _with_rank(tape, "source_no", F.pmod(order, F.lit(n_rows // RUN + 1)), [order, "id", "size"], F.col("size"), "at")

    # The tape runs ``repeats`` times; the mix takes its first ``whole`` words, ``step`` of them in each slot.
    lap = F.explode_outer(F.when(F.col("size") > 0, F.sequence(F.lit(0), F.lit(repeats - 1))))
    laps = tape.select("*", lap.alias("lap")).withColumn("from", F.col("at") + F.coalesce("lap", F.lit(0)) * F.col("source_size"))
    laps = laps.withColumn("to", F.least(F.col("from") + F.col("size"), "whole"))
    ranks = F.when(F.col("from") < F.col("to"), F.sequence(F.floor(F.col("from") / F.col("step")), F.floor((F.col("to") - 1) / F.col("step"))))
    cut = laps.select("*", F.explode_outer(ranks).alias("rank")).join(schedule, ["source_no", "rank"], "left")
    begin = F.greatest("from", F.col("rank") * F.col("step"))
    length = F.when(F.col("rank").isNotNull(), F.least("to", (F.col("rank") + 1) * F.col("step")) - begin)
    piece = F.when(F.col("rank").isNotNull(), F.struct("slot", (begin - F.col("from")).alias("begin"), length.alias("length")))
    starts = F.when((F.col("from") < F.col("to")) & (begin == F.col("from")), 1)
    mixed = cut.groupBy("source_no", "run", "place").agg(
        *[F.first(x).alias(x) for x in ("id", "size", "source_size", "target")],
        F.coalesce(F.sum(length), F.lit(0)).alias("taken"),
        F.when(F.first("size") == 0, 1).otherwise(F.count(starts)).alias("copies"),
        F.sort_array(F.collect_list(piece)).alias("pieces"),
    )
    return mixed.select(F.col("id").alias(id_col), "size", "source_size", "target", "taken", "copies", "pieces")


def take_mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """``docs`` with every row as often as the mix takes it: not at all, once or more; columns stay as they are.

    Rows that share an id, or have none, share the largest number of copies among them.
    """
    mix = schedule_mix(docs, id_col, text_col, source_col)
    copies = mix.groupBy(F.col(id_col).alias("id")).agg(F.max("copies").alias("copies")).where("copies > 0").alias("m")
    taken = docs.alias("d").join(copies, F.col(f"d.`{id_col}`").eqNullSafe(F.col("m.id")))
    taken = taken.select(F.struct("d.*").alias("row"), F.explode(F.sequence(F.lit(1), F.col("m.copies"))))
    return taken.select("row.*")


def mixed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of every document a mix of all sources takes, at one and a half times their size."""
    mix = schedule_mix(spark.read.parquet(f"{tables}/documents.parquet"))
    return mix.select("doc_id", "size", "source_size", "target", "taken")
