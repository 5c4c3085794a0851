"""URL filters: which of many listed hosts and paths a page's URL falls under.

A blocked Bloom filter of the listed keys lets through the few keys of a URL that may be listed; a hash join
with the list then decides exactly.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Bits for each listed key, and the largest filter sent to executors. A fuller filter only passes more keys on.
BITS, LARGEST_MB = 16, 32
#: A block has eight words of 32 bits and a key sets one bit in each, chosen by these odd factors.
FACTORS = (0x47B6137B, 0x44974D91, 0x8824AD5B, 0xA2B7289D, 0x705495C7, 0x2DF1424B, 0x9EFC4947, 0x5C6BFB31)

#: Host, path and verdict of the rules that web pages are judged by.
PAGE_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and ``/``, ``?``, ``#`` or the end, A to Z lower-cased; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty if there is no ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def canonical(host: Column, path: Column) -> tuple[Column, Column]:
    """Host and path as other spellings of the same address have them.

    The host loses a user, a port and dots at its end; escapes in the path are resolved, if all are valid.
    """
    host = F.regexp_replace(F.regexp_replace(host, r"(?s)^.*@", ""), r"\.*(:[0-9]*)?$", "")
    plain = F.try_url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
    path = F.when(path.contains("%"), F.coalesce(plain, path)).otherwise(path)
    return host, F.when(path == "", "/").otherwise(path)


def _blocks_and_bits(hashes: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """For each key's hash, its block and the bit it sets in each of the block's eight words."""
    h = hashes.view(np.uint64)
    block = ((h >> np.uint64(32)) * np.uint64(blocks)) >> np.uint64(32)
    low = h.astype(np.uint32)[:, None] * np.array(FACTORS, np.uint32)
    return block.astype(np.int64), np.uint32(1) << (low >> np.uint32(27))


def bloom_filter(keys: DataFrame) -> np.ndarray:
    """The blocked Bloom filter of ``keys`` (h bigint): blocks of eight words.

    Tasks set the bits of their own keys; only words, of which there is a bounded number, reach the driver.
    """
    blocks = int(min(max(1, keys.count() * BITS // 256), LARGEST_MB * 2**20 // 32))

    def words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            block, bits = _blocks_and_bits(batch["h"].to_numpy(np.int64), blocks)
            yield pd.DataFrame({"word": (block[:, None] * 8 + np.arange(8)).ravel(), "bits": bits.ravel().astype(np.int64)})

    out = np.zeros(blocks * 8, np.uint32)
    found = keys.mapInPandas(words, "word bigint, bits bigint").groupBy("word").agg(F.bit_or("bits").alias("bits")).toPandas()
    out[found["word"].to_numpy(np.int64)] = found["bits"].to_numpy(np.int64)
    return out.reshape(blocks, 8)


def judge_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url", default: str = "allow") -> DataFrame:
    """The longest rule that fits each row's URL, and its verdict.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule fits its host and all subdomains of it, for paths that start
    with its own. Of equally long rules that fit, the one with the longer host wins. Columns: the id, ``host``, ``path``,
    ``rule`` (host and path, or null), ``verdict`` and ``address_verdict``. The last judges the canonical form of the address
    alone, so that a port, a user or an escape doesn't get round the list; an address that fits no rule as it is written has that
    ``verdict`` too. ``default`` stands where no rule fits. Null URLs and those without
    ``://`` have an empty host and path and fit no rule. Repeated rows come back as often as they occur. A rule
    listed twice counts once, as its lesser verdict ("allow" before "block").
    """
    spark = pages.sparkSession
    rules = rules.where("host <> '' and path is not null").groupBy("host", "path").agg(F.min("verdict").alias("verdict"))
    rules = rules.select(F.concat("host", "path").alias("rule"), F.length("host").alias("host_length"), "verdict", F.xxhash64("host", "path").alias("h"),
                         F.size(F.split("host", r"\.")).alias("labels"), F.length("path").alias("path_length"))
    shapes = [x.asDict() for x in rules.select("labels", F.col("path_length").alias("length")).distinct().collect()]
    bits = spark.sparkContext.broadcast(bloom_filter(rules.select("h")))

    @F.pandas_udf("boolean")
    def may_be_listed(h: pd.Series) -> pd.Series:
        table = bits.value
        block, wanted = _blocks_and_bits(h.to_numpy(np.int64), len(table))
        return pd.Series(((table[block] & wanted) == wanted).all(1))

    rows = pages.select(F.col(id_col).alias("id"), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"), F.col(url_col).alias("url"))
    shapes = F.from_json(F.lit(json.dumps(shapes)), "array<struct<labels:int,length:int>>")

    def keys(host: Column, path: Column, as_written: bool) -> Column:
        """One key for each shape of rule that the address is long enough for."""

        def key(shape: Column) -> Column:
            of = F.call_function("substring_index", host, F.lit("."), -shape["labels"])
            fits = (F.size(F.split(host, r"\.")) >= shape["labels"]) & (F.length(path) >= shape["length"])
            return F.when(fits, F.struct(of.alias("of"), F.substring(path, F.lit(1), shape["length"]).alias("at"), F.lit(as_written).alias("as_written")))

        return F.array_compact(F.transform(shapes, key))

    host, path = F.col("host"), F.col("path")
    other_host, other_path = canonical(host, path)
    differs = (host != "") & ((other_host != host) | (other_path != path))
    none = F.array(F.lit(None).cast("struct<of:string,at:string,as_written:boolean>"))  # the row itself goes along as a null key
    asked = F.concat(none, keys(host, path, True), F.when(differs, keys(other_host, other_path, False)).otherwise(F.array()))
    rows = rows.select("id", "host", "path", "url", differs.alias("differs"), F.explode(asked).alias("key"))
    rows = rows.withColumn("own", F.col("key").isNull()).withColumn("h", F.xxhash64("key.of", "key.at"))
    rows = rows.where(F.col("own") | may_be_listed("h"))
    rows = rows.withColumn("text", F.concat("key.of", "key.at")).withColumn("of_length", F.length("key.of"))
    joined = rows.join(rules, (rows["h"] == rules["h"]) & (F.col("text") == F.col("rule")) & (F.col("of_length") == F.col("host_length")), "left")

    def best(as_written: bool) -> Column:
        found = F.col("rule").isNotNull() & (F.col("key.as_written") == as_written)
        return F.max(F.when(found, F.struct(F.length("rule"), "host_length", "rule", "verdict")))

    judged = joined.groupBy("id", "url").agg(
        F.count_if("own").alias("copies"), *[F.first(x).alias(x) for x in ("host", "path", "differs")], best(True).alias("best"), best(False).alias("other")
    )
    judged = judged.select("*", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    verdict = F.coalesce("best.verdict", "other.verdict", F.lit(default)).alias("verdict")
    by_address = F.when(F.col("differs"), F.coalesce("other.verdict", F.lit(default))).otherwise(F.coalesce("best.verdict", F.lit(default)))
    return judged.select(F.col("id").alias(id_col), "host", "path", F.col("best.rule").alias("rule"), verdict, by_address.alias("address_verdict"))


def judged_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Host, path, rule and verdict for every page."""
    rules = spark.createDataFrame(PAGE_RULES, "host string, path string, verdict string")
    return judge_urls(spark.read.parquet(f"{tables}/pages.parquet"), rules)
