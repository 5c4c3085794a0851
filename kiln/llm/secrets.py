"""Secret scans over every version of every document, with a ledger of what has been scanned.

A text is a blob named by its SHA-256. The ledger holds the findings of each blob under each version of
the rules, so a text is scanned once, however many paths, copies or later runs hold it. Matching and
positions are plain SQL functions.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from kiln.session import fresh_dir
from kiln.sources.cache import path_exists


class Rule(NamedTuple):
    """A kind of secret: its regular expression, a string every match holds, and the least length of a group."""

    kind: str
    pattern: str
    holds: str = ""
    group: int = 0
    least: int = 1


BASE_RULES = (
    Rule(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least=8,
    ),
    Rule("access", r"AKIA[A-Z0-9]{12,}", "AKIA"),
    Rule("hex", r"[0-9a-f]{32,}"),
)
#: From a key's BEGIN line through its END line. Without one, through the headers and lines of base64 that follow; line
#: breaks may be written as escapes. Possessive repeats keep long keys off the matcher's stack.
PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]*PRIVATE KEY-----"
    r"(?:(?:[^-]++|-(?!----(?:BEGIN|END) ))*+-----END [A-Z ]*PRIVATE KEY-----"
    r"|(?:(?:\s|\\[rn])++(?:Proc-Type|DEK-Info):[^\r\n\\]*+)*+"
    r"(?:(?:[\s>\"']|\\[rn])*+[A-Za-z0-9+/=]{20,}+|\x20*+(?:[\r\n]|\\[rn])++[A-Za-z0-9+/=]++(?=\x20*(?:[\r\n\"'\\]|\z)))*+)"
)
MORE_RULES = (
    Rule("private_key", PRIVATE_KEY, "PRIVATE KEY-----"),
    Rule("code_host", r"gh[opsur]_[A-Za-z0-9]{36,}", "gh"),
    Rule("chat_bot", r"xox[abprs]-[A-Za-z0-9-]{10,}", "xox"),
    Rule("map_key", r"AIza[A-Za-z0-9_-]{35}", "AIza"),
    Rule("signed_claims", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+", "eyJ"),
)
RULES = BASE_RULES + MORE_RULES
MASK = "[secret]"
#: Session setting with the folder of a ledger that runs share.
LEDGER_CONF = "kiln.secrets.ledger"


def rules_version(rules: tuple[Rule, ...] = RULES) -> Column:
    """A name for these rules that changes with any of them."""
    return F.sha2(F.lit(repr([tuple(x) for x in rules])), 256)


def blob_of(text: Column) -> Column:
    """The content address of a text; a null text is an empty one."""
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def find_spans(blobs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``blob`` and ``spans`` for each row of ``blobs`` (blob, text) with a match.

    A rule's matches are the leftmost ones that don't overlap, less those whose group is too short. The text
    between two matches and the matches themselves alternate, so running sums of their lengths are positions.
    """
    text = F.col("text")

    def lengths(parts: Column) -> Column:
        return F.transform(parts, F.length)

    def matches(no: int, rule: Rule) -> Column:
        found = F.arrays_zip(
            lengths(F.split(text, rule.pattern, -1)).alias("gap"),
            lengths(F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))).alias("size"),
            lengths(F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group))).alias("value"),
        )
        hit = text.contains(rule.holds) & text.rlike(rule.pattern) if rule.holds else text.rlike(rule.pattern)
        return F.when(hit, F.struct(F.lit(no).alias("kind_no"), found.alias("found")))

    by_rule = F.filter(F.array(*[matches(i, x) for i, x in enumerate(rules)]), lambda x: x.isNotNull())
    rows = blobs.select("blob", F.explode(by_rule).alias("rule")).select("blob", "rule.kind_no", F.posexplode("rule.found").alias("at", "x"))
    # The last element holds only the text after the last match.
    upto = W.partitionBy("blob", "kind_no").orderBy("at")
    rows = rows.select("blob", "kind_no", "x.size", "x.value", F.sum(F.col("x.gap") + F.coalesce("x.size", F.lit(0))).over(upto).alias("end"))
    least = F.element_at(F.array(*[F.lit(x.least) for x in rules]), F.col("kind_no") + 1)
    kind = F.element_at(F.array(*[F.lit(x.kind) for x in rules]), F.col("kind_no") + 1)
    rows = rows.where(F.col("value") >= least).select("blob", (F.col("end") - F.col("size")).alias("start"), "kind_no", kind.alias("kind"), "end")
    earlier = W.partitionBy("blob").orderBy("start", "kind_no").rowsBetween(W.unboundedPreceding, -1)
    rows = rows.withColumn("covered", F.coalesce(F.max("end").over(earlier), F.lit(0)))
    span = F.struct("start", "kind_no", "kind", "end", "covered")
    return rows.groupBy("blob").agg(F.sort_array(F.collect_list(span)).alias("spans"))


def scan_unseen(versions: DataFrame, ledger: DataFrame | None = None, text_col: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """New ledger rows: ``rules``, ``blob`` and ``spans`` for each text of ``versions`` that ``ledger`` lacks.

    ``versions`` has a row for every version at every path. Texts without findings get a row too, with
    null spans, so that they aren't scanned again. Null texts count as empty. Spans are in code points:
    ``start``, ``end`` (exclusive), ``kind``, its place among the rules, and ``covered``, up to where earlier spans reach.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    blobs = versions.select(blob_of(text).alias("blob"), text.alias("text"))
    if ledger is not None:
        blobs = blobs.join(ledger.where(F.col("rules") == rules_version(rules)).select("blob"), "blob", "left_anti")
    blobs = blobs.dropDuplicates(["blob"])
    found = find_spans(blobs, rules)
    return blobs.select("blob").join(found, "blob", "left").select(rules_version(rules).alias("rules"), "blob", "spans")


def update_ledger(versions: DataFrame, folder: str | None = None, text_col: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The ledger in ``folder`` after every text of ``versions`` that it lacked was scanned and added.

    The folder may be new. Without one, the session's ``kiln.secrets.ledger`` names it; if that isn't set either, the ledger
    starts afresh, and serves this run alone.
    """
    spark = versions.sparkSession
    folder = folder or spark.conf.get(LEDGER_CONF, None) or fresh_dir(spark, "secret-ledger")
    new = scan_unseen(versions, spark.read.parquet(folder) if path_exists(spark, folder) else None, text_col, rules)
    new.write.mode("append").parquet(folder)
    return spark.read.schema(new.schema).parquet(folder)


def findings(ledger: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``blob`` and ``spans`` of the texts in which these rules found something."""
    return ledger.where((F.col("rules") == rules_version(rules)) & F.col("spans").isNotNull()).select("blob", "spans")


def secrets_by_path(versions: DataFrame, ledger: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and spans of every row of ``versions``; null spans where nothing was found."""
    paths = versions.select(F.col(id_col), blob_of(F.col(text_col)).alias("blob"))
    return paths.join(findings(ledger), "blob", "left").select(id_col, "spans")


def mask_secrets(docs: DataFrame, ledger: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with every found span of its texts replaced by ``MASK``; other texts and all columns stay as they are."""
    text, spans = F.col(f"d.`{text_col}`"), F.col("f.spans")
    apart = F.filter(spans, lambda x: x["start"] >= x["covered"])
    before = F.transform(apart, lambda x: F.substring(text, x["covered"] + 1, x["start"] - x["covered"]))
    last = F.array_max(F.transform(spans, lambda x: x["end"]))
    after = F.substring(text, last + 1, F.length(text))
    masked = F.when(spans.isNull(), text).otherwise(F.concat(F.array_join(before, MASK), F.lit(MASK), after))
    joined = docs.alias("d").join(findings(ledger).alias("f"), blob_of(text) == F.col("f.blob"), "left")
    return joined.select(*[masked.alias(c) if c == text_col else F.col(f"d.`{c}`") for c in docs.columns])


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets in every document: counts of the base kinds, a digest of their spans, and all spans."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    ledger = update_ledger(docs)
    spans = F.coalesce("spans", F.array())
    base = F.filter(spans, lambda x: x["kind_no"] < len(BASE_RULES))

    def joined(chosen: Column) -> Column:
        return F.array_join(F.transform(chosen, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    kinds = F.transform(spans, lambda x: x["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, x.kind))).cast("bigint").alias(f"n_{x.kind}") for x in BASE_RULES]
    return secrets_by_path(docs, ledger).select("doc_id", *counts, F.sha2(joined(base), 256).alias("base_sha256"), joined(spans).alias("spans"))
