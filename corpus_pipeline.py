"""From raw documents to packed training sequences, stage by stage.

Every stage gets the rows that the one before it kept, written as Parquet, and all but the last return the
columns of ``documents``. A stage that fails can be run again from its predecessor's table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm.mixing import take_mix
from kiln.llm.near_copies import keep_one_of_each
from kiln.llm.packing import pack
from kiln.llm.quality import keep_varied
from kiln.llm.secrets import mask_secrets, update_ledger
from kiln.sources.cache import store_table


def drop_repetitive(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves out texts that are too short, too repetitive or mostly symbols."""
    return keep_varied(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies, linked from 80 percent."""
    return keep_one_of_each(docs, similarity=80)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Masks credentials in the texts; no document is lost."""
    return mask_secrets(docs, update_ledger(docs)).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops and repeats documents so that sources have their target weights."""
    return take_mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, laid into sequences of one length."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", drop_repetitive),
    ("near copies", drop_near_copies),
    ("secrets", hide_secrets),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed pieces of all documents in ``sf_dir`` that the stages keep."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = spark.read.parquet(store_table(stage(spark, docs, sf_dir), name.replace(" ", "-")))
    return docs
