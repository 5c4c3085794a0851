"""Every text operator on rows without ids or texts, on copies, and beside columns named like its own."""

import os

import pytest
from pyspark.sql import functions as F

from kiln.llm import chat, licenses, mixing, near_copies, packing, quality, secrets, top_scores, url_rules

CLASHING = (
    "id key size rank slot part row rows run place amount at label labels same bands sketch members cell tile component least a b "
    "blob spans rules covered kind host path rule verdict url h own copies target taken pieces source_no start length offset vector block turn_no d m f"
).split()
TEXT = " ".join(f"word{i}" for i in range(80))
ROWS = [
    (1, TEXT, "en", "web"), (2, TEXT, "en", "web"), (2, TEXT, "en", "web"), (None, TEXT + " more", "en", None), (None, None, None, None),
    (3, None, "en", "books"), (4, "", "en", "books"), (5, " \n\t ", None, "books"), (6, "æble é 世界", "da", None), (None, "one more text", "en", "web"),
]


@pytest.fixture(params=["rows", "no rows"])
def docs(spark, request):
    rows = spark.createDataFrame(ROWS, "doc_id bigint, text string, lang string, source string")
    rows = rows.select("*", *[F.lit(i).alias(x) for i, x in enumerate(CLASHING)])
    return rows if request.param == "rows" else rows.limit(0)


def test_reports_have_a_row_for_each_row(docs, scratch):
    n = docs.count()
    ledger = secrets.scan_unseen(docs)
    reports = [
        quality.repetition_report(docs), near_copies.near_copies(docs), mixing.schedule_mix(docs), secrets.secrets_by_path(docs, ledger),
        docs.select("doc_id", licenses.license_finds(F.col("text"))),
    ]
    assert [x.count() for x in reports] == [n] * len(reports)


def test_filters_keep_columns_and_rows_without_ids(docs, scratch):
    whole = docs.count() > 0
    kept = near_copies.keep_one_of_each(docs)
    assert sorted(kept.columns) == sorted(docs.columns)
    ids = sorted((r.doc_id is None, r.doc_id or 0) for r in kept.select("doc_id").collect())
    assert ids == ([(False, x) for x in (1, 3, 4, 5, 6)] + [(True, 0)] * 3 if whole else [])
    masked = secrets.mask_secrets(docs, secrets.scan_unseen(docs))
    assert masked.columns == docs.columns and masked.exceptAll(docs).isEmpty() and masked.count() == docs.count()
    mixed = mixing.take_mix(docs)
    assert mixed.columns == docs.columns
    assert not whole or mixed.where("doc_id is null").count() > 0
    assert quality.keep_varied(docs).count() == (4 if whole else 0)


def test_packing_takes_every_row(docs, scratch):
    pieces = packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).where("start = 0")
    assert pieces.count() == docs.count()


def test_urls_vectors_and_chats_beside_other_columns(spark, docs, scratch):
    n = docs.count()
    rules = spark.createDataFrame([("com", "/", "block")], "host string, path string, verdict string")
    assert url_rules.judge_urls(docs, rules, id_col="doc_id", url_col="text").count() == n
    vectors = docs.withColumn("embedding", F.when(F.col("text").isNotNull(), F.array(F.lit(0.5), F.lit(-1.0))))
    found = top_scores.whole_vectors(vectors, id_col="doc_id")
    assert top_scores.search(top_scores.build_index(found), found, 5).count() == (20 if n else 0)
    chats = chat.format_chats(docs.withColumnRenamed("lang", "role"), id_col="doc_id", turn_col="at")
    assert chat.chat_digests(chats, "doc_id").count() == (7 if n else 0)
