"""The corpus pipeline on small tables, stage by stage."""

import pytest

import corpus_pipeline


def test_stages_keep_their_columns(spark, scratch, data_root):
    tables = str(data_root / "sf0.001")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    sizes = [docs.count()]
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES):
        path = f"{scratch}/stage-{i}"
        stage(spark, docs, tables).write.parquet(path)
        out = spark.read.parquet(path)
        if i < len(corpus_pipeline.STAGES) - 1:
            assert out.columns == docs.columns
        docs = out
        sizes.append(docs.count())
    assert sizes[0] > sizes[1] > sizes[2] == sizes[3] and sizes[5] > 0


@pytest.mark.parametrize("texts", [[], [None, "", "\n", "word", "one two " * 40, " ".join(f"w{i}" for i in range(90)), " ".join(f"w{i}" for i in range(90))]])
def test_odd_rows_and_empty_tables_pass_all_stages(spark, scratch, data_root, texts):
    kind = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").schema
    rows = [{"doc_id": i, "text": x, "lang": None, "source": None, "n_chars": None} for i, x in enumerate(texts)]
    spark.createDataFrame([tuple(r[c] for c in kind.names) for r in rows], kind).write.parquet(f"{scratch}/documents.parquet")
    pieces = corpus_pipeline.run(spark, str(scratch)).collect()
    assert {r.doc_id for r in pieces} <= {5} if texts else not pieces
    assert bool(pieces) == bool(texts)
