"""The chain model against sums over all labellings, and its judgement of texts it has not seen."""

from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from kiln.llm import line_quality
from kiln.llm.chains import Chains, minimum


def test_marginals_and_gradients_match_sums_over_all_labellings():
    rng = np.random.default_rng(1)
    lengths = np.array([1, 5, 2, 5, 3])
    chains, weights, stay = Chains(rng.normal(size=(16, 4)), lengths), rng.normal(size=4), np.array([0.7, -0.4])
    good, total, _ = chains.marginals(weights, stay)
    for i, end in enumerate(np.cumsum(lengths)):
        own = chains.features[end - lengths[i] : end] @ weights
        odds = {y: np.exp(own @ y + sum(stay[a] for a, b in zip(y, y[1:]) if a == b)) for y in product((0, 1), repeat=int(lengths[i]))}
        assert total[i] == pytest.approx(np.log(sum(odds.values())))
        want = [sum(p for y, p in odds.items() if y[t]) / sum(odds.values()) for t in range(lengths[i])]
        assert np.allclose(good[end - lengths[i] : end], want)
    labels, x = np.array([1.0, 0, 0, 1, 1]), np.r_[weights, stay]
    _, slope = chains.loss(labels, weights, stay)
    for k, e in enumerate(np.eye(6) * 1e-5):
        up, down = (chains.loss(labels, *np.split(x + s * e, [4]))[0] for s in (1, -1))
        assert slope[k] == pytest.approx((up - down) / 2e-5, abs=1e-5)
    assert np.allclose(minimum(lambda v: (float((v - 3) @ (v - 3)), 2 * (v - 3)), np.zeros(3), 20), 3, atol=1e-3)


def test_lines_are_described_as_they_are():
    reader = line_quality.LineReader()
    text = "one two three\nA1 ##\n\none two three\nred red red red red"
    own, size = reader.own(np.frombuffer(text.encode(), np.uint8))
    assert size.tolist() == [14, 6, 1, 14, 20] and own.shape == (5, 10)
    assert np.allclose(own[1, 3:6], [1 / 4, 1 / 4, 2 / 4]) and own[:, 8].tolist() == [0, 0, 0, 1, 0]
    assert own[4, 6] == 4 / 5 and own[4, 7] == 2 / 3 and own[:, 9].tolist() == [0, 1, 1, 0, 0]
    features, _ = reader(text.encode())
    assert features.shape == (5, line_quality.FEATURES) and (features[0, 10:17] == 0).all() and np.allclose(features[1, 10:17], own[0, 2:9])


def test_unseen_texts_are_judged_by_their_lines(spark, scratch):
    # Made-up texts: plain words are good, words with symbols are bad.
    def text(i, good):
        words = [f"word{(i * j) % 97}" + ("" if good else "#$%") for j in range(1, 40)]
        return "\n".join(" ".join(words[k : k + 8]) for k in range(0, 40, 8))

    rows = [(i, text(i, i % 2), i % 2) for i in range(80)] + [(None, "x", 1), (200, None, 1), (201, "y", None)]
    known = spark.createDataFrame(rows, "doc_id bigint, text string, label int")
    model = line_quality.fit(known, known.select(F.col("doc_id").alias("id"), "label"), sample=60)
    new = [(1, text(91, True)), (2, text(92, False)), (3, text(93, True) + "\n" + text(94, False)), (4, None), (5, ""), (6, "z" * 3_000_000)]
    docs = spark.createDataFrame(new + new[:1], "doc_id int, text string").withColumn("score", F.lit("old")).withColumn("good_lines", F.lit(0))
    scored = line_quality.line_scores(docs, model, lines=True).collect()
    score = {r.doc_id: r.score for r in scored}
    assert len(scored) == 7 and score[1] > 0.9 and score[2] < 0.1 and 0.3 < score[3] < 0.7 and score[4] == score[5]
    mixed = next(r.good_lines for r in scored if r.doc_id == 3)
    assert len(mixed) == 10 and min(mixed[:4]) > 0.8 and max(mixed[-4:]) < 0.2 and all(0 <= x <= 1 for x in score.values())


def test_without_labels_or_texts(spark, scratch):
    empty = spark.createDataFrame([], "doc_id bigint, text string, id bigint, label int")
    model = line_quality.fit(empty, empty)
    assert line_quality.line_scores(empty, model).count() == 0
    assert line_quality.line_scores(spark.createDataFrame([("a\nb",)], "text string"), model).first().score == pytest.approx(0.5)


def test_accuracy_on_texts_held_out(spark, scratch, data_root):
    tables = str(data_root / "sf0.1")
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    held = line_quality.document_scores(spark, tables).where("held_out").join(labels, "doc_id").toPandas()
    assert (held.predicted == held.quality).mean() > 0.97 and held[held.quality == 0].predicted.mean() < 0.1
