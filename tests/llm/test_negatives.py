"""Hard negatives against a plain search, and exact products of residues."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from kiln.llm import negatives, residues


def plain(ids, labels, vectors, anchors):
    out = []
    for i in anchors:
        scores = [sum(int(a) * int(b) for a, b in zip(vectors[i], v)) for v in vectors]
        order = sorted(range(len(ids)), key=lambda j: (-scores[j], ids[j]))
        for p in [j for j in order if labels[j] == labels[i] and j != i][:5]:
            window = [j for j in order if labels[j] != labels[i] and 80 * scores[p] <= 100 * scores[j] <= 100 * scores[p]]
            out += [(ids[i], ids[p], r + 1, ids[j], scores[p], scores[j]) for r, j in enumerate(window[:5])]
    return sorted(out)


def test_products_are_exact():
    rng = np.random.default_rng(0)
    for high, width in [(3, 1), (500, 70), (100_000, 2500)]:
        a, b = rng.integers(-high, high + 1, (9, width)), rng.integers(-high, high + 1, (13, width))
        a[0] = b[0] = -high
        primes = residues.primes_for(width * high * high)
        assert (residues.products(residues.residues(a, primes), residues.residues(b, primes), primes) == a @ b.T).all()
    with pytest.raises(ValueError, match="too large"):
        residues.primes_for(1 << 60)


def test_negatives_match_a_plain_search(spark, scratch, monkeypatch):
    for name, size in [("ROWS", 50), ("ANCHORS", 7), ("STEP", 3)]:
        monkeypatch.setattr(negatives, name, size)
    rng = np.random.default_rng(5)
    vectors = rng.integers(-4, 9, (240, 6))
    vectors[100:180] = vectors[100]  # a third of all rows are copies, so ties abound
    ids, labels = list(range(1000, 1240)), [int(x) for x in rng.integers(0, 3, 240)]
    rows = [(i, k, [float(x) / 4 for x in v]) for i, k, v in zip(ids, labels, vectors)]
    odd = [(None, 1, [1.0] * 6), (1, None, [1.0] * 6), (2, 1, None), (3, 1, [1.0, None] * 3), (4, 1, [float("nan")] * 6), (5, 1, [float("inf")] * 6)]
    table = spark.createDataFrame(rows + rows[:5] + odd, "vec_id bigint, label int, embedding array<double>").withColumn("id", F.lit(7)).withColumn("block", F.lit(7))
    found = negatives.labelled_vectors(table, 4.0)
    got = sorted(tuple(r) for r in negatives.hard_negatives(found, found.where("id % 10 = 0")).collect())
    assert got == plain(ids, labels, vectors.tolist(), range(0, 240, 10)) and len(got) > 100
    assert negatives.mined_negatives(spark, table.limit(0)).count() == 0
    assert negatives.mined_negatives(spark, table.where("vec_id = 1100")).count() == 0
