"""Spelling variants against a comparison of all words, and the letter counts that find them."""

import random

import pytest

from kiln.llm import variants


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def made_up_words(n, least=1):
    rng = random.Random(7)
    words = {"".join(rng.choices("abeqrÀéÿ", k=rng.randint(least, 9))) for _ in range(n)}
    return sorted({w.encode().lower().decode() for w in words} | {"a" * 300, "a" * 301, "a" * 150 + "b" + "a" * 150})


@pytest.mark.parametrize("least", [1, 6])
def test_the_trie_finds_every_pair(least):
    words = made_up_words(400, least)
    q, w = variants.search_trie(variants.Words(words), variants.Words(words))
    found = sorted((words[i], words[j]) for i, j in zip(q, w))
    assert found == sorted((a, b) for a in words for b in words if one_edit(a, b))


def test_forms_and_roots_match_a_plain_version(spark, scratch, monkeypatch):
    monkeypatch.setattr(variants, "PIECE", 40)  # several pieces to a branch
    rng = random.Random(3)
    counts = {w: int(5 * 1.6 ** rng.randint(0, 14)) for w in made_up_words(600, 4)}
    near = {a: [b for b in counts if one_edit(a, b)] for a in counts}
    best = {a: min(bs, key=lambda b: (-counts[b], b)) for a, bs in near.items() if bs}
    form = {a: b for a, b in best.items() if counts[b] >= 5 * counts[a]}

    def root(word):
        while word in form:
            word = form[word]
        return word

    want = [(a, form.get(a), root(a), n, len(near[a]), counts[form[a]] if a in form else None) for a, n in sorted(counts.items())]
    got = variants.spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n bigint"))
    assert [tuple(r) for r in sorted(got.collect())] == want
    assert any(w[1] != w[2] for w in want if w[1])  # a form that has a form itself


def test_words_are_counted_in_whole_texts(spark, scratch):
    texts = ["Thanking thanking-THANKING", "x" * 100_000 + " thanking thanking", None, "", "école École ÉCOLES ÷abcdef", "short"]
    rows = [(t, i, i, i) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "text string, word int, n int, key int")
    counted = {r.word: r.n for r in variants.word_counts(docs, min_count=1).collect()}
    assert counted == {"thanking": 5, "x" * 100_000: 1, "Écoles": 1, "÷abcdef": 1}
    assert variants.word_counts(docs).count() == 1
    assert variants.spelling_variants(variants.word_counts(docs.limit(0))).count() == 0
