"""Repetition measures against a plain count in Python."""

import re
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from kiln.llm.quality import RepetitionMeter, keep_varied, repetition_report

METER = RepetitionMeter()


def plain(text: str) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    inside = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(inside)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(["a", "bb", "é", "日本", "#", "\n", " ", "\t", "\x1f", " ", "a b a b a b "]), max_size=60).map("".join))
def test_counts_match_a_plain_count(text):
    got = METER(text.encode())
    assert (got["n_words"], got["word_chars"], got["n_symbols"], got["n_dup_lines"], got["n_repeat_words"]) == plain(text)


def test_long_text_is_measured_whole():
    text = " ".join(f"w{i}" for i in range(60_000)) + " w0 w1 w2 " + "x" * 200_000
    got = METER(text.encode())
    assert (got["n_words"], got["word_chars"], got["n_symbols"], got["n_dup_lines"], got["n_repeat_words"]) == plain(text)
    assert got["kept"]


def test_rows_and_clashing_columns(spark):
    varied = " ".join(f"word{i}" for i in range(80))
    rows = [(1, varied, "a"), (1, varied, "b"), (2, None, None), (3, "", "c"), (4, "same old line\n" * 40, "d"), (5, "ab## " * 3 + varied, "e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string")
    report = {(r.doc_id, r.n_words, r.base_failed, r.kept) for r in repetition_report(docs).collect()}
    assert report == {(1, 80, False, True), (2, 0, True, False), (3, 0, True, False), (4, 120, True, False), (5, 83, False, True)}
    assert sorted((r.doc_id, r.kept) for r in keep_varied(docs).collect()) == [(1, "a"), (1, "b"), (5, "e")]
    assert repetition_report(docs.limit(0)).count() == 0
