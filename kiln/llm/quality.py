"""Repetition coverage: how much of a text lies inside repeated word runs and repeated lines."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm.words import WHITE_SPACE, RangeHasher, inside_word, window_hashes, word_ranges

#: Words in a repeated run, and the share of word characters that such runs may cover. A short text
#: that says one line twice stays below; a text that is mostly repetition does not.
RUN_LIMITS = {5: 0.50, 6: 0.49, 7: 0.48, 8: 0.47, 9: 0.46, 10: 0.45}
#: The share of word characters that repeated lines may cover, first occurrences included.
LINE_LIMIT = 0.50
#: Symbols for each word that a text may have.
SYMBOL_LIMIT = 0.1
#: The share of words that repeated three-word windows may cover, in percent, and the least words of a text.
WINDOW_LIMIT = 50
LEAST_WORDS = 50
SYMBOLS = b"#*$%&|<>"

MEASURES = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "run_share double, line_share double, base_failed boolean, kept boolean"
)


def repeats(hashes: np.ndarray) -> np.ndarray:
    """For each hash, whether it occurs more than once."""
    order = np.argsort(hashes, kind="stable")
    same = hashes[order[1:]] == hashes[order[:-1]]
    out = np.zeros(len(hashes), bool)
    out[order[1:][same]] = True
    out[order[:-1][same]] = True
    return out


def covered(windows: np.ndarray, n: int, words: int) -> np.ndarray:
    """For each of ``words`` words, whether it is in one of the marked windows of ``n`` words."""
    steps = np.zeros(words + 1, np.int64)
    at = np.flatnonzero(windows)
    steps[at] += 1
    steps[at + n] -= 1
    return np.cumsum(steps[:-1]) > 0


class RepetitionMeter:
    """Measures one text at a time; keeps its tables between texts."""

    def __init__(self) -> None:
        self.hasher = RangeHasher()
        self.inside = inside_word(WHITE_SPACE)
        self.symbols = ~inside_word(SYMBOLS)

    def __call__(self, text: pa.Buffer | None) -> dict:
        data = np.frombuffer(text or b"", np.uint8)
        starts, ends = word_ranges(data, self.inside)
        n = len(starts)
        begun = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        chars = begun[ends] - begun[starts]
        total = int(chars.sum())
        words = self.hasher(data, starts, ends)

        again = repeats(window_hashes(words, 3))
        n_repeat = int(covered(again, 3, n).sum()) if again.any() else 0
        over, most = False, 0.0
        if n_repeat:  # a longer run repeats only where its first three words do
            for size, limit in RUN_LIMITS.items():
                again = repeats(window_hashes(words, size))
                if not again.any():
                    break
                share = float(chars[covered(again, size, n)].sum()) / total
                most, over = max(most, share), over or share > limit

        breaks = np.flatnonzero(data == 0x0A)
        first, last = np.concatenate([[0], breaks + 1]), np.concatenate([breaks, [len(data)]])
        held = np.searchsorted(starts, last) - np.searchsorted(starts, first)
        first, last = first[held > 0], last[held > 0]
        lines = self.hasher(data, first, last)
        _, earliest = np.unique(lines, return_index=True)
        later = np.ones(len(lines), bool)
        later[earliest] = False
        line_share = 0.0
        if later.any():
            sums = np.concatenate([[0], np.cumsum(chars)])
            line_chars = sums[np.searchsorted(starts, last)] - sums[np.searchsorted(starts, first)]
            line_share = float(line_chars[repeats(lines)].sum()) / total

        symbols = int(self.symbols[data].sum())
        failed = n < LEAST_WORDS or 100 * n_repeat > WINDOW_LIMIT * n
        return {
            "n_words": n, "word_chars": total, "n_symbols": symbols, "n_dup_lines": int(later.sum()),
            "n_repeat_words": n_repeat, "run_share": most, "line_share": line_share, "base_failed": failed,
            "kept": not failed and not over and line_share <= LINE_LIMIT and symbols <= SYMBOL_LIMIT * n,
        }


def repetition(text: Column) -> Column:
    """A struct of ``MEASURES`` for each whole text.

    Words are runs of anything but ASCII white space. ``n_repeat_words`` counts the words in three-word
    windows that occur more than once, first occurrences included; ``n_dup_lines`` the lines with a word
    that equal an earlier line. ``run_share`` is the largest share of word characters inside repeated
    runs of one of the lengths in ``RUN_LIMITS``, ``line_share`` that inside repeated lines. A text is
    kept if it has ``LEAST_WORDS`` words and neither a share nor its symbols are above their limits. Null and empty texts have no
    words and aren't kept. Equal texts get equal results; no other column is looked at.
    """

    @F.arrow_udf(MEASURES)
    def measure(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        meter = RepetitionMeter()
        kinds = {"bigint": pa.int64(), "double": pa.float64(), "boolean": pa.bool_()}
        kind = pa.struct([(name, kinds[x]) for name, x in (part.split(" ") for part in MEASURES.split(", "))])
        for batch in texts:
            yield pa.array([meter(text.as_buffer()) for text in batch], kind)

    return measure(text)


def repetition_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The measures of every row's text, beside its id; one row for each row of ``docs``."""
    return docs.select(F.col(id_col), repetition(F.col(text_col)).alias("measures")).select(id_col, "measures.*")


def keep_varied(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose texts are kept, with all their columns."""
    return docs.where(repetition(F.col(text_col))["kept"])


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Repetition measures and verdict for every document."""
    report = repetition_report(spark.read.parquet(f"{tables}/documents.parquet"))
    return report.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "run_share", "line_share"
    )
