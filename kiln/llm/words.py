"""Words of a text as byte ranges of its UTF-8 form, and 64-bit hashes of such ranges, in NumPy.

Separators are ASCII characters only, so a byte decides alone whether it belongs to a word and no
text is ever cut inside a character.
"""

from __future__ import annotations

import numpy as np

#: ASCII characters that end a word where words are runs of anything but white space.
WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
#: ASCII characters that end a word where words are runs of letters and digits.
PUNCTUATION = bytes([*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])

_STEP = 1 << 16
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def inside_word(separators: bytes) -> np.ndarray:
    """For each byte value, whether it is part of a word."""
    table = np.ones(256, bool)
    table[list(separators)] = False
    return table


def word_ranges(data: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word in ``data`` (bytes), in order."""
    mask = np.zeros(len(data) + 2, np.int8)
    mask[1:-1] = inside[data]
    edges = np.flatnonzero(mask[1:] != mask[:-1])
    return edges[0::2], edges[1::2]


def mixed(x: np.ndarray) -> np.ndarray:
    """``x`` with every bit spread over all 64 bits; a bijection."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


class RangeHasher:
    """Hashes of byte ranges: equal ranges get equal hashes, wherever they stand.

    A range's hash is its polynomial over random byte values, read off running sums. Texts are worked
    through in steps of 64 KiB, so that temporary arrays stay small however long a text is.
    """

    def __init__(self) -> None:
        self.values = mixed(np.arange(1, 257, dtype=np.uint64))
        self.powers, self.inverses = self._powers(_STEP)

    @staticmethod
    def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
        def run(factor: np.uint64) -> np.ndarray:
            x = np.full(n + 1, factor, np.uint64)
            x[0] = 1
            return np.multiply.accumulate(x)

        return run(_BASE), run(_INVERSE)

    def __call__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """One hash for each range; ranges are in order and don't overlap."""
        out = np.empty(len(starts), np.uint64)
        i = 0
        while i < len(starts):
            at = starts[i]
            j = max(i + 1, int(np.searchsorted(ends, at + _STEP, "right")))
            piece = data[at : ends[j - 1]]
            powers, inverses = (self.powers, self.inverses) if len(piece) <= _STEP else self._powers(len(piece))
            sums = np.zeros(len(piece) + 1, np.uint64)
            np.cumsum(self.values[piece] * powers[: len(piece)], out=sums[1:])
            first, last = starts[i:j] - at, ends[i:j] - at
            out[i:j] = (sums[last] - sums[first]) * inverses[first] + (last - first).astype(np.uint64)
            i = j
        return mixed(out)


def window_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """A hash for each run of ``n`` words in a row, from the words' hashes; none if there are fewer."""
    count = len(words) - n + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    out = words[:count].copy()
    for k in range(1, n):
        out = out * _BASE + words[k : k + count]
    return mixed(out)
