"""Pre-tokens of many texts at once, as numpy arrays over their code points.

The split follows ``PATTERN``. Its rules look at neighbouring characters only, so the places where
pre-tokens begin come from comparing an array of character kinds with itself, moved by one. Equal
pre-tokens of a slice are then encoded once.
"""

from __future__ import annotations

from functools import cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import regex

from warbler.llm import text_arrays

#: The split pattern that belongs to the vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_BLANK, _APOSTROPHE = ord(" "), ord("'")


@cache
def _tables() -> tuple[np.ndarray, np.ndarray]:
    """The kind of each code point, and a random number for it, from which hashes are summed."""
    kinds = np.full(0x110000, _OTHER, np.uint8)
    every = "".join("?" if 0xD800 <= c < 0xE000 else chr(c) for c in range(len(kinds)))
    for kind, pattern in ((_LETTER, r"\p{L}+"), (_NUMBER, r"\p{N}+"), (_SPACE, r"\s+")):
        for run in regex.finditer(pattern, every):
            kinds[run.start() : run.end()] = kind
    return kinds, text_arrays.mix(np.arange(1, len(kinds) + 1, dtype=np.uint64))


def piece_starts(points: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Where pre-tokens begin in texts that lie end to end, text i from ``at[i]`` to ``at[i + 1]``."""
    n = len(points)
    kind = _tables()[0][points]
    # One place more than there are characters, so that the last one has a successor too.
    first = np.zeros(n + 1, bool)
    first[at] = True
    changes = first.copy()
    changes[1:n] |= kind[1:] != kind[:-1]
    is_space = kind == _SPACE
    begins = changes[:n].copy()
    # The last of several spaces stands apart from the others if more text follows.
    begins |= is_space & changes[1:] & ~first[1:]
    # Whatever follows a blank takes it along.
    begins[1:] &= ~((points[:-1] == _BLANK) & ~is_space[1:] & ~first[1:n])
    quotes = np.flatnonzero(begins & (points == _APOSTROPHE))
    if len(quotes):
        padded = np.concatenate((points, np.zeros(2, points.dtype)))
        next_one = np.where(first[quotes + 1], 0, padded[quotes + 1])
        next_two = np.where(first[np.minimum(quotes + 2, n)], 0, padded[quotes + 2])
        short = np.isin(next_one, [ord(c) for c in "stmd"])
        long = np.zeros(len(quotes), bool)
        for one, two in ("re", "ve", "ll"):
            long |= (next_one == ord(one)) & (next_two == ord(two))
        begins[quotes[short | long] + 1] = False
        after = quotes + np.where(long, 3, 2)
        begins[after[(short | long) & (after < n)]] = True
    return np.flatnonzero(begins)


class Pieces(NamedTuple):
    """The pre-tokens of a slice of texts. Those that are equal have one number."""

    text: str
    begins: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    #: The number of the pre-token at each place, and how many places each text has.
    which: np.ndarray
    counts: np.ndarray

    def strings(self, numbers: np.ndarray | slice = slice(None)) -> list[str]:
        """The pre-tokens with these numbers."""
        text = self.text
        return [text[i:j] for i, j in zip(self.begins[numbers].tolist(), self.ends[numbers].tolist(), strict=True)]


def find_pieces(data: np.ndarray, at: np.ndarray) -> Pieces:
    """The pre-tokens of texts that lie end to end as UTF-8."""
    if not len(data):
        none = np.zeros(0, np.int64)
        return Pieces("", none, none, np.zeros(0, np.uint64), none, np.zeros(len(at) - 1, np.int64))
    text = data.tobytes().decode()
    points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    if len(points) < len(data):
        at = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))[at]
    starts = piece_starts(points, at)
    weights, inverse = text_arrays.position_powers(len(points))
    hashes = text_arrays.mix(np.add.reduceat(_tables()[1][points] * weights, starts) * inverse[starts])
    which, distinct = pd.factorize(hashes)
    place = np.empty(len(distinct), np.int64)
    place[which] = np.arange(len(which))
    ends = np.append(starts[1:], len(points))
    return Pieces(text, starts[place], ends[place], distinct, which, np.diff(np.searchsorted(starts, at)))


def distinct_pieces(data: np.ndarray, at: np.ndarray) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The distinct pre-tokens of a slice of texts, the number of the one at each place, and how
    many places each text has."""
    pieces = find_pieces(data, at)
    return pieces.strings(), pieces.which, pieces.counts


def runs(begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All places of runs that begin at ``begins`` and are ``sizes`` long, one run after the other."""
    return np.repeat(begins - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())


def spread(encoded: list[bytes], which: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts end to end, and the bounds of each text's, from the ids of the distinct
    pre-tokens as little-endian unsigned 32-bit integers."""
    sizes = np.fromiter(map(len, encoded), np.int64, len(encoded)) // 4
    return spread_runs(np.frombuffer(b"".join(encoded), "<u4"), np.cumsum(sizes) - sizes, sizes, which, counts)


def spread_runs(
    ids: np.ndarray, begins: np.ndarray, sizes: np.ndarray, which: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Like ``spread``, for distinct pre-tokens whose ids are runs of ``ids``."""
    sizes = sizes[which]
    ends = np.concatenate(([0], np.cumsum(sizes)))
    return ids[runs(begins[which], sizes)], ends[np.concatenate(([0], np.cumsum(counts)))]
