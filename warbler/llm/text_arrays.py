"""Words and shingles of many texts at once, as numpy arrays over their UTF-8 bytes.

An Arrow string column is one buffer of bytes with offsets. Working on slices of that buffer
costs a few nanoseconds a byte and bounded memory, whatever the number or length of the texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: White space: U+0020 and U+0009 to U+000D.
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True

#: Maps the bytes of A-Z to a-z and leaves all others.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

SLICE_BYTES = 1 << 20
SET_BITS = 52

_random = np.random.default_rng(20240607)
_BYTE_VALUE = _random.integers(1, 1 << 63, 256, dtype=np.uint64)
_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values in which every input bit moves every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_table(base: int, n: int) -> np.ndarray:
    """base**0 ... base**(n-1) modulo 2**64."""
    table = _powers.get(base)
    if table is None or len(table) < n:
        table = np.full(max(n, SLICE_BYTES), base, np.uint64)
        table[0] = 1
        table = _powers[base] = np.cumprod(table, dtype=np.uint64)
    return table[:n]


def byte_values(data: np.ndarray) -> np.ndarray:
    """A fixed random number for each byte; sums of them, weighted by position, are hashes."""
    return _BYTE_VALUE[data]


def position_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The weights of n positions, and their inverses, which make a hash independent of place."""
    return _power_table(_FACTOR, n), _power_table(_INVERSE, n)


def slices(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of texts of about a megabyte: first text, end, their bytes, and each text's start and
    the end of the last. A null text is empty; a longer text comes alone."""
    texts = texts.cast(pa.large_string()).fill_null("")
    n = len(texts)
    if not n:
        return
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        end = max(first + 1, int(np.searchsorted(at, at[first] + SLICE_BYTES, "right")) - 1)
        end = min(end, n, first + 4000)
        yield first, end, data[at[first] : at[end]], at[first : end + 1] - at[first]
        first = end


def word_starts(is_word: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Where runs of word bytes begin; a run ends with its text."""
    begins = is_word.copy()
    begins[1:] &= ~is_word[:-1]
    text_starts = at[:-1][at[:-1] < at[1:]]
    begins[text_starts] = is_word[text_starts]
    return np.flatnonzero(begins)


def hashes_at(data: np.ndarray, is_word: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The 64-bit hash of the word at each start, A-Z lower-cased."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    values = _BYTE_VALUE[LOWER[data]] * is_word * _power_table(_FACTOR, len(data))
    return mix(np.add.reduceat(values, starts) * _power_table(_INVERSE, len(data))[starts])


def word_hashes(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word between white space, and the number of words of each text."""
    is_word = ~IS_SPACE[data]
    starts = word_starts(is_word, at)
    return hashes_at(data, is_word, starts), np.diff(np.searchsorted(starts, at))


def shingle_sets(data: np.ndarray, at: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's set of k-word shingles as ascending 52-bit hashes, text after text, and the
    sizes of the sets. A text of fewer than k words has its whole word sequence as one shingle;
    a text without words has none."""
    words, counts = word_hashes(data, at)
    n = len(words)
    text = np.repeat(np.arange(len(counts), dtype=np.uint64), counts)
    left = np.repeat(np.cumsum(counts), counts) - np.arange(n)
    whole = (left == np.repeat(counts, counts)) & (left < k)
    hashes = np.zeros(n, np.uint64)
    for j in range(k):
        here = words[j:] * np.uint64(2 * j + 3)
        if j:
            here = np.where(left[: n - j] > j, here, np.uint64(0))
        hashes[: n - j] = mix(hashes[: n - j] + here) if j else here
        if j and n:
            hashes[n - j :] = mix(hashes[n - j :])
    taken = (left >= k) | whole
    keys = (text[taken] << np.uint64(SET_BITS)) | (mix(hashes[taken]) >> np.uint64(64 - SET_BITS))
    keys.sort()
    if len(keys):
        keys = keys[np.concatenate(([True], keys[1:] != keys[:-1]))]
    sizes = np.bincount((keys >> np.uint64(SET_BITS)).astype(np.int64), minlength=len(counts))
    return keys & np.uint64((1 << SET_BITS) - 1), sizes
