"""A cuckoo filter: approximate membership with deletion, two bytes for each key and slot."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

SLOTS = 4
MAX_MOVES = 500


def places(keys: np.ndarray, n_buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The two possible buckets and the fingerprint (never 0) of each 16-byte key."""
    halves = keys.view(np.uint64).reshape(-1, 2)
    mask = np.asarray(n_buckets, np.uint64) - np.uint64(1)
    mark = (halves[:, 1] & np.uint64(0xFFFF)).astype(np.uint16)
    mark[mark == 0] = 1
    first = halves[:, 0] & mask
    return first, first ^ (_spread(mark) & mask), mark


def _spread(mark: np.ndarray) -> np.ndarray:
    return (mark.astype(np.uint64) * np.uint64(0x5BD1E995)) >> np.uint64(7)


class CuckooFilter:
    """Keys added and not discarded are always found; other keys once in about 8,000 times.

    ``table`` has a row of fingerprints for each bucket, 0 where a slot is free. A key's second
    bucket follows from the first and the fingerprint, so entries can move without the key.
    """

    def __init__(self, table: np.ndarray) -> None:
        self.table = table

    @classmethod
    def for_keys(cls, n: int) -> CuckooFilter:
        """An empty filter with room for ``n`` keys."""
        buckets = 1 << max(2, int(np.ceil(np.log2(max(1, n) / (SLOTS * 0.8)))))
        return cls(np.zeros((buckets, SLOTS), np.uint16))

    @classmethod
    def from_bytes(cls, data: bytes) -> CuckooFilter:
        return cls(np.frombuffer(data, np.uint16).reshape(-1, SLOTS).copy())

    def to_bytes(self) -> bytes:
        return self.table.tobytes()

    def _rows(self, keys: Iterable[bytes]) -> zip:
        first, second, mark = places(np.frombuffer(b"".join(keys), np.uint8), len(self.table))
        return zip(first.tolist(), second.tolist(), mark.tolist(), strict=True)

    def add(self, keys: Iterable[bytes]) -> bool:
        """False if the filter is too full; it must then be built anew with more room."""
        rows, mask = self.table.tolist(), len(self.table) - 1
        done = True
        for first, second, mark in self._rows(keys):
            row = rows[first] if 0 in rows[first] else rows[second]
            at = second
            for move in range(MAX_MOVES):
                if 0 in row:
                    row[row.index(0)] = mark
                    break
                slot = (move + mark) % SLOTS
                mark, row[slot] = row[slot], mark
                at ^= (mark * 0x5BD1E995 >> 7) & mask
                row = rows[at]
            else:
                done = False
                break
        self.table = np.array(rows, np.uint16)
        return done

    def discard(self, keys: Iterable[bytes]) -> None:
        """Remove keys that were added."""
        for first, second, mark in self._rows(keys):
            for bucket in (first, second):
                slots = np.flatnonzero(self.table[bucket] == mark)
                if len(slots):
                    self.table[bucket, slots[0]] = 0
                    break

    def contain(self, keys: np.ndarray) -> np.ndarray:
        """Whether each of the 16-byte keys, given as one array of bytes, may be there."""
        first, second, mark = places(keys, len(self.table))
        return (self.table[first] == mark[:, None]).any(axis=1) | (self.table[second] == mark[:, None]).any(axis=1)

    def __contains__(self, key: bytes) -> bool:
        return bool(self.contain(np.frombuffer(key, np.uint8))[0])
