"""A context-mixing range coder for token ids, run over many blocks in step.

At each token the model mixes three predictions: the id last seen after the two ids before (order
2), the one last seen after the id before (order 1), and how frequent every id is (order 0). Orders
1 and 2 and the mix adapt within a block, by how often each guess has been right. Each block starts
from the same fresh state and the frequencies that its file states, so it can be decoded alone. One
numpy operation serves a token of every block.
"""

from __future__ import annotations

import numpy as np

BLOCK_TOKENS = 2048
MAX_ID = (1 << 17) - 2
#: Contexts of each order that a block remembers.
CONTEXTS = 1024

_U = np.uint64
_WORD, _SHARE = _U(32), _U(12)
_NARROW = _U(1 << 32)
_LEVELS = 64


def _mix() -> tuple[np.ndarray, np.ndarray]:
    """Shares of 4096 for the guess of order 1 and for both guesses, by the levels of their rates of
    success. Level 0 stands for no guess. The rest is left to order 0."""
    rate = np.clip((np.arange(_LEVELS + 1) - 0.5) / _LEVELS, 0, None)
    odds = rate / (1 - rate)
    parts = np.stack(np.broadcast_arrays(odds[:, None], odds[None, :]))
    shares = np.where(parts > 0, np.maximum(1, parts * 4096 // (1 + parts.sum(axis=0))), 0).astype(_U)
    return shares[0].ravel(), shares.sum(axis=0).ravel()


_FIRST_SHARE, _BOTH_SHARE = _mix()


def frequencies(ids: np.ndarray) -> np.ndarray:
    """How frequent each id is, scaled to a power of two as their sum; 0 for ids that don't occur."""
    counts = np.bincount(ids).astype(np.int64)
    distinct = int(np.count_nonzero(counts))
    total = 1 << max(12, distinct.bit_length() + 3)
    scaled = np.where(counts > 0, counts * (total - distinct) // max(1, len(ids)) + 1, 0)
    if distinct:
        scaled[scaled.argmax()] += total - scaled.sum()
    return scaled.astype(np.uint32)


class _Model:
    """The state of all blocks. The first half of each array of guesses is of order 1, the other of
    order 2. Guesses are ids plus 1, or 0 where a context is new."""

    def __init__(self, n_blocks: int, frequency: np.ndarray) -> None:
        self.n = n_blocks
        self.room = frequency.astype(_U)
        self.start = np.cumsum(self.room) - self.room
        self.bits = _U(int(frequency.sum()).bit_length() - 1)
        self.slots = np.arange(2 * n_blocks) * CONTEXTS
        # Two bytes are enough for most vocabularies, and reading from a small table is quicker.
        self.after = np.zeros(2 * n_blocks * CONTEXTS, np.min_scalar_type(len(frequency)))
        self.right = np.repeat(np.array([1 << 13, 1 << 15], np.int32), n_blocks)
        self.context = np.zeros(2 * n_blocks, np.int64)
        self.width = np.full(n_blocks, (1 << 64) - 1, _U)

    def predict(self) -> None:
        """Divide the width: the guess of order 1 ends at ``first``, that of order 2 at ``both``, and
        each unit of frequency has ``unit`` of what follows."""
        self.at = self.slots + (self.context >> 5 & CONTEXTS - 1)
        self.guess = self.after.take(self.at)
        self.known = self.guess > 0
        level = ((self.right >> 10) + 1) * self.known
        one, two = self.guess[: self.n], self.guess[self.n :]
        levels = level[: self.n] * (_LEVELS + 1) + level[self.n :]
        both = _BOTH_SHARE.take(levels)
        # Where both name the same id, the first has the share of both.
        first = np.where(one == two, both, _FIRST_SHARE.take(levels))
        share = self.width >> _SHARE
        self.first, self.both = share * first, share * both
        self.unit = (self.width - self.both) >> self.bits

    def take(self, ids: np.ndarray, is_one: np.ndarray, is_two: np.ndarray) -> np.ndarray:
        """Narrow the width to the ids' intervals, and return where these begin."""
        begin = np.where(is_two, self.first, self.both + self.start.take(ids) * self.unit)
        begin[is_one] = 0
        self.width = np.where(is_two, self.both - self.first, self.room.take(ids) * self.unit)
        np.copyto(self.width, self.first, where=is_one)
        return begin

    def learn(self, ids: np.ndarray, hits: np.ndarray) -> None:
        self.right += ((hits * np.int32((1 << 16) - 64)) - self.right >> 5) * self.known
        marks = (ids + 1).astype(self.after.dtype)
        self.after[self.at[: self.n]] = marks
        self.after[self.at[self.n :]] = marks
        hashed = ids * 40503
        self.context[self.n :] = hashed + (self.context[: self.n] * 7 >> 2)
        self.context[: self.n] = hashed


def encode_blocks(ids: np.ndarray, frequency: np.ndarray) -> list[bytes]:
    """A payload for every ``BLOCK_TOKENS`` ids, which all have a ``frequency``. The last block is
    filled up with its last id."""
    n_blocks = -(-len(ids) // BLOCK_TOKENS)
    if not n_blocks:
        return []
    if ids.max() > MAX_ID:
        raise ValueError(f"ids over {MAX_ID} can't be coded")
    steps = np.full(n_blocks * BLOCK_TOKENS, ids[-1], np.uint32)
    steps[: len(ids)] = ids
    model = _Model(n_blocks, frequency)
    low = np.zeros(n_blocks, _U)
    # At each token a block has at most one word to write. The last two rows end the blocks.
    words = np.empty((BLOCK_TOKENS + 2, n_blocks), np.uint32)
    written = np.ones(words.shape, bool)
    carried = np.zeros(words.shape, bool)
    for step, now in enumerate(np.ascontiguousarray(steps.reshape(n_blocks, BLOCK_TOKENS).T)):
        now = now.astype(np.int64)
        model.predict()
        hits = model.guess.reshape(2, -1) == now + 1
        begin = model.take(now, *hits)
        model.learn(now, hits.ravel())
        low += begin
        np.less(low, begin, out=carried[step])
        words[step] = low >> _WORD
        np.less(model.width, _NARROW, out=written[step])
        shift = written[step] * _WORD
        low <<= shift
        model.width <<= shift
    words[-2], words[-1] = low >> _WORD, low & (_NARROW - _U(1))
    written, carried = written.T, np.flatnonzero(carried.T)
    data = words.T[written].astype(_U)
    # A sum that ran over adds one to the word written before it.
    np.add.at(data, np.searchsorted(np.flatnonzero(written), carried) - 1, _U(1))
    while len(over := np.flatnonzero(data >= _NARROW)):
        data[over] -= _NARROW
        data[over - 1] += _U(1)
    return [part.astype("<u4").tobytes() for part in np.split(data, np.cumsum(written.sum(axis=1))[:-1])]


def decode_blocks(payloads: list[bytes], frequency: np.ndarray) -> np.ndarray:
    """The ids of payloads of ``encode_blocks``, ``BLOCK_TOKENS`` for each."""
    n_blocks = len(payloads)
    if not n_blocks:
        return np.zeros(0, np.uint32)
    data = np.frombuffer(b"".join([*payloads, bytes(8)]), "<u4").astype(_U)
    sizes = np.array([len(p) // 4 for p in payloads])
    at = np.cumsum(sizes) - sizes
    model = _Model(n_blocks, frequency)
    of_slot = np.repeat(np.arange(len(frequency)), frequency)
    code = data[at] << _WORD | data[at + 1]
    at += 2
    steps = np.empty((BLOCK_TOKENS, n_blocks), np.uint32)
    for step in range(BLOCK_TOKENS):
        model.predict()
        is_one, is_two = code < model.first, code < model.both
        # Where a guess is right, the slot has no meaning and is not used.
        now = of_slot.take(((code - model.both) // model.unit).view(np.int64), mode="clip")
        np.copyto(now, model.guess[n_blocks:] - model.after.dtype.type(1), where=is_two)
        np.copyto(now, model.guess[:n_blocks] - model.after.dtype.type(1), where=is_one)
        code -= model.take(now, is_one, is_two)
        model.learn(now, (model.guess.reshape(2, -1) == now + 1).ravel())
        steps[step] = now
        narrow = model.width < _NARROW
        shift = narrow * _WORD
        code = code << shift | data.take(at, mode="clip") * narrow
        model.width <<= shift
        at += narrow
    return steps.T.ravel()
