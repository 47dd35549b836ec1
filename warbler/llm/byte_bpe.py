"""Byte-level BPE encoding and decoding by a vocabulary of ranks, as tiktoken does it.

A text is split into pre-tokens. Most of them are whole vocabulary entries, which a minimal
perfect hash finds with one probe. The others start as single bytes in a linked list, and a heap
gives the neighbouring pair of lowest rank to merge next.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
import struct
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warbler.llm import text_arrays
from warbler.llm.pretokens import distinct_pieces, runs, spread
from warbler.llm.tables import read_documents

VOCABULARY_FILE = "byte_bpe_50k.tiktoken"

#: Encoded pre-tokens that a Python worker remembers: the latest, and as many before them.
MEMORY_ENTRIES = 250_000


class PerfectHash:
    """Maps each of n distinct byte strings to its own number below n, and others to none.

    Keys fall into small buckets by hash. From the largest bucket on, each gets the first seed
    that sends its keys to free slots; a bucket of one key just names a free slot.
    """

    def __init__(self, keys: list[bytes]) -> None:
        self.n = len(keys)
        self.n_buckets = max(1, self.n)
        buckets: list[list[tuple[int, int]]] = [[] for _ in range(self.n_buckets)]
        for i, key in enumerate(keys):
            h = xxhash.xxh3_64_intdigest(key)
            buckets[h % self.n_buckets].append((h, i))
        self.seeds = [0] * self.n_buckets
        self.entries: list[int] = [-1] * self.n
        order = sorted(range(self.n_buckets), key=lambda b: -len(buckets[b]))
        free = iter(())
        for b in order:
            if len(buckets[b]) > 1:
                seed = 1
                while len(slots := {self._slot(h, seed) for h, _ in buckets[b]}) < len(buckets[b]) or any(
                    self.entries[s] >= 0 for s in slots
                ):
                    seed += 1
                self.seeds[b] = seed
                for h, i in buckets[b]:
                    self.entries[self._slot(h, seed)] = i
            elif buckets[b]:
                slot = next(free, None)
                if slot is None:
                    free = iter([s for s, i in enumerate(self.entries) if i < 0])
                    slot = next(free)
                self.seeds[b] = -slot - 1
                self.entries[slot] = buckets[b][0][1]

    def _slot(self, h: int, seed: int) -> int:
        h = ((h >> 16) ^ (seed * 0x9E3779B97F4A7C15)) & 0xFFFFFFFFFFFFFFFF
        return (h * 0xD6E8FEB86659FD93 & 0xFFFFFFFFFFFFFFFF) * self.n >> 64

    def find(self, key: bytes) -> int:
        """The index of ``key`` in the list if it is there; else any index or -1."""
        if not self.n:
            return -1
        h = xxhash.xxh3_64_intdigest(key)
        seed = self.seeds[h % self.n_buckets]
        return self.entries[-seed - 1 if seed < 0 else self._slot(h, seed)]


class ByteBPE:
    """Encoder and decoder for one vocabulary: ``tokens`` by ascending ``ids``, lower ids merge first."""

    def __init__(self, tokens: list[bytes], ids: list[int]) -> None:
        self.tokens, self.ids = tokens, ids
        self.hash = PerfectHash(tokens)
        self._start()

    def _start(self) -> None:
        self.ranks = dict(zip(self.tokens, self.ids, strict=True))
        self.memory: dict[str, bytes] = _Remembered(self)
        self.sizes = np.full(max(self.ids, default=0) + 1, -1)
        self.sizes[self.ids] = list(map(len, self.tokens))
        self.begins = np.cumsum(self.sizes.clip(0)) - self.sizes.clip(0)
        self.bytes = np.frombuffer(b"".join(self.tokens), np.uint8)

    def __getstate__(self) -> tuple:
        return self.tokens, self.ids, self.hash

    def __setstate__(self, state: tuple) -> None:
        self.tokens, self.ids, self.hash = state
        self._start()

    @classmethod
    def from_file(cls, path: str) -> ByteBPE:
        """Read lines of a base64 token and its rank. The file is read where this is called."""
        with open(path, "rb") as lines:
            ranks = sorted((int(rank), base64.b64decode(token)) for token, rank in map(bytes.split, lines))
        return cls([token for _, token in ranks], [rank for rank, _ in ranks])

    def whole(self, token: bytes) -> int | None:
        """The id of a pre-token that is a vocabulary entry."""
        at = self.hash.find(token)
        return self.ids[at] if at >= 0 and self.tokens[at] == token else None

    def merge(self, piece: bytes) -> list[int]:
        """The ids of a pre-token that is no vocabulary entry."""
        n, rank = len(piece), self.ranks.get
        end, before = list(range(1, n + 1)), list(range(-1, n - 1))
        # A pair is one number: its rank, where it begins, and where it ends.
        width = n.bit_length()
        low, high = (1 << width) - 1, 2 * width
        heap = [r << high | i << width | i + 2 for i in range(n - 1) if (r := rank(piece[i : i + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            pair = heapq.heappop(heap)
            i, stop = pair >> width & low, pair & low
            middle = end[i]
            # Stale entries name parts that have been merged since.
            if not middle or middle >= n or end[middle] != stop:
                continue
            end[i], end[middle] = stop, 0
            if stop < n:
                before[stop] = i
                if (r := rank(piece[i : end[stop]])) is not None:
                    heapq.heappush(heap, r << high | i << width | end[stop])
            if (j := before[i]) >= 0 and (r := rank(piece[j:stop])) is not None:
                heapq.heappush(heap, r << high | j << width | stop)
        ids, i = [], 0
        while i < n:
            ids.append(rank(piece[i : end[i]]))
            i = end[i]
        return ids

    def encode(self, data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of texts that lie end to end as UTF-8, and the bounds of each text's ids."""
        pieces, which, counts = distinct_pieces(data, at)
        return spread(list(map(self.memory.__getitem__, pieces)), which, counts)

    def decode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of ids, end to end, and how many each id has."""
        sizes = self.sizes[ids]
        if (sizes < 0).any():
            raise ValueError(f"no token has the id {ids[sizes < 0][0]}")
        return self.bytes[runs(self.begins[ids], sizes)], sizes


class _Remembered(dict):
    """Ids of the pre-tokens met so far; encodes those that are missing."""

    def __init__(self, bpe: ByteBPE) -> None:
        super().__init__()
        self.bpe = bpe
        self.earlier: dict[str, bytes] = {}

    def __missing__(self, piece: str) -> bytes:
        ids = self.earlier.get(piece)
        if ids is None:
            data = piece.encode()
            whole = self.bpe.whole(data)
            parts = [whole] if whole is not None else self.bpe.merge(data)
            ids = struct.pack(f"<{len(parts)}I", *parts)
        if len(self) >= MEMORY_ENTRIES:
            self.earlier = dict(self)
            self.clear()
        self[piece] = ids
        return ids


def encode_documents(docs: DataFrame, bpe: ByteBPE) -> DataFrame:
    """``doc_id`` and ``token_ids`` of every text; a null or empty text has no ids.

    Rows are encoded where they lie, a batch at a time, so nothing is shuffled. Rows with a null or
    repeated ``doc_id`` are encoded like others.
    """
    shared = docs.sparkSession.sparkContext.broadcast(bpe)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = shared.value
        for batch in batches:
            for first, end, data, at in text_arrays.slices(batch["text"]):
                ids, ends = bpe.encode(data, at)
                lists = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(ids.astype(np.int32)))
                yield pa.RecordBatch.from_arrays([batch["doc_id"][first:end], lists], ["doc_id", "token_ids"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        encode, "doc_id long, token_ids array<int>"
    )


def decode_documents(encoded: DataFrame, bpe: ByteBPE) -> DataFrame:
    """The ``decoded`` bytes of rows of ``encode_documents``, with ``doc_id``, the number of tokens
    and ``ids_sha256``, the digest of the ids as little-endian unsigned 32-bit integers, by which
    copies of a tokenised corpus can be compared."""
    shared = encoded.sparkSession.sparkContext.broadcast(bpe)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = shared.value
        for batch in batches:
            for first in range(0, batch.num_rows, 1000):
                part = batch.slice(first, 1000)
                ids = part["token_ids"].flatten().to_numpy().astype("<u4")
                counts = part["token_ids"].value_lengths().fill_null(0).to_numpy()
                ends = np.concatenate(([0], np.cumsum(counts)))
                text, sizes = bpe.decode(ids)
                stops = np.concatenate(([0], np.cumsum(sizes)))[ends]
                digests = [hashlib.sha256(ids[i:j]).hexdigest() for i, j in pairwise(ends.tolist())]
                decoded = [text[i:j].tobytes() for i, j in pairwise(stops.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(counts, pa.int64()), pa.array(digests, pa.string()), pa.array(decoded, pa.binary())],
                    ["doc_id", "n_tokens", "ids_sha256", "decoded"],
                )

    return encoded.select("doc_id", "token_ids").mapInArrow(
        decode, "doc_id long, n_tokens long, ids_sha256 string, decoded binary"
    )


def token_round_trip(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every text, decode its ids, and report the number of tokens with digests of the ids
    and of the decoded bytes. ``tokenizer_dir`` defaults to the environment variable TOKENIZER_DIR."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    bpe = ByteBPE.from_file(os.path.join(folder, VOCABULARY_FILE))
    decoded = decode_documents(encode_documents(read_documents(spark, data_dir), bpe), bpe)
    return decoded.select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))
