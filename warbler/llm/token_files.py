"""Tokenised corpora as files of independently coded blocks.

A token file set is a Parquet folder. Each row is a segment: consecutive documents in ascending
``doc_id`` order, their lengths, how frequent each id is, and the ids in blocks, each with its own
range-coder state and CRC-32. A damaged or wanted block can be found and decoded alone. Segments are numbered within
parts, and parts are ranges of ``doc_id``.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from itertools import accumulate, chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from warbler.llm import text_arrays
from warbler.llm.pretokens import find_pieces, runs, spread_runs
from warbler.llm.range_coder import BLOCK_TOKENS, decode_blocks, encode_blocks, frequencies
from warbler.llm.tables import read_documents
from warbler.session import work_dir

VOCABULARY_FILE = "byte_bpe_50k.json"
END_ID = 2
#: A segment ends with the document that brings it to this many ids. The last one of a part takes
#: along a rest of less than half as many, since a small segment costs nearly as many steps as a large one.
SEGMENT_TOKENS = 4_000_000

SEGMENTS = (
    "part int, segment int, n_tokens long, doc_ids array<long>, lengths array<long>, "
    "checksums array<long>, frequencies array<long>, blocks array<binary>"
)

class PieceMemory:
    """The ids of the latest pre-tokens, found by hash without a step in Python for each.

    The ids lie in a ring, so the oldest are overwritten. A hash has one slot, which says where its
    ids begin, counted from the first id ever written, and which a later hash may take over.
    """

    SLOT_BITS = 21
    RING = 1 << 22

    def __init__(self) -> None:
        self.hashes = np.zeros(1 << self.SLOT_BITS, np.uint64)
        self.begins = np.zeros(1 << self.SLOT_BITS, np.int64)
        self.sizes = np.zeros(1 << self.SLOT_BITS, np.int32)
        self.ring = np.zeros(self.RING, np.uint32)
        # Slots that were never used point to ids that are overwritten.
        self.written = self.RING + 1

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(64 - self.SLOT_BITS)).view(np.int64)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Which hashes are known, and the ids of those: end to end, and how many each has."""
        slots = self._slots(hashes)
        begins = self.begins[slots]
        known = (self.hashes[slots] == hashes) & (begins >= self.written - self.RING)
        sizes = self.sizes[slots[known]].astype(np.int64)
        return known, self.ring[runs(begins[known], sizes) % self.RING], sizes

    def add(self, hashes: np.ndarray, ids: np.ndarray, sizes: np.ndarray) -> None:
        if len(ids) > self.RING:
            return
        slots = self._slots(hashes)
        self.ring[np.arange(self.written, self.written + len(ids)) % self.RING] = ids
        self.hashes[slots], self.sizes[slots] = hashes, sizes
        self.begins[slots] = self.written + np.cumsum(sizes) - sizes
        self.written += len(ids)


class PieceTokenizer:
    """Encodes texts with a byte-level tokenizer whose split pattern is known, asking the library's
    model only for pre-tokens that it has not seen lately. Any other tokenizer gets whole texts."""

    def __init__(self, definition: str) -> None:
        self.definition = definition
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.library = Tokenizer.from_str(definition)
        self.model = self.library.model
        self.special = [t.content.encode() for t in self.library.get_added_tokens_decoder().values()]
        split = self.library.pre_tokenizer
        by_pattern = isinstance(split, ByteLevel) and split.use_regex and not split.add_prefix_space
        self.by_piece = by_pattern and self.library.normalizer is None
        self.memory = PieceMemory()
        # The model reads one character for each byte. These texts hold every byte of UTF-8.
        every = "".join(map(chr, [*range(0x800), *range(0x800, 0xD800, 0x800), *range(0xE000, 0x110000, 0x1000)]))
        (spelt, _), = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(every)
        self.spelling = np.zeros(256, "<u4")
        self.spelling[np.frombuffer(every.encode(), np.uint8)] = np.frombuffer(spelt.encode("utf-32-le"), "<u4")

    def __reduce__(self) -> tuple:
        return PieceTokenizer, (self.definition,)

    def encode(self, data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of texts that lie end to end as UTF-8, and the bounds of each text's ids."""
        whole = data.tobytes()
        if not self.by_piece or any(name in whole for name in self.special):
            # A special token's name inside a text is one id, which crosses the split pattern.
            texts = [whole[i:j].decode() for i, j in pairwise(at.tolist())]
            ids, sizes = _joined([x.ids for x in self.library.encode_batch_fast(texts, add_special_tokens=False)])
            return ids, np.concatenate(([0], np.cumsum(sizes)))
        pieces = find_pieces(data, at)
        known, known_ids, known_sizes = self.memory.find(pieces.hashes)
        new_ids, new_sizes = self._encode_pieces(pieces.strings(~known))
        self.memory.add(pieces.hashes[~known], new_ids, new_sizes)
        sizes, begins = np.empty((2, len(known)), np.int64)
        sizes[known], sizes[~known] = known_sizes, new_sizes
        begins[known] = np.cumsum(known_sizes) - known_sizes
        begins[~known] = len(known_ids) + np.cumsum(new_sizes) - new_sizes
        return spread_runs(np.concatenate((known_ids, new_ids)), begins, sizes, pieces.which, pieces.counts)

    def _encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of pre-tokens, end to end, and how many each has."""
        data = [piece.encode() for piece in pieces]
        spelt = self.spelling[np.frombuffer(b"".join(data), np.uint8)].tobytes().decode("utf-32-le")
        ends = accumulate(map(len, data), initial=0)
        return _joined([[token.id for token in self.model.tokenize(spelt[i:j])] for i, j in pairwise(ends)])


def _joined(found: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.fromiter(map(len, found), np.int64, len(found))
    return np.fromiter(chain.from_iterable(found), np.uint32, sizes.sum()), sizes


def write_token_files(docs: DataFrame, tokenizer_file: str, path: str, end_id: int = END_ID) -> None:
    """Encode every text, append ``end_id``, and write a new file set to ``path``.

    A null or empty text has the end id alone. Rows with the same ``doc_id`` stand side by side,
    and rows without one come first. An empty table gives an empty file set. The ranges of
    ``doc_id`` come from its quantiles, so the texts are encoded once and only ids are shuffled.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        # A Python worker keeps the value, and with it the known pre-tokens, from task to task.
        shared = spark.sparkContext.broadcast(PieceTokenizer(file.read()))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    quantiles = [i / parts for i in range(1, parts)] or [0.5]
    bounds = docs.agg(F.percentile_approx("doc_id", quantiles, 100 * parts)).first()[0] or []

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, ends = shared.value, np.array(bounds, np.int64)
        for batch in batches:
            place = np.searchsorted(ends, batch["doc_id"].fill_null(-(1 << 63)).to_numpy(), "right").astype(np.int32)
            for first, end, data, at in text_arrays.slices(batch["text"]):
                ids, bounds_of = tokenizer.encode(data, at)
                ids = np.insert(ids, bounds_of[1:], end_id)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(place[first:end]),
                        batch["doc_id"][first:end],
                        pa.array(_narrow(ids, bounds_of + np.arange(len(bounds_of))), pa.binary()),
                    ],
                    ["part", "doc_id", "ids"],
                )
        # The worker lives on, and would keep the memory of its batches.
        pa.default_memory_pool().release_unused()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, segment, doc_ids, texts, size, full, rest = None, 0, [], [], 0, 0, 0
        for batch in batches:
            for here, doc_id, data in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if doc_ids and here != part:
                    yield _segment(part, segment, doc_ids, texts)
                    segment, doc_ids, texts, size, full = 0, [], [], 0, 0
                part = here
                doc_ids.append(doc_id)
                texts.append(_wide(data))
                size += len(texts[-1])
                rest += len(texts[-1])
                if full and rest >= SEGMENT_TOKENS // 2:
                    yield _segment(part, segment, doc_ids[:full], texts[:full])
                    segment, doc_ids, texts, size, full = segment + 1, doc_ids[full:], texts[full:], rest, 0
                if not full and size >= SEGMENT_TOKENS:
                    full, rest = len(texts), 0
        if doc_ids:
            yield _segment(part, segment, doc_ids, texts)

    encoded = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        encode, "part int, doc_id long, ids binary"
    )
    ordered = encoded.repartition(parts, "part").sortWithinPartitions("part", "doc_id")
    ordered.mapInArrow(pack, SEGMENTS).write.parquet(path)


def _narrow(ids: np.ndarray, bounds: np.ndarray) -> list[bytes]:
    """The ids between bounds, in two bytes each where all fit, led by the width."""
    width = 2 if ids.max() < 1 << 16 else 4
    data, lead = ids.astype(f"<u{width}").tobytes(), bytes([width])
    return [lead + data[width * i : width * j] for i, j in pairwise(bounds.tolist())]


def _wide(data: bytes) -> np.ndarray:
    return np.frombuffer(data, f"<u{data[0]}", offset=1).astype(np.uint32)


def _segment(part: int, segment: int, doc_ids: list, texts: list[np.ndarray]) -> pa.RecordBatch:
    ids = np.concatenate(texts)
    sums = [zlib.crc32(ids[i : i + BLOCK_TOKENS].astype("<u4")) for i in range(0, len(ids), BLOCK_TOKENS)]
    frequency = frequencies(ids)
    row = [part, segment, len(ids), doc_ids, list(map(len, texts)), sums, frequency, encode_blocks(ids, frequency)]
    kinds = [pa.int32(), pa.int32(), pa.int64(), *[pa.list_(pa.int64())] * 4, pa.list_(pa.binary())]
    names = ["part", "segment", "n_tokens", "doc_ids", "lengths", "checksums", "frequencies", "blocks"]
    return pa.RecordBatch.from_arrays([pa.array([x], kind) for x, kind in zip(row, kinds, strict=True)], names)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it) and ``token_ids`` (little-endian
    unsigned 32-bit integers) of every document. A block that fails its checksum is an error."""
    segments = spark.read.schema(SEGMENTS).parquet(path)
    # Sums over parts first, then within each: neither window holds more than one row a segment.
    parts = segments.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("part_start"))
    within = Window.partitionBy("part").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    starts = segments.select("part", "segment", F.coalesce(F.sum("n_tokens").over(within), F.lit(0)).alias("offset"))
    starts = starts.join(parts, "part").select("part", "segment", (F.col("part_start") + F.col("offset")).alias("start"))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (row for i in range(batch.num_rows) for row in batch.slice(i, 1).to_pylist()):
                ids = decode_blocks(row["blocks"], np.array(row["frequencies"]))[: row["n_tokens"]].astype("<u4", copy=False)
                for i, checksum in enumerate(row["checksums"]):
                    if zlib.crc32(ids[i * BLOCK_TOKENS : (i + 1) * BLOCK_TOKENS]) != checksum:
                        raise ValueError(f"part {row['part']}, segment {row['segment']}, block {i} is damaged")
                ends = np.cumsum(row["lengths"])
                for first in range(0, len(ends), 1000):
                    some, lengths = ends[first : first + 1000], row["lengths"][first : first + 1000]
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(row["doc_ids"][first : first + 1000], pa.int64()),
                            pa.array(row["start"] + some - lengths, pa.int64()),
                            pa.array([ids[end - n : end].tobytes() for end, n in zip(some, lengths, strict=True)], pa.binary()),
                        ],
                        ["doc_id", "start", "token_ids"],
                    )

    return segments.join(starts, ["part", "segment"]).mapInArrow(unpack, "doc_id long, start long, token_ids binary")


def token_file_index(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token files, read them back, and report each document's place, number
    of ids with the end id, and CRC-32. ``tokenizer_dir`` defaults to the environment variable
    TOKENIZER_DIR."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    path = work_dir(spark, "token-files")
    write_token_files(read_documents(spark, data_dir), os.path.join(folder, VOCABULARY_FILE), path)
    return read_token_files(spark, path).select(
        "doc_id",
        "start",
        (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("token_ids").alias("ids_crc32"),
    )
