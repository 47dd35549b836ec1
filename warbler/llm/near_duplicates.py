"""Near-duplicate documents by HyperMinHash signatures, confirmed on full shingle sets.

Texts become sets of k-word shingles. Equal sets form one class, so copies cost nothing after
the first step. A class's signature has one register per bucket; a bucket ranks the set by its
own permutation and keeps, of the smallest rank, the number of leading zeros and the ten bits
that follow the first one. Bands of registers propose pairs of classes, and the exact sets decide.

A group of thousands of near copies shares its bands. Its members are first compared with one
leader per band. Where a band still spans several components, its members meet in blocks of bounded
size, and pairs between components are tested there on their full sets, best estimates first. A
block returns one link for each two components that it joins, never the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warbler.llm import text_arrays
from warbler.llm.graph import connected_components
from warbler.llm.tables import read_documents, written

#: With 20 bands of 4 registers, a pair of similarity 0.8 shares no band once in 38,000 times.
BANDS = 20
BAND_REGISTERS = 4
MANTISSA_BITS = 10
#: All registers of a signature; those beyond the bands make estimates finer.
REGISTERS = 512
#: A pair is tested if its estimates, by the registers of the bands and by all, are at most this far
#: below the threshold: 3.6 standard errors each.
BAND_MARGIN, MARGIN = 0.16, 0.064
#: Members of a band, on each side, that are compared in one piece.
BLOCK = 2000
#: Partners of a member that are tested at a time, before those that have become connected are left out.
TESTED = 32

_random = np.random.default_rng(31)
_SHIFTS = _random.integers(1, 1 << 52, REGISTERS, dtype=np.uint64)
_FACTORS = _random.integers(1, 1 << 63, REGISTERS, dtype=np.uint64) | np.uint64(1)


def registers(sets: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A row of compressed minima for each set; a set that is empty has zeros."""
    out = np.zeros((len(sizes), len(_FACTORS)), np.uint16)
    filled = np.flatnonzero(sizes)
    if not len(filled):
        return out
    starts = (np.cumsum(sizes) - sizes)[filled]
    for j, (shift, factor) in enumerate(zip(_SHIFTS, _FACTORS, strict=True)):
        least = np.minimum.reduceat((sets ^ shift) * factor, starts)
        # A double's exponent is the number of leading zeros, its mantissa what follows the first one.
        bits = (least | np.uint64(1)).astype(np.float64).view(np.uint64) >> np.uint64(52 - MANTISSA_BITS)
        out[filled, j] = bits - np.uint64((1023 << MANTISSA_BITS) - 1)
    return out


def estimated_similarity(one: np.ndarray, many: np.ndarray, n_one: int, n_many: np.ndarray) -> np.ndarray:
    """The Jaccard similarity of one set with many, corrected for registers that agree by chance."""
    equal = (many == one).mean(axis=1)
    by_chance = 0.68 * n_one * n_many / (n_one + n_many) ** 2.0 / (1 << MANTISSA_BITS)
    return (equal - by_chance) / (1 - by_chance)


def _set_keys(sets: np.ndarray, sizes: np.ndarray) -> list[bytes]:
    """128 bits that name each set."""
    ends = np.cumsum(sizes)
    sums = [
        np.concatenate((np.zeros(1, np.uint64), np.cumsum(text_arrays.mix(sets + np.uint64(salt)), dtype=np.uint64)))
        for salt in (1 << 60, 3 << 60)
    ]
    pair = np.stack([s[ends] - s[ends - sizes] for s in sums], axis=1)
    return [row.tobytes() for row in pair]


def signatures(docs: DataFrame, k: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``set_key``, ``registers`` of every text."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, at in text_arrays.slices(batch["text"]):
                sets, sizes = text_arrays.shingle_sets(data, at, k)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"][first:end],
                        pa.array(sizes, pa.int64()),
                        pa.array(_set_keys(sets, sizes), pa.binary()),
                        pa.array([row.tobytes() for row in registers(sets, sizes)], pa.binary()),
                    ],
                    ["doc_id", "n_shingles", "set_key", "registers"],
                )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        sign, "doc_id long, n_shingles long, set_key binary, registers binary"
    )


def _sets(docs: DataFrame, k: int) -> DataFrame:
    """``set_key``, ``shingles`` of every text."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, at in text_arrays.slices(batch["text"]):
                sets, sizes = text_arrays.shingle_sets(data, at, k)
                ends = np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(_set_keys(sets, sizes), pa.binary()),
                        pa.ListArray.from_arrays(pa.array(ends), pa.array(sets.astype(np.int64))),
                    ],
                    ["set_key", "shingles"],
                )

    return docs.select(F.col("text").cast("string")).mapInArrow(collect, "set_key binary, shingles array<long>")


def near_duplicates(docs: DataFrame, k: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id``, ``kept`` for every row of ``docs``.

    Two documents are linked if their sets of k-word shingles share at least ``percent`` per
    cent of their union. ``component_id`` is the smallest ``doc_id`` that links reach, and
    ``kept`` marks that document. Texts that are null, empty or without words have an empty set
    and link with nothing. Rows with the same ``doc_id`` and text get the same result. A row
    without ``doc_id`` joins its component but never names it; alone, it is kept with a null
    component. An empty table gives an empty result. Only ``doc_id`` and ``text`` are read.
    """
    signed = written(signatures(docs, k), "signatures")
    classes = written(
        signed.where("n_shingles > 0")
        .groupBy("set_key")
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.first("n_shingles").alias("n_shingles"),
            F.first("registers").alias("registers"),
        ),
        "shingle-classes",
    )
    members = _band_members(classes)
    texts = docs.join(
        classes.join(members.select("set_key").distinct(), "set_key", "left_semi").select("doc_id").distinct(),
        "doc_id",
        "left_semi",
    )
    sets = written(_sets(texts, k).dropDuplicates(["set_key"]), "shingle-sets")

    star = members.select(F.col("leader").alias("a"), F.col("set_key").alias("b"))
    components = connected_components(_confirmed(star, sets, percent))
    components = _joined(members, components, classes.select("set_key", "registers").join(sets, "set_key"), percent)

    named = signed.join(components.withColumnRenamed("node", "set_key"), "set_key", "left").withColumn(
        "component", F.when(F.col("n_shingles") > 0, F.coalesce("component", "set_key"))
    )
    smallest = written(
        named.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id")),
        "component-ids",
    )
    return named.join(smallest, "component", "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("component").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
        F.expr("doc_id <=> if(component is null, doc_id, component_id)").alias("kept"),
    )


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose full sets are similar enough."""
    one = sets.select(F.col("set_key").alias("a"), F.col("shingles").alias("of_a"))
    other = sets.select(F.col("set_key").alias("b"), F.col("shingles").alias("of_b"))
    common = F.size(F.array_intersect("of_a", "of_b"))
    return (
        pairs.where("a <> b")
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
        .join(one, "a")
        .join(other, "b")
        .where(100 * F.least(F.size("of_a"), F.size("of_b")) >= percent * F.greatest(F.size("of_a"), F.size("of_b")))
        .where(100 * common >= percent * (F.size("of_a") + F.size("of_b") - common))
        .select("a", "b")
    )


def _band_members(classes: DataFrame) -> DataFrame:
    """``set_key, band_no, band, leader, n`` for the bands that ``n`` classes share, two or more."""
    width = 2 * BAND_REGISTERS
    hashes = [F.xxhash64(F.lit(j), F.substring("registers", j * width + 1, width)) for j in range(BANDS)]
    bands = classes.select("set_key", F.posexplode(F.array(*hashes)).alias("band_no", "band"))
    shared = written(
        bands.groupBy("band").agg(F.min("set_key").alias("leader"), F.count("*").alias("n")).where("n > 1"),
        "shared-bands",
    )
    return written(bands.join(shared, "band"), "band-members")


def _joined(members: DataFrame, components: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``components`` after all similar pairs that share a band have joined theirs."""
    links = _open_links(members, components, sets, percent)
    return connected_components(components.select(F.col("node").alias("a"), F.col("component").alias("b")).union(links))


def _open_links(members: DataFrame, components: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links ``a``, ``b`` that join all components with a similar pair in some band.

    Pairs within a band's largest component need no test, so the other members ask and all answer.
    Both sides are dealt into blocks, and every two blocks meet. A pair that shares several bands is
    tested in the first of them.
    """
    placed = members.join(components.withColumnRenamed("node", "set_key"), "set_key", "left").withColumn(
        "component", F.coalesce("component", "set_key")
    )
    sizes = placed.groupBy("band", "component").agg(F.count("*").alias("size"))
    main = sizes.groupBy("band").agg(
        F.max_by("component", F.struct("size", "component")).alias("main"), F.max("size").alias("main_size"), F.count("*").alias("spans")
    )
    rows = written(placed.join(main.where("spans > 1").drop("spans"), "band"), "open-bands")
    fields = ["band", "band_no", "set_key", "component"]
    n_blocks, n_asking = (F.ceil(n / BLOCK).cast("int") for n in (F.col("n"), F.col("n") - F.col("main_size")))
    own = lambda n: F.pmod(F.xxhash64("set_key"), n).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), n - 1))
    answering = rows.select(*fields, F.lit(False).alias("asks"), own(n_blocks).alias("block"), every(n_asking).alias("asking"))
    asking = rows.where("component <> main").select(
        *fields, F.lit(True).alias("asks"), every(n_blocks).alias("block"), own(n_asking).alias("asking")
    )
    rough, fine = percent / 100 - BAND_MARGIN, percent / 100 - MARGIN
    banded = BANDS * BAND_REGISTERS

    def link(group: pd.DataFrame) -> pd.DataFrame:
        component, names = pd.factorize(group.component)
        joined = np.arange(len(names))
        asks = group.asks.to_numpy(bool)
        there, place = group[~asks], component[~asks]
        table = np.frombuffer(b"".join(there.registers), np.uint16).reshape(len(there), -1)
        table_banded = np.ascontiguousarray(table[:, :banded])
        keys, sets, n = there.set_key.to_numpy(), there.shingles.to_numpy(), there.shingles.map(len).to_numpy()
        band = int(group.band_no.iloc[0])
        links = []
        for row, at in zip(group[asks].itertuples(), component[asks]):
            own, size = np.frombuffer(row.registers, np.uint16), len(row.shingles)
            like = estimated_similarity(own[:banded], table_banded, size, n)
            fits = 100 * np.minimum(n, size) >= percent * np.maximum(n, size)
            near = np.flatnonzero((like >= rough) & fits & (joined[place] != joined[at]))
            same = (table_banded[near] == own[:banded]).reshape(-1, BANDS, BAND_REGISTERS).all(axis=2)
            near = near[same.argmax(axis=1) == band]
            like = estimated_similarity(own, table[near], size, n[near])
            near = near[np.argsort(-like, kind="stable")][: (like >= fine).sum()]
            while len(near):
                tested, near = near[:TESTED], near[TESTED:]
                for i, common in zip(tested, _common(row.shingles, sets[tested])):
                    if 100 * common >= percent * (size + n[i] - common) and joined[place[i]] != joined[at]:
                        links.append((row.set_key, keys[i]))
                        joined[joined == joined[place[i]]] = joined[at]
                near = near[joined[place[near]] != joined[at]]
        return pd.DataFrame(links, columns=["a", "b"])

    blocks = answering.union(asking).join(sets, "set_key").groupBy("band", "block", "asking")
    return written(blocks.applyInPandas(link, "a binary, b binary"), "open-links")


def _common(one: np.ndarray, many: np.ndarray) -> np.ndarray:
    """How many members ``one`` shares with each of ``many``; all are ascending and not empty."""
    found = np.concatenate(many)
    equal = one[np.searchsorted(one, found).clip(max=len(one) - 1)] == found
    sizes = np.array([len(other) for other in many])
    return np.add.reduceat(equal.astype(np.int64), np.cumsum(sizes) - sizes)


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents by two-word shingles."""
    return near_duplicates(read_documents(spark, data_dir), k=2)
