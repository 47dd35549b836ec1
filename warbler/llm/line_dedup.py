"""Reversible removal of lines that repeat across documents.

``LineIndex`` remembers which documents hold which line. It consists of exact tables of references
and their counts and, for each shard of keys, a cuckoo filter of the keys that two or more
documents hold. They take new documents and let documents go, so lines come back when the document
that held their first copy is deleted. The filters spare the many lines that occur once the exact
lookup. The number of shards follows the number of repeated keys.
"""

from __future__ import annotations

import hashlib
import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from warbler.llm.cuckoo import CuckooFilter
from warbler.llm.tables import read_documents, written

MIN_CHARS = 10
#: Repeated keys of a shard, at most about this many.
SHARD_KEYS = 100_000
#: References that are looked up in a filter at a time, about.
PART_REFERENCES = 100_000
#: There are fewer common keys than this.
COMMON_KEYS = 1000

_FILTERS = "shard int, filter binary"
_SPACE = " \t\n\x0b\f\r"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def lines(text: Column) -> Column:
    """The lines of a text; a null or empty text has one empty line."""
    return F.split(F.coalesce(text.cast("string"), F.lit("")), "\n", -1)


def line_key(line: Column) -> Column:
    """The MD5 of a line's text without outer white space and in lower case, as hexadecimal text;
    null for lines that are too short to count."""
    plain = F.translate(F.btrim(line, F.lit(_SPACE)), _UPPER, _LOWER)
    return F.when(F.char_length(plain) >= MIN_CHARS, F.md5(plain))


def _references(docs: DataFrame) -> DataFrame:
    """``key``, ``doc_id``: each line key of each document once. Keys are bytes here, but
    only text goes through a hash set in ``array_distinct``; bytes are compared pair by pair."""
    keys = F.array_distinct(F.filter(F.transform(lines(F.col("text")), line_key), lambda k: k.isNotNull()))
    held = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.explode(keys).alias("key"))
    return held.select(F.unhex("key").alias("key"), "doc_id")


def _counts(references: DataFrame) -> DataFrame:
    """``key``, ``first_doc``, ``holders`` of the keys of two or more documents."""
    held = references.groupBy("key").agg(
        F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc"), F.count("*").alias("holders")
    )
    return held.where("first_doc < last_doc").drop("last_doc")


@dataclass(frozen=True)
class LineIndex:
    """``references``: ``key``, ``doc_id``. ``counts``: ``key``, ``first_doc``, ``holders`` of each
    key that two or more documents hold. ``filters``: ``shard``, ``filter``, one row for each of
    the ``shards`` that has such keys."""

    references: DataFrame
    counts: DataFrame
    filters: DataFrame
    shards: int

    @classmethod
    def empty(cls, spark: SparkSession) -> LineIndex:
        return cls(
            spark.createDataFrame([], "key binary, doc_id long"),
            spark.createDataFrame([], "key binary, first_doc long, holders long"),
            spark.createDataFrame([], _FILTERS),
            0,
        )

    def with_documents(self, docs: DataFrame) -> LineIndex:
        """The index after ``docs`` have come in. A document that is already there stays as it is."""
        return self._after(self.references.union(written(_references(docs), "line-references")))

    def without_documents(self, doc_ids: DataFrame) -> LineIndex:
        """The index after the documents named by the column ``doc_id`` have gone."""
        left = self.references.join(doc_ids.select("doc_id").distinct(), "doc_id", "left_anti")
        return self._after(written(left.select("key", "doc_id"), "line-references"))

    def _after(self, references: DataFrame) -> LineIndex:
        counts = written(_counts(references), "line-counts")
        needed = math.ceil(counts.count() / SHARD_KEYS)
        if needed > self.shards:
            # Twice the shards needed now, so that a growing index is seldom dealt anew.
            return LineIndex(references, counts, written(_built(counts, 2 * needed), "line-filters"), 2 * needed)
        return LineIndex(references, counts, self._updated_filters(counts), self.shards)

    def _updated_filters(self, counts: DataFrame) -> DataFrame:
        """The filters after keys that only one of the two count tables has have come or gone."""
        if not self.shards:
            return self.filters
        added = counts.join(self.counts, "key", "left_anti").select("key", F.lit(True).alias("added"))
        gone = self.counts.join(counts, "key", "left_anti").select("key", F.lit(False))
        changes = added.union(gone).withColumn("shard", _shard(self.shards))

        def update(shard: tuple, old: pd.DataFrame, change: pd.DataFrame) -> pd.DataFrame:
            add, drop = change.key[change.added], change.key[~change.added]
            changed = CuckooFilter.from_bytes(old["filter"].iloc[0]) if len(old) else CuckooFilter.for_keys(len(add))
            changed.discard(drop)
            full = not changed.add(add)
            return pd.DataFrame({"shard": [shard[0]], "filter": [None if full else changed.to_bytes()]})

        filters = self.filters.groupBy("shard").cogroup(changes.groupBy("shard")).applyInPandas(update, _FILTERS)
        filters = written(filters, "line-filters")
        full = filters.where("filter is null").select("shard")
        if full.isEmpty():
            return filters
        return written(filters.where("filter is not null").union(_built(counts, self.shards, full)), "line-filters")


def _shard(shards: int) -> Column:
    return F.pmod(F.xxhash64("key"), F.lit(shards)).cast("int")


def _built(counts: DataFrame, shards: int, only: DataFrame | None = None) -> DataFrame:
    """New filters of the keys in ``counts``, of the shards in ``only`` if it is given."""

    def build(shard: tuple, keys: pd.DataFrame) -> pd.DataFrame:
        room = len(keys)
        while not (built := CuckooFilter.for_keys(room)).add(keys.key):
            room *= 2
        return pd.DataFrame({"shard": [shard[0]], "filter": [built.to_bytes()]})

    keys = counts.select("key", _shard(shards).alias("shard"))
    if only is not None:
        keys = keys.join(only, "shard", "left_semi")
    return keys.groupBy("shard").applyInPandas(build, _FILTERS)


def _possibly_repeated(index: LineIndex) -> DataFrame:
    """The references whose key passes its filter.

    References meet the filter of their shard. A shard with many references, such as that of a
    banner in every document, is cut into parts by document, and each part gets a copy of the filter.
    """
    placed = index.references.withColumn("shard", _shard(max(1, index.shards)))
    parts = placed.groupBy("shard").agg(F.ceil(F.count("*") / PART_REFERENCES).cast("int").alias("parts"))
    parts = written(parts.join(index.filters, "shard"), "placed-filters")
    placed = placed.join(parts.select("shard", "parts"), "shard")
    placed = placed.select("shard", F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int").alias("part"), "key", "doc_id")
    filters = parts.select("shard", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), "filter")

    def probe(references: pa.Table, filters: pa.Table) -> pa.Table:
        found = references.select(["key", "doc_id"])
        if not found.num_rows:
            return found
        keys = np.frombuffer(b"".join(found["key"].to_pylist()), np.uint8)
        return found.filter(pa.array(CuckooFilter.from_bytes(filters["filter"][0].as_py()).contain(keys)))

    group = ["shard", "part"]
    return placed.groupBy(*group).cogroup(filters.groupBy(*group)).applyInArrow(probe, "key binary, doc_id long")


def _lost_lines(index: LineIndex) -> DataFrame:
    """``key``, ``doc_id`` of the lines that a document with a smaller id holds too.

    A key with more than a thousandth of all these references would burden one task of a join by
    key. There are fewer than a thousand such keys, so they go to every task instead.
    """
    found = written(_possibly_repeated(index), "possible-repeats")
    common = F.col("holders") > found.count() / COMMON_KEYS
    frequent = F.broadcast(index.counts.where(common).select("key", F.col("first_doc").alias("common_first")))
    placed = found.join(frequent, "key", "left")
    rest = placed.where("common_first is null").join(index.counts.where(~common), "key").where("doc_id > first_doc")
    return placed.where("doc_id > common_first").select("key", "doc_id").union(rest.select("key", "doc_id"))


def drop_repeated_lines(docs: DataFrame, index: LineIndex) -> DataFrame:
    """``docs`` with the column ``kept_lines``: the lines of ``text`` without those whose key a
    document with a smaller ``doc_id`` in ``index`` holds too.

    Short lines and the lines of rows without ``doc_id`` always stay. Rows with the same ``doc_id``
    count as one document. A null or empty text has one empty line. Other columns pass through.
    """
    lost = _lost_lines(index).groupBy(F.col("doc_id").alias("_line_doc")).agg(F.collect_set("key").alias("_lost_keys"))
    joined = docs.join(lost, docs["doc_id"] == lost["_line_doc"], "left")
    # Only texts that lose lines go to Python.
    changed = _without_lines(F.when(F.col("_lost_keys").isNotNull(), F.col("text").cast("string")), F.col("_lost_keys"))
    return joined.withColumn("kept_lines", F.coalesce(changed, lines(F.col("text")))).drop("_line_doc", "_lost_keys")


@F.pandas_udf(ArrayType(StringType()))
def _without_lines(texts: pd.Series, lost_keys: pd.Series) -> pd.Series:
    """The lines of each text without those of the lost keys, in time that grows with the text alone;
    null for a null text. Keys are those of ``line_key`` as bytes."""

    def stays(line: str, lost: set[bytes]) -> bool:
        plain = line.strip(_SPACE)
        return len(plain) < MIN_CHARS or hashlib.md5(plain.encode().lower()).digest() not in lost

    kept = []
    for text, keys in zip(texts, lost_keys, strict=True):
        lost = set() if text is None else set(map(bytes, keys))
        kept.append(None if text is None else [line for line in text.split("\n") if stays(line, lost)])
    return pd.Series(kept, dtype=object)


def repeated_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document its number of lines, how many of them repeat a line of a document with a
    smaller id, and the SHA-256 of the text that is left."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    left = drop_repeated_lines(docs, LineIndex.empty(spark).with_documents(docs))
    n_lines = F.size(lines(F.col("text")))
    return left.select(
        "doc_id",
        n_lines.cast("long").alias("n_lines"),
        (n_lines - F.size("kept_lines")).cast("long").alias("n_dropped"),
        F.sha2(F.array_join("kept_lines", "\n").cast("binary"), 256).alias("kept_sha256"),
    )
