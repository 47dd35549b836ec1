"""Removal of passages that an earlier document has too, with borders exact to the byte.

Every string of 50 bytes inside a text is a window. The smallest hash among a window's 20-byte
pieces is its anchor, so equal windows have equal anchors wherever they stand. Neighbouring windows
mostly share their anchor and form one run. Runs are a sixteenth of the bytes; they are all that is
exchanged first. A run whose whole content an earlier document has is repeated. Where documents
share an anchor in different surroundings, the hashes of single windows decide.

Texts are compared by hashes: runs by 80 bits, single windows by 64. Two different strings are taken
for equal only if these collide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warbler.llm import text_arrays
from warbler.llm.tables import read_documents, written

WINDOW = 50
PIECE = 20
#: Text whose runs meet in one group.
GROUP_BYTES = 64 << 20

_GROUPED = "part int, doc_ids binary, counts binary, keys binary"
_MARKS = "doc_id long, key long, repeated boolean"


class Windows:
    """The windows of a slice of texts, and the runs that they form."""

    def __init__(self, data: np.ndarray, at: np.ndarray) -> None:
        powers = text_arrays.position_powers(len(data) + 1)
        self.inverse = powers[1]
        sums = np.cumsum(text_arrays.byte_values(data) * powers[0][: len(data)], dtype=np.uint64)
        self.sums = np.concatenate((np.zeros(1, np.uint64), sums))
        counts = np.maximum(np.diff(at) - WINDOW + 1, 0)
        self.text = np.repeat(np.arange(len(counts)), counts)
        self.start = np.arange(len(self.text)) + np.repeat(at[:-1] - (np.cumsum(counts) - counts), counts)
        if not len(self.start):
            self.run = self.size = np.zeros(0, np.int64)
            self.anchor = self.content = np.zeros(0, np.uint64)
            return
        least = self.hashes(np.arange(len(data) - PIECE + 1), PIECE)
        width, pieces = 1, WINDOW - PIECE + 1
        while 2 * width <= pieces:
            least, width = np.minimum(least[:-width], least[width:]), 2 * width
        if width < pieces:
            least = np.minimum(least[: len(least) - pieces + width], least[pieces - width :])
        anchor = least[self.start]
        new = np.concatenate(([True], (anchor[1:] != anchor[:-1]) | (self.text[1:] != self.text[:-1])))
        self.run = np.flatnonzero(new)
        self.size = np.diff(np.append(self.run, len(anchor)))
        self.anchor = anchor[self.run]
        self.content = self.hashes(self.start[self.run], self.size + WINDOW - 1)

    def hashes(self, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        """The hash of the bytes at each start."""
        return text_arrays.mix((self.sums[start + length] - self.sums[start]) * self.inverse[start])


def _stretches(starts: np.ndarray, n: int) -> Iterator[tuple[int, int]]:
    """Start and end of each stretch of ``n`` rows; none if there are no rows."""
    return zip(starts, [*starts[1:], n][: len(starts)], strict=True)


def _dealt(doc_ids: np.ndarray, part: np.ndarray, keys: np.ndarray) -> pa.RecordBatch:
    """Rows of keys by part, each with its documents and how many keys each has."""
    order = np.lexsort((doc_ids, part))
    doc_ids, part, keys = doc_ids[order], part[order], keys[order]
    rows = []
    starts = np.flatnonzero(np.concatenate((np.ones(min(1, len(part)), bool), part[1:] != part[:-1])))
    for a, b in _stretches(starts, len(part)):
        ids, counts = np.unique(doc_ids[a:b], return_counts=True)
        rows.append((int(part[a]), ids.tobytes(), counts.astype(np.int32).tobytes(), keys[a:b].tobytes()))
    columns = list(zip(*rows, strict=True)) or [()] * 4
    kinds = [pa.int32(), *[pa.binary()] * 3]
    return pa.RecordBatch.from_arrays(
        [pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)], ["part", "doc_ids", "counts", "keys"]
    )


def _gathered(group: pd.DataFrame, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The document and the key of every row that ``_dealt`` packed."""
    ids = np.frombuffer(b"".join(group["doc_ids"]), np.int64)
    docs = np.repeat(ids, np.frombuffer(b"".join(group["counts"]), np.int32))
    return docs, np.frombuffer(b"".join(group["keys"]), np.uint8).reshape(-1, width)


def _long(keys: np.ndarray) -> np.ndarray:
    """Five-byte keys as numbers."""
    wide = np.zeros((len(keys), 8), np.uint8)
    wide[:, : keys.shape[1]] = keys
    return wide.view(np.uint64)[:, 0]


def _short(hashes: np.ndarray) -> np.ndarray:
    """The lower five bytes of each hash."""
    return np.ascontiguousarray(hashes).view(np.uint8).reshape(-1, 8)[:, :5]


def _new(*keys: np.ndarray) -> np.ndarray:
    changed = np.any([k[1:] != k[:-1] for k in keys], axis=0)
    return np.concatenate((np.ones(min(1, len(keys[0])), bool), changed))


def _marks(docs: np.ndarray, keys: np.ndarray, repeated: np.ndarray, compared: np.ndarray) -> pd.DataFrame:
    """A row for each marked key of a document, so the marks grow with the text, not with the groups."""
    chosen = np.flatnonzero(repeated | compared)
    return pd.DataFrame({"doc_id": docs[chosen], "key": keys[chosen].view(np.int64), "repeated": repeated[chosen]})


def _compare_runs(group: pd.DataFrame) -> pd.DataFrame:
    docs, keys = _gathered(group, 10)
    anchor, content = _long(keys[:, :5]), _long(keys[:, 5:])
    order = np.lexsort((docs, content, anchor))
    docs, anchor, content = docs[order], anchor[order], content[order]
    first = np.flatnonzero(_new(anchor, content))
    repeated = docs > np.repeat(docs[first], np.diff(np.append(first, len(docs))))
    # An anchor with several contents: the earliest document of each content is compared by window.
    same = np.flatnonzero(_new(anchor))
    several = np.add.reduceat(_new(anchor, content).astype(int), same) > 1
    compared = np.zeros(len(docs), bool)
    compared[first] = True
    compared &= np.repeat(several, np.diff(np.append(same, len(docs))))
    return _marks(docs, content, repeated, compared)


def _compare_windows(group: pd.DataFrame) -> pd.DataFrame:
    docs, keys = _gathered(group, 8)
    window = _long(keys)
    order = np.lexsort((docs, window))
    docs, window = docs[order], window[order]
    first = np.flatnonzero(_new(window))
    repeated = docs > np.repeat(docs[first], np.diff(np.append(first, len(docs))))
    return _marks(docs, window, repeated, np.zeros(len(docs), bool))


def _lists(column: pa.Array) -> list[np.ndarray]:
    """The keys of each row; a null row has none."""
    keys = column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
    return np.split(keys, np.cumsum(column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)))[:-1]


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``kept`` (the remaining bytes), ``n_bytes``, ``n_removed``, ``n_spans``.

    A byte goes if it lies in a string of 50 bytes that also occurs in a document with a smaller
    ``doc_id``. Null texts are empty. Texts under 50 bytes, and rows without ``doc_id``, stay whole
    and remove nothing elsewhere. Rows with the same ``doc_id`` do not remove each other's text.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = size // GROUP_BYTES + int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")) // 4 + 1

    def list_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["doc_id"].to_numpy(zero_copy_only=False)
            for first, end, data, at in text_arrays.slices(batch["text"]):
                found = Windows(data, at)
                keys = np.concatenate((_short(found.anchor), _short(found.content)), axis=1)
                part = ((found.anchor >> np.uint64(40)) % np.uint64(parts)).astype(np.int32)
                yield _dealt(ids[first:end][found.text[found.run]].astype(np.int64), part, keys)

    def list_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, wanted = batch["doc_id"].to_numpy(), _lists(batch["compared"])
            for first, end, data, at in text_arrays.slices(batch["text"]):
                found = Windows(data, at)
                chosen = _marked(found, wanted[first:end])
                hashes = found.hashes(found.start[chosen], WINDOW)
                part = ((hashes >> np.uint64(40)) % np.uint64(parts)).astype(np.int32)
                yield _dealt(ids[first:end][found.text[chosen]], part, _eight(hashes))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs, windows = _lists(batch["runs"]), _lists(batch["windows"])
            for first, end, data, at in text_arrays.slices(batch["text"]):
                found = Windows(data, at)
                gone = _marked(found, runs[first:end])
                for i, keys in enumerate(windows[first:end]):
                    if len(keys):
                        own = np.arange(*np.searchsorted(found.text, [i, i + 1]))
                        gone[own] |= np.isin(found.hashes(found.start[own], WINDOW), keys)
                edges = np.zeros(len(data) + 1, np.int64)
                np.add.at(edges, found.start[gone], 1)
                np.add.at(edges, found.start[gone] + WINDOW, -1)
                yield _remaining(batch["doc_id"][first:end], data, at, np.cumsum(edges[:-1]) > 0)

    known = docs.where("doc_id is not null")
    runs = written(
        known.mapInArrow(list_runs, _GROUPED).groupBy("part").applyInPandas(_compare_runs, _MARKS), "repeated-runs"
    )
    compared = runs.where("not repeated").groupBy("doc_id").agg(F.collect_list("key").alias("compared"))
    windows = known.join(compared, "doc_id").select("doc_id", "text", "compared").mapInArrow(list_windows, _GROUPED)
    windows = written(windows.groupBy("part").applyInPandas(_compare_windows, _MARKS), "repeated-windows")
    none = F.lit(None).cast("long")
    marks = runs.where("repeated").select("doc_id", F.col("key").alias("run"), none.alias("window"))
    marks = marks.union(windows.select("doc_id", none, "key")).groupBy("doc_id")
    marks = marks.agg(F.collect_list("run").alias("runs"), F.collect_list("window").alias("windows"))
    return docs.join(marks, "doc_id", "left").select("doc_id", "text", "runs", "windows").mapInArrow(
        cut, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long"
    )


def _eight(hashes: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(hashes).view(np.uint8).reshape(-1, 8)


def _marked(found: Windows, contents: list[np.ndarray]) -> np.ndarray:
    """The windows of runs whose content is marked for their text."""
    chosen = np.zeros(len(found.run), bool)
    text, keys = found.text[found.run], found.content & np.uint64((1 << 40) - 1)
    for i, wanted in enumerate(contents):
        if len(wanted):
            own = slice(*np.searchsorted(text, [i, i + 1]))
            chosen[own] = np.isin(keys[own], wanted)
    return np.repeat(chosen, found.size)


def _remaining(doc_ids: pa.Array, data: np.ndarray, at: np.ndarray, gone: np.ndarray) -> pa.RecordBatch:
    kept, removed, spans = [], [], []
    for a, b in zip(at[:-1], at[1:], strict=True):
        own = gone[a:b]
        kept.append(data[a:b][~own].tobytes())
        removed.append(int(own.sum()))
        spans.append(int(own[:1].sum() + (own[1:] & ~own[:-1]).sum()))
    columns = [pa.array(kept, pa.binary()), pa.array(np.diff(at)), pa.array(removed, pa.int64()), pa.array(spans, pa.int64())]
    return pa.RecordBatch.from_arrays([doc_ids, *columns], ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])


def passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document earlier documents have, and the digest of what remains."""
    left = drop_repeated_passages(read_documents(spark, data_dir))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
