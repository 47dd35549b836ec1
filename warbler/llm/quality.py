"""A quality classifier on document statistics.

Each text becomes a short vector of statistics. Random Fourier features turn a ridge regression on
it into one with a Gaussian kernel. Tasks sum their part of the normal equations, and the driver
solves the small total. Isotonic regression on a separate fold turns raw scores into probabilities.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from warbler.llm import text_arrays
from warbler.llm.tables import read_documents, written
from warbler.sources.tables import read_table

FEATURES = 256
RIDGE = 1e-3
#: Scores from this on count as good.
THRESHOLD = 0.3
#: Labelled rows to learn from: all, or about this many, chosen by hash.
MAX_TRAINING_ROWS = 2_000_000
#: Tasks that sum the normal equations; each returns one matrix.
SUMMING_TASKS = 16

_KINDS = np.full(256, 6, np.uint8)
for _kind, _bytes in enumerate((b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\r\v\f", b"\n", b".,;:'\"?-()")):
    _KINDS[list(_bytes)] = _kind
_KINDS[128:] = 7
_N_KINDS = 8


def statistics(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """One row of numbers for each text: its length, shares of kinds of characters, how those vary,
    word lengths, and how often words repeat. All are 0 for an empty text."""
    n_texts, n_bytes = len(at) - 1, np.diff(at)
    text = np.repeat(np.arange(n_texts), n_bytes)
    counts = np.bincount(text * _N_KINDS + _KINDS[data], minlength=n_texts * _N_KINDS).reshape(n_texts, _N_KINDS)
    shares = counts / np.maximum(n_bytes, 1)[:, None]
    words, n_words = text_arrays.word_hashes(data, at)
    of_word = np.repeat(np.arange(n_texts, dtype=np.uint64), n_words)
    keys = np.sort((of_word << np.uint64(text_arrays.SET_BITS)) | (words >> np.uint64(64 - text_arrays.SET_BITS)))
    new = np.concatenate((np.ones(min(1, len(keys)), bool), keys[1:] != keys[:-1]))
    distinct = np.bincount((keys[new] >> np.uint64(text_arrays.SET_BITS)).astype(np.int64), minlength=n_texts)
    total = np.maximum(n_words, 1)
    # A word followed by itself, and the most frequent word's share, mark generated filler.
    again = np.flatnonzero((words[1:] == words[:-1]) & (of_word[1:] == of_word[:-1])) if len(words) else []
    repeats = np.bincount(of_word[again].astype(np.int64), minlength=n_texts)
    starts = np.flatnonzero(new)
    runs = np.diff(np.append(starts, len(keys)))
    most = np.zeros(n_texts)
    np.maximum.at(most, (keys[starts] >> np.uint64(text_arrays.SET_BITS)).astype(np.int64), runs)
    letters = counts[:, 0] + counts[:, 1] + counts[:, 7]
    return np.column_stack(
        (
            np.log1p(n_bytes),
            shares,
            np.sqrt(shares[:, [1, 2, 4, 5, 6]]),
            letters / total / 10,
            distinct / total,
            np.log1p(distinct),
            repeats / total,
            most / total,
            counts[:, 6] / total,
            counts[:, 4] / total,
        )
    ).astype(np.float64)


@dataclass(frozen=True)
class QualityModel:
    """Scales, random frequencies, ridge weights, and the steps of the calibration."""

    centre: np.ndarray
    scale: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    raw_steps: np.ndarray
    probabilities: np.ndarray

    def features(self, rows: np.ndarray) -> np.ndarray:
        waves = np.cos(((rows - self.centre) / self.scale).clip(-6, 6) @ self.frequencies + self.phases)
        return np.column_stack((waves, np.ones(len(rows))))

    def score(self, rows: np.ndarray) -> np.ndarray:
        raw = self.features(rows) @ self.weights
        return np.interp(raw, self.raw_steps, self.probabilities)


def held_out() -> Column:
    """A fifth of all documents, by their id, from which nothing is learnt."""
    return fold() == 0


def fold() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5, F.lit(0))


def fit(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> QualityModel:
    """Learn ``labels.quality`` from the texts outside the held-out fifth.

    Labels that are null count for nothing; a document with several gets them all. With labels of
    one kind only, or none, every score is their mean, or 1/2.
    """
    known = labels.where("quality is not null").select("doc_id", F.col("quality").cast("double").alias("label"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, at in text_arrays.slices(batch["text"]):
                rows = statistics(data, at)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"][first:end], pa.array(list(rows), pa.list_(pa.float64()))], ["doc_id", "row"]
                )

    texts = docs.where(~held_out()).select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    measured = texts.mapInArrow(measure, "doc_id long, row array<double>")
    rows = written(measured.join(known, "doc_id").select("row", "label", fold().alias("fold"), "doc_id"), "training-rows")
    n = rows.count()
    if n > max_rows:
        rows = rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1e6 * max_rows / n))
    if not n:
        return _constant(0.5)
    width = len(rows.first()["row"])
    moments = rows.agg(
        F.avg("label"), *[F.avg(F.col("row")[i]) for i in range(width)], *[F.stddev_pop(F.col("row")[i]) for i in range(width)]
    ).first()
    if moments[0] in (0.0, 1.0):
        return _constant(moments[0])
    random = np.random.default_rng(5)
    centre, scale = np.array(moments[1 : width + 1]), np.array(moments[width + 1 :])
    model = QualityModel(
        centre,
        np.where(scale > 1e-9, scale, 1.0),
        random.normal(size=(width, FEATURES)) / np.sqrt(2 * width),
        random.uniform(0, 2 * np.pi, FEATURES),
        np.zeros(FEATURES + 1),
        np.zeros(1),
        np.zeros(1),
    )

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            x = model.features(np.array(batch["row"].to_pylist(), float).reshape(-1, width))
            total += x.T @ np.column_stack((x, batch["label"].to_numpy()))
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["total"])

    # One fold is kept for the calibration if there are others.
    learning = rows.where("fold <> 1") if rows.where("fold <> 1").agg(F.countDistinct("label")).first()[0] > 1 else rows
    parts = learning.coalesce(SUMMING_TASKS).select("row", "label").mapInArrow(add_up, "total binary").collect()
    total = sum(np.frombuffer(part["total"]).reshape(FEATURES + 1, FEATURES + 2) for part in parts)
    ridge = RIDGE * total[-1, -2] * np.eye(FEATURES + 1)
    model = _with(model, weights=np.linalg.solve(total[:, :-1] + ridge, total[:, -1]))
    return _calibrated(model, rows if rows.where("fold = 1").isEmpty() else rows.where("fold = 1"))


def _constant(score: float) -> QualityModel:
    none = np.zeros(1)
    return QualityModel(none, none + 1, np.zeros((1, 1)), none, np.zeros(2), none, none + score)


def _with(model: QualityModel, **changes: np.ndarray) -> QualityModel:
    return QualityModel(**{**model.__dict__, **changes})


def _calibrated(model: QualityModel, rows: DataFrame) -> QualityModel:
    """Fit rising probabilities to labels summed over 400 equal steps of the raw score."""

    def bins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = model.features(np.array(batch["row"].to_pylist(), float).reshape(batch.num_rows, -1)) @ model.weights
            yield pa.RecordBatch.from_arrays([pa.array(np.floor(x.clip(-1, 2) * 200) / 200), batch["label"]], ["raw", "label"])

    found = rows.select("row", "label").mapInArrow(bins, "raw double, label double")
    steps = found.groupBy("raw").agg(F.count("*").alias("n"), F.sum("label").alias("good")).orderBy("raw").collect()
    pools: list[list[float]] = []  # first step, last step, rows, good rows
    for step in steps:
        pools.append([step["raw"], step["raw"] + 1 / 200, step["n"], step["good"]])
        while len(pools) > 1 and pools[-2][3] * pools[-1][2] >= pools[-1][3] * pools[-2][2]:
            last = pools.pop()
            pools[-1] = [pools[-1][0], last[1], pools[-1][2] + last[2], pools[-1][3] + last[3]]
    ends = np.array([[(p[0] + p[1]) / 2, (p[3] + 0.5) / (p[2] + 1)] for p in pools])
    return _with(model, raw_steps=ends[:, 0], probabilities=np.maximum.accumulate(ends[:, 1]))


def with_score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with the column ``score``, from 0 to 1. Texts are scored where they lie. A null text
    scores like an empty one."""

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        width = len(model.centre)
        for column in texts:
            parts = text_arrays.slices(pa.array(column, pa.large_string(), from_pandas=True))
            scores = [model.score(statistics(data, at)[:, :width]) for _, _, data, at in parts]
            yield pd.Series(np.concatenate([np.zeros(0), *scores]))

    return docs.withColumn("score", score(F.col("text").cast("string")))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The calibrated quality of every document and whether it passes; ``held_out`` marks the
    documents whose labels the model has not seen."""
    docs = read_documents(spark, data_dir)
    model = fit(docs, read_table(spark, data_dir, "labels"))
    scored = with_score(docs.select("doc_id", "text"), model)
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
