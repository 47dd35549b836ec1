"""Toxicity of texts from a learnt lexicon, misspelt terms and the words around them.

The lexicon holds words, and stems of inflected words, that labelled toxic texts use far more often
than others. A term counts by the number of different words before it, so a passage that was copied
many times teaches no more than once. Each text is searched for the terms, also with a spelling error. Quotation
marks and reporting words around a term mark a quotation, and forms of address an insult. A logistic
regression turns the evidence into a probability.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from warbler.llm import text_arrays
from warbler.llm.misspellings import MIN_LETTERS, Lexicon
from warbler.llm.tables import read_documents, written
from warbler.sources.tables import read_table

#: Scores from this on count as toxic.
THRESHOLD = 0.3
#: Labelled documents to learn from: all, or about this many, chosen by hash.
MAX_TRAINING_DOCS = 50_000
#: Terms need this lower bound of the logarithm of how many times likelier toxic texts use them.
MIN_WEIGHT = 2.4
#: The strongest terms that the lexicon keeps.
MAX_TERMS = 20_000
#: A stem has at least so many letters and begins so many different words.
STEM_LETTERS, STEM_FORMS = 4, 3
#: Words on each side of a term that tell how it is meant.
WINDOW = 6

#: Typographic quotation marks, and other marks that would stick to a word.
_QUOTES = "“”„«»‟"
_MARKS = "‘’‚…¿¡—–• "
_NOT_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_IS_WORD = np.zeros(256, bool)
_IS_WORD[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

#: Words that report what others say, and words that address someone, in English, Spanish, German and French.
REPORTING = (
    "said says called calls wrote word words term quote quoted insult slur dijo palabra insulto llamó"
    " sagte wort nannte beleidigung disait mot insulte appelé"
).split()
ADDRESS = "you your youre yourself u eres usted ustedes dich dir euch vous votre toi".split()
QUOTED, REPORTED, ADDRESSED = 0.3, 0.5, 1.3


def _plain(text: Column | str) -> Column:
    """A text in lower case whose quotation marks are ``"``."""
    lower = F.lower(F.col(text) if isinstance(text, str) else text)
    return F.translate(lower, _QUOTES + _MARKS, '"' * len(_QUOTES) + " " * len(_MARKS))


def _hashes(words: list[str]) -> np.ndarray:
    """The hashes that these words have inside a text."""
    data = np.frombuffer(" ".join(words).encode(), np.uint8)
    is_word = _IS_WORD[data]
    starts = text_arrays.word_starts(is_word, np.array([0, len(data)]))
    return np.sort(text_arrays.hashes_at(data, is_word, starts))


class Finder:
    """Finds the terms of a lexicon in many texts at once.

    A word with one error still has the first or the last two bytes of its term. Only words that
    share these with a term are looked up, and each different one once.
    """

    MAX_KNOWN = 300_000

    def __init__(self, lexicon: Lexicon):
        self.lexicon = lexicon
        self.known: dict[int, float] = {}
        self.begins, self.ends = np.zeros(1 << 16, bool), np.zeros(1 << 16, bool)
        for term in [*lexicon.words, *lexicon.stems]:
            code = term.encode()
            if len(code) > 1:
                self.begins[code[0] << 8 | code[1]] = True
                self.ends[code[-2] << 8 | code[-1]] = True
        self.reporting, self.address = _hashes(REPORTING), _hashes(ADDRESS)

    def evidence(self, data: np.ndarray, at: np.ndarray) -> np.ndarray:
        """For each text: its strongest term in context, the logarithm of 1 and all of them together, and
        that of 1 and its words. A text without words has zeros."""
        is_word = _IS_WORD[data]
        starts = text_arrays.word_starts(is_word, at)
        hashes = text_arrays.hashes_at(data, is_word, starts)
        edges = np.flatnonzero(~is_word)
        ends = np.append(edges, len(data))[np.searchsorted(edges, starts)] if len(starts) else starts
        ends = np.minimum(ends, at[np.searchsorted(at, starts, "right").clip(0, len(at) - 1)])
        first = np.searchsorted(starts, at)
        found = np.zeros((len(at) - 1, 3))
        found[:, 2] = np.log1p(np.diff(first))
        data = np.append(data, np.zeros(2, np.uint8)).astype(np.uint16)
        likely = self.begins[data[starts] << 8 | data[starts + 1]] | self.ends[data[ends - 2] << 8 | data[ends - 1]]
        likely = np.flatnonzero(likely & (ends - starts > 1))
        weights = self._weights(data, starts[likely], ends[likely], hashes[likely])
        hits = likely[weights > 0]
        if len(hits):
            weights = weights[weights > 0] * self._contexts(data, at, starts, hashes, first, hits)
            text = np.searchsorted(first, hits, "right") - 1
            np.maximum.at(found[:, 0], text, weights)
            found[:, 1] = np.log1p(np.bincount(text, weights, len(found)))
        return found

    def _weights(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        if len(self.known) > self.MAX_KNOWN:
            self.known.clear()
        different, sample, which = np.unique(hashes, return_index=True, return_inverse=True)
        weights = np.zeros(len(different))
        for i, (key, j) in enumerate(zip(different.tolist(), sample.tolist())):
            weight = self.known.get(key)
            if weight is None:
                word = data[starts[j] : ends[j]].astype(np.uint8).tobytes().decode(errors="replace")
                weight = self.known[key] = self.lexicon.weight(word)
            weights[i] = weight
        return weights[which]

    def _contexts(
        self, data: np.ndarray, at: np.ndarray, starts: np.ndarray, hashes: np.ndarray, first: np.ndarray, hits: np.ndarray
    ) -> np.ndarray:
        """How much each hit counts, by the words and quotation marks around it in its text."""
        quotes = np.flatnonzero(data == ord('"'))
        factors = np.ones(len(hits))
        for i, hit in enumerate(hits):
            text = np.searchsorted(first, hit, "right") - 1
            low, high = max(first[text], hit - WINDOW), min(first[text + 1], hit + WINDOW + 1)
            near = hashes[low:high]
            if np.isin(near, self.address).any():
                factors[i] *= ADDRESSED
            elif np.isin(near, self.reporting).any():
                factors[i] *= REPORTED
            # Inside a quotation, an odd number of marks comes before in the text, and one soon after.
            before = np.searchsorted(quotes, starts[hit])
            opened = before - np.searchsorted(quotes, at[text])
            end = starts[high] if high < first[text + 1] else at[text + 1]
            if opened % 2 and quotes[before - 1] >= starts[low] - 1 and before < len(quotes) and quotes[before] < end:
                factors[i] *= QUOTED
        return factors


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, and the weights of ``Finder.evidence`` with a constant at the end."""

    lexicon: Lexicon
    weights: tuple[float, ...]


def held_out() -> Column:
    """A quarter of all documents, by their id, from which nothing is learnt."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def fit(docs: DataFrame, labels: DataFrame, max_docs: int = MAX_TRAINING_DOCS) -> ToxicityModel:
    """Learn ``labels.toxic`` from the texts outside the held-out quarter.

    Labels that are null count for nothing; a document with several gets them all. With labels of
    one kind only, or none, every score is their mean, or 1/2.
    """
    known = labels.where("toxic is not null").where(~held_out()).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    n = known.count()
    if n > max_docs:
        known = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1e6 * max_docs / n))
    rows = written(docs.select("doc_id", _plain("text").alias("text")).join(known, "doc_id").select("text", "toxic"), "labelled-texts")
    share = rows.agg(F.avg("toxic")).first()[0]
    if share in (None, 0.0, 1.0):
        share = 0.5 if share is None else min(max(share, 1e-6), 1 - 1e-6)
        return ToxicityModel(Lexicon({}, {}), (0.0, 0.0, 0.0, math.log(share / (1 - share))))
    lexicon = _learn_lexicon(rows)
    measured = written(_with_evidence(rows, lexicon).select(array_to_vector("evidence").alias("features"), "toxic"), "evidence")
    fitted = LogisticRegression(labelCol="toxic", maxIter=50, regParam=1e-3).fit(measured)
    return ToxicityModel(lexicon, (*map(float, fitted.coefficients), float(fitted.intercept)))


def _learn_lexicon(rows: DataFrame) -> Lexicon:
    split = F.filter(F.split(F.coalesce("text", F.lit("")), _NOT_WORDS), lambda word: word != "")
    before = F.concat(F.array(F.lit("")), F.slice("words", 1, F.greatest(F.size("words") - 1, F.lit(0))))
    pairs = F.zip_with("words", before, lambda word, other: F.struct(word.alias("word"), other.alias("before")))
    uses = rows.select("toxic", split.alias("words")).select("toxic", F.inline(pairs))
    places = uses.groupBy("word", "before").agg(F.max("toxic").alias("toxic"), F.max(1 - F.col("toxic")).alias("clean"))
    counts = written(places.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")), "word-uses")
    totals = counts.agg(F.sum("toxic"), F.sum("clean")).first()
    if not totals[0]:
        return Lexicon({}, {})
    toxic, clean = F.col("toxic") + 0.5, F.col("clean") + 0.5
    likelier = F.log(toxic / clean) + math.log((totals[1] + 1) / (totals[0] + 1))
    weight = (likelier - 1.5 * F.sqrt(1 / toxic + 1 / clean)).alias("weight")
    terms = {row["word"]: row["weight"] for row in _strongest(counts.where("length(word) > 2").select("word", weight))}
    begins = F.transform(
        F.sequence(F.lit(STEM_LETTERS), F.length("word") - 1), lambda size: F.substring("word", F.lit(1), size)
    )
    stems = (
        counts.where(F.length("word") > STEM_LETTERS)
        .select("toxic", "clean", F.explode(begins).alias("word"))
        .groupBy("word")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"), F.count_if(F.col("toxic") > 0).alias("forms"))
        .where(F.col("forms") >= STEM_FORMS)
    )
    lexicon = Lexicon(terms, _distinct_stems(_strongest(stems.select("word", "forms", weight))))
    return Lexicon(lexicon.words, lexicon.stems, _innocent(counts, lexicon))


def _strongest(weighed: DataFrame) -> list[Row]:
    return weighed.where(F.col("weight") >= MIN_WEIGHT).orderBy(F.desc("weight"), "word").limit(MAX_TERMS).collect()


def _distinct_stems(found: list[Row]) -> dict[str, float]:
    """Of stems that continue each other, the longest that still begins all words of the shortest."""
    forms = {row["word"]: row["forms"] for row in found}
    weights = {row["word"]: row["weight"] for row in found}
    longer = {word[:-1]: word for word in forms if forms.get(word[:-1]) == forms[word]}
    stems: dict[str, float] = {}
    for word in sorted(forms, key=lambda w: (len(w), w)):
        if not any(word[:size] in forms for size in range(STEM_LETTERS, len(word))):
            while word in longer:
                word = longer[word]
            stems[word] = weights[word]
    return stems


def _innocent(counts: DataFrame, lexicon: Lexicon) -> list[str]:
    """Words of other texts that look like misspelt terms but are words of their own."""

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = [w for w in batch["word"].to_pylist() if w not in lexicon.words and lexicon.near(w)]
            yield pa.RecordBatch.from_arrays([pa.array(near, pa.string())], ["word"])

    ends = {term[-2:] for term in lexicon.words} | {term[:2] for term in lexicon.words}
    likely = F.substring("word", 1, 2).isin(*ends) | F.substring("word", -2, 2).isin(*ends)
    seen = counts.where("clean > 0").where(F.length("word") >= MIN_LETTERS - 1).where(likely)
    return [row["word"] for row in seen.select("word").mapInArrow(look, "word string").collect()]


def _with_evidence(rows: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``rows``, whose ``text`` is plain, with the column ``evidence``."""

    @F.pandas_udf("array<double>")
    def evidence(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        finder = Finder(lexicon)
        for column in texts:
            parts = text_arrays.slices(pa.array(column, pa.large_string(), from_pandas=True))
            yield pd.Series([row for _, _, data, at in parts for row in finder.evidence(data, at)], dtype=object)

    return rows.withColumn("evidence", evidence("text"))


def score_texts(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score``, from 0 to 1, of every row. A null text scores like an empty one.

    Other columns are not read.
    """
    rows = _with_evidence(docs.select("doc_id", _plain("text").alias("text")), model.lexicon)
    raw = sum((F.col("evidence")[i] * w for i, w in enumerate(model.weights[:-1])), F.lit(model.weights[-1]))
    return rows.select("doc_id", (1 / (1 + F.exp(-raw))).alias("score"))


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability that each document is toxic, and whether it counts as toxic; ``held_out`` marks
    the documents whose labels the model has not seen."""
    docs = read_documents(spark, data_dir)
    scored = score_texts(docs, fit(docs, read_table(spark, data_dir, "labels")))
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
