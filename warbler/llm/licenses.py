"""License scan: blocks of words that hold most of a license notice, and phrases that name a license.

This is an exact set-similarity join of all blocks of consecutive words with a few templates. Notices
are often wrapped, so blocks run across line breaks. The words of the templates are ordered by their
frequency in the corpus. A block can hold the wanted share of a template only if it has one of the
template's rarest words, so only words near those are compared. Texts never move.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warbler.llm import text_arrays
from warbler.llm.tables import read_documents

#: Usual notices of common licenses, by label.
TEMPLATES = {
    "apache": [
        "Licensed under the Apache License, Version 2.0",
        "You may not use this file except in compliance with the License",
    ],
    "bsd": ["Redistribution and use in source and binary forms, with or without modification, are permitted"],
    "cc-by-nc": ["Licensed under CC BY-NC 4.0"],
    "cc-by-sa": ["Licensed under the Creative Commons Attribution-ShareAlike License"],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3",
        "You can redistribute it and/or modify it under the terms of the GNU General Public License",
    ],
    "mit": [
        "Released under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    ],
    "mpl": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
    "proprietary": [
        "All rights reserved",
        "All rights reserved. No part of this publication may be reproduced without permission",
    ],
}

#: Words that tell licenses with like notices apart. If a template has one of its label's, a block
#: needs one too.
NAMES = {
    "apache": "apache",
    "cc-by-nc": "nc noncommercial",
    "cc-by-sa": "sa sharealike",
    "gpl": "gnu gpl general",
    "mit": "mit",
    "mpl": "mozilla mpl",
}

#: Phrases that name a license wherever their words stand side by side.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

CONTAINMENT = 0.8
#: A block has this many times the words of its template, to leave room for others in between.
BLOCK_LENGTH = 2

#: Bytes between words: ASCII other than letters and digits.
_IS_WORD = np.ones(256, bool)
_IS_WORD[:128] = [chr(c).isalnum() for c in range(128)]

RESULT = (
    "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, "
    "labels string, score double, notices array<struct<line:long, label:string, containment:double>>"
)


def _words(texts: pa.Array) -> Iterator[tuple]:
    for first, end, data, at in text_arrays.slices(texts):
        is_word = _IS_WORD[data]
        starts = text_arrays.word_starts(is_word, at)
        yield first, end, data, at, starts, text_arrays.hashes_at(data, is_word, starts)


class _Vocabulary:
    """Numbers the words of the templates and phrases."""

    def __init__(self, texts: Sequence[str]) -> None:
        self.of_text = [next(_words(pa.array([text])))[-1] for text in texts]
        self.hashes = np.unique(np.concatenate(self.of_text))

    def number(self, words: np.ndarray) -> np.ndarray:
        """The number of each word; -1 for words that are not in the vocabulary."""
        at = np.minimum(np.searchsorted(self.hashes, words), len(self.hashes) - 1)
        return np.where(self.hashes[at] == words, at, -1)


class _Template(NamedTuple):
    """A notice: its distinct words, rarest first, how many of them a block needs, the words of a
    block, and the words that name the license if one is needed."""

    label: str
    words: np.ndarray
    needed: int
    reach: int
    names: np.ndarray | None


def _frequencies(docs: DataFrame, vocabulary: _Vocabulary) -> np.ndarray:
    """How often each word of the vocabulary occurs in all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(vocabulary.hashes) + 1, np.int64)
        for batch in batches:
            for *_, words in _words(batch["text"]):
                total += np.bincount(vocabulary.number(words) + 1, minlength=len(total))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total) - 1)), pa.array(total[1:])], ["word", "n"])

    counted = docs.select(F.col("text").cast("string")).mapInArrow(count, "word long, n long")
    found = dict(counted.groupBy("word").agg(F.sum("n")).collect())
    return np.array([found.get(i, 0) for i in range(len(vocabulary.hashes))])


def scan_licenses(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    containment: float = CONTAINMENT,
    names: Mapping[str, str] = NAMES,
) -> DataFrame:
    """License labels of every text.

    Words are runs of letters, digits and non-ASCII characters, in lower case. ``n_base`` counts the
    places of phrases, ``first_word`` and ``last_word`` are the smallest and largest start, and
    ``base_labels`` their labels. ``notices`` lists the blocks that hold at least the share
    ``containment`` of a template's distinct words, by the line where they begin; ``labels`` has the
    labels of both. ``score`` is 1 if a phrase occurs, else the largest share found in a listed block. Texts that are null, empty or
    without a find have empty labels, null places and score 0. Only ``doc_id`` and ``text`` are read.
    """
    named = [(label, text) for label, texts in templates.items() for text in texts]
    vocabulary = _Vocabulary([text for _, text in named] + list(phrases) + list(names.values()))
    rank = np.argsort(np.argsort(_frequencies(docs, vocabulary), kind="stable"))
    sets = [np.unique(vocabulary.number(words)) for words in vocabulary.of_text[: len(named)]]
    sets = [words[np.argsort(rank[words])] for words in sets]
    sequences = [vocabulary.number(words) for words in vocabulary.of_text[len(named) : len(named) + len(phrases)]]
    labels = list(phrases.values())
    naming = dict(zip(names, map(vocabulary.number, vocabulary.of_text[len(named) + len(phrases) :]), strict=True))
    wanted = [
        _Template(
            label,
            words,
            math.ceil(containment * len(words) - 1e-9),
            BLOCK_LENGTH * len(vocabulary.of_text[i]),
            naming[label] if label in naming and np.isin(naming[label], words).any() else None,
        )
        for i, ((label, _), words) in enumerate(zip(named, sets, strict=True))
    ]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, at, starts, words in _words(batch["text"]):
                numbers, ends = vocabulary.number(words), np.searchsorted(starts, at)
                places = sorted(
                    (int(i), label)
                    for sequence, label in zip(sequences, labels, strict=True)
                    for i in _runs(numbers, sequence)
                    if np.searchsorted(ends, i, "right") == np.searchsorted(ends, i + len(sequence) - 1, "right")
                )
                notices = _notices(data, at, starts, ends, numbers, wanted, len(vocabulary.hashes))
                rows = [[] for _ in range(end - first)]
                for i, label in places:
                    text = int(np.searchsorted(ends, i, "right")) - 1
                    rows[text].append((i - int(ends[text]), label))
                yield pa.RecordBatch.from_pylist(
                    [
                        _row(doc_id, n, found, notices.get(i, []))
                        for i, (doc_id, n, found) in enumerate(
                            zip(batch["doc_id"][first:end].to_pylist(), np.diff(ends).tolist(), rows, strict=True)
                        )
                    ],
                    _ARROW_RESULT,
                )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(scan, RESULT)


_NOTICE = pa.struct([("line", pa.int64()), ("label", pa.string()), ("containment", pa.float64())])
_ARROW_RESULT = pa.schema(
    [
        *[(name, pa.int64()) for name in ("doc_id", "n_words", "n_base", "first_word", "last_word")],
        ("base_labels", pa.string()),
        ("labels", pa.string()),
        ("score", pa.float64()),
        ("notices", pa.list_(_NOTICE)),
    ]
)


def _row(doc_id: int | None, n_words: int, places: list[tuple[int, str]], notices: list[dict]) -> dict:
    base = {label for _, label in places}
    return {
        "doc_id": doc_id,
        "n_words": n_words,
        "n_base": len(places),
        "first_word": min((i for i, _ in places), default=None),
        "last_word": max((i for i, _ in places), default=None),
        "base_labels": ",".join(sorted(base)),
        "labels": ",".join(sorted(base | {x["label"] for x in notices})),
        "score": 1.0 if places else max((x["containment"] for x in notices), default=0.0),
        "notices": notices,
    }


def _runs(numbers: np.ndarray, sequence: np.ndarray) -> np.ndarray:
    """Where the words of ``sequence`` stand side by side."""
    at = np.flatnonzero(numbers == sequence[0])
    for i, word in enumerate(sequence[1:].tolist(), 1):
        at = at[at + i < len(numbers)]
        at = at[numbers[at + i] == word]
    return at


def _notices(
    data: np.ndarray,
    at: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    numbers: np.ndarray,
    templates: list[_Template],
    n_words: int,
) -> dict[int, list[dict]]:
    """The blocks of each text that hold enough of a template."""
    breaks = np.flatnonzero(data == ord("\n"))
    known = np.flatnonzero(numbers >= 0)
    found: dict[int, list[dict]] = {}
    for label, words, needed, reach, names in templates:
        order = np.full(n_words, -1)
        order[words] = np.arange(len(words))
        word = order[numbers[known]]
        place, word = known[word >= 0], word[word >= 0]
        # A block with enough words has one of the rarest, so all its words are near one of those.
        rare = place[word <= len(words) - needed]
        near = np.searchsorted(rare, place - reach, "right") < np.searchsorted(rare, place + reach)
        place, word = place[near], word[near]
        if len(place) < needed:
            continue
        text = np.searchsorted(ends, place, "right") - 1
        # A word counts in the blocks that begin after the same word before it, up to the word itself.
        by_word = np.argsort(word, kind="stable")
        same = word[by_word[1:]] == word[by_word[:-1]]
        before = np.full(len(place), -1)
        before[by_word[1:][same]] = place[by_word[:-1][same]]
        first = np.searchsorted(place, np.maximum(np.maximum(before, place - reach), ends[text] - 1), "right")
        steps = np.bincount(first, minlength=len(place) + 1)
        steps[1:] -= 1
        held = np.cumsum(steps)[:-1]
        stop = np.searchsorted(place, np.minimum(place + reach, ends[text + 1]))
        enough = held >= needed
        if names is not None:
            named = known[np.isin(numbers[known], names)]
            enough &= np.searchsorted(named, place) < np.searchsorted(named, np.minimum(place + reach, ends[text + 1]))
        enough = np.flatnonzero(enough)
        done = -1
        for i in enough.tolist():
            if i <= done:
                continue
            # Of the blocks that begin inside this one, the first with most words counts.
            last = i + int(np.unique(word[i : stop[i]], return_index=True)[1].max())
            inside = enough[(enough >= i) & (enough <= last) & (text[enough] == text[i])]
            best = int(inside[np.argmax(held[inside])])
            done = best + int(np.unique(word[best : stop[best]], return_index=True)[1].max())
            start = done - int(np.unique(word[best : done + 1][::-1], return_index=True)[1].max())
            line = np.searchsorted(breaks, starts[place[start]]) - np.searchsorted(breaks, at[text[i]])
            found.setdefault(int(text[i]), []).append(
                {"line": int(line), "label": label, "containment": int(held[best]) / len(words)}
            )
    return found


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices of all documents."""
    return scan_licenses(read_documents(spark, data_dir))
