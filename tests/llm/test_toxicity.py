"""Misspelt terms against brute force, and toxicity scores of made-up texts.

All texts and their insults are invented for the tests.
"""

from __future__ import annotations

import random

import numpy as np
import pytest

from warbler.llm import toxicity
from warbler.llm.misspellings import Lexicon

SCHEMA = "doc_id bigint, text string, source string, score string, evidence string, toxic string"
INSULTS = ["blockhead", "nitwit", "dunce", "scoundrel"]


def _one_edit(word: str, letters: str) -> set[str]:
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    less = {a + b[1:] for a, b in cuts if b}
    more = {a + c + b for a, b in cuts for c in letters}
    other = {a + c + b[1:] for a, b in cuts if b for c in letters}
    swapped = {a + b[1] + b[0] + b[2:] for a, b in cuts if len(b) > 1}
    return less | more | other | swapped | {word}


def test_misspellings_equal_brute_force():
    rng = random.Random(8)
    terms = {"".join(rng.choices("abcé", k=rng.randint(5, 7))) for _ in range(40)}
    lexicon = Lexicon(dict.fromkeys(terms, 1.0), {})
    reach = {term: _one_edit(term, "abcéd") for term in terms}
    asked = {w for words in reach.values() for w in words} | {"".join(rng.choices("abcé", k=6)) for _ in range(300)}
    for word in asked:
        assert set(lexicon.near(word)) == {term for term in terms if word in reach[term]}, word


def test_weights_of_words_stems_and_exempt_words():
    lexicon = Lexicon({"moron": 2.0, "bad": 1.0}, {"lowei": 3.0}, exempt=["oron"])
    words = {"moron": 2.0, "m0ron": 1.0, "omron": 1.0, "oron": 0.0, "bad": 1.0, "bed": 0.0, "loweich": 3.0, "lowei": 0.0, "": 0.0}
    assert {word: lexicon.weight(word) for word in words} == words


def _evidence(*texts: str) -> np.ndarray:
    finder = toxicity.Finder(Lexicon(dict.fromkeys(INSULTS, 2.0), {}))
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    return finder.evidence(data, np.cumsum([0, *[len(t.encode()) for t in texts]]))


def test_context_separates_quotation_from_abuse():
    plain, quoted, reported, addressed, misspelt, none, empty = _evidence(
        "what a dunce that was",
        'a sign with "dunce" on it',
        "the word dunce is old",
        "you are a dunce",
        "what a nitwti that was",
        'said "nothing" of the kind',
        "",
    )[:, 0]
    assert plain == 2 and misspelt == 1 and none == empty == 0
    assert quoted < reported < plain < addressed


def test_marks_and_words_of_other_texts_do_not_count():
    alone = _evidence('"', "dunce", '"you', "nitwit")
    assert alone[:, 0].tolist() == [0, 2, 0, 2]


@pytest.fixture(scope="module")
def corpus() -> tuple[list[tuple], list[tuple]]:
    rng = random.Random(2)
    words = ["".join(rng.choices("aeioulmnrst", k=rng.randint(2, 8))) for _ in range(400)]
    docs, labels = [], []
    for i in range(600):
        text = rng.choices(words, k=rng.randint(1, 60))
        toxic = i % 5 == 0
        if toxic:
            for _ in range(2):
                text.insert(rng.randrange(len(text) + 1), rng.choice([*INSULTS, "krumpf" + rng.choice(["en", "ig", "er", "ung"])]))
        docs.append((i, " ".join(text).capitalize() + ".", None, None, None, None))
        labels.append((i, int(toxic)))
    copied = "entirely harmless prose of which very many copies exist here"
    docs += [(1000 + i, copied, "s", "x", "y", "z") for i in range(300)]
    labels += [(1000 + i, int(i % 2)) for i in range(300)] + [(2000, None), (None, 1), (3, None), (3, 0)]
    docs += [(2000, None, "", "", "", ""), (2001, "", "", "", "", ""), (None, "x", "", "", "", "")]
    docs += [(2002, "x " * 200_000 + "dunce nitwit blockhead", "", "", "", ""), docs[5], docs[5]]
    return docs, labels


def test_scores_separate_held_out_texts(spark, corpus):
    docs = spark.createDataFrame(corpus[0], SCHEMA).repartition(4)
    labels = spark.createDataFrame(corpus[1], "doc_id bigint, toxic int")
    model = toxicity.fit(docs.where("doc_id < 1000 or doc_id >= 2000 or doc_id is null"), labels)
    assert set(INSULTS) <= set(model.lexicon.words) and set(model.lexicon.stems) == {"krumpf"}
    scored = toxicity.score_texts(docs, model).withColumn("held_out", toxicity.held_out()).collect()
    assert len(scored) == len(corpus[0])
    assert all(0 <= row["score"] <= 1 for row in scored)
    truth = {i: toxic for i, toxic in corpus[1] if i is not None and i < 600 and toxic is not None}
    unseen = [(row["score"] >= toxicity.THRESHOLD, truth[row["doc_id"]] == 1) for row in scored if row["held_out"] and row["doc_id"] in truth]
    assert len(unseen) > 100 and all(found == toxic for found, toxic in unseen)
    by_id = {row["doc_id"]: row["score"] for row in scored}
    assert by_id[2000] == by_id[2001] < toxicity.THRESHOLD


def test_copied_passages_teach_no_terms(spark, corpus):
    docs = spark.createDataFrame(corpus[0], SCHEMA)
    labels = spark.createDataFrame([(i, int(i >= 1000 or (toxic or 0))) for i, toxic in corpus[1] if i is not None], "doc_id bigint, toxic int")
    model = toxicity.fit(docs, labels)
    assert not {"harmless", "prose", "copies"} & set(model.lexicon.words)


@pytest.mark.parametrize("labels, score", [([], 0.5), ([(1, None)], 0.5), ([(i, 0) for i in range(9)], 1e-6)])
def test_without_two_kinds_of_labels(spark, labels, score):
    docs = spark.createDataFrame([(i, f"text {i}", "", "", "", "") for i in range(9)], SCHEMA)
    model = toxicity.fit(docs, spark.createDataFrame(labels, "doc_id bigint, toxic int"))
    assert {round(row["score"], 9) for row in toxicity.score_texts(docs, model).collect()} == {score}


def test_slices_agree_with_single_texts():
    texts = ["what a dunce", "x" * 10, "you nitwit", "", 'the "dunce" said'] * 3
    single = np.concatenate([_evidence(text) for text in texts])
    assert np.allclose(_evidence(*texts), single)
