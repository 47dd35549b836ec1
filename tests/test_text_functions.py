"""Word splitting, normalising, tokens and bigrams on hand-made lines."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from warbler.functions import text as T


def _one(spark, expr, value):
    df = spark.createDataFrame([(value,)], "value string")
    return df.select(expr.alias("out")).first().out


@pytest.mark.parametrize(
    "line, expected",
    [
        ("The cat  the", ["the", "cat", "", "the"]),
        (" cat, ", ["", "cat,"]),
        ("", [""]),
        ("   ", []),
        ("a\tb \tCAT", ["a\tb", "cat"]),
        ("ÑU \t", ["ñu", ""]),
        ("x\r", ["x"]),
        ("  lead", ["", "", "lead"]),
    ],
)
def test_words_follow_single_space_split_then_trim_and_lower(spark, line, expected):
    assert _one(spark, T.words("value"), line) == expected


def _java_like_words(line: str) -> list[str]:
    """Brute force: split at each space, drop trailing empties, keep [""] for ""."""
    if line == "":
        return [""]
    pieces = line.split(" ")
    while pieces and pieces[-1] == "":
        pieces.pop()
    trimmed = "".join(chr(c) for c in range(0x21))
    return [p.strip(trimmed).lower() for p in pieces]


def test_words_match_brute_force_on_many_lines(spark):
    lines = ["", " ", "a", "a ", " a", "a  b", "\t", "\tA\t", "ÉCOLE été", "x\x00 y\x1f", "  ", "a b c  "]
    df = spark.createDataFrame([(line,) for line in lines], "value string")
    got = [r.out for r in df.select(T.words("value").alias("out")).collect()]
    assert got == [_java_like_words(line) for line in lines]


def test_normalize_strips_control_characters_and_lowercases(spark):
    assert _one(spark, T.normalize("value"), "\x00\t  HoLa Mundo\r\n") == "hola mundo"
    assert _one(spark, T.normalize("value"), "") == ""


# ASCII punctuation and the six ASCII white-space characters, nothing else.
_SEPARATORS = re.compile(r"[!-/:-@\[-`{-~ \t\n\x0b\f\r]+")


def _brute_tokens(text: str) -> list[str]:
    return [t for t in _SEPARATORS.split(text) if t]


@pytest.mark.parametrize(
    "text",
    [
        "¡hola mundo! hola mundo https://t.co/abc",
        "#final: hola\nmundo",
        "rock & roll's <3 a=b",
        "",
        "!!!",
        "one",
        "a_b@c'd",
        "¿qué? tal bien 😂",
        "x\x0by\x0cz",
        "no\u00a0break\u2003space",
    ],
)
def test_tokens_split_on_ascii_punctuation_and_space_only(spark, text):
    assert _one(spark, T.tokens("value"), text) == _brute_tokens(text)


def test_bigrams_pair_adjacent_tokens(spark):
    df = spark.createDataFrame(
        [("hola mundo hola mundo",), ("solo",), ("",), ("a b c",)], "value string"
    )
    got = [r.out for r in df.select(T.bigrams(T.tokens("value")).alias("out")).collect()]
    assert got == [
        ["hola mundo", "mundo hola", "hola mundo"],
        [],
        [],
        ["a b", "b c"],
    ]


def test_bigram_count_is_tokens_minus_one(spark):
    texts = ["a b c d", "x", "", "p, q; r"]
    df = spark.createDataFrame([(t,) for t in texts], "value string").select(
        F.size(T.tokens("value")).alias("n"), F.size(T.bigrams(T.tokens("value"))).alias("b")
    )
    for row in df.collect():
        assert row.b == max(row.n - 1, 0)


def test_random_strings_match_brute_force(spark):
    import random

    rng = random.Random(20270109)
    alphabet = list("ab ÉéñΣ¡¿😂\t\r\n\x0b\x00\x1f ,.;:!?#@_'\"-/\\()") + ["  ", "   "]
    texts = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 25))) for _ in range(600)]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, value string")
    rows = df.select(
        "i",
        T.words("value").alias("words"),
        T.tokens("value").alias("tokens"),
        T.bigrams(T.tokens("value")).alias("bigrams"),
    ).collect()
    for r in rows:
        text = texts[r.i]
        assert r.words == _java_like_words(text), repr(text)
        toks = _brute_tokens(text)
        assert r.tokens == toks, repr(text)
        assert r.bigrams == [f"{a} {b}" for a, b in zip(toks, toks[1:])], repr(text)
