"""Ingest, filters, bigrams and retweet ranking on a small hand-made capture."""

from __future__ import annotations

import json
from collections import Counter

import pytest
from pyspark.sql import functions as F
from sample_capture import LINES

from warbler.operators import retweets as R
from warbler.operators import text as X
from warbler.operators import tweets as W
from warbler.operators.ranking import global_position


@pytest.fixture(scope="module")
def lines(spark):
    return spark.createDataFrame([(line,) for line in LINES], "value string")


def test_six_column_ingest_keeps_lines_1_to_12(spark, lines):
    rows = W.ingest_tweets(lines).collect()
    assert [r.tweet_id for r in rows] == [995397243426541569, 2, 3, 4, 4, 6, 7, 8, 9, 10, 11, 12]
    first = rows[0]
    assert first.text == "¡Hola Mundo! hola mundo https://t.co/AbC"
    assert first.timestamp_ms == 1526150000001
    assert rows[1].text == " #Final: hola\nmundo "
    assert rows[1].user_id == 2


def test_ten_column_ingest_needs_followers_and_normalises(spark, lines):
    rows = W.ingest_tweets_ext(lines).collect()
    assert [r.tweet_id for r in rows] == [995397243426541569, 2, 3, 4, 4, 6, 7, 8, 10, 11, 12]
    assert rows[1].text == "#final: hola\nmundo"
    assert rows[1].followers_count == 0


def test_language_filter_is_exact(spark, lines):
    rows = W.filter_language(W.ingest_tweets(lines), "es").collect()
    assert [r.tweet_id for r in rows] == [995397243426541569, 2, 4, 4, 9, 10, 11]


def test_broken_retweet_status_makes_an_original(spark, lines):
    tweets = W.ingest_tweets_ext(lines)
    originals = W.original_tweets(tweets).collect()
    assert [r.tweet_id for r in originals] == [995397243426541569, 2, 3, 10, 11, 12]
    assert {(r.is_retweet, r.retweeted_user_id, r.retweeted_tweet_id) for r in originals} == {
        (False, 0, 0)
    }
    assert [r.tweet_id for r in W.retweets(tweets).collect()] == [4, 4, 6, 7, 8]


def test_spanish_bigram_counts(spark, lines):
    originals = W.filter_language(W.original_tweets(W.ingest_tweets_ext(lines)), "es")
    counts = {r.bigram: r.bigram_count for r in X.bigram_counts(originals).collect()}
    assert counts == {
        "hola mundo": 2,
        "co abc": 1,
        "final hola": 1,
        "https t": 1,
        "la canción": 1,
        "mundo hola": 1,
        "mundo https": 1,
        "t co": 1,
        "¡hola mundo": 1,
    }
    top = [(r.bigram, r.bigram_count) for r in X.top_bigrams(X.bigram_counts(originals)).collect()]
    assert top[0] == ("hola mundo", 2)
    assert [b for b, _ in top[1:]] == sorted(b for b in counts if b != "hola mundo")


def test_retweet_counts_authors_and_ranking(spark, lines):
    rts = W.retweets(W.ingest_tweets_ext(lines))
    assert {(r[0], r[1]) for r in R.retweets_per_user(rts).collect()} == {(10, 3), (20, 2)}
    assert {(r[0], r[1]) for r in R.retweets_per_tweet(rts).collect()} == {
        (100, 2),
        (101, 1),
        (200, 1),
        (201, 1),
    }
    assert {(r[0], r[1]) for r in R.tweet_authors(rts).collect()} == {
        (100, 10),
        (101, 10),
        (200, 20),
        (201, 20),
    }
    assert {tuple(r) for r in R.most_retweeted(rts).collect()} == {(10, 100, 2), (20, 200, 1)}


def _retweet_rows(spark, pairs):
    rows = [(tweet, author) for (author, tweet), n in pairs.items() for _ in range(n)]
    return spark.createDataFrame(rows, "retweeted_tweet_id bigint, retweeted_user_id bigint")


def test_top_ten_cut_and_ties(spark):
    pairs = {}
    for u in [*range(1, 11), 12]:
        pairs[(u, 10 * u + 1)] = 3
        pairs[(u, 10 * u + 2)] = 2
    pairs[(11, 111)] = 4
    got = {tuple(r) for r in R.most_retweeted(_retweet_rows(spark, pairs)).collect()}
    assert got == {(u, 10 * u + 1, 3) for u in range(1, 11)}


def test_one_tweet_two_authors_gives_both_the_full_count(spark):
    rts = _retweet_rows(spark, {(1, 7): 2, (2, 7): 1})
    assert {tuple(r) for r in R.most_retweeted(rts).collect()} == {(1, 7, 3), (2, 7, 3)}
    conflicts = R.conflicting_tweet_authors(rts).collect()
    assert [(r.retweeted_tweet_id, r.authors, r.retweet_count) for r in conflicts] == [
        (7, [1, 2], 3)
    ]


def test_no_retweets_gives_no_rows(spark):
    empty = spark.createDataFrame([], "retweeted_tweet_id bigint, retweeted_user_id bigint")
    assert R.most_retweeted(empty).collect() == []


def test_rank_is_consecutive_across_partitions(spark):
    rows = [(i, (i * 7919) % 13) for i in range(1, 400)]
    per_tweet = spark.createDataFrame(rows, "retweeted_tweet_id bigint, retweet_count bigint")
    ranked = R.rank_retweeted_tweets(per_tweet.repartition(7)).collect()
    expected = sorted(rows, key=lambda r: (-r[1], r[0]))
    got = sorted(ranked, key=lambda r: r.rank)
    assert [r.rank for r in got] == list(range(1, len(rows) + 1))
    assert [(r.retweeted_tweet_id, r.retweet_count) for r in got] == expected


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_positions_are_consecutive_over_many_rows(spark, reuse):
    rows = spark.range(300_000).withColumn("extra", F.sha2(F.col("id").cast("string").cast("binary"), 256))
    before = spark.conf.get("spark.sql.exchange.reuse")
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        ranked = global_position(rows, [F.xxhash64("id"), F.col("id")])
        seen = ranked.agg(F.countDistinct("rank"), F.min("rank"), F.max("rank")).first()
        assert tuple(seen) == (300_000, 1, 300_000)
    finally:
        spark.conf.set("spark.sql.exchange.reuse", before)


def test_top_bigrams_by_hour(spark):
    rows = [("es", 3_600_000, "uno dos"), ("es", 7_199_999, "uno dos"), ("es", 7_200_000, "uno dos tres"), ("ES", 0, "a b")]
    tweets = spark.createDataFrame(rows, "language string, timestamp_ms bigint, text string")
    got = X.top_bigrams_by_hour(tweets).withColumn("hour", F.unix_timestamp("hour_start") / 3600)
    assert {(r.language, r.hour, r["rank"], r.bigram_count) for r in got.collect()} == {
        ("es", 1, 1, 2), ("es", 2, 1, 1), ("es", 2, 2, 1), ("ES", 0, 1, 1)
    }


def test_best_tweet_per_user_matches_brute_force(spark):
    rows = [(t % 17, t % 5) for t in range(300)] + [(3, 9), (3, 9), (4, 9)]
    rts = spark.createDataFrame(rows, "retweeted_tweet_id bigint, retweeted_user_id bigint")
    counted = R.pairs_with_tweet_counts(R.retweet_pairs(rts))
    got = {tuple(r) for r in R.best_tweet_per_user(counted).collect()}
    tweet_count = Counter(t for t, _ in rows)
    by_author: dict[int, list[int]] = {}
    for t, a in set(rows):
        by_author.setdefault(a, []).append(t)
    expected = {
        (a, min(ts, key=lambda t: (-tweet_count[t], t)), 0) for a, ts in by_author.items()
    }
    expected = {(a, t, tweet_count[t]) for a, t, _ in expected}
    assert got == expected


# Made up for the test: odd but plausible capture lines, one per rule.
def _tweet(**fields) -> str:
    base = {
        "id": 1,
        "text": "x",
        "user": {"id": 1, "name": "n", "followers_count": 3},
        "lang": "es",
        "timestamp_ms": "5",
    }
    base.update(fields)
    return json.dumps(base, ensure_ascii=False)


ODD_CASES = [
    # (line, valid for the six-column table, valid for the ten-column table)
    (_tweet(id="9223372036854775807"), True, True),
    (_tweet(id="9223372036854775808"), False, False),
    (_tweet(id=-5), True, True),
    (_tweet(id=True), False, False),
    (_tweet(timestamp_ms=None), False, False),
    (_tweet(user={"id": 1, "name": "n", "followers_count": None}), True, False),
    (_tweet(user={"id": "1", "name": "n", "followers_count": "7"}), True, True),
    (_tweet(user="someone"), False, False),
    (_tweet(lang=None), False, False),
    (_tweet(text=""), True, True),
    (_tweet() + "\r", True, True),
    ("  " + _tweet() + "  ", True, True),
    (_tweet() + " trailing", True, True),
    ("\x00\x00", False, False),
    ("<html>503</html>", False, False),
]


@pytest.mark.parametrize("line, six, ten", ODD_CASES)
def test_odd_lines_follow_the_validity_rules(spark, line, six, ten):
    df = spark.createDataFrame([(line,)], "value string")
    assert W.ingest_tweets(df).count() == int(six)
    assert W.ingest_tweets_ext(df).count() == int(ten)


def test_escaped_text_is_decoded_and_ids_stay_exact(spark):
    line = '{"id":"2055730808508907520","text":"\\u00e9t\\u00e9 \\ud83d\\ude02","user":{"id":700000006543210007,"name":"n","followers_count":1},"lang":"ca","timestamp_ms":1778960495500}'
    row = W.ingest_tweets(spark.createDataFrame([(line,)], "value string")).first()
    assert row.tweet_id == 2055730808508907520
    assert row.user_id == 700000006543210007
    assert row.text == "été 😂"
    assert row.timestamp_ms == 1778960495500


@pytest.mark.parametrize(
    "status, lineage",
    [
        ({"id": "100", "user": {"id": "10"}}, (True, 10, 100)),
        ({"id": 100, "user": None}, (False, 0, 0)),
        ({"id": 100}, (False, 0, 0)),
        ({"id": "abc", "user": {"id": 10}}, (False, 0, 0)),
        ([1, 2], (False, 0, 0)),
        ({"id": 0, "user": {"id": 0}}, (True, 0, 0)),
    ],
)
def test_retweet_lineage_needs_both_ids(spark, status, lineage):
    df = spark.createDataFrame([(_tweet(retweeted_status=status),)], "value string")
    row = W.ingest_tweets_ext(df).first()
    assert (row.is_retweet, row.retweeted_user_id, row.retweeted_tweet_id) == lineage


# Made up for the test: malformed lines whose handling is a deliberate choice.
def test_lenient_json_is_rejected(spark):
    lines = [
        '{id:1,"text":"x","user":{"id":1,"name":"n","followers_count":3},"lang":"es","timestamp_ms":"5"}',
        '{"id":1,/* note */"text":"x","user":{"id":1,"name":"n","followers_count":3},"lang":"es","timestamp_ms":"5"}',
    ]
    df = spark.createDataFrame([(line,) for line in lines], "value string")
    assert W.ingest_tweets(df).count() == 0


def test_fractional_ids_are_rejected_and_padded_quoted_ids_accepted(spark):
    df = spark.createDataFrame(
        [(_tweet(id=1.5),), (_tweet(id="1.0"),), (_tweet(id=" 42 "),)], "value string"
    )
    assert [r.tweet_id for r in W.ingest_tweets(df).collect()] == [42]


def test_values_where_strings_belong_keep_their_json_text(spark):
    df = spark.createDataFrame(
        [(_tweet(text={"a": 1}),), (_tweet(user={"id": 1, "name": 1.50, "followers_count": 3}),)],
        "value string",
    )
    rows = W.ingest_tweets(df).collect()
    assert rows[0].text == '{"a":1}'
    assert rows[1].user_name == "1.5"


def test_lower_casing_uses_the_unicode_default_mapping(spark):
    df = spark.createDataFrame([(_tweet(text=" ΣΟΦΙΑΣ ÇA İ "),)], "value string")
    assert W.ingest_tweets_ext(df).first().text == "σοφιας ça i̇"
