"""Invariants that hold on any capture, checked on the odd dataset."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from warbler.functions.text import tokens
from warbler.operators import retweets as R
from warbler.operators import text as X
from warbler.operators import tweets as W
from warbler.plans import tweet_queries as TQ
from warbler.sources.tables import read_capture


@pytest.fixture(scope="module")
def odd(data_root):
    return str(data_root / "odd")


def test_retweet_counts_sum_to_retweet_rows(spark, odd):
    rts = TQ.retweets(spark, odd).cache()
    n = rts.count()
    assert R.retweets_per_user(rts).agg(F.sum("retweet_count")).first()[0] == n
    assert R.retweets_per_tweet(rts).agg(F.sum("retweet_count")).first()[0] == n
    rts.unpersist()


def test_originals_and_retweets_partition_the_ten_column_table(spark, odd):
    ext = Counter(tuple(r) for r in TQ.ingest_tweets_ext(spark, odd).collect())
    originals = Counter(tuple(r) for r in TQ.original_tweets(spark, odd).collect())
    retweets = Counter(tuple(r) for r in TQ.retweets(spark, odd).collect())
    assert originals + retweets == ext


def test_rejected_and_kept_lines_account_for_every_row(spark, odd):
    total = read_capture(spark, odd).count()
    kept = TQ.ingest_tweets(spark, odd).count()
    rejected = TQ.rejected_lines(spark, odd).count()
    assert kept + rejected == total


def test_quality_report_invariants(spark, odd):
    rows = TQ.capture_quality_by_file(spark, odd).collect()
    for r in rows:
        assert r.valid_ext <= r.valid_tweets <= r.lines
        assert r.retweets <= r.valid_ext
        assert r.rejected == r.lines - r.valid_tweets
    assert sum(r.valid_tweets for r in rows) == TQ.ingest_tweets(spark, odd).count()


def test_bigram_occurrences_are_tokens_minus_one(spark, odd):
    originals = TQ.original_tweets(spark, odd)
    expected = originals.select(
        F.sum(F.greatest(F.size(tokens("text")) - 1, F.lit(0)))
    ).first()[0]
    counted = X.bigram_counts(originals).agg(F.sum("bigram_count")).first()[0]
    assert counted == expected


def test_repartitioning_the_input_changes_no_result(spark, odd):
    capture = read_capture(spark, odd)
    shuffled = capture.repartition(13, "line_no")

    def best(c):
        rts = W.retweets(W.ingest_tweets_ext(c))
        return {tuple(r) for r in R.most_retweeted(rts).collect()}

    assert best(capture) == best(shuffled)
    words_a = {tuple(r) for r in X.word_counts(capture.select("value")).collect()}
    words_b = {tuple(r) for r in X.word_counts(shuffled.select("value")).collect()}
    assert words_a == words_b


def test_word_occurrences_count_to_the_word_counts(spark, odd):
    from warbler.plans import text_queries as XQ

    occurrences = XQ.text_words(spark, odd).groupBy("word").count()
    assert {tuple(r) for r in occurrences.collect()} == {
        tuple(r) for r in XQ.word_counts(spark, odd).collect()
    }


def test_tweet_bigrams_count_to_the_bigram_counts(spark, odd):
    from warbler.plans import bigram_queries as BQ

    es = TQ.tweet_bigrams(spark, odd).where(F.col("language") == "es")
    assert {tuple(r) for r in es.groupBy("bigram").count().collect()} == {
        tuple(r) for r in BQ.bigram_counts(spark, odd, "es").collect()
    }
