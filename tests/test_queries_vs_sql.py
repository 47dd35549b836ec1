"""Every query with an exact result equals its equivalent DuckDB SQL, row for row."""

from __future__ import annotations

import datetime
from collections import Counter

import duckdb
import pytest

from warbler.plans import bigram_queries as BQ
from warbler.plans import retweet_queries as RQ
from warbler.plans import store as ST
from warbler.plans import text_queries as XQ
from warbler.plans import tweet_queries as TQ

CASES = [
    (TQ.ingest_tweets, TQ.INGEST_TWEETS_SQL),
    (TQ.ingest_tweets_ext, TQ.INGEST_TWEETS_EXT_SQL),
    (TQ.rejected_lines, TQ.REJECTED_LINES_SQL),
    (TQ.capture_quality_by_file, TQ.CAPTURE_QUALITY_BY_FILE_SQL),
    (TQ.duplicate_tweet_ids, TQ.DUPLICATE_TWEET_IDS_SQL),
    (TQ.dedup_tweets_ext, TQ.DEDUP_TWEETS_EXT_SQL),
    (TQ.language_counts, TQ.LANGUAGE_COUNTS_SQL),
    (TQ.original_tweets, TQ.ORIGINAL_TWEETS_SQL),
    (TQ.retweets, TQ.RETWEETS_SQL),
    (TQ.language_filter, TQ.LANGUAGE_FILTER_ES_SQL),
    (TQ.requested_tweets, TQ.REQUESTED_TWEETS_SQL),
    (TQ.language_filter_html_safe, TQ.LANGUAGE_FILTER_HTML_SAFE_EN_SQL),
    (TQ.tweet_tokens, TQ.TWEET_TOKENS_SQL),
    (TQ.tweet_bigrams, TQ.TWEET_BIGRAMS_SQL),
    (BQ.bigram_counts, BQ.BIGRAM_COUNTS_ES_SQL),
    (BQ.top_bigrams, BQ.TOP_BIGRAMS_ES_SQL),
    (BQ.bigram_counts_by_language, BQ.BIGRAM_COUNTS_BY_LANGUAGE_SQL),
    (BQ.top_bigrams_per_language, BQ.TOP_BIGRAMS_PER_LANGUAGE_SQL),
    (RQ.retweets_per_user, RQ.RETWEETS_PER_USER_SQL),
    (RQ.retweets_per_user_late, RQ.RETWEETS_PER_USER_LATE_SQL),
    (RQ.retweets_per_tweet, RQ.RETWEETS_PER_TWEET_SQL),
    (RQ.tweet_authors, RQ.TWEET_AUTHORS_SQL),
    (RQ.attach_authors, RQ.ATTACH_AUTHORS_SQL),
    (RQ.best_tweet_per_user, RQ.BEST_TWEET_PER_USER_SQL),
    (RQ.top_retweeted_users, RQ.TOP_RETWEETED_USERS_SQL),
    (RQ.rank_retweeted_tweets, RQ.RANK_RETWEETED_TWEETS_SQL),
    (RQ.most_retweeted, RQ.MOST_RETWEETED_SQL),
    (RQ.most_retweeted_per_language, RQ.MOST_RETWEETED_PER_LANGUAGE_SQL),
    (RQ.most_retweeted_dedup, RQ.MOST_RETWEETED_DEDUP_SQL),
    (RQ.conflicting_tweet_authors, RQ.CONFLICTING_TWEET_AUTHORS_SQL),
    (XQ.word_counts, XQ.WORD_COUNTS_SQL),
    (XQ.word_count_per_file, XQ.WORD_COUNT_PER_FILE_SQL),
    (XQ.text_words, XQ.TEXT_WORDS_SQL),
    (XQ.vocabulary_size, XQ.VOCABULARY_SIZE_SQL),
    (XQ.top_words, XQ.TOP_WORDS_SQL),
    (XQ.repeated_lines, XQ.REPEATED_LINES_SQL),
    (TQ.purge_deleted_tweets, TQ.PURGE_DELETED_TWEETS_SQL),
    (TQ.hashtag_counts, TQ.HASHTAG_COUNTS_SQL),
    (RQ.tweet_reach, RQ.TWEET_REACH_SQL),
    (RQ.audience_overlap, RQ.AUDIENCE_OVERLAP_SQL),
    (TQ.user_directory, TQ.USER_DIRECTORY_SQL),
    (TQ.reply_threads, TQ.REPLY_THREADS_SQL),
    (XQ.distinctive_words, XQ.DISTINCTIVE_WORDS_SQL),
    (ST.tweet_store_merge, ST.TWEET_STORE_SQL),
]

DATASETS = ["sf0.001", "odd"]


def _norm(value):
    if isinstance(value, datetime.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, list):
        return tuple(_norm(v) for v in value)
    return value


def _bag(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


@pytest.fixture(scope="module", params=DATASETS)
def dataset(request, data_root):
    folder = data_root / request.param
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in ("tweet_capture", "text_lines", "lang_tags"):
        con.execute(
            f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder / (table + '.parquet')}')"
        )
    yield str(folder), con
    con.close()


@pytest.mark.parametrize("query, sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_query_equals_equivalent_sql(spark, dataset, query, sql):
    folder, con = dataset
    got = query(spark, folder)
    expected = _bag(con.execute(sql).fetchall())
    assert _bag(got.collect()) == expected
