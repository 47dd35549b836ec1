"""Retweet queries: counts per author and per tweet, authorship and rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warbler.operators import approx as A
from warbler.operators import influence as I
from warbler.operators import retweets as R
from warbler.operators import tweets as W
from warbler.plans import capture_sql as S
from warbler.plans.tweet_queries import dedup_tweets_ext, retweets
from warbler.sources.tables import read_capture


def _retweet_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return retweets(spark, data_dir).select("language", R.TWEET, R.AUTHOR)


def retweets_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retweet rows per original author."""
    return R.retweets_per_user(_retweet_keys(spark, data_dir))


def retweets_per_user_late(
    spark: SparkSession, data_dir: str, lateness_seconds: int = 300
) -> DataFrame:
    """Retweet rows per original author, with those received late counted apart."""
    tweets = W.ingest_tweets_ext(read_capture(spark, data_dir), keep=("received_at",))
    return R.retweets_per_user_by_lateness(W.retweets(tweets), lateness_seconds)


def retweets_per_tweet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retweet rows per original tweet."""
    return R.retweets_per_tweet(_retweet_keys(spark, data_dir))


def tweet_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (retweeted tweet, named author) pairs."""
    return R.tweet_authors(_retweet_keys(spark, data_dir))


def attach_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (tweet, author) pair with the tweet's full retweet count."""
    pairs = R.retweet_pairs(_retweet_keys(spark, data_dir))
    return R.pairs_with_tweet_counts(pairs)


def best_tweet_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every retweeted author, their most retweeted tweet and its count."""
    return R.best_tweet_per_user(attach_authors(spark, data_dir))


def top_retweeted_users(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k authors retweeted most in total."""
    return R.top_retweeted_users(retweets_per_user(spark, data_dir), k)


def rank_retweeted_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """All retweeted tweets ranked by count, then id."""
    return R.rank_retweeted_tweets(retweets_per_tweet(spark, data_dir))


def most_retweeted(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k most retweeted authors, each with their most retweeted tweet."""
    return R.most_retweeted(_retweet_keys(spark, data_dir), k)


def most_retweeted_per_language(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The most-retweeted ranking within each language tag."""
    return R.most_retweeted_per_language(_retweet_keys(spark, data_dir), k)


def most_retweeted_dedup(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The most-retweeted ranking over distinct retweets (redeliveries count once)."""
    distinct_retweets = W.retweets(dedup_tweets_ext(spark, data_dir))
    return R.most_retweeted(distinct_retweets.select(R.TWEET, R.AUTHOR), k)


def retweet_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user's PageRank in the retweet network."""
    return I.retweet_influence(retweets(spark, data_dir).select("user_id", R.AUTHOR))


def tweet_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every retweeted tweet, its distinct retweeters and the followers they passed it on to."""
    return I.tweet_reach(retweets(spark, data_dir).select(R.TWEET, "user_id", "followers_count"))


def audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the audiences of every two retweeted authors overlap."""
    return I.audience_overlap(retweets(spark, data_dir).select("user_id", R.AUTHOR))


def conflicting_tweet_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retweeted tweet ids attributed to two or more authors."""
    return R.conflicting_tweet_authors(_retweet_keys(spark, data_dir))


def approx_top_retweeted_users(
    spark: SparkSession, data_dir: str, k: int = 10, epsilon: float = 0.001
) -> DataFrame:
    """Estimated top-k authors by retweets, each count within ``epsilon`` x retweet rows."""
    top = A.approx_top_counts(_retweet_keys(spark, data_dir), R.AUTHOR, k, epsilon)
    return top.select(R.AUTHOR, F.col("estimated_count"))


# Equivalent DuckDB SQL stating what each query above returns; the tests compare.
_RETWEETS = (S.PARSED, S.TWEETS_EXT, S.RETWEETS)

RETWEETS_PER_USER_SQL = S.with_ctes(
    *_RETWEETS,
    body="""
SELECT retweeted_user_id, count(*) AS retweet_count FROM retweets GROUP BY retweeted_user_id""",
)

RETWEETS_PER_USER_LATE_SQL = S.with_ctes(
    *_RETWEETS,
    body="""
SELECT retweeted_user_id, count(*) FILTER (WHERE NOT late) AS retweet_count,
       count(*) FILTER (WHERE late) AS late_count
FROM (
  SELECT retweeted_user_id,
         epoch_us(received_at) > (timestamp_ms::HUGEINT + 300000) * 1000 AS late
  FROM retweets
) GROUP BY retweeted_user_id""",
)

RETWEETS_PER_TWEET_SQL = S.with_ctes(
    *_RETWEETS,
    body="""
SELECT retweeted_tweet_id, count(*) AS retweet_count FROM retweets GROUP BY retweeted_tweet_id""",
)

TWEET_AUTHORS_SQL = S.with_ctes(
    *_RETWEETS, body="SELECT DISTINCT retweeted_tweet_id, retweeted_user_id FROM retweets"
)

ATTACH_AUTHORS_SQL = S.with_ctes(
    *_RETWEETS,
    body="""
SELECT a.retweeted_tweet_id, a.retweeted_user_id, c.retweet_count
FROM (SELECT DISTINCT retweeted_tweet_id, retweeted_user_id FROM retweets) a
JOIN (SELECT retweeted_tweet_id, count(*) AS retweet_count
      FROM retweets GROUP BY retweeted_tweet_id) c USING (retweeted_tweet_id)""",
)

BEST_TWEET_PER_USER_SQL = S.with_ctes(
    *_RETWEETS,
    body="""
SELECT a.retweeted_user_id, a.retweeted_tweet_id, c.retweet_count
FROM (SELECT DISTINCT retweeted_tweet_id, retweeted_user_id FROM retweets) a
JOIN (SELECT retweeted_tweet_id, count(*) AS retweet_count
      FROM retweets GROUP BY retweeted_tweet_id) c USING (retweeted_tweet_id)
QUALIFY row_number() OVER (
  PARTITION BY a.retweeted_user_id ORDER BY c.retweet_count DESC, a.retweeted_tweet_id) = 1""",
)

TOP_RETWEETED_USERS_SQL = S.with_ctes(
    *_RETWEETS,
    body="""
SELECT retweeted_user_id, count(*) AS retweet_count FROM retweets
GROUP BY retweeted_user_id ORDER BY retweet_count DESC, retweeted_user_id LIMIT 10""",
)

RANK_RETWEETED_TWEETS_SQL = S.with_ctes(
    *_RETWEETS,
    body="""
SELECT retweeted_tweet_id, count(*) AS retweet_count,
       row_number() OVER (ORDER BY count(*) DESC, retweeted_tweet_id) AS rank
FROM retweets GROUP BY retweeted_tweet_id""",
)

MOST_RETWEETED_SQL = S.with_ctes(
    *_RETWEETS,
    "rt AS (SELECT retweeted_tweet_id, retweeted_user_id FROM retweets)",
    S.MOST_RETWEETED_CTES,
    body=S.MOST_RETWEETED_SELECT,
)

MOST_RETWEETED_DEDUP_SQL = S.with_ctes(
    S.PARSED,
    S.TWEETS_EXT,
    """
rt AS (
  SELECT retweeted_tweet_id, retweeted_user_id FROM (
    SELECT * FROM tweets_ext
    QUALIFY row_number() OVER (
      PARTITION BY tweet_id ORDER BY received_at, file_name, line_no) = 1
  ) WHERE is_retweet
)""",
    S.MOST_RETWEETED_CTES,
    body=S.MOST_RETWEETED_SELECT,
)

MOST_RETWEETED_PER_LANGUAGE_SQL = S.with_ctes(
    *_RETWEETS,
    """
totals AS (
  SELECT language, retweeted_user_id, count(*) AS total
  FROM retweets GROUP BY language, retweeted_user_id
),
top_users AS (
  SELECT language, retweeted_user_id FROM totals
  QUALIFY row_number() OVER (
    PARTITION BY language ORDER BY total DESC, retweeted_user_id) <= 10
),
tweet_counts AS (
  SELECT language, retweeted_tweet_id, count(*) AS retweet_count
  FROM retweets GROUP BY language, retweeted_tweet_id
),
pairs AS (SELECT DISTINCT language, retweeted_tweet_id, retweeted_user_id FROM retweets)""",
    body="""
SELECT p.language, p.retweeted_user_id, p.retweeted_tweet_id, c.retweet_count
FROM pairs p JOIN tweet_counts c USING (language, retweeted_tweet_id)
SEMI JOIN top_users t USING (language, retweeted_user_id)
QUALIFY row_number() OVER (
  PARTITION BY p.language, p.retweeted_user_id
  ORDER BY c.retweet_count DESC, p.retweeted_tweet_id) = 1""",
)

CONFLICTING_TWEET_AUTHORS_SQL = S.with_ctes(
    *_RETWEETS,
    body="""
SELECT retweeted_tweet_id, list_sort(list(DISTINCT retweeted_user_id)) AS authors,
       count(*) AS retweet_count
FROM retweets GROUP BY retweeted_tweet_id
HAVING count(DISTINCT retweeted_user_id) >= 2""",
)

TWEET_REACH_SQL = S.with_ctes(
    *_RETWEETS,
    body="""
SELECT retweeted_tweet_id, count(*) AS retweeters, sum(followers)::DECIMAL(38,0) AS reach
FROM (
  SELECT retweeted_tweet_id, user_id, max(followers_count) AS followers
  FROM retweets GROUP BY retweeted_tweet_id, user_id
) GROUP BY retweeted_tweet_id""",
)

AUDIENCE_OVERLAP_SQL = S.with_ctes(
    *_RETWEETS,
    "audience AS (SELECT DISTINCT user_id, retweeted_user_id AS author FROM retweets)",
    "sizes AS (SELECT author, count(*) AS size FROM audience GROUP BY author)",
    body="""
SELECT p.author_a, p.author_b, p.shared, p.shared / (a.size + b.size - p.shared) AS overlap
FROM (
  SELECT a.author AS author_a, b.author AS author_b, count(*) AS shared
  FROM audience a JOIN audience b USING (user_id) WHERE a.author < b.author GROUP BY ALL
) p JOIN sizes a ON a.author = p.author_a JOIN sizes b ON b.author = p.author_b""",
)

RETWEET_DELAYS_SQL = S.with_ctes(
    *_RETWEETS,
    body="""
SELECT DISTINCT r.tweet_id, r.retweeted_tweet_id, r.timestamp_ms - o.timestamp_ms AS delay_ms
FROM retweets r JOIN tweets_ext o ON o.tweet_id = r.retweeted_tweet_id AND NOT o.is_retweet
WHERE r.received_at BETWEEN o.received_at - INTERVAL 24 HOURS AND o.received_at + INTERVAL 24 HOURS""",
)
