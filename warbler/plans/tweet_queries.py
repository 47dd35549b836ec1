"""Tweet-table queries over a data folder holding ``tweet_capture`` and ``lang_tags``.

Each function takes ``(spark, data_dir, ...)`` and returns a lazy DataFrame; nothing
runs until the caller writes or collects it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warbler.functions.json import export_json
from warbler.operators import capture as C
from warbler.operators import conversations
from warbler.operators import deletions as D
from warbler.operators import profiles
from warbler.operators import text as X
from warbler.operators import topics
from warbler.operators import tweets as W
from warbler.plans import capture_sql as S
from warbler.sources.tables import read_capture, read_lang_tags, written


def ingest_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The validated six-column tweet table; text verbatim, invalid lines dropped."""
    return W.ingest_tweets(read_capture(spark, data_dir))


def ingest_tweets_ext(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten-column tweet table: follower count, normalised text, retweet lineage."""
    return W.ingest_tweets_ext(read_capture(spark, data_dir))


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every capture line the six-column ingest drops, with its file and line number."""
    return C.rejected_lines(read_capture(spark, data_dir))


def capture_quality_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per capture file: line, tweet, retweet and rejected counts and receipt range."""
    return C.capture_quality_by_file(read_capture(spark, data_dir))


def duplicate_tweet_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tweet ids on more than one valid line, with copies and receipt range."""
    return C.duplicate_tweet_ids(read_capture(spark, data_dir))


def dedup_tweets_ext(spark: SparkSession, data_dir: str) -> DataFrame:
    """One ten-column row per tweet id, from the first-received copy."""
    return C.dedup_tweets_ext(read_capture(spark, data_dir))


def language_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid tweets per exact language tag, with the tag's name where known."""
    return C.language_counts(
        ingest_tweets(spark, data_dir), read_lang_tags(spark, data_dir)
    )


def purge_deleted_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten-column table, written without the tweets that delete notices name and their retweets."""
    deleted = D.deleted_tweet_ids(read_capture(spark, data_dir))
    return written(D.purge_deleted(ingest_tweets_ext(spark, data_dir), deleted), "purged-tweets")


def hashtag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct tweets and users behind every hashtag of each language's original tweets."""
    return topics.hashtag_counts(topics.tweet_hashtags(read_capture(spark, data_dir)))


def user_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Everyone seen in the capture with their latest profile, to read rankings of user ids."""
    return profiles.user_directory(read_capture(spark, data_dir))


def reply_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversations in the capture: how long, how deep and how widely shared each one is."""
    return conversations.reply_threads(conversations.tweets_with_parents(read_capture(spark, data_dir)))


def original_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-column tweets that are not retweets, every language."""
    return W.original_tweets(ingest_tweets_ext(spark, data_dir))


def retweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-column tweets that are retweets, every language."""
    return W.retweets(ingest_tweets_ext(spark, data_dir))


def language_filter(spark: SparkSession, data_dir: str, language: str = "es") -> DataFrame:
    """Every valid tweet of one exact language tag, retweets and repeats included."""
    return W.filter_language(ingest_tweets(spark, data_dir), language)


def requested_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid tweets of every language tag marked ``requested`` in ``lang_tags``.

    One pass over the capture; the requested tags are a semi-join, so the tag list
    is never collected to the driver.
    """
    tags = (
        read_lang_tags(spark, data_dir)
        .where(F.col("requested"))
        .select(F.col("lang").alias("language"))
    )
    return ingest_tweets(spark, data_dir).join(tags, "language", "left_semi").select(
        *W.TWEET_COLUMNS
    )


def language_filter_html_safe(
    spark: SparkSession, data_dir: str, language: str = "en"
) -> DataFrame:
    """One language's tweets rendered as exact, HTML-safe JSON text lines."""
    return language_filter(spark, data_dir, language).select(
        export_json(html=True).alias("json")
    )


def tweet_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """The word tokens of every ten-column tweet, in order."""
    return X.tweet_tokens(ingest_tweets_ext(spark, data_dir))


def tweet_bigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every bigram occurrence of the original tweets with tweet, language and position."""
    return X.tweet_bigrams(original_tweets(spark, data_dir))


# Equivalent DuckDB SQL stating what each query above returns; the tests compare.
_TWEETS = (S.PARSED, S.TWEETS)
_TWEETS_EXT = (S.PARSED, S.TWEETS_EXT)
_SIX = "tweet_id, text, user_id, user_name, language, timestamp_ms"
_TEN = (
    "tweet_id, text, user_id, user_name, followers_count, language, is_retweet,"
    " retweeted_user_id, retweeted_tweet_id, timestamp_ms"
)

INGEST_TWEETS_SQL = S.with_ctes(*_TWEETS, body=f"SELECT {_SIX} FROM tweets")

INGEST_TWEETS_EXT_SQL = S.with_ctes(*_TWEETS_EXT, body=f"SELECT {_TEN} FROM tweets_ext")

REJECTED_LINES_SQL = S.with_ctes(
    S.PARSED, body=f"SELECT file_name, line_no, value FROM parsed WHERE NOT {S.VALID_TWEET}"
)

CAPTURE_QUALITY_BY_FILE_SQL = S.with_ctes(
    S.PARSED,
    body=f"""
SELECT file_name, count(*) AS lines,
       count(*) FILTER (WHERE {S.VALID_TWEET}) AS valid_tweets,
       count(*) FILTER (WHERE {S.VALID_TWEET_EXT}) AS valid_ext,
       count(*) FILTER (WHERE {S.VALID_TWEET_EXT}
                        AND rt_tweet_id IS NOT NULL AND rt_user_id IS NOT NULL) AS retweets,
       count(*) - count(*) FILTER (WHERE {S.VALID_TWEET}) AS rejected,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM parsed GROUP BY file_name""",
)

DUPLICATE_TWEET_IDS_SQL = S.with_ctes(
    *_TWEETS,
    body="""
SELECT tweet_id, count(*) AS copies, min(received_at) AS first_received,
       max(received_at) AS last_received
FROM tweets GROUP BY tweet_id HAVING count(*) >= 2""",
)

DEDUP_TWEETS_EXT_SQL = S.with_ctes(
    *_TWEETS_EXT,
    body=f"""
SELECT {_TEN} FROM tweets_ext
QUALIFY row_number() OVER (
  PARTITION BY tweet_id ORDER BY received_at, file_name, line_no) = 1""",
)

LANGUAGE_COUNTS_SQL = S.with_ctes(
    *_TWEETS,
    body="""
SELECT c.language, c.tweet_count, t.lang_name
FROM (SELECT language, count(*) AS tweet_count FROM tweets GROUP BY language) c
LEFT JOIN lang_tags t ON t.lang = c.language""",
)

ORIGINAL_TWEETS_SQL = S.with_ctes(
    *_TWEETS_EXT, body=f"SELECT {_TEN} FROM tweets_ext WHERE NOT is_retweet"
)

RETWEETS_SQL = S.with_ctes(*_TWEETS_EXT, body=f"SELECT {_TEN} FROM tweets_ext WHERE is_retweet")

LANGUAGE_FILTER_ES_SQL = S.with_ctes(
    *_TWEETS, body=f"SELECT {_SIX} FROM tweets WHERE language = 'es'"
)

REQUESTED_TWEETS_SQL = S.with_ctes(
    *_TWEETS,
    body=f"""
SELECT {_SIX} FROM tweets
WHERE language IN (SELECT lang FROM lang_tags WHERE requested)""",
)

TWEET_TOKENS_SQL = S.with_ctes(
    *_TWEETS_EXT, S.TOKENS, body="SELECT tweet_id, language, tokens FROM tokens"
)

TWEET_BIGRAMS_SQL = S.with_ctes(
    *_TWEETS_EXT,
    S.TOKENS,
    S.BIGRAMS,
    body="SELECT tweet_id, language, position::INTEGER AS position, bigram FROM bigrams",
)


def _json_string_sql(column: str) -> str:
    """DuckDB expression writing ``column`` as an HTML-safe JSON string body.

    Backslash and quote get a backslash; line feed, carriage return, tab,
    backspace and form feed their short escapes; every other character below
    U+0020 and ``< > & = '`` U+2028 U+2029 a ``\\u`` escape in lower-case hex.
    """
    short = {"\\": "\\\\", '"': '\\"', "\n": "\\n", "\r": "\\r", "\t": "\\t", "\b": "\\b", "\f": "\\f"}
    escaped = [*short] + [chr(c) for c in range(0x20) if chr(c) not in short]
    escaped += ["<", ">", "&", "=", "'", "\u2028", "\u2029"]
    expr = column
    for ch in escaped:
        escape = short.get(ch, f"\\u{ord(ch):04x}")
        expr = f"replace({expr}, chr({ord(ch)}), '{escape}')"
    return expr


LANGUAGE_FILTER_HTML_SAFE_EN_SQL = S.with_ctes(
    *_TWEETS,
    body=f"""
SELECT '{{"tweetId":' || tweet_id || ',"text":"' || {_json_string_sql('text')}
       || '","userId":' || user_id || ',"userName":"' || {_json_string_sql('user_name')}
       || '","language":"' || {_json_string_sql('language')}
       || '","timestampMs":' || timestamp_ms || '}}' AS json
FROM tweets WHERE language = 'en'""",
)

_OBJECT = "CASE WHEN json_valid(value) THEN CASE WHEN json_type(value) = 'OBJECT' THEN value END END"

PURGE_DELETED_TWEETS_SQL = S.with_ctes(
    S.PARSED,
    S.TWEETS_EXT,
    f"""
deleted AS (
  SELECT TRY_CAST(json_extract_string({_OBJECT}, '$.delete.status.id') AS BIGINT) AS id
  FROM tweet_capture
)""",
    body="""
SELECT tweet_id, text, user_id, user_name, followers_count, language, is_retweet,
       retweeted_user_id, retweeted_tweet_id, timestamp_ms
FROM tweets_ext
WHERE tweet_id NOT IN (SELECT id FROM deleted WHERE id IS NOT NULL)
  AND NOT (is_retweet AND retweeted_tweet_id IN (SELECT id FROM deleted WHERE id IS NOT NULL))""",
)

HASHTAG_COUNTS_SQL = S.with_ctes(
    S.PARSED,
    f"""
hashtags AS (
  SELECT language, tweet_id, user_id,
         lower(unnest(json_extract_string({_OBJECT}, '$.entities.hashtags[*].text'))) AS hashtag
  FROM parsed
  WHERE {S.VALID_TWEET_EXT} AND (rt_tweet_id IS NULL OR rt_user_id IS NULL)
)""",
    body="""
SELECT language, hashtag, count(DISTINCT tweet_id) AS tweets, count(DISTINCT user_id) AS users
FROM hashtags WHERE hashtag IS NOT NULL GROUP BY language, hashtag""",
)

USER_DIRECTORY_SQL = S.with_ctes(
    S.PARSED,
    body=f"""
SELECT user_id, user_name, screen_name, followers_count
FROM (
  SELECT user_id, user_name, json_extract_string(value, '$.user.screen_name') AS screen_name,
         followers_count, timestamp_ms, received_at, file_name, line_no, true AS own
  FROM parsed WHERE {S.VALID_TWEET_EXT}
  UNION ALL
  SELECT rt_user_id, json_extract_string(value, '$.retweeted_status.user.name'),
         json_extract_string(value, '$.retweeted_status.user.screen_name'),
         TRY_CAST(json_extract_string(value, '$.retweeted_status.user.followers_count') AS BIGINT),
         timestamp_ms, received_at, file_name, line_no, false
  FROM parsed WHERE {S.VALID_TWEET_EXT} AND rt_tweet_id IS NOT NULL AND rt_user_id IS NOT NULL
)
QUALIFY row_number() OVER (PARTITION BY user_id
  ORDER BY timestamp_ms DESC, received_at DESC, file_name DESC, line_no DESC, own DESC) = 1""",
)

# Walks from the roots down, so replies in a loop are never reached.
REPLY_THREADS_SQL = S.with_ctes(
    S.PARSED,
    f"""
kept AS (
  SELECT tweet_id, user_id,
         TRY_CAST(json_extract_string(value, '$.in_reply_to_status_id') AS BIGINT) AS parent_id
  FROM parsed WHERE {S.VALID_TWEET_EXT}
  QUALIFY row_number() OVER (PARTITION BY tweet_id ORDER BY received_at, file_name, line_no) = 1
),
replies AS (SELECT * FROM kept WHERE parent_id IS NOT NULL)""",
    body="""
SELECT root_id, count(*) FILTER (depth > 0) AS replies, max(depth) AS depth,
       count(DISTINCT user_id) AS users
FROM (
  WITH RECURSIVE below AS (
    SELECT parent_id AS root_id, tweet_id, user_id, 1::BIGINT AS depth
    FROM replies WHERE parent_id NOT IN (SELECT tweet_id FROM replies)
    UNION ALL
    SELECT root_id, r.tweet_id, r.user_id, depth + 1
    FROM below b JOIN replies r ON r.parent_id = b.tweet_id
  )
  SELECT root_id, user_id, depth FROM below
  UNION ALL
  SELECT tweet_id, user_id, 0 FROM kept WHERE tweet_id IN (SELECT root_id FROM below)
)
GROUP BY root_id""",
)
