"""Shared building blocks of the equivalent DuckDB SQL for the queries.

The equivalent SQL restates each query's result in another engine (DuckDB over
the same Parquet tables, registered as views named ``tweet_capture``,
``text_lines`` and ``lang_tags``), so the tests can compare the Spark plans with
an independent formulation. It shares no parsing code with the Spark side: JSON is
read with DuckDB's ``json_*`` functions and text is split with RE2 patterns.
"""

from __future__ import annotations

# Capture lines with the tweet fields a JSON object line carries; any other line
# is read as an empty object, so all its fields are null.
PARSED = r"""
parsed AS (
  SELECT file_name, line_no, received_at, value,
    TRY_CAST(json_extract_string(obj, '$.id') AS BIGINT) AS tweet_id,
    json_extract_string(obj, '$.text') AS raw_text,
    TRY_CAST(json_extract_string(obj, '$.user.id') AS BIGINT) AS user_id,
    json_extract_string(obj, '$.user.name') AS user_name,
    TRY_CAST(json_extract_string(obj, '$.user.followers_count') AS BIGINT) AS followers_count,
    json_extract_string(obj, '$.lang') AS language,
    TRY_CAST(json_extract_string(obj, '$.timestamp_ms') AS BIGINT) AS timestamp_ms,
    TRY_CAST(json_extract_string(obj, '$.retweeted_status.id') AS BIGINT) AS rt_tweet_id,
    TRY_CAST(json_extract_string(obj, '$.retweeted_status.user.id') AS BIGINT) AS rt_user_id
  FROM (
    SELECT *,
      coalesce(
        CASE WHEN json_valid(value)
             THEN CASE WHEN json_type(value) = 'OBJECT' THEN value END END,
        '{}') AS obj
    FROM tweet_capture
  )
)"""

VALID_TWEET = (
    "(tweet_id IS NOT NULL AND raw_text IS NOT NULL AND user_id IS NOT NULL"
    " AND user_name IS NOT NULL AND language IS NOT NULL AND timestamp_ms IS NOT NULL)"
)

VALID_TWEET_EXT = f"({VALID_TWEET} AND followers_count IS NOT NULL)"

# Trim characters U+0000..U+0020 from both ends, then lower-case.
NORMALIZE = r"lower(regexp_replace({0}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'))"

TWEETS = f"""
tweets AS (
  SELECT file_name, line_no, received_at, tweet_id, raw_text AS text, user_id, user_name,
         language, timestamp_ms
  FROM parsed WHERE {VALID_TWEET}
)"""

TWEETS_EXT = f"""
tweets_ext AS (
  SELECT file_name, line_no, received_at, tweet_id, {NORMALIZE.format('raw_text')} AS text,
         user_id, user_name, followers_count, language,
         (rt_tweet_id IS NOT NULL AND rt_user_id IS NOT NULL) AS is_retweet,
         CASE WHEN rt_tweet_id IS NOT NULL AND rt_user_id IS NOT NULL
              THEN rt_user_id ELSE 0 END AS retweeted_user_id,
         CASE WHEN rt_tweet_id IS NOT NULL AND rt_user_id IS NOT NULL
              THEN rt_tweet_id ELSE 0 END AS retweeted_tweet_id,
         timestamp_ms
  FROM parsed WHERE {VALID_TWEET_EXT}
)"""

# Tokens of every ten-column tweet: split at runs of ASCII punctuation/space.
TOKENS = r"""
tokens AS (
  SELECT tweet_id, language, is_retweet,
         list_filter(regexp_split_to_array(text, '[[:punct:][:space:]]+'), lambda x: x <> '')
           AS tokens
  FROM tweets_ext
)"""

# Every bigram occurrence of the original tweets, with its 1-based position.
BIGRAMS = """
bigrams AS (
  SELECT tweet_id, language, i AS position, tokens[i] || ' ' || tokens[i + 1] AS bigram
  FROM (
    SELECT tweet_id, language, tokens, unnest(range(1, len(tokens))) AS i
    FROM tokens WHERE NOT is_retweet
  )
)"""

# Every normalised word occurrence of the text corpus, with its 1-based position.
WORDS = f"""
pieces AS (
  SELECT file_name, line_no,
         CASE WHEN value = '' THEN ['']
              WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(value, ' '), ' ') END AS pieces
  FROM text_lines
),
words AS (
  SELECT file_name, line_no, position, {NORMALIZE.format('piece')} AS word
  FROM (
    SELECT file_name, line_no, unnest(pieces) AS piece,
           generate_subscripts(pieces, 1) AS position
    FROM pieces
  )
)"""

RETWEETS = """
retweets AS (SELECT * FROM tweets_ext WHERE is_retweet)"""

# Most-retweeted ranking over an ``rt`` relation of (retweeted_tweet_id, retweeted_user_id):
# the CTEs, then the final select.
MOST_RETWEETED_CTES = """
totals AS (
  SELECT retweeted_user_id, count(*) AS total FROM rt GROUP BY retweeted_user_id
),
top_users AS (
  SELECT retweeted_user_id FROM totals ORDER BY total DESC, retweeted_user_id LIMIT 10
),
tweet_counts AS (
  SELECT retweeted_tweet_id, count(*) AS retweet_count FROM rt GROUP BY retweeted_tweet_id
),
pairs AS (SELECT DISTINCT retweeted_tweet_id, retweeted_user_id FROM rt)"""

MOST_RETWEETED_SELECT = """
SELECT retweeted_user_id, retweeted_tweet_id, retweet_count
FROM pairs JOIN tweet_counts USING (retweeted_tweet_id)
WHERE retweeted_user_id IN (SELECT retweeted_user_id FROM top_users)
QUALIFY row_number() OVER (
  PARTITION BY retweeted_user_id ORDER BY retweet_count DESC, retweeted_tweet_id) = 1"""


def with_ctes(*ctes: str, body: str) -> str:
    """``WITH <ctes> <body>`` as one statement."""
    return "WITH " + ",".join(ctes) + "\n" + body
