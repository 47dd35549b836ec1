"""Tweet ingest and the row filters over tweet tables.

A capture line is parsed exactly once (``from_json`` inside ``inline``, so Catalyst
cannot copy the parse into pushed-down filters). The six-column ``tweets`` table and
the ten-column ``tweets_ext`` table are both derived from that one parse; they differ
in which fields must be valid and in whether the text is normalised.

Validity (both tables): the line is one JSON object whose ``id``, ``user.id`` and
``timestamp_ms`` are 64-bit integers (bare or quoted) and whose ``text``,
``user.name`` and ``lang`` are present and non-null. ``tweets_ext`` also needs an
integer ``user.followers_count``. Invalid lines are dropped without failing the job.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from warbler.functions.json import RAW_TWEET, as_long, parse_tweet
from warbler.functions.text import normalize

TWEET_COLUMNS = ("tweet_id", "text", "user_id", "user_name", "language", "timestamp_ms")

TWEET_EXT_COLUMNS = (
    "tweet_id",
    "text",
    "user_id",
    "user_name",
    "followers_count",
    "language",
    "is_retweet",
    "retweeted_user_id",
    "retweeted_tweet_id",
    "timestamp_ms",
)

# Fields a line must carry, non-null and well typed, to be a tweet of each table.
TWEET_REQUIRED = ("tweet_id", "text", "user_id", "user_name", "language", "timestamp_ms")
TWEET_EXT_REQUIRED = TWEET_REQUIRED + ("followers_count",)


def parse_lines(
    lines: DataFrame,
    keep: Iterable[str] = (),
    value: str = "value",
    schema: StructType = RAW_TWEET,
    extra: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Parse every line once into typed, still unvalidated tweet fields.

    Output: the ``keep`` columns, then ``tweet_id``, ``raw_text`` (as decoded),
    ``user_id``, ``user_name``, ``followers_count``, ``language``, ``timestamp_ms``,
    ``rt_tweet_id`` and ``rt_user_id``. A field that is missing, null or not a
    64-bit integer where one is needed is null. One output row per input row.
    ``schema`` may read more keys than ``RAW_TWEET``, for the ``extra`` columns to use.
    """
    keep = list(keep)
    parsed = lines.select(*keep, F.inline(F.array(parse_tweet(value, schema))))
    return parsed.select(
        *keep,
        as_long(F.col("id")).alias("tweet_id"),
        F.col("text").alias("raw_text"),
        as_long(F.col("user.id")).alias("user_id"),
        F.col("user.name").alias("user_name"),
        as_long(F.col("user.followers_count")).alias("followers_count"),
        F.col("lang").alias("language"),
        as_long(F.col("timestamp_ms")).alias("timestamp_ms"),
        as_long(F.col("retweeted_status.id")).alias("rt_tweet_id"),
        as_long(F.col("retweeted_status.user.id")).alias("rt_user_id"),
        *[column.alias(name) for name, column in (extra or {}).items()],
    )


def _all_present(names: Sequence[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(n).isNotNull() for n in names])


def is_valid_tweet() -> Column:
    """True when the parsed fields make a row of the six-column table."""
    return _all_present(
        ("tweet_id", "raw_text", "user_id", "user_name", "language", "timestamp_ms")
    )


def is_valid_tweet_ext() -> Column:
    """True when the parsed fields make a row of the ten-column table."""
    return is_valid_tweet() & F.col("followers_count").isNotNull()


def retweet_lineage(parsed: DataFrame) -> DataFrame:
    """Add ``is_retweet``, ``retweeted_user_id`` and ``retweeted_tweet_id``.

    A row is a retweet only when both the original's id and its author's id are
    integers; otherwise it is kept as an original with ``(false, 0, 0)``.
    """
    ok = F.col("rt_tweet_id").isNotNull() & F.col("rt_user_id").isNotNull()
    return (
        parsed.withColumn("is_retweet", ok)
        .withColumn("retweeted_user_id", F.when(ok, F.col("rt_user_id")).otherwise(F.lit(0)))
        .withColumn("retweeted_tweet_id", F.when(ok, F.col("rt_tweet_id")).otherwise(F.lit(0)))
    )


def tweets_from_parsed(parsed: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """The six-column table (text verbatim) from ``parse_lines`` output."""
    return parsed.where(is_valid_tweet()).select(
        *keep,
        "tweet_id",
        F.col("raw_text").alias("text"),
        "user_id",
        "user_name",
        "language",
        "timestamp_ms",
    )


def tweet_ext_columns() -> dict[str, Column]:
    """The ten columns of ``tweets_ext`` as expressions over ``retweet_lineage`` output."""
    return {
        "tweet_id": F.col("tweet_id"),
        "text": normalize("raw_text"),
        "user_id": F.col("user_id"),
        "user_name": F.col("user_name"),
        "followers_count": F.col("followers_count"),
        "language": F.col("language"),
        "is_retweet": F.col("is_retweet"),
        "retweeted_user_id": F.col("retweeted_user_id"),
        "retweeted_tweet_id": F.col("retweeted_tweet_id"),
        "timestamp_ms": F.col("timestamp_ms"),
    }


def tweets_ext_from_parsed(parsed: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """The ten-column table (text trimmed and lower-cased, with lineage)."""
    valid = retweet_lineage(parsed.where(is_valid_tweet_ext()))
    return valid.select(*keep, *[e.alias(n) for n, e in tweet_ext_columns().items()])


def ingest_tweets(lines: DataFrame, keep: Iterable[str] = (), value: str = "value") -> DataFrame:
    """Raw JSON lines to the validated six-column tweet table; text kept verbatim."""
    keep = list(keep)
    return tweets_from_parsed(parse_lines(lines, keep, value), keep)


def ingest_tweets_ext(
    lines: DataFrame, keep: Iterable[str] = (), value: str = "value"
) -> DataFrame:
    """Raw JSON lines to the ten-column table with follower count and retweet lineage."""
    keep = list(keep)
    return tweets_ext_from_parsed(parse_lines(lines, keep, value), keep)


def filter_language(df: DataFrame, language: str) -> DataFrame:
    """Rows whose language tag equals ``language`` exactly (case and spaces count)."""
    return df.where(F.col("language") == F.lit(language))


def original_tweets(tweets_ext: DataFrame) -> DataFrame:
    """Rows that are not retweets: originals, replies, quotes, hand-typed RT texts."""
    return tweets_ext.where(~F.col("is_retweet"))


def retweets(tweets_ext: DataFrame) -> DataFrame:
    """Rows that are retweets, of every language, self-retweets included."""
    return tweets_ext.where(F.col("is_retweet"))
