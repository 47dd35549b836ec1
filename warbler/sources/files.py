"""Text-file sources and sinks.

* ``read_lines``: text files, one row per line, blank lines included; a path may
  be a file, a folder or a glob, and several paths may be given.
* ``write_tweets_json``: one compact JSON object per tweet with the export keys
  ``tweetId, text, userId, userName, language, timestampMs``.
* ``write_tuples``: unquoted tuple lines such as ``(word,count)``.

Every sink uses Spark's default save mode, so it refuses an existing folder
rather than overwriting it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warbler.functions.json import EXPORT_KEYS, export_json

# Partition key of per-language export folders.
LANGUAGE_FOLDER = "tag"

# Line templates of the tuple outputs.
WORD_COUNT_LINE = "(%s,%s)"
BIGRAM_LINE = "(%s,%s)"
MOST_RETWEETED_LINE = "(%s,(%s,%s))"


def read_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Lines of the given text files as a ``value`` column."""
    if isinstance(paths, str):
        paths = [paths]
    return spark.read.text(list(paths))


def write_tweets_json(
    tweets: DataFrame, path: str, html_safe: bool = False, folder_per_language: bool = False
) -> None:
    """Write six-column tweets as JSON lines under their export keys.

    With ``html_safe`` the lines are rendered with ``< > & = '`` and U+2028/U+2029
    escaped. With ``folder_per_language`` each language tag gets its own
    sub-folder ``tag=<language>``; every object still holds its ``language`` key.
    """
    folder = [F.col("language").alias(LANGUAGE_FOLDER)] if folder_per_language else []
    if html_safe:
        out = tweets.select(export_json(html=True).alias("value"), *folder)
    else:
        out = tweets.select(*[F.col(c).alias(k) for k, c in EXPORT_KEYS], *folder)
    if folder_per_language:
        # Each tag's rows meet in a few tasks first, so a folder gets a few files, not one a task.
        writer = out.hint("rebalance", LANGUAGE_FOLDER).write.partitionBy(LANGUAGE_FOLDER)
    else:
        writer = out.write
    if html_safe:
        writer.text(path)
    else:
        writer.json(path)


def format_tuples(df: DataFrame, template: str, columns: Sequence[str]) -> DataFrame:
    """Render each row as one text line through a ``printf`` template."""
    return df.select(F.format_string(template, *[F.col(c) for c in columns]).alias("value"))


def write_tuples(df: DataFrame, template: str, columns: Sequence[str], path: str) -> None:
    """Write each row as one unquoted tuple line; row order within a partition is kept."""
    format_tuples(df, template, columns).write.text(path)
