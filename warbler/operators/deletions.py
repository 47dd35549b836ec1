"""Delete notices of the stream, and tables without the tweets they name.

A notice is a capture line of its own, ``{"delete":{"status":{"id":...}}}``. It may arrive before
or after the tweet, and a retweet carries the deleted text along, so both are removed by id over the
whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from warbler.functions.json import as_long
from warbler.operators.retweets import TWEET

NOTICE = "delete struct<status:struct<id:string>>"


def deleted_tweet_ids(lines: DataFrame, value: str = "value") -> DataFrame:
    """Distinct ``deleted_id`` of all readable delete notices."""
    # A key may be written with escapes; other lines can't hold one and aren't parsed.
    possible = F.col(value).contains("delete") | F.col(value).contains("\\u")
    notices = lines.where(possible).select(F.inline(F.array(F.from_json(value, NOTICE))))
    ids = notices.select(as_long(F.col("delete.status.id")).alias("deleted_id"))
    return ids.where("deleted_id is not null").distinct()


def purge_deleted(tweets_ext: DataFrame, deleted: DataFrame) -> DataFrame:
    """The rows of a ten-column table without deleted tweets and their retweets.

    Every copy of a deleted tweet goes. Replies and quotes stay. Both checks are anti-joins by id
    whose large partitions can be split, so a viral tweet's retweets don't meet in one task.
    """
    kept = tweets_ext.join(deleted, F.col("tweet_id") == F.col("deleted_id"), "left_anti")
    original = F.when(F.col("is_retweet"), F.col(TWEET))
    return kept.join(deleted, original == F.col("deleted_id"), "left_anti")
