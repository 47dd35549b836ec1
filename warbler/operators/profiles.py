"""The latest profile of every user that the capture shows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from warbler.functions.json import TWEET_WITH_PROFILES, as_long
from warbler.operators import tweets as W
from warbler.operators.capture import CAPTURE_COLUMNS
from warbler.operators.ranking import top_k_per_group

PROFILE_COLUMNS = ("user_id", "user_name", "screen_name", "followers_count")


def shown_profiles(capture: DataFrame) -> DataFrame:
    """Every profile on a valid line, with ``timestamp_ms``, the line's place and ``own``.

    A line shows the user who tweeted (``own``) and, if it is a retweet, the original's author.
    """
    extra = {"author": F.col("user"), "original_author": F.col("retweeted_status.user")}
    parsed = W.parse_lines(capture, keep=CAPTURE_COLUMNS, schema=TWEET_WITH_PROFILES, extra=extra)
    valid = W.retweet_lineage(parsed.where(W.is_valid_tweet_ext()))
    own = F.struct(F.col("author").alias("profile"), F.lit(True).alias("own"))
    other = F.struct(F.col("original_author").alias("profile"), F.lit(False).alias("own"))
    shown = F.when(F.col("is_retweet"), F.array(own, other)).otherwise(F.array(own))
    return valid.select(*CAPTURE_COLUMNS, "timestamp_ms", F.inline(shown)).select(
        as_long(F.col("profile.id")).alias("user_id"),
        F.col("profile.name").alias("user_name"),
        F.col("profile.screen_name").alias("screen_name"),
        as_long(F.col("profile.followers_count")).alias("followers_count"),
        "timestamp_ms",
        *CAPTURE_COLUMNS,
        "own",
    )


def user_directory(capture: DataFrame) -> DataFrame:
    """One row for each user: the profile on the line with the latest tweet time.

    Ties go to the line received last, then to the greater file name and line number, then to the
    user's own tweet. Values that the latest profile lacks are null, never taken from an older one.
    """
    latest = [F.desc(name) for name in ("timestamp_ms", "received_at", "file_name", "line_no", "own")]
    return top_k_per_group(shown_profiles(capture), 1, group=["user_id"], order=latest).select(*PROFILE_COLUMNS)
