"""Conversations, rebuilt from the tweets that reply to other tweets."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from warbler.functions.json import TWEET_WITH_PARENT, as_long
from warbler.operators import tweets as W
from warbler.operators.capture import CAPTURE_COLUMNS, first_received
from warbler.sources.tables import written


def tweets_with_parents(capture: DataFrame) -> DataFrame:
    """``(tweet_id, user_id, parent_id)`` of the first-received copy of every tweet.

    ``parent_id`` is the tweet that it replies to, or null.
    """
    extra = {"parent_id": as_long(F.col("in_reply_to_status_id"))}
    parsed = W.parse_lines(capture, keep=CAPTURE_COLUMNS, schema=TWEET_WITH_PARENT, extra=extra)
    tweets = parsed.where(W.is_valid_tweet_ext()).select("tweet_id", "user_id", "parent_id", *CAPTURE_COLUMNS)
    return first_received(tweets).select("tweet_id", "user_id", "parent_id")


def reply_roots(tweets: DataFrame) -> DataFrame:
    """``(tweet_id, user_id, root_id, steps)`` of every reply whose parents lead to a root.

    A root is a tweet that is no reply, or an id without a row. Each round doubles the distance
    that every reply looks ahead, so a conversation takes as many rounds as the logarithm of its
    depth. On a way to a root, every round brings the replies next to it home. Once a round brings
    nobody home, all that are left run in a loop; they have no root and no row here.
    """
    replies = written(tweets.where("parent_id is not null"), "replies")
    known = replies.select(F.col("tweet_id").alias("root_id"), F.lit(False).alias("home"))
    steps = replies.select("tweet_id", "user_id", F.col("parent_id").alias("root_id"), F.lit(1).cast("bigint").alias("steps"))
    steps = steps.join(known, "root_id", "left").withColumn("home", F.coalesce("home", F.lit(True)))
    steps = written(steps.select("tweet_id", "user_id", "root_id", "steps", "home"), "reply-steps")

    home = [steps.where("home")]
    away = steps.where("not home")
    while not away.isEmpty() and not home[-1].isEmpty():
        ahead = reduce(DataFrame.union, home, away).select(
            F.col("tweet_id").alias("root_id"),
            F.col("root_id").alias("next_id"),
            F.col("steps").alias("next_steps"),
            F.col("home").alias("next_home"),
        )
        moved = away.join(ahead, "root_id").select(
            "tweet_id",
            "user_id",
            F.col("next_id").alias("root_id"),
            (F.col("steps") + F.col("next_steps")).alias("steps"),
            F.col("next_home").alias("home"),
        )
        steps = written(moved, "reply-steps")
        home.append(steps.where("home"))
        away = steps.where("not home")
    return reduce(DataFrame.union, home).drop("home")


def reply_threads(tweets: DataFrame) -> DataFrame:
    """``(root_id, replies, depth, users)`` of every conversation.

    ``users`` counts those who replied and the root's author, if the root has a row. Rows are
    first counted for each user, so a conversation of many replies is spread over its users.
    """
    tweets = written(tweets, "tweets-with-parents")
    replies = reply_roots(tweets).select("root_id", "user_id", "steps", F.lit(1).alias("reply"))
    roots = tweets.where("parent_id is null").select(F.col("tweet_id").alias("root_id"), "user_id")
    roots = roots.join(replies.select("root_id").distinct(), "root_id", "left_semi")
    people = replies.union(roots.select("root_id", "user_id", F.lit(0), F.lit(0)))
    users = people.groupBy("root_id", "user_id").agg(F.sum("reply").alias("replies"), F.max("steps").alias("depth"))
    return users.groupBy("root_id").agg(
        F.sum("replies").alias("replies"), F.max("depth").alias("depth"), F.count(F.lit(1)).alias("users")
    )
