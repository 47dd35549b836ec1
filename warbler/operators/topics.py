"""Hashtags as the platform marks them in ``entities``, never read from a tweet's text."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from warbler.functions.json import TWEET_WITH_HASHTAGS
from warbler.operators import tweets as W


def tweet_hashtags(lines: DataFrame) -> DataFrame:
    """``(tweet_id, user_id, language, hashtag)`` for every hashtag of the original tweets.

    Hashtags are lower-cased; accents count. Elements without a text give no row.
    """
    parsed = W.parse_lines(lines, schema=TWEET_WITH_HASHTAGS, extra={"hashtags": F.col("entities.hashtags.text")})
    tweets = W.original_tweets(W.retweet_lineage(parsed.where(W.is_valid_tweet_ext())))
    tags = tweets.select("tweet_id", "user_id", "language", F.explode("hashtags").alias("hashtag"))
    return tags.where("hashtag is not null").withColumn("hashtag", F.lower("hashtag"))


def hashtag_counts(hashtags: DataFrame) -> DataFrame:
    """``(language, hashtag, tweets, users)``: distinct tweets and users of every hashtag.

    Each use is kept once. One user of each tweet (nearly always the only one) stands for the tweet,
    so counting per user gives both numbers at once, and a frequent hashtag is first counted within
    its users.
    """
    topic = ["language", "hashtag"]
    uses = hashtags.select(*topic, "tweet_id", "user_id").distinct()
    one = F.min("user_id").over(Window.partitionBy(*topic, "tweet_id")) == F.col("user_id")
    users = uses.withColumn("one", one).groupBy(*topic, "user_id").agg(F.count_if("one").alias("tweets"))
    return users.groupBy(*topic).agg(F.sum("tweets").alias("tweets"), F.count(F.lit(1)).alias("users"))
