"""The retweet network: who is influential, how far tweets reach, and whose audiences overlap.

A link leads from a user who retweets to the author of the original. Repeated retweets of one
author by one user are one link, so neither redelivered lines nor eager fans weigh more. Every
step aggregates before its shuffle, since one author can have a large share of all links.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from warbler.operators.retweets import AUTHOR, TWEET
from warbler.sources.tables import written


def retweet_links(retweets: DataFrame) -> DataFrame:
    """Distinct ``(user_id, retweeted_user_id)`` of two different users."""
    return retweets.where(F.col("user_id") != F.col(AUTHOR)).select("user_id", AUTHOR).distinct()


def retweet_influence(retweets: DataFrame, damping: float = 0.85, tolerance: float = 1e-4) -> DataFrame:
    """``(user_id, retweeters, score)``: the PageRank of every user with a link.

    Users without outgoing links spread their score evenly over all users. That adds the same to
    everyone, so the scores are those of a walk that simply ends there, scaled to a sum of 1. The
    walk starts with weight 1 at every user. Each round passes on only what the last one moved,
    along the links, so users whose score is final drop out. In most retweet networks few
    authors retweet others, and rounds shrink fast.

    Rounds stop once all that later ones could move is below ``tolerance``. No score is
    smaller than its starting weight, so that bounds the relative error of each.
    """
    links = written(retweet_links(retweets), "retweet-links")
    out = links.groupBy("user_id").agg((damping / F.count(F.lit(1))).alias("share"))
    links = written(links.join(out, "user_id"), "shared-links")

    moved = links.groupBy(F.col(AUTHOR).alias("user_id")).agg(F.sum("share").alias("weight"))
    rounds = [written(moved, "moved-weights")]
    while (rounds[-1].agg(F.sum("weight")).first()[0] or 0) * damping / (1 - damping) > tolerance:
        passed = rounds[-1].join(links, "user_id").groupBy(F.col(AUTHOR).alias("user_id"))
        rounds.append(written(passed.agg(F.sum(F.col("weight") * F.col("share")).alias("weight")), "moved-weights"))

    none = F.lit(0.0).alias("weight")
    parts = [links.select("user_id", F.lit(0).alias("links"), none), links.select(AUTHOR, F.lit(1), none)]
    parts += [r.select("user_id", F.lit(0), "weight") for r in rounds]
    weights = reduce(DataFrame.union, parts)
    users = written(
        weights.groupBy("user_id").agg(F.sum("links").alias("retweeters"), (1 + F.sum("weight")).alias("weight")),
        "user-weights",
    )
    total = users.agg(F.sum("weight")).first()[0] or 1.0
    return users.select("user_id", "retweeters", (F.col("weight") / total).alias("score"))


def tweet_reach(retweets: DataFrame) -> DataFrame:
    """``(retweeted_tweet_id, retweeters, reach)``: distinct retweeters and their followers in sum.

    A user counts once for each tweet, with the most followers seen on its rows. The sum is a
    decimal, exact beyond 64 bits.
    """
    users = retweets.groupBy(TWEET, "user_id").agg(F.max("followers_count").alias("followers"))
    return users.groupBy(TWEET).agg(
        F.count(F.lit(1)).alias("retweeters"),
        F.sum(F.col("followers").cast("decimal(20,0)")).cast("decimal(38,0)").alias("reach"),
    )


def audience_overlap(retweets: DataFrame) -> DataFrame:
    """``(author_a, author_b, shared, overlap)`` for every two authors with a common retweeter.

    ``shared`` counts the users who retweeted both, and ``overlap`` divides it by those who retweeted
    either. The result itself has a row for every pair of authors that some user retweeted, so its
    size grows with the square of the number of authors a single user retweets.
    """
    audience = written(retweets.select("user_id", AUTHOR).distinct(), "audiences")
    sizes = audience.groupBy(AUTHOR).agg(F.count(F.lit(1)).alias("size"))
    left = audience.select("user_id", F.col(AUTHOR).alias("author_a"))
    right = audience.select("user_id", F.col(AUTHOR).alias("author_b"))
    pairs = left.join(right, "user_id").where("author_a < author_b")
    shared = pairs.groupBy("author_a", "author_b").agg(F.count(F.lit(1)).alias("shared"))
    for side in ("a", "b"):
        size = sizes.select(F.col(AUTHOR).alias(f"author_{side}"), F.col("size").alias(f"size_{side}"))
        shared = shared.join(size, f"author_{side}")
    overlap = F.col("shared") / (F.col("size_a") + F.col("size_b") - F.col("shared"))
    return shared.select("author_a", "author_b", "shared", overlap.alias("overlap"))
