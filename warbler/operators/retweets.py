"""Retweet counting, authorship and the most-retweeted ranking.

All inputs are retweet rows of the ten-column table. A tweet's count is the
number of retweet rows naming its id, whatever author they name; an author's
total is the number naming that author. Dirty data may give one tweet id two
authors, and then both (tweet, author) pairs carry the tweet's full count.

Skew: one account can be the original author of a large share of all rows. Every
step therefore aggregates first: ``retweet_pairs`` collapses rows to one per
(tweet, author) with a partial aggregate in each map task, and everything after
it works on those pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from warbler.operators.ranking import global_position, top_k, top_k_per_group

TWEET = "retweeted_tweet_id"
AUTHOR = "retweeted_user_id"


def retweet_pairs(retweets: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """``(by..., retweeted_tweet_id, retweeted_user_id, n)``: retweet rows per pair."""
    return retweets.groupBy(*by, TWEET, AUTHOR).agg(F.count(F.lit(1)).alias("n"))


def retweets_per_user(retweets: DataFrame) -> DataFrame:
    """``(retweeted_user_id, retweet_count)`` over all retweet rows."""
    return retweets.groupBy(AUTHOR).agg(F.count(F.lit(1)).alias("retweet_count"))


def retweets_per_user_by_lateness(retweets: DataFrame, lateness_seconds: int) -> DataFrame:
    """``(retweeted_user_id, retweet_count, late_count)`` over retweet rows with ``received_at``.

    A row is late if it was received more than ``lateness_seconds`` after its own tweet
    time; ``retweet_count`` leaves late rows out. A row without receipt time is not late.
    """
    # As decimals, since a time as sent may be any 64-bit number.
    latest = (F.col("timestamp_ms").cast("decimal(20,0)") + lateness_seconds * 1000) * 1000
    late = F.coalesce(F.unix_micros("received_at") > latest, F.lit(False))
    return retweets.groupBy(AUTHOR).agg(
        F.count_if(~late).alias("retweet_count"), F.count_if(late).alias("late_count")
    )


def retweets_per_tweet(retweets: DataFrame) -> DataFrame:
    """``(retweeted_tweet_id, retweet_count)`` over all retweet rows."""
    return retweets.groupBy(TWEET).agg(F.count(F.lit(1)).alias("retweet_count"))


def tweet_authors(retweets: DataFrame) -> DataFrame:
    """Distinct ``(retweeted_tweet_id, retweeted_user_id)`` pairs."""
    return retweets.select(TWEET, AUTHOR).distinct()


def pairs_with_tweet_counts(pairs: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Add each pair's full tweet count (summed over all authors of the tweet).

    A window over the already aggregated pairs replaces a second scan and a join of
    tweet counts to authors.
    """
    w = Window.partitionBy(*by, TWEET)
    return pairs.select(*by, TWEET, AUTHOR, F.sum("n").over(w).alias("retweet_count"))


def best_tweet_per_user(counted: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """For every author, the tweet with the highest count; ties by smaller tweet id."""
    best = top_k_per_group(
        counted,
        1,
        group=[*by, AUTHOR],
        order=[F.desc("retweet_count"), F.asc(TWEET)],
    )
    return best.select(*by, AUTHOR, TWEET, "retweet_count")


def restrict_to_users(df: DataFrame, users: DataFrame, on: tuple[str, ...] = ()) -> DataFrame:
    """Keep rows whose author is in ``users``; the planner chooses the join by size."""
    keys = [*on, AUTHOR]
    return df.join(users.select(*keys), keys, "left_semi")


def top_retweeted_users(per_user: DataFrame, k: int = 10) -> DataFrame:
    """The k authors with the highest totals, ties by smaller id."""
    return top_k(per_user, k, [F.desc("retweet_count"), F.asc(AUTHOR)])


def rank_retweeted_tweets(per_tweet: DataFrame) -> DataFrame:
    """All retweeted tweets with their 1-based rank by count, then by id."""
    return global_position(per_tweet, [F.desc("retweet_count"), F.asc(TWEET)], "rank").select(
        TWEET, "retweet_count", "rank"
    )


def most_retweeted(retweets: DataFrame, k: int = 10) -> DataFrame:
    """For each of the k most retweeted authors, their most retweeted tweet and its count.

    One aggregate of the input feeds both branches: the author totals (for the
    top k) and the per-tweet window.
    """
    pairs = retweet_pairs(retweets)
    totals = pairs.groupBy(AUTHOR).agg(F.sum("n").alias("retweet_count"))
    top = top_retweeted_users(totals, k)
    return best_tweet_per_user(restrict_to_users(pairs_with_tweet_counts(pairs), top))


def most_retweeted_per_language(retweets: DataFrame, k: int = 10) -> DataFrame:
    """``most_retweeted`` applied separately within each language tag."""
    by = ("language",)
    pairs = retweet_pairs(retweets, by)
    totals = pairs.groupBy(*by, AUTHOR).agg(F.sum("n").alias("retweet_count"))
    top = top_k_per_group(
        totals, k, group=list(by), order=[F.desc("retweet_count"), F.asc(AUTHOR)]
    )
    counted = pairs_with_tweet_counts(pairs, by)
    chosen = restrict_to_users(counted, top, on=by)
    return best_tweet_per_user(chosen, by).select(
        "language", AUTHOR, TWEET, "retweet_count"
    )


def conflicting_tweet_authors(retweets: DataFrame) -> DataFrame:
    """Tweet ids that retweets attribute to two or more authors.

    ``authors`` lists the distinct author ids in ascending order; ``retweet_count``
    counts every retweet row naming the tweet.
    """
    pairs = retweet_pairs(retweets)
    return (
        pairs.groupBy(TWEET)
        .agg(
            F.count(F.lit(1)).alias("_authors"),
            F.array_sort(F.collect_list(AUTHOR)).alias("authors"),
            F.sum("n").alias("retweet_count"),
        )
        .where(F.col("_authors") >= 2)
        .select(TWEET, "authors", "retweet_count")
    )
