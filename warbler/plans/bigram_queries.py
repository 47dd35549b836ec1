"""Bigram queries over the original (non-retweet) tweets of the capture."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from warbler.operators import approx as A
from warbler.operators import text as X
from warbler.operators import tweets as W
from warbler.plans import capture_sql as S
from warbler.plans.tweet_queries import original_tweets


def _language_originals(spark: SparkSession, data_dir: str, language: str) -> DataFrame:
    return W.filter_language(original_tweets(spark, data_dir), language).select("text")


def bigram_counts(spark: SparkSession, data_dir: str, language: str = "es") -> DataFrame:
    """Occurrences of every bigram in one language's original tweets."""
    return X.bigram_counts(_language_originals(spark, data_dir, language))


def top_bigrams(spark: SparkSession, data_dir: str, language: str = "es", k: int = 10) -> DataFrame:
    """The k most frequent bigrams of one language's original tweets."""
    return X.top_bigrams(bigram_counts(spark, data_dir, language), k)


def bigram_counts_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bigram occurrences of original tweets, per exact language tag."""
    return X.bigram_counts_by_language(
        original_tweets(spark, data_dir).select("language", "text")
    )


def top_bigrams_per_language(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k most frequent bigrams of every language tag, ranked."""
    return X.top_bigrams_per_language(bigram_counts_by_language(spark, data_dir), k)


def approx_top_bigrams(
    spark: SparkSession, data_dir: str, language: str = "es", k: int = 10, epsilon: float = 0.001
) -> DataFrame:
    """Estimated top-k bigrams of one language, each count within ``epsilon`` x occurrences."""
    occurrences = X.bigrams(_language_originals(spark, data_dir, language))
    return A.approx_top_counts(occurrences, "bigram", k, epsilon)


def top_bigrams_by_hour(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The most frequent bigrams of original tweets for each language and hour, to show trends."""
    return X.top_bigrams_by_hour(original_tweets(spark, data_dir), k)


def bigram_collocations(spark: SparkSession, data_dir: str, language: str = "es") -> DataFrame:
    """How strongly the words of each bigram of one language attract each other."""
    return X.bigram_collocations(bigram_counts(spark, data_dir, language))


# Equivalent DuckDB SQL stating what each query above returns; the tests compare.
_BIGRAMS = (S.PARSED, S.TWEETS_EXT, S.TOKENS, S.BIGRAMS)

BIGRAM_COUNTS_ES_SQL = S.with_ctes(
    *_BIGRAMS,
    body="""
SELECT bigram, count(*) AS bigram_count FROM bigrams WHERE language = 'es' GROUP BY bigram""",
)

TOP_BIGRAMS_ES_SQL = S.with_ctes(
    *_BIGRAMS,
    body="""
SELECT bigram, count(*) AS bigram_count FROM bigrams WHERE language = 'es'
GROUP BY bigram ORDER BY bigram_count DESC, bigram LIMIT 10""",
)

BIGRAM_COUNTS_BY_LANGUAGE_SQL = S.with_ctes(
    *_BIGRAMS,
    body="""
SELECT language, bigram, count(*) AS bigram_count FROM bigrams GROUP BY language, bigram""",
)

TOP_BIGRAMS_PER_LANGUAGE_SQL = S.with_ctes(
    *_BIGRAMS,
    body="""
SELECT language, rank::INTEGER AS rank, bigram, bigram_count FROM (
  SELECT language, bigram, count(*) AS bigram_count,
         row_number() OVER (PARTITION BY language ORDER BY count(*) DESC, bigram) AS rank
  FROM bigrams GROUP BY language, bigram
) WHERE rank <= 10""",
)

BIGRAM_COLLOCATIONS_ES_SQL = S.with_ctes(
    *_BIGRAMS,
    """
counted AS (
  SELECT bigram, count(*)::DOUBLE AS k, split_part(bigram, ' ', 1) AS x, split_part(bigram, ' ', 2) AS y
  FROM bigrams WHERE language = 'es' GROUP BY bigram
),
marginals AS (
  SELECT bigram, k, sum(k) OVER (PARTITION BY x) AS a, sum(k) OVER (PARTITION BY y) AS b,
         sum(k) OVER () AS n
  FROM counted
),
cells AS (
  SELECT bigram, k, a * b / n AS expected, unnest([
    {'o': k, 'e': a * b / n}, {'o': a - k, 'e': a * (n - b) / n},
    {'o': b - k, 'e': (n - a) * b / n}, {'o': n - a - b + k, 'e': (n - a) * (n - b) / n}]) AS cell
  FROM marginals
)""",
    body="""
SELECT bigram, k::BIGINT AS bigram_count, expected AS expected_count,
       round(CASE WHEN k < expected THEN -2 ELSE 2 END
             * sum(CASE WHEN cell.o > 0 THEN cell.o * ln(cell.o / cell.e) ELSE 0 END), 3) AS score
FROM cells GROUP BY bigram, k, expected""",
)
