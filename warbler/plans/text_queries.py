"""Plain-text corpus queries over ``text_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warbler.functions.text import words
from warbler.operators import approx as A
from warbler.operators import text as X
from warbler.plans import capture_sql as S
from warbler.sources.tables import read_text_lines


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count of every normalised word, the empty word included."""
    return X.word_counts(read_text_lines(spark, data_dir).select("value"))


def word_count_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count of every normalised word within each corpus file, to compare books."""
    rows = read_text_lines(spark, data_dir).select("file_name", F.explode(words("value")).alias("word"))
    return rows.groupBy("file_name", "word").agg(F.count(F.lit(1)).alias("word_count"))


def distinctive_words(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k words that most set each file apart from the others, to tell what a book is about."""
    return X.distinctive_words(word_count_per_file(spark, data_dir), k)


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, such as banners and licence notes, that recur across files."""
    return X.repeated_lines(read_text_lines(spark, data_dir))


def text_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every word occurrence with its file, line and position."""
    return X.text_words(read_text_lines(spark, data_dir))


def vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct words and word occurrences of the corpus."""
    return X.vocabulary_size(word_counts(spark, data_dir))


def top_words(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k most frequent words."""
    return X.top_words(word_counts(spark, data_dir), k)


def approx_vocabulary_size(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct words (HyperLogLog++, relative std. deviation ``rsd``)."""
    occurrences = read_text_lines(spark, data_dir).select(F.explode(words("value")).alias("word"))
    return A.approx_distinct(occurrences, "word", "distinct_words", rsd)


# Equivalent DuckDB SQL stating what each query above returns; the tests compare.
WORD_COUNTS_SQL = S.with_ctes(
    S.WORDS, body="SELECT word, count(*) AS word_count FROM words GROUP BY word"
)

WORD_COUNT_PER_FILE_SQL = S.with_ctes(
    S.WORDS,
    body="SELECT file_name, word, count(*) AS word_count FROM words GROUP BY file_name, word",
)

TEXT_WORDS_SQL = S.with_ctes(
    S.WORDS, body="SELECT file_name, line_no, position::INTEGER AS position, word FROM words"
)

VOCABULARY_SIZE_SQL = S.with_ctes(
    S.WORDS,
    body="SELECT count(DISTINCT word) AS distinct_words, count(*) AS total_words FROM words",
)

TOP_WORDS_SQL = S.with_ctes(
    S.WORDS,
    body="""
SELECT word, count(*) AS word_count FROM words
GROUP BY word ORDER BY word_count DESC, word LIMIT 10""",
)

REPEATED_LINES_SQL = f"""
SELECT line, count(DISTINCT file_name) AS files, count(*) AS occurrences
FROM (SELECT file_name, {S.NORMALIZE.format('value')} AS line FROM text_lines)
WHERE line <> '' GROUP BY line HAVING count(DISTINCT file_name) >= 2"""

DISTINCTIVE_WORDS_SQL = S.with_ctes(
    S.WORDS,
    """
counts AS (SELECT file_name, word, count(*) AS word_count FROM words GROUP BY file_name, word),
scores AS (
  SELECT file_name, word, word_count,
         round(word_count * ln((SELECT count(DISTINCT file_name) FROM counts)
                               / count(*) OVER (PARTITION BY word)), 6) AS score
  FROM counts
)""",
    body="""
SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY score DESC, word)::INTEGER AS rank,
       word, word_count, score
FROM scores QUALIFY rank <= 10""",
)
