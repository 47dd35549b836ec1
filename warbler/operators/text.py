"""Word and bigram operators over text columns.

Words (plain text): split at single spaces with Java ``String.split`` semantics,
then trim characters at or below U+0020 and lower-case each piece; the empty word
is a word like any other.

Bigram tokens (tweets): split the normalised text at runs of ASCII punctuation or
white space, drop empty pieces, and pair each token with the next one. Pairs never
cross two tweets; repeated pairs and repeated lines are counted again.

All counts are ``groupBy().count()``: a partial aggregate runs in every map task
before the shuffle, so a very frequent word or bigram (``"de la"``, the empty word)
costs one row per task on the wire, not one per occurrence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from warbler.functions import text as T
from warbler.operators.ranking import top_k, top_k_per_group
from warbler.sources.tables import written


def text_words(lines: DataFrame, column: str = "value") -> DataFrame:
    """Every normalised word occurrence with its file, line and 1-based position."""
    return lines.select(
        "file_name",
        "line_no",
        F.posexplode(T.words(column)).alias("position", "word"),
    ).withColumn("position", (F.col("position") + 1).cast("int"))


def word_counts(lines: DataFrame, column: str = "value") -> DataFrame:
    """``(word, word_count)`` for every distinct normalised word, the empty word included."""
    return (
        lines.select(F.explode(T.words(column)).alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("word_count"))
    )


def vocabulary_size(counts: DataFrame) -> DataFrame:
    """One row: the number of distinct words and of word occurrences (0 and 0 if empty)."""
    return counts.agg(
        F.count(F.lit(1)).alias("distinct_words"),
        F.coalesce(F.sum("word_count"), F.lit(0)).cast("bigint").alias("total_words"),
    )


def top_words(counts: DataFrame, k: int = 10) -> DataFrame:
    """The k most frequent words, ties by word in code-point order."""
    return top_k(counts, k, [F.desc("word_count"), F.asc("word")])


def tweet_tokens(tweets_ext: DataFrame) -> DataFrame:
    """``(tweet_id, language, tokens)`` for every row of a ten-column tweet table."""
    return tweets_ext.select("tweet_id", "language", T.tokens("text").alias("tokens"))


def tweet_bigrams(tweets: DataFrame) -> DataFrame:
    """Every bigram occurrence with its tweet, language and 1-based position."""
    return tweets.select(
        "tweet_id",
        "language",
        F.posexplode(T.bigrams(T.tokens("text"))).alias("position", "bigram"),
    ).withColumn("position", (F.col("position") + 1).cast("int"))


def bigrams(tweets: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per bigram occurrence of the ``text`` column (plus the ``keep`` columns)."""
    return tweets.select(*keep, F.explode(T.bigrams(T.tokens("text"))).alias("bigram"))


def bigram_counts(tweets: DataFrame) -> DataFrame:
    """``(bigram, bigram_count)``: occurrences of every bigram in ``tweets``."""
    return bigrams(tweets).groupBy("bigram").agg(F.count(F.lit(1)).alias("bigram_count"))


def bigram_counts_by_language(tweets: DataFrame) -> DataFrame:
    """``(language, bigram, bigram_count)`` for every language tag at once."""
    return (
        bigrams(tweets, keep=("language",))
        .groupBy("language", "bigram")
        .agg(F.count(F.lit(1)).alias("bigram_count"))
    )


def bigram_collocations(counts: DataFrame) -> DataFrame:
    """``(bigram, bigram_count, expected_count, score)``: how strongly two words attract each other.

    ``counts`` has every bigram once with its count. ``expected_count`` is what chance would give,
    from how often the first word begins a bigram and the second one ends one. ``score`` is the
    log-likelihood ratio of the four-cell table, negative for pairs rarer than chance, to 3 decimals.

    All four cells differ from their expectation by the same amount, so each term is taken from
    that difference and stays exact where large counts would cancel.
    """
    words = F.split("bigram", " ")
    pairs = written(counts.select("bigram", "bigram_count", words[0].alias("first"), words[1].alias("second")), "bigram-counts")
    n = float(pairs.agg(F.sum("bigram_count")).first()[0] or 0)
    k = F.col("bigram_count").cast("double")
    for word in ("first", "second"):
        total = pairs.groupBy(word).agg(F.sum("bigram_count").cast("double").alias(f"{word}_total"))
        pairs = pairs.join(total, word)
    a, b = F.col("first_total"), F.col("second_total")
    expected = a * b / n
    cells = [(k, expected, 1), (a - k, a * (n - b) / n, -1), (b - k, (n - a) * b / n, -1), (n - a - b + k, (n - a) * (n - b) / n, 1)]
    terms = [F.when(o > 0, o * F.log1p(sign * (k - expected) / e)).otherwise(0.0) for o, e, sign in cells]
    ratio = 2 * sum(terms[1:], terms[0])
    score = F.round(F.when(k < expected, -ratio).otherwise(ratio), 3)
    return pairs.select("bigram", "bigram_count", expected.alias("expected_count"), score.alias("score"))


def repeated_lines(lines: DataFrame) -> DataFrame:
    """``(line, files, occurrences)`` of normalised lines that two or more files hold.

    Lines without any text are left out. Occurrences are counted within each file first, so a
    banner that every file repeats costs one row a file.
    """
    per_file = (
        lines.select("file_name", T.normalize("value").alias("line"))
        .where("line <> ''")
        .groupBy("line", "file_name")
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )
    counted = per_file.groupBy("line").agg(F.count(F.lit(1)).alias("files"), F.sum("occurrences").alias("occurrences"))
    return counted.where("files >= 2")


def top_bigrams(counts: DataFrame, k: int = 10) -> DataFrame:
    """The k most frequent bigrams, ties by bigram in code-point order."""
    return top_k(counts, k, [F.desc("bigram_count"), F.asc("bigram")])


def top_bigrams_per_language(counts_by_language: DataFrame, k: int = 10) -> DataFrame:
    """The k most frequent bigrams of each language tag, ranked 1..k."""
    ranked = top_k_per_group(
        counts_by_language,
        k,
        group=["language"],
        order=[F.desc("bigram_count"), F.asc("bigram")],
        rank_col="rank",
    )
    return ranked.select(
        "language", F.col("rank").cast("int").alias("rank"), "bigram", "bigram_count"
    )


def top_bigrams_by_hour(tweets_ext: DataFrame, k: int = 10) -> DataFrame:
    """The k most frequent bigrams of each language tag and hour of tweet time, ranked 1..k.

    ``hour_start`` begins the UTC hour that holds ``timestamp_ms``. Tweets timed outside the
    years 1 to 9999 have no timestamp and are left out.
    """
    hour = F.col("timestamp_ms") - F.pmod("timestamp_ms", F.lit(3_600_000))
    dated = tweets_ext.where(F.col("timestamp_ms").between(-62_135_596_800_000, 253_402_300_799_999))
    counts = (
        bigrams(dated.withColumn("hour_start", F.timestamp_millis(hour)), keep=("language", "hour_start"))
        .groupBy("language", "hour_start", "bigram")
        .agg(F.count(F.lit(1)).alias("bigram_count"))
    )
    order = [F.desc("bigram_count"), F.asc("bigram")]
    ranked = top_k_per_group(counts, k, group=["language", "hour_start"], order=order, rank_col="rank")
    rank = F.col("rank").cast("int").alias("rank")
    return ranked.select("language", "hour_start", rank, "bigram", "bigram_count")


def distinctive_words(counts: DataFrame, k: int = 10) -> DataFrame:
    """``(file_name, rank, word, word_count, score)``: the ``k`` highest scores of each file.

    ``counts`` holds ``file_name``, ``word`` and ``word_count``. A word scores its count times the
    logarithm of the share of files that have it, inverted, so a word of every file scores 0.
    Scores are rounded to six decimals, and equal ones are ordered by word.
    """
    counts = written(counts, "file-words")
    files = counts.select("file_name").distinct().count()
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("files"))
    score = F.round(F.col("word_count") * F.log(F.lit(files) / F.col("files")), 6)
    scored = counts.join(spread, "word").withColumn("score", score)
    best = top_k_per_group(scored, k, ["file_name"], [F.desc("score"), F.asc("word")], rank_col="rank")
    return best.select("file_name", "rank", "word", "word_count", "score")
