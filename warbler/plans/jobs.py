"""End-to-end batch jobs over raw JSON-lines tweet dumps and plain-text files.

Each job reads text files (a file, a folder or a glob; several may be given),
runs the operators and writes its result to a new output folder. Writers use
Spark's default save mode, so a job refuses to overwrite an existing folder.

Command line (argument order as listed)::

    python -m warbler.plans.jobs language-filter LANGUAGE OUTPUT INPUT [INPUT ...]
    python -m warbler.plans.jobs top-bigrams LANGUAGE OUTPUT INPUT [INPUT ...]
    python -m warbler.plans.jobs most-retweeted OUTPUT INPUT [INPUT ...]
    python -m warbler.plans.jobs word-count INPUT [INPUT ...] OUTPUT
    python -m warbler.plans.jobs requested-languages LANG_TAGS_PARQUET OUTPUT INPUT [...]
    python -m warbler.plans.jobs ingest [--extended] OUTPUT INPUT [INPUT ...]
    python -m warbler.plans.jobs quarantine OUTPUT INPUT [INPUT ...]
    python -m warbler.plans.jobs purge-deleted OUTPUT INPUT [INPUT ...]
"""

from __future__ import annotations

import argparse
import sys
import time
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warbler.operators import retweets as R
from warbler.operators import text as X
from warbler.operators import tweets as W
from warbler.operators.capture import rejected_lines
from warbler.operators.deletions import deleted_tweet_ids, purge_deleted
from warbler.session import build_session
from warbler.sources.files import (
    BIGRAM_LINE,
    LANGUAGE_FOLDER,
    MOST_RETWEETED_LINE,
    WORD_COUNT_LINE,
    read_lines,
    write_tuples,
    write_tweets_json,
)
from warbler.sources.tables import read_capture


@dataclass
class JobReport:
    """What a job wrote and how long it took."""

    output: str
    elapsed_seconds: float
    distinct_words: int | None = None


def language_filter_job(
    spark: SparkSession,
    language: str,
    output: str,
    inputs: Sequence[str] | str,
    html_safe: bool = False,
) -> JobReport:
    """Write every valid tweet tagged ``language`` as one JSON object per line."""
    start = time.monotonic()
    tweets = W.filter_language(W.ingest_tweets(read_lines(spark, inputs)), language)
    write_tweets_json(tweets, output, html_safe=html_safe)
    return JobReport(output, time.monotonic() - start)


def requested_languages_job(
    spark: SparkSession, lang_tags: DataFrame, output: str, inputs: Sequence[str] | str
) -> JobReport:
    """One pass: write the tweets of every requested tag, one sub-folder per tag.

    Sub-folders are named ``tag=<language>``; each line holds all six keys,
    ``language`` included.
    """
    start = time.monotonic()
    tags = lang_tags.where(F.col("requested")).select(F.col("lang").alias("language"))
    tweets = W.ingest_tweets(read_lines(spark, inputs)).join(tags, "language", "left_semi")
    write_tweets_json(tweets.select(*W.TWEET_COLUMNS), output, folder_per_language=True)
    return JobReport(output, time.monotonic() - start)


def ingest_job(
    spark: SparkSession, output: str, inputs: Sequence[str] | str, extended: bool = False
) -> JobReport:
    """Write the validated tweet table as Parquet, one folder ``tag=<language>`` per tag.

    ``extended`` selects the ten-column table (follower count, normalised text,
    retweet lineage) instead of the six-column one. The exact ``language`` stays
    inside the files; the folder key is a copy.
    """
    start = time.monotonic()
    lines = read_lines(spark, inputs)
    tweets = W.ingest_tweets_ext(lines) if extended else W.ingest_tweets(lines)
    tagged = tweets.withColumn(LANGUAGE_FOLDER, F.col("language"))
    # Each tag's rows meet in a few tasks first, so a folder gets a few files, not one a task.
    tagged.hint("rebalance", LANGUAGE_FOLDER).write.partitionBy(LANGUAGE_FOLDER).parquet(output)
    return JobReport(output, time.monotonic() - start)


def quarantine_job(spark: SparkSession, output: str, inputs: Sequence[str] | str) -> JobReport:
    """Write every line the six-column ingest rejects, with the file it came from."""
    start = time.monotonic()
    lines = read_lines(spark, inputs).withColumn("file_name", F.input_file_name())
    parsed = W.parse_lines(lines, keep=("file_name", "value"))
    parsed.where(~W.is_valid_tweet()).select("file_name", "value").write.parquet(output)
    return JobReport(output, time.monotonic() - start)


def purge_deleted_job(spark: SparkSession, output: str, inputs: Sequence[str] | str) -> JobReport:
    """Write the ten-column table as Parquet, without tweets that the inputs' delete notices name and
    without their retweets."""
    start = time.monotonic()
    lines = read_lines(spark, inputs)
    purge_deleted(W.ingest_tweets_ext(lines), deleted_tweet_ids(lines)).write.parquet(output)
    return JobReport(output, time.monotonic() - start)


def quarantine_capture_job(spark: SparkSession, output: str, data_dir: str) -> JobReport:
    """Write ``file_name``, ``line_no`` and ``value`` of every line of the capture table that the
    six-column ingest rejects."""
    start = time.monotonic()
    rejected_lines(read_capture(spark, data_dir)).write.parquet(output)
    return JobReport(output, time.monotonic() - start)



def top_bigrams_job(
    spark: SparkSession, language: str, output: str, inputs: Sequence[str] | str, k: int = 10
) -> JobReport:
    """Write the k most frequent bigrams of the original tweets tagged ``language``,
    one ``(count,bigram)`` line each, highest count first, in a single file."""
    start = time.monotonic()
    tweets = W.ingest_tweets_ext(read_lines(spark, inputs))
    originals = W.filter_language(W.original_tweets(tweets), language).select("text")
    top = X.top_bigrams(X.bigram_counts(originals), k).coalesce(1)
    write_tuples(top, BIGRAM_LINE, ["bigram_count", "bigram"], output)
    return JobReport(output, time.monotonic() - start)


def most_retweeted_job(
    spark: SparkSession, output: str, inputs: Sequence[str] | str, k: int = 10
) -> JobReport:
    """Write ``(user,(tweet,count))`` for each of the k most retweeted authors."""
    start = time.monotonic()
    retweets = W.retweets(W.ingest_tweets_ext(read_lines(spark, inputs)))
    best = R.most_retweeted(retweets.select(R.TWEET, R.AUTHOR), k)
    write_tuples(best, MOST_RETWEETED_LINE, [R.AUTHOR, R.TWEET, "retweet_count"], output)
    return JobReport(output, time.monotonic() - start)


def word_count_job(spark: SparkSession, inputs: Sequence[str] | str, output: str) -> JobReport:
    """Write ``(word,count)`` for every word and report the number of distinct words.

    The counts are kept (memory, spilling to disk) between the write and the count
    so the input is read once; lost blocks are recomputed from the input.
    """
    start = time.monotonic()
    counts = X.word_counts(read_lines(spark, inputs)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_tuples(counts, WORD_COUNT_LINE, ["word", "word_count"], output)
        distinct = counts.count()
    finally:
        counts.unpersist()
    return JobReport(output, time.monotonic() - start, distinct_words=distinct)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="warbler.plans.jobs")
    sub = parser.add_subparsers(dest="job", required=True)
    p = sub.add_parser("language-filter")
    p.add_argument("language")
    p.add_argument("output")
    p.add_argument("inputs", nargs="+")
    p.add_argument("--html-safe", action="store_true")
    p = sub.add_parser("top-bigrams")
    p.add_argument("language")
    p.add_argument("output")
    p.add_argument("inputs", nargs="+")
    p = sub.add_parser("most-retweeted")
    p.add_argument("output")
    p.add_argument("inputs", nargs="+")
    p = sub.add_parser("word-count")
    p.add_argument("paths", nargs="+", help="input paths followed by the output folder")
    p = sub.add_parser("requested-languages")
    p.add_argument("lang_tags")
    p.add_argument("output")
    p.add_argument("inputs", nargs="+")
    p = sub.add_parser("ingest")
    p.add_argument("--extended", action="store_true")
    p.add_argument("output")
    p.add_argument("inputs", nargs="+")
    for job in ("quarantine", "purge-deleted"):
        p = sub.add_parser(job)
        p.add_argument("output")
        p.add_argument("inputs", nargs="+")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = build_session(f"warbler-{args.job}")
    if args.job == "language-filter":
        report = language_filter_job(
            spark, args.language, args.output, args.inputs, html_safe=args.html_safe
        )
    elif args.job == "top-bigrams":
        report = top_bigrams_job(spark, args.language, args.output, args.inputs)
    elif args.job == "most-retweeted":
        report = most_retweeted_job(spark, args.output, args.inputs)
    elif args.job == "word-count":
        if len(args.paths) < 2:
            raise SystemExit("word-count needs at least one input and an output folder")
        report = word_count_job(spark, args.paths[:-1], args.paths[-1])
        print(f"Distinct words: {report.distinct_words}")
    elif args.job == "ingest":
        report = ingest_job(spark, args.output, args.inputs, extended=args.extended)
    elif args.job == "purge-deleted":
        report = purge_deleted_job(spark, args.output, args.inputs)
    elif args.job == "quarantine":
        report = quarantine_job(spark, args.output, args.inputs)
    else:
        tags = spark.read.parquet(args.lang_tags)
        report = requested_languages_job(spark, tags, args.output, args.inputs)
    print(f"Done in ms: {round(report.elapsed_seconds * 1000)}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
