"""Run each stream over a data folder to the end of its input and return its result.

The capture (``tweet_capture.parquet``) and the text corpus (``text_lines.parquet``)
in ``data_dir`` are read as file streams with ``availableNow``: every file present
is processed, in as many micro-batches as the source limits allow, and the query
stops. Checkpoints and outputs go to a fresh folder under the session's shared
checkpoint folder, so each call is an independent run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from warbler.session import work_dir
from warbler.streaming import capture_stream as CS

_UNTIL_DONE = {"availableNow": True}


def _table(data_dir: str, name: str) -> str:
    """A glob that names the table alone, whether it is one file or a folder of part files; a
    file stream refuses the plain path of a single file."""
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"


def _capture(spark: SparkSession, data_dir: str) -> DataFrame:
    return CS.read_capture_stream(spark, _table(data_dir, "tweet_capture"))


def language_filter_stream(spark: SparkSession, data_dir: str, language: str = "es") -> DataFrame:
    """Export one language's tweets as they arrive; returns the exported rows."""
    root = work_dir(spark, "language_filter_stream")
    query = CS.export_language_stream(
        _capture(spark, data_dir), language, f"{root}/out", f"{root}/checkpoint", _UNTIL_DONE
    )
    query.awaitTermination()
    return CS.read_exported_tweets(spark, f"{root}/out")


def tweet_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest arriving lines into the tweet table and quarantine; returns the tweet table."""
    root = work_dir(spark, "tweet_ingest_stream")
    query = CS.ingest_stream(
        _capture(spark, data_dir), f"{root}/ingest", f"{root}/checkpoint", _UNTIL_DONE
    )
    query.awaitTermination()
    return CS.read_ingested_tweets(spark, f"{root}/ingest")


def tweet_dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each tweet id once, its first copy; returns the emitted rows."""
    root = work_dir(spark, "tweet_dedup_stream")
    query = CS.first_copies_stream(
        _capture(spark, data_dir), f"{root}/out", f"{root}/checkpoint", _UNTIL_DONE
    )
    query.awaitTermination()
    return CS.read_first_copies(spark, f"{root}/out")


def bigram_counts_stream(spark: SparkSession, data_dir: str, language: str = "es") -> DataFrame:
    """Running bigram counts of one language's originals; returns the final counts."""
    root = work_dir(spark, "bigram_counts_stream")
    query = CS.bigram_counts_stream(
        _capture(spark, data_dir), language, f"{root}/log", f"{root}/checkpoint", _UNTIL_DONE
    )
    query.awaitTermination()
    return CS.current_counts(spark, f"{root}/log", ["bigram"], "bigram_count")


def retweets_per_user_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running retweet totals per author; returns the final totals."""
    root = work_dir(spark, "retweets_per_user_stream")
    query = CS.retweets_per_user_stream(
        _capture(spark, data_dir), f"{root}/log", f"{root}/checkpoint", _UNTIL_DONE
    )
    query.awaitTermination()
    return CS.current_counts(spark, f"{root}/log", ["retweeted_user_id"], "retweet_count")


def most_retweeted_stream(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The most-retweeted ranking kept current as lines arrive; returns the final ranking."""
    root = work_dir(spark, "most_retweeted_stream")
    query = CS.most_retweeted_stream(
        _capture(spark, data_dir), f"{root}/log", f"{root}/checkpoint", k, _UNTIL_DONE
    )
    query.awaitTermination()
    return CS.current_ranking(spark, f"{root}/log")


def word_count_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running word counts of arriving text lines; returns the final counts."""
    root = work_dir(spark, "word_count_stream")
    lines = CS.read_text_stream(spark, _table(data_dir, "text_lines"))
    query = CS.word_counts_stream(lines, f"{root}/log", f"{root}/checkpoint", _UNTIL_DONE)
    query.awaitTermination()
    return CS.current_counts(spark, f"{root}/log", ["word"], "word_count")


def retweet_delay_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match retweets with their originals as lines arrive; returns all matches with their delay."""
    root = work_dir(spark, "retweet_delay_stream")
    query = CS.retweet_delay_stream(
        _capture(spark, data_dir), f"{root}/out", f"{root}/checkpoint", _UNTIL_DONE
    )
    query.awaitTermination()
    return CS.read_retweet_delays(spark, f"{root}/out")
