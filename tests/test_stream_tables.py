"""Streams over tables that are folders of part files, and over input without results."""

from __future__ import annotations

from collections import Counter

import pytest

from warbler.plans import bigram_queries as BQ
from warbler.plans import retweet_queries as RQ
from warbler.plans import text_queries as XQ
from warbler.plans import tweet_queries as TQ
from warbler.streaming import queries as SQ

PAIRS = [
    (SQ.language_filter_stream, TQ.language_filter),
    (SQ.tweet_ingest_stream, TQ.ingest_tweets_ext),
    (SQ.bigram_counts_stream, BQ.bigram_counts),
    (SQ.retweets_per_user_stream, RQ.retweets_per_user),
    (SQ.most_retweeted_stream, RQ.most_retweeted),
    (SQ.word_count_stream, XQ.word_counts),
]


@pytest.fixture(scope="module")
def folder_tables(spark, data_root, tmp_path_factory):
    """The smallest tables, each as a folder of three part files."""
    root = tmp_path_factory.mktemp("tables")
    for name in ("tweet_capture", "text_lines"):
        rows = spark.read.parquet(str(data_root / "sf0.001" / f"{name}.parquet"))
        rows.repartition(3).write.parquet(str(root / f"{name}.parquet"))
    return str(root)


def _bag(df):
    return Counter(map(str, (r.asDict() for r in df.select(*sorted(df.columns)).collect())))


@pytest.mark.parametrize(("stream", "batch"), PAIRS, ids=lambda f: f.__name__)
def test_streams_read_folder_tables(spark, folder_tables, stream, batch):
    got = _bag(stream(spark, folder_tables))
    assert got and got == _bag(batch(spark, folder_tables))


def test_dedup_stream_reads_folder_tables(spark, folder_tables):
    got = SQ.tweet_dedup_stream(spark, folder_tables).select("tweet_id").collect()
    expected = TQ.dedup_tweets_ext(spark, folder_tables).select("tweet_id").collect()
    assert got and Counter(got) == Counter(expected)


def test_streams_without_results_end_empty(spark, scratch):
    capture = spark.createDataFrame([], "value string, file_name string, line_no bigint, received_at timestamp")
    capture.write.parquet(str(scratch / "tweet_capture.parquet"))
    capture.drop("received_at").write.parquet(str(scratch / "text_lines.parquet"))
    for stream in [pair[0] for pair in PAIRS] + [SQ.tweet_dedup_stream]:
        assert stream(spark, str(scratch)).count() == 0
