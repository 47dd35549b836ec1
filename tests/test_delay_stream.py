"""Retweets meet their originals across batches, restarts and redeliveries."""

from __future__ import annotations

import datetime
import json

import duckdb
import pyarrow.parquet as pq

from warbler.plans.retweet_queries import RETWEET_DELAYS_SQL
from warbler.streaming import capture_stream as CS

START = datetime.datetime(2024, 5, 1, tzinfo=datetime.timezone.utc)


def _row(hours: float, tweet_id: int, time_ms: int, original: int | None = None) -> tuple:
    """A made-up capture line received ``hours`` after the start."""
    tweet = {"id": tweet_id, "text": "t", "user": {"id": 1, "name": "n", "followers_count": 1}, "lang": "es", "timestamp_ms": time_ms}
    if original is not None:
        tweet["retweeted_status"] = {"id": original, "user": {"id": 2}}
    return json.dumps(tweet), "f", tweet_id, START + datetime.timedelta(hours=hours)


BATCHES = [
    [_row(0, 1, 1000), _row(1, 10, 5000, original=2), _row(1, 11, 900, original=1)],
    [_row(10, 12, 7000, original=1), _row(10, 11, 900, original=1)],
    [_row(20, 2, 4000), _row(21, 10, 5000, original=2), _row(21, 13, -(2**63), original=1)],
    [_row(120, 14, 9000, original=1), _row(121, 3, 0)],
    [_row(240, 15, 1, original=3), _row(241, 16, 1, original=17)],
    [_row(360, 18, 1)],
]


def _run(spark, source, scratch):
    capture = CS.read_capture_stream(spark, str(source), max_files_per_trigger=1)
    query = CS.retweet_delay_stream(capture, f"{scratch}/out", f"{scratch}/checkpoint", {"availableNow": True})
    query.awaitTermination()
    return query


def test_matches_in_any_order_once(spark, scratch):
    source = scratch / "source"
    source.mkdir()
    for i, rows in enumerate(BATCHES):
        frame = spark.createDataFrame(rows, CS.CAPTURE_SCHEMA).coalesce(1)
        frame.write.parquet(f"{scratch}/staged-{i}")
        part = next((scratch / f"staged-{i}").glob("part-*.parquet"))
        (source / f"{i}.parquet").write_bytes(part.read_bytes())
        query = _run(spark, source, scratch)
    found = spark.read.schema(CS.MATCH_SCHEMA).parquet(f"{scratch}/out").collect()
    assert sorted(map(tuple, found)) == [(10, 2, 1000), (11, 1, -100), (12, 1, 6000)]
    assert set(CS.read_retweet_delays(spark, f"{scratch}/out").collect()) == set(found)
    # Tweets of earlier days no longer wait.
    assert query.recentProgress[-1]["stateOperators"][0]["numRowsTotal"] <= 2


def test_stream_over_many_files_equals_equivalent_sql(spark, scratch, data_root):
    table = pq.read_table(data_root / "odd" / "tweet_capture.parquet").sort_by("received_at")
    source = scratch / "source"
    source.mkdir()
    for i in range(5):
        step = -(-table.num_rows // 5)
        pq.write_table(table.slice(i * step, step), source / f"{i}.parquet")
        if i in (2, 4):
            _run(spark, source, scratch)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW tweet_capture AS SELECT * FROM '{data_root}/odd/tweet_capture.parquet'")
    found = [tuple(r) for r in CS.read_retweet_delays(spark, f"{scratch}/out").collect()]
    assert sorted(found) == sorted(con.execute(RETWEET_DELAYS_SQL).fetchall())
