"""Retweets received late are counted apart."""

from datetime import datetime, timezone

from warbler.operators.retweets import retweets_per_user_by_lateness


def test_exactly_the_lateness_is_not_late(spark):
    def at(second, micro=0):
        return datetime(2026, 5, 1, 12, 0, second, micro, tzinfo=timezone.utc)

    sent = int(at(0).timestamp() * 1000)
    rows = [
        (1, sent, at(10)),
        (1, sent, at(10, 1)),
        (1, sent + 60_000, at(0)),
        (2, sent, at(11)),
        (3, sent, None),
        (3, 2**63 - 1, at(0)),
    ]
    retweets = spark.createDataFrame(rows, "retweeted_user_id long, timestamp_ms long, received_at timestamp")
    counts = retweets_per_user_by_lateness(retweets, 10).collect()
    assert sorted(map(tuple, counts)) == [(1, 2, 1), (2, 0, 1), (3, 2, 0)]
