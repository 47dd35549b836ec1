"""Delete notices, hashtags, collocations and repeated lines on small inputs with known results."""

from __future__ import annotations

import json

import duckdb
import pytest

from warbler.operators import deletions as D
from warbler.operators import text as X
from warbler.operators import topics
from warbler.operators.tweets import ingest_tweets_ext
from warbler.plans import bigram_queries as BQ
from warbler.plans import jobs


def _line(tweet_id: int, user: int = 1, original: int | None = None, **more: object) -> str:
    """A made-up tweet, or a made-up retweet of ``original``."""
    tweet = {"id": tweet_id, "text": "x", "user": {"id": user, "name": "n", "followers_count": 1}, "lang": "es", "timestamp_ms": "1"}
    if original is not None:
        tweet["retweeted_status"] = {"id": original, "user": {"id": 9}}
    return json.dumps({**tweet, **more})


def _lines(spark, lines: list[str]):
    return spark.createDataFrame([(line,) for line in lines], "value string")


BIG = 2**62 + 1

# Made-up notices: bare, quoted, repeated and escaped ones, then some that name nothing.
NOTICES = [
    f'{{"delete":{{"status":{{"id":{BIG},"user_id":3}},"timestamp_ms":"5"}}}}',
    '{"delete":{"status":{"id":"2"}}}',
    '{"delete":{"status":{"id":"2"}}}',
    '{"\\u0064elete":{"status":{"id":3}}}',
    '{"delete":{"status":{"id":404}}}',
    '{"delete":{"status":{"id":null,"id_str":"7"}}}',
    '{"delete":{"status":{"id":"x7"}}}',
    '{"delete":{"status":{"id":99999999999999999999}}}',
    '{"delete":"7"}',
    '[{"delete":{"status":{"id":7}}}]',
    '{"delete":{"status":{"id":7}',
    '{"status":{"id":7}}',
]


def test_notices_remove_tweets_and_their_retweets(spark):
    kept = [_line(7), _line(8, in_reply_to_status_id=2), _line(9, original=7), _line(10, text="delete 2", quoted_status={"id": 2})]
    gone = [_line(2), _line(2), _line(3), _line(BIG), _line(11, original=2), _line(12, original=BIG)]
    lines = _lines(spark, [gone[0], *NOTICES, *gone[1:], *kept])
    assert {r[0] for r in D.deleted_tweet_ids(lines).collect()} == {2, 3, 404, BIG}
    left = D.purge_deleted(ingest_tweets_ext(lines), D.deleted_tweet_ids(lines))
    expected = ingest_tweets_ext(_lines(spark, kept))
    assert sorted(left.collect()) == sorted(expected.collect())
    assert left.schema == expected.schema


def test_without_notices_nothing_is_removed(spark):
    lines = _lines(spark, [_line(1), _line(1), _line(0), _line(2, original=1)])
    assert D.purge_deleted(ingest_tweets_ext(lines), D.deleted_tweet_ids(lines)).count() == 4


def test_purge_job_writes_the_remaining_tweets(spark, scratch):
    (scratch / "in.jsonl").write_text("\n".join([_line(1), _line(2), NOTICES[1]]))
    assert jobs.main(["purge-deleted", f"{scratch}/out", f"{scratch}/in.jsonl"]) == 0
    assert [r["tweet_id"] for r in spark.read.parquet(f"{scratch}/out").collect()] == [1]


def _tags(*texts: object) -> dict:
    return {"hashtags": [{"text": text, "indices": [0, 1]} for text in texts]}


def test_hashtags_count_distinct_tweets_and_users(spark):
    lines = [
        _line(1, 1, entities=_tags("Uno", "uno", "dós")),
        _line(1, 1, entities=_tags("Uno", "uno", "dós")),
        _line(1, 2, entities=_tags("uno")),
        _line(2, 1, entities=_tags("UNO", None)),
        _line(3, 3, lang="en", entities={"hashtags": [{"indices": [1]}, {"text": "uno"}]}),
        _line(4, 4, original=1, entities=_tags("uno")),
        _line(5, 5, text="#uno", entities={"hashtags": []}),
        _line(6, 6, entities=None),
        _line(7, 7, entities={"hashtags": None}),
        _line(8, 8),
    ]
    found = topics.hashtag_counts(topics.tweet_hashtags(_lines(spark, lines)))
    assert {tuple(r) for r in found.collect()} == {("es", "uno", 2, 2), ("es", "dós", 1, 1), ("en", "uno", 1, 1)}


def test_collocations_equal_equivalent_sql(spark, data_root):
    for name in ("sf0.001", "odd"):
        folder = data_root / name
        con = duckdb.connect()
        con.execute(f"CREATE VIEW tweet_capture AS SELECT * FROM '{folder}/tweet_capture.parquet'")
        expected = {r[0]: r[1:] for r in con.execute(BQ.BIGRAM_COLLOCATIONS_ES_SQL).fetchall()}
        found = {r[0]: r[1:] for r in BQ.bigram_collocations(spark, str(folder)).collect()}
        assert found.keys() == expected.keys() and found
        for bigram, (count, chance, score) in found.items():
            assert count == expected[bigram][0]
            assert chance == pytest.approx(expected[bigram][1], rel=1e-9)
            assert score == pytest.approx(expected[bigram][2], abs=0.00101)


def test_collocation_scores(spark):
    schema = "bigram string, bigram_count bigint"
    independent = [("a c", 2), ("a d", 4), ("b c", 3), ("b d", 6)]
    assert {r["score"] for r in X.bigram_collocations(spark.createDataFrame(independent, schema)).collect()} == {0.0}
    bound = {r["bigram"]: r["score"] for r in X.bigram_collocations(spark.createDataFrame([("a c", 9), ("a d", 1), ("b d", 9)], schema)).collect()}
    assert bound["a c"] > 0 > bound["a d"]
    assert [r["score"] for r in X.bigram_collocations(spark.createDataFrame([("a b", 3)], schema)).collect()] == [0.0]
    assert X.bigram_collocations(spark.createDataFrame([], schema)).collect() == []


def test_repeated_lines_ignore_case_and_margins(spark):
    rows = [("A Banner\r", "f"), ("  a banner", "g"), ("a banner", "g"), ("a  banner", "f"), ("twice", "f"), ("twice", "f"), (" ", "f"), ("", "g")]
    found = X.repeated_lines(spark.createDataFrame(rows, "value string, file_name string"))
    assert [tuple(r) for r in found.collect()] == [("a banner", 2, 3)]
