"""Streams: results after stops and restarts equal the batch results."""

from __future__ import annotations

import json
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from warbler.functions.text import words

from warbler.plans import bigram_queries as BQ
from warbler.plans import retweet_queries as RQ
from warbler.plans import text_queries as XQ
from warbler.plans import tweet_queries as TQ
from warbler.operators.retweets import most_retweeted
from warbler.operators.tweets import ingest_tweets_ext, retweets
from warbler.streaming import capture_stream as CS

UNTIL_DONE = {"availableNow": True}


def _bag(df) -> Counter:
    return Counter(tuple(r) for r in df.collect())


def _split_table(table_path: Path, parts: int, out: Path) -> list[Path]:
    """Write the rows of one Parquet file as ``parts`` files, in receipt order when present."""
    table = pq.read_table(table_path)
    if "received_at" in table.column_names:
        table = table.sort_by([("received_at", "ascending"), ("file_name", "ascending")])
    step = -(-table.num_rows // parts)
    files = []
    for i in range(parts):
        path = out / f"part-{i:03d}.parquet"
        pq.write_table(table.slice(i * step, step), path)
        files.append(path)
    return files


@pytest.fixture(scope="module")
def odd(data_root):
    return data_root / "odd"


@pytest.fixture()
def arriving(scratch, odd):
    """Capture split into 6 files: the first 3 present at the start, the rest later."""
    staged = scratch / "staged"
    staged.mkdir()
    files = _split_table(odd / "tweet_capture.parquet", 6, staged)
    source = scratch / "source"
    source.mkdir()

    def deliver(part_files):
        for f in part_files:
            (source / f.name).write_bytes(f.read_bytes())

    deliver(files[:3])
    return source, lambda: deliver(files[3:])


def _run_twice(spark, source, deliver_rest, start):
    """Run to the end of the present input, stop, deliver more input, restart."""
    for _ in range(2):
        capture = CS.read_capture_stream(spark, str(source), max_files_per_trigger=1)
        queries = start(capture)
        for q in queries if isinstance(queries, tuple) else (queries,):
            q.awaitTermination()
        deliver_rest()


def test_language_filter_stream_restarts_without_loss_or_repeats(spark, scratch, odd, arriving):
    source, rest = arriving
    out, ck = str(scratch / "out"), str(scratch / "ck")
    _run_twice(
        spark, source, rest, lambda c: CS.export_language_stream(c, "es", out, ck, UNTIL_DONE)
    )
    assert _bag(CS.read_exported_tweets(spark, out)) == _bag(TQ.language_filter(spark, str(odd)))


def test_running_counts_and_ranking_after_restart(spark, scratch, odd, arriving):
    source, rest = arriving
    logs = {name: str(scratch / name) for name in ("bigrams", "users", "ranking")}

    def start(c):
        return (
            CS.bigram_counts_stream(c, "es", logs["bigrams"], str(scratch / "ck1"), UNTIL_DONE),
            CS.retweets_per_user_stream(c, logs["users"], str(scratch / "ck2"), UNTIL_DONE),
            CS.most_retweeted_stream(c, logs["ranking"], str(scratch / "ck3"), 10, UNTIL_DONE),
        )

    _run_twice(spark, source, rest, start)
    d = str(odd)
    assert _bag(CS.current_counts(spark, logs["bigrams"], ["bigram"], "bigram_count")) == _bag(
        BQ.bigram_counts(spark, d)
    )
    assert _bag(
        CS.current_counts(spark, logs["users"], ["retweeted_user_id"], "retweet_count")
    ) == _bag(RQ.retweets_per_user(spark, d))
    assert _bag(CS.current_ranking(spark, logs["ranking"])) == _bag(RQ.most_retweeted(spark, d))


# Made up for the test: the (tweet, author) pairs that arriving retweets name. Author 3 enters
# with a tweet of the first batch, and author 4 is named with a tweet of author 2.
RETWEET_BATCHES = [
    [(10, 1)] * 3 + [(20, 2)] * 2 + [(30, 3)],
    [(31, 3), (32, 3)],
    [(20, 4)] * 3,
    [(20, 2)] * 5,
]


def test_every_ranking_equals_the_batch_ranking_of_the_rows_so_far(spark, scratch):
    source, log, ck = scratch / "source", str(scratch / "log"), str(scratch / "ck")
    source.mkdir()
    leaders = []
    for i, pairs in enumerate(RETWEET_BATCHES):
        lines = [
            json.dumps(
                {
                    "id": n,
                    "text": "RT",
                    "user": {"id": 9, "name": "reader", "followers_count": 1},
                    "lang": "es",
                    "timestamp_ms": "1",
                    "retweeted_status": {"id": tweet, "user": {"id": author}},
                }
            )
            for n, (tweet, author) in enumerate(pairs)
        ]
        pq.write_table(pa.table({"value": lines}), source / f"part-{i}.parquet")
        capture = CS.read_capture_stream(spark, str(source))
        CS.most_retweeted_stream(capture, log, ck, 2, UNTIL_DONE).awaitTermination()
        so_far = retweets(ingest_tweets_ext(spark.read.parquet(str(source))))
        ranking = _bag(CS.current_ranking(spark, log))
        assert ranking == _bag(most_retweeted(so_far, 2))
        leaders.append(sorted(author for author, _, _ in ranking))
    assert leaders == [[1, 2], [1, 3], [1, 3], [1, 2]]


def test_replayed_batch_in_a_counts_log_changes_nothing(spark, scratch):
    log = str(scratch / "log")
    publish = CS._append_to_log(log)
    first = spark.createDataFrame([("a", 1), ("b", 2)], "word string, word_count bigint")
    second = spark.createDataFrame([("a", 3)], "word string, word_count bigint")
    publish(first, 0)
    publish(second, 1)
    publish(second, 1)
    assert _bag(CS.current_counts(spark, log, ["word"], "word_count")) == Counter(
        [("a", 3), ("b", 2)]
    )


def test_word_count_stream_over_arriving_text(spark, scratch, odd):
    staged = scratch / "staged"
    staged.mkdir()
    files = _split_table(odd / "text_lines.parquet", 4, staged)
    source = scratch / "source"
    source.mkdir()
    for f in files[:2]:
        (source / f.name).write_bytes(f.read_bytes())
    log, ck = str(scratch / "log"), str(scratch / "ck")
    for batch in (files[2:], []):
        lines = CS.read_text_stream(spark, str(source), max_files_per_trigger=1)
        CS.word_counts_stream(lines, log, ck, UNTIL_DONE).awaitTermination()
        for f in batch:
            (source / f.name).write_bytes(f.read_bytes())
    assert _bag(CS.current_counts(spark, log, ["word"], "word_count")) == _bag(
        XQ.word_counts(spark, str(odd))
    )


def test_counts_stay_exact_when_a_batch_fails_after_publishing(spark, scratch, odd):
    """The publish step of batch 1 writes its rows and then fails; the restarted
    query replays batch 1, and the log still yields the exact counts."""
    from pyspark.sql import functions as F

    from warbler.functions.text import words

    staged = scratch / "staged"
    staged.mkdir()
    files = _split_table(odd / "text_lines.parquet", 3, staged)
    source = scratch / "source"
    source.mkdir()
    for f in files:
        (source / f.name).write_bytes(f.read_bytes())
    log, ck = str(scratch / "log"), str(scratch / "ck")
    publish = CS._append_to_log(log)
    crashed = []

    def publish_then_crash_once(batch, batch_id):
        publish(batch, batch_id)
        if batch_id == 1 and not crashed:
            crashed.append(batch_id)
            raise RuntimeError("simulated crash after the write")

    def start():
        lines = CS.read_text_stream(spark, str(source), max_files_per_trigger=1)
        counts = lines.select(F.explode(words("value")).alias("word")).groupBy("word").count()
        counts = counts.withColumnRenamed("count", "word_count")
        return (
            counts.writeStream.outputMode("update")
            .foreachBatch(publish_then_crash_once)
            .option("checkpointLocation", ck)
            .trigger(availableNow=True)
            .start()
        )

    with pytest.raises(Exception):
        start().awaitTermination()
    assert crashed == [1]
    start().awaitTermination()
    replayed = spark.read.parquet(f"{log}/entries").where("batch_id = 1").count()
    assert replayed > 0
    assert _bag(CS.current_counts(spark, log, ["word"], "word_count")) == _bag(
        XQ.word_counts(spark, str(odd))
    )


def test_command_line_runs_a_stream_until_caught_up(spark, scratch, odd):
    from warbler.streaming import run

    source = scratch / "source"
    source.mkdir()
    (source / "part-000.parquet").write_bytes((odd / "tweet_capture.parquet").read_bytes())
    out, ck = str(scratch / "out"), str(scratch / "ck")
    assert run.main(["export", "es", str(source), out, ck, "--once", "--max-files", "1"]) == 0
    assert _bag(CS.read_exported_tweets(spark, out)) == _bag(TQ.language_filter(spark, str(odd)))


def test_compacted_counts_log_reads_only_newer_batches(spark, scratch, odd):
    staged = scratch / "staged"
    staged.mkdir()
    files = _split_table(odd / "text_lines.parquet", 5, staged)
    source = scratch / "source"
    source.mkdir()
    for f in files:
        (source / f.name).write_bytes(f.read_bytes())
    log, ck = str(scratch / "log"), str(scratch / "ck")
    lines = CS.read_text_stream(spark, str(source), max_files_per_trigger=1)
    rows = lines.select(F.explode(words("value")).alias("word"))
    CS.running_counts_stream(
        rows, ["word"], "word_count", log, ck, UNTIL_DONE, compact_every=2
    ).awaitTermination()
    snapshots = spark.read.parquet(f"{log}/commits").collect()
    assert sorted(r.version for r in snapshots) == [1, 3]
    assert _bag(CS.current_counts(spark, log, ["word"], "word_count")) == _bag(
        XQ.word_counts(spark, str(odd))
    )
    # Counts as of an earlier batch are still available from the log.
    first_two = CS.current_counts(spark, log, ["word"], "word_count", upto=1)
    assert first_two.count() > 0


@pytest.mark.parametrize("stream", ["ingest", "word-counts"])
def test_command_line_streams_resume_from_their_checkpoint(spark, scratch, odd, stream):
    from warbler.streaming import run

    table = "text_lines" if stream == "word-counts" else "tweet_capture"
    staged = scratch / "staged"
    staged.mkdir()
    files = _split_table(odd / f"{table}.parquet", 2, staged)
    source = scratch / "source"
    source.mkdir()
    out, ck = str(scratch / "out"), str(scratch / "ck")
    for f in files:
        (source / f.name).write_bytes(f.read_bytes())
        assert run.main([stream, str(source), out, ck, "--once"]) == 0
    if stream == "ingest":
        got = _bag(CS.read_ingested_tweets(spark, out))
        assert got == _bag(TQ.ingest_tweets_ext(spark, str(odd)))
    else:
        got = _bag(CS.current_counts(spark, out, ["word"], "word_count"))
        assert got == _bag(XQ.word_counts(spark, str(odd)))
