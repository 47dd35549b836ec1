"""Structured Streaming over arriving capture files and text files.

Every stream is restartable from its checkpoint folder: progress (which input
files were consumed) and operator state live there, so a stopped and restarted
query neither skips nor repeats input.

Outputs:

* File sinks (JSON or Parquet): exactly-once through the sink's own commit log;
  readers of the output folder only see committed files.
* Running results (counts, the most-retweeted ranking) go through
  ``foreachBatch`` into an append-only *result log*: each micro-batch appends its
  changed rows tagged with the batch id. A batch replayed after a failure appends
  the same rows again under the same id, so the current result (the row of the
  highest batch id per key) is unaffected. Nothing is ever overwritten or deleted.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    BooleanType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from warbler.functions.json import EXPORT_KEYS
from warbler.functions.text import words
from warbler.operators import retweets as R
from warbler.operators import text as X
from warbler.operators import tweets as W
from warbler.operators.capture import first_received, tweets_ext_with_receipt
from warbler.sources.commit_log import CommitLog, new_part_name

CAPTURE_SCHEMA = "value string, file_name string, line_no bigint, received_at timestamp"
TEXT_LINES_SCHEMA = "value string, file_name string, line_no bigint"

TWEET_EXT_SCHEMA = StructType(
    [
        StructField("tweet_id", LongType()),
        StructField("text", StringType()),
        StructField("user_id", LongType()),
        StructField("user_name", StringType()),
        StructField("followers_count", LongType()),
        StructField("language", StringType()),
        StructField("is_retweet", BooleanType()),
        StructField("retweeted_user_id", LongType()),
        StructField("retweeted_tweet_id", LongType()),
        StructField("timestamp_ms", LongType()),
    ]
)

EXPORT_SCHEMA = StructType(
    [
        StructField("tweetId", LongType()),
        StructField("text", StringType()),
        StructField("userId", LongType()),
        StructField("userName", StringType()),
        StructField("language", StringType()),
        StructField("timestampMs", LongType()),
    ]
)


def _file_stream(
    spark: SparkSession,
    schema: str,
    path: str,
    file_glob: str | None,
    max_files_per_trigger: int | None,
) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def read_capture_stream(
    spark: SparkSession,
    path: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Capture rows from Parquet files arriving in the folder ``path``."""
    return _file_stream(spark, CAPTURE_SCHEMA, path, file_glob, max_files_per_trigger)


def read_text_stream(
    spark: SparkSession,
    path: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Text-line rows from Parquet files arriving in the folder ``path``."""
    return _file_stream(spark, TEXT_LINES_SCHEMA, path, file_glob, max_files_per_trigger)


def _start(writer, trigger: dict | None) -> StreamingQuery:
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


# ---------------------------------------------------------------- file sinks


def export_language_stream(
    capture: DataFrame,
    language: str,
    output: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Append every arriving valid tweet tagged ``language`` to ``output`` as JSON lines."""
    tweets = W.filter_language(W.ingest_tweets(capture), language)
    exported = tweets.select(*[F.col(c).alias(k) for k, c in EXPORT_KEYS])
    writer = (
        exported.writeStream.format("json")
        .outputMode("append")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
    )
    return _start(writer, trigger)


def read_exported_tweets(spark: SparkSession, output: str) -> DataFrame:
    """The six-column rows of an exported JSON-lines folder."""
    exported = spark.read.schema(EXPORT_SCHEMA).json(output)
    return exported.select(*[F.col(k).alias(c) for k, c in EXPORT_KEYS])


INGEST_SCHEMA = StructType(
    [
        *TWEET_EXT_SCHEMA.fields,
        StructField("file_name", StringType()),
        StructField("line_no", LongType()),
        StructField("value", StringType()),
        StructField("kind", StringType()),
        StructField("tag", StringType()),
    ]
)


def ingest_stream(
    capture: DataFrame, output: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Append every arriving line to the tweet table or the quarantine, parsing it once.

    Both tables live in one exactly-once file sink, partitioned by ``kind``
    (``tweet`` or ``quarantine``) and, for tweets, by ``tag``, a copy of the
    language (the exact ``language`` stays inside the files: a folder name cannot
    tell an empty tag from a missing one). Tweet rows keep
    the file and line they came from; quarantine rows keep the raw line. Read them
    with ``read_ingested_tweets`` and ``read_quarantine``, which go through the
    sink's commit log and prune to their ``kind``.
    """
    parsed = W.retweet_lineage(W.parse_lines(capture, keep=("file_name", "line_no", "value")))
    valid = W.is_valid_tweet_ext()
    tweet_columns = [
        F.when(valid, expr).alias(name) for name, expr in W.tweet_ext_columns().items()
    ]
    rows = parsed.select(
        *tweet_columns,
        "file_name",
        "line_no",
        F.when(~valid, F.col("value")).alias("value"),
        F.when(valid, F.lit("tweet")).otherwise(F.lit("quarantine")).alias("kind"),
        F.when(valid, F.col("language")).alias("tag"),
    )
    writer = (
        rows.writeStream.format("parquet")
        .outputMode("append")
        .partitionBy("kind", "tag")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
    )
    return _start(writer, trigger)


def _ingested(spark: SparkSession, output: str, kind: str) -> DataFrame:
    return spark.read.schema(INGEST_SCHEMA).parquet(output).where(F.col("kind") == kind)


def read_ingested_tweets(spark: SparkSession, output: str) -> DataFrame:
    """The ten-column tweet table written by ``ingest_stream``."""
    return _ingested(spark, output, "tweet").select(*W.TWEET_EXT_COLUMNS)


def read_quarantine(spark: SparkSession, output: str) -> DataFrame:
    """The quarantined lines written by ``ingest_stream``."""
    return _ingested(spark, output, "quarantine").select("file_name", "line_no", "value")


def first_copies_stream(
    capture: DataFrame, output: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Append each tweet id once, its first-arriving copy; later copies are dropped.

    A batch's first copies are those of the batch job, without the ids that earlier
    batches published, so a redelivery is recognised however late it arrives, across
    restarts. A replayed batch publishes the same rows under the same batch id.
    """

    def publish(batch: DataFrame, batch_id: int) -> None:
        earlier = _log_entries(batch.sparkSession, output, TWEET_EXT_SCHEMA)
        earlier = earlier.where(F.col("batch_id") < batch_id).select("tweet_id")
        fresh = first_received(batch).join(earlier, "tweet_id", "left_anti")
        _append_to_log(output)(fresh.select(*W.TWEET_EXT_COLUMNS), batch_id)

    writer = (
        tweets_ext_with_receipt(capture)
        .writeStream.outputMode("append")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
    )
    return _start(writer, trigger)


def read_first_copies(spark: SparkSession, output: str) -> DataFrame:
    """The first copies written by ``first_copies_stream`` (one row per tweet id)."""
    rows = _log_entries(spark, output, TWEET_EXT_SCHEMA)
    return rows.select(*W.TWEET_EXT_COLUMNS).dropDuplicates(["tweet_id"])


# ---------------------------------------------------------------- result logs


def _append_to_log(
    log: str, after: Callable[[int], None] | None = None
) -> Callable[[DataFrame, int], None]:
    def publish(batch: DataFrame, batch_id: int) -> None:
        stamped = batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        stamped.write.mode("append").partitionBy("batch_id").parquet(f"{log}/entries")
        if after is not None:
            after(batch_id)

    return publish


def _log_entries(spark: SparkSession, log: str, schema: StructType) -> DataFrame:
    """All entries of a log with their batch id; none if no batch has published rows yet."""
    stamped = StructType([*schema.fields, StructField("batch_id", LongType())])
    try:
        return spark.read.schema(stamped).parquet(f"{log}/entries")
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], stamped)
        raise


def _log_schema(*columns: str) -> StructType:
    """Texts are strings; ids and counts are 64-bit integers."""
    texts = ("bigram", "word")
    return StructType([StructField(c, StringType() if c in texts else LongType()) for c in columns])


def current_counts(
    spark: SparkSession, log: str, keys: list[str], count_col: str, upto: int | None = None
) -> DataFrame:
    """The latest count of every key in a running-counts log (as of batch ``upto``).

    Reads the newest committed snapshot and only the log partitions of later
    batches; a key's current count is its row of the highest batch id.
    """
    entries = _log_entries(spark, log, _log_schema(*keys, count_col))
    if upto is not None:
        entries = entries.where(F.col("batch_id") <= upto)
    snapshot = CommitLog(spark, f"{log}/commits").latest("snapshot", at_most=upto)
    if snapshot is not None:
        since, part = snapshot
        snapshot_rows = spark.read.parquet(f"{log}/snapshots/{part}").withColumn(
            "batch_id", F.lit(since).cast("bigint")
        )
        entries = entries.where(F.col("batch_id") > since).unionByName(snapshot_rows)
    return entries.groupBy(*keys).agg(F.max_by(count_col, "batch_id").alias(count_col))


def compact_counts(
    spark: SparkSession, log: str, keys: list[str], count_col: str, upto: int
) -> None:
    """Snapshot the counts as of batch ``upto`` so readers skip all older entries.

    The snapshot is written in full before it is committed; a replayed batch
    writes an identical snapshot again, which changes nothing.
    """
    rows = current_counts(spark, log, keys, count_col, upto=upto)
    part = new_part_name()
    rows.write.parquet(f"{log}/snapshots/{part}")
    CommitLog(spark, f"{log}/commits").append(upto, part, "snapshot")


def running_counts_stream(
    rows: DataFrame,
    keys: list[str],
    count_col: str,
    log: str,
    checkpoint: str,
    trigger: dict | None = None,
    compact_every: int = 100,
) -> StreamingQuery:
    """Keep ``count(*)`` per key current; every batch appends the changed counts to ``log``.

    Every ``compact_every`` batches the current counts are snapshotted, which
    bounds what ``current_counts`` reads however long the stream runs.
    """
    spark = rows.sparkSession
    counts = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col))

    def maybe_compact(batch_id: int) -> None:
        if (batch_id + 1) % compact_every == 0:
            compact_counts(spark, log, keys, count_col, batch_id)

    writer = (
        counts.writeStream.outputMode("update")
        .foreachBatch(_append_to_log(log, maybe_compact))
        .option("checkpointLocation", checkpoint)
    )
    return _start(writer, trigger)


def bigram_counts_stream(
    capture: DataFrame, language: str, log: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Running bigram counts of the original tweets tagged ``language``."""
    originals = W.filter_language(W.original_tweets(W.ingest_tweets_ext(capture)), language)
    return running_counts_stream(
        X.bigrams(originals.select("text")), ["bigram"], "bigram_count", log, checkpoint, trigger
    )


def retweets_per_user_stream(
    capture: DataFrame, log: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Running retweet totals per original author."""
    rts = W.retweets(W.ingest_tweets_ext(capture)).select(R.AUTHOR)
    return running_counts_stream(rts, [R.AUTHOR], "retweet_count", log, checkpoint, trigger)


def word_counts_stream(
    text_lines: DataFrame, log: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Running counts of every normalised word of arriving text lines."""
    occurrences = text_lines.select(F.explode(words("value")).alias("word"))
    return running_counts_stream(occurrences, ["word"], "word_count", log, checkpoint, trigger)


def most_retweeted_stream(
    capture: DataFrame, log: str, checkpoint: str, k: int = 10, trigger: dict | None = None
) -> StreamingQuery:
    """Republish the most-retweeted ranking after every batch.

    The state holds the count of every tweet, with the authors it is named with, and of
    every author. Counts only grow. So the new ranking can only hold authors of the last
    one and authors whose count changed, and an author's best tweet is the last best one
    or one whose count changed. A batch ranks just those, and looks up the earlier tweets
    only of authors that enter the ranking. ``k`` must stay the same for one ``log``.
    """
    none = F.lit(None).cast("bigint")
    tweet, author = F.col(R.TWEET), F.col(R.AUTHOR)
    counted = F.array(
        F.struct(tweet.alias("tweet"), none.alias("user"), author.alias("author")),
        F.struct(none.alias("tweet"), author.alias("user"), none.alias("author")),
    )
    counts = (
        W.retweets(W.ingest_tweets_ext(capture))
        .select(F.inline(counted))
        .groupBy("tweet", "user")
        .agg(F.count(F.lit(1)).alias("n"), F.collect_set("author").alias("authors"))
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            _append_to_log(f"{log}/tweets")(_changed_tweets(batch), batch_id)
            _append_to_log(log)(_next_ranking(batch, batch_id, log, k), batch_id)
        finally:
            batch.unpersist()

    writer = (
        counts.writeStream.outputMode("update")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
    )
    return _start(writer, trigger)


def _changed_tweets(batch: DataFrame) -> DataFrame:
    """The new count of every tweet that a batch changed, for each of its authors."""
    return batch.where("tweet is not null").select(
        F.explode("authors").alias(R.AUTHOR),
        F.col("tweet").alias(R.TWEET),
        F.col("n").alias("retweet_count"),
    )


def _next_ranking(batch: DataFrame, batch_id: int, log: str, k: int) -> DataFrame:
    """The ranking after a batch, from the one before it and what the batch changed."""
    spark = batch.sparkSession
    tweet_columns = (R.AUTHOR, R.TWEET, "retweet_count")
    before = _latest_ranking(spark, log, batch_id)
    changed = batch.where("user is not null").select(F.col("user").alias(R.AUTHOR), "n")
    totals = before.select(R.AUTHOR, F.col("author_count").alias("n")).union(changed)
    top = R.top_retweeted_users(totals.groupBy(R.AUTHOR).agg(F.max("n").alias("retweet_count")), k)
    # At most k ids.
    entered = [row[0] for row in top.join(before, R.AUTHOR, "left_anti").select(R.AUTHOR).collect()]
    tweets = before.select(*tweet_columns).union(_changed_tweets(batch))
    if entered:
        earlier = _log_entries(spark, f"{log}/tweets", _log_schema(*tweet_columns))
        earlier = earlier.where((F.col("batch_id") < batch_id) & F.col(R.AUTHOR).isin(entered))
        tweets = tweets.union(earlier.select(*tweet_columns))
    best = R.best_tweet_per_user(R.restrict_to_users(tweets, top))
    return best.join(top.withColumnRenamed("retweet_count", "author_count"), R.AUTHOR)


def _latest_ranking(spark: SparkSession, log: str, before: int | None = None) -> DataFrame:
    """The ranking of the latest batch, or of the latest one ``before`` a batch.

    The batch id is read first (one value), so the scan is pruned to that batch's partition.
    """
    columns = (R.AUTHOR, R.TWEET, "retweet_count", "author_count")
    entries = _log_entries(spark, log, _log_schema(*columns))
    if before is not None:
        entries = entries.where(F.col("batch_id") < before)
    latest = entries.agg(F.max("batch_id")).first()[0]
    return entries.where(F.col("batch_id") == latest).select(*columns).distinct()


def current_ranking(spark: SparkSession, log: str) -> DataFrame:
    """The ranking published by the latest batch of a most-retweeted log."""
    return _latest_ranking(spark, log).drop("author_count")


# ---------------------------------------------------------------- matching streams

MATCH_SCHEMA = StructType(
    [StructField(c, LongType()) for c in ("tweet_id", "retweeted_tweet_id", "delay_ms")]
)


def retweet_delay_stream(
    capture: DataFrame, output: str, checkpoint: str, trigger: dict | None = None, wait_hours: int = 24
) -> StreamingQuery:
    """Append ``(tweet_id, retweeted_tweet_id, delay_ms)`` whenever a retweet and its original have
    both arrived, in either order.

    Tweets wait in the state store for partners received up to ``wait_hours`` before or after them,
    and leave it once the stream is past that. Redelivered lines match again; matches are published
    once within the same time. Later repeats are left to ``read_retweet_delays``. A delay beyond 64
    bits is left out.
    """
    limit = f"{wait_hours} hours"
    rows = W.ingest_tweets_ext(capture, keep=("received_at",)).withWatermark("received_at", limit)
    originals = W.original_tweets(rows).select(
        F.col("tweet_id").alias("original_id"),
        F.col("timestamp_ms").alias("original_ms"),
        F.col("received_at").alias("original_received_at"),
    )
    retweets = W.retweets(rows).select("tweet_id", R.TWEET, "timestamp_ms", "received_at")
    near = F.expr(
        f"received_at BETWEEN original_received_at - INTERVAL {wait_hours} HOURS"
        f" AND original_received_at + INTERVAL {wait_hours} HOURS"
    )
    delay = F.try_subtract("timestamp_ms", "original_ms").alias("delay_ms")
    matches = (
        retweets.join(originals, (F.col(R.TWEET) == F.col("original_id")) & near)
        .select("tweet_id", R.TWEET, delay, "received_at")
        .where("delay_ms is not null")
        .dropDuplicatesWithinWatermark(["tweet_id", R.TWEET, "delay_ms"])
        .select(*MATCH_SCHEMA.names)
    )
    writer = (
        matches.writeStream.format("parquet")
        .outputMode("append")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
    )
    return _start(writer, trigger)


def read_retweet_delays(spark: SparkSession, output: str) -> DataFrame:
    """Every distinct match that ``retweet_delay_stream`` has written."""
    return spark.read.schema(MATCH_SCHEMA).parquet(output).distinct()
