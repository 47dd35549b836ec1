"""A persistent tweet store keyed by tweet id, updated by idempotent merges.

Layout under the store folder:

* ``parts/<id>/``: Parquet parts. A *base* part holds one row per tweet id; a
  *delta* part holds only the rows one merge changed (new ids, or copies
  received earlier than the stored one).
* ``commits/``: an append-only Parquet table, one row per committed part
  (``version``, ``part``, ``kind``, ``committed_at``). The store's content is the
  latest base plus every later delta, reduced to the first-received copy per id.

A merge reads the batch's valid ten-column tweets, keeps each id's first copy in
the batch, and compares it with the stored copy using only the store's key
columns (id, receipt time, file, line), filtered to the batch's ids. Only rows
that win are written, so a merge costs the batch plus a narrow read of the
store, never a rewrite. Every
``compact_every`` deltas the live rows are rewritten as a new base, which bounds
the work of reads.

A part is committed only after it is fully written, so a merge that fails
part-way leaves the store as it was; its unfinished folder is never read.
Keeping the first-received copy is idempotent and order-independent: merging a
file again, or files in another grouping or order, gives the same store. Each
merge reads the store from storage, so no lineage builds up. One writer at a time
is assumed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from warbler.operators.capture import first_received, tweets_ext_with_receipt
from warbler.operators.tweets import TWEET_EXT_COLUMNS
from warbler.plans import capture_sql as S
from warbler.session import work_dir
from warbler.sources.commit_log import CommitLog, new_part_name
from warbler.sources.tables import read_capture

STORE_COLUMNS = (*TWEET_EXT_COLUMNS, "received_at")
_RECEIPT = ("received_at", "file_name", "line_no")
_PART_COLUMNS = (*STORE_COLUMNS, "file_name", "line_no")


class TweetStore:
    """Handle on a tweet store folder."""

    def __init__(self, spark: SparkSession, path: str, compact_every: int = 8):
        self.spark = spark
        self.path = path.rstrip("/")
        self.compact_every = compact_every
        self.commits = CommitLog(spark, f"{self.path}/commits")

    def _live_commits(self) -> list:
        """Commit rows of the latest base and the deltas after it, oldest first.

        One small row per merge since the last compaction reaches the driver.
        """
        commits = self.commits.rows()
        if commits is None:
            return []
        base = self.commits.latest("base")
        live = commits if base is None else commits.where(F.col("version") >= base[0])
        return live.orderBy("version").select("version", "part", "kind").collect()

    def head(self) -> tuple[int, str] | None:
        """(version, part folder) of the latest commit, or None for an empty store."""
        live = self._live_commits()
        return (live[-1].version, live[-1].part) if live else None

    def _live_rows(self) -> tuple[DataFrame | None, list]:
        live = self._live_commits()
        if not live:
            return None, live
        paths = [f"{self.path}/parts/{c.part}" for c in live]
        return self.spark.read.parquet(*paths).select(*_PART_COLUMNS), live

    def read(self) -> DataFrame:
        """The stored tweets: one row per tweet id with its ``received_at``."""
        rows, _ = self._live_rows()
        if rows is None:
            raise ValueError(f"tweet store {self.path} has no committed version")
        return first_received(rows).select(*STORE_COLUMNS)

    def _commit(self, rows: DataFrame, version: int, kind: str) -> None:
        part = new_part_name()
        rows.write.parquet(f"{self.path}/parts/{part}")
        self.commits.append(version, part, kind)

    def merge(self, capture_rows: DataFrame) -> int:
        """Upsert the valid tweets of ``capture_rows`` and commit; returns the new version.

        The batch's first copies are used twice (their ids filter the stored
        keys, their rows are compared); they are kept for the duration of the
        merge so the batch is parsed once (lost blocks are recomputed).
        """
        incoming = first_received(
            tweets_ext_with_receipt(capture_rows).select(*_PART_COLUMNS)
        ).persist()
        try:
            return self._merge(incoming)
        finally:
            incoming.unpersist()

    def _merge(self, incoming: DataFrame) -> int:
        current, live = self._live_rows()
        version = live[-1].version + 1 if live else 1
        if current is None:
            self._commit(incoming, version, "base")
            return version
        # Only stored keys of ids in this batch matter: filter them with a
        # semi-join first (broadcast when the batch's ids are small, as measured
        # at run time), so the store's keys are scanned but not shuffled.
        batch_ids = incoming.select("tweet_id")
        touched = current.select("tweet_id", *_RECEIPT).join(batch_ids, "tweet_id", "left_semi")
        stored = first_received(touched).select(
            "tweet_id", F.struct(*_RECEIPT).alias("_stored")
        )
        changes = (
            incoming.join(stored, "tweet_id", "left")
            .where(F.col("_stored").isNull() | (F.struct(*_RECEIPT) < F.col("_stored")))
            .select(*_PART_COLUMNS)
        )
        self._commit(changes, version, "delta")
        return version

    def compact(self) -> None:
        """Write the current rows as a new base once ``compact_every`` deltas have gathered.

        Separate from ``merge``: if it fails, the store reads as before and can be compacted later.
        """
        rows, live = self._live_rows()
        if sum(c.kind == "delta" for c in live) >= self.compact_every:
            self._commit(first_received(rows).select(*_PART_COLUMNS), live[-1].version + 1, "base")


def merge_capture_in_batches(store: TweetStore, capture: DataFrame, batches: int) -> int:
    """Merge the whole capture as ``batches`` groups of whole files.

    Groups are ranges of file names, so a scan can skip the row groups of other ranges. Only
    the first name of each range comes to the driver; the window over names has a row a file.
    """
    files = capture.select("file_name").distinct()
    ranges = files.withColumn("group", F.ntile(batches).over(Window.orderBy("file_name")))
    starts = [r[0] for r in ranges.groupBy("group").agg(F.min("file_name")).orderBy("group").select(F.col("min(file_name)")).collect()]
    version = 0
    for start, end in zip(starts, [*starts[1:], None], strict=True):
        rows = capture.where(F.col("file_name") >= start)
        version = store.merge(rows if end is None else rows.where(F.col("file_name") < end))
        store.compact()
    return version


def tweet_store_merge(spark: SparkSession, data_dir: str, batches: int = 4) -> DataFrame:
    """Build a fresh store from the capture, merged in file batches; return its rows."""
    store = TweetStore(spark, work_dir(spark, "tweet_store"))
    merge_capture_in_batches(store, read_capture(spark, data_dir), batches)
    return store.read()


# Equivalent DuckDB SQL: the store after merging every capture file.
TWEET_STORE_SQL = S.with_ctes(
    S.PARSED,
    S.TWEETS_EXT,
    body="""
SELECT tweet_id, text, user_id, user_name, followers_count, language, is_retweet,
       retweeted_user_id, retweeted_tweet_id, timestamp_ms, received_at
FROM tweets_ext
QUALIFY row_number() OVER (
  PARTITION BY tweet_id ORDER BY received_at, file_name, line_no) = 1""",
)
