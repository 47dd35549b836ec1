"""An append-only commit table for folders of Parquet parts.

A writer first writes a part folder completely, then appends one commit row
naming it. Readers trust only committed parts, so a writer that fails part-way
leaves nothing visible, and nothing is ever overwritten or deleted.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


COMMIT_SCHEMA = "version bigint, part string, kind string, committed_at timestamp"


class CommitLog:
    """Commit rows ``(version, part, kind, committed_at)`` stored at ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def rows(self) -> DataFrame | None:
        """All commit rows, or None before the first commit."""
        try:
            return self.spark.read.schema(COMMIT_SCHEMA).parquet(self.path)
        except AnalysisException as err:
            if err.getCondition() == "PATH_NOT_FOUND":
                return None
            raise

    def latest(self, kind: str, at_most: int | None = None) -> tuple[int, str] | None:
        """(version, part) of the newest commit of ``kind`` (with a version of at most
        ``at_most`` if given); one row reaches the driver."""
        rows = self.rows()
        if rows is None:
            return None
        rows = rows.where(F.col("kind") == kind)
        if at_most is not None:
            rows = rows.where(F.col("version") <= at_most)
        top = rows.orderBy(F.desc("version")).take(1)
        return (top[0].version, top[0].part) if top else None

    def append(self, version: int, part: str, kind: str) -> None:
        commit = self.spark.createDataFrame(
            [(version, part, kind)], "version bigint, part string, kind string"
        ).withColumn("committed_at", F.current_timestamp())
        commit.coalesce(1).write.mode("append").parquet(self.path)


def new_part_name() -> str:
    return uuid.uuid4().hex
