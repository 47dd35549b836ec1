"""Readers for the workload's Parquet tables.

``data_dir`` is any folder or URI Spark can read (local path, ``hdfs://``,
``s3a://`` ...); each table is ``<data_dir>/<name>.parquet``. Readers select only
the columns the workload uses, so the scan's ``ReadSchema`` stays narrow.

A scan has as many tasks as its files and row groups give it. ``tasks`` deals the rows
over more tasks before the parse; that moves every raw line, so it only pays for a few
large row groups on a cluster with many idle cores, and it is off unless asked for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from warbler.session import work_dir


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as a table in the session's shared checkpoint folder and read back.

    Later steps read the stored rows instead of computing them again, so the lineage stays
    short and a lost executor costs only the tasks it was running. The folder is new for every
    call and stays until the cluster clears its checkpoint folder, because results that are
    still to be computed may read it.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def read_capture(spark: SparkSession, data_dir: str, tasks: int | None = None) -> DataFrame:
    """``tweet_capture``: ``value`` (one raw received line), ``file_name``, ``line_no``,
    ``received_at``."""
    rows = read_table(spark, data_dir, "tweet_capture")
    rows = rows.select("value", "file_name", "line_no", "received_at")
    return rows.repartition(tasks) if tasks else rows


def read_text_lines(spark: SparkSession, data_dir: str, tasks: int | None = None) -> DataFrame:
    """``text_lines``: ``value`` (one line of text), ``file_name``, ``line_no``."""
    rows = read_table(spark, data_dir, "text_lines").select("value", "file_name", "line_no")
    return rows.repartition(tasks) if tasks else rows


def read_lang_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """``lang_tags``: ``lang``, ``lang_name``, ``requested``."""
    return read_table(spark, data_dir, "lang_tags").select("lang", "lang_name", "requested")
