"""The corpus table, and the shared helper for intermediate tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from warbler.sources.tables import read_table, written

__all__ = ["read_documents", "written"]


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """``documents``: ``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``."""
    return read_table(spark, data_dir, "documents")
