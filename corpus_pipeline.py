"""From raw documents to a tokenised training mix.

Documents of low quality go, then repeated lines, then near copies. The rest is mixed to source
weights and encoded. Each stage takes the table that the one before it wrote.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warbler.llm import byte_bpe, line_dedup, mixing, near_duplicates, quality
from warbler.llm.tables import read_documents, written
from warbler.sources.tables import read_table


def _packed(docs: DataFrame, *used: str) -> DataFrame:
    """The ``used`` columns, and all columns as they came in the struct ``_row``. Extra columns of any
    name then pass through an operator without meeting its own."""
    return docs.select(*used, F.struct("*").alias("_row"))


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that a classifier trained on the table ``labels`` does not reject."""
    model = quality.fit(docs, read_table(spark, data_dir, "labels"))
    scored = quality.with_score(_packed(docs, "text"), model)
    return scored.where(F.col("score") >= quality.THRESHOLD).select("_row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without the lines that a document with a smaller id has too."""
    index = line_dedup.LineIndex.empty(spark).with_documents(docs)
    left = line_dedup.drop_repeated_lines(_packed(docs, "doc_id", "text"), index)
    text = F.when(F.col("text").isNotNull(), F.array_join("kept_lines", "\n"))
    changed = {"text": text, "n_chars": F.char_length(text).cast("long")}
    return left.select(*[changed.get(name, F.col("_row")[name]).alias(name) for name in docs.columns])


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles."""
    groups = near_duplicates.near_duplicates(docs)
    copies = groups.groupBy("doc_id").agg(F.bool_or("kept").alias("_kept")).where("not _kept")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix takes them, with source weights 1, 2, 3 in turn."""
    sized = mixing.sized_documents(docs)
    plan = mixing.plan_mix(sized, mixing.rotating_weights(sized))
    mixed = mixing.with_repetitions(_packed(docs, "doc_id", "source"), plan)
    return mixed.select("_row", F.explode(F.array_repeat(F.lit(0), F.col("repetitions")))).select("_row.*")


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``doc_id``, ``token_ids`` and ``n_tokens`` of every text, by the vocabulary in the folder that
    the environment variable TOKENIZER_DIR names."""
    bpe = byte_bpe.ByteBPE.from_file(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.VOCABULARY_FILE))
    return byte_bpe.encode_documents(docs, bpe).withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", keep_good_documents),
    ("lines", drop_repeated_lines),
    ("near copies", drop_near_copies),
    ("mix", mix_sources),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents``; each result but the last is written and read again."""
    docs = read_documents(spark, data_dir)
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
