"""Every pipeline stage on odd documents with extra columns that share names with the operators' own."""

from __future__ import annotations

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")

EXTRA = ["cut", "target", "source_size", "whole", "score", "repetitions", "kept_lines", "kept", "component_id", "key", "_lost_keys"]
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, " + ", ".join(f"`{name}` string" for name in EXTRA)


def _rows() -> list[tuple]:
    """Made-up documents: one text three times, null and empty texts, a repeated row, nulls everywhere."""
    long = "the same words stand here for every copy of this text to be found again"
    texts = ["first words of a text\nA line that comes twice", "other words\na line that comes twice ", long, long, long, None, "", "x " * 50_000]
    rows = [(i, text, "en", [None, "a", "b"][i % 3], len(text or ""), *EXTRA) for i, text in enumerate(texts)]
    return [*rows, rows[0], (None,) * len(rows[0]), (99, *(None,) * (len(rows[0]) - 1))]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("tables")
    labels = [(0, 1, 0), (1, 1, 0), (2, 1, 0), (5, 1, None), (7, None, 0)]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return str(path)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES, ids=[name for name, _ in corpus_pipeline.STAGES])
def test_stage_keeps_extra_columns_and_survives_odd_rows(spark, folder, name, stage):
    docs = spark.createDataFrame(_rows(), SCHEMA).repartition(3)
    out = stage(spark, docs, folder)
    rows = out.collect()
    assert rows
    if stage is corpus_pipeline.STAGES[-1][1]:
        assert out.columns == ["doc_id", "token_ids", "n_tokens"] and len(rows) == len(_rows())
    else:
        assert out.columns == docs.columns
        assert all([row[c] for c in EXTRA] in (EXTRA, [None] * len(EXTRA)) for row in rows)
    empty = stage(spark, spark.createDataFrame([], SCHEMA), folder)
    assert empty.columns == out.columns and empty.collect() == []


def test_decisions_take_effect(spark, folder):
    docs = spark.createDataFrame(_rows(), SCHEMA)
    stages = dict(corpus_pipeline.STAGES)
    left = {r["doc_id"]: r["text"] for r in stages["lines"](spark, docs, folder).collect()}
    assert left[0] == _rows()[0][1] and left[1] == "other words" and left[5] is None and left[6] == ""
    once = [r["doc_id"] for r in stages["near copies"](spark, docs, folder).collect()]
    assert sorted(-1 if i is None else i for i in once) == [-1, 0, 0, 1, 2, 5, 6, 7, 99]
