"""The Merkle manifest against a tree built node by node in Python."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from warbler.llm import merkle

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, leaf string, tree string"


def _hash(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(row: tuple) -> str:
    doc_id, text, lang, source, n_chars = row[:5]
    return _hash(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)])


def _root(nodes: list[str]) -> str:
    while len(nodes) > 1:
        nodes = [_hash(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0]


def _rows() -> list[tuple]:
    """Made-up documents: one language holds most, one a single row; with nulls and repeated rows."""
    rows = [(i, f"text {i} é漢", "en", "web", i, "x", "y") for i in range(37)]
    rows += [(100 + i, None if i == 1 else "", None, None, None, None, None) for i in range(3)]
    rows += [(200, "seul", "fr", "a", 4, "", ""), (201, "a", "Z", "a", 1, "", ""), (202, "b", "é", "a", 1, "", "")]
    return [*rows, rows[5], rows[5], (None, "no id", "en", "web", 5, "", "")]


def _expected_root(rows: list[tuple]) -> str:
    trees: dict[bytes, list[tuple]] = {}
    for row in rows:
        trees.setdefault(b"" if row[2] is None else b"=" + row[2].encode(), []).append(row)
    order = lambda row: (row[0] is not None, row[0] or 0, _leaf(row))
    return _root([_root([_leaf(r) for r in sorted(trees[lang], key=order)]) for lang in sorted(trees)])


@pytest.fixture(params=[10, 2], ids=["one record a tree", "records of two levels"])
def levels(request, monkeypatch):
    monkeypatch.setattr(merkle, "LEVELS", request.param)
    monkeypatch.setattr(merkle, "WIDTH", 1 << request.param)


def test_every_proof_leads_to_the_root(spark, levels):
    docs = spark.createDataFrame(_rows(), SCHEMA).repartition(4)
    manifest = merkle.build(docs, keep=("doc_id",))
    assert manifest.root == _expected_root(_rows())
    found = merkle.proofs(manifest).select("leaf", merkle.folded("leaf", "proof").alias("root")).collect()
    assert sorted(r["leaf"] for r in found) == sorted(_leaf(r) for r in _rows())
    assert {r["root"] for r in found} == {manifest.root}
    one = merkle.proofs(manifest, manifest.leaves.where("doc_id = 200")).collect()
    assert [r["leaf"] for r in one] == [_leaf(next(r for r in _rows() if r[0] == 200))]


def test_any_changed_field_is_found(spark):
    docs = spark.createDataFrame(_rows()[:40], SCHEMA)
    # Made-up tampering: another field in each of the first five documents.
    changed = [
        F.when(F.col("doc_id") != i, F.col(name)).otherwise(F.lit(value)).alias(name)
        for i, (name, value) in enumerate(zip(merkle.FIELDS, (999, "other", "fr", -1, "text")))
    ]
    rows = merkle.delivery_report(docs.withColumn("received", F.struct(*changed))).collect()
    assert rows[0].asDict().keys() == {
        "doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"
    }
    assert sorted(r["doc_id"] for r in rows if not r["verified"]) == [0, 1, 2, 3, 4]
    assert len(rows) == 40


def test_proof_digest_joins_siblings_from_the_leaf_up(spark):
    rows = [(i, str(i), "en", "s", 1, "", "") for i in range(3)]
    leaves = [_leaf(r) for r in rows]
    manifest = merkle.build(spark.createDataFrame(rows, SCHEMA), keep=("doc_id",))
    found = merkle.proofs(manifest).select("doc_id", merkle.proof_digest("proof").alias("digest")).collect()
    last = _hash(leaves[2])
    assert {r["doc_id"]: r["digest"] for r in found} == {
        0: _hash(leaves[1], last), 1: _hash(leaves[0], last), 2: _hash(_hash(leaves[0], leaves[1]))
    }


def test_small_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    manifest = merkle.build(empty)
    assert manifest.root is None and merkle.proofs(manifest).collect() == []
    row = (1, "only", "en", None, None, None, None)
    manifest = merkle.build(spark.createDataFrame([row], SCHEMA))
    assert manifest.root == _leaf(row)
    assert [r["proof"] for r in merkle.proofs(manifest).collect()] == [[]]
