"""Whitening against plain numpy, with odd vectors among the rows."""

from __future__ import annotations

import math

import numpy as np
import pytest

from warbler.llm import whitening

SCHEMA = "vec_id bigint, embedding array<float>, x string, whitened int"


def _rows() -> list[tuple]:
    """Made-up vectors of dependent dimensions, a third of them equal, and odd ones."""
    random = np.random.default_rng(4)
    vectors = random.normal(size=(300, 3)) @ random.normal(size=(3, 12)) + 0.05 * random.normal(size=(300, 12))
    vectors[:100] = vectors[0]
    odd = [None, [], [1.0] * 11, [None] + [1.0] * 11, [math.nan] * 12, [math.inf] * 12, [1e30] * 12]
    ids = [*range(300), *range(1000, 1000 + len(odd))]
    rows = [(i, v, "clash", 1) for i, v in zip(ids, [*vectors.tolist(), *odd])]
    return [*rows, rows[7], (None, rows[8][1], None, None)]


@pytest.fixture(scope="module")
def vectors(spark):
    return spark.createDataFrame(_rows(), SCHEMA).repartition(5)


def _expected() -> tuple[np.ndarray, np.ndarray]:
    taken = np.array([r[1] for r in [*_rows()[:300], *_rows()[-2:]]], np.float32).astype(float)
    x = np.floor(taken * 1024).astype(np.int64) + 100_000
    n, sums = len(x), x.sum(axis=0)
    return x, (n * (x.T @ x) - np.outer(sums, sums)) / n**2


def test_products_are_exact_at_any_size():
    random = np.random.default_rng(1)
    for low, high in ((-5, 6), (0, 1), (-(1 << 50), 1 << 50)):
        x = random.integers(low, high, size=(131, 4))
        exact = x.astype(object)
        assert (whitening.bit_products(x) == exact.T @ exact).all()


def test_whitened_vectors_equal_numpy(vectors):
    rows = whitening.on_grid(vectors)
    model = whitening.fit(rows)
    x, covariance = _expected()
    assert model.n == len(x) and (model.sums == x.sum(axis=0)).all()
    variances, axes = np.linalg.eigh(covariance)
    found = whitening.whiten(rows, model, 3).collect()
    assert sorted(r["vec_id"] for r in found if r["vec_id"] is not None) == sorted([*range(300), 7])
    by_id = {r["vec_id"]: r for r in found}
    expected = (x - x.mean(axis=0)) @ axes[:, ::-1][:, :3] / np.sqrt(variances[::-1][:3])
    got = np.array([by_id[i]["whitened"] for i in range(300)])
    assert np.abs(np.abs(got) - np.abs(expected[:300])).max() < 1e-9
    exact = ((len(x) * x - x.sum(axis=0)) ** 2).sum(axis=1)
    assert [int(by_id[i]["deviation"]) for i in range(300)] == exact[:300].tolist()


def test_report_is_white_and_explains_all_variance(spark, vectors, scratch):
    vectors.write.parquet(f"{scratch}/embeddings.parquet")
    rows = whitening.whitening_report(spark, str(scratch)).collect()
    assert rows[0].asDict().keys() == {
        "vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"
    }
    assert len(rows) == 302 * 8
    assert max(r["identity_error"] for r in rows) < 1e-9
    _, covariance = _expected()
    shares = np.linalg.eigvalsh(covariance)[::-1] / np.trace(covariance)
    explained = {r["component"]: r["explained"] for r in rows}
    assert [explained[i + 1] for i in range(8)] == pytest.approx(shares[:8].tolist(), rel=1e-6)


@pytest.mark.parametrize("rows", [[], [(1, None, "", 0)], [(1, [1.0, 2.0], "", 0), (2, [1.0, 2.0], "", 0)]])
def test_tables_without_variance_give_no_rows(spark, scratch, rows):
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch}/embeddings.parquet")
    assert whitening.whitening_report(spark, str(scratch)).collect() == []


def test_dependent_dimensions_give_no_axis(spark):
    vectors = [(i, [float(i), 2.0 * i, 1.0], "", 0) for i in range(20)]
    model = whitening.fit(whitening.on_grid(spark.createDataFrame(vectors, SCHEMA)))
    assert len(model.variances) == 1
