"""Approximate top-k and distinct counts stay within their stated bounds."""

from __future__ import annotations

from collections import Counter

import pytest

from warbler.operators.approx import approx_top_counts
from warbler.plans import bigram_queries as BQ
from warbler.plans import retweet_queries as RQ
from warbler.plans import text_queries as XQ


def _check_top_k(estimates: dict, exact: Counter, n: int, k: int = 10, eps: float = 0.001):
    ranked = sorted(exact.values(), reverse=True)
    c10 = ranked[k - 1] if len(ranked) >= k else 0
    assert len(estimates) == min(k, len(exact))
    for key, count in exact.items():
        if count > c10 + 2 * eps * n:
            assert key in estimates
    for key, est in estimates.items():
        assert exact[key] >= c10 - 2 * eps * n
        assert abs(est - exact[key]) <= eps * n


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_approx_top_bigrams_bounds(spark, data_root, dataset):
    d = str(data_root / dataset)
    exact = Counter({r.bigram: r.bigram_count for r in BQ.bigram_counts(spark, d).collect()})
    est = {r.bigram: r.estimated_count for r in BQ.approx_top_bigrams(spark, d).collect()}
    _check_top_k(est, exact, sum(exact.values()))


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_approx_top_users_bounds(spark, data_root, dataset):
    d = str(data_root / dataset)
    exact = Counter(
        {r.retweeted_user_id: r.retweet_count for r in RQ.retweets_per_user(spark, d).collect()}
    )
    est = {
        r.retweeted_user_id: r.estimated_count
        for r in RQ.approx_top_retweeted_users(spark, d).collect()
    }
    _check_top_k(est, exact, sum(exact.values()))


def test_approx_top_counts_on_a_skewed_long_tail(spark):
    # One key holds a third of the rows, a few are popular, the rest is a long tail
    # spread thinly over many tasks, so most local counts fall under the threshold.
    rows = [("hot",)] * 30000 + [(f"warm{i}",) for i in range(20) for _ in range(900)]
    rows += [(f"tail{i}",) for i in range(42000)]
    df = spark.createDataFrame(rows, "key string").repartition(64)
    exact = Counter(r[0] for r in rows)
    est = {r.key: r.estimated_count for r in approx_top_counts(df, "key", 10, 0.001).collect()}
    _check_top_k(est, exact, len(rows))


def test_approx_top_counts_keeps_k_rows_on_flat_data(spark):
    rows = [(f"k{i}",) for i in range(5000)]
    df = spark.createDataFrame(rows, "key string").repartition(16)
    est = approx_top_counts(df, "key", 10, 0.001).collect()
    assert len(est) == 10


def test_approx_vocabulary_size_within_five_percent(spark, data_root):
    d = str(data_root / "sf0.01")
    exact = XQ.vocabulary_size(spark, d).first().distinct_words
    estimate = XQ.approx_vocabulary_size(spark, d).first().distinct_words
    assert abs(estimate - exact) <= 0.05 * exact
