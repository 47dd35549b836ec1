"""The retweet network: influence, reach and audiences, with results worked out apart from Spark."""

from __future__ import annotations

import random
from decimal import Decimal

import numpy as np
import pytest

from warbler.operators import influence as I
from warbler.plans import retweet_queries as RQ

LINK = "user_id bigint, retweeted_user_id bigint"


def _solved(links: set[tuple[int, int]]) -> dict[int, float]:
    """PageRank from the full system of equations, users without outgoing links included."""
    users = sorted({u for link in links for u in link})
    at = {u: i for i, u in enumerate(users)}
    n = len(users)
    passed = np.zeros((n, n))
    for user, author in links:
        passed[at[author], at[user]] = 1
    out = passed.sum(axis=0)
    passed = np.where(out > 0, passed / np.maximum(out, 1), 1 / n)
    scores = np.linalg.solve(np.eye(n) - 0.85 * passed, np.full(n, 0.15 / n))
    return dict(zip(users, scores))


def _cases() -> dict[str, list[tuple[int, int]]]:
    """Made-up networks: a cycle, a chain, a star whose centre retweets back, and a random one."""
    rng = random.Random(1)
    return {
        "cycle": [(1, 2), (2, 3), (3, 1)],
        "chain": [(i, i + 1) for i in range(30)],
        "star": [(i, 0) for i in range(1, 200)] + [(0, 7)],
        "random": [(rng.randrange(60), int(rng.paretovariate(1)) % 60) for _ in range(400)],
        "repeated and own": [(1, 2), (1, 2), (2, 2), (3, 3), (4, 2), (1, 4)],
    }


@pytest.mark.parametrize("name", list(_cases()))
def test_influence_solves_the_equations(spark, name):
    rows = _cases()[name]
    links = {(u, v) for u, v in rows if u != v}
    expected = _solved(links)
    found = {r["user_id"]: r for r in I.retweet_influence(spark.createDataFrame(rows, LINK)).collect()}
    assert found.keys() == expected.keys()
    for user, row in found.items():
        assert row["score"] == pytest.approx(expected[user], rel=1e-3)
        assert row["retweeters"] == sum(author == user for _, author in links)
    assert sum(r["score"] for r in found.values()) == pytest.approx(1, rel=1e-3)
    assert len({r["score"] for r in found.values() if not r["retweeters"]}) <= 1


def test_influence_of_the_capture(spark, data_root):
    folder = str(data_root / "sf0.001")
    links = {tuple(r) for r in I.retweet_links(RQ.retweets(spark, folder)).collect()}
    found = RQ.retweet_influence(spark, folder)
    assert found.dtypes == [("user_id", "bigint"), ("retweeters", "bigint"), ("score", "double")]
    assert {r["user_id"]: r["score"] for r in found.collect()} == pytest.approx(_solved(links), rel=1e-3)


def test_no_links_give_no_rows(spark):
    for rows in ([], [(1, 1)]):
        assert I.retweet_influence(spark.createDataFrame(rows, LINK)).collect() == []


def test_reach_counts_each_user_once_and_stays_exact(spark):
    most = 2**63 - 1
    rows = [(1, 10, 5), (1, 10, 7), (1, 11, 0), (1, 10, 6), (2, 10, most), (2, 11, most), (2, 12, most)]
    found = I.tweet_reach(spark.createDataFrame(rows, "retweeted_tweet_id bigint, user_id bigint, followers_count bigint"))
    assert {tuple(r) for r in found.collect()} == {(1, 2, Decimal(7)), (2, 3, Decimal(3 * most))}
    assert dict(found.dtypes)["reach"] == "decimal(38,0)"


def test_overlap_of_audiences(spark):
    rows = [(1, 10), (1, 20), (1, 10), (2, 10), (2, 20), (3, 20), (4, 30), (10, 10), (3, 40)]
    found = {tuple(r) for r in I.audience_overlap(spark.createDataFrame(rows, LINK)).collect()}
    assert found == {(10, 20, 2, 2 / 4), (20, 40, 1, 1 / 3)}
