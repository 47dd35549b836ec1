"""Plan shape: one parse per line, one scan per job, pruned reads, no Python in core plans."""

from __future__ import annotations

import re

import pytest

from warbler.plans import bigram_queries as BQ
from warbler.plans import retweet_queries as RQ
from warbler.plans import text_queries as XQ
from warbler.plans import tweet_queries as TQ

PYTHON_NODES = re.compile(r"BatchEvalPython|ArrowEvalPython|MapInPandas|FlatMapGroupsInPandas")


def final_plan(df) -> str:
    """The executed plan after adaptive re-planning (runs the query)."""
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    return text.split("== Initial Plan ==")[0]


@pytest.fixture(scope="module")
def sf(data_root):
    return str(data_root / "sf0.001")


CORE = [
    TQ.ingest_tweets,
    TQ.ingest_tweets_ext,
    TQ.rejected_lines,
    TQ.capture_quality_by_file,
    TQ.duplicate_tweet_ids,
    TQ.dedup_tweets_ext,
    TQ.language_counts,
    TQ.language_filter,
    TQ.requested_tweets,
    TQ.tweet_bigrams,
    BQ.bigram_counts,
    BQ.top_bigrams,
    BQ.bigram_counts_by_language,
    BQ.top_bigrams_per_language,
    RQ.attach_authors,
    RQ.best_tweet_per_user,
    RQ.conflicting_tweet_authors,
    RQ.most_retweeted,
    RQ.most_retweeted_per_language,
    RQ.most_retweeted_dedup,
    RQ.rank_retweeted_tweets,
    XQ.word_counts,
    XQ.vocabulary_size,
]


@pytest.mark.parametrize("query", CORE, ids=[q.__name__ for q in CORE])
def test_core_plans_stay_in_the_jvm_and_parse_once(spark, sf, query):
    plan = final_plan(query(spark, sf))
    assert not PYTHON_NODES.search(plan)
    # Each capture line is parsed exactly once, however many branches use it.
    # The full ranking parses while it writes its numbered rows; the final plan reads those.
    parsed_before = query is RQ.rank_retweeted_tweets or query.__module__.endswith("text_queries")
    assert plan.count("from_json(") == (0 if parsed_before else 1)


def test_most_retweeted_scans_the_capture_once(spark, sf):
    plan = final_plan(RQ.most_retweeted(spark, sf))
    assert plan.count("FileScan parquet") == 1
    assert "ReusedExchange" in plan
    assert re.search(r"BroadcastHashJoin .*LeftSemi", plan)


def test_capture_scan_reads_only_the_needed_columns(spark, sf):
    plan = final_plan(RQ.retweets_per_user(spark, sf))
    assert "ReadSchema: struct<value:string>" in plan


def test_top_k_plans_as_take_ordered(spark, sf):
    assert "TakeOrderedAndProject" in final_plan(BQ.top_bigrams(spark, sf))


def test_per_group_top_k_limits_before_the_shuffle(spark, sf):
    plan = final_plan(BQ.top_bigrams_per_language(spark, sf))
    assert "WindowGroupLimit" in plan
    plan = final_plan(TQ.dedup_tweets_ext(spark, sf))
    assert "WindowGroupLimit" in plan


def test_counts_aggregate_partially_before_the_shuffle(spark, sf):
    plan = final_plan(XQ.word_counts(spark, sf))
    assert "partial_count" in plan


@pytest.mark.parametrize("query", [BQ.approx_top_bigrams, RQ.approx_top_retweeted_users])
def test_approximate_top_k_parses_once_and_only_counts_in_arrow(spark, sf, query):
    plan = final_plan(query(spark, sf))
    assert plan.count("from_json(") == 1
    assert "MapInArrow" in plan
    assert not re.search(r"BatchEvalPython|ArrowEvalPython|MapInPandas", plan)
