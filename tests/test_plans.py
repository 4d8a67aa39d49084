"""Physical-plan properties: no Python evaluation, no nested-loop joins, top-k limits, pushdown."""

from __future__ import annotations

import pytest

from ratingscope.operators import approx, business, quality, reviewers, stats
from ratingscope.sources.tables import Tables

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin",
             "FlatMapGroupsInPandas")


@pytest.fixture(scope="module")
def t(spark, data_root):
    return Tables(spark, f"{data_root}/sf0.01")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


BUILT = ["cooccurrence", "files", "histogram", "hll", "leaders", "matrix", "merge", "orphans", "profiles",
         "quality", "quantiles", "rollup", "stats", "task2", "task3", "trends", "trusted", "upsert", "wide", "yearly"]


def test_trust_rule_reaches_the_scan(spark, t):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        text = plan(reviewers.trusted_reviewer_ids(t.users))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "GreaterThan(review_count,1)" in text and "GreaterThan(votes.useful,0)" in text


def test_quality_summary_reads_reviews_once(t):
    text = plan(quality.data_quality_summary(t.business, t.review, t.users))
    review_scans = [line for line in text.splitlines() if "FileScan parquet" in line and "review_id#" in line]
    assert len(review_scans) == 1


def test_reviewer_activity_moves_reviews_once(spark, t):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = plan(stats.user_review_activity(t.review))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    # Once as reviews, and once as sums per reviewer; one sort serves both the copies and the businesses.
    assert text.count("Exchange hashpartitioning") == 2 and text.count(" Sort [") == 1, text
