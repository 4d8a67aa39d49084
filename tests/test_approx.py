"""Approximate queries stay within their stated bounds against exact answers."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from ratingscope.operators import approx, reviewers, stats
from ratingscope.sources.tables import Tables


@pytest.fixture(scope="module")
def t(spark, data_root):
    return Tables(spark, f"{data_root}/sf0.1")


def test_distinct_reviewer_estimates_within_five_percent(t):
    est = {r.business_id: r.reviewers for r in approx.approx_distinct_reviewers_per_business(t.review).collect()}
    exact = {r.business_id: r.reviewers for r in stats.distinct_reviewers_per_business(t.review).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[b] - n) <= 0.05 * n for b, n in exact.items())


def test_heavy_hitters(t):
    n = t.review.where(F.col("business_id").isNotNull()).count()
    counts = {r.business_id: r.n for r in t.review.where(F.col("business_id").isNotNull())
              .groupBy("business_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    got = {r.business_id: r.reviews for r in approx.approx_heavy_hitter_businesses(t.review).collect()}
    assert {b for b, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert all(counts[b] >= 0.009 * n and abs(got[b] - counts[b]) <= 0.001 * n for b in got)


def test_quantile_ranks(t):
    from ratingscope.operators.business import category_members
    kept = reviewers.kept_reviews(t.review, t.users)
    members = category_members(t.business).select("category", "business_id")
    values = {}
    for r in members.join(kept, "business_id").select("category", "stars").collect():
        values.setdefault(r.category, []).append(r.stars)
    got = {r.category: r for r in approx.approx_category_star_quantiles(t.business, t.review, t.users).collect()}
    assert set(got) == set(values)
    for cat, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[cat].reviews == n
        for q, v in ((0.5, got[cat].p50), (0.9, got[cat].p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vs) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n


@pytest.mark.parametrize("seed", [3, 42])
def test_sample_bounds_and_reproducible(t, seed):
    sample = approx.sample_reviews_by_year(t.review, 0.01, seed=seed)
    assert sample.count() == sample.select("review_id").distinct().count()
    again = approx.sample_reviews_by_year(t.review.repartition(5), 0.01, seed=seed)
    assert sorted(r.review_id for r in sample.collect()) == sorted(r.review_id for r in again.collect())
    strata = {r.year: r.rows for r in approx.sample_strata(sample).collect()}
    unique = t.review.dropDuplicates(["review_id"])
    sizes = {r.year: r.n for r in unique.groupBy(F.when(F.length("date") >= 4, F.substring("date", 1, 4)).alias("year"))
             .agg(F.count(F.lit(1)).alias("n")).collect()}
    for year, n in sizes.items():
        assert abs(strata.get(year, 0) - n * 0.01) <= 4 * math.sqrt(n * 0.01 * 0.99) + 2


def test_bloom_filter_keeps_all_trusted_reviews(t):
    got = approx.approx_trusted_review_filter(t.review, t.users)
    exact = reviewers.trusted_reviews(t.review, t.users)
    assert exact.exceptAll(got).count() == 0
    untrusted = t.review.where(F.col("user_id").isNotNull()).count() - exact.count()
    extra = got.exceptAll(exact)
    assert extra.count() <= 0.01 * untrusted
    assert extra.where(F.col("user_id").isNull()).count() == 0


def test_an_empty_reviewer_id_counts(spark):
    review = spark.createDataFrame([("b", ""), ("b", "x"), ("c", ""), ("d", None)], "business_id string, user_id string")
    found = {r.business_id: r.reviewers for r in approx.approx_distinct_reviewers_per_business(review).collect()}
    assert found == {"b": 2, "c": 1, "d": 0}
