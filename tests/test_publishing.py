"""The mart, the pages, category names, adjusted ratings and the tasks on raw lines."""

from __future__ import annotations

import json

import numpy as np
import pytest
from pyspark.sql import functions as F
from ratingscope.operators import categories, publishing, quality
from ratingscope.operators.adjusted import _through_reviewers, reviewer_adjusted_ratings
from ratingscope.plans import batch
from ratingscope.sources.tables import BUSINESS, REVIEW, Tables
from tests import fixtures
from tests.helpers import rows


def test_mart_moves_reviews_once_for_each_join(spark):
    mart = [fixtures.review(spark), fixtures.business(spark), fixtures.users(spark)]
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = publishing.review_mart(*mart)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert len([line for line in plan.splitlines() if "Exchange hashpartitioning(_user" in line]) == 1
    assert "Exchange hashpartitioning(review_id" not in plan
    # The one merge join is between the profiles and states of businesses: reviews are not sorted to be joined.
    assert plan.count("ShuffledHashJoin") == 2 and plan.count("SortMergeJoin") == 1


def test_mart_keeps_reviews_without_matches_and_copies_once(spark):
    odd = [(None, None, 3.0, "2013-01-01"), ("bX", None, None, None), (None, "u1", 2.0, ""), ("b1", "uX", 1.0, "2013")]
    reviews = fixtures.review(spark, odd)
    mart = publishing.review_mart(reviews.union(reviews), fixtures.business(spark), fixtures.users(spark))
    assert rows(mart.select(reviews.columns)) == rows(reviews)
    found = {r.review_id: (r.year, r.name, r.state, r.categories, r.trusted) for r in mart.collect()}
    assert [found[f"r{i}"] for i in range(21, 25)] == [
        ("2013", None, None, None, False), (None, None, None, None, False), (None, None, None, None, True),
        ("2013", "Alpha", "AZ", ["Gifts", "Watches"], False)]


def test_places_in_large_groups(spark):
    people = spark.range(5000).select((F.col("id") % 7 == 0).alias("group"), (F.col("id") % 40).alias("score"), "id")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = publishing.place_in_groups(people, ["group"], [F.desc("score"), F.asc("id")]).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    for group in (True, False):
        own = sorted((r.place, -r.score, r.id, r.members) for r in found if r.group == group)
        assert [place for place, *_ in own] == list(range(1, len(own) + 1))
        assert [o[1:3] for o in own] == sorted(o[1:3] for o in own)
        assert {members for *_, members in own} == {len(own)}


def test_category_names_settle(spark):
    lists = [["Pizza ", "pizza", None, "Pizza"], ["Pizza"], ["PIZZA", "Bars\t &  Pubs"], [], None, ["pizza", "Café", "Cafe"]]
    business = spark.createDataFrame([(f"b{i % 4}", "n", "AZ", 1.0, c) for i, c in enumerate(lists)], BUSINESS)
    names = categories.unify_category_names(business)
    found = {r.spelling: (r.name, r.records) for r in names.collect()}
    assert found == {"Pizza ": ("Pizza", 1), "pizza": ("Pizza", 2), "Pizza": ("Pizza", 2), "PIZZA": ("Pizza", 1),
                     "Bars\t &  Pubs": ("Bars & Pubs", 1), "Café": ("Café", 1), "Cafe": ("Cafe", 1)}
    renamed = categories.rename_categories(business, names)
    assert sorted((r.categories for r in renamed.collect()), key=repr) == sorted(
        [["Pizza", "Pizza", None, "Pizza"], ["Pizza"], ["Pizza", "Bars & Pubs"], [], None, ["Pizza", "Café", "Cafe"]], key=repr)
    again = categories.unify_category_names(renamed)
    assert all(r.spelling == r.name for r in again.collect())


def test_sums_through_reviewers(spark):
    pairs = spark.createDataFrame([(0, 0, 1), (0, 1, 2), (1, 1, 1)], "user_ix int, business_ix int, n long")
    values = spark.createDataFrame([(0, 1.0), (1, -2.0)], "business_ix int, value double")
    back = {r.business_ix: r.back for r in _through_reviewers(pairs, values, 5.0).collect()}
    assert back == pytest.approx({0: -3 / 8, 1: 2 * -3 / 8 - 2 / 6})


def dense_solution(reviews, penalty=5.0):
    """Adjusted stars from the normal equations of all offsets at once."""
    users, shops = (sorted({r[i] for r in reviews}) for i in (2, 1))
    design = np.zeros((len(reviews), len(users) + len(shops)))
    for row, r in enumerate(reviews):
        design[row, users.index(r[2])] = design[row, len(users) + shops.index(r[1])] = 1
    stars = np.array([r[3] for r in reviews])
    offsets = np.linalg.solve(design.T @ design + penalty * np.eye(design.shape[1]), design.T @ (stars - stars.mean()))
    return {shop: stars.mean() + offsets[len(users) + i] for i, shop in enumerate(shops)}


@pytest.mark.parametrize("hot", [False, True])
def test_adjusted_ratings_equal_a_dense_solution(spark, hot):
    draw = np.random.default_rng(4)
    used = [(f"r{i}", f"b{int(draw.integers(40) ** (0.5 if hot else 1))}", f"u{int(draw.integers(60) ** (0.4 if hot else 1))}",
             float(draw.integers(1, 6)), None) for i in range(3000 if hot else 300)]
    odd = [("x1", None, "u1", 5.0, None), ("x2", "b1", None, 5.0, None), ("x3", "b1", "u1", float("nan"), None),
           ("x4", "b1", "u1", float("inf"), None), ("x5", "b1", "u1", None, None)]
    found = reviewer_adjusted_ratings(spark.createDataFrame(used + used[:50] + odd, REVIEW)).collect()
    expected = dense_solution(used)
    assert {r.business_id for r in found} == set(expected)
    for r in found:
        assert r.adjusted_stars == pytest.approx(expected[r.business_id], abs=2e-4)
        own = [x[3] for x in used if x[1] == r.business_id]
        assert r.reviews == len(own) and r.avg_stars == pytest.approx(np.mean(own))


def test_adjusted_ratings_of_equal_or_no_stars(spark):
    same = spark.createDataFrame([(f"r{i}", f"b{i % 3}", f"u{i % 2}", 4.0, None) for i in range(9)], REVIEW)
    assert all(r.adjusted_stars == r.avg_stars == 4.0 for r in reviewer_adjusted_ratings(same).collect())
    assert reviewer_adjusted_ratings(same.limit(0)).collect() == []


def test_kept_records_match_their_counts(spark, data_root):
    t = Tables(spark, f"{data_root}/odd")
    records = quality.drop_incomplete_records(t.business, t.review, t.users)
    counts = quality.record_completeness(t.business, t.review, t.users)
    assert rows(records.groupBy("consumer").count()) == rows(counts.select("consumer", "kept"))
    only = quality.drop_incomplete_records(t.business, t.review, t.users, ["trust"])
    assert {r.consumer for r in only.collect()} == {"trust"}


def test_tasks_without_trusted_reviewers(spark, scratch):
    lines = spark.createDataFrame([('{"business_id": "b", "name": "n", "state": "AZ", "stars": "4", "categories": ["X"]}',)], "line string")
    found = batch.tasks_from_json_lines(spark, lines, lines.limit(0), lines.limit(0), scratch)
    assert {(r.task, r.label, r.business_id) for r in found.collect()} == {("task2", "AZ", None), ("task3", "X", None)}
