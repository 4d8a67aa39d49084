"""Each edge-case decision on top of the small fixture."""

from __future__ import annotations

import pytest
from pyspark.errors import PythonException, SparkRuntimeException

from ratingscope.operators import business as biz
from ratingscope.operators import ranking, ratings, reviewers, stats
from ratingscope.sources.jsonlines import read_json_records
from ratingscope.sources.tables import REVIEW
from tests import fixtures
from tests.helpers import rows


def test_unreadable_json_line_dropped_or_strict(spark, tmp_path):
    path = tmp_path / "business.json"
    # Made-up lines: one record, one broken line, one blank line.
    path.write_text('{"business_id":"b1","name":"A","state":"AZ","stars":4,"categories":["X"]}\n'
                    "{broken\n\n")
    assert read_json_records(spark, str(path), "business").count() == 1
    with pytest.raises((SparkRuntimeException, PythonException, Exception)):
        read_json_records(spark, str(path), "business", strict=True).collect()


def test_blank_lines_ignored_in_strict_mode(spark, tmp_path):
    path = tmp_path / "review.json"
    path.write_text('{"review_id":"r1","business_id":"b1","user_id":"u1","stars":"4.5","date":"2013"}\n'
                    "   \n\n")
    got = read_json_records(spark, str(path), "review", strict=True).collect()
    assert [(r.review_id, r.stars) for r in got] == [("r1", 4.5)]


def test_business_without_state_counts_only_in_task1(spark):
    b = fixtures.business(spark, [("b10", "Zed", None, 5.0, ["Watches"])])
    r = fixtures.review(spark, [("b10", "u1", 5.0, "2013-01-01")])
    u = fixtures.users(spark)
    leaders = [x.business_id for x in ranking.top_businesses_per_category(b, r, u).collect()]
    assert "b10" in leaders
    assert biz.state_category_ratings(b).count() == biz.state_category_ratings(fixtures.business(spark)).count()


def test_category_string_is_left_out(spark):
    from ratingscope.sources.jsonlines import parse_records
    lines = spark.createDataFrame(
        [('{"business_id":"b1","name":"A","state":"AZ","stars":4,"categories":"Gifts, Watches"}',)], "line string")
    parsed = parse_records(lines, "business")
    assert parsed.first().categories is None
    assert biz.business_categories(parsed).count() == 0


def test_short_date_counts_overall_not_yearly(spark):
    r = fixtures.review(spark, [("b5", "u1", 4.0, "13")])
    u = fixtures.users(spark)
    avg = {x.business_id: x.avg_stars for x in ratings.business_avg_rating(r, u).collect()}
    assert avg["b5"] == 3.0
    yearly = rows(ratings.business_yearly_rating(r, u).where("business_id = 'b5'"))
    assert yearly == [("b5", "2013", 2.0, 1)]


def test_repeated_business_record_pools_categories(spark):
    b = fixtures.business(spark, [("b1", "Zulu", "AZ", 1.0, ["Clocks"])])
    profile = biz.business_profiles(b).where("business_id = 'b1'").first()
    assert profile.name == "Zulu" and list(profile.categories) == ["Clocks", "Gifts", "Watches"]
    assert profile.records == 2
    leaders = ranking.top_businesses_per_category(b, fixtures.review(spark), fixtures.users(spark))
    assert {r.category for r in leaders.where("business_id = 'b1'").collect()} == {"Clocks", "Gifts", "Watches"}


# Made-up key values that file systems or partition folders could mangle.
AWKWARD_KEYS = ["Tools/Hardware", "a=b %c", "", " padded ", "100", "null", "__HIVE_DEFAULT_PARTITION__",
                "\u0001marked", "x\ny", "é 日本", "#?"]


def test_case_and_space_variants_are_separate(spark):
    b = fixtures.business(spark, [("g1", "G", "AZ", 4.0, ["gifts", "Gifts "])])
    cats = {r.category for r in biz.state_category_ratings(b).collect()}
    assert {"Gifts", "gifts", "Gifts "} <= cats


def test_quoted_and_fractional_numbers(spark):
    from ratingscope.sources.jsonlines import parse_records
    # Made-up user line with quoted and fractional numbers.
    lines = spark.createDataFrame(
        [('{"user_id":"u1","votes":{"useful":"3","funny":1.9},"review_count":2.7,"average_stars":"4.5"}',)],
        "line string")
    u = parse_records(lines, "user").first()
    assert (u.votes.useful, u.votes.funny, u.review_count, u.average_stars) == (3, 1, 2, 4.5)


def test_null_category_elements_are_dropped(spark):
    b = fixtures.business(spark, [("z1", "Z", "AZ", 4.0, ["Gifts", None, "Watches"])])
    assert biz.business_categories(b).where("business_id = 'z1'").count() == 2


def test_trusted_reviews_not_multiplied_by_repeated_users(spark):
    kept = reviewers.trusted_reviews(fixtures.review(spark), fixtures.users(spark))
    assert kept.where("user_id = 'u2'").count() == 4


def test_reviewer_activity_with_copies_and_missing_fields(spark):
    nan = float("nan")
    found = [("r1", "b1", "u1", 5.0, "2012-01-01"), ("r2", "b1", "u1", 2.0, "2010-02-30"), ("r3", "b2", "u1", None, "2014-05-05"),
             ("r4", None, "u1", nan, None), ("r5", None, "u1", 2.0, "2011-07-07"), ("r6", None, "u2", nan, "n/a"),
             ("r7", "b1", None, 4.0, "2012-01-01"), ("r8", "b1", "u3", nan, None)]
    reviews = spark.createDataFrame(found * 3, REVIEW)
    assert {tuple(r) for r in stats.user_review_activity(reviews).collect()} == {
        ("u1", 5, 2, 3.0, "2011", "2014"), ("u2", 1, 0, None, None, None), ("u3", 1, 1, None, None, None)}
    assert stats.user_review_activity(reviews.limit(0)).collect() == []
