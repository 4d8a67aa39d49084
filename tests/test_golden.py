"""Hand-computed results of the three tasks on the small fixture."""

from __future__ import annotations

import pytest

from ratingscope.operators import ranking, reports, reviewers
from tests import fixtures
from tests.helpers import rows


@pytest.fixture(scope="module")
def tables(spark):
    return fixtures.business(spark), fixtures.review(spark), fixtures.users(spark)


def test_trust_rule_keeps_only_strict_passes(spark, tables):
    _, _, users = tables
    assert rows(reviewers.trusted_reviewer_ids(users)) == [("u1",), ("u2",)]
    assert len(rows(reviewers.trusted_reviewers(users))) == 3  # u2 appears twice


def test_ties_break_on_business_id(spark, tables):
    business, review, users = tables
    watches = [r.business_id for r in ranking.top_businesses_per_category(business, review, users)
               .where("category = 'Watches'").orderBy("rank").collect()]
    assert watches == ["b3", "b1", "b2", "b4", "b5"]  # b5 and b6 tie at 2.0


def test_leader_categories_and_wide_table(spark, tables):
    business, review, users = tables
    leaders = {r.business_id: (r.name, list(r.categories))
               for r in ranking.leader_categories(business, review, users).collect()}
    assert leaders["b1"] == ("Alpha", ["Gifts", "Watches"])
    wide = {r.Categories: tuple(r)[1:] for r in reports.top_states_wide(business).collect()}
    assert wide["Gifts"] == ("WI", 3.0, "AZ", 2.75, "PA", 2.0)


def test_chart_tables_agree(spark, tables):
    business, review, users = tables
    matrix = reports.timeline_matrix(business, review, users, years=["2012", "2013", "2014"])
    melt = reports.timeline_melt(business, review, users, years=["2012", "2013", "2014"])
    assert melt.count() == 3 * matrix.count()
    b2 = matrix.where("business_id = 'b2'").first()
    assert (b2.y2012, b2.y2013, b2.y2014) == (None, 5.0, None)


def test_custom_trust_bounds(spark, tables):
    from ratingscope.functions import TrustRule
    _, _, users = tables
    stricter = TrustRule(min_review_count=10)
    assert rows(reviewers.trusted_reviewer_ids(users, stricter)) == [("u2",)]
    looser = TrustRule(average_high=5.5)
    assert ("u6",) in rows(reviewers.trusted_reviewer_ids(users, looser))
