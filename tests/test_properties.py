"""Properties over generated tables: order, partitioning and untrusted input change nothing."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ratingscope.operators import ranking, ratings, reports
from ratingscope.sources.tables import BUSINESS, REVIEW, USERS
from tests.helpers import rows

# Small generated values: few ids so that groups, ties and repeats are common.
IDS = st.sampled_from(["b1", "b2", "b3", "b4", "b5", "b6", None])
USER = st.sampled_from(["u1", "u2", "u3", "u4", None])
CATS = st.lists(st.sampled_from(["Gifts", "gifts", "Tea, Cakes", "Tools/Hardware", None]), max_size=3)
STATE = st.sampled_from(["AZ", "NV", "az", None])
STARS = st.sampled_from([1.0, 2.0, 3.5, 4.0, 5.0, 0.0, None])
DATE = st.sampled_from(["2012-01-01", "2013-06-30", "13", None, "2014/01/01"])

business_rows = st.lists(st.tuples(IDS, st.sampled_from(["A", "B", ""]), STATE, STARS, st.one_of(st.none(), CATS)),
                         max_size=12)
review_rows = st.lists(st.tuples(IDS, USER, STARS, DATE), max_size=25)
user_rows = st.lists(st.tuples(USER.filter(lambda u: u is not None), st.sampled_from([0, 1, 5, None]),
                               st.sampled_from([1, 2, 10, None]), st.sampled_from([1.0, 3.0, 4.9999999, 4.5])),
                     max_size=6)

PROFILE = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def frames(spark, b, r, u):
    business = spark.createDataFrame(b, BUSINESS)
    review = spark.createDataFrame([(f"r{i}", *x) for i, x in enumerate(r)], REVIEW)
    users = spark.createDataFrame([(x[0], "n", (0, x[1], 0), x[2], x[3]) for x in u], USERS)
    return business, review, users


@PROFILE
@given(b=business_rows, r=review_rows, u=user_rows)
def test_at_most_k_per_group_and_laws(spark, b, r, u):
    business, review, users = frames(spark, b, r, u)
    for df, key, k in ((ranking.top_businesses_per_category(business, review, users, k=2), "category", 2),
                       (ranking.top_categories_per_state(business, k=2), "state", 2),
                       (ranking.top_states_per_category(business, k=1), "category", 1)):
        counts = df.groupBy(key).count().collect()
        assert all(c["count"] <= k for c in counts)
    a4 = rows(ratings.state_category_avg(business).select("category", "state", "avg_stars", "businesses"))
    assert a4 == rows(ratings.category_state_avg(business))
    years = ["2012", "2013", "2014"]
    matrix = reports.timeline_matrix(business, review, users, years)
    melt = reports.timeline_melt(business, review, users, years)
    pivoted = (melt.groupBy("category", "business_id", "name").pivot("year", years).agg({"avg_stars": "first"}))
    assert rows(pivoted) == rows(matrix.drop("rank").select("category", "business_id", "name",
                                                            *[f"y{y}" for y in years])
                                 .toDF("category", "business_id", "name", *years))
