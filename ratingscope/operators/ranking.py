"""Top-k rankings per group.

Every ranking is ``row_number`` over a window with a total order (the score
descending, then an id ascending), so ties resolve the same way on every run
and a group never holds more than k rows.  Spark plans the filter on the row
number as a window group limit: each map task keeps only its k best rows per
group before the shuffle, so a category holding a third of all businesses
still moves k rows per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratingscope.operators.business import category_members
from ratingscope.operators.ratings import (
    TIMELINE_TYPE,
    business_avg_rating,
    business_rating_summary,
    business_yearly_rating,
    category_state_avg,
    state_category_avg,
)


def top_k(df: DataFrame, by: Sequence[str], order: Sequence[Column], k: int,
          rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..k within each ``by`` group under a total ``order``."""
    w = Window.partitionBy(*by).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w).cast("int"))
            .where(F.col(rank_col) <= k))


def ranked_leaders(business: DataFrame, review: DataFrame, users: DataFrame, k: int = 5) -> DataFrame:
    """Category leaders with their overall mean, review count and timeline.

    Columns: category, rank, business_id, name, overall_stars, reviews, timeline.
    """
    summary = business_rating_summary(review, users)
    members = category_members(business).join(summary, "business_id")
    return top_k(members, ["category"], [F.desc("overall_stars"), F.asc("business_id")], k)


def top_businesses_per_category(business: DataFrame, review: DataFrame, users: DataFrame,
                                k: int = 5) -> DataFrame:
    """The k best businesses of each category by trusted mean rating."""
    summary = business_avg_rating(review, users)
    members = category_members(business).join(summary, "business_id")
    return (top_k(members, ["category"], [F.desc("avg_stars"), F.asc("business_id")], k)
            .select("category", "rank", "business_id", "name", "avg_stars"))


def top_categories_per_state(business: DataFrame, k: int = 10) -> DataFrame:
    """The k best categories of each state by unweighted mean business stars."""
    return (top_k(state_category_avg(business), ["state"],
                  [F.desc("avg_stars"), F.asc("category")], k)
            .select("state", "rank", "category", "avg_stars"))


def top_states_per_category(business: DataFrame, k: int = 3) -> DataFrame:
    """The k best states of each category by unweighted mean business stars."""
    return (top_k(category_state_avg(business), ["category"],
                  [F.desc("avg_stars"), F.asc("state")], k)
            .select("category", "rank", "state", "avg_stars"))


def leader_categories(business: DataFrame, review: DataFrame, users: DataFrame,
                      k: int = 5) -> DataFrame:
    """Each leading business with the sorted categories it leads (at most one row per id)."""
    leaders = top_businesses_per_category(business, review, users, k)
    return (leaders.groupBy("business_id", "name")
            .agg(F.array_sort(F.collect_list("category")).alias("categories")))


def leader_timelines(business: DataFrame, review: DataFrame, users: DataFrame,
                     k: int = 5) -> DataFrame:
    """Each leader's yearly timeline, once per category it leads; undated leaders give no row."""
    return (ranked_leaders(business, review, users, k)
            .where(F.size("timeline") > 0)
            .select("category", "business_id", "name", F.col("timeline").cast(TIMELINE_TYPE)))


def category_leaders_by_state(business: DataFrame, review: DataFrame, users: DataFrame,
                              k: int = 5) -> DataFrame:
    """The k best businesses of each (state, category) by trusted mean rating."""
    members = (business.where(F.col("business_id").isNotNull() & F.col("state").isNotNull()
                              & F.col("categories").isNotNull())
               .select("state", F.explode("categories").alias("category"), "business_id")
               .where(F.col("category").isNotNull())
               .distinct())
    avgs = business_avg_rating(review, users).select("business_id", "avg_stars")
    return (top_k(members.join(avgs, "business_id"), ["state", "category"],
                  [F.desc("avg_stars"), F.asc("business_id")], k)
            .select("state", "category", "rank", "business_id", "avg_stars"))


def yearly_category_leaders(business: DataFrame, review: DataFrame, users: DataFrame,
                            k: int = 5) -> DataFrame:
    """For each (category, year), the k businesses with the best trusted mean that year."""
    yearly = business_yearly_rating(review, users)
    members = category_members(business).select("category", "business_id")
    return (top_k(members.join(yearly, "business_id"), ["category", "year"],
                  [F.desc("avg_stars"), F.asc("business_id")], k)
            .select("category", "year", "rank", "business_id", "avg_stars", "reviews"))


def category_leaders_min_reviews(business: DataFrame, review: DataFrame, users: DataFrame,
                                 k: int = 5, min_reviews: int = 10) -> DataFrame:
    """Category ranking among businesses with at least ``min_reviews`` kept reviews."""
    avgs = business_avg_rating(review, users).where(F.col("reviews") >= min_reviews)
    members = category_members(business).join(avgs, "business_id")
    return (top_k(members, ["category"], [F.desc("avg_stars"), F.asc("business_id")], k)
            .select("category", "rank", "business_id", "name", "avg_stars", "reviews"))

