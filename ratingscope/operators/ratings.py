"""Rating aggregates: per business, per business and year, per state and category.

Means are computed once per business and only then fanned out to categories
(Catalyst does not push an aggregate below a join, so the order is written
out here).  Every aggregate is a sum and a count that Spark pre-aggregates in
each map task, so a business holding a large share of reviews costs one
partial row per task, not a hot reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingscope.functions import usable_stars, year_of
from ratingscope.operators.business import category_members, listed_businesses, state_category_ratings
from ratingscope.operators.reviewers import kept_reviews

TIMELINE_TYPE = "array<struct<year:string,avg_stars:double>>"


def review_years(review: DataFrame) -> DataFrame:
    """Reviews with a usable business and rating, plus the year text of their date."""
    return (review.where(F.col("business_id").isNotNull() & usable_stars())
            .select("review_id", "business_id", "user_id",
                    year_of(F.col("date")).alias("year"), "stars"))


def business_year_sums(kept: DataFrame) -> DataFrame:
    """(business_id, year) -> sum and count of kept stars; year null for undated reviews."""
    year = F.col("year") if "year" in kept.columns else year_of(F.col("date"))
    return (kept.groupBy("business_id", year.alias("year"))
            .agg(F.sum("stars").alias("stars_sum"), F.count(F.lit(1)).alias("reviews")))


def kept_review_years(review: DataFrame, users: DataFrame) -> DataFrame:
    """Kept reviews reduced to (business_id, year, stars) before the trust join.

    Only the four-character year crosses the shuffle that a large trusted-id
    set needs, not the whole date.
    """
    slim = review.select("business_id", "user_id", "stars", year_of(F.col("date")).alias("year"))
    return kept_reviews(slim, users)


def business_rating_summary(review: DataFrame, users: DataFrame) -> DataFrame:
    """One row per business with trusted reviews: overall mean, count and timeline.

    A single scan of the reviews feeds both the overall mean (over dated and
    undated reviews) and the yearly timeline (dated only), through a two-level
    aggregation: (business, year) first, then business.  The timeline holds
    one entry per year, so it stays small however popular the business.
    """
    yearly = business_year_sums(kept_review_years(review, users))
    entry = F.when(F.col("year").isNotNull(),
                   F.struct("year", (F.col("stars_sum") / F.col("reviews")).alias("avg_stars")))
    return (yearly.groupBy("business_id")
            .agg((F.sum("stars_sum") / F.sum("reviews")).alias("overall_stars"),
                 F.sum("reviews").alias("reviews"),
                 F.array_sort(F.collect_list(entry)).alias("timeline")))


def business_avg_rating(review: DataFrame, users: DataFrame) -> DataFrame:
    """Mean of all kept reviews per business (not a mean of yearly means)."""
    return (kept_reviews(review, users)
            .groupBy("business_id")
            .agg(F.avg("stars").alias("avg_stars"), F.count(F.lit(1)).alias("reviews")))


def business_yearly_rating(review: DataFrame, users: DataFrame) -> DataFrame:
    """Mean of kept reviews per business and dated year."""
    return (business_year_sums(kept_review_years(review, users))
            .where(F.col("year").isNotNull())
            .select("business_id", "year",
                    (F.col("stars_sum") / F.col("reviews")).alias("avg_stars"), "reviews"))


def business_rating_timeline(review: DataFrame, users: DataFrame) -> DataFrame:
    """Each business's yearly means as one list ordered by year, gaps not filled."""
    return (business_rating_summary(review, users)
            .where(F.size("timeline") > 0)
            .select("business_id", F.col("timeline").cast(TIMELINE_TYPE)))


def state_category_avg(business: DataFrame) -> DataFrame:
    """Unweighted mean of business stars per (state, category)."""
    return (state_category_ratings(business)
            .groupBy("state", "category")
            .agg(F.avg("stars").alias("avg_stars"), F.count(F.lit(1)).alias("businesses")))


def category_state_avg(business: DataFrame) -> DataFrame:
    """The same relation as :func:`state_category_avg`, keyed category first."""
    return state_category_avg(business).select("category", "state", "avg_stars", "businesses")


def category_business_ratings(business: DataFrame, review: DataFrame, users: DataFrame) -> DataFrame:
    """Every listed category element of a business row, with its trusted mean and pooled name.

    Repeats are kept: a category listed twice, or a repeated row, gives
    repeated rows.  Businesses without trusted reviews drop out.
    """
    listed = listed_businesses(business)
    names = listed.groupBy("business_id").agg(F.max("name").alias("name"))
    rows = (listed.select("business_id", F.explode("categories").alias("category"))
            .where(F.col("category").isNotNull()))
    avgs = business_avg_rating(review, users).select("business_id", "avg_stars")
    return (rows.join(avgs, "business_id").join(names, "business_id")
            .select("category", "business_id", "name", "avg_stars"))


def distinct_category_businesses(business: DataFrame, review: DataFrame, users: DataFrame) -> DataFrame:
    """One row per (category, business_id) with the pooled name and trusted mean."""
    avgs = business_avg_rating(review, users).select("business_id", "avg_stars")
    return (category_members(business).join(avgs, "business_id")
            .select("category", "business_id", "name", "avg_stars"))


def helpfulness_weighted_ratings(review: DataFrame, users: DataFrame, review_votes: DataFrame) -> DataFrame:
    """Per business: the mean of its trusted reviews weighted by 1 + useful votes, beside the plain mean.

    Copies of a vote row count once; reviews without votes, or with a null or negative count, have none.
    """
    votes = review_votes.groupBy("review_id").agg(F.max("useful").alias("useful")).where(F.col("useful") > 0)
    kept = kept_reviews(review.select("review_id", "business_id", "user_id", "stars"), users)
    useful = F.coalesce("useful", F.lit(0)).cast("long")
    return (kept.join(votes, "review_id", "left").withColumn("useful", useful)
            .groupBy("business_id")
            .agg((F.sum(F.col("stars") * (1 + F.col("useful"))) / F.sum(1 + F.col("useful"))).alias("weighted_avg"),
                 F.avg("stars").alias("avg_stars"), F.sum("useful").alias("useful_votes"),
                 F.count(F.lit(1)).alias("reviews")))
