"""Leadership and volume trends built on the rankings and the trusted reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratingscope.functions import iso_day
from ratingscope.operators.business import category_members
from ratingscope.operators.ranking import top_k, yearly_category_leaders
from ratingscope.operators.ratings import business_avg_rating
from ratingscope.operators.reviewers import kept_reviews
from ratingscope.session import materialize


def state_review_volume(business: DataFrame, review: DataFrame, users: DataFrame) -> DataFrame:
    """Per state and year: kept reviews, distinct reviewers and businesses, and their mean rating.

    A business belongs to every distinct state its rows name; a review counts
    once in each.  Reviews are first reduced to one row per (business, year,
    reviewer) with sums, so the state fan-out multiplies few rows.
    """
    kept = kept_reviews(review, users).where(F.length("date") >= 4)
    per_user = (kept.groupBy("business_id", F.substring("date", 1, 4).alias("year"), "user_id")
                .agg(F.count(F.lit(1)).alias("n"), F.sum("stars").alias("s")))
    states = (business.where(F.col("business_id").isNotNull() & F.col("state").isNotNull())
              .select("business_id", "state").distinct())
    joined = states.join(per_user, "business_id")
    return (joined.groupBy("state", "year")
            .agg(F.sum("n").alias("reviews"),
                 F.countDistinct("user_id").alias("reviewers"),
                 F.countDistinct("business_id").alias("businesses"),
                 (F.sum("s") / F.sum("n")).alias("avg_stars")))


def category_leader_share(business: DataFrame, review: DataFrame, users: DataFrame, k: int = 5) -> DataFrame:
    """Per category: kept reviews of its members, of its k leaders, and the leaders' share."""
    means = business_avg_rating(review, users)
    members = materialize(category_members(business).join(means, "business_id"), "rated-members")
    leaders = (top_k(members, ["category"], [F.desc("avg_stars"), F.asc("business_id")], k)
               .groupBy("category").agg(F.sum("reviews").alias("leader_reviews")))
    return (members.groupBy("category").agg(F.sum("reviews").alias("reviews")).join(leaders, "category")
            .withColumn("share", F.col("leader_reviews") / F.col("reviews")))


def leader_churn_by_year(business: DataFrame, review: DataFrame, users: DataFrame, k: int = 5) -> DataFrame:
    """Per category and year after its first ranked year: leaders kept from the previous ranked year.

    The previous year is the category's greatest ranked year below this one.
    """
    leaders = yearly_category_leaders(business, review, users, k).select("category", "year", "business_id")
    years = leaders.select("category", "year").distinct()
    w = Window.partitionBy("category").orderBy("year")
    with_prev = years.withColumn("prev_year", F.lag("year").over(w)).where(F.col("prev_year").isNotNull())
    current = with_prev.join(leaders, ["category", "year"])
    before = leaders.select("category", F.col("year").alias("prev_year"), "business_id",
                            F.lit(True).alias("was_leader"))
    return (current.join(before, ["category", "prev_year", "business_id"], "left")
            .groupBy("category", "year", "prev_year")
            .agg(F.count(F.lit(1)).alias("leaders"),
                 F.count_if(F.col("was_leader").isNotNull()).cast("long").alias("retained")))


def category_rating_drift(business: DataFrame, review: DataFrame, users: DataFrame, k: int = 5) -> DataFrame:
    """Per category: the mean rating of its yearly leaders in its first and its last ranked year, and the change.

    Years are those of four digits; the leaders of the two years may be different businesses.
    """
    yearly = (yearly_category_leaders(business, review, users, k).where(F.col("year").rlike("^[0-9]{4}$"))
              .groupBy("category", "year").agg(F.avg("avg_stars").alias("mean")))
    return (yearly.groupBy("category")
            .agg(F.min("year").alias("first_year"), F.max("year").alias("last_year"),
                 F.min_by("mean", "year").alias("first_avg"), F.max_by("mean", "year").alias("last_avg"))
            .withColumn("change", F.col("last_avg") - F.col("first_avg")))


def reviewer_cohort_retention(review: DataFrame) -> DataFrame:
    """Of the reviewers who started in a year, how many wrote reviews in it and in each later year.

    Only reviews with a valid day count.  One row per cohort and year with at least one active reviewer.
    """
    dated = review.where(F.col("user_id").isNotNull() & iso_day(F.col("date")).isNotNull())
    active = (dated.groupBy("user_id").agg(F.collect_set(F.substring("date", 1, 4)).alias("years"))
              .select(F.array_min("years").alias("cohort"), F.explode("years").alias("year"))
              .groupBy("cohort", "year").agg(F.count(F.lit(1)).alias("active")))
    # Everyone is active in their first year, so that year's count is the size of the cohort.
    sizes = active.where(F.col("year") == F.col("cohort")).select("cohort", F.col("active").alias("reviewers"))
    return (active.join(sizes, "cohort")
            .select("cohort", "year", "reviewers", "active", (F.col("active") / F.col("reviewers")).alias("share")))


def business_rating_shifts(review: DataFrame, users: DataFrame) -> DataFrame:
    """The day on which each business's trusted rating shifted most, with number and mean of the reviews on each side.

    A day with b reviews before it and a on or after it weighs b*a/(a+b) times the squared difference of the two
    means; of the heaviest days the earliest counts.  Reviews are first summed by day, so a business has at most one
    row for each day of the calendar.
    """
    finite = F.abs("stars") != float("inf")
    days = (kept_reviews(review.where(finite & iso_day(F.col("date")).isNotNull())
                         .select("business_id", "user_id", "stars", "date"), users)
            .groupBy("business_id", "date").agg(F.count(F.lit(1)).alias("n"), F.sum("stars").alias("stars")))
    business = Window.partitionBy("business_id")
    earlier = business.orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    before, after = F.col("before_reviews"), F.col("after_reviews")
    gap = F.col("after_avg") - F.col("before_avg")
    splits = (days.select("business_id", F.col("date").alias("shift_date"),
                          F.sum("n").over(earlier).alias("before_reviews"), F.sum("stars").over(earlier).alias("before_sum"),
                          F.sum("n").over(business).alias("reviews"), F.sum("stars").over(business).alias("sum"))
              .where(before.isNotNull())
              .withColumn("after_reviews", F.col("reviews") - before)
              .withColumns({"before_avg": F.col("before_sum") / before,
                            "after_avg": (F.col("sum") - F.col("before_sum")) / after})
              .withColumn("weight", before * after / F.col("reviews") * gap * gap))
    greatest = F.max("weight").over(business)
    as_great = F.col("weight") >= F.col("greatest") - 1e-9 * F.greatest(F.lit(1.0), F.col("greatest"))
    fields = ["shift_date", "before_reviews", "after_reviews", "before_avg", "after_avg"]
    return (splits.withColumn("greatest", greatest).where(as_great)
            .groupBy("business_id").agg(F.min(F.struct(*fields)).alias("first")).select("business_id", "first.*"))
