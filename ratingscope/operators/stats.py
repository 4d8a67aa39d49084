"""Descriptive statistics over businesses, reviewers, categories and time.

Counts of distinct things are computed as staged group-bys (dedupe on the
finest key, then roll up), so each shuffle carries pre-aggregated rows and
a hot business or prolific reviewer is folded map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratingscope.functions import iso_day, usable_stars, year_of
from ratingscope.operators.business import category_members, state_category_ratings
from ratingscope.operators.quality import spread_null_key, unique_reviews
from ratingscope.operators.ratings import (
    business_avg_rating,
    business_year_sums,
    business_yearly_rating,
    category_state_avg,
    kept_review_years,
)
from ratingscope.operators.reviewers import trusted_reviewer_ids


def distinct_reviewers_per_business(review: DataFrame) -> DataFrame:
    """Exact distinct reviewers and distinct reviews per non-null business_id."""
    per_pair = (review.where(F.col("business_id").isNotNull())
                .select("business_id", "user_id", "review_id").distinct()
                .groupBy("business_id", "user_id").agg(F.count(F.lit(1)).alias("n")))
    return (per_pair.groupBy("business_id")
            .agg(F.count("user_id").alias("reviewers"), F.sum("n").alias("reviews")))


def business_review_stats(review: DataFrame, users: DataFrame) -> DataFrame:
    """Per business: reviews, trusted share, means, and first and last valid review day."""
    reviews = (unique_reviews(review, "business_id", "user_id", "stars", "date")
               .where(F.col("business_id").isNotNull()))
    ids = trusted_reviewer_ids(users).select(F.col("user_id").alias("_ukey"),
                                             F.lit(True).alias("trusted"))
    flagged = (reviews.withColumn("_ukey", spread_null_key(F.col("user_id"), F.col("review_id")))
               .join(ids, "_ukey", "left")
               .withColumn("trusted", F.coalesce("trusted", F.lit(False))))
    good = usable_stars()
    # Days and years are compared as dates and numbers: text would force a sort-based aggregation.
    day = iso_day(F.col("date"))
    return (flagged.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_if("trusted").cast("long").alias("trusted_reviews"),
        F.avg(F.when(good, F.col("stars"))).alias("avg_stars"),
        F.avg(F.when(good & F.col("trusted"), F.col("stars"))).alias("trusted_avg"),
        F.date_format(F.min(day), "yyyy-MM-dd").alias("first_date"),
        F.date_format(F.max(day), "yyyy-MM-dd").alias("last_date")))


def user_review_activity(review: DataFrame) -> DataFrame:
    """Per reviewer: reviews, distinct businesses, mean rating given, first and last active year.

    Reviews move once, to where those of one reviewer on one business meet; copies meet there too, and prolific
    reviewers still spread over many tasks.  One sort then serves to drop copies and to count each business once.
    """
    pair = ["user_id", "business_id"]
    dealt = review.where(F.col("user_id").isNotNull()).repartition(*pair)
    reviews = unique_reviews(dealt, *pair, "stars", "date", dealt_by=pair)
    first_of_pair = F.row_number().over(Window.partitionBy(*pair).orderBy("review_id")) == 1
    year = F.year(iso_day(F.col("date")))
    return reviews.withColumn("_first", first_of_pair).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count(F.when(F.col("_first"), F.col("business_id"))).alias("businesses"),
        F.avg(F.when(usable_stars(), F.col("stars"))).alias("avg_stars"),
        F.lpad(F.min(year).cast("string"), 4, "0").alias("first_year"),
        F.lpad(F.max(year).cast("string"), 4, "0").alias("last_year"))


def reviewer_declared_vs_actual(users: DataFrame, review: DataFrame) -> DataFrame:
    """Each reviewer's exported average and count beside what the review table holds."""
    declared_avg = F.when(~F.isnan("average_stars"), F.col("average_stars"))
    declared = users.groupBy("user_id").agg(
        F.min(declared_avg).alias("declared_min"),
        F.max(declared_avg).alias("declared_max"),
        F.max("review_count").alias("declared_count"))
    actual = (unique_reviews(review, "user_id", "stars")
              .where(F.col("user_id").isNotNull() & usable_stars())
              .groupBy("user_id")
              .agg(F.avg("stars").alias("actual_avg"), F.count(F.lit(1)).alias("actual_reviews")))
    return (declared.join(actual, "user_id")
            .select("user_id", "declared_min", "declared_max", "declared_count",
                    "actual_avg", "actual_reviews"))


def business_listed_vs_trusted_gap(business: DataFrame, review: DataFrame, users: DataFrame) -> DataFrame:
    """Listed stars (mean over the id's rows) against the trusted reviewers' mean."""
    listed = (business.where(F.col("business_id").isNotNull() & usable_stars())
              .groupBy("business_id").agg(F.avg("stars").alias("listed_stars")))
    trusted = business_avg_rating(review, users).select("business_id", F.col("avg_stars").alias("trusted_avg"))
    return (listed.join(trusted, "business_id")
            .select("business_id", "listed_stars", "trusted_avg",
                    (F.col("trusted_avg") - F.col("listed_stars")).alias("gap")))


def category_cooccurrence(business: DataFrame) -> DataFrame:
    """Businesses listing each unordered pair of different categories together.

    Pairs come from a self-join of distinct (business, category) memberships
    on business_id; a business's set is bounded by the category vocabulary,
    adaptive skew handling splits a large set across tasks, and the pair
    counts are pre-aggregated before their shuffle.
    """
    members = (business.where(F.col("business_id").isNotNull())
               .select("business_id", F.explode("categories").alias("category"))
               .where(F.col("category").isNotNull())
               .distinct())
    a = members.select("business_id", F.col("category").alias("category_a"))
    b = members.select("business_id", F.col("category").alias("category_b"))
    return (a.join(b, "business_id").where(F.col("category_a") < F.col("category_b"))
            .groupBy("category_a", "category_b").agg(F.count(F.lit(1)).alias("businesses")))


def rating_histogram_by_category(business: DataFrame, review: DataFrame) -> DataFrame:
    """Review counts per category and star value, each review counted once per category.

    Reviews are first reduced to counts per (business, stars) so the join to
    categories multiplies a few rows per business, not every review.
    """
    members = (business.where(F.col("business_id").isNotNull())
               .select("business_id", F.explode("categories").alias("category"))
               .where(F.col("category").isNotNull())
               .distinct())
    counts = (unique_reviews(review, "business_id", "stars")
              .where(F.col("business_id").isNotNull() & usable_stars())
              .groupBy("business_id", "stars").agg(F.count(F.lit(1)).alias("n")))
    return (members.join(counts, "business_id")
            .groupBy("category", "stars").agg(F.sum("n").alias("reviews")))


def yearly_category_trend(business: DataFrame, review: DataFrame, users: DataFrame) -> DataFrame:
    """Per category and year: kept reviews of member businesses, businesses reviewed, mean."""
    sums = business_year_sums(kept_review_years(review, users)).where(F.col("year").isNotNull())
    members = category_members(business).select("category", "business_id")
    return (members.join(sums, "business_id")
            .groupBy("category", "year")
            .agg(F.sum("reviews").alias("reviews"),
                 F.count(F.lit(1)).alias("businesses"),
                 (F.sum("stars_sum") / F.sum("reviews")).alias("avg_stars")))


def business_yearly_change(review: DataFrame, users: DataFrame) -> DataFrame:
    """Change of each business's trusted yearly mean against its previous reviewed year."""
    yearly = business_yearly_rating(review, users)
    w = Window.partitionBy("business_id").orderBy("year")
    prev_year = F.lag("year").over(w)
    prev_avg = F.lag("avg_stars").over(w)
    return yearly.select("business_id", "year", "avg_stars",
                         prev_year.alias("prev_year"), prev_avg.alias("prev_avg"),
                         (F.col("avg_stars") - prev_avg).alias("change"))


def business_cumulative_reviews(review: DataFrame) -> DataFrame:
    """Reviews per business and year with the running total over lower years."""
    counts = (unique_reviews(review, "business_id", "date")
              .where(F.col("business_id").isNotNull() & (F.length("date") >= 4))
              .groupBy("business_id", year_of(F.col("date")).alias("year"))
              .agg(F.count(F.lit(1)).alias("reviews")))
    w = (Window.partitionBy("business_id").orderBy("year")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return counts.select("business_id", "year", "reviews", F.sum("reviews").over(w).alias("cumulative"))


def monthly_review_volume(review: DataFrame) -> DataFrame:
    """Per month of valid review dates: reviews, distinct reviewers and businesses, mean rating."""
    reviews = (unique_reviews(review, "business_id", "user_id", "stars", "date")
               .withColumn("month", F.when(iso_day(F.col("date")).isNotNull(), F.substring("date", 1, 7)))
               .where(F.col("month").isNotNull()))
    return reviews.groupBy("month").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.countDistinct("user_id").alias("reviewers"),
        F.countDistinct("business_id").alias("businesses"),
        F.avg(F.when(usable_stars(), F.col("stars"))).alias("avg_stars"))


def state_category_rollup(business: DataFrame) -> DataFrame:
    """Mean business stars per (state, category), per state, and overall."""
    level = (F.when(F.grouping_id() == 0, F.lit("state_category"))
             .when(F.grouping_id() == 1, F.lit("state"))
             .otherwise(F.lit("all")))
    return (state_category_ratings(business)
            .rollup("state", "category")
            .agg(level.alias("level"), F.count(F.lit(1)).alias("contributions"),
                 F.avg("stars").alias("avg_stars"))
            .select("level", "state", "category", "contributions", "avg_stars"))


def category_state_spread(business: DataFrame) -> DataFrame:
    """Per category: number of states, best and worst state by mean, and the spread."""
    means = category_state_avg(business)
    best = F.min_by("state", F.struct((-F.col("avg_stars")).alias("k"), F.col("state")))
    worst = F.min_by("state", F.struct(F.col("avg_stars").alias("k"), F.col("state")))
    return (means.groupBy("category").agg(
        F.count(F.lit(1)).alias("states"),
        best.alias("best_state"), F.max("avg_stars").alias("best_avg"),
        worst.alias("worst_state"), F.min("avg_stars").alias("worst_avg"))
        .select("category", "states", "best_state", "best_avg", "worst_state", "worst_avg",
                (F.col("best_avg") - F.col("worst_avg")).alias("spread")))
