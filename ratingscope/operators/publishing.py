"""Tables made for other readers: the review mart and the business pages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratingscope.functions import year_of
from ratingscope.operators.business import business_profiles, category_members, listed_businesses
from ratingscope.operators.quality import spread_null_key, unique_reviews
from ratingscope.operators.ratings import TIMELINE_TYPE, business_rating_summary
from ratingscope.operators.reviewers import trusted_reviewer_ids
from ratingscope.session import materialize


def review_mart(review: DataFrame, business: DataFrame, users: DataFrame) -> DataFrame:
    """Every review once, with its year, its business's name, state and categories, and whether its reviewer is trusted.

    Name and categories are those of the business's profile; the state is the greatest of the same rows.  Reviews
    of unknown businesses stay, with nulls.
    """
    states = listed_businesses(business).groupBy("business_id").agg(F.max("state").alias("state"))
    known = (business_profiles(business).join(states, "business_id")
             .select(F.col("business_id").alias("_business"), "name", "state", "categories"))
    trusted = trusted_reviewer_ids(users).select(F.col("user_id").alias("_user"), F.lit(True).alias("trusted"))
    columns = ["review_id", "business_id", "stars", "date", "_user", "_signed"]
    # Copies go where the join with reviewers has gathered them, and the long columns of businesses come last:
    # reviews move once for each join, and no further.  Each join looks reviews up among the distinct reviewers or
    # businesses of its partition, which are few beside the reviews; a merge join would hold and sort the reviews.
    rated = (review.withColumns({"_user": spread_null_key(F.col("user_id"), F.col("review_id")), "_signed": F.col("user_id").isNotNull()})
             .select(*columns).join(trusted.hint("shuffle_hash"), "_user", "left"))
    business_key = spread_null_key(F.col("business_id"), F.col("review_id"))
    return (unique_reviews(rated, *columns, "trusted")
            .withColumn("user_id", F.when(F.col("_signed"), F.col("_user")))
            .join(known.hint("shuffle_hash"), business_key == F.col("_business"), "left")
            .select("review_id", "business_id", "user_id", "stars", "date", year_of(F.col("date")).alias("year"),
                    "name", "state", "categories", F.coalesce("trusted", F.lit(False)).alias("trusted")))


def place_in_groups(rows: DataFrame, by: Sequence[str], order: Sequence[Column], place: str = "place",
                    members: str = "members") -> DataFrame:
    """Add each row's place within its group, and the size of the group, however large groups are.

    A window over whole groups would sort a group that holds a third of all rows in one task.  Here the rows are
    laid out in order over many partitions and numbered in each; the rows of the partitions before are then added.
    """
    laid = materialize(rows.repartitionByRange(*by, *order).withColumn("_part", F.spark_partition_id()), "ordered")
    group = Window.partitionBy(*by)
    before = group.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (laid.groupBy(*by, "_part").agg(F.count(F.lit(1)).alias("_rows"))
             .withColumns({"_before": F.coalesce(F.sum("_rows").over(before), F.lit(0)), members: F.sum("_rows").over(group)})
             .drop("_rows"))
    own = F.row_number().over(Window.partitionBy(*by, "_part").orderBy(*order))
    return (laid.withColumn("_own", own).join(parts, [*by, "_part"])
            .withColumn(place, F.col("_before") + F.col("_own")).drop("_part", "_own", "_before"))


def business_pages(business: DataFrame, review: DataFrame, users: DataFrame) -> DataFrame:
    """One row per business for its page: profile, rating, yearly timeline, and its place in each of its categories.

    Places follow the trusted mean, then the id, among all members of the category with trusted reviews.
    """
    summary = materialize(business_rating_summary(review, users), "ratings")
    members = (category_members(business).select("category", "business_id")
               .join(summary.select("business_id", "overall_stars"), "business_id"))
    placed = place_in_groups(members, ["category"], [F.desc("overall_stars"), F.asc("business_id")])
    standings = placed.groupBy("business_id").agg(F.sort_array(F.collect_list(
        F.struct("category", F.col("place").cast("int").alias("place"), "members"))).alias("standings"))
    standing_type = "array<struct<category:string,place:int,members:bigint>>"
    return (business_profiles(business).select("business_id", "name", "categories")
            .join(summary, "business_id", "left").join(standings, "business_id", "left")
            .select("business_id", "name", "categories", F.coalesce("reviews", F.lit(0)).cast("long").alias("reviews"),
                    F.col("overall_stars").alias("avg_stars"),
                    F.coalesce("timeline", F.array()).cast(TIMELINE_TYPE).alias("timeline"),
                    F.coalesce("standings", F.array()).cast(standing_type).alias("standings")))
