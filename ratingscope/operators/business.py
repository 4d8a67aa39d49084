"""Business records: category memberships, pooled profiles and state credits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratingscope.functions import usable_stars


def listed_businesses(business: DataFrame) -> DataFrame:
    """Rows usable for category rankings: id, name and category list present."""
    return business.where(F.col("business_id").isNotNull() & F.col("name").isNotNull()
                          & F.col("categories").isNotNull())


def business_categories(business: DataFrame) -> DataFrame:
    """One row per listed business row and non-null category element, repeats kept."""
    return (listed_businesses(business)
            .select("business_id", "name", F.explode("categories").alias("category"))
            .where(F.col("category").isNotNull()))


def category_members(business: DataFrame) -> DataFrame:
    """Each distinct (category, business_id) with the business's pooled (greatest) name.

    One scan: ``explode_outer`` keeps a null-category row for an empty list,
    so every listed row offers its name to one (id, category) group, which a
    partial aggregation collapses; a window maximum over the id then pools
    the name across groups.  A window holds one row per distinct category of
    the id, so no group grows beyond the category vocabulary.
    """
    groups = (listed_businesses(business)
              .select("business_id", "name", F.explode_outer("categories").alias("category"))
              .groupBy("business_id", "category").agg(F.max("name").alias("name")))
    pooled = F.max("name").over(Window.partitionBy("business_id"))
    return (groups.withColumn("name", pooled)
            .where(F.col("category").isNotNull())
            .select("business_id", "name", "category"))


def business_profiles(business: DataFrame) -> DataFrame:
    """One profile per business id, pooling its listed rows.

    name is the greatest name by code point, categories the sorted distinct
    non-null elements of all its lists (empty when none), records the number
    of rows.  One scan: ``posexplode_outer`` marks one element of each row
    (position 0, or none for an empty list) so rows can still be counted
    after the lists are unnested and collapsed per (id, category); the final
    list per id is bounded by the category vocabulary, not by repeated rows.
    """
    groups = (listed_businesses(business)
              .select("business_id", "name", F.posexplode_outer("categories").alias("pos", "category"))
              .groupBy("business_id", "category")
              .agg(F.max("name").alias("name"),
                   F.count_if(F.col("pos").isNull() | (F.col("pos") == 0)).alias("rows")))
    return (groups.groupBy("business_id")
            .agg(F.max("name").alias("name"),
                 F.array_sort(F.collect_list("category")).alias("categories"),
                 F.sum("rows").cast("long").alias("records"))
            .select("business_id", "name", "categories", "records"))


def state_category_ratings(business: DataFrame) -> DataFrame:
    """Credit a business row's own stars to each listed category in its state.

    Repeated rows and repeated list elements each credit again; business_id and
    name play no part.
    """
    return (business.where(F.col("state").isNotNull() & usable_stars()
                           & F.col("categories").isNotNull())
            .select("state", F.explode("categories").alias("category"), "stars")
            .where(F.col("category").isNotNull()))
