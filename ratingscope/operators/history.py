"""Every version of every review, with the time in which it held."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratingscope.operators.feed import parse_review_feed

VALUES = ("business_id", "user_id", "stars", "date")


def review_history(review: DataFrame, feed_lines: DataFrame) -> DataFrame:
    """One row per version of a review: the exported one first, then the feed's edits in order of arrival.

    A record that changes nothing adds no version, nor do copies of an exported row.  ``valid_from`` is when the
    version arrived (null for exported ones), ``valid_to`` when the next one did (null for the current one).
    Records without a review_id are left out.

    Exported and delivered versions are gathered by review_id once; that shuffle serves the comparison, the
    numbering and the removal of copies.
    """
    stored = review.select("review_id", *VALUES, F.lit(None).cast("timestamp").alias("valid_from"),
                           F.lit(None).cast("long").alias("line_id"))
    edits = (parse_review_feed(feed_lines).where(F.col("review_id").isNotNull())
             .select("review_id", *VALUES, F.col("received_at").alias("valid_from"), "line_id"))
    order = Window.partitionBy("review_id").orderBy(F.asc_nulls_first("valid_from"), F.asc_nulls_first("line_id"))
    values = F.struct(*VALUES)
    compared = stored.unionByName(edits).select(
        "*", F.row_number().over(order).alias("_place"), F.lag(values).over(order).alias("_before"))
    versions = compared.where((F.col("_place") == 1) | ~values.eqNullSafe(F.col("_before")))
    kept = Window.partitionBy("review_id").orderBy("_place")
    return versions.select("review_id", F.row_number().over(kept).alias("version"), *VALUES, "valid_from",
                           F.lead("valid_from").over(kept).alias("valid_to"))
