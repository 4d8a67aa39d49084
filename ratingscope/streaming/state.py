"""What newly arrived versions of reviews change in the counts and sums of businesses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingscope.functions import usable_stars

ARRIVAL = ("received_at", "line_id")


def newest_version(rows: DataFrame) -> DataFrame:
    """One row per review_id: the version that arrived last, ties to the highest line_id."""
    fields = [c for c in rows.columns if c != "review_id"]
    newest = F.max_by(F.struct(*fields), F.struct(*ARRIVAL))
    return rows.groupBy("review_id").agg(newest.alias("_r")).select("review_id", "_r.*")


def version_deltas(versions: DataFrame, earlier: DataFrame) -> DataFrame:
    """Count and star-sum changes per business, given one new version per review and all ``earlier`` versions.

    A version newer than every earlier one of its review is added and the one it replaces is taken back.  Any other
    changes nothing, so a line sent again does not count again.
    """
    def counted(times: int) -> Column:
        return F.struct("business_id", F.lit(times).cast("long").alias("d_reviews"), (times * F.col("stars")).alias("d_stars"))

    known = newest_version(earlier.join(versions.select("review_id"), "review_id", "left_semi"))
    replaced = known.select("review_id", F.struct(*ARRIVAL).alias("_arrival"), counted(-1).alias("_replaced"))
    changed = (versions.join(replaced, "review_id", "left")
               .where(F.col("_arrival").isNull() | (F.struct(*ARRIVAL) > F.col("_arrival"))))
    return (changed.select(F.explode(F.array(counted(1), "_replaced")).alias("_d")).select("_d.*")
            .where(F.col("business_id").isNotNull() & usable_stars(F.col("d_stars")))
            .groupBy("business_id").agg(F.sum("d_reviews").alias("d_reviews"), F.sum("d_stars").alias("d_stars")))
