"""Business ratings corrected for reviewers who always rate high or low.

Every rating is taken as the overall mean, plus an offset of its reviewer, plus
an offset of its business.  The offsets are those of the least squared error,
with a penalty that holds back the offsets of ids with few reviews.

They solve a linear system with one unknown for each reviewer and business.
The reviewers' unknowns follow from the businesses', which leaves a system of
businesses alone.  It is solved by conjugate gradients: each step is a join and
sums by reviewer and by business over the (reviewer, business) pairs, and its
state, one row for each business, is written to the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratingscope.functions import usable_stars
from ratingscope.operators.models import dense_ids
from ratingscope.operators.quality import unique_reviews
from ratingscope.session import materialize


def _through_reviewers(pairs: DataFrame, values: DataFrame, penalty: float) -> DataFrame:
    """Per business: the sum over its reviews of what their reviewers' weighted sums of ``value`` come to."""
    own = Window.partitionBy("user_ix")
    share = F.sum(F.col("n") * F.col("value")).over(own) / (F.sum("n").over(own) + penalty)
    return (pairs.join(values, "business_ix").select("business_ix", "n", share.alias("share"))
            .groupBy("business_ix").agg(F.sum(F.col("n") * F.col("share")).alias("back")))


def reviewer_adjusted_ratings(review: DataFrame, penalty: float = 5.0, tolerance: float = 1e-4,
                              most_steps: int = 200) -> DataFrame:
    """Per reviewed business: stars adjusted for its reviewers' habits, their plain mean, and the number of reviews.

    Each review_id counts once; reviews without a business, a reviewer or finite stars do not.  ``adjusted_stars``
    is off by at most ``tolerance`` from the exact solution: the system's rows sum to at least ``penalty``, so no
    offset is further off than the greatest residual divided by it.
    """
    infinite = F.abs("stars") == float("inf")
    used = review.where(F.col("business_id").isNotNull() & F.col("user_id").isNotNull() & usable_stars() & ~infinite)
    # Every step moves all pairs, so they hold numbers instead of ids.
    businesses = materialize(dense_ids(used, "business_id", "business_ix"), "businesses")
    ratings = materialize(
        unique_reviews(used, "business_id", "user_id", "stars")
        .join(dense_ids(used, "user_id", "user_ix"), "user_id").select("user_ix", "business_id", "stars")
        .join(businesses, "business_id")
        .groupBy("user_ix", "business_ix").agg(F.count(F.lit(1)).alias("n"), F.sum("stars").alias("stars")), "rating-pairs")
    mean = ratings.agg(F.sum("stars") / F.sum("n")).first()[0]
    if mean is None:
        return review.sparkSession.createDataFrame([], "business_id string, adjusted_stars double, avg_stars double, reviews long")

    pairs = ratings.select("user_ix", "business_ix", "n")
    above = F.sum(F.col("stars") - F.col("n") * mean)
    reviewers = materialize(ratings.groupBy("user_ix").agg((F.sum("n") + penalty).alias("weight"), above.alias("above")),
                            "reviewers")
    share = F.col("above") / F.col("weight")
    # What the reviewers' own offsets explain, and the weight of each business in its own equation.
    explained = (pairs.join(reviewers, "user_ix").groupBy("business_ix")
                 .agg(F.sum(F.col("n") * share).alias("explained"), F.sum(F.col("n") * F.col("n") / F.col("weight")).alias("own")))
    state = materialize(
        ratings.groupBy("business_ix").agg(F.sum("n").alias("reviews"), F.sum("stars").alias("stars"), above.alias("above"))
        .join(explained, "business_ix")
        .select("business_ix", "reviews", "stars", (F.col("reviews") + penalty - F.col("own")).alias("scale"),
                F.lit(0.0).alias("offset"), (F.col("above") - F.col("explained")).alias("residual"))
        .withColumn("direction", F.col("residual") / F.col("scale")), "offsets")

    size = F.sum(F.col("residual") * F.col("residual") / F.col("scale"))
    energy, worst = state.agg(size, F.max(F.abs("residual"))).first()
    for _ in range(most_steps):
        if worst <= penalty * tolerance:
            break
        back = _through_reviewers(pairs, state.select("business_ix", F.col("direction").alias("value")), penalty)
        moved = materialize(state.join(back, "business_ix").withColumn(
            "image", (F.col("reviews") + penalty) * F.col("direction") - F.col("back")).drop("back"), "offsets")
        step = energy / moved.agg(F.sum(F.col("direction") * F.col("image"))).first()[0]
        state = moved.withColumns({"offset": F.col("offset") + step * F.col("direction"),
                                   "residual": F.col("residual") - step * F.col("image")}).drop("image")
        before = energy
        energy, worst = state.agg(size, F.max(F.abs("residual"))).first()
        state = state.withColumn("direction", F.col("residual") / F.col("scale") + energy / before * F.col("direction"))
    else:
        raise RuntimeError(f"offsets still move after {most_steps} steps; the greatest residual is {worst}")
    return state.join(businesses, "business_ix").select("business_id", (mean + F.col("offset")).alias("adjusted_stars"),
                        (F.col("stars") / F.col("reviews")).alias("avg_stars"), "reviews")
