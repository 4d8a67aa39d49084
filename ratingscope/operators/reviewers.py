"""Trusted reviewers and the reviews they wrote.

A reviewer earns trust from their exported record (see
:func:`ratingscope.functions.trust_rule`).  Only trusted reviewers' reviews
feed the business rankings, which damps throwaway and one-off accounts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingscope.functions import DEFAULT_TRUST, TrustRule, usable_stars


def trusted_reviewers(users: DataFrame, rule: TrustRule = DEFAULT_TRUST) -> DataFrame:
    """Every users row that passes the trust rule, repeats kept.

    Columns: user_id, useful, review_count, average_stars (the stored double).
    """
    return (users.where(rule.column())
            .select("user_id", F.col("votes.useful").alias("useful"),
                    "review_count", "average_stars"))


def trusted_reviewer_ids(users: DataFrame, rule: TrustRule = DEFAULT_TRUST) -> DataFrame:
    """Distinct ids with at least one qualifying record.

    The filter runs before the distinct, so only qualifying ids are shuffled,
    and the distinct is pre-aggregated per partition.
    """
    return users.where(rule.column()).select("user_id").distinct()


def trusted_reviews(review: DataFrame, users: DataFrame, rule: TrustRule = DEFAULT_TRUST) -> DataFrame:
    """Review rows whose user_id is trusted, unchanged, repeats kept.

    A left-semi join: a user with several qualifying records cannot multiply
    reviews, and null or unknown user ids drop out.  Spark broadcasts the id
    set when its measured size is under the broadcast threshold and otherwise
    shuffles both sides by user_id, with adaptive skew splitting for prolific
    reviewers.
    """
    return review.join(trusted_reviewer_ids(users, rule), "user_id", "left_semi").select(*review.columns)


def kept_reviews(review: DataFrame, users: DataFrame, rule: TrustRule = DEFAULT_TRUST) -> DataFrame:
    """Trusted reviews that can enter a business mean: business id and stars present."""
    usable = review.where(F.col("business_id").isNotNull() & usable_stars())
    return trusted_reviews(usable, users, rule)
