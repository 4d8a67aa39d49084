"""Row predicates: the reviewer trust rule and value checks."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

@dataclass(frozen=True)
class TrustRule:
    """Bounds of the reviewer trust rule; every comparison is strict.

    Defaults: useful votes above 0, more than 1 review, and an average
    strictly between 1 and 5 once narrowed to a 32-bit float.
    """

    min_useful_votes: int = 0
    min_review_count: int = 1
    average_low: float = 1.0
    average_high: float = 5.0

    def column(self, useful: Column | None = None, review_count: Column | None = None,
               average_stars: Column | None = None) -> Column:
        """True for a reviewer record that earns trust.

        The average is narrowed to a 32-bit float first (so 4.9999999
        becomes 5.0 and fails).  NaN fails; a null field makes the rule
        null, which a filter treats as failing.  The result is left
        uncoalesced so the plain comparisons reach the Parquet scan as
        pushed filters.
        """
        useful = F.col("votes.useful") if useful is None else useful
        review_count = F.col("review_count") if review_count is None else review_count
        average_stars = F.col("average_stars") if average_stars is None else average_stars
        avg32 = average_stars.cast("float")
        return ((useful > self.min_useful_votes) & (review_count > self.min_review_count)
                & ~F.isnan(avg32) & (avg32 > self.average_low) & (avg32 < self.average_high))


DEFAULT_TRUST = TrustRule()


def trust_rule(useful: Column | None = None, review_count: Column | None = None,
               average_stars: Column | None = None) -> Column:
    """The default trust rule (see :class:`TrustRule`)."""
    return DEFAULT_TRUST.column(useful, review_count, average_stars)


def is_number(x: Column) -> Column:
    """Not null and not NaN."""
    return x.isNotNull() & ~F.isnan(x)


def usable_stars(stars: Column = None) -> Column:
    """A rating that can enter a mean: present and not NaN."""
    return is_number(F.col("stars") if stars is None else stars)
