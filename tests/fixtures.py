"""Small hand-built tables with known answers.

The rows are made up for the tests: a few reviewers sitting on each trust
bound, businesses with repeated and missing categories, and reviews with
missing dates and unknown ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratingscope.sources.tables import BUSINESS, REVIEW, USERS


def users(spark: SparkSession, extra: list | None = None) -> DataFrame:
    rows = [
        ("u1", "A", (0, 1, 0), 2, 3.0),
        ("u2", "B", (None, 9, None), 40, 4.99),
        ("u2", "B", (None, 9, None), 40, 4.99),
        ("u3", "C", (None, 0, None), 5, 3.0),        # no useful votes
        ("u4", "D", (None, 3, None), 1, 3.0),        # one review only
        ("u5", "E", (None, 3, None), 5, 1.0),        # average on the lower bound
        ("u6", "F", (None, 3, None), 5, 5.0),        # average on the upper bound
        ("u7", "G", None, 5, 3.0),                   # no votes at all
        ("u8", "H", (None, 3, None), 5, 4.9999999),  # becomes 5.0 as a float
    ]
    return spark.createDataFrame(rows + (extra or []), USERS)


def business(spark: SparkSession, extra: list | None = None) -> DataFrame:
    rows = [
        ("b1", "Alpha", "AZ", 4.5, ["Watches", "Gifts"]),
        ("b2", "Bravo, Inc", "AZ", 3.5, ["Watches"]),
        ("b3", "Charlie", "NV", 5.0, ["Watches", "Watches"]),
        ("b4", "Alpha", "NV", 3.0, ["Watches"]),
        ("b5", "Echo", "WI", 2.0, ["Watches"]),
        ("b6", "Foxtrot", "PA", 2.0, ["Watches", "Gifts"]),
        ("b7", "Golf", "AZ", 4.0, []),
        ("b8", "Hotel", "AZ", 1.0, ["Gifts"]),
        ("b9", None, "WI", 3.0, ["Gifts"]),
    ]
    return spark.createDataFrame(rows + (extra or []), BUSINESS)


def review(spark: SparkSession, extra: list | None = None) -> DataFrame:
    rows = [
        ("b1", "u1", 5.0, "2012-03-01"), ("b1", "u2", 4.0, "2012-07-09"),
        ("b1", "u1", 4.0, "2014-01-15"), ("b1", "u3", 1.0, "2013-05-05"),
        ("b2", "u1", 5.0, "2013-02-02"), ("b2", "u2", 3.0, None),
        ("b3", "u2", 5.0, "2014-06-30"), ("b4", "u1", 3.0, "2012-12-31"),
        ("b4", "uX", 5.0, "2012-12-31"), ("b5", "u1", 2.0, "2013-01-01"),
        ("b6", "u2", 2.0, "2013-08-08"), ("b7", "u1", 5.0, "2013-04-04"),
        ("b8", "u3", 5.0, "2013-04-04"), ("b8", "u4", 5.0, "2013-04-04"),
        ("b8", "u5", 5.0, "2013-04-04"), ("b8", "u6", 5.0, "2013-04-04"),
        ("b8", "u7", 5.0, "2013-04-04"), ("b8", "u8", 5.0, "2013-04-04"),
        ("b9", "u1", 5.0, "2013-04-04"), ("bX", "u1", 5.0, "2013-04-04"),
    ]
    rows = rows + (extra or [])
    return spark.createDataFrame([(f"r{i}", *r) for i, r in enumerate(rows, 1)], REVIEW)
