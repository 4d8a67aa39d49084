"""What the feeds change: histories, outcomes, trust and leaders, worked out by hand and against the merges."""

from __future__ import annotations

import datetime as dt
import json
import re

import pytest
from pyspark.sql import functions as F
from ratingscope.operators.history import review_history
from ratingscope.operators.ranking import top_businesses_per_category
from ratingscope.sources.tables import FEED_LINES, REVIEW, Tables
from tests.helpers import rows


def at(hour: int) -> dt.datetime:
    return dt.datetime(2017, 1, 2, hour, tzinfo=dt.timezone.utc)


def lines(spark, *items):
    """Feed lines made up for the test, from (feed, hour, record or raw text)."""
    return spark.createDataFrame([(i, kind, at(hour), body if isinstance(body, str) else json.dumps(body))
                                  for i, (kind, hour, body) in enumerate(items)], FEED_LINES)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def t(request, spark, data_root):
    return Tables(spark, f"{data_root}/{request.param}")


def test_history_by_hand(spark):
    stored = [("r1", "b", "u", 4.0, "2012-01-01"), ("r1", "b", "u", 4.0, "2012-01-01"), ("r2", None, "u", 1.0, None)]
    first = {"review_id": "r1", "business_id": "b", "user_id": "u", "stars": 4, "date": "2012-01-01"}
    found = review_history(spark.createDataFrame(stored, REVIEW), lines(
        spark, ("review", 5, {**first, "stars": 2}), ("review", 3, first), ("review", 5, {**first, "stars": "2.0"}),
        ("review", 6, {"stars": 1, "user_id": "u", "review_id": "r2"}), ("review", 7, first), ("user", 8, first),
        ("review", 1, {"review_id": "r3"}), ("review", 1, {"stars": 5}), ("review", 9, {"review_id": "r3", "stars": 1})))
    got = [(r.review_id, r.version, r.stars, r.valid_from, r.valid_to) for r in found.withColumns(
        {c: F.hour(c) for c in ("valid_from", "valid_to")}).orderBy("review_id", "version").collect()]
    assert got == [("r1", 1, 4.0, None, 5), ("r1", 2, 2.0, 5, 7), ("r1", 3, 4.0, 7, None), ("r2", 1, 1.0, None, None),
                   ("r3", 1, None, 1, 9), ("r3", 2, 1.0, 9, None)]
