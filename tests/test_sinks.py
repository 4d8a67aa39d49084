"""Outputs: CSV and folder round trips, staged tables, and restart-safe publishing."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import types as T

from ratingscope.operators import reviewers
from ratingscope.plans import batch
from tests import fixtures
from tests.helpers import rows

WIDE = T.StructType([T.StructField("Categories", T.StringType()), T.StructField("State_Rank1", T.StringType()),
                     T.StructField("State_Value1", T.DoubleType())])


def test_daily_run_writes_each_output_once(spark, scratch):
    b, r, u = fixtures.business(spark), fixtures.review(spark), fixtures.users(spark)
    first = {x.output: x.rows for x in batch.daily_batch_run(spark, b, r, u, scratch).collect()}
    assert first == {"task1": 7, "task2": 4, "task3": 2}
    task2 = batch.finished_attempt(spark, f"{scratch}/task2")
    # A restart finds every output finished and rewrites none of them.
    again = {x.output: x.rows for x in batch.daily_batch_run(spark, b, r, u, scratch).collect()}
    assert again == first and batch.finished_attempt(spark, f"{scratch}/task2") == task2
    lines = [x.value for x in spark.read.text(task2).collect()]
    assert lines == sorted(lines)


def test_unfinished_output_is_redone(spark, scratch):
    calls = []

    def failing(path):
        calls.append(path)
        spark.range(3).write.parquet(path)
        raise RuntimeError("stopped part way")

    with pytest.raises(RuntimeError):
        batch.publish(spark, scratch, failing)
    assert batch.finished_attempt(spark, scratch) is None
    done = batch.publish(spark, scratch, lambda p: spark.range(5).write.parquet(p))
    assert done != calls[0] and spark.read.parquet(done).count() == 5
    assert batch.publish(spark, scratch, lambda p: pytest.fail("rewrote a finished output")) == done
