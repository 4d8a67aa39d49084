"""Streaming jobs: final results equal their batch formulations, across stops and restarts."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from ratingscope.plans.batch import publish
from ratingscope.sources.tables import FEED_LINES, read_table
from ratingscope.streaming import batch_equivalents as be
from ratingscope.streaming import feed_stream as fs
from ratingscope.streaming.arrivals import merge_sessions
from ratingscope.streaming.sinks import batch_folder, read_batches
from ratingscope.streaming.state import version_deltas
from tests import fixtures
from tests.helpers import rows

JOBS = {
    "review_ingest": (fs.ingest_reviews, fs.review_table, be.newest_reviews),
    "running_average": (fs.business_running_average, fs.running_average_table, be.business_running_average),
    "hourly": (fs.hourly_feed_arrivals, fs.hourly_arrivals_table, be.hourly_feed_arrivals),
    "daily": (fs.daily_review_counts, fs.daily_counts_table, be.daily_review_counts),
    "sessions": (fs.reviewer_sessions, fs.sessions_table, be.reviewer_sessions),
    "trending": (fs.trending_businesses, fs.trending_table, be.trending_businesses),
}


@pytest.fixture(scope="module")
def feed_parts(spark, data_root, tmp_path_factory):
    """The odd feed split by line_id into an early and a late half, three files each."""
    fl = read_table(spark, f"{data_root}/odd", "feed_lines")
    cut = fl.approxQuantile("line_id", [0.5], 0.0)[0]
    base = tmp_path_factory.mktemp("feed")
    early, late = str(base / "early"), str(base / "late")
    fl.where(F.col("line_id") <= cut).repartition(3).write.parquet(early)
    fl.where(F.col("line_id") > cut).repartition(3).write.parquet(late)
    return fl, early, late


@pytest.mark.parametrize("name", sorted(JOBS))
def test_stream_resumes_without_loss_or_repeats(spark, feed_parts, tmp_path, name):
    run, table, batch_formulation = JOBS[name]
    fl, early, late = feed_parts
    source = str(tmp_path / "feed_lines")
    sink, checkpoint = str(tmp_path / "sink"), str(tmp_path / "checkpoint")
    spark.read.parquet(early).write.parquet(source)
    run(spark, source, sink, checkpoint, max_files_per_trigger=1)
    partial = rows(table(spark, sink))
    assert partial == rows(batch_formulation(spark.read.parquet(early)))
    # New files arrive; the restarted job picks up only those.
    spark.read.parquet(late).write.mode("append").parquet(source)
    run(spark, source, sink, checkpoint, max_files_per_trigger=2)
    # A restart with nothing new changes nothing.
    run(spark, source, sink, checkpoint)
    assert rows(table(spark, sink)) == rows(batch_formulation(fl))


def moment(minutes: int) -> dt.datetime:
    return dt.datetime(2017, 1, 2, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=minutes)


def test_sessions_merge_when_a_late_line_bridges_them(spark):
    def merged(*parts):
        df = spark.createDataFrame([("u", moment(a), moment(b), n) for a, b, n in parts], fs.SESSIONS)
        return [((r.session_start, r.session_end), r.lines) for r in merge_sessions(df).selectExpr(
            "unix_seconds(session_start) % 86400 div 60 AS session_start", "unix_seconds(session_end) % 86400 div 60 AS session_end",
            "lines").orderBy("session_start").collect()]

    assert merged((0, 10, 2), (50, 60, 2)) == [((0, 10), 2), ((50, 60), 2)]
    assert merged((0, 10, 2), (50, 60, 2), (30, 30, 1)) == [((0, 60), 5)]
    assert merged((0, 0, 1), (30, 30, 1)) == [((0, 0), 1), ((30, 30), 1)]
    assert merged((0, 90, 9), (5, 6, 2), (100, 100, 1)) == [((0, 100), 12)]


def feed_line(number: int, feed: str, minutes: int, **record):
    return number, feed, moment(minutes), json.dumps(record)


def append(spark, path: str, *lines) -> None:
    spark.createDataFrame(list(lines), FEED_LINES).coalesce(1).write.mode("append").parquet(path)


def test_a_new_line_publishes_only_its_own_session(spark, tmp_path):
    source, sink, checkpoint = (str(tmp_path / name) for name in ("feed", "sink", "checkpoint"))
    append(spark, source, *(feed_line(i, "review", 60 * i, user_id="u", review_id=f"r{i}") for i in range(20)))
    fs.reviewer_sessions(spark, source, sink, checkpoint)
    append(spark, source, feed_line(99, "review", 45, user_id="u", review_id="late"))
    fs.reviewer_sessions(spark, source, sink, checkpoint)
    published = read_batches(spark, sink, fs.SESSIONS)
    assert published.where(F.col("_batch") == published.agg(F.max("_batch")).first()[0]).count() == 1
    assert fs.sessions_table(spark, sink).count() == 20      # the late line joined the session after it


def averages(spark, sink: str) -> dict:
    return {r.business_id: (r.reviews, r.avg_stars) for r in fs.running_average_table(spark, sink).collect()}


@pytest.mark.parametrize("compacted", [False, True])
def test_edits_replace_what_earlier_batches_counted(spark, tmp_path, compacted):
    source, sink, checkpoint = (str(tmp_path / name) for name in ("feed", "sink", "checkpoint"))
    append(spark, source, feed_line(0, "review", 10, review_id="r0", business_id="b0", stars=4),
           feed_line(1, "review", 10, review_id="r1", business_id="b0", stars=2),
           feed_line(2, "review", 10, review_id="r2", stars=2), feed_line(3, "review", 10, review_id="r3", business_id="b0"),
           feed_line(4, "review", 10, business_id="b0", stars=1))
    fs.business_running_average(spark, source, sink, checkpoint)
    assert averages(spark, sink) == {"b0": (2, 3.0)}
    if compacted:
        fs.compact_running_average(spark, sink)
    # r0 moves to another business, r1 comes again and once more as it was before, and r3 gets its stars.
    append(spark, source, feed_line(5, "review", 20, review_id="r0", business_id="b1", stars=5),
           feed_line(6, "review", 5, review_id="r1", business_id="b1", stars=1),
           feed_line(1, "review", 10, review_id="r1", business_id="b0", stars=2),
           feed_line(7, "review", 20, review_id="r3", business_id="b0", stars=3))
    fs.business_running_average(spark, source, sink, checkpoint)
    assert averages(spark, sink) == {"b0": (2, 2.5), "b1": (1, 5.0)}


def test_a_batch_cut_off_between_its_tables_counts_once(spark, tmp_path, monkeypatch):
    source, sink, checkpoint = (str(tmp_path / name) for name in ("feed", "sink", "checkpoint"))
    append(spark, source, feed_line(0, "review", 0, review_id="r", business_id="b", stars=4))
    publish_batch = fs.sinks.publish_batch

    def stops_at_versions(df, folder, batch_id):
        if folder.endswith("/versions"):
            raise RuntimeError("stopped")
        publish_batch(df, folder, batch_id)

    with monkeypatch.context() as patched, pytest.raises(Exception, match="stopped"):
        patched.setattr(fs.sinks, "publish_batch", stops_at_versions)
        fs.business_running_average(spark, source, sink, checkpoint)
    fs.compact_running_average(spark, sink)
    append(spark, source, feed_line(1, "review", 1, review_id="r", business_id="b", stars=2))
    fs.business_running_average(spark, source, sink, checkpoint)
    assert averages(spark, sink) == {"b": (1, 2.0)}


def test_review_versions_are_compared_by_spark(spark):
    versions = spark.createDataFrame([("r", "b", 4.0, 1, moment(0))], fs._RATING_VERSION)
    plan = version_deltas(versions, versions)._jdf.queryExecution().executedPlan().toString()
    assert "Pandas" not in plan and "Python" not in plan
    assert version_deltas(versions, versions).count() == 0


def test_trust_follows_what_was_known_on_arrival(spark, tmp_path):
    source, sink, checkpoint = (str(tmp_path / name) for name in ("feed", "sink", "checkpoint"))
    good = {"user_id": "u3", "votes": {"useful": 1}, "review_count": 2, "average_stars": 3.0}
    append(spark, source, *(feed_line(i, "review", 10 * i, user_id="u3", review_id="r") for i in range(4)),
           feed_line(4, "review", 0, user_id="u1"), feed_line(5, "review", 0), feed_line(6, "review", 0, user_id="unknown"))
    fs.review_trust(spark, source, fixtures.users(spark), sink, checkpoint)
    assert {r.line_id for r in fs.review_trust_table(spark, sink).where("trusted").collect()} == {4}
    # Records read later had arrived between the reviews.
    append(spark, source, feed_line(20, "user", 10, **good), feed_line(21, "user", 10, **good),
           feed_line(22, "user", 25, **{**good, "review_count": 1}))
    fs.review_trust(spark, source, fixtures.users(spark), sink, checkpoint)
    found = {r.line_id: (r.user_line_id, r.trusted) for r in fs.review_trust_table(spark, sink).collect()}
    assert found == {0: (None, False), 1: (21, True), 2: (21, True), 3: (22, False), 4: (None, True), 5: (None, False),
                     6: (None, False)}
    fs.compact_review_trust(spark, sink)
    assert {r.line_id: (r.user_line_id, r.trusted) for r in fs.review_trust_table(spark, sink).collect()} == found


def test_trust_stream_equals_its_batch_formulation(spark, data_root, feed_parts, tmp_path):
    fl, early, late = feed_parts
    users = read_table(spark, f"{data_root}/odd", "users")
    source, sink, checkpoint = (str(tmp_path / name) for name in ("feed", "sink", "checkpoint"))
    for part in (late, early):
        spark.read.parquet(part).write.mode("append").parquet(source)
        fs.review_trust(spark, source, users, sink, checkpoint, max_files_per_trigger=2)
    assert rows(fs.review_trust_table(spark, sink)) == rows(be.review_trust(fl, users))


def test_a_batch_recorded_twice_counts_once(spark, tmp_path):
    sink = str(tmp_path / "sink")
    rows_of_batch = spark.createDataFrame([("u", moment(0), moment(1), 2)], fs.SESSIONS).withColumn("_batch", F.lit(0).cast("long"))
    for _ in range(2):      # a driver and its replacement both finish the batch
        publish(spark, batch_folder(sink, 0), lambda path: rows_of_batch.write.parquet(path), overwrite=True)
    assert read_batches(spark, sink, fs.SESSIONS).count() == 1


def test_continuous_trigger_from_a_stream_source(spark, feed_parts, tmp_path):
    fl, early, late = feed_parts
    source = str(tmp_path / "feed_lines")
    spark.read.parquet(early).write.parquet(source)
    spark.read.parquet(late).write.mode("append").parquet(source)
    lines = fs.read_feed_stream(spark, source, max_files_per_trigger=2)
    sink, checkpoint = str(tmp_path / "sink"), str(tmp_path / "checkpoint")
    query = fs.hourly_feed_arrivals(spark, lines, sink, checkpoint, trigger={"processingTime": "1 second"})
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert rows(fs.hourly_arrivals_table(spark, sink)) == rows(be.hourly_feed_arrivals(fl))


@pytest.mark.parametrize("name", ["hourly", "trending"])
def test_watermark_bounded_state_keeps_lines_within_lateness(spark, feed_parts, tmp_path, name):
    run, table, batch_formulation = JOBS[name]
    fl, early, late = feed_parts
    source = str(tmp_path / "feed_lines")
    sink, checkpoint = str(tmp_path / "sink"), str(tmp_path / "checkpoint")
    spark.read.parquet(early).write.parquet(source)
    run(spark, source, sink, checkpoint, allowed_lateness="7 hours")
    spark.read.parquet(late).write.mode("append").parquet(source)
    run(spark, source, sink, checkpoint, allowed_lateness="7 hours")
    assert rows(table(spark, sink)) == rows(batch_formulation(fl))


COMPACT = {
    "review_ingest": fs.compact_review_ingest,
    "running_average": fs.compact_running_average,
    "hourly": fs.compact_hourly_arrivals,
    "daily": fs.compact_daily_counts,
    "sessions": fs.compact_sessions,
    "trending": fs.compact_trending,
}


@pytest.mark.parametrize("name", sorted(COMPACT))
def test_compacted_sinks_read_the_same(spark, feed_parts, tmp_path, name):
    run, table, batch_formulation = JOBS[name]
    fl, early, late = feed_parts
    source = str(tmp_path / "feed_lines")
    sink, checkpoint = str(tmp_path / "sink"), str(tmp_path / "checkpoint")
    spark.read.parquet(early).write.parquet(source)
    run(spark, source, sink, checkpoint, max_files_per_trigger=1)
    before = rows(table(spark, sink))
    COMPACT[name](spark, sink)
    assert rows(table(spark, sink)) == before
    spark.read.parquet(late).write.mode("append").parquet(source)
    run(spark, source, sink, checkpoint, max_files_per_trigger=2)
    COMPACT[name](spark, sink)
    COMPACT[name](spark, sink)
    assert rows(table(spark, sink)) == rows(batch_formulation(fl))
