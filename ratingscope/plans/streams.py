"""Streaming jobs over a folder of exported tables, run to the end of the available feed.

Each job streams ``feed_lines`` with a checkpoint under a fresh folder of
the shared root, processes everything available, stops, and returns the
table its sink holds.  Rerunning a job against the same sink and checkpoint
folder resumes instead of starting over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratingscope.session import new_run_dir
from ratingscope.sources.tables import read_table, table_path
from ratingscope.streaming import feed_stream as fs


def _paths(spark: SparkSession, name: str) -> tuple[str, str]:
    run = new_run_dir(spark, name)
    return f"{run}/sink", f"{run}/checkpoint"


def stream_review_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicated review table (newest version per review_id) streamed from the review feed."""
    sink, checkpoint = _paths(spark, "stream_review_ingest")
    fs.ingest_reviews(spark, table_path(root, "feed_lines"), sink, checkpoint)
    return fs.review_table(spark, sink)


def stream_business_running_average(spark: SparkSession, root: str) -> DataFrame:
    """Review count and mean rating per business kept current from the feed, edits counted once."""
    sink, checkpoint = _paths(spark, "stream_business_running_average")
    fs.business_running_average(spark, table_path(root, "feed_lines"), sink, checkpoint)
    return fs.running_average_table(spark, sink)


def stream_hourly_feed_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Lines per UTC hour of arrival and feed, with blank and unreadable counts."""
    sink, checkpoint = _paths(spark, "stream_hourly_feed_arrivals")
    fs.hourly_feed_arrivals(spark, table_path(root, "feed_lines"), sink, checkpoint)
    return fs.hourly_arrivals_table(spark, sink)


def stream_daily_review_counts(spark: SparkSession, root: str) -> DataFrame:
    """Review lines per event day, split into on time (at most 7 days late) and late."""
    sink, checkpoint = _paths(spark, "stream_daily_review_counts")
    fs.daily_review_counts(spark, table_path(root, "feed_lines"), sink, checkpoint)
    return fs.daily_counts_table(spark, sink)


def stream_reviewer_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Each reviewer's activity sessions, split by 30 idle minutes of arrival time."""
    sink, checkpoint = _paths(spark, "stream_reviewer_sessions")
    fs.reviewer_sessions(spark, table_path(root, "feed_lines"), sink, checkpoint)
    return fs.sessions_table(spark, sink)


def stream_trending_businesses(spark: SparkSession, root: str) -> DataFrame:
    """Top three businesses by arriving review lines in each sliding 24-hour window."""
    sink, checkpoint = _paths(spark, "stream_trending_businesses")
    fs.trending_businesses(spark, table_path(root, "feed_lines"), sink, checkpoint)
    return fs.trending_table(spark, sink)


def stream_review_trust(spark: SparkSession, root: str) -> DataFrame:
    """Whether each arriving review's writer was trusted, by what was known about them when it arrived."""
    sink, checkpoint = _paths(spark, "stream_review_trust")
    fs.review_trust(spark, table_path(root, "feed_lines"), read_table(spark, root, "users"), sink, checkpoint)
    return fs.review_trust_table(spark, sink)
