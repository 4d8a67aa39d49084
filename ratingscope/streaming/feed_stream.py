"""Streaming jobs over feed lines.

Every job reads the feed as a file stream, keeps its progress (and any
operator state) in a checkpoint under the shared root, and publishes each
micro-batch exactly once (:mod:`ratingscope.streaming.sinks`).  Stopping a
job at any point and starting it again with the same checkpoint resumes
where it left off.  A job reads a feed path as a file stream, or takes any
streaming DataFrame of feed lines; without a trigger it processes everything
available and stops (how batch callers and tests obtain final results), and
with one it keeps running and returns the query.

By default no watermark drops data: windowed counts keep their state for
every window, so a line arriving hours out of order still counts in its own
window.  The windowed jobs accept ``allowed_lateness`` to bound that state
with an event-time watermark when dropping very late lines is acceptable.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ratingscope.operators.feed import days_late, event_day, parse_feed
from ratingscope.operators.ranking import top_k
from ratingscope.operators.reviewers import trusted_reviewer_ids
from ratingscope.session import materialize
from ratingscope.sources.jsonlines import classify_lines, record_columns
from ratingscope.sources.tables import FEED_LINES
from ratingscope.streaming import sinks
from ratingscope.streaming.arrivals import line_sessions, merge_sessions, trust_on_arrival, trust_records
from ratingscope.streaming.state import newest_version, version_deltas

def read_feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed lines at ``path`` (a Parquet file or folder) as a stream with the declared schema."""
    parent, name = posixpath.split(path.rstrip("/"))
    reader = spark.readStream.schema(FEED_LINES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # A brace glob names exactly one entry and works for a single file as well as a folder.
    return reader.parquet(f"{parent}/{{{name}}}")


def feed_stream(spark: SparkSession, feed: str | DataFrame, max_files_per_trigger: int | None = None) -> DataFrame:
    """A feed given as a path (file stream) or as any streaming DataFrame of feed lines.

    Any source works (a message queue, a table stream) as long as it yields
    ``line_id``, ``feed``, ``received_at`` and ``line``.
    """
    if isinstance(feed, DataFrame):
        return feed
    return read_feed_stream(spark, feed, max_files_per_trigger)


def _watermarked(lines: DataFrame, allowed_lateness: str | None) -> DataFrame:
    return lines.withWatermark("received_at", allowed_lateness) if allowed_lateness else lines


def run_to_end(stream: DataFrame, checkpoint: str, foreach_batch, output_mode: str = "update",
               trigger: dict | None = None) -> StreamingQuery:
    """Start the query through ``foreach_batch``.

    Without ``trigger`` it processes everything available and stops; with one
    (for example ``{"processingTime": "1 minute"}``) it keeps running and the
    caller owns the returned query.
    """
    writer = (stream.writeStream.outputMode(output_mode)
              .option("checkpointLocation", checkpoint)
              .foreachBatch(foreach_batch))
    if trigger:
        return writer.trigger(**trigger).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def review_versions(lines: DataFrame) -> DataFrame:
    """Parsed review lines with line_id and received_at (stream or batch)."""
    classified = classify_lines(lines.where(F.col("feed") == "review"))
    return (classified.where(F.col("status") == "parsed")
            .select("line_id", "received_at", *record_columns("review", F.col("_v"))))


# ----------------------------------------------------------------------------- review ingest

REVIEW_VERSION = T.StructType([
    T.StructField("review_id", T.StringType()), T.StructField("business_id", T.StringType()),
    T.StructField("user_id", T.StringType()), T.StructField("stars", T.DoubleType()),
    T.StructField("date", T.StringType()), T.StructField("line_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
])
QUARANTINE = T.StructType([
    T.StructField("line_id", T.LongType()), T.StructField("feed", T.StringType()),
    T.StructField("received_at", T.TimestampType()), T.StructField("line", T.StringType()),
])


def ingest_reviews(spark: SparkSession, feed: str | DataFrame, sink: str, checkpoint: str,
                   max_files_per_trigger: int | None = None,
                   trigger: dict | None = None) -> StreamingQuery:
    """Stream review lines into a versions table keyed by review_id, and bad lines to quarantine.

    Each micro-batch keeps, per review_id, only its newest version before
    writing; the table resolves ids across batches on read
    (:func:`review_table`), so an edit arriving later replaces the review.
    """
    lines = feed_stream(spark, feed, max_files_per_trigger).where(F.col("feed") == "review")

    def write(batch: DataFrame, batch_id: int) -> None:
        classified = classify_lines(batch).persist()
        try:
            versions = (classified.where(F.col("status") == "parsed")
                        .select("line_id", "received_at", *record_columns("review", F.col("_v")))
                        .where(F.col("review_id").isNotNull()))
            newest = F.max_by(F.struct(*REVIEW_VERSION.fieldNames()), F.struct("received_at", "line_id"))
            per_id = versions.groupBy("review_id").agg(newest.alias("_r")).select("_r.*")
            sinks.publish_batch(per_id, f"{sink}/versions", batch_id)
            bad = classified.where(F.col("status") == "rejected").select(*QUARANTINE.fieldNames())
            sinks.publish_batch(bad, f"{sink}/quarantine", batch_id)
        finally:
            classified.unpersist()

    return run_to_end(lines, checkpoint, write, output_mode="append", trigger=trigger)


def review_table(spark: SparkSession, sink: str) -> DataFrame:
    """The deduplicated review table: each review_id's newest version over all batches."""
    rows = sinks.read_batches(spark, f"{sink}/versions", REVIEW_VERSION).drop(sinks.BATCH_COL)
    newest = F.max_by(F.struct(*REVIEW_VERSION.fieldNames()), F.struct("received_at", "line_id"))
    return rows.groupBy("review_id").agg(newest.alias("_r")).select("_r.*")


def quarantine_table(spark: SparkSession, sink: str) -> DataFrame:
    return sinks.read_batches(spark, f"{sink}/quarantine", QUARANTINE).drop(sinks.BATCH_COL)


# ----------------------------------------------------------------------------- running averages

_RATING_VERSION = T.StructType([
    T.StructField("review_id", T.StringType()), T.StructField("business_id", T.StringType()),
    T.StructField("stars", T.DoubleType()), T.StructField("line_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
])
_DELTA = T.StructType([
    T.StructField("business_id", T.StringType()), T.StructField("d_reviews", T.LongType()),
    T.StructField("d_stars", T.DoubleType()),
])


def business_running_average(spark: SparkSession, feed: str | DataFrame, sink: str, checkpoint: str,
                             max_files_per_trigger: int | None = None,
                             trigger: dict | None = None) -> StreamingQuery:
    """Stream review lines into per-business count and sum deltas that net out edits.

    An edit takes back the version it replaces and adds the new one, and a re-sent line changes nothing.  Earlier
    versions are kept as a table beside the deltas, so none are held in memory between batches.  Each batch looks
    its own reviews up there; :func:`compact_running_average` keeps that table short.
    """
    versions = review_versions(feed_stream(spark, feed, max_files_per_trigger)).select(*_RATING_VERSION.fieldNames())

    def write(batch: DataFrame, batch_id: int) -> None:
        # Null ids leave here and not in the stream, where Spark would parse each line once more to find them.
        newest = newest_version(batch.where(F.col("review_id").isNotNull())).persist()
        try:
            earlier = sinks.read_batches(batch.sparkSession, f"{sink}/versions", _RATING_VERSION)
            sinks.publish_batch(version_deltas(newest, earlier), sink, batch_id)
            # Only now: a batch replayed before its deltas are published must not find its own versions.
            sinks.publish_batch(newest, f"{sink}/versions", batch_id)
        finally:
            newest.unpersist()

    return run_to_end(versions, checkpoint, write, output_mode="append", trigger=trigger)


def running_average_table(spark: SparkSession, sink: str) -> DataFrame:
    """Current review count and mean rating per business, from all published deltas."""
    deltas = sinks.read_batches(spark, sink, _DELTA)
    totals = deltas.groupBy("business_id").agg(F.sum("d_reviews").alias("reviews"),
                                               F.sum("d_stars").alias("stars_sum"))
    return (totals.where(F.col("reviews") > 0)
            .select("business_id", "reviews", (F.col("stars_sum") / F.col("reviews")).alias("avg_stars")))


# ----------------------------------------------------------------------------- windowed counts

HOURLY = T.StructType([
    T.StructField("window_start", T.TimestampType()), T.StructField("window_end", T.TimestampType()),
    T.StructField("feed", T.StringType()), T.StructField("lines", T.LongType()),
    T.StructField("blank", T.LongType()), T.StructField("rejected", T.LongType()),
])


def hourly_feed_arrivals(spark: SparkSession, feed: str | DataFrame, sink: str, checkpoint: str,
                         max_files_per_trigger: int | None = None,
                         trigger: dict | None = None, allowed_lateness: str | None = None) -> StreamingQuery:
    """Lines per UTC hour of arrival and feed, with blank and rejected counts (update mode).

    ``allowed_lateness`` (for example ``"12 hours"``) sets an event-time
    watermark so hours older than it are finalized and their state evicted;
    lines arriving later than that are then dropped.  Without it every
    window's state is kept and no line is ever dropped.
    """
    lines = classify_lines(_watermarked(feed_stream(spark, feed, max_files_per_trigger), allowed_lateness))
    counts = (lines.groupBy(F.window("received_at", "1 hour").alias("w"), "feed")
              .agg(F.count(F.lit(1)).alias("lines"),
                   F.count_if(F.col("status") == "blank").cast("long").alias("blank"),
                   F.count_if(F.col("status") == "rejected").cast("long").alias("rejected"))
              .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "feed", "lines", "blank", "rejected"))
    return run_to_end(counts, checkpoint, sinks.batch_writer(sink), trigger=trigger)


def hourly_arrivals_table(spark: SparkSession, sink: str) -> DataFrame:
    rows = sinks.read_batches(spark, sink, HOURLY)
    return sinks.latest_per_key(rows, ["window_start", "feed"]).select(*HOURLY.fieldNames())


DAILY = T.StructType([
    T.StructField("day", T.DateType()), T.StructField("on_time", T.LongType()),
    T.StructField("late", T.LongType()),
])


def daily_review_counts(spark: SparkSession, feed: str | DataFrame, sink: str, checkpoint: str,
                        lateness_days: int = 7, max_files_per_trigger: int | None = None,
                        trigger: dict | None = None) -> StreamingQuery:
    """Review lines per event day, split into on time (at most ``lateness_days`` late) and late."""
    reviews = review_versions(feed_stream(spark, feed, max_files_per_trigger))
    dated = (reviews.withColumn("day", event_day(F.col("date"))).where(F.col("day").isNotNull())
             .withColumn("days_late", days_late(F.col("received_at"), F.col("day"))))
    counts = dated.groupBy("day").agg(
        F.count_if(F.col("days_late") <= lateness_days).cast("long").alias("on_time"),
        F.count_if(F.col("days_late") > lateness_days).cast("long").alias("late"))
    return run_to_end(counts, checkpoint, sinks.batch_writer(sink), trigger=trigger)


def daily_counts_table(spark: SparkSession, sink: str) -> DataFrame:
    rows = sinks.read_batches(spark, sink, DAILY)
    return sinks.latest_per_key(rows, ["day"]).select(*DAILY.fieldNames())


TRENDING_COUNTS = T.StructType([
    T.StructField("window_start", T.TimestampType()), T.StructField("window_end", T.TimestampType()),
    T.StructField("business_id", T.StringType()), T.StructField("lines", T.LongType()),
])


def trending_businesses(spark: SparkSession, feed: str | DataFrame, sink: str, checkpoint: str,
                        max_files_per_trigger: int | None = None,
                        trigger: dict | None = None, allowed_lateness: str | None = None) -> StreamingQuery:
    """Review lines per business in 24-hour windows sliding by one hour (update mode).

    ``allowed_lateness`` bounds the window state as in :func:`hourly_feed_arrivals`.
    """
    reviews = (review_versions(_watermarked(feed_stream(spark, feed, max_files_per_trigger), allowed_lateness))
               .where(F.col("business_id").isNotNull()))
    counts = (reviews.groupBy(F.window("received_at", "24 hours", "1 hour").alias("w"), "business_id")
              .agg(F.count(F.lit(1)).alias("lines"))
              .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "business_id", "lines"))
    return run_to_end(counts, checkpoint, sinks.batch_writer(sink), trigger=trigger)


def trending_table(spark: SparkSession, sink: str, k: int = 3) -> DataFrame:
    """The k businesses with most lines in each window; ties to the lower business_id."""
    rows = sinks.read_batches(spark, sink, TRENDING_COUNTS)
    counts = sinks.latest_per_key(rows, ["window_start", "business_id"])
    return (top_k(counts, ["window_start"], [F.desc("lines"), F.asc("business_id")], k)
            .select("window_start", "window_end", "rank", "business_id", "lines"))


# ----------------------------------------------------------------------------- sessions

SESSIONS = T.StructType([
    T.StructField("user_id", T.StringType()), T.StructField("session_start", T.TimestampType()),
    T.StructField("session_end", T.TimestampType()), T.StructField("lines", T.LongType()),
])


def reviewer_sessions(spark: SparkSession, feed: str | DataFrame, sink: str, checkpoint: str,
                      max_files_per_trigger: int | None = None,
                      trigger: dict | None = None) -> StreamingQuery:
    """Stream each reviewer's review lines into activity sessions split by idle gaps.

    Sessions follow arrival time, not line order.  Each batch publishes only the parts of sessions that its own
    lines make up, and :func:`sessions_table` joins parts that belong together.  So nothing is held in memory
    between batches, however long a reviewer stays active, and a late line still joins or bridges old sessions.
    """
    reviews = review_versions(feed_stream(spark, feed, max_files_per_trigger)).select("user_id", "received_at")
    return run_to_end(reviews, checkpoint, sinks.batch_writer(sink, line_sessions), output_mode="append", trigger=trigger)


def sessions_table(spark: SparkSession, sink: str) -> DataFrame:
    return merge_sessions(sinks.read_batches(spark, sink, SESSIONS)).select(*SESSIONS.fieldNames())


# ----------------------------------------------------------------------------- trust on arrival

_REVIEW_LINE = T.StructType([
    T.StructField("line_id", T.LongType()), T.StructField("review_id", T.StringType()),
    T.StructField("user_id", T.StringType()), T.StructField("received_at", T.TimestampType()),
])
_TRUST_RECORD = T.StructType([
    T.StructField("user_id", T.StringType()), T.StructField("received_at", T.TimestampType()),
    T.StructField("line_id", T.LongType()), T.StructField("passes", T.BooleanType()),
])
REVIEW_TRUST = T.StructType([
    T.StructField("line_id", T.LongType()), T.StructField("review_id", T.StringType()),
    T.StructField("user_id", T.StringType()), T.StructField("user_line_id", T.LongType()),
    T.StructField("trusted", T.BooleanType()),
])


def review_trust(spark: SparkSession, feed: str | DataFrame, users: DataFrame, sink: str, checkpoint: str,
                 max_files_per_trigger: int | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Stream review lines into decisions on whether their writers were trusted when the lines arrived.

    Reviewer records come on the same feed, and ``users`` speaks for reviewers without one.  Each batch decides on
    its own reviews, and again on earlier ones whose writers it brings records for, as a record may be read
    after reviews that arrived later.
    """
    trusted = materialize(trusted_reviewer_ids(users), "trusted-ids")

    def write(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        sinks.publish_batch(trust_records(parse_feed(batch, "user")), f"{sink}/records", batch_id)
        sinks.publish_batch(parse_feed(batch, "review").select(*_REVIEW_LINE.fieldNames()), f"{sink}/reviews", batch_id)
        records = sinks.read_batches(session, f"{sink}/records", _TRUST_RECORD)
        reviews = sinks.read_batches(session, f"{sink}/reviews", _REVIEW_LINE)
        new = F.col(sinks.BATCH_COL) == batch_id
        writers = records.where(new).select("user_id").distinct()
        affected = reviews.where(new).unionByName(reviews.where(~new).join(writers, "user_id", "left_semi"))
        known = records.join(affected.select("user_id").distinct(), "user_id", "left_semi")
        sinks.publish_batch(trust_on_arrival(affected, known, trusted), f"{sink}/decisions", batch_id)

    lines = feed_stream(spark, feed, max_files_per_trigger).where(F.col("feed").isin("review", "user"))
    return run_to_end(lines, checkpoint, write, output_mode="append", trigger=trigger)


def review_trust_table(spark: SparkSession, sink: str) -> DataFrame:
    """The newest decision on each review line."""
    rows = sinks.read_batches(spark, f"{sink}/decisions", REVIEW_TRUST)
    return sinks.latest_per_key(rows, ["line_id"]).select(*REVIEW_TRUST.fieldNames())


# ----------------------------------------------------------------------------- compaction

def compact_review_ingest(spark: SparkSession, sink: str) -> None:
    """Fold the review versions to one per review_id, and the quarantine batches, into snapshots."""
    sinks.compact(spark, f"{sink}/versions", REVIEW_VERSION, newest_version)
    sinks.compact(spark, f"{sink}/quarantine", QUARANTINE, sinks.keep_all)


def compact_running_average(spark: SparkSession, sink: str) -> None:
    """Fold the per-business deltas into one summed row per business, and the versions to one per review_id."""
    sinks.compact(spark, sink, _DELTA, sinks.sum_by("business_id", ["d_reviews", "d_stars"]))
    sinks.compact(spark, f"{sink}/versions", _RATING_VERSION, newest_version)


def compact_hourly_arrivals(spark: SparkSession, sink: str) -> None:
    sinks.compact(spark, sink, HOURLY, sinks.keep_latest(["window_start", "feed"]))


def compact_daily_counts(spark: SparkSession, sink: str) -> None:
    sinks.compact(spark, sink, DAILY, sinks.keep_latest(["day"]))


def compact_trending(spark: SparkSession, sink: str) -> None:
    sinks.compact(spark, sink, TRENDING_COUNTS, sinks.keep_latest(["window_start", "business_id"]))


def compact_sessions(spark: SparkSession, sink: str) -> None:
    """Join the parts of sessions published so far."""
    sinks.compact(spark, sink, SESSIONS, lambda parts: merge_sessions(parts).withColumn(sinks.BATCH_COL, F.lit(-1).cast("long")))


def compact_review_trust(spark: SparkSession, sink: str) -> None:
    """Fold the decisions to the newest on each line, and the batches of records and reviews into one table each."""
    sinks.compact(spark, f"{sink}/decisions", REVIEW_TRUST, sinks.keep_latest(["line_id"]))
    sinks.compact(spark, f"{sink}/records", _TRUST_RECORD, sinks.keep_all)
    sinks.compact(spark, f"{sink}/reviews", _REVIEW_LINE, sinks.keep_all)
