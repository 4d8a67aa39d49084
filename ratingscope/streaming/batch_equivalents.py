"""Batch formulations of the streaming results, for checking streams and for backfills.

Each function computes from a static feed_lines table what the matching
streaming job holds once it has consumed every line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingscope.operators.feed import days_late, event_day, newest_versions, parse_review_feed, parse_user_feed
from ratingscope.operators.ranking import top_k
from ratingscope.operators.reviewers import trusted_reviewer_ids
from ratingscope.sources.jsonlines import classify_lines
from ratingscope.streaming.arrivals import SESSION_GAP_SECONDS, line_sessions, trust_on_arrival, trust_records


def newest_reviews(feed_lines: DataFrame) -> DataFrame:
    """Each review_id's newest parsed version, with its line_id and received_at."""
    versions = parse_review_feed(feed_lines)
    return newest_versions(versions, "review_id").select(
        "review_id", "business_id", "user_id", "stars", "date", "line_id", "received_at")


def business_running_average(feed_lines: DataFrame) -> DataFrame:
    return (newest_reviews(feed_lines)
            .where(F.col("business_id").isNotNull() & F.col("stars").isNotNull())
            .groupBy("business_id")
            .agg(F.count(F.lit(1)).alias("reviews"), F.avg("stars").alias("avg_stars")))


def hourly_feed_arrivals(feed_lines: DataFrame) -> DataFrame:
    return (classify_lines(feed_lines)
            .groupBy(F.window("received_at", "1 hour").alias("w"), "feed")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count_if(F.col("status") == "blank").cast("long").alias("blank"),
                 F.count_if(F.col("status") == "rejected").cast("long").alias("rejected"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "feed", "lines", "blank", "rejected"))


def daily_review_counts(feed_lines: DataFrame, lateness_days: int = 7) -> DataFrame:
    dated = (parse_review_feed(feed_lines).withColumn("day", event_day(F.col("date")))
             .where(F.col("day").isNotNull())
             .withColumn("days_late", days_late(F.col("received_at"), F.col("day"))))
    return dated.groupBy("day").agg(
        F.count_if(F.col("days_late") <= lateness_days).cast("long").alias("on_time"),
        F.count_if(F.col("days_late") > lateness_days).cast("long").alias("late"))


def reviewer_sessions(feed_lines: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    return line_sessions(parse_review_feed(feed_lines), gap_seconds)


def review_trust(feed_lines: DataFrame, users: DataFrame) -> DataFrame:
    reviews = parse_review_feed(feed_lines).select("line_id", "review_id", "user_id", "received_at")
    return trust_on_arrival(reviews, trust_records(parse_user_feed(feed_lines)), trusted_reviewer_ids(users))


def trending_businesses(feed_lines: DataFrame, k: int = 3) -> DataFrame:
    counts = (parse_review_feed(feed_lines).where(F.col("business_id").isNotNull())
              .groupBy(F.window("received_at", "24 hours", "1 hour").alias("w"), "business_id")
              .agg(F.count(F.lit(1)).alias("lines"))
              .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "business_id", "lines"))
    return (top_k(counts, ["window_start"], [F.desc("lines"), F.asc("business_id")], k)
            .select("window_start", "window_end", "rank", "business_id", "lines"))
