"""Results that depend on when lines arrived, whatever order they are read in."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratingscope.functions import trust_rule

SESSION_GAP_SECONDS = 30 * 60


def merge_sessions(parts: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Join each reviewer's session parts (user_id, session_start, session_end, lines) that lie less than the gap apart."""
    order = Window.partitionBy("user_id").orderBy("session_start", "session_end")
    reached = F.max("session_end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    idle = F.unix_micros("session_start") - F.unix_micros(reached)
    opened = parts.withColumn("_new", F.when(idle < gap_seconds * 1_000_000, 0).otherwise(1))
    numbered = opened.withColumn("_session", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return (numbered.groupBy("user_id", "_session")
            .agg(F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
                 F.sum("lines").alias("lines"))
            .drop("_session"))


def line_sessions(reviews: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """The sessions of parsed review lines; lines without a reviewer are left out."""
    moments = (reviews.where(F.col("user_id").isNotNull())
               .groupBy("user_id", "received_at").agg(F.count(F.lit(1)).alias("lines")))
    return merge_sessions(moments.select("user_id", F.col("received_at").alias("session_start"),
                                         F.col("received_at").alias("session_end"), "lines"), gap_seconds)


def trust_records(user_lines: DataFrame) -> DataFrame:
    """Parsed user lines reduced to what deciding on trust takes: (user_id, received_at, line_id, passes)."""
    return user_lines.where(F.col("user_id").isNotNull()).select(
        "user_id", "received_at", "line_id", F.coalesce(trust_rule(), F.lit(False)).alias("passes"))


def trust_on_arrival(reviews: DataFrame, records: DataFrame, trusted: DataFrame) -> DataFrame:
    """Whether each review line's writer was trusted by the newest record that had arrived when the line did.

    ``reviews`` holds (line_id, review_id, user_id, received_at), ``records`` is a result of :func:`trust_records`.
    Writers without such a record are trusted if ``trusted`` lists their id.  Returns (line_id, review_id, user_id,
    user_line_id, trusted).
    """
    none = F.lit(None)
    events = (records.select("user_id", "received_at", F.lit(0).alias("kind"), F.col("line_id").alias("at"), "passes",
                             none.cast("string").alias("review_id"))
              .unionByName(reviews.where(F.col("user_id").isNotNull())
                           .select("user_id", "received_at", F.lit(1).alias("kind"), F.col("line_id").alias("at"),
                                   none.cast("boolean").alias("passes"), "review_id")))
    so_far = (Window.partitionBy("user_id").orderBy("received_at", "kind", "at")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    record = F.when(F.col("kind") == 0, F.struct("at", "passes"))
    known = (events.withColumn("record", F.last(record, ignorenulls=True).over(so_far)).where(F.col("kind") == 1)
             .join(trusted.select("user_id", F.lit(True).alias("listed")), "user_id", "left"))
    decided = known.select(F.col("at").alias("line_id"), "review_id", "user_id", F.col("record.at").alias("user_line_id"),
                           F.coalesce("record.passes", "listed", F.lit(False)).alias("trusted"))
    unsigned = reviews.where(F.col("user_id").isNull()).select(
        "line_id", "review_id", "user_id", none.cast("long").alias("user_line_id"), F.lit(False).alias("trusted"))
    return decided.unionByName(unsigned)
