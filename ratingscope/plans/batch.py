"""Batch jobs that publish outputs: staging, the daily run, feed ingest and refresh.

Outputs are published restart-safely without deleting anything: each output
lives under its own folder as one or more attempt folders, and an attempt
counts only once Spark's committer has written its ``_SUCCESS`` marker.  A
restarted run reuses a finished attempt and redoes only outputs that have
none; ``overwrite=True`` publishes a newer attempt that readers then prefer.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratingscope.operators import feed as feed_ops
from ratingscope.operators import ranking, ratings, reviewers
from ratingscope.operators.business import category_members
from ratingscope.plans import tasks
from ratingscope.session import path_is_missing
from ratingscope.sources import sinks
from ratingscope.sources.jsonlines import classify_lines, parse_records, record_columns
from ratingscope.sources.tables import BUSINESS, REVIEW, USERS

STAGE_SCHEMAS = {
    "trusted_ids": T.StructType([T.StructField("user_id", T.StringType())]),
    "business_avg": T.StructType([T.StructField("business_id", T.StringType()),
                                  T.StructField("avg_stars", T.DoubleType()),
                                  T.StructField("reviews", T.LongType())]),
    "yearly_avg": T.StructType([T.StructField("business_id", T.StringType()),
                                T.StructField("year", T.StringType()),
                                T.StructField("avg_stars", T.DoubleType()),
                                T.StructField("reviews", T.LongType())]),
    "leaders": T.StructType([T.StructField("category", T.StringType()),
                             T.StructField("rank", T.IntegerType()),
                             T.StructField("business_id", T.StringType()),
                             T.StructField("name", T.StringType()),
                             T.StructField("avg_stars", T.DoubleType())]),
}


def finished_attempt(spark: SparkSession, base: str) -> str | None:
    """The newest attempt under ``base`` whose commit record exists, else None."""
    try:
        records = (spark.read.schema("attempt string")
                   .option("recursiveFileLookup", "true").json(f"{base.rstrip('/')}/committed"))
    except AnalysisException as missing:
        if not path_is_missing(missing):
            raise
        return None
    return records.agg(F.max("attempt")).first()[0]


def publish(spark: SparkSession, base: str, write: Callable[[str], None],
            overwrite: bool = False) -> str:
    """Write an output once and record it; reuse a recorded attempt unless ``overwrite``.

    The commit record is written only after the output write has finished,
    so an output is either recorded and complete, or ignored by readers.
    """
    base = base.rstrip("/")
    done = finished_attempt(spark, base)
    if done is not None and not overwrite:
        return done
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    name = f"attempt-{stamp}-{uuid.uuid4().hex[:8]}"
    path = f"{base}/{name}"
    write(path)
    (spark.createDataFrame([(path,)], "attempt string").coalesce(1)
     .write.json(f"{base}/committed/{name}"))
    return path


def stage_tables(spark: SparkSession, business: DataFrame, review: DataFrame, users: DataFrame,
                 root: str, overwrite: bool = False) -> DataFrame:
    """Publish Task 1's intermediate tables under ``root`` and report the rows read back.

    Stages build on each other: reviews are filtered against the staged
    trusted ids, and leaders rank the staged business means, so each stage
    is computed once.  An existing stage is never replaced unless asked.
    """
    root = root.rstrip("/")
    write = sinks.write_stages
    write({"trusted_ids": reviewers.trusted_reviewer_ids(users)}, root, overwrite)
    ids = sinks.read_stage(spark, root, "trusted_ids", STAGE_SCHEMAS["trusted_ids"])
    usable = review.where(F.col("business_id").isNotNull() & F.col("stars").isNotNull()
                          & ~F.isnan("stars"))
    kept = usable.join(ids, "user_id", "left_semi")
    avg = kept.groupBy("business_id").agg(F.avg("stars").alias("avg_stars"),
                                          F.count(F.lit(1)).alias("reviews"))
    yearly = (ratings.business_year_sums(kept).where(F.col("year").isNotNull())
              .select("business_id", "year", (F.col("stars_sum") / F.col("reviews")).alias("avg_stars"),
                      "reviews"))
    write({"business_avg": avg, "yearly_avg": yearly}, root, overwrite)
    staged_avg = sinks.read_stage(spark, root, "business_avg", STAGE_SCHEMAS["business_avg"])
    members = category_members(business).join(staged_avg, "business_id")
    leaders = (ranking.top_k(members, ["category"], [F.desc("avg_stars"), F.asc("business_id")], 5)
               .select("category", "rank", "business_id", "name", "avg_stars"))
    write({"leaders": leaders}, root, overwrite)
    counts = [sinks.read_stage(spark, root, name, schema)
              .agg(F.lit(name).alias("stage"), F.count(F.lit(1)).alias("rows"))
              for name, schema in STAGE_SCHEMAS.items()]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def daily_batch_run(spark: SparkSession, business: DataFrame, review: DataFrame, users: DataFrame,
                    out_root: str, overwrite: bool = False) -> DataFrame:
    """Run Tasks 1-3, publish their text outputs, and report the lines each holds.

    task1 holds one folder per category of leader timeline lines; task2 and
    task3 hold the state and category reports in key order.  A rerun after a
    stop finds finished outputs and redoes only the missing ones.
    """
    out_root = out_root.rstrip("/")

    def task1(path: str) -> None:
        lines = tasks.category_leader_files(business, review, users)
        sinks.write_lines_by_key(lines, "category", path, order_by="business_id")

    def task2(path: str) -> None:
        sinks.write_report(tasks.state_category_report(business), "state", path)

    def task3(path: str) -> None:
        sinks.write_report(tasks.category_state_report(business), "category", path)

    rows = []
    for name, write in (("task1", task1), ("task2", task2), ("task3", task3)):
        folder = publish(spark, f"{out_root}/{name}", write, overwrite)
        lines = (sinks.read_lines_by_key(spark, folder, "category") if name == "task1"
                 else sinks.read_report(spark, folder))
        rows.append(lines
                    .agg(F.lit(name).alias("output"), F.count(F.lit(1)).alias("rows")))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


INGEST_SCHEMAS = {"business": BUSINESS, "review": REVIEW, "user": USERS}


def feed_ingest_batch(spark: SparkSession, feed_lines: DataFrame, out_root: str,
                      strict: bool = False) -> DataFrame:
    """Parse all three feeds, quarantine bad lines, write typed tables; counts per feed.

    Every line is parsed exactly once into a staging table that carries its
    status and the typed record of its own feed; the three record tables, the
    quarantine table and the counts are cheap reads of that staging table.
    In strict mode the staging write fails on the first rejected line, so no
    output is written.
    """
    out_root = out_root.rstrip("/")
    classified = classify_lines(feed_lines)
    if strict:
        failure = F.raise_error(F.concat(F.lit("unreadable JSON line "), F.col("line_id").cast("string")))
        classified = classified.withColumn(
            "status", F.when(F.col("status") == "rejected", failure).otherwise(F.col("status")))
    staged_cols = ["line_id", "feed", "received_at", "line", "status"]
    records = [F.when((F.col("feed") == kind) & (F.col("status") == "parsed"),
                      F.struct(*record_columns(kind, F.col("_v")))).alias(kind)
               for kind in INGEST_SCHEMAS]
    classified.select(*staged_cols, *records).write.parquet(f"{out_root}/_staging")
    staged = spark.read.parquet(f"{out_root}/_staging")
    for kind in INGEST_SCHEMAS:
        (staged.where(F.col(kind).isNotNull())
         .select("line_id", "received_at", f"{kind}.*")
         .write.parquet(f"{out_root}/{kind}"))
    (staged.where(F.col("status") == "rejected")
     .select("line_id", "feed", "received_at", "line")
     .write.parquet(f"{out_root}/quarantine"))
    return feed_ops.feed_line_counts(staged)


def refresh_leaders_after_feed(spark: SparkSession, business: DataFrame, review: DataFrame,
                               users: DataFrame, feed_lines: DataFrame, out_root: str) -> DataFrame:
    """Merge the feed into the three tables, write them, then recompute Task 1 on them."""
    out_root = out_root.rstrip("/")
    feed_ops.upsert_business_from_feed(business, feed_lines).write.parquet(f"{out_root}/business")
    feed_ops.upsert_users_from_feed(users, feed_lines).write.parquet(f"{out_root}/users")
    feed_ops.merge_review_feed(review, feed_lines).write.parquet(f"{out_root}/review")
    merged_b = spark.read.schema(BUSINESS).parquet(f"{out_root}/business")
    merged_u = spark.read.schema(USERS).parquet(f"{out_root}/users")
    merged_r = spark.read.schema(REVIEW).parquet(f"{out_root}/review")
    tasks.category_leader_trends(merged_b, merged_r, merged_u).write.parquet(f"{out_root}/trends")
    trends = spark.read.parquet(f"{out_root}/trends")
    sinks.write_lines_by_key(tasks.lines_from_trends(trends), "category", f"{out_root}/by_category",
                             order_by="business_id")
    return trends


def tasks_from_json_lines(spark: SparkSession, business: DataFrame, review: DataFrame, users: DataFrame,
                          out_root: str) -> DataFrame:
    """Run Tasks 1-3 on raw JSON lines and return every output line: (task, label, business_id, line).

    Each input is a frame with a text column ``line``, as read from JSON-lines files.  Every line that is one JSON
    object is a record; repeated ids all stay, and other lines are left out.  The lines are parsed once into typed
    tables.  Below ``out_root``, Task 1 has one folder of lines per category; Tasks 2 and 3 are delimited text.
    """
    out_root = out_root.rstrip("/")
    tables = {}
    for kind, lines in {"business": business, "review": review, "user": users}.items():
        records = parse_records(lines, kind)
        records.write.parquet(f"{out_root}/records/{kind}")
        tables[kind] = spark.read.schema(records.schema).parquet(f"{out_root}/records/{kind}")
    none = F.lit(None).cast("string")
    labelled = {
        "task1": tasks.category_leader_files(tables["business"], tables["review"], tables["user"]).select(
            F.col("category").alias("label"), "business_id", "line"),
        "task2": tasks.state_category_report(tables["business"]).select(F.col("state").alias("label"), none.alias("business_id"), "line"),
        "task3": tasks.category_state_report(tables["business"]).select(F.col("category").alias("label"), none.alias("business_id"), "line"),
    }
    results = []
    for task, lines in labelled.items():
        lines.write.parquet(f"{out_root}/rows/{task}")
        rows = spark.read.schema(lines.schema).parquet(f"{out_root}/rows/{task}")
        if task == "task1":
            sinks.write_lines_by_key(rows.withColumnRenamed("label", "category"), "category", f"{out_root}/{task}",
                                     order_by="business_id")
        else:
            sinks.write_report(rows, "label", f"{out_root}/{task}")
        results.append(rows.select(F.lit(task).alias("task"), "label", "business_id", "line"))
    return results[0].union(results[1]).union(results[2])
