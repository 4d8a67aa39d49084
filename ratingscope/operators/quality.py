"""Data-quality views of the exported tables: completeness, repeats, orphans.

Null join keys are spread over the cluster before outer joins (a null never
matches, so it is swapped for a distinct unmatchable key) rather than being
hashed into a single partition.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratingscope.functions import is_number, iso_day


def spread_null_key(key: Column, salt: Column) -> Column:
    """``key``, or for a null key a value no real id can equal, unique per ``salt``."""
    return F.coalesce(key, F.concat(F.lit("\u0000"), salt.cast("string")))


def unique_reviews(review: DataFrame, *columns: str, dealt_by: Sequence[str] = ()) -> DataFrame:
    """Reviews taken once per review_id, projected to ``columns`` first.

    Rows that share a review_id are copies, so a distinct over the projected
    columns keeps one row per review; unlike keeping the first row per id it
    runs as a hash aggregation with map-side de-duplication rather than a
    sort of every review.

    Reviews that were dealt out ``dealt_by`` some of the columns already lie beside their copies.  They are sorted
    instead, by those columns first, which holds them in memory once and leaves them in order for what follows.
    """
    cols = ["review_id", *[c for c in columns if c != "review_id"]]
    if not dealt_by:
        return review.select(*cols).distinct()
    alike = [*dealt_by, *[c for c in cols if c not in dealt_by]]
    copy = F.row_number().over(Window.partitionBy(*alike).orderBy("review_id"))
    return review.select(*cols, copy.alias("_copy")).where(F.col("_copy") == 1).drop("_copy")


def dedupe_reviews(review: DataFrame) -> DataFrame:
    """One row per distinct review_id with that review's values."""
    return unique_reviews(review, "business_id", "user_id", "stars", "date")


@dataclass(frozen=True)
class Consumer:
    """A reader of one table and the fields without which it cannot use a record."""

    table: str
    fields: tuple[str, ...]
    dated: bool = False     # also needs a date of at least four characters

    def complete(self, table: DataFrame) -> Column:
        """True for rows that hold every needed field; NaN counts as missing."""
        doubles = {f.name for f in table.schema.fields if f.dataType.typeName() == "double"}
        kept = [is_number(F.col(c)) if c in doubles else F.col(c).isNotNull() for c in self.fields]
        if self.dated:
            kept.append(F.coalesce(F.length("date") >= 4, F.lit(False)))
        return reduce(and_, kept)


CONSUMERS = {
    "trust": Consumer("users", ("user_id", "votes.useful", "review_count", "average_stars")),
    "task1_business": Consumer("business", ("business_id", "name", "categories")),
    "state_tasks": Consumer("business", ("state", "stars", "categories")),
    "overall_average": Consumer("review", ("business_id", "user_id", "stars")),
    "yearly_average": Consumer("review", ("business_id", "user_id", "stars", "date"), dated=True),
}


def record_completeness(business: DataFrame, review: DataFrame, users: DataFrame) -> DataFrame:
    """Kept and dropped row counts for each consumer of the raw tables.

    One aggregation per table computes every consumer reading that table.
    """
    parts = []
    for source, table in {"users": users, "business": business, "review": review}.items():
        readers = [name for name, consumer in CONSUMERS.items() if consumer.table == source]
        row = table.agg(F.count(F.lit(1)).alias("_rows"),
                        *[F.count_if(CONSUMERS[name].complete(table)).cast("long").alias(name) for name in readers])
        parts += [row.select(F.lit(name).alias("consumer"), F.lit(source).alias("source"),
                             F.col(name).alias("kept"), (F.col("_rows") - F.col(name)).alias("dropped"))
                  for name in readers]
    return reduce(DataFrame.unionByName, parts)


# Where drop_incomplete_records puts the needed fields, whichever table they come from.
RECORD_FIELDS = {"business_id": "string", "user_id": "string", "name": "string", "state": "string", "stars": "double",
                 "date": "string", "categories": "array<string>", "useful": "int", "review_count": "int",
                 "average_stars": "double"}


def drop_incomplete_records(business: DataFrame, review: DataFrame, users: DataFrame,
                            consumers: Iterable[str] = tuple(CONSUMERS)) -> DataFrame:
    """The records that hold every field that each of the ``consumers`` needs, one row per consumer and record.

    Needed fields are copied as stored and all others are null.  Repeated rows stay; empty strings, empty lists
    and numbers out of range do not make a record incomplete.
    """
    tables = {"business": business, "review": review, "users": users}
    parts = []
    for name in consumers:
        consumer = CONSUMERS[name]
        table = tables[consumer.table]
        held = {field.split(".")[-1]: F.col(field) for field in consumer.fields}
        parts.append(table.where(consumer.complete(table)).select(
            F.lit(name).alias("consumer"),
            *[held.get(c, F.lit(None)).cast(kind).alias(c) for c, kind in RECORD_FIELDS.items()]))
    return reduce(DataFrame.unionByName, parts)


def orphan_reviews(review: DataFrame, business: DataFrame, users: DataFrame) -> DataFrame:
    """Reviews (once per review_id) pointing to no known business or no known reviewer."""
    reviews = unique_reviews(review, "business_id", "user_id")
    known_b = (business.where(F.col("business_id").isNotNull()).select("business_id").distinct()
               .select(F.col("business_id").alias("_bkey"), F.lit(True).alias("_has_b")))
    known_u = (users.select("user_id").distinct()
               .select(F.col("user_id").alias("_ukey"), F.lit(True).alias("_has_u")))
    flagged = (reviews
               .withColumn("_bkey", spread_null_key(F.col("business_id"), F.col("review_id")))
               .join(known_b, "_bkey", "left")
               .withColumn("_ukey", spread_null_key(F.col("user_id"), F.col("review_id")))
               .join(known_u, "_ukey", "left"))
    return (flagged.select("review_id", "business_id", "user_id",
                           F.col("_has_b").isNull().alias("missing_business"),
                           F.col("_has_u").isNull().alias("missing_user"))
            .where(F.col("missing_business") | F.col("missing_user")))


def _as_checks(row: DataFrame, source: str, checks: list[str]) -> DataFrame:
    """Turn a one-row frame of check counts into (source, check, rows) rows."""
    stacked = F.explode(F.array(*[F.struct(F.lit(c).alias("check"), F.col(c).cast("long").alias("rows"))
                                  for c in checks]))
    return row.select(stacked.alias("_c")).select(F.lit(source).alias("source"), "_c.check", "_c.rows")


def data_quality_summary(business: DataFrame, review: DataFrame, users: DataFrame) -> DataFrame:
    """Rows failing each named check on business, review and users (zero counts kept)."""
    stars_ok_b = is_number(F.col("stars")) & F.col("stars").between(1, 5)
    b_counts = business.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(~F.coalesce(stars_ok_b, F.lit(False))).alias("bad_stars"),
        F.count_if(F.col("categories").isNull()
                   | (F.size(F.array_compact("categories")) == 0)).alias("no_category"))
    b_row = b_counts.agg(
        F.sum(F.when(F.col("business_id").isNull(), F.col("n")).otherwise(0)).alias("null_id"),
        F.sum(F.when(F.col("business_id").isNotNull() & (F.col("n") > 1), F.col("n"))
              .otherwise(0)).alias("repeated_id"),
        F.sum("bad_stars").alias("bad_stars"),
        F.sum("no_category").alias("no_category"))

    known_b = (business.where(F.col("business_id").isNotNull()).select("business_id").distinct()
               .select(F.col("business_id").alias("_bkey"), F.lit(True).alias("_has_b")))
    known_u = (users.select("user_id").distinct()
               .select(F.col("user_id").alias("_ukey"), F.lit(True).alias("_has_u")))
    salt = F.xxhash64("review_id", "date", "stars")
    flagged = (review
               .withColumn("_bkey", spread_null_key(F.col("business_id"), salt))
               .join(known_b, "_bkey", "left")
               .withColumn("_ukey", spread_null_key(F.col("user_id"), salt))
               .join(known_u, "_ukey", "left"))
    stars_ok_r = F.col("stars").isin(1.0, 2.0, 3.0, 4.0, 5.0)
    # One pass over reviews: per review_id, its row count and how many of its
    # rows fail each check (pre-aggregated per task), then one global sum.
    per_review = flagged.groupBy("review_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(~F.coalesce(stars_ok_r, F.lit(False))).alias("bad_stars"),
        F.count_if(iso_day(F.col("date")).isNull()).alias("bad_date"),
        F.count_if(F.col("_has_b").isNull()).alias("unknown_business"),
        F.count_if(F.col("_has_u").isNull()).alias("unknown_user"))
    r_row = per_review.agg(
        F.sum(F.col("n") - 1).alias("repeated_row"),
        *[F.sum(c).alias(c) for c in ("bad_stars", "bad_date", "unknown_business", "unknown_user")])

    u_counts = users.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(~F.coalesce(is_number(F.col("average_stars"))
                               & F.col("average_stars").between(1, 5), F.lit(False))).alias("bad_average"),
        F.count_if(F.col("votes").isNull() | F.col("votes.useful").isNull()).alias("no_votes"))
    u_row = u_counts.agg(
        F.sum(F.when(F.col("n") > 1, F.col("n")).otherwise(0)).alias("repeated_id"),
        F.sum("bad_average").alias("bad_average"),
        F.sum("no_votes").alias("no_votes"))

    zero = F.lit(0).cast("long")
    b_row = b_row.select(*[F.coalesce(F.col(c), zero).alias(c) for c in b_row.columns])
    u_row = u_row.select(*[F.coalesce(F.col(c), zero).alias(c) for c in u_row.columns])
    r_row = r_row.select(*[F.coalesce(F.col(c), zero).alias(c) for c in r_row.columns])
    return (_as_checks(b_row, "business", ["null_id", "repeated_id", "bad_stars", "no_category"])
            .unionByName(_as_checks(r_row, "review", ["repeated_row", "bad_stars", "bad_date",
                                                      "unknown_business", "unknown_user"]))
            .unionByName(_as_checks(u_row, "users", ["repeated_id", "bad_average", "no_votes"])))
