"""Schemas of the exported tables and their readers."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

VOTES = T.StructType([
    T.StructField("funny", T.IntegerType()),
    T.StructField("useful", T.IntegerType()),
    T.StructField("cool", T.IntegerType()),
])

BUSINESS = T.StructType([
    T.StructField("business_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("stars", T.DoubleType()),
    T.StructField("categories", T.ArrayType(T.StringType())),
])

REVIEW = T.StructType([
    T.StructField("review_id", T.StringType()),
    T.StructField("business_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("stars", T.DoubleType()),
    T.StructField("date", T.StringType()),
])

USERS = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("votes", VOTES),
    T.StructField("review_count", T.IntegerType()),
    T.StructField("average_stars", T.DoubleType()),
])

FEED_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("feed", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("line", T.StringType()),
])

REVIEW_VOTES = T.StructType([
    T.StructField("review_id", T.StringType()),
    T.StructField("useful", T.IntegerType()),
    T.StructField("funny", T.IntegerType()),
    T.StructField("cool", T.IntegerType()),
])

SCHEMAS = {"business": BUSINESS, "review": REVIEW, "users": USERS, "feed_lines": FEED_LINES,
           "review_votes": REVIEW_VOTES}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under a folder of ``<name>.parquet`` tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one exported Parquet table with its declared schema (never inferred)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


@dataclass
class Tables:
    """The exported tables under one folder, read lazily on first use."""

    spark: SparkSession
    root: str
    _cache: dict = field(default_factory=dict, repr=False)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]
