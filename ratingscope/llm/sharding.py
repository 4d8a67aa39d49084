"""Assigning rows to shards by jump consistent hashing.

A key starts in shard 0 and jumps upwards; where it jumps next is drawn from a
hash of the key and its present shard, so the chain of jumps does not depend
on how many shards there are.  The key stays in the last shard of its chain
that exists.  Adding a shard therefore moves only the keys whose next jump
lands in it, one in ``shards + 1``, and no table of ranges is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# A chain below n shards has about ln(n) jumps.  More than 128 do not occur:
# even below 2**31 shards that would take a chance of less than 1e-50.
MOST_JUMPS = 128
UNIT = 2.0 ** 53


def jump_shard(key: Column, shards: int) -> Column:
    """The shard (0 to ``shards`` - 1) of ``key``; all null keys share one shard."""
    if not 1 <= shards <= 2 ** 31 - 1:
        raise ValueError("shards must lie between 1 and 2**31 - 1")

    def jump(at: Column, _: Column) -> Column:
        drawn = (F.pmod(F.xxhash64(key, at), F.lit(2 ** 53)) + 1) / F.lit(UNIT)
        target = F.floor(F.least((at + 1) / drawn, F.lit(float(shards))))
        return F.when(target < shards, target).otherwise(at)

    jumps = F.sequence(F.lit(1), F.lit(min(shards, MOST_JUMPS)))
    return F.aggregate(jumps, F.lit(0).cast("long"), jump).cast("int")


def number_slots(placed: DataFrame, shard: str, order: list[str], slot: str = "slot") -> DataFrame:
    """Number the rows of every shard from 0 without gaps, in column ``slot``.

    Each shard is cut into blocks by a hash of ``order``, as many as there are
    shuffle partitions, so no task holds a whole shard.  Rows are numbered
    within their block, and each block starts where the one before it ends.
    ``order`` should tell rows apart; equal rows are numbered in any order.
    """
    blocks = int(placed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cut = placed.withColumn("_block", F.pmod(F.xxhash64(*order), F.lit(blocks)))
    before = Window.partitionBy(shard).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (cut.groupBy(shard, "_block").agg(F.count(F.lit(1)).alias("_rows"))
              .select(shard, "_block", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start")))
    within = F.row_number().over(Window.partitionBy(shard, "_block").orderBy(*order)) - 1
    return (cut.withColumn("_within", within).join(starts, [shard, "_block"])
            .withColumn(slot, F.col("_start") + F.col("_within")).drop("_block", "_within", "_start"))


def shard_documents(docs: DataFrame, shards: int = 8) -> DataFrame:
    """Place documents into ``shards`` shards by their id.

    Returns per document its size in UTF-8 bytes plus one (null text: none), the
    CRC-32 of its text (null: of no bytes), its shard, its slot in the shard, and
    the shard it would have if there were one more.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    placed = docs.select(
        "doc_id", (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("key").alias("law"),
        jump_shard(F.col("doc_id"), shards).alias("shard"),
        jump_shard(F.col("doc_id"), shards + 1).alias("grown_shard"))
    return (number_slots(placed, "shard", ["doc_id"])
            .select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"))
