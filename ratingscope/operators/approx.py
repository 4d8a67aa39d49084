"""Approximate and sampled views: sketches, heavy hitters, quantiles, samples, membership filters.

Each operator states its error bound; where an exact answer costs no more
than a sketch (low-cardinality ratings, pre-aggregated counts) the exact
answer is returned, which meets any bound.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratingscope.functions import year_of
from ratingscope.operators.business import category_members
from ratingscope.operators.reviewers import kept_reviews, trusted_reviewer_ids

# Register size of the HLL sketches: 2^16 registers, about 0.4% relative
# standard error once dense, exact-in-practice while a sketch is still sparse.
HLL_LG_K = 16


def approx_distinct_reviewers_per_business(review: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct reviewers per business from mergeable HLL sketches.

    Sketches are built per task and merged per business, so a hot business
    costs one sketch per task instead of shuffling its reviewer ids.  Sketches
    pass over empty text, so ids are sketched behind a letter.
    """
    return (review.where(F.col("business_id").isNotNull())
            .groupBy("business_id")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("u"), "user_id"), lg_k)).alias("reviewers")))


def approx_heavy_hitter_businesses(review: DataFrame, share: float = 0.01) -> DataFrame:
    """Businesses drawing at least ``share`` of all review rows with a business id.

    Counts are pre-aggregated per task, so the shuffle carries one row per
    business per task; the total is a scalar subquery.  Counts are exact.
    """
    counts = (review.where(F.col("business_id").isNotNull())
              .groupBy("business_id").agg(F.count(F.lit(1)).alias("reviews")))
    total = counts.agg(F.sum("reviews")).scalar()
    return counts.where(F.col("reviews") >= F.lit(share) * total)


def approx_category_star_quantiles(business: DataFrame, review: DataFrame, users: DataFrame,
                                   quantiles: tuple[float, float] = (0.5, 0.9)) -> DataFrame:
    """Median and 90th percentile of kept ratings per category.

    Ratings take few distinct values, so the summary is an exact histogram:
    counts per (business, stars), fanned out to categories, then a cumulative
    count per category.  The value at rank ceil(q*n) is returned (no rank
    error), from a window over at most a handful of rows per category.
    """
    counts = (kept_reviews(review, users)
              .groupBy("business_id", "stars").agg(F.count(F.lit(1)).alias("n")))
    members = category_members(business).select("category", "business_id")
    hist = (members.join(counts, "business_id")
            .groupBy("category", "stars").agg(F.sum("n").alias("n")))
    w = Window.partitionBy("category").orderBy("stars")
    cumulative = (hist.withColumn("cum", F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, 0)))
                  .withColumn("total", F.sum("n").over(Window.partitionBy("category"))))

    def at(q: float):
        target = F.ceil(F.lit(q) * F.col("total"))
        return F.min(F.when(F.col("cum") >= target, F.col("stars")))

    low, high = quantiles
    return (cumulative.groupBy("category")
            .agg(F.max("total").alias("reviews"), at(low).alias("p50"), at(high).alias("p90")))


def _uniform(key, seed: int):
    """A reproducible number in [0, 1) from a key and a seed."""
    return F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(1 << 53)) / float(1 << 53)


def sample_reviews_by_year(review: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible Bernoulli sample of reviews, taken once per review_id.

    Inclusion is decided by hashing the review id with the seed, so the same
    seed and input give the same sample whatever the partitioning, every
    stratum (review year, or undated) is sampled at the same rate, and copies
    of one review (which share every value) are kept or dropped together and
    collapsed after sampling, so only the sample is shuffled.
    """
    picked = review.where(_uniform(F.col("review_id"), seed) < fraction)
    return picked.select("review_id", "business_id", "user_id", "stars", "date").distinct()


def sample_strata(sample: DataFrame) -> DataFrame:
    """Sampled rows per stratum (review year, null for undated)."""
    return sample.groupBy(year_of(F.col("date")).alias("year")).agg(F.count(F.lit(1)).alias("rows"))


# Blocked Bloom filter: all bits of a key sit in one 64-bit word.
BLOOM_BITS_PER_KEY = 32
BLOOM_HASHES = 10
BLOOM_SEED = 7


def with_bloom_probe(df: DataFrame, key: str, words: int) -> DataFrame:
    """Add ``word`` and ``mask``: a key's word index and bit mask in a filter of ``words`` 64-bit words.

    The word comes from one hash of the key, the bits from 6-bit slices of a
    second hash, so a probe touches a single word.
    """
    bits = " | ".join(f"shiftleft(1L, cast(pmod(shiftright(_h2, {6 * i}), 64) AS INT))"
                      for i in range(BLOOM_HASHES))
    return (df.withColumn("word", F.pmod(F.xxhash64(F.col(key), F.lit(BLOOM_SEED)), F.lit(words)))
            .withColumn("_h2", F.xxhash64(F.col(key), F.lit(BLOOM_SEED + 1)))
            .withColumn("mask", F.expr(bits))
            .drop("_h2"))


def bloom_filter(keys: DataFrame, key: str, bits_per_key: int = BLOOM_BITS_PER_KEY) -> tuple[DataFrame, int]:
    """A blocked Bloom filter of the distinct ``key`` values as (word, bits) rows, and its word count.

    The filter holds ``bits_per_key`` bits per key: at 32 bits and 10 hash
    bits per key the false-match rate is about 1e-5, and it takes a few
    bytes per key instead of the keys themselves.
    """
    n = keys.select(key).distinct().count()
    words = max(1, math.ceil(n * bits_per_key / 64))
    table = (with_bloom_probe(keys.select(key), key, words)
             .groupBy("word").agg(F.bit_or("mask").alias("bits")))
    return table, words


def approx_trusted_review_filter(review: DataFrame, users: DataFrame,
                                 bits_per_key: int = BLOOM_BITS_PER_KEY) -> DataFrame:
    """Reviews whose user_id passes a Bloom filter of trusted ids (no misses, rare false matches).

    Probing is one equi-join on the word index against a table far smaller
    than the id set, which Spark broadcasts when it fits the broadcast
    threshold.
    """
    table, words = bloom_filter(trusted_reviewer_ids(users), "user_id", bits_per_key)
    probes = with_bloom_probe(review.where(F.col("user_id").isNotNull()), "user_id", words)
    return (probes.join(table, "word")
            .where(F.col("bits").bitwiseAND(F.col("mask")) == F.col("mask"))
            .select("review_id", "business_id", "user_id", "stars", "date"))

