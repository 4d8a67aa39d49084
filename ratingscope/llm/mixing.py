"""Sampling documents so that sources, languages and topics reach target shares.

Documents fall into cells, one for each combination of source, language and
topic.  Iterative proportional fitting rakes the cells' token weights: it scales
them to meet one target after the other until all hold together.  A cell's
weight over its tokens is then the chance that a document of it is sampled.

Every source, language and topic has a target of its own.  As there may be
millions of sources, cells stay in a table, which each round of raking joins with
sums over itself and writes anew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, Normalizer, RegexTokenizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingscope.session import materialize

WORD_SLOTS = 128        # that words are hashed to for telling topics apart
UNIT = 2.0 ** 53


def rake(cells: DataFrame, columns: Sequence[str], share: float, power: float, tolerance: float = 5e-3,
         most_rounds: int = 20) -> DataFrame:
    """Add to ``cells`` the ``rate`` at which to sample so as to meet the targets in each of ``columns``.

    The sample holds ``share`` of all ``tokens``.  In it, each value's share is its present one to ``power``,
    normalized: 1 keeps the proportions, 0 makes all values equal.  No rate exceeds 1, since no document is taken
    twice; where that keeps a target out of reach, ``most_rounds`` rounds bring the weights as near as they can.
    Fitting ends when a whole round moves no more than ``tolerance`` of the sample.
    """
    total = cells.agg(F.sum("tokens")).first()[0] or 0
    targets = {}
    for name in columns:
        totals = cells.groupBy(name).agg(F.pow(F.sum("tokens").cast("double"), F.lit(power)).alias("wanted"))
        scale = share * total / (totals.agg(F.sum("wanted")).first()[0] or 1.0)
        targets[name] = materialize(totals.withColumn("wanted", F.col("wanted") * scale), f"{name}-targets")
    current = cells.withColumn("weight", F.col("tokens") * F.lit(float(share)))
    for _ in range(most_rounds):
        current = current.withColumn("before", F.col("weight"))
        for name, wanted in targets.items():
            held = current.groupBy(name).agg(F.sum("weight").alias("held"))
            factors = held.join(wanted, name).select(name, F.when(F.col("held") > 0, F.col("wanted") / F.col("held")).otherwise(1.0).alias("factor"))
            fitted = F.least(F.col("weight") * F.col("factor"), F.col("tokens").cast("double"))
            current = current.join(factors, name).withColumn("weight", fitted).drop("factor")
        current = materialize(current, "cells")
        if (current.agg(F.sum(F.abs(F.col("weight") - F.col("before")))).first()[0] or 0.0) <= tolerance * share * total:
            break
    return current.select(*cells.columns, (F.col("weight") / F.greatest("tokens", F.lit(1))).alias("rate"))


def _category(name: str) -> Column:
    return F.coalesce(F.col(name).cast("string"), F.lit("(none)"))


def describe_documents(docs: DataFrame, topics: int = 8) -> DataFrame:
    """Per document: (doc_id, source, lang, topic, tokens), where tokens counts words.

    Topics are clusters of all documents by their words.  The word counts are written once, so that clustering
    does not read the texts again.
    """
    texts = docs.select("doc_id", _category("source").alias("source"), _category("lang").alias("lang"),
                        F.coalesce("text", F.lit("")).alias("_text"))
    words = RegexTokenizer(inputCol="_text", outputCol="_words", pattern=r"[\x20\x09-\x0D]+").transform(texts)
    counts = HashingTF(inputCol="_words", outputCol="_counts", numFeatures=WORD_SLOTS)
    counted = materialize(counts.transform(words).select(
        "doc_id", "source", "lang", "_counts", F.size(F.filter("_words", lambda word: word != "")).cast("long").alias("tokens")),
        "word-counts")
    # Clustering fails on too few different rows, so one short text for each topic is always among them.
    always = counts.transform(docs.sparkSession.createDataFrame([([str(n)],) for n in range(topics)], "_words array<string>"))
    lengths = Normalizer(inputCol="_counts", outputCol="_features")
    model = KMeans(featuresCol="_features", predictionCol="_topic", k=topics, seed=1, maxIter=10).fit(
        lengths.transform(counted.select("_counts").union(always.select("_counts"))))
    return model.transform(lengths.transform(counted)).select(
        "doc_id", "source", "lang", F.col("_topic").cast("string").alias("topic"), "tokens")


def sample_mixture(docs: DataFrame, share: float = 0.5, power: float = 0.7) -> DataFrame:
    """Per document: its source, lang, topic and tokens, the rate of its cell, and whether it is kept.

    The mixture holds about ``share`` of all tokens (words).  The target of each
    source, language and topic is its present share to ``power``, normalized, which
    lifts small ones.  Null sources and languages are a category of their own.
    Documents without words have no tokens to weigh and are kept.  The draw depends
    on doc_id alone, so that a repeated run takes the same documents.
    """
    columns = ["source", "lang", "topic"]
    described = materialize(describe_documents(docs), "described")
    cells = materialize(described.groupBy(*columns).agg(F.sum("tokens").alias("tokens")), "cells")
    rates = rake(cells, columns, share, power).drop("tokens")
    drawn = F.pmod(F.xxhash64("doc_id", F.lit("mixture")), F.lit(2 ** 53)) / F.lit(UNIT)
    return (described.join(rates, columns)
            .select("doc_id", *columns, "tokens", "rate",
                    ((F.col("tokens") == 0) | (drawn < F.col("rate"))).alias("kept")))


def keep_mixture(docs: DataFrame) -> DataFrame:
    """The documents that the mixture takes, with all their columns."""
    return docs.join(sample_mixture(docs).where("kept").select("doc_id"), "doc_id", "left_semi")
