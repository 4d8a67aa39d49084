"""From raw documents to training tokens, in stages that each work on what the one before it kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratingscope.llm import jobs, language, mixing, near_duplicates, pieces, quality
from ratingscope.session import materialize


def pass_quality_rules(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that no quality rule rejects."""
    return quality.keep_good_documents(docs)


def identify_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents whose text is mostly in one known language."""
    return language.keep_identified(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near-equal texts."""
    return near_duplicates.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """A sample with evened-out sources, languages and topics."""
    return mixing.keep_mixture(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents with the ids of their texts."""
    return pieces.encode_documents(docs, jobs.tokenizer_file("piece_bpe_32k.model")).drop("decoded")


STAGES = [
    ("quality rules", pass_quality_rules),
    ("language", identify_language),
    ("near duplicates", drop_near_duplicates),
    ("source mixture", mix_sources),
    ("piece ids", encode_pieces),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents below ``root``, each written before the next begins."""
    docs = spark.read.parquet(f"{root.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
