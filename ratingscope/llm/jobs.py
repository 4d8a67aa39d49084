"""Corpus jobs: functions of (session, folder of tables) that return a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ratingscope.llm import (
    context_mixing,
    language,
    lexical_search,
    mixing,
    near_duplicates,
    neighbours,
    pieces,
    quality,
    sharding,
    unigram_counts,
)


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def piece_digests(spark: SparkSession, root: str) -> DataFrame:
    """Piece ids of every document's text and the text they decode to, as counts and digests."""
    return pieces.token_digests(_table(spark, root, "documents"), tokenizer_file("piece_bpe_32k.model"))


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Text measures and the quality verdict of every document."""
    return quality.quality_report(_table(spark, root, "documents"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """A stable shard out of eight, and a place in it, for every document."""
    return sharding.shard_documents(_table(spark, root, "documents"), 8)


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of near-equal texts that every document belongs to, by four-word shingles."""
    return near_duplicates.near_duplicate_groups(_table(spark, root, "documents"), words=4, similarity=0.8)


def text_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely every document's text is, by a model that has not seen one document in five."""
    return context_mixing.score_held_out(_table(spark, root, "documents"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, by a model that has not seen one document in four."""
    return language.predict_held_out(_table(spark, root, "documents"))


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """Which documents a mixture of evened-out sources, languages and topics takes."""
    return mixing.sample_mixture(_table(spark, root, "documents"))


def token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Words and unigram tokens of every document."""
    return unigram_counts.count_tokens(_table(spark, root, "documents"), tokenizer_file("piece_bpe_32k.model"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The twenty nearest other vectors of every twentieth embedding."""
    return neighbours.nearest_neighbours(_table(spark, root, "embeddings"))


def matching_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that match each benchmark item's terms best."""
    return lexical_search.rank_documents(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
