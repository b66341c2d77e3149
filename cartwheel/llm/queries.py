"""The operators applied to the tables of a data folder.

Each function takes a session and the folder that holds the tables as
``<name>.parquet``, and returns its result for the whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cartwheel.llm import lines, minhash, mixing, neighbours, packing, passages, pii, quality, resampling, sharding, suffixes


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Eight shards by jump consistent hashing of doc_id."""
    return sharding.shard_documents(_table(spark, folder, "documents"))


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the quality rules for each document."""
    return quality.judge_documents(_table(spark, folder, "documents"))


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix of sources takes of each document."""
    return mixing.mix_documents(_table(spark, folder, "documents"))


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Places of the tokenised documents' pieces in sequences of 2048 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack_documents(_table(spark, folder, "documents"), tokenizer)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near-duplicates that each document belongs to."""
    return minhash.duplicate_classes(_table(spark, folder, "documents"))


def dedupe_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that occur earlier in the corpus."""
    return lines.dedupe_lines(_table(spark, folder, "documents"))


def remove_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the 35-word passages that occur anywhere else."""
    return passages.remove_passages(_table(spark, folder, "documents"))


def remove_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the 50-byte strings that a smaller doc_id has too."""
    return suffixes.remove_strings(_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors found for every twentieth vector."""
    return neighbours.nearest(_table(spark, folder, "embeddings"))


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Spans of personal data in every document."""
    return pii.find_personal_data(_table(spark, folder, "documents"))


def resample_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents drawn for their likeness to the benchmark's texts."""
    return resampling.resample(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
