"""Corpus jobs over the table folder: each applies one operator to its whole
table and returns the decisions and digests that describe the result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seasonscope.llm import (
    compression,
    exact,
    lines,
    mixing,
    near,
    packing,
    passages,
    quality,
    sharding,
    toxicity,
    whitening,
)
from seasonscope.sources.tables import read_table


def exact_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Which document stays of those with equal texts."""
    return exact.copy_groups(read_table(spark, tables, "documents")).withColumnRenamed("digest", "text_sha256")


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Words the training mix takes from each document."""
    return mixing.plan_mix(read_table(spark, tables, "documents")).select(
        "doc.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies"
    )


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Where the tokens of every document lie in the training sequences."""
    return packing.pack(read_table(spark, tables, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def quality_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Counts of every text and whether the quality rules keep it."""
    return quality.judge(read_table(spark, tables, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        *quality.SHARES,
    )


def byte_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Shard and slot of every document; the shards have near-equal bytes."""
    return sharding.assign_shards(read_table(spark, tables, "documents")).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity score of every document, learned from the table of labels."""
    docs, labels = (read_table(spark, tables, name) for name in ("documents", "labels"))
    return toxicity.score(docs, labels).select("doc_id", "held_out", "score", "predicted")


def near_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate group of every document and whether it stays."""
    return near.near_groups(read_table(spark, tables, "documents"))


def line_runs_removed(spark: SparkSession, tables: str) -> DataFrame:
    """Every document without runs of lines that occur earlier."""
    return lines.remove_repeated_lines(read_table(spark, tables, "documents"))


def passages_removed(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every document without passages that recur anywhere."""
    return passages.remove_passages(read_table(spark, tables, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256")
    )


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Quality score of every document, learned from the table of labels."""
    return compression.score(read_table(spark, tables, "documents"), read_table(spark, tables, "labels"))


def whitened_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The four leading whitened components of every usable embedding."""
    rows = whitening.whiten(read_table(spark, tables, "embeddings"))
    # Past some 100 million vectors an exact deviation can exceed a long; it is NULL then.
    return rows.withColumn("deviation", F.col("deviation").try_cast("long"))
