"""Prepare a training corpus: filter, deduplicate, mix and pack documents.

Each stage takes the session, the documents that the stage before kept, and
the folder of tables.  All but the last return documents with their columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seasonscope.llm import exact, mixing, near, packing, toxicity
from seasonscope.llm.store import stored
from seasonscope.sources.tables import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that the toxicity score rejects."""
    return toxicity.drop_toxic(docs, read_table(spark, tables, "labels"))


def without_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of those with equal texts."""
    return exact.drop_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return near.drop_near_copies(docs)


def mixed(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Repeat and sample documents towards the sources' target weights."""
    return mixing.mix_sources(docs)


def packed(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Tokenize the mix and pack it into training sequences."""
    return packing.pack(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_copies),
    ("near_dedup", without_near_copies),
    ("mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents table; each result is stored and read again."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables), f"corpus-{name}")
    return docs
