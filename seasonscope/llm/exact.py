"""Exact deduplication: only possibly repeated texts are compared."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seasonscope.llm.bloom import merge_repeats, repeated_hashes
from seasonscope.llm.store import stored


def normalised(text):
    """The text with every run of white space as one space; NULL is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _flagged(docs: DataFrame) -> DataFrame:
    """Rows ``(doc, digest, repeated)``: ``repeated`` is false only for texts that occur once."""
    hashes = docs.select(F.xxhash64(normalised(F.col("text"))).alias("hash"))
    found = repeated_hashes(hashes.mapInArrow(merge_repeats, "hash long, more boolean"), docs.count())
    shared = docs.sparkSession.sparkContext.broadcast(found)

    @F.pandas_udf("boolean")
    def may_repeat(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for hashes in parts:
            yield pd.Series(shared.value.may_repeat(hashes.to_numpy()))

    text = normalised(F.col("text"))
    return docs.select(
        F.struct("*").alias("doc"), F.sha2(text, 256).alias("digest"), may_repeat(F.xxhash64(text)).alias("repeated")
    )


def copy_groups(docs: DataFrame) -> DataFrame:
    """For every document, the document that stays of those with an equal text.

    Returns ``doc_id, keep_id, group_size, kept, digest`` per input row; the
    smallest doc_id of a group stays (NULL only if there is no other).  Texts
    are equal when they are after each run of white space became one space;
    NULL counts as empty.  Rows that repeat a doc_id with its text are counted
    in ``group_size`` and reported alike.  An empty table gives no rows.
    """
    rows = stored(_flagged(docs).select("doc.doc_id", "digest", "repeated"), "exact-digests")
    groups = (
        rows.where("repeated")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    )
    # Joined with a stored table, a text with very many copies is split over tasks.
    groups = stored(groups, "exact-groups")
    single = rows.where("NOT repeated").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), "digest"
    )
    compared = rows.where("repeated").join(groups, "digest").select("doc_id", "keep_id", "group_size", "digest")
    return single.unionByName(compared).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest"
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """One row per distinct text: that with the smallest doc_id.

    Texts that occur once pass without a shuffle.  Of the others, each task
    keeps one row per text before anything moves, so a text with very many
    copies is no burden.  All columns are kept, whatever their names.  An
    empty table gives no rows.
    """
    rows = _flagged(docs)
    order = F.struct(F.col("doc.doc_id").isNull(), F.col("doc.doc_id"))
    first = rows.where("repeated").groupBy("digest").agg(F.min_by("doc", order).alias("doc")).select("doc")
    return rows.where("NOT repeated").select("doc").unionByName(first).select("doc.*")
