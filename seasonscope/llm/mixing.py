"""Mix sources to target weights by repeating and sampling whole documents."""

from __future__ import annotations

from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seasonscope.llm.store import WORD, stored


def word_count(text: Column) -> Column:
    """Number of words in a text; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, most: float) -> DataFrame:
    """Target words per source from ``(source, size)`` rows.

    The sources, by code point with NULL last, take the weights in turn and
    divide ``share`` times all words by them.  No target exceeds ``most``
    times the words of its source; what is above is divided again among the
    other sources.  That is one water level: every target is the smaller of
    its limit and its weight times the level.  Returns one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    turn = (F.row_number().over(by_name) - 1) % len(weights) + 1
    filled = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    total = F.sum("source_size").over(everything) * share
    left = total - F.coalesce(F.sum("limit").over(filled), F.lit(0.0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(filled), F.lit(0.0))
    return (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn))
        .withColumn("limit", F.col("source_size") * float(most))
        # The level if the sources before this one are full: highest at the true level.
        .withColumn("level", left / open_weight)
        .withColumn("level", F.max("level").over(everything))
        .select("source", "source_size", F.least("limit", F.col("weight") * F.col("level")).alias("target"))
    )


def plan_mix(
    docs: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0, seed: int = 17
) -> DataFrame:
    """How often the mix takes each document.

    Returns one row per input row: ``doc`` (the whole row as a struct, so no
    column name can clash), ``size``, ``source_size``, ``target`` and
    ``copies``.  A source's repetition rate is its target over its words;
    each document is taken ``floor(rate)`` times, and once more when its
    seeded hash, uniform in 0 to 1, falls below the remaining fraction.
    Reruns therefore agree.

    NULL and empty texts have size 0; NULL is a source of its own; repeated
    rows are taken alike; an empty table gives an empty mix.
    """
    sized = docs.select(F.struct("*").alias("doc"), word_count(F.col("text")).alias("size"))
    sizes = docs.select("source", word_count(F.col("text")).alias("size"))
    targets = stored(source_targets(sizes, weights, share, most), "mixing-targets")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    chance = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("doc.doc_id"), F.col("doc.text")), 11) / float(1 << 53)
    copies = F.floor(rate) + F.when(chance < rate - F.floor(rate), 1).otherwise(0)
    return sized.join(targets, F.col("doc.source").eqNullSafe(F.col("source")), "left").select(
        "doc", "size", "source_size", "target", copies.cast("int").alias("copies")
    )


def mix_sources(docs: DataFrame, most: float = 2.0, **options) -> DataFrame:
    """The mixed corpus: every document as many times as ``plan_mix`` takes it.

    All first copies come before all second ones, so that a text taken twice
    does not stand beside itself in a training sequence.  Each pass reads the
    documents again, which is cheaper than shuffling them.
    """
    plan = plan_mix(docs, most=most, **options)
    passes = [plan.where(F.col("copies") >= n).select("doc.*") for n in range(1, ceil(most) + 1)]
    return reduce(DataFrame.unionAll, passes)
