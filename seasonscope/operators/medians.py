"""Exact medians of groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def group_medians(rows: DataFrame, keys: Sequence[str], value: str, width: float = 0.001) -> DataFrame:
    """``median`` and number ``n`` of the non-NULL values of each group.

    Equal values are counted before anything moves.  A first pass counts values
    per bin of ``width`` and finds the bins that hold the middle; only their
    values are then ordered.  No task therefore sees all values of a group.
    The bins change the work, not the result.  The median of an even number of
    values is the mean of the middle two.  NULL is a key of its own.

    ``rows`` is read twice; callers store it first if it is costly.
    """
    counted = rows.where(F.col(value).isNotNull()).withColumn("bin", F.rint(F.col(value) / F.lit(width)))
    own = Window.partitionBy(*keys)
    lower, upper = F.floor((F.col("n") + 1) / 2), F.floor(F.col("n") / 2) + 1
    bins = (
        counted.groupBy(*keys, "bin")
        .agg(F.count(F.lit(1)).alias("in_bin"))
        .withColumn("n", F.sum("in_bin").over(own))
        .withColumn("upto", F.sum("in_bin").over(own.orderBy("bin")))
        .where((F.col("upto") >= lower) & (F.col("upto") - F.col("in_bin") < upper))
    )
    middle = bins.select(*[F.col(k).alias(f"own_{k}") for k in (*keys, "bin")], "n", (F.col("upto") - F.col("in_bin")).alias("before"))
    same = [F.col(k).eqNullSafe(F.col(f"own_{k}")) for k in (*keys, "bin")]
    return (
        counted.join(middle, same)
        .groupBy(*keys, "n", "bin", "before", value)
        .agg(F.count(F.lit(1)).alias("copies"))
        .withColumn("last", F.col("before") + F.sum("copies").over(Window.partitionBy(*keys, "bin").orderBy(value)))
        .withColumn("first", F.col("last") - F.col("copies") + 1)
        .groupBy(*keys, "n")
        .agg(
            F.max(F.when(lower.between(F.col("first"), F.col("last")), F.col(value))).alias("low"),
            F.max(F.when(upper.between(F.col("first"), F.col("last")), F.col(value))).alias("high"),
        )
        .select(*keys, ((F.col("low") + F.col("high")) / 2).alias("median"), "n")
    )
