"""A seasonality index for series too short to have their own."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seasonscope.operators.aggregates import short_series
from seasonscope.operators.medians import group_medians


def product_groups(item_sales: DataFrame) -> DataFrame:
    """The product group on most rows of each product; ties go to the smallest text."""
    return (
        item_sales.where("product IS NOT NULL")
        .groupBy("product", "productgroup")
        .agg(F.count(F.lit(1)).alias("rows"))
        .groupBy("product")
        .agg(F.min_by("productgroup", F.struct(-F.col("rows"), F.col("productgroup"))).alias("productgroup"))
    )


def donor_weeks(index: DataFrame, groups: DataFrame) -> DataFrame:
    """Rows ``(productgroup, week, avg_ratio)`` of the series with an index of their own."""
    weeks = index.where(F.col("week").between("01", "52") & F.col("avg_ratio").isNotNull())
    return weeks.join(groups, "product", "left").select("productgroup", "week", "avg_ratio")


def short_series_seasonality(sales: DataFrame, groups: DataFrame, donors: DataFrame, order: int = 17) -> DataFrame:
    """Weeks 01 to 52 of every series with fewer than ``order`` kept rows.

    ``avg_ratio`` is the median over the donor series whose product is in the
    same group, so a few absurd donors hardly move it; ``n_donors`` is their
    number.  Where the group has none, or the product no group, all donors count.
    """
    per_group = group_medians(donors.where("productgroup IS NOT NULL"), ("productgroup", "week"), "avg_ratio")
    overall = group_medians(donors, ("week",), "avg_ratio").select(
        "week", F.col("median").alias("all_median"), F.col("n").alias("all_n")
    )
    weeks = F.transform(F.sequence(F.lit(1), F.lit(52)), lambda w: F.lpad(w.cast("string"), 2, "0"))
    short = short_series(sales, order).join(groups, "product", "left")
    return (
        short.select("regionid", "product", "productgroup", F.explode(weeks).alias("week"))
        .join(per_group, ["productgroup", "week"], "left")
        .join(overall, "week", "left")
        .select(
            "regionid",
            "product",
            "week",
            "productgroup",
            F.coalesce("median", "all_median").alias("avg_ratio"),
            F.coalesce("n", "all_n", F.lit(0)).cast("long").alias("n_donors"),
        )
    )
