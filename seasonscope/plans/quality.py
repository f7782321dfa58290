"""Data-quality reports on the sales inputs.

They make visible what the seasonality jobs silently drop or multiply:
malformed year-weeks, repeated series-weeks, series too short for the trend,
products missing from the master, master ids listed twice and series keys
that do not survive an underscore round trip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seasonscope.functions import (
    digits_to_int,
    is_six_digits,
    is_valid_week,
    key_part,
    series_key,
    week_number,
    week_part,
    year_part,
)
from seasonscope.operators.parts import in_parts


def invalid_yearweek_quarantine(sales: DataFrame, max_week: int = 52, time: str = "yearweek") -> DataFrame:
    """Rows the seasonality jobs would drop for their year-week, with the reason:
    ``missing`` (NULL), ``malformed`` (not six digits, spaces counting) or
    ``week_out_of_range`` (week above ``max_week``)."""
    yw = F.col(time)
    reason = (
        F.when(yw.isNull(), F.lit("missing"))
        .when(~is_six_digits(yw), F.lit("malformed"))
        .when(week_number(yw) > F.lit(max_week), F.lit("week_out_of_range"))
    )
    return sales.withColumn("reason", reason).where(F.col("reason").isNotNull())


def series_key_roundtrip(sales: DataFrame) -> DataFrame:
    """Per distinct (regionid, product): the underscore key, its first two parts
    and whether they give back the original ids (``OLD_P_0007`` does not)."""
    pairs = sales.select("regionid", "product").distinct()
    key = series_key("regionid", "product")
    return pairs.select(
        "regionid",
        "product",
        key.alias("keycol"),
        key_part(key, 0).alias("key_region"),
        key_part(key, 1).alias("key_product"),
    ).withColumn(
        "intact",
        F.coalesce(
            (F.col("key_region") == F.col("regionid")) & (F.col("key_product") == F.col("product")),
            F.lit(False),
        ),
    )


def yearweek_parts(sales: DataFrame, time: str = "yearweek", max_week: int = 52) -> DataFrame:
    """Per distinct year-week text: its year and week parts, their numbers when
    they are all digits, and whether the value is a valid week."""
    values = sales.select(time).distinct()
    year, week = year_part(time), week_part(time)
    return values.select(
        F.col(time).alias("yearweek"),
        year.alias("year"),
        week.alias("week"),
        digits_to_int(year).alias("year_no"),
        digits_to_int(week).alias("week_no"),
        is_valid_week(time, max_week).alias("valid"),
    )


def consolidate_weeks(sales: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(clean, quarantined, review)``: one row per store, product and week.

    Rows without a product or with a year-week outside weeks 01 to 53 are
    quarantined.  Of the others, rows of one store, product and week merge
    when they hold at most one distinct quantity (NULLs give way to it).  With
    several, nothing tells a correction from the value it corrects, so all of
    them go to review.  A task gets a bounded number of rows, whole series each.
    """
    keys = ("regionid", "product", "yearweek")
    valid = F.col("product").isNotNull() & F.coalesce(week_number("yearweek").between(1, 53), F.lit(False))
    kept = sales.where(valid)
    dealt = in_parts(kept, ("regionid", "product"), sales.count())
    weeks = dealt.groupBy(*keys).agg(F.min("qty").alias("qty"), F.max("qty").alias("most"))
    clean = weeks.where(F.col("qty").eqNullSafe(F.col("most"))).select(*keys, "qty")
    week = Window.partitionBy(*keys)
    spread = dealt.withColumns({"least": F.min("qty").over(week), "most": F.max("qty").over(week)})
    return clean, sales.where(~valid), spread.where("least < most").drop("least", "most")
