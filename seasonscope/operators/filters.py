"""Row filters of the sales jobs.

Every filter keeps matching rows unchanged, repeated rows included.  They are
plain ``Column`` predicates, so Catalyst can combine them and push the
pushable parts (equality, ``IN``, ranges) into the scan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seasonscope.functions import (
    is_from_year,
    is_not_week,
    is_valid_week,
    year_lower_bound,
)


def _isin(col: str, values: Iterable[str]):
    values = list(values)
    if not values:
        return F.lit(False)
    return F.col(col).isin(values)


def filter_valid_weeks(df: DataFrame, max_week: int = 52, time: str = "yearweek") -> DataFrame:
    """Keep six-digit year-weeks whose week is at most ``max_week`` (00 passes).

    NULL and malformed values such as ``' 201612'``, ``'20151'`` or
    ``'2015xx'`` are dropped.
    """
    return df.where(is_valid_week(time, max_week))


def exclude_week(df: DataFrame, week: int = 52, time: str = "yearweek") -> DataFrame:
    """Drop one week number from every year; malformed year-weeks are dropped too."""
    return df.where(is_not_week(time, week))


def filter_min_year(df: DataFrame, min_year: int = 2015, time: str = "yearweek") -> DataFrame:
    """Keep six-digit year-weeks from ``min_year`` on; weeks are not checked.

    The extra text bound is implied by the year test and reaches the scan.
    """
    return df.where(
        (F.col(time) >= F.lit(year_lower_bound(min_year))) & is_from_year(time, min_year)
    )


def filter_products(
    df: DataFrame, products: Iterable[str], product: str = "product"
) -> DataFrame:
    """Keep rows whose product equals a listed value exactly; an empty list keeps none."""
    return df.where(_isin(product, products))


def filter_slice(
    df: DataFrame,
    region: str,
    products: Iterable[str],
    region_col: str = "regionid",
    product: str = "product",
) -> DataFrame:
    """Keep one region's rows of a list of products (exact matches)."""
    return df.where((F.col(region_col) == F.lit(region)) & _isin(product, products))


def filter_period(df: DataFrame, start: str, end: str, time: str = "yearweek") -> DataFrame:
    """Keep year-weeks between ``start`` and ``end`` inclusive, compared as text."""
    return df.where(F.col(time).between(F.lit(start), F.lit(end)))


def filter_scope(
    df: DataFrame,
    products: Iterable[str],
    min_year: int = 2015,
    max_week: int = 52,
    time: str = "yearweek",
    product: str = "product",
) -> DataFrame:
    """The combined validity rule: listed products, from ``min_year`` on, weeks up to ``max_week``."""
    return df.where(
        _isin(product, products)
        & (F.col(time) >= F.lit(year_lower_bound(min_year)))
        & is_from_year(time, min_year)
        & is_valid_week(time, max_week)
    )
