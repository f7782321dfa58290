"""Top-n extracts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_rows(
    df: DataFrame,
    n: int,
    order: Sequence[Column],
    columns: Sequence[str],
    rank_col: str = "rank",
) -> DataFrame:
    """The top ``n`` rows in ``order`` with ranks 1..n; rows equal on every
    sort column take separate ranks.

    ``orderBy().limit()`` plans as a top-n: each task keeps only its best ``n``
    rows and one final merge sees at most ``n`` per task, so the ranking
    window below runs over at most ``n`` rows.
    """
    tie_break = [F.col(c).asc_nulls_first() for c in columns]
    full_order = list(order) + tie_break
    top = df.select(*columns).orderBy(*full_order).limit(n)
    ranked = top.withColumn(rank_col, F.row_number().over(Window.orderBy(*full_order)))
    return ranked.select(rank_col, *columns)
