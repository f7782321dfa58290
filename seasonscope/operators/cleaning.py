"""Projections and value cleaning.

Each function returns a new DataFrame with the same rows (repeated rows
included) and adjusted columns; none of them filters or starts a job.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seasonscope.functions import (
    cap_value,
    flag_code,
    is_unparseable_quantity,
    parse_quantity_text,
    replace_non_positive as _replace_non_positive,
    scale_exact,
    series_key,
)


def project_sales(
    df: DataFrame,
    productname: str = "test",
    region: str = "regionid",
    product: str = "product",
    time: str = "yearweek",
    value: str = "qty",
) -> DataFrame:
    """The working shape of the seasonality jobs:
    ``(keycol, accountid, product, yearweek, qty, productname)``.

    ``keycol`` joins region and product with ``_`` (NULL if either is NULL),
    ``accountid`` is the region and ``productname`` a constant label.
    """
    return df.select(
        series_key(region, product).alias("keycol"),
        F.col(region).alias("accountid"),
        F.col(product).alias("product"),
        F.col(time).alias("yearweek"),
        F.col(value).alias("qty"),
        F.lit(productname).alias("productname"),
    )


def cap_values(df: DataFrame, cap: float = 700000, value: str = "qty") -> DataFrame:
    """Values above ``cap`` become ``cap``; NULL, zero and negatives stay."""
    return df.withColumn(value, cap_value(value, cap))


def cap_with_audit(
    df: DataFrame,
    cap: float = 700000,
    value: str = "qty",
    before: str = "org_qty",
    after: str = "new_qty",
) -> DataFrame:
    """Keep the value before and after capping side by side."""
    return df.withColumns({before: F.col(value), after: cap_value(value, cap)})


def replace_non_positive(df: DataFrame, fill: float = 1, value: str = "qty") -> DataFrame:
    """Zero and negative values become ``fill`` so later ratios stay defined."""
    return df.withColumn(value, _replace_non_positive(value, fill))


def apply_uplift(
    df: DataFrame, factor: str | Decimal = "1.2", value: str = "qty", out: str = "qty_new"
) -> DataFrame:
    """``out = value * factor``, multiplied as exact decimals and then turned into
    a double (3 gives 3.6).  Decimal columns are used as they are."""
    col = F.col(value)
    is_decimal = dict(df.dtypes)[value].startswith("decimal")
    return df.withColumn(out, scale_exact(col, factor, scale=None if is_decimal else 10))


def apply_discount(
    df: DataFrame, rate: float = 0.2, price: str = "price", out: str = "discounted"
) -> DataFrame:
    """``price - price * rate`` in double arithmetic, in that order."""
    p = F.col(price)
    return df.withColumn(out, p - p * F.lit(float(rate)))


def encode_flags(
    df: DataFrame, cols: Iterable[str] = ("promotion", "holiday"), suffix: str = "code"
) -> DataFrame:
    """Add ``<col>code``: 1 for exactly ``'Y'``, else 0 (``'y'``, ``' Y'`` and NULL give 0)."""
    return df.withColumns({f"{c}{suffix}": flag_code(c) for c in cols})


def conform_schema(
    df: DataFrame, schema: str | Iterable[tuple[str, str]], rename: Mapping[str, str] | None = None
) -> DataFrame:
    """Give a result its declared column names, order and types.

    Columns are matched by name after ``rename``, never by position, so a
    reordered source cannot swap labels.  ``schema`` is a list of
    ``(name, type)`` pairs or a DDL string such as ``"a STRING, b DOUBLE"``.
    """
    if rename:
        df = df.withColumnsRenamed(dict(rename))
    if isinstance(schema, str):
        fields = [tuple(part.strip().split(None, 1)) for part in schema.split(",")]
    else:
        fields = list(schema)
    return df.select([F.col(name).cast(dtype).alias(name) for name, dtype in fields])


def split_quantity_text(
    df: DataFrame, value: str = "qty"
) -> tuple[DataFrame, DataFrame]:
    """Type a text quantity column.

    Returns ``(typed, rejected)``: ``typed`` has ``value`` as a double for every
    row whose text is blank, NULL or a decimal number (blank and NULL give
    NULL); ``rejected`` keeps the other rows with their original text, such as
    ``'1,234'``, ``'n/a'`` or ``'?'``.
    """
    bad = is_unparseable_quantity(value)
    typed = df.where(~bad).withColumn(value, parse_quantity_text(value))
    rejected = df.where(bad)
    return typed, rejected
