"""Series keys and 0/1 flag codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from seasonscope.functions._cols import as_col


def series_key(region, product, sep: str = "_") -> Column:
    """``region_product``; NULL if either part is NULL (``concat``, not ``concat_ws``)."""
    return F.concat(as_col(region), F.lit(sep), as_col(product))


def key_part(key, index: int, sep: str = "_") -> Column:
    """Part ``index`` (0-based) of a key split at every separator; NULL if absent."""
    return F.get(F.split(as_col(key), sep), index)


def split_series_key(key, sep: str = "_") -> tuple[Column, Column]:
    """The first and second parts of a joined series key.  Ids that contain the
    separator do not survive the round trip, so jobs group by the real columns."""
    return key_part(key, 0, sep), key_part(key, 1, sep)


def flag_code(c, yes: str = "Y") -> Column:
    """1 when the flag is exactly ``yes`` (case and spaces count), else 0, NULL included."""
    return F.when(as_col(c) == F.lit(yes), F.lit(1)).otherwise(F.lit(0)).cast("int")
