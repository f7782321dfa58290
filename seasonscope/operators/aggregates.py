"""Per-series and per-week aggregates.

All of them are ``groupBy().agg()`` with built-in aggregate functions, so
Spark combines rows map-side before the shuffle: a key holding a large share
of the rows costs one partial-aggregate row per task, not a hot reducer.
A series is one ``(regionid, product)``; NULL is a key value of its own.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seasonscope.functions import (
    decimal_units,
    div_round_half_away,
    is_valid_week,
    round_mean_half_up,
    series_key,
    week_part,
    whole_hundredths,
)

SERIES = ("regionid", "product")


def series_stats(
    df: DataFrame, keys: Sequence[str] = SERIES, value: str = "qty"
) -> DataFrame:
    """One row per series: ``size`` (rows, NULL values included), ``average``
    and sample ``stddev`` (divisor n-1; NULL with fewer than two values)."""
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("size"),
        F.avg(value).alias("average"),
        F.stddev_samp(value).alias("stddev"),
    )


def series_stats_nested(
    df: DataFrame, keys: Sequence[str] = ("regionid", "product"), value: str = "qty"
) -> DataFrame:
    """Per series, a list repeating ``(key, size, average, stddev)`` once per
    input row: the statistics are aggregated first, then the list is built
    from the one aggregated row, so no rows are collected into a group."""
    stats = series_stats(df, keys, value)
    element = F.struct(
        series_key(keys[0], keys[1]).alias("key"),
        F.col("size").alias("size"),
        F.col("average").alias("average"),
        F.col("stddev").alias("stddev"),
    )
    return stats.select(*keys, F.array_repeat(element, F.col("size").cast("int")).alias("stats"))


def series_rounded_mean(
    df: DataFrame, keys: Sequence[str] = SERIES, value: str = "qty", out: str = "avg_qty"
) -> DataFrame:
    """Whole-number mean per series, halves up: ``floor(mean + 0.5)`` of the
    exact decimal mean, so a mean of exactly 2.5 gives 3 under any partitioning."""
    return df.groupBy(*keys).agg(round_mean_half_up(value).alias(out))


def week_profile(
    df: DataFrame,
    measures: Mapping[str, str] | Sequence[str],
    digits: int | None = None,
    keys: Sequence[str] = SERIES,
    time: str = "yearweek",
    count_col: str | None = None,
) -> DataFrame:
    """Average each measure per (keys, week of year) across years.

    ``measures`` maps output names to input columns (or lists columns kept
    under their names).  With ``digits`` the averages are rounded half away
    from zero.  The index is a mean of ratios, not a ratio of means.

    Rounded averages are taken over each value's decimal form (12 places), so
    the sum is exact and a tie such as 14.8821875 rounds the same way however
    the rows are partitioned or ordered; a double sum could land either side
    of the tie.
    """
    if not isinstance(measures, Mapping):
        measures = {m: m for m in measures}
    aggs: list[Column] = []
    if count_col:
        aggs.append(F.count(F.lit(1)).alias(count_col))
    for out, src in measures.items():
        if digits is None:
            aggs.append(F.avg(src).alias(out))
        else:
            exact = F.avg(F.col(src).try_cast("decimal(30,12)"))
            aggs.append(F.round(exact, digits).cast("double").alias(out))
    return df.groupBy(*keys, week_part(time).alias("week")).agg(*aggs)


def duplicate_series_weeks(
    df: DataFrame, keys: Sequence[str] = SERIES, time: str = "yearweek", value: str = "qty"
) -> DataFrame:
    """Series-weeks present more than once (reloads, late corrections), with the
    number of rows, of distinct non-NULL values, and the value range.

    Copies are counted per distinct value first, so identical rows collapse
    map-side before any shuffle; the second aggregate sees one row per value.
    """
    per_value = df.groupBy(*keys, time, value).agg(F.count(F.lit(1)).alias("__copies"))
    return (
        per_value.groupBy(*keys, time)
        .agg(
            F.sum("__copies").alias("n_rows"),
            F.count(value).alias("n_qty"),
            F.min(value).alias("min_qty"),
            F.max(value).alias("max_qty"),
        )
        .where(F.col("n_rows") >= 2)
    )


def short_series(
    df: DataFrame,
    min_rows: int = 17,
    keys: Sequence[str] = SERIES,
    time: str = "yearweek",
    max_week: int = 52,
) -> DataFrame:
    """Series with fewer than ``min_rows`` rows in valid weeks, with their span.

    Valid year-weeks are six digits, so their smallest and largest values are
    taken as integers (a hash aggregate; text minima need a sort-based one)
    and turned back into six-digit text.
    """
    yw = F.col(time).cast("int")
    spans = (
        df.where(is_valid_week(time, max_week))
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n_rows"), F.min(yw).alias("__first"), F.max(yw).alias("__last"))
        .where(F.col("n_rows") < min_rows)
    )
    return spans.select(
        *keys,
        "n_rows",
        F.lpad(F.col("__first").cast("string"), 6, "0").alias("first_yearweek"),
        F.lpad(F.col("__last").cast("string"), 6, "0").alias("last_yearweek"),
    )


def join_series_values(df: DataFrame, per_series: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """Attach one-row-per-series values to every row of its series.

    Keys compare null-safely, so a NULL product is a series of its own.  This
    replaces a whole-series window: the per-series side is aggregated
    map-side, and when it is too large to broadcast the join shuffles and
    adaptive execution splits a hot series over several tasks.
    """
    renamed = per_series.withColumnsRenamed({k: f"__series_{k}" for k in keys})
    cond = reduce(
        lambda a, b: a & b, [df[k].eqNullSafe(renamed[f"__series_{k}"]) for k in keys]
    )
    return df.join(renamed, cond, "inner").drop(*[f"__series_{k}" for k in keys])


def attach_series_stats(df: DataFrame, keys: Sequence[str] = SERIES, value: str = "qty") -> DataFrame:
    """Every row with its series' ``size``, ``average`` and sample ``stddev``."""
    return join_series_values(df, series_stats(df, keys, value), keys)


def ratio_to_rounded_mean(
    df: DataFrame, keys: Sequence[str] = SERIES, value: str = "qty"
) -> DataFrame:
    """``avg_qty`` = whole-number series mean (halves up, as a double);
    ``ratio = floor(100 * (qty / avg_qty) + 0.5) / 100``, NULL when ``avg_qty``
    is 0 or NULL or ``qty`` is NULL.  The division comes first, so 57 over a
    mean of 200 gives 0.28."""
    means = df.groupBy(*keys).agg(round_mean_half_up(value).cast("double").alias("avg_qty"))
    joined = join_series_values(df, means, keys)
    q, a = F.col(value), F.col("avg_qty")
    ratio = F.when(
        q.isNotNull() & a.isNotNull() & (a != F.lit(0)),
        F.floor(F.lit(100.0) * (q / a) + F.lit(0.5)).cast("double") / F.lit(100.0),
    )
    return joined.withColumn("ratio", ratio)


def ratio_to_mean(df: DataFrame, keys: Sequence[str] = SERIES, value: str = "qty") -> DataFrame:
    """``avg_qty`` = series mean to 2 digits; ``ratio`` = qty / avg_qty to 2
    digits, 1 when ``avg_qty`` is 0, NULL when ``qty`` is NULL.

    Both roundings are half away from zero on the exact decimal values, so
    1.005 gives 1.01 whatever its binary form.  Quantities in whole hundredths
    are added and divided as longs, only finer or very large ones as decimals.
    Series that hold a value of 1e14 or more are computed in doubles.
    """
    x = F.col(value)
    cents = whole_hundredths(value)
    finer = F.when(cents.isNull(), decimal_units(value))
    n, zero = F.count(x), F.lit(Decimal(0))
    total = (
        F.coalesce(F.sum(cents).cast("decimal(20,0)"), zero) * F.lit(Decimal(10**8)) + F.coalesce(F.sum(finer), zero)
    ).cast("decimal(36,0)")
    exact_mean = F.when(n > 0, div_round_half_away(total, n.cast("decimal(20,0)") * F.lit(Decimal(10**8))))
    means = df.groupBy(*keys).agg(
        F.when(n == F.count(cents) + F.count(finer), exact_mean).alias("__avg_h"), F.round(F.avg(x), 2).alias("__avg")
    )
    joined = join_series_values(df, means, keys)
    a = F.col("__avg_h")
    avg = F.when(a.isNotNull(), a / F.lit(100.0)).otherwise(F.col("__avg"))
    exact_ratio = div_round_half_away(decimal_units(value), a.cast("decimal(20,0)") * F.lit(Decimal(10**6)))
    ratio_h = (
        F.when(x.isNull(), F.lit(None).cast("long"))
        .when(avg == F.lit(0), F.lit(100).cast("long"))
        .when(a.isNotNull() & cents.isNotNull(), div_round_half_away(cents * 100, a))
        .when(a.isNotNull(), exact_ratio)
        .otherwise(F.round(x / avg * F.lit(100.0)).try_cast("long"))
    )
    return joined.withColumns({"avg_qty": avg, "ratio": ratio_h / F.lit(100.0), "__ratio_h": ratio_h}).drop("__avg_h", "__avg")
