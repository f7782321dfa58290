"""Time-series operators over store-product series.

A series is all rows of one key (by default ``(regionid, product)``; NULL is
a key value of its own), ordered by year-week text and then by the value,
NULL first.  Rows equal in both are interchangeable, so every window of a job
uses the same order and the result does not depend on arrival order.

Frames count rows, never weeks: missing weeks are not filled and week 52 of
one year sits next to week 01 of the next.  Frames are cut off at the series
ends, which is what Spark's ``rowsBetween`` frames do.

Every operator here is a window expression over one shared
``Window.partitionBy(keys).orderBy(time, value)`` specification, so a whole
chain (trend, deviation, band, clamp, smoothing, index) plans as a single
shuffle and a single sort, followed by window nodes that stream each series
with bounded frames and spill to disk when a series is large.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from seasonscope.functions import (
    null_if_zero_ratio,
    round_half_up,
    safe_ratio,
    week_part,
)

ROUNDING = ("whole", "none")


@dataclass(frozen=True)
class SeriesSpec:
    """Which columns make a series, its time axis and its value."""

    keys: tuple[str, ...] = ("regionid", "product")
    time: str = "yearweek"
    value: str = "qty"
    #: A column that numbers the rows already; it then gives their order.
    position: str | None = None

    def ordered(self) -> WindowSpec:
        """Rows of one series in time order, then by value, NULL first."""
        if self.position:
            return Window.partitionBy(*self.keys).orderBy(self.position)
        return Window.partitionBy(*self.keys).orderBy(
            F.col(self.time).asc_nulls_first(), F.col(self.value).asc_nulls_first()
        )

    def rows(self, lo: int, hi: int) -> WindowSpec:
        """A row frame from ``lo`` to ``hi`` around the current row."""
        return self.ordered().rowsBetween(lo, hi)

    def whole(self) -> WindowSpec:
        """The whole series, using the same ordering so it shares the window node."""
        return self.ordered().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


DEFAULT = SeriesSpec()


def _spec(spec: SeriesSpec | None) -> SeriesSpec:
    return spec or DEFAULT


def series_position(df: DataFrame, spec: SeriesSpec | None = None, out: str = "pos") -> DataFrame:
    """Number each series' rows from 0 in time order; repeated weeks keep separate rows."""
    s = _spec(spec)
    return df.withColumn(out, (F.row_number().over(s.ordered()) - F.lit(1)).cast("long"))


def series_length(spec: SeriesSpec | None = None) -> Column:
    """Rows of the current row's series, NULL values included."""
    return F.count(F.lit(1)).over(_spec(spec).whole())


SERIES_ROWS = "__series_rows"


def positioned(
    df: DataFrame, spec: SeriesSpec | None = None, pos: str | None = "pos", n: str = SERIES_ROWS
) -> DataFrame:
    """Add each row's position ``pos`` (skipped when ``pos`` is None) and its
    series' row count ``n``, unless they are already there (as when positions
    come from ``series_blocks``)."""
    s = _spec(spec)
    cols = {}
    if pos is not None and pos not in df.columns:
        cols[pos] = (F.row_number().over(s.ordered()) - F.lit(1)).cast("long")
    if n not in df.columns:
        cols[n] = series_length(s)
    return df.withColumns(cols) if cols else df


def keep_long_series(
    df: DataFrame,
    min_rows: int,
    spec: SeriesSpec | None = None,
    on_short: str = "drop",
    n: str = SERIES_ROWS,
) -> DataFrame:
    """Keep series with at least ``min_rows`` rows.

    ``on_short="drop"`` removes shorter series; ``"error"`` fails the job when
    one exists; ``"keep"`` leaves them.  The check is a filter on the series
    row count (a window count unless ``n`` is already a column), so it cannot
    be pruned away as an unused column.
    """
    if on_short == "keep":
        return df
    if on_short not in ("drop", "error"):
        raise ValueError(f"on_short must be 'drop', 'error' or 'keep', not {on_short!r}")
    added = n not in df.columns
    counted = df.withColumn(n, series_length(spec)) if added else df
    rows = F.col(n)
    if on_short == "drop":
        kept = counted.where(rows >= F.lit(min_rows))
    else:
        kept = counted.where(
            F.when(
                rows < F.lit(min_rows),
                F.raise_error(F.lit(f"a series has fewer than {min_rows} rows")),
            ).otherwise(F.lit(True))
        )
    return kept.drop(n) if added else kept


def centered_mean(value: str, half: int, spec: SeriesSpec | None = None) -> Column:
    """Mean of the non-NULL values over rows ``i-half .. i+half``, cut off at the ends."""
    return F.avg(value).over(_spec(spec).rows(-half, half))


def _check_order(order: int, odd: bool) -> None:
    if order <= 2:
        raise ValueError(f"order must be greater than 2, not {order}")
    if odd and order % 2 == 0:
        raise ValueError(f"order must be odd, not {order}")
    if not odd and order % 2 == 1:
        raise ValueError(f"order must be even, not {order}")


def moving_average(
    df: DataFrame,
    order: int = 17,
    spec: SeriesSpec | None = None,
    out: str = "ma",
    pos: str = "pos",
) -> DataFrame:
    """Centred moving average of odd ``order`` over full windows only.

    A series of ``n`` rows yields its ``n - order + 1`` central rows (none
    when ``n < order``), each with the mean over ``order`` rows.
    """
    _check_order(order, odd=True)
    s = _spec(spec)
    h = order // 2
    staged = positioned(df, s, pos).withColumn(out, centered_mean(s.value, h, s))
    return staged.where(
        (F.col(pos) >= F.lit(h)) & (F.col(pos) <= F.col(SERIES_ROWS) - F.lit(1 + h))
    )


def moving_average_even(
    df: DataFrame,
    order: int = 4,
    spec: SeriesSpec | None = None,
    out: str = "ma",
    pos: str = "pos",
) -> DataFrame:
    """Two-by-m centred moving average of even ``order`` over full windows.

    The mean of the two adjacent ``order``-row means around row ``i``
    (rows ``i-h .. i+h-1`` and ``i-h+1 .. i+h``); ``n - order`` rows per series.
    """
    _check_order(order, odd=False)
    s = _spec(spec)
    h = order // 2
    left = F.avg(s.value).over(s.rows(-h, h - 1))
    right = F.avg(s.value).over(s.rows(-h + 1, h))
    staged = positioned(df, s, pos).withColumn(out, (left + right) / F.lit(2.0))
    return staged.where(
        (F.col(pos) >= F.lit(h)) & (F.col(pos) <= F.col(SERIES_ROWS) - F.lit(1 + h))
    )


def centered_trend(
    df: DataFrame, order: int = 17, spec: SeriesSpec | None = None, out: str = "ma"
) -> DataFrame:
    """Centred ``order``-row mean on every row, with windows cut off at the
    series ends (row 0 of a 17-row trend averages rows 0 to 8)."""
    _check_order(order, odd=True)
    s = _spec(spec)
    return df.withColumn(out, centered_mean(s.value, order // 2, s))


def ratio_to_trend(
    df: DataFrame,
    spec: SeriesSpec | None = None,
    trend: str = "ma",
    out: str = "ratio",
    week: str | None = "week",
) -> DataFrame:
    """``value / trend``, exactly 1 when the trend is 0, NULL when either is NULL;
    optionally the week of year as text."""
    s = _spec(spec)
    cols = {out: safe_ratio(s.value, trend)}
    if week:
        cols[week] = week_part(s.time)
    return df.withColumns(cols)


def _position_rounding(x: Column, pos: str, half: int, rounding: str) -> Column:
    """Whole-number rounding (halves up) from row ``half`` of each series on.

    The first ``half`` rows of a series keep their unrounded value, which is
    how the refined seasonality method is defined.  ``rounding="none"`` treats every row alike.
    """
    if rounding not in ROUNDING:
        raise ValueError(f"rounding must be one of {ROUNDING}, not {rounding!r}")
    if rounding == "none":
        return x
    return F.when(F.col(pos) >= F.lit(half), round_half_up(x)).otherwise(x)


def rolling_stddev(
    df: DataFrame,
    value: str = "ma",
    order: int = 5,
    rounding: str = "whole",
    spec: SeriesSpec | None = None,
    pos: str = "pos",
    out: str = "stdev_ma",
) -> DataFrame:
    """Centred sample deviation of ``value`` over ``order`` rows, cut off at the
    ends; NULL values are skipped and fewer than two give NULL.  It measures
    the spread of the trend, not of the sales."""
    s = _spec(spec)
    h = order // 2
    sd = F.stddev_samp(value).over(s.rows(-h, h))
    return df.withColumn(out, _position_rounding(sd, pos, h, rounding))


def control_band(
    df: DataFrame,
    trend: str = "ma",
    spread: str = "stdev_ma",
    upper: str = "maxvalue",
    lower: str = "minvalue",
) -> DataFrame:
    """``upper = trend + spread`` and ``lower = trend - spread``; not floored at zero."""
    return df.withColumns(
        {upper: F.col(trend) + F.col(spread), lower: F.col(trend) - F.col(spread)}
    )


def clamp_to_band(
    df: DataFrame,
    value: str = "qty",
    upper: str = "maxvalue",
    lower: str = "minvalue",
    out: str = "refined_qty",
) -> DataFrame:
    """Pull each value into its band, testing the upper limit first.

    NULL values stay NULL; a NULL limit leaves the value as it is.
    """
    v, hi, lo = F.col(value), F.col(upper), F.col(lower)
    return df.withColumn(out, F.when(v >= hi, hi).when(v <= lo, lo).otherwise(v))


def smooth_series(
    df: DataFrame,
    value: str = "refined_qty",
    order: int = 5,
    rounding: str = "whole",
    spec: SeriesSpec | None = None,
    pos: str = "pos",
    out: str = "smoothing",
) -> DataFrame:
    """Centred ``order``-row mean of ``value`` with cut-off edges and the same
    position-dependent rounding as ``rolling_stddev``."""
    s = _spec(spec)
    h = order // 2
    mean = F.avg(value).over(s.rows(-h, h))
    return df.withColumn(out, _position_rounding(mean, pos, h, rounding))


def seasonal_ratio(
    df: DataFrame, value: str = "refined_qty", base: str = "smoothing", out: str = "seasonality"
) -> DataFrame:
    """``value / base``, NULL when ``base`` is 0 or either side is NULL."""
    return df.withColumn(out, null_if_zero_ratio(value, base))


def refine_series(
    df: DataFrame,
    order: int = 17,
    band_order: int = 5,
    rounding: str = "whole",
    spec: SeriesSpec | None = None,
    with_ratio: bool = True,
    min_rows: int | None = None,
    on_short: str = "drop",
) -> DataFrame:
    """The outlier-refinement chain on every row of every series.

    Adds ``pos``, ``movingvalue`` (``order``-row trend), ``ratio`` (value to
    trend), ``stdev_ma`` (deviation of the trend over ``band_order`` rows),
    ``maxvalue``/``minvalue`` (trend plus and minus that deviation),
    ``refined_qty`` (value clamped into the band), ``smoothing``
    (``band_order``-row mean of the refined value) and ``seasonality``
    (refined value to smoothing).  With ``min_rows`` shorter series are
    dropped (or rejected) once the trend is known, so the positions, counts
    and trend share one window node.
    """
    s = _spec(spec)
    out = positioned(df, s, "pos")
    out = centered_trend(out, order, s, "movingvalue")
    if min_rows:
        out = keep_long_series(out, min_rows, s, on_short)
    if with_ratio:
        out = ratio_to_trend(out, s, "movingvalue", "ratio", week=None)
    out = rolling_stddev(out, "movingvalue", band_order, rounding, s, "pos", "stdev_ma")
    out = control_band(out, "movingvalue", "stdev_ma")
    out = clamp_to_band(out, s.value)
    out = smooth_series(out, "refined_qty", band_order, rounding, s, "pos", "smoothing")
    return seasonal_ratio(out)


REFINED_MEASURES: Sequence[str] = (
    "qty",
    "movingvalue",
    "ratio",
    "stdev_ma",
    "maxvalue",
    "minvalue",
    "refined_qty",
    "smoothing",
    "seasonality",
)
