"""Week-of-year seasonality indices per store and product.

Four methods are offered:

* ``seasonality_moving_average``  sales over a centred 17-row trend;
* ``seasonality_refined``         the same trend, with sales first clamped into
  a band one trend deviation wide and smoothed over five rows;
* ``seasonality_rounded_mean``    sales over the series' whole-number mean;
* ``seasonality_mean``            sales over the series mean, in hundredths.

Each index is averaged per week of year across years.  The window methods
shuffle the sales once, on the series key; the week averages reuse that
partitioning, so a job plans as one exchange, one sort and its window nodes.
The mean methods aggregate the series means map-side and join them back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seasonscope.functions import div_round_half_away, round_mean_half_up
from seasonscope.operators.aggregates import (
    join_series_values,
    ratio_to_mean,
    week_profile,
)
from seasonscope.operators.cleaning import cap_values, replace_non_positive
from seasonscope.operators.filters import (
    exclude_week,
    filter_min_year,
    filter_products,
    filter_scope,
    filter_valid_weeks,
)
from seasonscope.operators.joins import lookup_names
from seasonscope.operators.series import (
    REFINED_MEASURES,
    SERIES_ROWS,
    SeriesSpec,
    centered_trend,
    keep_long_series,
    ratio_to_trend,
    refine_series,
)
from seasonscope.operators.series_blocks import DEFAULT_LAYOUT, SeriesLayout, evaluate_series

SALES = SeriesSpec()
GROUP_SALES = SeriesSpec(keys=("regionid", "productgroup"))

# Product lists used by the product-restricted jobs.
TWO_PRODUCTS = ("P000001", "P000002")
EXAM_PRODUCTS = ("P000001", "P000002", "OLD_P_0007")


def moving_average_ratios(
    sales: DataFrame,
    order: int = 17,
    cap: float = 700000,
    products: Sequence[str] | None = None,
    on_short: str = "drop",
    spec: SeriesSpec = SALES,
    layout: SeriesLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Per-row input of the moving-average index: valid weeks, capped values,
    series of at least ``order`` rows, the trend ``ma`` and ``ratio``."""
    df = sales if products is None else filter_products(sales, products)
    df = filter_valid_weeks(df, time=spec.time)
    df = cap_values(df, cap, spec.value).select(*spec.keys, spec.time, spec.value)

    def build(rows: DataFrame, s: SeriesSpec) -> DataFrame:
        # The trend first: it then shares one window node with the positions
        # and series counts, and dropping whole series after it changes no value.
        rows = centered_trend(rows, order, s, "ma")
        rows = keep_long_series(rows, order, s, on_short)
        return ratio_to_trend(rows, s, "ma", "ratio", week=None)

    return evaluate_series(df, spec, build, order // 2, layout, with_pos=False).drop(SERIES_ROWS)


def seasonality_moving_average(
    sales: DataFrame,
    order: int = 17,
    cap: float = 700000,
    products: Sequence[str] | None = None,
    on_short: str = "drop",
    spec: SeriesSpec = SALES,
    layout: SeriesLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Week-of-year index as sales over a centred ``order``-row moving average.

    Weeks above 52 and malformed year-weeks are dropped, values above ``cap``
    are capped (negatives stay), series shorter than ``order`` rows are
    dropped (or fail the job with ``on_short="error"``).  Output per series and
    week: ``avg_volume``, ``avg_ma`` and ``avg_ratio``, unrounded and not
    rescaled to a mean of 1.
    """
    rows = moving_average_ratios(sales, order, cap, products, on_short, spec, layout)
    return week_profile(
        rows,
        {"avg_volume": spec.value, "avg_ma": "ma", "avg_ratio": "ratio"},
        keys=spec.keys,
        time=spec.time,
    )


def refined_rows(
    sales: DataFrame,
    order: int = 17,
    band_order: int = 5,
    cap: float = 700000,
    rounding: str = "whole",
    on_short: str = "drop",
    spec: SeriesSpec = SALES,
    layout: SeriesLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Per-row trace of the refined method (values <= 0 become 1, then the cap)."""
    df = replace_non_positive(sales, 1, spec.value)
    df = cap_values(df, cap, spec.value)
    df = filter_valid_weeks(df, time=spec.time).select(*spec.keys, spec.time, spec.value)

    def build(rows: DataFrame, s: SeriesSpec) -> DataFrame:
        return refine_series(rows, order, band_order, rounding, s, min_rows=order, on_short=on_short)

    halo = order // 2 + 2 * (band_order // 2)
    return evaluate_series(df, spec, build, halo, layout)


def seasonality_refined(
    sales: DataFrame,
    order: int = 17,
    band_order: int = 5,
    cap: float = 700000,
    rounding: str = "whole",
    digits: int = 6,
    on_short: str = "drop",
    spec: SeriesSpec = SALES,
    sort: bool = True,
    layout: SeriesLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Outlier-refined week-of-year index.

    Sales are clamped into a band of one trend deviation around the 17-row
    trend, smoothed over five rows, and the index is the refined value over
    its smoothing.  The nine per-row values are averaged per week across
    years and rounded to ``digits``.  ``rounding="whole"`` rounds the
    deviation and smoothing to whole numbers from the third row of a series
    on; ``"none"`` never rounds them.
    """
    rows = refined_rows(sales, order, band_order, cap, rounding, on_short, spec, layout)
    out = week_profile(
        rows, {m: (spec.value if m == "qty" else m) for m in REFINED_MEASURES}, digits, spec.keys, spec.time
    )
    if not sort:
        return out
    # A global sort samples its input to pick range boundaries.  Shuffling the
    # small weekly result first gives the sampler a materialized stage to
    # read, instead of running the window chain a second time.
    return out.repartition(*spec.keys, "week").orderBy(*spec.keys, "week")


def seasonality_rounded_mean(
    sales: DataFrame,
    products: Sequence[str] = EXAM_PRODUCTS,
    min_year: int = 2015,
    cap: float = 9999999,
    max_week: int = 52,
) -> DataFrame:
    """Week-of-year index as sales over the series' whole-number mean.

    ``avg_qty = floor(mean + 0.5)``; each row's ratio is ``qty / avg_qty``
    rounded to hundredths, halves up, NULL when ``avg_qty`` is 0; the ratios
    are averaged per week, unrounded.
    """
    df = cap_values(filter_scope(sales, products, min_year, max_week), cap)
    means = df.groupBy("regionid", "product").agg(round_mean_half_up("qty").cast("double").alias("avg_qty"))
    rows = join_series_values(df, means)
    q, a = F.col("qty"), F.col("avg_qty")
    ratio = F.when(
        q.isNotNull() & a.isNotNull() & (a != F.lit(0)),
        F.floor((q / a) * F.lit(100.0) + F.lit(0.5)).cast("double") / F.lit(100.0),
    )
    return week_profile(rows.withColumn("ratio", ratio), {"avg_ratio": "ratio"})


def seasonality_mean(
    sales: DataFrame,
    products: Sequence[str] = EXAM_PRODUCTS,
    min_year: int = 2015,
    skip_week: int = 53,
) -> DataFrame:
    """Week-of-year index as sales over the series mean, all in hundredths.

    The mean and each ratio are rounded to 2 digits half away from zero (1
    when the mean is 0), then averaged per week and rounded again.  All
    arithmetic is exact on whole hundredths, so decimal ties round up.
    """
    df = filter_products(exclude_week(filter_min_year(sales, min_year), skip_week), products)
    rows = ratio_to_mean(df)
    per_week = rows.groupBy("regionid", "product", F.substring("yearweek", 5, 2).alias("week")).agg(
        F.sum("__ratio_h").alias("__sum"), F.count("__ratio_h").alias("__n")
    )
    return per_week.select(
        "regionid",
        "product",
        "week",
        F.when(F.col("__n") > 0, div_round_half_away(F.col("__sum"), F.col("__n")))
        .cast("double")
        .__truediv__(F.lit(100.0))
        .alias("avg_ratio"),
    )


def seasonality_with_region_names(sales: DataFrame, regions: DataFrame, **kwargs) -> DataFrame:
    """The moving-average index labelled with store names (one row per listed name)."""
    return lookup_names(
        seasonality_moving_average(sales, **kwargs), regions, "regionid", "regionid", "regionname"
    )


def seasonality_named_report(
    sales: DataFrame, regions: DataFrame, products: DataFrame, **kwargs
) -> DataFrame:
    """The moving-average index with store and product names, for reports.

    Both lookups run on the aggregated index (at most 53 rows per series), so
    the names never travel with the raw sales.  Ids missing from a master get
    a NULL name; an id listed k times yields k rows.
    """
    index = seasonality_moving_average(sales, **kwargs)
    named = lookup_names(index, regions, "regionid", "regionid", "regionname")
    named = lookup_names(named, products, "product", "product_id", "product_name")
    return named.select(
        "regionid", "regionname", "product", "product_name", "week", "avg_volume", "avg_ma", "avg_ratio"
    )


def band_clamp_report(sales: DataFrame, **kwargs) -> DataFrame:
    """Per series, how often the refined method pulled a week into its band.

    ``n_rows`` kept rows, ``n_clamped_down`` weeks lowered to the upper limit,
    ``n_clamped_up`` weeks raised to the lower limit (sales on a limit are
    not changed and do not count), and ``clamped_share`` of all rows, from the per-row trace of
    ``refined_rows``.  It shows how much of a series the index is built from
    the band rather than from sales.
    """
    rows = refined_rows(sales, **kwargs)
    q, hi, lo = F.col("qty"), F.col("maxvalue"), F.col("minvalue")
    down = F.when(q > hi, 1).otherwise(0)
    up = F.when(q < lo, 1).otherwise(0)
    out = rows.groupBy("regionid", "product").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(down).cast("long").alias("n_clamped_down"),
        F.sum(up).cast("long").alias("n_clamped_up"),
    )
    return out.withColumn(
        "clamped_share", (F.col("n_clamped_down") + F.col("n_clamped_up")) / F.col("n_rows")
    )


def group_seasonality(
    group_sales: DataFrame,
    groups: DataFrame,
    order: int = 17,
    cap: float = 700000,
    layout: SeriesLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """The moving-average index per store and product group, with group names."""
    index = seasonality_moving_average(group_sales, order, cap, spec=GROUP_SALES, layout=layout)
    named = lookup_names(index, groups, "productgroup", "productid", "productname")
    return named.select(
        "regionid", "productgroup", "productname", "week", "avg_volume", "avg_ma", "avg_ratio"
    )


def refined_group_seasonality(
    group_sales: DataFrame, groups: DataFrame, layout: SeriesLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """The outlier-refined index per store and product group, with group names."""
    index = seasonality_refined(group_sales, spec=GROUP_SALES, sort=False, layout=layout)
    named = lookup_names(index, groups, "productgroup", "productid", "productname")
    return named.select("regionid", "productgroup", "productname", "week", *REFINED_MEASURES)


# SQL stating each result (DuckDB dialect, over views named like the tables) for tests.

_VALID_WEEK = (
    "regexp_full_match(yearweek, '[0-9]{6}') AND TRY_CAST(substr(yearweek, 5, 2) AS INTEGER) <= 52"
)

SEASONALITY_MOVING_AVERAGE_SQL = f"""
WITH kept AS (
  SELECT regionid, product, yearweek,
         CASE WHEN qty > 700000 THEN 700000.0 ELSE qty END AS qty
  FROM weekly_sales WHERE {_VALID_WEEK}
), trend AS (
  SELECT *, count(*) OVER (PARTITION BY regionid, product) AS n,
         avg(qty) OVER (PARTITION BY regionid, product
                        ORDER BY yearweek ASC NULLS FIRST, qty ASC NULLS FIRST
                        ROWS BETWEEN 8 PRECEDING AND 8 FOLLOWING) AS ma
  FROM kept
)
SELECT regionid, product, substr(yearweek, 5, 2) AS week,
       avg(qty) AS avg_volume, avg(ma) AS avg_ma,
       avg(CASE WHEN qty IS NULL OR ma IS NULL THEN NULL
                WHEN ma = 0 THEN 1.0 ELSE qty / ma END) AS avg_ratio
FROM trend WHERE n >= 17
GROUP BY 1, 2, 3
"""

SEASONALITY_TWO_PRODUCTS_SQL = SEASONALITY_MOVING_AVERAGE_SQL.replace(
    f"FROM weekly_sales WHERE {_VALID_WEEK}",
    f"FROM weekly_sales WHERE product IN ('P000001', 'P000002') AND {_VALID_WEEK}",
)

SEASONALITY_WITH_REGION_NAMES_SQL = f"""
SELECT s.*, r.regionname
FROM ({SEASONALITY_MOVING_AVERAGE_SQL}) s LEFT JOIN region_master r ON s.regionid = r.regionid
"""

_REFINED_ROWS_SQL = """
WITH kept AS (
  SELECT regionid, product, yearweek,
         CASE WHEN qty <= 0 THEN 1.0 WHEN qty > 700000 THEN 700000.0 ELSE qty END AS qty
  FROM weekly_sales WHERE {valid}
), s1 AS (
  SELECT *, count(*) OVER (PARTITION BY regionid, product) AS n,
         row_number() OVER w - 1 AS pos,
         avg(qty) OVER (w ROWS BETWEEN 8 PRECEDING AND 8 FOLLOWING) AS movingvalue
  FROM kept
  WINDOW w AS (PARTITION BY regionid, product ORDER BY yearweek ASC NULLS FIRST, qty ASC NULLS FIRST)
), s2 AS (
  SELECT *, CASE WHEN qty IS NULL OR movingvalue IS NULL THEN NULL
                 WHEN movingvalue = 0 THEN 1.0 ELSE qty / movingvalue END AS ratio,
         stddev_samp(movingvalue) OVER (PARTITION BY regionid, product ORDER BY pos
                                        ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING) AS sd_raw
  FROM s1 WHERE n >= 17
), s3 AS (
  SELECT *, {round_sd} AS stdev_ma FROM s2
), s4 AS (
  SELECT *, movingvalue + stdev_ma AS maxvalue, movingvalue - stdev_ma AS minvalue FROM s3
), s5 AS (
  SELECT *, CASE WHEN qty >= maxvalue THEN maxvalue WHEN qty <= minvalue THEN minvalue
                 ELSE qty END AS refined_qty FROM s4
), s6 AS (
  SELECT *, avg(refined_qty) OVER (PARTITION BY regionid, product ORDER BY pos
                                  ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING) AS sm_raw
  FROM s5
), s7 AS (
  SELECT *, {round_sm} AS smoothing FROM s6
)
SELECT regionid, product, yearweek, qty, movingvalue, ratio, stdev_ma, maxvalue, minvalue,
       refined_qty, smoothing,
       CASE WHEN smoothing = 0 THEN NULL ELSE refined_qty / smoothing END AS seasonality
FROM s7
"""

REFINED_SERIES_DETAIL_SQL = _REFINED_ROWS_SQL.format(
    valid=_VALID_WEEK,
    round_sd="CASE WHEN pos >= 2 THEN CAST(floor(sd_raw + 0.5) AS DOUBLE) ELSE sd_raw END",
    round_sm="CASE WHEN pos >= 2 THEN CAST(floor(sm_raw + 0.5) AS DOUBLE) ELSE sm_raw END",
)

_REFINED_UNROUNDED_ROWS_SQL = _REFINED_ROWS_SQL.format(
    valid=_VALID_WEEK, round_sd="sd_raw", round_sm="sm_raw"
)

def _exact_round6_avg(col: str) -> str:
    """DuckDB: the average of the values' 12-place decimal forms, rounded to 6
    digits half away from zero, in exact integer arithmetic (units of 1e-12)."""
    total = f"sum(CAST(CAST(CAST({col} AS VARCHAR) AS DECIMAL(30, 12)) * 1000000000000 AS HUGEINT))"
    n = f"count({col})"
    return (
        f"CASE WHEN {n} > 0 THEN sign({total}) * ((2 * abs({total}) + {n} * 1000000) "
        f"// (2 * {n} * 1000000)) / 1000000.0 END AS {col}"
    )


_REFINED_PROFILE_SQL = (
    "SELECT regionid, product, substr(yearweek, 5, 2) AS week, "
    + ", ".join(_exact_round6_avg(m) for m in REFINED_MEASURES)
    + " FROM ({rows}) r GROUP BY 1, 2, 3 ORDER BY 1 NULLS FIRST, 2 NULLS FIRST, 3 NULLS FIRST"
)

SEASONALITY_REFINED_SQL = _REFINED_PROFILE_SQL.format(rows=REFINED_SERIES_DETAIL_SQL)
SEASONALITY_REFINED_UNROUNDED_SQL = _REFINED_PROFILE_SQL.format(rows=_REFINED_UNROUNDED_ROWS_SQL)

SEASONALITY_ROUNDED_MEAN_SQL = """
WITH kept AS (
  SELECT regionid, product, yearweek,
         CASE WHEN qty > 9999999 THEN 9999999.0 ELSE qty END AS qty
  FROM weekly_sales
  WHERE regexp_full_match(yearweek, '[0-9]{6}')
    AND TRY_CAST(substr(yearweek, 1, 4) AS INTEGER) >= 2015
    AND TRY_CAST(substr(yearweek, 5, 2) AS INTEGER) <= 52
    AND product IN ('P000001', 'P000002', 'OLD_P_0007')
), s AS (
  SELECT *,
         sum(CAST(CAST(CAST(qty AS VARCHAR) AS DECIMAL(30, 12)) * 1000000000000 AS HUGEINT)) OVER w AS t,
         count(qty) OVER w AS n
  FROM kept WINDOW w AS (PARTITION BY regionid, product)
), f AS (
  SELECT *, 2 * t + n * 1000000000000 AS a, 2 * n * 1000000000000 AS b FROM s
), m AS (
  -- floor(mean + 0.5) of the exact mean: floor division of (2t + n) by 2n, in units of 1e-12
  SELECT *, CASE WHEN n > 0 THEN (a - (((a % b) + b) % b)) // b END AS avg_qty FROM f
)
SELECT regionid, product, substr(yearweek, 5, 2) AS week,
       avg(CASE WHEN qty IS NULL OR avg_qty IS NULL OR avg_qty = 0 THEN NULL
                ELSE floor((qty / avg_qty) * 100.0 + 0.5) / 100.0 END) AS avg_ratio
FROM m GROUP BY 1, 2, 3
"""

# Exact decimal arithmetic in whole hundredths: round(a / b) half away from zero
# is sign(a * b) * floor((2|a| + |b|) / (2|b|)).
SEASONALITY_MEAN_SQL = """
WITH kept AS (
  SELECT regionid, product, yearweek, CAST(round(qty * 100) AS BIGINT) AS h
  FROM weekly_sales
  WHERE regexp_full_match(yearweek, '[0-9]{6}')
    AND TRY_CAST(substr(yearweek, 1, 4) AS INTEGER) >= 2015
    AND TRY_CAST(substr(yearweek, 5, 2) AS INTEGER) <> 53
    AND product IN ('P000001', 'P000002', 'OLD_P_0007')
), s AS (
  SELECT *, sum(h) OVER (PARTITION BY regionid, product) AS sh,
            count(h) OVER (PARTITION BY regionid, product) AS nh
  FROM kept
), a AS (
  SELECT *, CASE WHEN nh > 0 THEN sign(sh) * floor((2 * abs(sh) + nh) / (2 * nh)) END AS ah FROM s
), r AS (
  SELECT *, CASE WHEN h IS NULL THEN NULL WHEN ah = 0 THEN 100
                 ELSE sign(h) * sign(ah) * floor((200 * abs(h) + abs(ah)) / (2 * abs(ah))) END AS rh
  FROM a
), w AS (
  SELECT regionid, product, substr(yearweek, 5, 2) AS week, sum(rh) AS sr, count(rh) AS nr
  FROM r GROUP BY 1, 2, 3
)
SELECT regionid, product, week,
       CASE WHEN nr > 0 THEN sign(sr) * floor((2 * abs(sr) + nr) / (2 * nr)) / 100.0 END AS avg_ratio
FROM w
"""

SEASONALITY_NAMED_REPORT_SQL = f"""
SELECT s.regionid, r.regionname, s.product, p.product_name, s.week, s.avg_volume, s.avg_ma, s.avg_ratio
FROM ({SEASONALITY_MOVING_AVERAGE_SQL}) s
LEFT JOIN region_master r ON s.regionid = r.regionid
LEFT JOIN product_master p ON s.product = p.product_id
"""

BAND_CLAMP_REPORT_SQL = f"""
SELECT regionid, product, count(*) AS n_rows,
       count(*) FILTER (qty > maxvalue) AS n_clamped_down,
       count(*) FILTER (qty < minvalue) AS n_clamped_up,
       (count(*) FILTER (qty > maxvalue) + count(*) FILTER (qty < minvalue)) / count(*) AS clamped_share
FROM ({REFINED_SERIES_DETAIL_SQL}) d
GROUP BY regionid, product
"""

_TYPED_GROUP_SALES_SQL = """
  SELECT regionid, productgroup, yearweek,
         CASE WHEN trim(qty) = '' THEN NULL ELSE TRY_CAST(trim(qty) AS DOUBLE) END AS qty
  FROM group_sales_raw
  WHERE qty IS NULL OR trim(qty) = ''
     OR regexp_full_match(trim(qty), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
"""

GROUP_SEASONALITY_SQL = f"""
WITH typed AS ({_TYPED_GROUP_SALES_SQL}), kept AS (
  SELECT regionid, productgroup, yearweek,
         CASE WHEN qty > 700000 THEN 700000.0 ELSE qty END AS qty
  FROM typed WHERE {_VALID_WEEK}
), trend AS (
  SELECT *, count(*) OVER (PARTITION BY regionid, productgroup) AS n,
         avg(qty) OVER (PARTITION BY regionid, productgroup
                        ORDER BY yearweek ASC NULLS FIRST, qty ASC NULLS FIRST
                        ROWS BETWEEN 8 PRECEDING AND 8 FOLLOWING) AS ma
  FROM kept
), idx AS (
  SELECT regionid, productgroup, substr(yearweek, 5, 2) AS week,
         avg(qty) AS avg_volume, avg(ma) AS avg_ma,
         avg(CASE WHEN qty IS NULL OR ma IS NULL THEN NULL
                  WHEN ma = 0 THEN 1.0 ELSE qty / ma END) AS avg_ratio
  FROM trend WHERE n >= 17 GROUP BY 1, 2, 3
)
SELECT i.regionid, i.productgroup, g.productname, i.week, i.avg_volume, i.avg_ma, i.avg_ratio
FROM idx i LEFT JOIN group_master g ON i.productgroup = g.productid
"""

REFINED_GROUP_SEASONALITY_SQL = f"""
WITH sales AS (SELECT regionid, productgroup AS product, yearweek, qty FROM ({_TYPED_GROUP_SALES_SQL}) t)
SELECT i.regionid, i.product AS productgroup, g.productname, i.week, {", ".join(f"i.{m}" for m in REFINED_MEASURES)}
FROM ({SEASONALITY_REFINED_SQL.replace("FROM weekly_sales", "FROM sales")}) i
LEFT JOIN group_master g ON i.product = g.productid
"""
