"""Table-level jobs: each reads the named tables it needs from ``tables`` (a
folder of Parquet tables, local or on cluster storage), runs its plan and
returns the result.  Jobs with an ``output`` argument overwrite that result
table, or write a new one in the session's checkpoint folder when none is
given, and return its rows; a rerun after a failure replaces the whole result.
The other jobs return lazy DataFrames.

Run one from the command line with ``python -m seasonscope JOB TABLES [OUTPUT]``.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seasonscope.functions.yearweek import is_six_digits
from seasonscope.operators import aggregates as agg
from seasonscope.operators import cleaning, filters, forecast, id_repair, joins, reports, series
from seasonscope.operators.parts import in_parts
from seasonscope.operators.series_blocks import DEFAULT_LAYOUT, SeriesLayout, evaluate_series
from seasonscope.plans import (
    borrowed,
    discounts,
    evenly_spaced,
    exports,
    hierarchy,
    outlook,
    profiles,
    promotions,
    quality,
    sql_reports,
)
from seasonscope.plans import level_shifts as shifts
from seasonscope.plans import seasonality as sz
from seasonscope.sources.jdbc import read_jdbc_ranges
from seasonscope.sources.tables import read_table, write_and_reload, write_table
from seasonscope.sources.workspace import fresh_folder
from seasonscope.streaming import ingest as stream_ingest
from seasonscope.streaming import series_stats as stream_stats

LOG = logging.getLogger(__name__)

SLICE_REGION = "A0000003"
TWO_PRODUCTS = ("P000001", "P000002")
EXAM_PRODUCTS = ("P000001", "P000002", "OLD_P_0007")
# Forecast period and cut-off between training and held-out weeks.
FORECAST_START, FORECAST_END, FORECAST_CUTOFF = "201501", "201652", "201630"

SERIES_COLS = ("regionid", "product")


def _sales(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "weekly_sales")


def _promo(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "promo_item_sales")


def _result(spark: SparkSession, df: DataFrame, output: str | None, label: str) -> DataFrame:
    """Write ``df`` as the job's result table and return the stored rows."""
    return write_and_reload(spark, df, output or fresh_folder(spark, label))


# Seasonality -----------------------------------------------------------------


def seasonality_moving_average(
    spark: SparkSession, tables: str, output: str | None = None, short_output: str | None = None
) -> DataFrame:
    """Week-of-year seasonality per store and product: sales over a centred
    17-week moving average, averaged across years (the flagship job).
    Series too short for the trend are left out and reported in the table
    ``short_output``."""
    sales = _sales(spark, tables)
    write_table(agg.short_series(sales, 17), short_output or fresh_folder(spark, "short-series"))
    return _result(spark, sz.seasonality_moving_average(sales), output, "seasonality")


def seasonality_strict(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """The moving-average seasonality, unless a series is too short for it:
    then the job fails before it writes anything."""
    return seasonality_strict_of(spark, _sales(spark, tables), output)


def seasonality_strict_of(spark: SparkSession, sales: DataFrame, output: str | None = None) -> DataFrame:
    """``seasonality_strict`` over already loaded sales."""
    short = agg.short_series(sales, 17).take(1)
    if short:
        row = short[0]
        raise ValueError(f"series {row.regionid}, {row.product} has {row.n_rows} rows; the trend needs 17")
    return _result(spark, sz.seasonality_moving_average(sales), output, "seasonality-strict")


def seasonality_two_products(
    spark: SparkSession, tables: str, products: Sequence[str] = TWO_PRODUCTS, output: str | None = None
) -> DataFrame:
    """The moving-average seasonality restricted to a list of products."""
    index = sz.seasonality_moving_average(_sales(spark, tables), products=products)
    return _result(spark, index, output, "seasonality-products")


def seasonality_with_region_names(spark: SparkSession, tables: str) -> DataFrame:
    """The moving-average seasonality labelled with store names for reporting."""
    return sz.seasonality_with_region_names(
        _sales(spark, tables), read_table(spark, tables, "region_master")
    )


def group_seasonality(spark: SparkSession, tables: str, quarantine: str | None = None) -> DataFrame:
    """Moving-average seasonality per store and product group from the text
    group extract, with group names; rows whose quantity text is not a number
    are set aside (written to ``quarantine`` when given)."""
    raw = read_table(spark, tables, "group_sales_raw")
    groups = read_table(spark, tables, "group_master")
    return group_seasonality_of(spark, raw, groups, quarantine)


def group_seasonality_of(
    spark: SparkSession, raw: DataFrame, groups: DataFrame, quarantine: str | None = None
) -> DataFrame:
    """``group_seasonality`` over already loaded text extracts."""
    typed, rejected = exports.group_sales_typed(raw)
    if quarantine:
        write_table(rejected, quarantine)
    return sz.group_seasonality(typed, groups)


def refined_group_seasonality(spark: SparkSession, tables: str, quarantine: str | None = None, output: str | None = None) -> DataFrame:
    """Outlier-refined seasonality per store and product group from the text
    group extract; rows whose quantity is not a number go to ``quarantine``."""
    raw = read_table(spark, tables, "group_sales_raw")
    return refined_group_seasonality_of(spark, raw, read_table(spark, tables, "group_master"), quarantine, output)


def refined_group_seasonality_of(
    spark: SparkSession, raw: DataFrame, groups: DataFrame, quarantine: str | None = None, output: str | None = None
) -> DataFrame:
    """``refined_group_seasonality`` over already loaded text extracts."""
    typed, rejected = exports.group_sales_typed(raw)
    write_table(rejected, quarantine or fresh_folder(spark, "group-quarantine"))
    return _result(spark, sz.refined_group_seasonality(typed, groups), output, "refined-group-seasonality")


def seasonality_refined(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Outlier-refined seasonality: sales clamped into a band around the trend,
    smoothed, and the index averaged per week of year (sorted)."""
    # Files keep no order between them, so the stored rows are sorted when read.
    index = _result(spark, sz.seasonality_refined(_sales(spark, tables), sort=False), output, "seasonality-refined")
    return index.orderBy("regionid", "product", "week")


def seasonality_refined_unrounded(spark: SparkSession, tables: str) -> DataFrame:
    """The refined seasonality with no whole-number rounding of deviation and smoothing."""
    return sz.seasonality_refined(_sales(spark, tables), rounding="none", sort=False)


def refined_series_detail(spark: SparkSession, tables: str) -> DataFrame:
    """Per-row trace of the refined method for every kept sales row."""
    rows = sz.refined_rows(_sales(spark, tables))
    return rows.select(
        "regionid", "product", "yearweek", *series.REFINED_MEASURES
    )


def seasonality_rounded_mean(
    spark: SparkSession, tables: str, products: Sequence[str] = EXAM_PRODUCTS, output: str | None = None
) -> DataFrame:
    """Seasonality as sales over the series' whole-number mean, per week of year."""
    return _result(spark, sz.seasonality_rounded_mean(_sales(spark, tables), products), output, "seasonality-rounded-mean")


def seasonality_mean(
    spark: SparkSession, tables: str, products: Sequence[str] = EXAM_PRODUCTS, output: str | None = None
) -> DataFrame:
    """Seasonality as sales over the series mean in hundredths, week 53 excluded."""
    return _result(spark, sz.seasonality_mean(_sales(spark, tables), products), output, "seasonality-mean")


def seasonality_named_report(spark: SparkSession, tables: str) -> DataFrame:
    """The moving-average seasonality with store and product names."""
    return sz.seasonality_named_report(
        _sales(spark, tables),
        read_table(spark, tables, "region_master"),
        read_table(spark, tables, "product_master"),
    )


def band_clamp_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per series, the weeks the refined method clamped into its band."""
    return sz.band_clamp_report(_sales(spark, tables))


def short_series_report(spark: SparkSession, tables: str) -> DataFrame:
    """Series too short for the 17-week trend, with their row count and span."""
    return agg.short_series(_sales(spark, tables), 17)


# Series windows ----------------------------------------------------------------


def _series_job(
    spark: SparkSession,
    tables: str,
    build,
    halo: int,
    columns: Sequence[str],
    min_rows: int | None = 17,
    valid_only: bool = True,
    layout: SeriesLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Run a window chain over every sales series (valid weeks only, series
    of at least ``min_rows`` rows), splitting very long series into blocks."""
    df = _sales(spark, tables)
    if valid_only:
        df = filters.filter_valid_weeks(df)

    def full(rows: DataFrame, spec: series.SeriesSpec) -> DataFrame:
        # Series are independent, so dropping short ones after the chain gives
        # the same rows and lets the first windows share one window node.
        out = build(rows, spec)
        return series.keep_long_series(out, min_rows, spec) if min_rows else out

    return evaluate_series(df, series.DEFAULT, full, halo, layout).select(*columns)


def _trend(rows: DataFrame, spec: series.SeriesSpec) -> DataFrame:
    return series.centered_trend(rows, 17, spec)


def _band(rows: DataFrame, spec: series.SeriesSpec) -> DataFrame:
    rows = series.rolling_stddev(_trend(rows, spec), "ma", 5, spec=spec)
    return series.control_band(rows, "ma", "stdev_ma")


def _clamped(rows: DataFrame, spec: series.SeriesSpec) -> DataFrame:
    return series.clamp_to_band(_band(rows, spec))


def series_position(spark: SparkSession, tables: str) -> DataFrame:
    """Every sales row numbered from 0 within its series in time order."""
    return _series_job(
        spark,
        tables,
        lambda rows, spec: rows,
        0,
        ["regionid", "product", "yearweek", "qty", "pos"],
        min_rows=None,
        valid_only=False,
    )


def moving_average_odd(spark: SparkSession, tables: str, order: int = 17) -> DataFrame:
    """Centred moving average of odd order over full windows only."""
    return _series_job(
        spark,
        tables,
        lambda rows, spec: series.moving_average(rows, order, spec),
        order // 2,
        ["regionid", "product", "pos", "yearweek", "qty", "ma"],
        min_rows=None,
    )


def moving_average_even(spark: SparkSession, tables: str, order: int = 4) -> DataFrame:
    """Two-by-m centred moving average of even order over full windows."""
    return _series_job(
        spark,
        tables,
        lambda rows, spec: series.moving_average_even(rows, order, spec),
        order // 2,
        ["regionid", "product", "pos", "yearweek", "qty", "ma"],
        min_rows=None,
    )


def centered_trend(spark: SparkSession, tables: str) -> DataFrame:
    """A 17-row centred trend on every row, windows cut off at the series ends."""
    return _series_job(spark, tables, _trend, 8, ["regionid", "product", "pos", "yearweek", "qty", "ma"])


def ratio_to_trend(spark: SparkSession, tables: str) -> DataFrame:
    """Each week's sales over its 17-row centred trend."""
    return _series_job(
        spark,
        tables,
        lambda rows, spec: series.ratio_to_trend(_trend(rows, spec), spec),
        8,
        ["regionid", "product", "pos", "yearweek", "qty", "ma", "ratio", "week"],
    )


def trend_stddev(spark: SparkSession, tables: str) -> DataFrame:
    """Rolling five-row deviation of the 17-row trend, position-rounded."""
    return _series_job(
        spark, tables, _band, 10, ["regionid", "product", "pos", "yearweek", "qty", "ma", "stdev_ma"]
    )


def control_band(spark: SparkSession, tables: str) -> DataFrame:
    """Upper and lower limits one trend deviation around the trend."""
    return _series_job(
        spark,
        tables,
        _band,
        10,
        ["regionid", "product", "pos", "yearweek", "qty", "ma", "stdev_ma", "maxvalue", "minvalue"],
    )


def clamp_to_band(spark: SparkSession, tables: str) -> DataFrame:
    """Each week's sales pulled into its control band, upper limit first."""
    return _series_job(
        spark,
        tables,
        _clamped,
        10,
        ["regionid", "product", "pos", "yearweek", "qty", "maxvalue", "minvalue", "refined_qty"],
    )


def smooth_refined(spark: SparkSession, tables: str) -> DataFrame:
    """Five-row smoothing of band-clamped sales and the seasonal index per row."""

    def build(rows: DataFrame, spec: series.SeriesSpec) -> DataFrame:
        rows = series.smooth_series(_clamped(rows, spec), "refined_qty", 5, spec=spec)
        return series.seasonal_ratio(rows)

    return _series_job(
        spark,
        tables,
        build,
        12,
        ["regionid", "product", "pos", "yearweek", "refined_qty", "smoothing", "seasonality"],
    )


# Series statistics ---------------------------------------------------------------


def series_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Size, mean and sample deviation of every store-product series."""
    return agg.series_stats(_sales(spark, tables))


def series_stats_nested(spark: SparkSession, tables: str) -> DataFrame:
    """Per series, the statistics repeated once per input row in a list."""
    return agg.series_stats_nested(_sales(spark, tables))


def series_rounded_mean(spark: SparkSession, tables: str) -> DataFrame:
    """Whole-number mean of every series, halves up."""
    return agg.series_rounded_mean(_sales(spark, tables))


def week_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Average sales per store, product and week of year across all years."""
    sales = _sales(spark, tables)
    df = in_parts(sales.where(is_six_digits("yearweek")), SERIES_COLS, sales.count())
    return agg.week_profile(df, {"avg_qty": "qty"}, count_col="n_rows")


def attach_series_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Each sales row with its series' size, mean and sample deviation."""
    return agg.attach_series_stats(_sales(spark, tables)).select(
        "regionid", "product", "yearweek", "qty", "size", "average", "stddev"
    )


def ratio_to_rounded_mean(spark: SparkSession, tables: str) -> DataFrame:
    """Each row's sales over its series' whole-number mean, in hundredths."""
    return agg.ratio_to_rounded_mean(_sales(spark, tables)).select(
        "regionid", "product", "yearweek", "qty", "avg_qty", "ratio"
    )


def ratio_to_mean(spark: SparkSession, tables: str) -> DataFrame:
    """Each row's sales over its series mean, both in hundredths."""
    return agg.ratio_to_mean(_sales(spark, tables)).select(
        "regionid", "product", "yearweek", "qty", "avg_qty", "ratio"
    )


def series_statistics_report(
    spark: SparkSession, tables: str, region: str = SLICE_REGION, products: Sequence[str] = TWO_PRODUCTS
) -> DataFrame:
    """Statistics of chosen products in one store after week and cap cleaning."""
    df = filters.filter_slice(_sales(spark, tables), region, products)
    df = cleaning.cap_values(filters.filter_valid_weeks(df), 700000)
    return agg.series_stats(df)


# Data quality ---------------------------------------------------------------------


def duplicate_series_weeks(spark: SparkSession, tables: str) -> DataFrame:
    """Store-product-weeks present more than once, from reloads or corrections."""
    return agg.duplicate_series_weeks(_sales(spark, tables))


def unmatched_product_sales(spark: SparkSession, tables: str) -> DataFrame:
    """Sold products missing from the product master, with rows and total sold."""
    return joins.unmatched_keys(
        _sales(spark, tables),
        read_table(spark, tables, "product_master"),
        "product",
        "product_id",
        "qty",
        total_col="total_qty",
    )


def duplicate_master_keys(spark: SparkSession, tables: str) -> DataFrame:
    """Master ids listed more than once, which multiply joined rows."""
    return joins.duplicate_master_keys(
        {
            "product_master": (read_table(spark, tables, "product_master"), "product_id", "product_name"),
            "group_master": (read_table(spark, tables, "group_master"), "productid", "productname"),
            "region_master": (read_table(spark, tables, "region_master"), "regionid", "regionname"),
        }
    )


def invalid_yearweek_quarantine(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Sales rows with a missing, malformed or out-of-range year-week, with the
    reason, written to their own table."""
    return _result(spark, quality.invalid_yearweek_quarantine(_sales(spark, tables)), output, "invalid-yearweeks")


def series_key_roundtrip(spark: SparkSession, tables: str) -> DataFrame:
    """Store-product pairs and whether they survive the underscore key round trip."""
    return quality.series_key_roundtrip(_sales(spark, tables))


def yearweek_parts(spark: SparkSession, tables: str) -> DataFrame:
    """Year and week parts of every distinct year-week text, with validity."""
    return quality.yearweek_parts(_sales(spark, tables))


def sales_week_consolidation(spark: SparkSession, tables: str, target: str | None = None) -> DataFrame:
    """One clean sales row per store, product and week.

    Writes the tables ``quarantine`` (invalid rows), ``review`` (rows with
    conflicting quantities) and ``clean`` under ``target`` and returns the last.
    """
    root = target or fresh_folder(spark, "consolidated")
    clean, invalid, review = quality.consolidate_weeks(_sales(spark, tables))
    write_table(invalid, f"{root}/quarantine")
    write_table(review, f"{root}/review")
    return write_and_reload(spark, clean, f"{root}/clean")


# Outlook ------------------------------------------------------------------------------


def _index_until(spark: SparkSession, sales: DataFrame, last_week: str) -> DataFrame:
    index = sz.seasonality_moving_average(outlook.sales_until(sales, last_week))
    return _result(spark, index, None, "index-until")


def seasonal_sales_forecast(
    spark: SparkSession, tables: str, last_week: str = "201752", output: str | None = None
) -> DataFrame:
    """Weekly sales of the year after ``last_week``, from level and seasonality."""
    sales = _sales(spark, tables)
    made = outlook.seasonal_sales_forecast(sales, _index_until(spark, sales, last_week), last_week)
    return _result(spark, made, output, "sales-forecast")


def seasonal_forecast_backtest(spark: SparkSession, tables: str) -> DataFrame:
    """Errors of the seasonal and of a flat forecast on 22 held-out weeks."""
    sales = _sales(spark, tables)
    return outlook.seasonal_forecast_backtest(sales, _index_until(spark, sales, FORECAST_CUTOFF), FORECAST_CUTOFF, FORECAST_END)


def seasonal_profile_groups(spark: SparkSession, tables: str, k: int = 4) -> DataFrame:
    """Cluster code of every series by the shape of its year."""
    refined = sz.seasonality_refined(_sales(spark, tables), sort=False)
    return profiles.group_profiles(_result(spark, profiles.year_profiles(refined), None, "year-profiles"), k)


def promotion_payoff(spark: SparkSession, tables: str) -> DataFrame:
    """Per item, quantity and discounted revenue with and without promotion."""
    return promotions.promotion_payoff(_promo(spark, tables), read_table(spark, tables, "item_prices"))


def promoted_together(spark: SparkSession, tables: str, min_support: float = 0.0002) -> DataFrame:
    """Sets of products that stores promote in the same week, with support and lift."""
    baskets = _result(spark, promotions.promotion_baskets(_promo(spark, tables)), None, "promotion-baskets")
    return promotions.promoted_together(baskets, min_support)


def discount_response(spark: SparkSession, tables: str) -> DataFrame:
    """Per product group, how strongly sales respond to the size of a discount."""
    return discounts.discount_response(_promo(spark, tables))


def _stored_index(spark: SparkSession, sales: DataFrame) -> DataFrame:
    return _result(spark, sz.seasonality_moving_average(sales), None, "index")


def level_shifts(spark: SparkSession, tables: str) -> DataFrame:
    """Weeks in which a series' sales moved lastingly to another level."""
    sales = _sales(spark, tables)
    return shifts.level_shifts(shifts.deseasonalised(sales, _stored_index(spark, sales)))


def short_series_seasonality(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """The typical index of the product group for series too short for their own."""
    sales, groups = _sales(spark, tables), borrowed.product_groups(_promo(spark, tables))
    groups = _result(spark, groups, None, "product-groups")
    donors = borrowed.donor_weeks(sz.seasonality_moving_average(sales), groups)
    donors = _result(spark, donors, None, "donor-weeks")
    return _result(spark, borrowed.short_series_seasonality(sales, groups, donors), output, "short-series-index")


def fill_missing_weeks(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Every series with a row for each calendar week, gaps interpolated."""
    clean, _, _ = quality.consolidate_weeks(_sales(spark, tables))
    return _result(spark, evenly_spaced.fill_missing_weeks(clean), output, "filled-weeks")


def trend_season_forecast(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """The next 52 weeks of every series with two years of sales, by exponential smoothing."""
    clean, _, _ = quality.consolidate_weeks(_sales(spark, tables))
    return _result(spark, evenly_spaced.trend_season_forecast(clean), output, "trend-season-forecast")


def reconciled_forecast(
    spark: SparkSession, tables: str, last_week: str = FORECAST_CUTOFF, output: str | None = None
) -> DataFrame:
    """Next year's weekly sales of items, groups, stores and the chain, which add up."""
    sales = _result(spark, hierarchy.node_sales(_promo(spark, tables), last_week), None, "node-sales")
    index = _result(spark, hierarchy.node_index(sales), None, "node-index")
    base = _result(spark, hierarchy.base_forecasts(sales, index, last_week), None, "node-forecasts")
    fitted = _result(spark, hierarchy.fit_subtrees(base), None, "node-fits")
    return _result(spark, hierarchy.share_differences(fitted), output, "reconciled-forecast")


def sales_sql_report(
    spark: SparkSession, tables: str, query: str = sql_reports.YEARLY_GROWTH, output: str | None = None
) -> DataFrame:
    """What an SQL text selects from ``selloutTable`` (sales) and ``mstTable`` (stores);
    by default each store's yearly sales against the year before."""
    stores = read_table(spark, tables, "region_master")
    return _result(spark, sql_reports.sales_sql_report(spark, _sales(spark, tables), stores, query), output, "sql-report")


# Cleaning and filters -----------------------------------------------------------------


def product_id_repair(spark: SparkSession, tables: str, target: str | None = None) -> DataFrame:
    """Sales with mistyped product ids repaired against the product master.

    Writes the table ``repaired`` (each such id with its replacement) and
    ``review`` (ids that stay unclear or unknown) under ``target``.
    """
    root = target or fresh_folder(spark, "product-ids")
    sales, master = _sales(spark, tables), read_table(spark, tables, "product_master")
    matches = id_repair.match_ids(
        sales.select(F.col("product").alias("id")), master.select(F.col("product_id").alias("id"))
    )
    matches = write_and_reload(spark, matches, f"{root}/matches")
    write_table(matches.where("status = 'repaired'").select("id", "match"), f"{root}/repaired")
    write_table(matches.where("status IN ('unclear', 'unknown')").select("id", "status"), f"{root}/review")
    return id_repair.apply_matches(sales, "product", matches).select(
        "regionid", "product", "yearweek", "qty", "product_sold", "status"
    )


def project_sales(spark: SparkSession, tables: str, label: str = "test") -> DataFrame:
    """Raw sales in the working shape with a series key and a constant label."""
    return cleaning.project_sales(_sales(spark, tables), label)


def cap_values(spark: SparkSession, tables: str, cap: float = 700000) -> DataFrame:
    """Sales with quantities above the cap lowered to it."""
    return cleaning.cap_values(_sales(spark, tables), cap)


def replace_non_positive(spark: SparkSession, tables: str, fill: float = 1) -> DataFrame:
    """Sales with zero and negative quantities replaced by 1."""
    return cleaning.replace_non_positive(_sales(spark, tables), fill)


def apply_discount(spark: SparkSession, tables: str, rate: float = 0.2) -> DataFrame:
    """Every item's price after a flat discount."""
    return cleaning.apply_discount(read_table(spark, tables, "item_prices"), rate)


def encode_flags(spark: SparkSession, tables: str) -> DataFrame:
    """Promotion and holiday flags as 0/1 codes."""
    df = cleaning.encode_flags(_promo(spark, tables))
    return df.select("item", "yearweek", "promotion", "holiday", "promotioncode", "holidaycode")


def filter_valid_weeks(spark: SparkSession, tables: str, max_week: int = 52) -> DataFrame:
    """Sales in weeks 00 to 52 with well-formed year-weeks."""
    return filters.filter_valid_weeks(_sales(spark, tables), max_week)


def exclude_week(spark: SparkSession, tables: str, week: int = 52) -> DataFrame:
    """Sales without one week number of every year."""
    return filters.exclude_week(_sales(spark, tables), week)


def filter_min_year(spark: SparkSession, tables: str, min_year: int = 2015) -> DataFrame:
    """Sales from a first year on."""
    return filters.filter_min_year(_sales(spark, tables), min_year)


def filter_products(spark: SparkSession, tables: str, products: Sequence[str] = TWO_PRODUCTS) -> DataFrame:
    """Sales of a list of products."""
    return filters.filter_products(_sales(spark, tables), products)


def filter_slice(
    spark: SparkSession, tables: str, region: str = SLICE_REGION, products: Sequence[str] = TWO_PRODUCTS
) -> DataFrame:
    """One store's sales of a list of products."""
    return filters.filter_slice(_sales(spark, tables), region, products)


def filter_period(
    spark: SparkSession, tables: str, start: str = FORECAST_START, end: str = FORECAST_END
) -> DataFrame:
    """Item-weeks inside an inclusive year-week range, compared as text."""
    return filters.filter_period(_promo(spark, tables), start, end)


def filter_scope(
    spark: SparkSession,
    tables: str,
    products: Sequence[str] = EXAM_PRODUCTS,
    min_year: int = 2015,
    max_week: int = 52,
) -> DataFrame:
    """Listed products, from a first year on, weeks up to 52."""
    return filters.filter_scope(_sales(spark, tables), products, min_year, max_week)


def join_product_names(spark: SparkSession, tables: str) -> DataFrame:
    """Projected sales labelled with product names, unmatched sales kept."""
    return joins.join_product_names(_sales(spark, tables), read_table(spark, tables, "product_master"))


def typed_sales_rebuild(
    spark: SparkSession, tables: str, products: Sequence[str] = TWO_PRODUCTS
) -> DataFrame:
    """Valid sales of listed products under an explicit declared schema."""
    return exports.typed_sales_rebuild(_sales(spark, tables), products)


# Extracts and exports --------------------------------------------------------------------


def sales_source_load(spark: SparkSession, tables: str, view: str = "weekly_sales") -> DataFrame:
    """Load the sales table in parallel splits, type it and name it as a view."""
    return exports.load_sales_view(spark, _sales(spark, tables), view)


def sales_database_load(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str],
    partition_column: str = "qty",
    partitions: int = 64,
    view: str = "weekly_sales",
) -> DataFrame:
    """Load the sales table from a database in ``partitions`` parallel range
    reads on a numeric column (bounds from the table; NULLs in the first
    range), type it and name it as a view."""
    raw = read_jdbc_ranges(spark, url, table, partition_column, partitions, properties)
    return exports.load_sales_view(spark, raw, view)


def uplift_extract(
    spark: SparkSession, tables: str, products: Sequence[str] = TWO_PRODUCTS, output: str | None = None
) -> DataFrame:
    """Recent sales of listed products with a 20% uplift, skipping week 52."""
    return _result(spark, exports.uplift_extract(_sales(spark, tables), products), output, "uplift")


def group_volume_uplift(spark: SparkSession, tables: str) -> DataFrame:
    """Every product-group volume scaled by 1.2 as an exact decimal."""
    return exports.group_volume_uplift(read_table(spark, tables, "group_volume"))


def region_export(spark: SparkSession, tables: str, target: str | None = None) -> DataFrame:
    """Sales with store names written to a table, a CSV folder and a delimited
    text folder under ``target`` (a fresh folder when not given)."""
    root = target or fresh_folder(spark, "region-export")
    return exports.region_export(
        spark,
        _sales(spark, tables),
        read_table(spark, tables, "region_master"),
        f"{root}/table",
        f"{root}/csv",
        f"{root}/text",
    )


def cleaning_audit(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Each valid sales row before and after the 700000 cap, after the name join."""
    audit = exports.cleaning_audit(_sales(spark, tables), read_table(spark, tables, "product_master"))
    return _result(spark, audit, output, "cleaning-audit")


def memo_to_csv(spark: SparkSession, tables: str, target: str | None = None) -> DataFrame:
    """Non-blank note lines written as a one-column CSV folder without header."""
    dst = target or fresh_folder(spark, "memo-csv")
    return exports.lines_to_csv(spark, read_table(spark, tables, "memo_lines"), dst)


def group_sales_named(spark: SparkSession, tables: str) -> DataFrame:
    """Text group sales labelled with group names."""
    return exports.group_sales_named(
        read_table(spark, tables, "group_sales_raw"), read_table(spark, tables, "group_master")
    )


def group_sales_typed(spark: SparkSession, tables: str, quarantine: str | None = None) -> DataFrame:
    """Group sales with numeric quantities; non-numbers go to ``quarantine``."""
    typed, rejected = exports.group_sales_typed(read_table(spark, tables, "group_sales_raw"))
    if quarantine:
        write_table(rejected, quarantine)
    return typed


def top_item_weeks(spark: SparkSession, tables: str, n: int = 20) -> DataFrame:
    """The item-weeks with the highest sales."""
    return reports.top_rows(
        _promo(spark, tables),
        n,
        order=[F.col("qty").desc_nulls_last(), F.col("item").asc(), F.col("yearweek").asc()],
        columns=["regionid", "item", "yearweek", "qty", "promotion", "pro_percent"],
    )


# Forecasting --------------------------------------------------------------------------------


def _forecast_input(spark: SparkSession, tables: str) -> DataFrame:
    return forecast.prepare_forecast_input(
        _promo(spark, tables), FORECAST_START, FORECAST_END, FORECAST_CUTOFF
    )


def _train_test(spark: SparkSession, tables: str) -> tuple[DataFrame, DataFrame]:
    usable = forecast.usable_rows(_forecast_input(spark, tables))
    return forecast.split_by_time(usable)


def forecast_split(spark: SparkSession, tables: str) -> DataFrame:
    """Forecast input with numeric week, flag codes and a train/test label per row."""
    return _forecast_input(spark, tables)


def forecast_features(spark: SparkSession, tables: str) -> DataFrame:
    """The three-feature vector of every usable item-week."""
    df = forecast.with_usable_features(_forecast_input(spark, tables))
    return df.select("item", "yearweek", "qty", forecast.feature_array())


def demand_forecast_tree(
    spark: SparkSession, tables: str, output: str | None = None, errors_output: str | None = None
) -> DataFrame:
    """Held-out item-weeks forecast by one regression tree, actual and predicted
    in long form.  The held-out RMSE and MAE are written to the table
    ``errors_output`` and logged."""
    train, test = _train_test(spark, tables)
    predicted = forecast.score_forecast(forecast.fit_decision_tree(train), test)
    scored = _result(spark, predicted, None, "tree-scored")
    errors = _result(spark, forecast.forecast_errors(scored), errors_output, "tree-errors")
    e = errors.first()
    LOG.info("decision tree held-out rows %s, RMSE %s, MAE %s", e["n_test"], e["rmse"], e["mae"])
    return _result(spark, forecast.stack_actual_forecast(scored), output, "tree-forecast")


def demand_forecast_linear(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Held-out item-weeks forecast by linear least squares, in long form."""
    long = forecast.demand_forecast(
        _promo(spark, tables), FORECAST_START, FORECAST_END, FORECAST_CUTOFF, "linear_regression"
    )
    return _result(spark, long, output, "linear-forecast")


def linear_model_coefficients(spark: SparkSession, tables: str) -> DataFrame:
    """Intercept and slopes of the linear demand model."""
    train, _ = _train_test(spark, tables)
    return forecast.linear_coefficients(forecast.fit_linear(train), spark)


def linear_forecast_errors(spark: SparkSession, tables: str) -> DataFrame:
    """Held-out RMSE and MAE of the linear demand model and the rows scored."""
    train, test = _train_test(spark, tables)
    return forecast.forecast_errors(forecast.score_forecast(forecast.fit_linear(train), test))


def random_forest_forecast(spark: SparkSession, tables: str) -> DataFrame:
    """Held-out item-weeks scored by a seeded forest of 20 shallow trees."""
    train, test = _train_test(spark, tables)
    scored = forecast.score_forecast(forecast.fit_random_forest(train), test)
    return scored.select("regionid", "item", "yearweek", "qty", "prediction")


def decision_tree_rules(spark: SparkSession, tables: str) -> DataFrame:
    """The fitted demand tree's split rules, one row per leaf."""
    train, _ = _train_test(spark, tables)
    return forecast.tree_rules(forecast.fit_decision_tree(train), spark)


def forecast_model_comparison(spark: SparkSession, tables: str) -> DataFrame:
    """Tree, linear and forest models compared by held-out RMSE and MAE.

    What the models use of the rows is persisted once for the three fits and three scorings
    (lost blocks are recomputed from the table if an executor goes away) and
    released once the three error rows are computed.
    """
    columns = [*forecast.FEATURES, forecast.LABEL, "split"]
    usable = forecast.spread_rows(forecast.usable_rows(_forecast_input(spark, tables)), columns)
    usable = usable.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        train, test = forecast.split_by_time(usable)
        rows = forecast.compare_models(train, test).collect()
    finally:
        usable.unpersist()
    return spark.createDataFrame(rows, "model STRING, rmse DOUBLE, mae DOUBLE")


# Streaming ------------------------------------------------------------------------------------


def _arriving_sales(tables: str) -> str:
    """The sales table as a stream source, which must be a pattern where the
    table is a single file; this one matches nothing else."""
    return f"{tables.rstrip('/')}/{{weekly_sales}}.parquet"


def weekly_sales_stream_ingest(spark: SparkSession, tables: str, target: str | None = None) -> DataFrame:
    """Ingest the sales files as a stream: valid rows appended to the clean
    table, the rest to a quarantine table, restartable without loss or
    duplicates.  Returns the clean table once all available files are in."""
    root = target or fresh_folder(spark, "sales-ingest")
    run = stream_ingest.ingest_sales_files(
        spark, _arriving_sales(tables), root
    )
    return run.clean()


def series_stats_stream(spark: SparkSession, tables: str, target: str | None = None) -> DataFrame:
    """Per-series size, mean and deviation kept current while sales files
    arrive; returns the result table after all available files."""
    root = target or fresh_folder(spark, "series-stats-stream")
    return stream_stats.running_series_stats(
        spark, _arriving_sales(tables), root
    )
