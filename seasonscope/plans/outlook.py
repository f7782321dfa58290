"""Next year's weekly sales from each series' level and seasonality index, and
how well such forecasts did on weeks held out from them.

All functions take the moving-average index as a table of its own, because
they read it twice; callers store it first so that its windows run once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seasonscope.functions.yearweek import is_six_digits, week_part
from seasonscope.operators.aggregates import join_series_values
from seasonscope.operators.cleaning import cap_values
from seasonscope.operators.filters import filter_valid_weeks
from seasonscope.operators.parts import in_parts
from seasonscope.plans.seasonality import SEASONALITY_MOVING_AVERAGE_SQL

SERIES = ("regionid", "product")


def sales_until(sales: DataFrame, last_week: str) -> DataFrame:
    """Sales up to and including ``last_week``, compared as text."""
    return sales.where(F.col("yearweek") <= F.lit(last_week))


def series_levels(
    sales: DataFrame,
    index: DataFrame,
    last_week: str,
    recent: int = 17,
    cap: float = 700000,
    keys: Sequence[str] = SERIES,
) -> DataFrame:
    """Per series, its deseasonalised ``level`` and plain ``flat`` mean over the
    last ``recent`` kept rows.

    Series without a row in the year up to ``last_week`` are left out.
    Rows are ranked in parts of bounded size, each with whole series.  Valid
    year-weeks are six digits, so the newest is taken as a number (a hash
    aggregate; text maxima need a sort-based one).
    """
    kept = cap_values(filter_valid_weeks(sales_until(sales, last_week)), cap)
    newest = Window.partitionBy(*keys).orderBy(F.desc_nulls_last("yearweek"), F.desc_nulls_last("qty"))
    last_rows = (
        in_parts(kept, keys, sales.count())
        .select(*keys, "yearweek", "qty", F.row_number().over(newest).alias("rank"))
        .where(F.col("rank") <= recent)
        .withColumn("week", week_part("yearweek"))
    )
    rows = join_series_values(last_rows, index.select(*keys, "week", "avg_ratio"), (*keys, "week"))
    counted = F.col("qty").isNotNull() & F.col("avg_ratio").isNotNull()
    qty, ratio = F.when(counted, F.col("qty")), F.when(counted, F.col("avg_ratio"))
    year_before = int(last_week) - 100
    return (
        rows.groupBy(*keys)
        .agg(F.max(F.col("yearweek").cast("int")).alias("newest"), F.try_divide(F.sum(qty), F.sum(ratio)).alias("level"), F.avg(qty).alias("flat"))
        .where(F.col("newest") > year_before)
        .drop("newest")
    )


def _forecast(
    sales: DataFrame, index: DataFrame, last_week: str, cap: float = 700000, keys: Sequence[str] = SERIES
) -> DataFrame:
    year, week = int(last_week[:4]), last_week[4:]
    coming = F.when(F.col("week") > week, F.lit(f"{year:04d}")).otherwise(F.lit(f"{year + 1:04d}"))
    weeks = index.where(F.col("week").between("01", "52")).select(
        *keys, F.concat(coming, "week").alias("yearweek"), F.col("avg_ratio").alias("seasonal_index")
    )
    rows = join_series_values(weeks, series_levels(sales, index, last_week, cap=cap, keys=keys), keys)
    return rows.withColumn("forecast", F.col("level") * F.col("seasonal_index"))


def seasonal_sales_forecast(
    sales: DataFrame,
    index: DataFrame,
    last_week: str = "201752",
    cap: float = 700000,
    keys: Sequence[str] = SERIES,
) -> DataFrame:
    """Forecast per series and week 01 to 52 of its index: level times index.

    ``index`` is the moving-average seasonality of ``sales_until(sales,
    last_week)``.  Each week stands for its first occurrence after
    ``last_week``; missing weeks are not filled and negative forecasts stay.
    ``keys`` are the columns that make a series.
    """
    return _forecast(sales, index, last_week, cap, keys).select(
        *keys, "yearweek", "seasonal_index", "level", "forecast"
    )


def seasonal_forecast_backtest(
    sales: DataFrame, index: DataFrame, last_week: str = "201630", end: str = "201652", cap: float = 700000
) -> DataFrame:
    """Errors of the forecast made at ``last_week`` on the weeks up to ``end``,
    beside those of a flat forecast, per series with a forecast test row."""
    tested = sales.where(is_six_digits("yearweek") & (F.col("yearweek") > last_week) & (F.col("yearweek") <= end))
    tested = cap_values(tested.where(F.col("qty").isNotNull()), cap).select(*SERIES, "yearweek", "qty")
    made = _forecast(sales, index, last_week).where("forecast IS NOT NULL").select(*SERIES, "yearweek", "forecast", "flat")
    rows = join_series_values(tested, made, (*SERIES, "yearweek"))
    errors = []
    for name, column in (("", "forecast"), ("flat_", "flat")):
        off = F.col("qty") - F.col(column)
        mae = F.avg(F.abs(off))
        # Never below the mean absolute error, whatever the last bit says.
        errors += [F.greatest(F.sqrt(F.avg(off * off)), mae).alias(f"{name}rmse"), mae.alias(f"{name}mae")]
    return rows.groupBy(*SERIES).agg(F.count(F.lit(1)).alias("n_test"), *errors)


# SQL stating the results (DuckDB dialect, over views named like the tables) for tests.

_FORECAST_SQL = """
WITH past AS (SELECT * FROM weekly_sales WHERE yearweek <= '{last}'),
idx AS ({index}),
ranked AS (
  SELECT regionid, product, yearweek, CASE WHEN qty > 700000 THEN 700000.0 ELSE qty END AS qty,
         row_number() OVER (PARTITION BY regionid, product
                            ORDER BY yearweek DESC, CASE WHEN qty > 700000 THEN 700000.0 ELSE qty END DESC NULLS LAST) AS k
  FROM past
  WHERE regexp_full_match(yearweek, '[0-9]{{6}}') AND CAST(substr(yearweek, 5, 2) AS INTEGER) <= 52
), levels AS (
  SELECT r.regionid, r.product,
         CASE WHEN sum(i.avg_ratio) FILTER (qty IS NOT NULL) <> 0
              THEN sum(qty) FILTER (i.avg_ratio IS NOT NULL) / sum(i.avg_ratio) FILTER (qty IS NOT NULL) END AS level,
         avg(qty) FILTER (i.avg_ratio IS NOT NULL) AS flat
  FROM ranked r JOIN idx i ON r.regionid = i.regionid AND r.product IS NOT DISTINCT FROM i.product
                          AND substr(r.yearweek, 5, 2) = i.week
  WHERE k <= 17 GROUP BY 1, 2 HAVING max(r.yearweek) > '{before}'
)
SELECT i.regionid, i.product,
       CASE WHEN week > substr('{last}', 5, 2) THEN '{year}' ELSE '{next}' END || week AS yearweek,
       avg_ratio AS seasonal_index, level, level * avg_ratio AS forecast{flat}
FROM idx i JOIN levels l ON i.regionid = l.regionid AND i.product IS NOT DISTINCT FROM l.product
WHERE week BETWEEN '01' AND '52'
"""
_INDEX_SQL = SEASONALITY_MOVING_AVERAGE_SQL.replace("FROM weekly_sales", "FROM past")

SEASONAL_SALES_FORECAST_SQL = _FORECAST_SQL.format(
    index=_INDEX_SQL, last="201752", before="201652", year="2017", next="2018", flat=""
)

SEASONAL_FORECAST_BACKTEST_SQL = f"""
SELECT s.regionid, s.product, count(*) AS n_test,
       sqrt(avg((q - forecast) ** 2)) AS rmse, avg(abs(q - forecast)) AS mae,
       sqrt(avg((q - flat) ** 2)) AS flat_rmse, avg(abs(q - flat)) AS flat_mae
FROM (SELECT *, CASE WHEN qty > 700000 THEN 700000.0 ELSE qty END AS q FROM weekly_sales
      WHERE regexp_full_match(yearweek, '[0-9]{{6}}') AND yearweek BETWEEN '201631' AND '201652'
        AND qty IS NOT NULL) s
JOIN ({_FORECAST_SQL.format(
    index=_INDEX_SQL, last="201630", before="201530", year="2016", next="2017", flat=", flat"
)}) f ON s.regionid = f.regionid AND s.product IS NOT DISTINCT FROM f.product AND s.yearweek = f.yearweek
WHERE forecast IS NOT NULL
GROUP BY 1, 2
"""
