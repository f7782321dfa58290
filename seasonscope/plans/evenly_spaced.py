"""Series with a value for every calendar week, and forecasts that need them."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seasonscope.functions.calendar import calendar_index, calendar_text
from seasonscope.functions.yearweek import week_part, year_part

SERIES = ("regionid", "product")
#: Weeks of a season; week 53 is left out so that every year has as many.
SEASON = 52


def fill_missing_weeks(clean: DataFrame) -> DataFrame:
    """Every series with a row for each calendar week from its first to its last.

    ``clean`` has one row per store, product and week.  Rows without a quantity
    and weeks 53 that the calendar lacks count as missing.  ``filled`` rows lie
    on the straight line between the weeks on either side; all others keep
    their quantity.  A series has at most one row a week, so its window is
    never longer than the calendar.
    """
    rows = clean.where("qty IS NOT NULL").withColumn("at", calendar_index("yearweek")).where("at IS NOT NULL")
    following = F.lead(F.struct("at", "qty")).over(Window.partitionBy(*SERIES).orderBy("at"))
    gap = F.coalesce(F.col("following.at") - F.col("at"), F.lit(1))
    steps = rows.withColumn("following", following).withColumn("gap", gap).select(
        "*", F.explode(F.sequence(F.lit(0), F.col("gap") - 1)).alias("step")
    )
    between = F.col("qty") + (F.col("following.qty") - F.col("qty")) * F.col("step") / F.col("gap")
    return steps.select(
        *SERIES,
        calendar_text(F.col("at") + F.col("step")).alias("yearweek"),
        F.when(F.col("step") == 0, F.col("qty")).otherwise(between).alias("qty"),
        (F.col("step") > 0).alias("filled"),
    )


def _mean(values: np.ndarray) -> np.ndarray:
    return np.cumsum(values, axis=0)[-1] / SEASON  # week after week, whatever the number of series


def smooth_weeks(series: pd.Series, level_gain: float, trend_gain: float, season_gain: float) -> pd.DataFrame:
    """Level, trend and the last 52 seasonal offsets of each series after folding
    in its values week by week, all series of ``series`` side by side."""
    length = series.map(len).to_numpy()
    values = np.zeros((length.max(), len(series)))
    for k, own in enumerate(series):
        values[: len(own), k] = own
    level = _mean(values[:SEASON])
    trend = (_mean(values[SEASON : 2 * SEASON]) - level) / SEASON
    season = values[:SEASON] - level  # a week's offset replaces that of the year before
    for t in range(SEASON, len(values)):
        on, y, year_ago = t < length, values[t], season[t % SEASON]
        new = level_gain * (y - year_ago) + (1 - level_gain) * (level + trend)
        trend = np.where(on, trend_gain * (new - level) + (1 - trend_gain) * trend, trend)
        season[t % SEASON] = np.where(on, season_gain * (y - new) + (1 - season_gain) * year_ago, year_ago)
        level = np.where(on, new, level)
    coming = (length[:, None] + np.arange(SEASON)) % SEASON
    return pd.DataFrame({"level": level, "trend": trend, "season": list(np.take_along_axis(season.T, coming, axis=1))})


def trend_season_forecast(
    clean: DataFrame,
    cap: float = 700000,
    level_gain: float = 0.1,
    trend_gain: float = 0.01,
    season_gain: float = 0.3,
) -> DataFrame:
    """Forecast the 52 weeks after each series' last by exponential smoothing.

    Level, trend and season start from the first two years and are then updated
    week by week.  Quantities above ``cap`` count as missing, gaps are filled,
    and week 53 is skipped.  Series with fewer than 104 weeks get no forecast.
    A series is one array as long as the calendar; tasks update many series at once.
    """

    @F.pandas_udf("level double, trend double, season array<double>")
    def fit(series: pd.Series) -> pd.DataFrame:
        return smooth_weeks(series, level_gain, trend_gain, season_gain)

    weeks = fill_missing_weeks(clean.where(F.col("qty") <= cap)).where(week_part("yearweek") != "53")
    series = (
        weeks.groupBy(*SERIES)
        .agg(F.sort_array(F.collect_list(F.struct("yearweek", "qty"))).alias("weeks"))
        .where(F.size("weeks") >= 2 * SEASON)
    )
    fitted = series.select(
        *SERIES,
        F.element_at("weeks", -1)["yearweek"].alias("last"),
        fit(F.col("weeks.qty")).alias("fit"),
    )
    ahead = fitted.select("*", F.posexplode("fit.season").alias("pos", "offset"))
    # Weeks after the last one, in years of 52 weeks.
    at = week_part("last").cast("int") + F.col("pos")
    year = year_part("last").cast("int") + F.floor(at / SEASON)
    return ahead.select(
        *SERIES,
        F.concat(F.lpad(year.cast("string"), 4, "0"), F.lpad((at % SEASON + 1).cast("string"), 2, "0")).alias("yearweek"),
        (F.col("fit.level") + (F.col("pos") + 1) * F.col("fit.trend") + F.col("offset")).alias("forecast"),
    )
