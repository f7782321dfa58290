"""Weeks in which a series' sales moved lastingly to another level."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seasonscope.functions.yearweek import week_part
from seasonscope.operators.aggregates import join_series_values
from seasonscope.operators.cleaning import cap_values
from seasonscope.operators.filters import filter_valid_weeks

SERIES = ("regionid", "product")
#: Fewest weeks on one level.
SHORTEST = 17
#: Series of equal length that are searched together.
TOGETHER = 32


def deseasonalised(sales: DataFrame, index: DataFrame, cap: float = 700000) -> DataFrame:
    """One ``value`` per series and year-week: mean capped sales over the week's
    seasonality ``avg_ratio``, to 6 digits.

    Weeks without sales or without a positive index are left out, as are series
    that ``index`` (the moving-average seasonality) does not hold.
    """
    kept = cap_values(filter_valid_weeks(sales), cap).where("qty IS NOT NULL")
    weekly = kept.groupBy(*SERIES, "yearweek").agg(F.avg("qty").alias("qty")).withColumn("week", week_part("yearweek"))
    ratios = index.where("avg_ratio > 0").select(*SERIES, "week", "avg_ratio")
    rows = join_series_values(weekly, ratios, (*SERIES, "week"))
    return rows.select(*SERIES, "yearweek", F.round(F.col("qty") / F.col("avg_ratio"), 6).alias("value"))


def run_costs(values: np.ndarray, starts: np.ndarray, shortest: int = 1) -> np.ndarray:
    """``[k, s, j]``: sum of absolute differences between ``values[s, starts[k]:j]``
    and their median, for series ``s`` of equal length and ascending ``starts``;
    infinite for runs of fewer than ``shortest`` values.

    A run without its last or first value costs less by that value's distance
    from the middle of the others: their median, or the nearer of the middle two,
    or nothing if it lies between these.  A run is a linked list of its values by
    size, so taking out a value moves the middle by at most one place.
    """
    count, n = values.shape
    order = np.argsort(values, axis=1, kind="stable")
    place = np.empty_like(order)  # by size, from 1
    np.put_along_axis(place, order, np.arange(1, n + 1)[None], axis=1)
    by_size = np.zeros((count, n + 2))
    by_size[:, 1:-1] = np.take_along_axis(values, order, axis=1)
    series, by_size = np.arange(count) * (n + 2), by_size.ravel()

    # Both directions in one array: the links up follow all links down.
    links = np.empty((2, len(starts), count, n + 2), np.int32)
    flat, up = links.reshape(-1), links[0].size
    links[0, 0], links[1, 0] = np.arange(n + 2) - 1, np.arange(n + 2) + 1
    lists = (np.arange(len(starts)) * count * (n + 2))[:, None] + series
    middle = np.full((len(starts), count), (n + 1) // 2)

    def take_out(i: int, k: slice, size: np.ndarray) -> np.ndarray:
        """Take ``values[:, i]`` out of the runs ``k`` of ``size`` values; what they cost less."""
        at, own, low = place[:, i], lists[k], middle[k]
        odd = size % 2 == 1
        node = own + at
        below, above = flat.take(node), flat.take(node + up)
        flat[own + below + up] = above
        flat[own + above] = below
        leaves = (at >= low) == odd
        leaves |= at == low
        low = np.where(leaves, flat.take(own + low + np.where(odd, 0, up)), low)
        middle[k] = low
        high = np.where(odd, flat.take(own + low + up), low)
        value = values[:, i]
        return np.maximum(np.maximum(by_size.take(series + low) - value, value - by_size.take(series + high)), 0)

    costs = np.full((len(starts), count, n + 1), np.inf)
    whole, begin = np.abs(values - by_size[series + (n + 1) // 2][:, None]).sum(axis=1), 0
    for k, start in enumerate(starts.tolist()):
        if k:
            links[:, k], middle[k] = links[:, k - 1], middle[k - 1]
        for i in range(begin, start):
            whole = whole - take_out(i, slice(k, k + 1), np.array([[n - i]]))[0]
        costs[k, :, n], begin = whole, start
    for j in range(n - 1, shortest - 1, -1):
        k = slice(0, int(np.searchsorted(starts, j - shortest, side="right")))
        costs[k, :, j] = costs[k, :, j + 1] - take_out(j, k, (j + 1 - starts[k])[:, None])
    return costs


def best_cuts(values: np.ndarray, shortest: int = SHORTEST) -> list[int]:
    """Positions at which the cheapest set of cuts starts new runs.

    A set costs its runs' absolute differences from their medians, plus
    3 ln(n) times the median step between neighbours for each cut.  Of equally
    cheap sets, the one with fewer cuts, then with earlier ones, is taken.
    """
    return best_cuts_of_each(values[None], shortest)[0]


def best_cuts_of_each(values: np.ndarray, shortest: int = SHORTEST) -> list[list[int]]:
    """``best_cuts`` of several series of equal length, the rows of ``values``."""
    count, n = values.shape
    if n < 2 * shortest:
        return [[] for _ in values]
    # Whole numbers of 1e-6, so that equal costs compare as equal.
    units = np.rint(values * 1e6)
    starts = np.array([0, *range(shortest, n - shortest + 1)])
    costs = run_costs(units, starts, shortest)
    penalty = 3 * np.log(n) * np.median(np.abs(np.diff(units, axis=1)), axis=1)
    # between[k, s, m]: the run from starts[k] to starts[m].
    between = np.concatenate([costs[:, :, :1], costs[:, :, shortest : n - shortest + 1]], axis=2)
    rest = [costs[:, :, n]]  # rest[c][k, s]: cheapest way to cut series s from starts[k] on c times
    while len(rest) < n // shortest:
        rest.append((between + rest[-1].T).min(axis=2))
    number = np.argmin([r[0] + c * penalty for c, r in enumerate(rest)], axis=0)
    found = []
    for s in range(count):
        cuts, at = [], 0
        for left in range(number[s], 0, -1):
            at = int(np.argmin(between[at, s] + rest[left - 1][:, s]))
            cuts.append(int(starts[at]))
        found.append(cuts)
    return found


def level_shifts(values: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """One row per lasting change of level: the first ``yearweek`` on the new
    level, and the median ``value`` before and after.

    ``values`` has one row per series and year-week, so that the array made of
    a series is as long as the calendar, whatever the number of sales rows.
    Series are searched in parallel, many to an Arrow batch.
    """
    series = values.groupBy(*SERIES).agg(F.sort_array(F.collect_list(F.struct("yearweek", "value"))).alias("weeks"))

    @F.pandas_udf("array<struct<at: int, level_before: double, level_after: double>>")
    def shifts(series_values: pd.Series) -> pd.Series:
        found = [None] * len(series_values)
        for _, alike in series_values.reset_index(drop=True).groupby(series_values.map(len).to_numpy()):
            for k in range(0, len(alike), TOGETHER):
                part = alike.iloc[k : k + TOGETHER]
                for row, own, cuts in zip(part.index, part, best_cuts_of_each(np.stack(part.to_list()), shortest)):
                    levels = [float(np.median(run)) for run in np.split(own, cuts)] if cuts else []
                    found[row] = [{"at": c, "level_before": a, "level_after": b} for c, a, b in zip(cuts, levels, levels[1:])]
        return pd.Series(found)

    found = series.where(F.size("weeks") >= 2 * shortest).select(
        *SERIES, "weeks", F.explode(shifts(F.col("weeks.value"))).alias("shift")
    )
    return found.select(
        *SERIES,
        F.get(F.col("weeks.yearweek"), F.col("shift.at")).alias("yearweek"),
        "shift.level_before",
        "shift.level_after",
    )
