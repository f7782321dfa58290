"""Forecasts for items, product groups, stores and the whole chain that add up."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seasonscope.operators.series import SeriesSpec
from seasonscope.plans.outlook import sales_until, seasonal_sales_forecast
from seasonscope.plans.seasonality import seasonality_moving_average

#: Kinds of node from the bottom up, with the columns that name them.
LEVELS = {
    "item": ("regionid", "productgroup", "item"),
    "group": ("regionid", "productgroup"),
    "store": ("regionid",),
    "total": (),
}
IDS = LEVELS["item"]
NODE = ("kind", *IDS)
UNCAPPED = float("inf")


def node_sales(item_sales: DataFrame, last_week: str) -> DataFrame:
    """Sales ``qty`` of every node (``kind`` and ids) and year-week up to ``last_week``; NULL if none is known.

    Rows are added up per item first; each level adds up the one below it.
    """
    rows, out = sales_until(item_sales, last_week), []
    for level, ids in LEVELS.items():
        rows = rows.groupBy(*ids, "yearweek").agg(F.sum("qty").alias("qty"))
        missing = [F.lit(None).cast("string").alias(c) for c in IDS if c not in ids]
        out.append(rows.select(F.lit(level).alias("kind"), *ids, *missing, "yearweek", "qty"))
    return reduce(DataFrame.unionByName, out)


def base_forecasts(sales: DataFrame, index: DataFrame, last_week: str) -> DataFrame:
    """``base`` for every node and each of the 52 weeks after ``last_week``.

    It is the forecast from the node's own level and seasonality ``index``, and
    0 where that gives none.
    """
    year, week = int(last_week[:4]), int(last_week[4:])
    coming = [f"{year:04d}{w:02d}" for w in range(week + 1, 53)] + [f"{year + 1:04d}{w:02d}" for w in range(1, min(week, 52) + 1)]
    every = sales.select(*NODE).distinct().select("*", F.explode(F.array(*map(F.lit, coming))).alias("yearweek"))
    made = seasonal_sales_forecast(sales, index, last_week, UNCAPPED, NODE).select(
        *[F.col(c).alias(f"made_{c}") for c in (*NODE, "yearweek")], "forecast"
    )
    same = [F.col(c).eqNullSafe(F.col(f"made_{c}")) for c in (*NODE, "yearweek")]
    return every.join(made, same, "left").select(*NODE, "yearweek", F.coalesce("forecast", F.lit(0.0)).alias("base"))


def node_index(sales: DataFrame) -> DataFrame:
    """The moving-average seasonality of every node."""
    return seasonality_moving_average(sales, cap=UNCAPPED, spec=SeriesSpec(keys=NODE))


def _of_level(rows: DataFrame, level: str, *columns: str) -> DataFrame:
    return rows.where(F.col("kind") == level).select(*LEVELS[level], "yearweek", *columns)


def _all_levels(rows: dict[str, DataFrame], *columns: str) -> DataFrame:
    parts = [
        rows[level].select(
            F.lit(level).alias("kind"),
            *[F.col(c) if c in ids else F.lit(None).cast("string").alias(c) for c in IDS],
            "yearweek",
            *columns,
        )
        for level, ids in LEVELS.items()
    ]
    return reduce(DataFrame.unionByName, parts)


# The numbers closest to the base forecasts in which every node equals the sum
# of the nodes below it follow from two walks over the levels.  Every step is
# an aggregate or a join on node ids, so no node's children need fit in one task.


def fit_subtrees(base: DataFrame) -> DataFrame:
    """The walk up: what is best for each node if only the nodes below it count.

    ``base`` has one row per node and week.  Adds ``own``, the best value of
    the node; ``give``, how far it follows a change asked of it; and the sums
    of both over its children.
    """
    own = {"item": _of_level(base, "item", "base").withColumns({"own": F.col("base"), "give": F.lit(1.0)})}
    own["item"] = own["item"].withColumns({"children": F.lit(None).cast("double"), "children_give": F.lit(None).cast("double")})
    for below, level in zip(LEVELS, list(LEVELS)[1:]):
        ids = [*LEVELS[level], "yearweek"]
        children = own[below].groupBy(*ids).agg(F.sum("own").alias("children"), F.sum("give").alias("children_give"))
        # The node's own base weighs 1, the sum of its children 1 / children_give.
        own[level] = (
            _of_level(base, level, "base")
            .join(children, ids)
            .withColumn("give", F.col("children_give") / (F.col("children_give") + 1))
            .withColumn("own", F.col("children") + (F.col("base") - F.col("children")) * F.col("give"))
        )
    return _all_levels(own, "base", "own", "give", "children", "children_give")


def share_differences(fitted: DataFrame) -> DataFrame:
    """The walk down: ``forecast`` per node and week, in which all levels add up.

    What a node differs from the sum of its children is shared among them in
    proportion to their ``give``.  ``fitted`` comes from ``fit_subtrees`` and is
    read once per level; callers store it first.
    """
    columns = ("base", "own", "give", "children", "children_give")
    final = {"total": _of_level(fitted, "total", *columns).withColumn("forecast", F.col("own"))}
    names = list(LEVELS)[::-1]
    for level, below in zip(names, names[1:]):
        ids = [*LEVELS[level], "yearweek"]
        change = (F.col("forecast") - F.col("children")) / F.col("children_give")
        asked = final[level].select(*ids, change.alias("change"))
        rows = _of_level(fitted, below, *columns).join(asked, ids)
        final[below] = rows.withColumn("forecast", F.col("own") + F.col("change") * F.col("give"))
    return _all_levels(final, "base", "forecast").withColumnRenamed("kind", "level")
