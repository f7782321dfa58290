"""Keep a stored seasonality index current while stores deliver further sales.

A folder holds one numbered layer per delivery: its sales under
``sales/delivery=N`` and the index of the series it touched under
``index/delivery=N``.  Layer 0 is the index of the sales known before.  A
series' current index is the one in its latest layer, so values of untouched
series are never rewritten.  Running a delivery again replaces its own layer
and nothing else: a run that stopped halfway leaves nothing to repair, and no
delivery counts twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seasonscope.operators.aggregates import join_series_values
from seasonscope.plans.seasonality import seasonality_moving_average
from seasonscope.schemas import WEEKLY_SALES
from seasonscope.sources.tables import write_table

SERIES = ("regionid", "product")
INDEX = "regionid STRING, product STRING, week STRING, avg_volume DOUBLE, avg_ma DOUBLE, avg_ratio DOUBLE"


def start_index(folder: str, sales: DataFrame) -> None:
    """Store the index of the sales known so far as layer 0."""
    write_table(seasonality_moving_average(sales), f"{folder}/index/delivery=0")


def add_delivery(spark: SparkSession, folder: str, number: int, delivery: DataFrame, known: DataFrame) -> None:
    """Store delivery ``number`` (1 or more, rising) and renew the index of its series.

    ``known`` are the sales that layer 0 was made of.  Only the series in the
    delivery are computed again, from their known sales and all deliveries up
    to this one.  Only the latest delivery may be run again.
    """
    write_table(delivery.select(*SERIES, "yearweek", "qty"), f"{folder}/sales/delivery={number}")
    delivered = (
        spark.read.schema(f"{WEEKLY_SALES}, delivery INT").parquet(f"{folder}/sales").where(F.col("delivery") <= number)
    )
    touched = delivered.where(F.col("delivery") == number).select(*SERIES).distinct()
    sales = known.select(*SERIES, "yearweek", "qty").unionByName(delivered.drop("delivery"))
    write_table(seasonality_moving_average(join_series_values(sales, touched)), f"{folder}/index/delivery={number}")


def current_index(spark: SparkSession, folder: str) -> DataFrame:
    """The index of every series, with the number of the ``delivery`` that last renewed it."""
    layers = spark.read.schema(f"{INDEX}, delivery INT").parquet(f"{folder}/index")
    latest = layers.groupBy(*SERIES).agg(F.max("delivery").alias("latest"))
    return join_series_values(layers, latest).where("delivery = latest").drop("latest")


def refresh_index(spark: SparkSession, known: DataFrame, delivery: DataFrame, folder: str) -> DataFrame:
    """Store the index of the ``known`` sales, take in one delivery, and return the
    index, with ``refreshed`` for the series that the delivery touched."""
    start_index(folder, known)
    add_delivery(spark, folder, 1, delivery, known)
    return current_index(spark, folder).withColumn("refreshed", F.col("delivery") == 1).drop("delivery")
