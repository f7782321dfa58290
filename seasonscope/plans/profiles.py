"""Groups of series whose years have a similar shape."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WEEKS = [f"{w:02d}" for w in range(1, 53)]


def year_profiles(refined: DataFrame) -> DataFrame:
    """Per series, ``profile``: refined sales of weeks 01 to 52 over their mean.

    ``refined`` is the refined seasonality index.  A missing or NULL week
    counts as 1, the mean.
    """
    in_year = F.col("week").between(WEEKS[0], WEEKS[-1])
    per_series = refined.groupBy("regionid", "product").agg(
        F.avg(F.when(in_year, F.col("refined_qty"))).alias("mean"),
        *[F.max(F.when(F.col("week") == w, F.col("refined_qty"))).alias(f"week_{w}") for w in WEEKS],
    )
    shares = [F.coalesce(F.try_divide(F.col(f"week_{w}"), F.col("mean")), F.lit(1.0)) for w in WEEKS]
    return per_series.select("regionid", "product", F.array(*shares).alias("profile"))


def group_profiles(profiles: DataFrame, k: int = 4, starts: int = 5) -> DataFrame:
    """Code of each series' group, ``0`` to ``k - 1``, by k-means.

    The best of ``starts`` seeded runs is taken.  Callers should store
    ``profiles`` first, since every run reads it many times.
    """
    points = profiles.withColumn("features", array_to_vector("profile"))
    if points.isEmpty():
        return profiles.select("regionid", "product", F.lit(None).cast("string").alias("hclus"))
    runs = [KMeans(k=k, seed=seed, maxIter=100, tol=1e-6).fit(points) for seed in range(1, starts + 1)]
    best = min(runs, key=lambda model: model.summary.trainingCost)
    return best.transform(points).select("regionid", "product", F.col("prediction").cast("string").alias("hclus"))
