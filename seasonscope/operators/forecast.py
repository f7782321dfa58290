"""Demand forecasting with MLlib regressors.

One model is fitted over all items of the training period (not one per
series).  Fitting is distributed: MLlib aggregates tree split statistics and
the least-squares normal equations over partitions and only the small model
reaches the driver.  Scoring is a projection that runs on the executors.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    LinearRegression,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seasonscope.functions import flag_code, parse_quantity_text
from seasonscope.operators.filters import filter_period

FEATURES: tuple[str, ...] = ("week", "pro_percent", "holidaycode")
LABEL = "qty"
#: Training rows of one task.  Tree models keep some 200 bytes of each in memory.
TASK_ROWS = 200_000


def prepare_forecast_input(
    df: DataFrame, start: str = "201501", end: str = "201652", cutoff: str = "201630"
) -> DataFrame:
    """Period filter, numeric casts, flag codes and the train/test label per row.

    ``week`` is the week text read as a number (NULL when it is not one);
    ``split`` is ``'train'`` for year-weeks up to ``cutoff`` as text.
    """
    period = filter_period(df, start, end)
    return period.select(
        "regionid",
        "productgroup",
        "product",
        "item",
        "yearweek",
        parse_quantity_text("week").alias("week"),
        F.col("qty").cast("double").alias("qty"),
        F.col("pro_percent").cast("double").alias("pro_percent"),
        flag_code("promotion").alias("promotioncode"),
        flag_code("holiday").alias("holidaycode"),
        F.when(F.col("yearweek") <= F.lit(cutoff), F.lit("train"))
        .otherwise(F.lit("test"))
        .alias("split"),
    )


def with_usable_features(df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Rows whose features are all present."""
    cond = F.lit(True)
    for c in features:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def usable_rows(df: DataFrame, features: Sequence[str] = FEATURES, label: str = LABEL) -> DataFrame:
    """Rows usable for fitting and scoring: every feature and the label present."""
    return with_usable_features(df, features).where(F.col(label).isNotNull())


def split_by_time(df: DataFrame, split: str = "split") -> tuple[DataFrame, DataFrame]:
    """``(train, test)`` from the split label."""
    return df.where(F.col(split) == "train"), df.where(F.col(split) == "test")


def feature_array(features: Sequence[str] = FEATURES, out: str = "features"):
    """The features as an ``array<double>`` in model order."""
    return F.array(*[F.col(c).cast("double") for c in features]).alias(out)


def assemble_features(features: Sequence[str] = FEATURES, out: str = "features") -> VectorAssembler:
    """The vector assembler shared by every model."""
    return VectorAssembler(inputCols=list(features), outputCol=out, handleInvalid="error")


def _pipeline(estimator, features: Sequence[str]) -> Pipeline:
    return Pipeline(stages=[assemble_features(features), estimator])


def spread_rows(train: DataFrame, columns: Sequence[str], task_rows: int = TASK_ROWS) -> DataFrame:
    """``columns`` of the training rows, dealt out so that a task gets some
    ``task_rows`` of them, however many its part of the files holds."""
    tasks = -(-train.count() // task_rows)
    rows = train.select(*columns)
    return rows.repartition(tasks) if tasks > 1 else rows


def fit_decision_tree(
    train: DataFrame,
    label: str = LABEL,
    features: Sequence[str] = FEATURES,
    max_depth: int = 5,
    max_bins: int = 32,
    seed: int | None = 42,
) -> PipelineModel:
    """A variance regression tree: depth at most 5, 32 bins per feature."""
    tree = DecisionTreeRegressor(
        featuresCol="features",
        labelCol=label,
        maxDepth=max_depth,
        maxBins=max_bins,
        impurity="variance",
    )
    if seed is not None:
        tree = tree.setSeed(seed)
    return _pipeline(tree, features).fit(spread_rows(train, [*features, label]))


def fit_linear(
    train: DataFrame, label: str = LABEL, features: Sequence[str] = FEATURES
) -> PipelineModel:
    """Ordinary least squares with an intercept, solved exactly from the
    normal equations (no penalty, so scaling does not change the solution)."""
    lr = LinearRegression(
        featuresCol="features",
        labelCol=label,
        solver="normal",
        regParam=0.0,
        elasticNetParam=0.0,
        fitIntercept=True,
        standardization=False,
    )
    return _pipeline(lr, features).fit(train)


def fit_random_forest(
    train: DataFrame,
    label: str = LABEL,
    features: Sequence[str] = FEATURES,
    num_trees: int = 20,
    max_depth: int = 5,
    seed: int = 42,
) -> PipelineModel:
    """A seeded random forest of shallow regression trees on bootstrap samples."""
    rf = RandomForestRegressor(
        featuresCol="features",
        labelCol=label,
        numTrees=num_trees,
        maxDepth=max_depth,
        bootstrap=True,
        seed=seed,
    )
    return _pipeline(rf, features).fit(spread_rows(train, [*features, label]))


def score_forecast(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add ``prediction`` to each row (the assembled vector is dropped again)."""
    return model.transform(df).drop("features")


def forecast_errors(scored: DataFrame, label: str = LABEL, prediction: str = "prediction") -> DataFrame:
    """One row: ``n_test`` scored rows, ``rmse`` and ``mae``."""
    e = F.col(label) - F.col(prediction)
    return scored.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        F.avg(F.abs(e)).alias("mae"),
    )


def stack_actual_forecast(
    scored: DataFrame,
    ids: Sequence[str] = ("productgroup", "product", "item", "yearweek"),
    label: str = LABEL,
    prediction: str = "prediction",
) -> DataFrame:
    """Long form: two rows per scored row, ``REAL-QTY`` with the actual value
    and ``PREDICTION-QTY`` with the forecast; the region is dropped and
    repeated rows stay.  The input is scored once, not once per measure."""
    pair = F.explode(
        F.array(
            F.struct(F.lit("REAL-QTY").alias("measure"), F.col(label).cast("double").alias("sales")),
            F.struct(
                F.lit("PREDICTION-QTY").alias("measure"),
                F.col(prediction).cast("double").alias("sales"),
            ),
        )
    ).alias("m")
    return scored.select(*ids, pair).select("m.measure", *ids, "m.sales")


def linear_coefficients(
    model: PipelineModel, spark: SparkSession, features: Sequence[str] = FEATURES
) -> DataFrame:
    """The intercept and one slope per feature, as ``(term, value)`` rows."""
    lr = model.stages[-1]
    rows = [("intercept", float(lr.intercept))] + [
        (name, float(v)) for name, v in zip(features, lr.coefficients.toArray())
    ]
    return spark.createDataFrame(rows, "term STRING, value DOUBLE")


MODELS = {
    "decision_tree": fit_decision_tree,
    "linear_regression": fit_linear,
    "random_forest": fit_random_forest,
}


# Short names accepted for the models.
MODEL_ALIASES = {"tree": "decision_tree", "linear": "linear_regression", "forest": "random_forest"}


def compare_models(train: DataFrame, test: DataFrame, models=MODELS) -> DataFrame:
    """Held-out ``(model, rmse, mae)`` of each model fitted on ``train``.

    Callers should persist ``train`` and ``test`` when they come from an
    expensive plan: every fit and every scoring reads them again.
    """
    parts = [
        forecast_errors(score_forecast(fit(train), test)).select(
            F.lit(name).alias("model"), "rmse", "mae"
        )
        for name, fit in models.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def demand_forecast(
    df: DataFrame,
    start: str = "201501",
    end: str = "201652",
    cutoff: str = "201630",
    model: str = "decision_tree",
) -> DataFrame:
    """Actual and predicted sales of the held-out weeks in long form, from one
    model fitted over every item's training weeks."""
    fit = MODELS[MODEL_ALIASES.get(model, model)]
    usable = usable_rows(prepare_forecast_input(df, start, end, cutoff))
    train, test = split_by_time(usable)
    return stack_actual_forecast(score_forecast(fit(train), test))


_SPLIT = re.compile(r"^(\s*)(If|Else) \(feature (\d+) (<=|>|in|not in) (.+)\)$")
_LEAF = re.compile(r"^(\s*)Predict: (\S+)$")


def tree_rules(
    model: PipelineModel, spark: SparkSession, features: Sequence[str] = FEATURES
) -> DataFrame:
    """The fitted tree as readable rules, one row per leaf: ``leaf`` (left to
    right), ``depth``, ``rule`` (the conditions on the path, joined by AND) and
    ``prediction``.  A depth-5 tree has at most 32 leaves."""
    tree = model.stages[-1]
    path: list[str] = []
    rows = []
    for line in tree.toDebugString.splitlines()[1:]:
        m = _SPLIT.match(line)
        if m:
            name = features[int(m.group(3))]
            cond = f"{name} {m.group(4)} {m.group(5)}"
            level = _indent_level(m.group(1))
            del path[level:]
            path.append(cond)
            continue
        m = _LEAF.match(line)
        if not m:
            if line.strip():
                raise ValueError(f"cannot read this line of the fitted tree: {line!r}")
            continue
        level = _indent_level(m.group(1))
        del path[level:]
        rule = " AND ".join(path) if path else "TRUE"
        rows.append((len(rows) + 1, len(path), rule, float(m.group(2))))
    return spark.createDataFrame(rows, "leaf INT, depth INT, rule STRING, prediction DOUBLE")


def _indent_level(indent: str) -> int:
    # toDebugString indents the root's children by two spaces and each level by one more.
    return max(len(indent) - 2, 0)
