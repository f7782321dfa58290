"""Forecast models on a planted signal: qty = 50 + 2*week + 300*discount + 40*holiday."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from seasonscope.operators import forecast

PROMO = (
    "regionid STRING, productgroup STRING, product STRING, item STRING, yearweek STRING, year STRING, "
    "week STRING, qty DOUBLE, holiday STRING, hclus STRING, promotion STRING, pro_percent DOUBLE"
)
HOLIDAY_WEEKS = {1, 47, 51, 52}


@pytest.fixture(scope="module")
def planted(spark):
    rows = []
    for year in (2015, 2016):
        for week in range(1, 53):
            for i, disc in enumerate((0.0, 0.1, 0.2)):
                hol = "Y" if week in HOLIDAY_WEEKS else "N"
                qty = 50 + 2 * week + 300 * disc + 40 * (hol == "Y")
                rows.append(
                    ("A1", "G1", "P1", f"I{i}", f"{year}{week:02d}", str(year), f"{week:02d}", qty, hol, "0",
                     "Y" if disc > 0 else "N", disc)
                )
    # Made-up odd rows: unusable features or label, and a row outside the period.
    rows.append(("A1", "G1", "P1", "I9", "201510", "2015", "xx", 10.0, "N", None, "N", 0.0))
    rows.append(("A1", "G1", "P1", "I9", "201511", "2015", "11", None, "N", None, "N", 0.0))
    rows.append(("A1", "G1", "P1", "I9", "201512", "2015", "12", 10.0, "N", None, "N", None))
    rows.append(("A1", "G1", "P1", "I9", "201412", "2014", "12", 10.0, "N", None, "N", 0.0))
    df = spark.createDataFrame(rows, PROMO).repartition(2)
    prepared = forecast.prepare_forecast_input(df)
    train, test = forecast.split_by_time(forecast.usable_rows(prepared))
    return prepared, train.persist(), test.persist()


def test_split_labels_and_usable_rows(planted):
    prepared, train, test = planted
    assert prepared.where("yearweek < '201501'").count() == 0
    assert {r[0] for r in prepared.select("split").distinct().collect()} == {"train", "test"}
    assert train.where("yearweek > '201630'").count() == 0
    assert test.where("yearweek <= '201630'").count() == 0
    assert train.count() + test.count() == 2 * 52 * 3


def test_linear_recovers_planted_coefficients(spark, planted):
    _, train, test = planted
    model = forecast.fit_linear(train)
    coef = {r["term"]: r["value"] for r in forecast.linear_coefficients(model, spark).collect()}
    assert coef["intercept"] == pytest.approx(50, abs=1e-6)
    assert coef["week"] == pytest.approx(2, abs=1e-8)
    assert coef["pro_percent"] == pytest.approx(300, abs=1e-6)
    assert coef["holidaycode"] == pytest.approx(40, abs=1e-6)
    err = forecast.forecast_errors(forecast.score_forecast(model, test)).collect()[0]
    assert err["n_test"] == test.count() and err["rmse"] < 1e-6


def test_linear_matches_least_squares_on_noisy_labels(spark, planted):
    _, train, _ = planted
    noisy = train.withColumn("qty", F.col("qty") + F.sin(F.col("week") * 7.0) * 5)
    pdf = noisy.select("week", "pro_percent", "holidaycode", "qty").toPandas()
    x = np.column_stack([np.ones(len(pdf)), pdf.week, pdf.pro_percent, pdf.holidaycode])
    beta = np.linalg.lstsq(x, pdf.qty.to_numpy(), rcond=None)[0]
    lr = forecast.fit_linear(noisy).stages[-1]
    assert lr.intercept == pytest.approx(beta[0], rel=1e-8)
    assert list(lr.coefficients) == pytest.approx(list(beta[1:]), rel=1e-8)


def test_tree_and_forest_beat_the_mean(spark, planted):
    _, train, test = planted
    mean = train.agg(F.avg("qty")).collect()[0][0]
    baseline = test.agg(F.sqrt(F.avg((F.col("qty") - F.lit(mean)) ** 2))).collect()[0][0]
    for fit in (forecast.fit_decision_tree, forecast.fit_random_forest):
        scored = forecast.score_forecast(fit(train), test)
        rmse = forecast.forecast_errors(scored).collect()[0]["rmse"]
        assert rmse < baseline
    tree_scored = forecast.score_forecast(forecast.fit_decision_tree(train), test)
    assert tree_scored.select("prediction").distinct().count() <= 32


def test_errors_and_long_form(spark):
    scored = spark.createDataFrame(
        [("G", "P", "I", "201640", 10.0, 13.0), ("G", "P", "I", "201641", 20.0, 16.0)],
        "productgroup STRING, product STRING, item STRING, yearweek STRING, qty DOUBLE, prediction DOUBLE",
    )
    err = forecast.forecast_errors(scored).collect()[0]
    assert round(err["rmse"], 6) == 3.535534 and err["mae"] == 3.5
    long = forecast.stack_actual_forecast(scored).collect()
    assert len(long) == 4
    assert sorted((r["measure"], r["sales"]) for r in long) == [
        ("PREDICTION-QTY", 13.0), ("PREDICTION-QTY", 16.0), ("REAL-QTY", 10.0), ("REAL-QTY", 20.0)
    ]


def test_tree_rules_cover_every_leaf(spark, planted):
    _, train, test = planted
    model = forecast.fit_decision_tree(train)
    rules = forecast.tree_rules(model, spark).collect()
    assert 1 <= len(rules) <= 32
    assert all(r["depth"] <= 5 for r in rules)
    preds = {round(r[0], 6) for r in forecast.score_forecast(model, test).select("prediction").collect()}
    assert preds <= {round(r["prediction"], 6) for r in rules}
    assert any("week" in r["rule"] for r in rules)


def test_laws_on_item_sales_table(spark, data_root):
    import os

    from pyspark.sql import functions as F

    from seasonscope.plans import jobs

    tables = os.path.join(data_root, "sf0.01")
    rows = {r["model"]: r for r in jobs.forecast_model_comparison(spark, tables).collect()}
    assert set(rows) == {"decision_tree", "linear_regression", "random_forest"}
    assert all(r["rmse"] >= r["mae"] >= 0 for r in rows.values())
    usable = forecast.usable_rows(jobs.forecast_split(spark, tables))
    train, test = forecast.split_by_time(usable)
    mean = train.agg(F.avg("qty")).collect()[0][0]
    baseline = test.agg(F.sqrt(F.avg((F.col("qty") - F.lit(mean)) ** 2))).collect()[0][0]
    assert rows["decision_tree"]["rmse"] < baseline
    assert rows["random_forest"]["rmse"] < baseline
    long = jobs.demand_forecast_tree(spark, tables)
    assert long.count() == 2 * test.count()
    assert long.where("measure = 'PREDICTION-QTY'").select("sales").distinct().count() <= 32


def test_training_rows_are_dealt_out_in_bounded_parts(spark):
    train = spark.range(1000).coalesce(1).selectExpr("id", "double(id) AS qty")
    spread = forecast.spread_rows(train, ["qty"], task_rows=100)
    sizes = [r["count"] for r in spread.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 1000 and len(sizes) == 10 and max(sizes) < 150
    assert spread.agg(F.sum("qty")).first()[0] == 499500
