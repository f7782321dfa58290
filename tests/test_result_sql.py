"""Every job with result SQL returns the same rows as that SQL, on the
smallest table folder and on the folder of odd rows (NULLs, repeated rows,
repeated keys)."""

import os

import pytest

from seasonscope.plans import jobs
from seasonscope.plans.result_sql import all_result_sql
from tests.compare import assert_same_rows, duck_rows
from tests.conftest import duck_views

RESULT_SQL = all_result_sql()
# Averages rounded to 6 digits are computed exactly on both sides.
ROUNDED = {"seasonality_refined", "seasonality_refined_unrounded"}
# Least squares solved by different but exact methods.
LINEAR = {"linear_model_coefficients", "linear_forecast_errors", "demand_forecast_linear"}
ORDERED = {"seasonality_refined", "top_item_weeks"}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def duck(folder):
    return duck_views(folder)


@pytest.mark.parametrize("name", sorted(RESULT_SQL))
def test_job_matches_result_sql(spark, folder, duck, name):
    result = getattr(jobs, name)(spark, folder)
    cols, expected = duck_rows(duck, RESULT_SQL[name])
    assert result.columns == cols
    tol = {"rel": 1e-9, "abs_": 1e-9}
    if name in ROUNDED:
        tol = {"rel": 0, "abs_": 1e-12}
    if name in LINEAR:
        tol = {"rel": 1e-6, "abs_": 1e-6}
    assert_same_rows(result.collect(), expected, ordered=name in ORDERED, **tol)
