"""Physical plans: native expressions only, one shuffle for the flagship
window job, and filters pushed into the Parquet scan."""

import contextlib
import io
import os

import pytest

from seasonscope.plans import jobs, seasonality
from seasonscope.sources.tables import read_table


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def count_nodes(plan: str, node: str) -> int:
    return sum(1 for line in plan.splitlines() if line.startswith("(") and f") {node}" in line)


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(autouse=True)
def unwritten(monkeypatch):
    """Jobs return the plan of their result instead of the stored table."""
    monkeypatch.setattr(jobs, "_result", lambda spark, df, output, label: df)


JOBS = [
    "seasonality_moving_average",
    "seasonality_refined",
    "seasonality_mean",
    "seasonality_rounded_mean",
    "smooth_refined",
    "attach_series_stats",
    "ratio_to_mean",
    "duplicate_series_weeks",
    "forecast_split",
    "top_item_weeks",
    "cleaning_audit",
]


@pytest.mark.parametrize("name", JOBS)
def test_no_python_evaluation(spark, small, name):
    plan = plan_text(getattr(jobs, name)(spark, small))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_flagship_shuffles_once(spark, small):
    plan = plan_text(jobs.seasonality_moving_average(spark, small))
    assert count_nodes(plan, "Exchange") == 1
    assert count_nodes(plan, "Sort") == 1
    assert count_nodes(plan, "Window") == 1


def test_refined_chain_shares_the_series_shuffle(spark, small):
    plan = plan_text(seasonality.seasonality_refined(read_table(spark, small, "weekly_sales")))
    # one exchange for the series windows; the small weekly result is then
    # shuffled once more so the final sort samples it without rerunning windows
    assert count_nodes(plan, "Exchange") == 3
    assert count_nodes(plan, "Window") == 3


def test_filters_reach_the_scan(spark, small):
    plan = plan_text(jobs.filter_slice(spark, small))
    assert "PushedFilters: [IsNotNull(regionid), EqualTo(regionid,A0000003)" in plan
    plan = plan_text(jobs.filter_min_year(spark, small))
    assert "GreaterThanOrEqual(yearweek,201500)" in plan


def test_scan_reads_only_needed_columns(spark, small):
    plan = plan_text(jobs.apply_discount(spark, small))
    assert "ReadSchema: struct<item:string,price:double>" in plan
    plan = plan_text(jobs.encode_flags(spark, small))
    assert "ReadSchema: struct<item:string,yearweek:string,holiday:string,promotion:string>" in plan


def test_series_levels_need_no_sorted_aggregate(spark, small):
    plan = plan_text(jobs.seasonal_sales_forecast(spark, small))
    assert count_nodes(plan, "HashAggregate") > 0 and count_nodes(plan, "SortAggregate") == 0
