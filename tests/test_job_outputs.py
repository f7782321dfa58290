"""Jobs that write result tables: a rerun replaces the result completely, and
the export's delimited text folder refuses to overwrite."""

import os
import tempfile

import pytest

from seasonscope.plans import jobs


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.001")


def test_rerun_replaces_result_and_reports_short_series(spark, tables):
    out = os.path.join(tempfile.mkdtemp(prefix="jobs-out-"), "index")
    short = out + "-short"
    first = jobs.seasonality_moving_average(spark, tables, output=out, short_output=short).count()
    second = jobs.seasonality_moving_average(spark, tables, output=out, short_output=short)
    assert second.count() == first
    assert spark.read.parquet(short).count() == jobs.short_series_report(spark, tables).count()


def test_quarantine_and_uplift_tables(spark, tables):
    root = tempfile.mkdtemp(prefix="jobs-out-")
    q = jobs.invalid_yearweek_quarantine(spark, tables, output=os.path.join(root, "q"))
    assert q.count() == jobs.invalid_yearweek_quarantine(spark, tables).count()
    up = jobs.uplift_extract(spark, tables, output=os.path.join(root, "up"))
    assert up.columns == ["regionid", "product", "yearweek", "qty", "qty_new"]


def test_region_export_sinks(spark, tables):
    target = os.path.join(tempfile.mkdtemp(prefix="jobs-out-"), "export")
    rows = jobs.region_export(spark, tables, target)
    n = rows.count()
    assert spark.read.text(os.path.join(target, "text")).count() == n
    csv = spark.read.option("header", True).csv(os.path.join(target, "csv"))
    assert csv.count() == n and csv.columns == rows.columns
    with pytest.raises(Exception):
        jobs.region_export(spark, tables, target)


def test_forecast_errors_written(spark, tables):
    path = os.path.join(tempfile.mkdtemp(prefix="jobs-out-"), "errors")
    jobs.demand_forecast_tree(spark, tables, errors_output=path)
    e = spark.read.parquet(path).collect()[0]
    assert e["n_test"] > 0 and e["rmse"] >= e["mae"] >= 0


def test_command_line_writes_a_job_result(spark, tables):
    from seasonscope.__main__ import main

    out = os.path.join(tempfile.mkdtemp(prefix="jobs-out-"), "stats")
    assert main(["series_stats", tables, out]) == 0
    assert spark.read.parquet(out).count() == jobs.series_stats(spark, tables).count()
    assert main(["no_such_job", tables]) == 2
