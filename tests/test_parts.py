"""Sales are aggregated and sorted in parts whose size does not follow the table."""

import re

import pytest
from pyspark.sql import functions as F

from seasonscope.operators import parts
from seasonscope.plans import jobs, quality
from tests.compare import assert_same_rows
from tests.test_plans import plan_text


@pytest.fixture
def sales(spark, monkeypatch):
    """60 made-up series of 150 weeks; results are left as plans."""
    monkeypatch.setattr(jobs, "_result", lambda spark, df, output, label: df)
    monkeypatch.setattr(jobs, "write_table", lambda *args: None)
    monkeypatch.setattr(jobs, "write_and_reload", lambda spark, df, *args: df)
    at = F.floor(F.col("id") / 60)
    week = F.concat((2014 + F.floor(at / 52)).cast("string"), F.lpad((at % 52 + 1).cast("string"), 2, "0"))
    rows = spark.range(9000).select(
        F.concat(F.lit("A"), F.col("id") % 6).alias("regionid"),
        F.concat(F.lit("P"), F.col("id") % 60).alias("product"),
        week.alias("yearweek"),
        (F.col("id") * 37 % 1000).cast("double").alias("qty"),
    )
    monkeypatch.setattr(jobs, "_sales", lambda spark, tables: rows)
    return rows


def check_parts(monkeypatch, job, count=18):
    """``job`` gives the same rows when its sales are dealt out, in ``count`` parts by series."""
    whole = job().collect()
    monkeypatch.setattr(parts, "PART_ROWS", 500)
    dealt = job()
    assert re.search(rf"hashpartitioning\(regionid#\d+, product#\d+, {count}\), REPARTITION_BY_NUM", plan_text(dealt))
    assert whole
    assert_same_rows(dealt.collect(), whole)


def test_part_counts():
    assert [parts.part_count(n) for n in (0, 10**6, 10**6 + 1, 10**8)] == [1, 1, 16, 100]
    assert [parts.part_count(n) for n in (5 * 10**8, 4 * 10**9)] == [200, 1000]


def test_refined_index(spark, monkeypatch, sales):
    check_parts(monkeypatch, lambda: jobs.seasonality_refined(spark, ""))


def test_unrounded_index(spark, monkeypatch, sales):
    check_parts(monkeypatch, lambda: jobs.seasonality_refined_unrounded(spark, ""))


def test_forecast_backtest(spark, monkeypatch, sales):
    check_parts(monkeypatch, lambda: jobs.seasonal_forecast_backtest(spark, ""))


def test_strict_index(spark, monkeypatch, sales):
    check_parts(monkeypatch, lambda: jobs.seasonality_strict(spark, ""))


def test_filled_weeks(spark, monkeypatch, sales):
    check_parts(monkeypatch, lambda: jobs.fill_missing_weeks(spark, ""))


def test_consolidated_weeks(spark, monkeypatch, sales):
    check_parts(monkeypatch, lambda: jobs.sales_week_consolidation(spark, ""))


def test_conflicting_weeks(spark, monkeypatch, sales):
    """Rows of weeks with several quantities are found in the same parts; made-up store B has some."""
    twice = sales.where("regionid = 'A0'").withColumn("regionid", F.lit("B"))
    more = sales.union(twice).union(twice.withColumn("qty", F.col("qty") + 1))
    check_parts(monkeypatch, lambda: quality.consolidate_weeks(more)[2], 24)
    # A join would shuffle and sort the sales once more, in parts of any size.
    assert "Join" not in plan_text(quality.consolidate_weeks(more)[2])


def test_week_profile(spark, monkeypatch, sales):
    check_parts(monkeypatch, lambda: jobs.week_profile(spark, ""))
