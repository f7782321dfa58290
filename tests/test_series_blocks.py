"""Block evaluation of long series gives exactly the rows of the plain
series window: forced tiny blocks split every series, so halos, runs of
identical rows crossing block edges and NULL keys are all exercised."""

import os

import pytest
from pyspark.sql import functions as F

from seasonscope.operators import series
from seasonscope.operators.series_blocks import SeriesLayout, block_positions, evaluate_series
from seasonscope.plans import seasonality as sz
from seasonscope.sources.tables import read_table
from tests.compare import assert_same_rows
from tests.test_plans import plan_text

# Every series with more than 3 rows is split into blocks of 16 positions.
SPLIT_SOME = SeriesLayout(hot_rows=3, block_rows=16, max_hot_series=1_000_000)
# More hot series than allowed: every series goes through blocks.
SPLIT_ALL = SeriesLayout(hot_rows=3, block_rows=16, max_hot_series=2)


@pytest.fixture(scope="module")
def sales(spark, data_root):
    df = read_table(spark, os.path.join(data_root, "odd"), "weekly_sales")
    # Keep the test small but with every kind of odd row: a few stores, all
    # their products (NULL and lower-case ids included), plus extra copies.
    some = df.where(F.col("regionid").isin("A0000000", "A0000001", "a0000001") | F.col("product").isNull())
    copies = some.where(F.col("yearweek") == "201620").limit(3)
    for _ in range(3):
        some = some.unionByName(copies)
    return some.persist()


def test_positions_cover_each_row_once(spark, sales):
    spans = block_positions(sales, series.DEFAULT, 2, 16)
    own = spans.where("__own")
    plain = series.positioned(sales, series.DEFAULT)
    cols = ["regionid", "product", "yearweek", "qty", "pos", "__series_rows"]
    assert_same_rows(own.select(*cols).collect(), plain.select(*cols).collect())


@pytest.mark.parametrize("layout", [SPLIT_SOME, SPLIT_ALL], ids=["some", "all"])
def test_moving_average_index_same_in_blocks(spark, sales, layout):
    plain = sz.seasonality_moving_average(sales)
    split = sz.seasonality_moving_average(sales, layout=layout)
    assert_same_rows(split.collect(), plain.collect())


@pytest.mark.parametrize("layout", [SPLIT_SOME, SPLIT_ALL], ids=["some", "all"])
def test_refined_rows_same_in_blocks(spark, sales, layout):
    cols = ["regionid", "product", "yearweek", "pos", *series.REFINED_MEASURES]
    plain = sz.refined_rows(sales).select(*cols)
    split = sz.refined_rows(sales, layout=layout).select(*cols)
    assert_same_rows(split.collect(), plain.collect())


def test_full_window_moving_average_same_in_blocks(spark, sales):
    def build(rows, spec):
        return series.moving_average(rows, 5, spec)

    cols = ["regionid", "product", "pos", "yearweek", "qty", "ma"]
    plain = evaluate_series(sales, series.DEFAULT, build, 2).select(*cols)
    split = evaluate_series(sales, series.DEFAULT, build, 2, SPLIT_ALL).select(*cols)
    assert_same_rows(split.collect(), plain.collect())


def test_hot_series_setting_turns_the_check_off(spark, sales):
    spark.conf.set("seasonscope.series.hotRows", "0")
    try:
        plain = sz.seasonality_moving_average(sales, layout=SPLIT_ALL)
        assert "__block" not in plan_text(plain)
    finally:
        spark.conf.unset("seasonscope.series.hotRows")


def test_session_settings_drive_block_evaluation(spark, sales):
    plain = sz.seasonality_moving_average(sales)
    spark.conf.set("seasonscope.series.hotRows", "3")
    spark.conf.set("seasonscope.series.blockRows", "16")
    try:
        split = sz.seasonality_moving_average(sales)
        assert "__block" in plan_text(split)
        assert_same_rows(split.collect(), plain.collect())
    finally:
        spark.conf.unset("seasonscope.series.hotRows")
        spark.conf.unset("seasonscope.series.blockRows")
