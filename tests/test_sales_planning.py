"""Hand-worked cases of the consolidation, forecast, promotion and profile jobs."""

import pytest

from seasonscope.operators.aggregates import ratio_to_mean
from seasonscope.plans import jobs, outlook, profiles, promotions, quality, seasonality
from seasonscope.schemas import ITEM_PRICES, PROMO_ITEM_SALES, WEEKLY_SALES

WEEKS = [f"{year}{week:02d}" for year in (2015, 2016, 2017) for week in range(1, 53)]


def sales_of(spark, rows):
    return spark.createDataFrame(rows, WEEKLY_SALES)


def as_rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


def test_weeks_merge_or_go_to_review(spark):
    rows = [
        ("a", "p", "201601", 5.0), ("a", "p", "201601", 5.0), ("a", "p", "201601", None),
        ("a", "p", "201602", None),
        ("a", "p", "201603", 1.0), ("a", "p", "201603", 2.0), ("a", "p", "201603", None),
        ("a", None, "201601", 1.0), ("a", "p", "201654", 1.0), ("a", "p", "201600", 1.0), ("a", "p", "201601\n", 1.0),
    ]
    clean, invalid, review = quality.consolidate_weeks(sales_of(spark, rows))
    assert as_rows(clean, "yearweek", "qty") == [("201601", 5.0), ("201602", None)]
    assert invalid.count() == 4
    assert as_rows(review, "yearweek", "qty") == [("201603", 1.0), ("201603", 2.0), ("201603", None)]


def test_constant_sales_forecast_themselves(spark):
    sales = sales_of(spark, [("a", None, w, 40.0) for w in WEEKS] + [("old", "p", w, 9.0) for w in WEEKS[:60]])
    index = seasonality.seasonality_moving_average(outlook.sales_until(sales, "201752"))
    made = outlook.seasonal_sales_forecast(sales, index).collect()
    assert sorted(r.yearweek for r in made) == [f"2018{w:02d}" for w in range(1, 53)]
    assert {(r.regionid, r.product, r.level, r.forecast) for r in made} == {("a", None, 40.0, 40.0)}


def test_backtest_measures_only_held_out_weeks(spark):
    rows = [("a", "p", w, 40.0 if w <= "201630" else 43.0) for w in WEEKS]
    sales = sales_of(spark, rows)
    index = seasonality.seasonality_moving_average(outlook.sales_until(sales, "201630"))
    (row,) = outlook.seasonal_forecast_backtest(sales, index).collect()
    assert (row.n_test, row.rmse, row.mae, row.flat_rmse, row.flat_mae) == (22, 3.0, 3.0, 3.0, 3.0)


def test_promotion_gain(spark):
    def row(item, qty, promotion, discount):
        return ("a", "g", "p", item, "201601", "2016", "01", qty, "N", "0", promotion, discount)

    rows = [row("i", 10.0, "Y", 0.2), row("i", 20.0, "Y", 20.0), row("i", 6.0, "y", 0.0), row("i", None, "Y", 0.1), row("j", 1.0, None, 0.0)]
    out = promotions.promotion_payoff(
        spark.createDataFrame(rows, PROMO_ITEM_SALES), spark.createDataFrame([("i", 5.0)], ITEM_PRICES)
    )
    i, j = sorted(out.collect())
    assert tuple(i) == ("i", 2, 1, 15.0, 6.0, 60.0, 30.0, 60.0)
    assert tuple(j) == ("j", 0, 1, None, 1.0, None, None, None)


def test_series_of_one_shape_share_a_group(spark):
    shapes = [[1.0] * 52, [2.0] * 26 + [0.5] * 26, [0.5] * 26 + [2.0] * 26, [0.1, 1.9] * 26]
    rows = [(f"r{k % 4}-{k}", "p", shapes[k % 4]) for k in range(40)]
    out = profiles.group_profiles(spark.createDataFrame(rows, "regionid string, product string, profile array<double>"))
    codes = {(r.regionid[:2], r.hclus) for r in out.collect()}
    assert len(codes) == 4 and {c for _, c in codes} == {"0", "1", "2", "3"}


def test_profile_ignores_the_sales_level(spark):
    rows = [("a", "p", "01", 10.0), ("a", "p", "02", 30.0), ("a", "p", "00", 999.0)]
    (row,) = profiles.year_profiles(spark.createDataFrame(rows, "regionid string, product string, week string, refined_qty double")).collect()
    assert row.profile == [0.5, 1.5] + [1.0] * 50


def test_short_series_stops_the_strict_job_before_writing(spark, tmp_path):
    sales = sales_of(spark, [("a", "p", w, 1.0) for w in WEEKS] + [("b", "p", "201601", 1.0)])
    with pytest.raises(ValueError, match="b, p has 1 rows"):
        jobs.seasonality_strict_of(spark, sales, str(tmp_path / "index"))
    assert not list(tmp_path.iterdir())
    assert jobs.seasonality_strict_of(spark, sales.where("regionid = 'a'"), str(tmp_path / "index")).count() == 52


def test_weeks_on_a_limit_are_not_clamped(spark):
    report = seasonality.band_clamp_report(sales_of(spark, [("a", "p", w, 7.0) for w in WEEKS])).first()
    assert (report.n_rows, report.n_clamped_down, report.n_clamped_up) == (156, 0, 0)


@pytest.mark.parametrize(
    "values, mean, ratios",
    [
        ([1.005], 1.01, [1.0]),
        ([1.0, 2.0, None], 1.5, [0.67, 1.33, None]),
        ([-1.0, 1.0], 0.0, [1.0, 1.0]),
        ([1e18, 1e18], 1e18, [1.0, 1.0]),
    ],
)
def test_means_and_ratios_are_decimal_exact(spark, values, mean, ratios):
    out = ratio_to_mean(sales_of(spark, [("a", "p", WEEKS[k], v) for k, v in enumerate(values)])).orderBy("yearweek").collect()
    assert {r.avg_qty for r in out} == {mean}
    assert [r.ratio for r in out] == ratios
