"""Small exact cases with values worked out by hand from the definitions."""

import math

import pytest
from pyspark.sql import functions as F

from seasonscope.functions import round_half_away, round_half_up, safe_ratio, series_key, key_part
from seasonscope.operators import aggregates as agg
from seasonscope.operators import cleaning, filters, series
from seasonscope.plans import seasonality as sz
from seasonscope.functions.numeric import round_mean_half_up
from seasonscope.functions.yearweek import is_six_digits

SALES = "regionid STRING, product STRING, yearweek STRING, qty DOUBLE"


def one_series(spark, values, start=201501, region="A01", product="P1"):
    rows = [(region, product, str(start + i), float(v) if v is not None else None) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, SALES)


def by_pos(df, col):
    return [r[col] for r in df.orderBy("pos").collect()]


WORKED = [100, 120, 0, 140, 160, 900, 130, 110, -5, 150, 170, 190, 120, 100, 80, 140, 160, 180, 200, 220]

# yearweek: (cleaned qty, ma, sd, refined, smoothing, seasonality)
WORKED_EXPECTED = {
    "201501": (100, 184.666667, 2.351182, 182.315485, 179.570491, 1.015286),
    "201502": (120, 181.2, 1.985829, 179.214171, 178.927868, 1.0016),
    "201503": (1, 180.181818, 3, 177.181818, 177, 1.001027),
    "201506": (900, 170.857143, 8, 178.857143, 169, 1.058326),
    "201509": (1, 163.058824, 4, 159.058824, 161, 0.987943),
    "201511": (170, 172.470588, 11, 170, 169, 1.005917),
    "201515": (80, 139.357143, 27, 112.357143, 147, 0.764334),
    "201520": (220, 154.444444, 1, 155.444444, 160, 0.971528),
}


def test_worked_refined_series(spark):
    df = one_series(spark, WORKED).unionByName(
        spark.createDataFrame([("A01", "P1", "201553", 999.0)], SALES)
    )
    rows = {r["yearweek"]: r for r in sz.refined_rows(df).collect()}
    assert len(rows) == 20 and "201553" not in rows
    for yw, expected in WORKED_EXPECTED.items():
        r = rows[yw]
        got = (r["qty"], r["movingvalue"], r["stdev_ma"], r["refined_qty"], r["smoothing"], r["seasonality"])
        for g, e in zip(got, expected):
            assert round(g, 6) == pytest.approx(e, abs=1e-6), (yw, got, expected)


def test_refined_band_law_and_constant_series(spark):
    rows = sz.refined_rows(one_series(spark, WORKED), rounding="none").collect()
    for r in rows:
        assert r["minvalue"] - 1e-9 <= r["refined_qty"] <= r["maxvalue"] + 1e-9
    constant = sz.refined_rows(one_series(spark, [37.0] * 30), rounding="none").collect()
    assert all(r["seasonality"] == pytest.approx(1.0) for r in constant)


def test_moving_averages(spark):
    df = one_series(spark, [1, 2, 4, 8, 16, 32])
    odd = series.moving_average(df, 3)
    assert [round(x, 6) for x in by_pos(odd, "ma")] == [2.333333, 4.666667, 9.333333, 18.666667]
    assert by_pos(odd, "pos") == [1, 2, 3, 4]
    even = series.moving_average_even(df, 4)
    assert by_pos(even, "pos") == [2, 3] and by_pos(even, "ma") == [5.625, 11.25]
    trend = series.centered_trend(series.series_position(df), 3)
    assert [round(x, 6) for x in by_pos(trend, "ma")] == [1.5, 2.333333, 4.666667, 9.333333, 18.666667, 24.0]
    with pytest.raises(ValueError):
        series.moving_average(df, 4)
    with pytest.raises(ValueError):
        series.moving_average_even(df, 2)


def test_short_series_rejected_or_dropped(spark):
    df = one_series(spark, list(range(1, 17)))
    assert sz.seasonality_moving_average(df).count() == 0
    with pytest.raises(Exception, match="fewer than 17"):
        sz.seasonality_moving_average(df, on_short="error").collect()


def test_ratio_to_trend_of_zeros_is_one(spark):
    df = series.ratio_to_trend(series.centered_trend(one_series(spark, [0] * 17), 17))
    assert {r["ratio"] for r in df.collect()} == {1.0}


def test_series_stats_and_rounded_mean(spark):
    df = one_series(spark, [2, 4, 4, 4, 5, 5, 7, 9])
    r = agg.series_stats(df).collect()[0]
    assert (r["size"], r["average"], round(r["stddev"], 6)) == (8, 5.0, 2.13809)
    single = agg.series_stats(one_series(spark, [3])).collect()[0]
    assert single["stddev"] is None
    assert agg.series_rounded_mean(one_series(spark, [-2, -3])).collect()[0]["avg_qty"] == -2


def test_ratios_to_means(spark):
    w2 = agg.ratio_to_rounded_mean(one_series(spark, [1, 2])).orderBy("yearweek").collect()
    assert [r["avg_qty"] for r in w2] == [2.0, 2.0] and [r["ratio"] for r in w2] == [0.5, 1.0]
    w3 = agg.ratio_to_mean(one_series(spark, [1, 2])).orderBy("yearweek").collect()
    assert [r["avg_qty"] for r in w3] == [1.5, 1.5] and [r["ratio"] for r in w3] == [0.67, 1.33]
    w2z = agg.ratio_to_rounded_mean(one_series(spark, [-1, 1])).collect()
    assert [r["ratio"] for r in w2z] == [None, None]
    w3z = agg.ratio_to_mean(one_series(spark, [-1, 1])).collect()
    assert [r["ratio"] for r in w3z] == [1.0, 1.0]


def test_ratio_to_rounded_mean_divides_first(spark):
    rows = agg.ratio_to_rounded_mean(one_series(spark, [57, 343])).collect()
    assert sorted((r["avg_qty"], r["ratio"]) for r in rows) == [(200.0, 0.28), (200.0, 1.72)]


def test_mean_of_coarse_and_fine_quantities(spark):
    # 0.01 is a whole hundredth; 0.00001 and 20,000,000 are added as decimals
    rows = agg.ratio_to_mean(one_series(spark, [0.01, 0.00001, 20_000_000.0, -7.25])).collect()
    assert {r["avg_qty"] for r in rows} == {4999998.19}
    assert sorted(r["ratio"] for r in rows) == [0.0, 0.0, 0.0, 4.0]


def test_decimal_ties_round_up(spark):
    # mean 1.005 exactly: rounds to 1.01 in decimal arithmetic
    r = agg.ratio_to_mean(one_series(spark, [1.00, 1.01])).collect()
    assert {x["avg_qty"] for x in r} == {1.01}


def test_value_cleaning(spark):
    df = spark.createDataFrame([(700000.0,), (700001.0,), (-5.0,), (None,)], "qty DOUBLE")
    assert [r[0] for r in cleaning.cap_values(df).collect()] == [700000.0, 700000.0, -5.0, None]
    twice = cleaning.cap_values(cleaning.cap_values(df))
    assert twice.collect() == cleaning.cap_values(df).collect()
    df = spark.createDataFrame([(-5.0,), (0.0,), (0.5,), (None,)], "qty DOUBLE")
    assert [r[0] for r in cleaning.replace_non_positive(df).collect()] == [1.0, 1.0, 0.5, None]
    prices = spark.createDataFrame([(1000.0,), (0.0,), (1200.0,), (None,)], "price DOUBLE")
    assert [r[1] for r in cleaning.apply_discount(prices).collect()] == [800.0, 0.0, 960.0, None]
    flags = spark.createDataFrame([("Y",), ("y",), ("N",), (" Y",), (None,)], "promotion STRING")
    coded = cleaning.encode_flags(flags, cols=("promotion",)).collect()
    assert [r["promotioncode"] for r in coded] == [1, 0, 0, 0, 0]
    uplift = spark.createDataFrame([(3.0,), (None,)], "qty DOUBLE")
    assert [r["qty_new"] for r in cleaning.apply_uplift(uplift).collect()] == [3.6, None]


def test_week_filters(spark):
    df = spark.createDataFrame(
        [(w,) for w in ["201500", "201552", "201553", "2015xx", None, " 201612", "20151", "201654"]],
        "yearweek STRING",
    )
    assert sorted(r[0] for r in filters.filter_valid_weeks(df).collect()) == ["201500", "201552"]
    assert sorted(r[0] for r in filters.exclude_week(df, 52).collect()) == ["201500", "201553", "201654"]
    assert sorted(r[0] for r in filters.filter_min_year(df, 2016).collect()) == ["201654"]


def test_rounding_rules_and_ratio(spark):
    df = spark.createDataFrame([(-2.5,), (2.5,), (-0.5,), (None,)], "x DOUBLE")
    up = [r[0] for r in df.select(round_half_up("x")).collect()]
    away = [r[0] for r in df.select(round_half_away("x", 0)).collect()]
    assert up == [-2.0, 3.0, 0.0, None] and away == [-3.0, 3.0, -1.0, None]
    pairs = spark.createDataFrame([(1.0, 0.0), (2.0, 4.0), (None, 0.0), (1.0, None)], "a DOUBLE, b DOUBLE")
    assert [r[0] for r in pairs.select(safe_ratio("a", "b")).collect()] == [1.0, 0.5, None, None]


def test_series_key_and_parts(spark):
    df = spark.createDataFrame([("A1", "OLD_P_0007"), ("A1", None)], "r STRING, p STRING")
    out = df.select(series_key("r", "p").alias("k")).select(
        "k", key_part("k", 0).alias("a"), key_part("k", 1).alias("b")
    ).collect()
    assert tuple(out[0]) == ("A1_OLD_P_0007", "A1", "OLD") and tuple(out[1]) == (None, None, None)


def test_results_independent_of_row_order_and_partitions(spark):
    df = one_series(spark, WORKED, region="A01").unionByName(one_series(spark, WORKED[::-1], region="A02"))
    a = sz.seasonality_refined(df, sort=False).orderBy("regionid", "week").collect()
    shuffled = df.repartition(7).orderBy(F.rand(seed=3))
    b = sz.seasonality_refined(shuffled, sort=False).orderBy("regionid", "week").collect()
    assert a == b
    assert not math.isnan(a[0]["seasonality"])


def test_short_series_rejected_in_blocks_too(spark):
    from seasonscope.operators.series_blocks import SeriesLayout

    long_and_short = one_series(spark, list(range(1, 40))).unionByName(
        one_series(spark, [5, 6, 7], product="P2")
    )
    split = SeriesLayout(hot_rows=10, block_rows=16, max_hot_series=1)
    assert sz.seasonality_moving_average(long_and_short, layout=split).where("product = 'P2'").count() == 0
    with pytest.raises(Exception, match="fewer than 17"):
        sz.seasonality_moving_average(long_and_short, on_short="error", layout=split).collect()


def test_conform_schema_matches_by_name(spark):
    # Columns arrive in another order and under an old name.
    df = spark.createDataFrame([("P1", "A1", "201501", 3)], "product STRING, regionid STRING, yearweek STRING, qty INT")
    out = cleaning.conform_schema(
        df, "regionid STRING, product STRING, yearweek STRING, volume DOUBLE", rename={"qty": "volume"}
    )
    assert out.columns == ["regionid", "product", "yearweek", "volume"]
    assert tuple(out.collect()[0]) == ("A1", "P1", "201501", 3.0)


def test_quantity_text_quarantine_keeps_original_text(spark):
    # Made-up extract rows covering each kind of quantity text.
    texts = ["12", " 45 ", "12.0", "-3", "1.234E3", "", None, "1,234", "n/a", "NA", "-", "?"]
    df = spark.createDataFrame([("A1", "PG01", "201501", t) for t in texts], "regionid STRING, productgroup STRING, yearweek STRING, qty STRING")
    typed, rejected = cleaning.split_quantity_text(df)
    assert sorted((r[0] is None, r[0]) for r in typed.select("qty").collect()) == sorted(
        (v is None, v) for v in [12.0, 45.0, 12.0, -3.0, 1234.0, None, None]
    )
    assert sorted(r[0] for r in rejected.select("qty").collect()) == sorted(["1,234", "n/a", "NA", "-", "?"])


def test_six_digits_reject_a_line_break(spark):
    df = spark.createDataFrame([("201612",), ("201612\n",)], "yearweek string")
    assert [r[0] for r in df.select(is_six_digits("yearweek")).collect()] == [True, False]


def test_rounded_mean_counts_very_large_values(spark):
    df = spark.createDataFrame([(1e18,), (2.0,)], "qty double")
    assert df.agg(round_mean_half_up("qty")).first()[0] == 500_000_000_000_000_000
