"""Jobs whose results SQL cannot state, against plain versions and known laws."""

import itertools
import math
import random
import statistics

import numpy as np
import pandas as pd
import pytest

from seasonscope.operators import id_repair
from seasonscope.operators.medians import group_medians
from seasonscope.plans import discounts, evenly_spaced, hierarchy, level_shifts, refresh, seasonality, sql_reports
from seasonscope.schemas import PROMO_ITEM_SALES, WEEKLY_SALES

WEEKS = [f"{year}{week:02d}" for year in (2015, 2016, 2017) for week in range(1, 53)]


def sales_of(spark, rows):
    return spark.createDataFrame(rows, WEEKLY_SALES)


def promo_of(spark, rows):
    """Rows ``(store, group, item, yearweek, qty, discount)``."""
    full = [(r, g, "p", i, w, w[:4], w[4:], q, "N", "0", "N", d) for r, g, i, w, q, d in rows]
    return spark.createDataFrame(full, PROMO_ITEM_SALES)


# Level shifts


def cheapest_cuts(values, shortest):
    """All sets of cuts, tried one by one."""
    n = len(values)
    step = statistics.median(abs(a - b) for a, b in itertools.pairwise(values))
    options = []
    for k in range(n // shortest):
        for cuts in itertools.combinations(range(1, n), k):
            runs = [values[a:b] for a, b in itertools.pairwise((0, *cuts, n))]
            if min(map(len, runs)) >= shortest:
                cost = sum(abs(x - statistics.median(run)) for run in runs for x in run)
                options.append((round(cost + k * 3 * math.log(n) * step, 9), k, cuts))
    return list(min(options)[2])


def test_cuts_equal_those_of_a_full_search():
    rng = random.Random(3)
    found = 0
    for _ in range(150):
        n = rng.randint(6, 15)
        jump = rng.choice([0, 5, 40])
        values = [rng.choice([1, 2, 2.5, 3]) + jump * (i >= n // 2) for i in range(n)]
        cuts = level_shifts.best_cuts(np.array(values, float), shortest=3)
        assert cuts == cheapest_cuts(values, 3)
        found += bool(cuts)
    assert found > 20


def test_cuts_of_many_series_equal_those_of_each():
    rng = np.random.default_rng(4)
    values = np.round(rng.gamma(3, 3, (25, 40)), 1)
    values[5:, 20:] += 15
    together = level_shifts.best_cuts_of_each(values, shortest=9)
    assert together == [cheapest_cuts(own.tolist(), 9) for own in values]
    assert sum(map(bool, together)) > 10


def test_level_shift_is_dated_and_constant_sales_have_none(spark):
    rows = [("a", None, w, 10.0 if w < "201627" else 30.0) for w in WEEKS] + [("b", "p", w, 4.0) for w in WEEKS]
    index = spark.createDataFrame(
        [(r, p, f"{w:02d}", 2.0) for r, p in (("a", None), ("b", "p")) for w in range(1, 53)],
        "regionid string, product string, week string, avg_ratio double",
    )
    (row,) = level_shifts.level_shifts(level_shifts.deseasonalised(sales_of(spark, rows), index)).collect()
    assert tuple(row) == ("a", None, "201627", 5.0, 15.0)


# Evenly spaced series


def test_gap_across_a_long_year_is_interpolated(spark):
    rows = [("a", "p", "201552", 10.0), ("a", "p", "201602", 40.0), ("a", "p", "201653", 9.0), ("a", "q", "201601", None)]
    filled = evenly_spaced.fill_missing_weeks(sales_of(spark, rows)).orderBy("yearweek")
    assert [tuple(r)[2:] for r in filled.collect()] == [
        ("201552", 10.0, False), ("201553", 20.0, True), ("201601", 30.0, True), ("201602", 40.0, False),
    ]
    again = evenly_spaced.fill_missing_weeks(filled.drop("filled"))
    assert again.where("filled").count() == 0 and again.count() == 4


def smoothed(y):
    level = sum(y[:52]) / 52
    trend = (sum(y[52:104]) / 52 - level) / 52
    season = [v - level for v in y[:52]]
    for t in range(52, len(y)):
        new = 0.1 * (y[t] - season[t - 52]) + 0.9 * (level + trend)
        trend = 0.01 * (new - level) + 0.99 * trend
        season.append(0.3 * (y[t] - new) + 0.7 * season[t - 52])
        level = new
    return [level + h * trend + season[len(y) - 53 + h] for h in range(1, 53)]


def test_smoothing_equals_the_plain_loop(spark):
    rng = random.Random(5)
    values = [50 + w / 3 + 10 * math.sin(w / 8) + rng.random() for w in range(130)]
    rows = [("a", "p", w, v) for w, v in zip(WEEKS, values)] + [("a", "p", "201553", 1e5), ("b", "p", "201501", 1.0)]
    made = evenly_spaced.trend_season_forecast(sales_of(spark, rows)).orderBy("yearweek").collect()
    assert [r.yearweek for r in made] == [f"2017{w}" for w in range(27, 53)] + [f"2018{w:02d}" for w in range(1, 27)]
    assert [r.forecast for r in made] == pytest.approx(smoothed(values))


def test_series_of_any_length_are_smoothed_side_by_side():
    rng = np.random.default_rng(5)
    series = [rng.normal(50 + k, 9, 104 + 17 * k) for k in range(5)]
    fits = evenly_spaced.smooth_weeks(pd.Series(series), 0.1, 0.01, 0.3)
    for own, fit in zip(series, fits.itertuples()):
        level = own[:52].mean()
        trend, season = (own[52:104].mean() - level) / 52, list(own[:52] - level)
        for t in range(52, len(own)):
            before, level = level, 0.1 * (own[t] - season[t - 52]) + 0.9 * (level + trend)
            trend = 0.01 * (level - before) + 0.99 * trend
            season.append(0.3 * (own[t] - level) + 0.7 * season[t - 52])
        assert [fit.level, fit.trend, *fit.season] == pytest.approx([level, trend, *season[-52:]])


# Medians and borrowed seasonality


def test_medians_of_groups(spark):
    rng = random.Random(7)
    rows = [(g, rng.choice([None, rng.gauss(1, 0.3), 1.0, 1e9])) for g in ("a", "b", None, "c") for _ in range(rng.randint(1, 60))]
    rows += [("two", 1.0), ("two", 2.0), ("none", None)]
    got = {r.g: (r.median, r.n) for r in group_medians(spark.createDataFrame(rows, "g string, v double"), ["g"], "v").collect()}
    values = {g: [v for own, v in rows if own == g and v is not None] for g, _ in rows}
    assert got == {g: (pytest.approx(statistics.median(v)), len(v)) for g, v in values.items() if v}


# Forecasts that add up


def test_reconciled_numbers_are_the_closest_that_add_up(spark):
    rng = np.random.default_rng(11)
    items = [("a", "g", "i"), ("a", "g", "j"), ("a", "h", "i"), ("b", "g", "k"), ("b", "g", "l"), ("b", "g", "m")]
    nodes = [("total", None, None, None)] + [("store", r, None, None) for r in "ab"]
    nodes += [("group", *x, None) for x in sorted({(r, g) for r, g, _ in items})] + [("item", *x) for x in items]
    base = rng.normal(10, 5, len(nodes))
    covers = np.array([[all(a is None or a == b for a, b in zip(node[1:], item)) for item in items] for node in nodes], float)
    expected = covers @ np.linalg.lstsq(covers, base, rcond=None)[0]
    table = spark.createDataFrame(
        [(*node, "201631", float(b)) for node, b in zip(nodes, base)],
        "kind string, regionid string, productgroup string, item string, yearweek string, base double",
    )
    rows = hierarchy.share_differences(hierarchy.fit_subtrees(table)).collect()
    got = {tuple(r)[:4]: r.forecast for r in rows}
    assert got == {node: pytest.approx(x) for node, x in zip(nodes, expected)}


def test_node_sales_add_up_and_keep_unknown_ones(spark):
    rows = [("a", "g", "i", "201601", 2.0, 0.0), ("a", "g", "i", "201601", 2.0, 0.0), ("a", "g", "j", "201601", None, 0.0),
            ("b", "g", "k", "201602", None, 0.0), ("b", "g", "k", "201640", 5.0, 0.0)]
    got = {tuple(r)[:5]: r.qty for r in hierarchy.node_sales(promo_of(spark, rows), "201630").collect()}
    assert got[("total", None, None, None, "201601")] == got[("group", "a", "g", None, "201601")] == 4.0
    assert got[("item", "a", "g", "j", "201601")] is None and got[("total", None, None, None, "201602")] is None
    assert len(got) == 3 + 2 + 2 + 2


# Refresh of a stored index


def test_deliveries_in_parts_or_again_give_the_same_index(spark, tmp_path):
    rng = random.Random(2)
    rows = [(r, "p", w, float(rng.randint(1, 99))) for r in "abc" for w in WEEKS]
    known = [x for x in rows if x[0] == "a" or x[2] < "201501" or (x[0] == "b" and x[2] < "201701")]
    first = [x for x in rows if x[0] == "b" and "201701" <= x[2] < "201720"]
    second = [x for x in rows if x not in known and x not in first]
    folder = str(tmp_path / "index")
    old = sales_of(spark, known)
    refresh.start_index(folder, old)
    refresh.add_delivery(spark, folder, 1, sales_of(spark, first), old)
    refresh.add_delivery(spark, folder, 1, sales_of(spark, first), old)
    refresh.add_delivery(spark, folder, 2, sales_of(spark, second), old)
    refresh.add_delivery(spark, folder, 3, sales_of(spark, []), old)
    got = refresh.current_index(spark, folder).collect()
    expected = seasonality.seasonality_moving_average(sales_of(spark, rows)).collect()
    assert {tuple(r)[:3]: pytest.approx(tuple(r)[3:6]) for r in expected} == {tuple(r)[:3]: tuple(r)[3:6] for r in got}
    assert {(r.regionid, r.delivery) for r in got} == {("a", 0), ("b", 2), ("c", 2)}


# Product ids


def test_mistyped_ids(spark):
    listed = ["P000123", "P000124", "OLD_P_0001", "가나다라", None, "x"]
    used = ["P000123", "p000123", "P00123", "OLD-P_001", "가다라", "Q999999", "", None, "y" * 3000, "P000124 "]
    matches = id_repair.match_ids(
        spark.createDataFrame([(x,) for x in used * 2], "id string"), spark.createDataFrame([(x,) for x in listed * 2], "id string")
    )
    assert {r.id: (r.match, r.status) for r in matches.collect()} == {
        "P000123": ("P000123", "known"),
        "p000123": ("P000123", "repaired"),
        "P00123": ("P000123", "repaired"),
        "OLD-P_001": ("OLD_P_0001", "repaired"),
        "가다라": ("가나다라", "repaired"),
        "Q999999": (None, "unknown"),
        "": ("x", "repaired"),
        "y" * 3000: (None, "unknown"),
        "P000124 ": ("P000124", "repaired"),
    }
    rows = id_repair.apply_matches(sales_of(spark, [("a", "p000123", "201601", 1.0), ("a", None, "201601", 2.0)]), "product", matches)
    assert sorted((r.product or "", r.product_sold or "", r.status) for r in rows.collect()) == [("", "", "unknown"), ("P000123", "p000123", "repaired")]


# Response to discounts


def test_discount_response_equals_a_fit_with_all_effects(spark):
    rng = random.Random(13)
    rows = []
    for item in range(9):
        for week in rng.sample(WEEKS[:30], 20):
            discount = rng.choice([0.0, 0.1, 0.2, 25.0])
            share = discount / 100 if discount > 1 else discount
            rows.append(("a", "g", f"i{item}", week, math.exp(item + 2 * share + rng.gauss(0, 0.2)), discount))
    rows += rows[:5] + [("a", "g", "i1", "201501", -1.0, 0.1), ("a", "g", "i1", "201501", 5.0, None)]
    rows += [("a", "flat", "i", w, 5.0, 0.1) for w in WEEKS[:5]]
    used = [r for r in rows if r[1] == "g" and r[4] > 0 and r[5] is not None]
    items, weeks = sorted({r[2] for r in used}), sorted({r[3] for r in used})
    design = np.array([[r[5] / 100 if r[5] > 1 else r[5], *(r[2] == i for i in items), *(r[3] == w for w in weeks)] for r in used], float)
    slope = np.linalg.lstsq(design, np.log([r[4] for r in used]), rcond=None)[0][0]
    got = {r.productgroup: r for r in discounts.discount_response(promo_of(spark, rows)).collect()}
    assert got["g"].n_rows == len(used)
    assert got["g"].response == pytest.approx(slope) and got["g"].uplift == pytest.approx(math.exp(slope / 10) - 1)
    assert (got["flat"].n_rows, got["flat"].response, got["flat"].uplift) == (5, None, None)


def test_items_divided_between_batches_count_once(spark):
    rng = random.Random(14)
    rows = [
        ("a", g, i, w, math.exp(rng.gauss(3, 1)), rng.choice([0.0, 0.1, 0.3]))
        for g in ("g", "h") for i in ("i1", "i2", "i3") for w in WEEKS[:20]
    ]
    cells = discounts._item_weeks(promo_of(spark, rows)).orderBy("productgroup", "item").toPandas()
    assert len(cells) == len(rows)  # a row never grows with its item
    (g, h), pieces = discounts._add_up([cells]), [cells[k : k + 7] for k in range(0, len(cells), 7)]
    for whole, cut in zip((g, h), discounts._add_up(pieces), strict=True):
        a, b = discounts._solve(whole), discounts._solve(cut)
        assert a.loc[0, "productgroup"] == b.loc[0, "productgroup"] and b.loc[0, "n_rows"] == 60
        assert b.loc[0, "response"] == pytest.approx(a.loc[0, "response"])


# SQL over the named tables


def test_any_query_over_the_named_tables(spark):
    sales = sales_of(spark, [("a", "p", "201601", 1.0), ("b", "p", "201601", 2.0)])
    stores = spark.createDataFrame([("a", "North")], "regionid string, regionname string")
    query = "SELECT regionname, qty FROM SELLOUTTABLE JOIN msttable USING (regionid)"
    assert [tuple(r) for r in sql_reports.sales_sql_report(spark, sales, stores, query).collect()] == [("North", 1.0)]
