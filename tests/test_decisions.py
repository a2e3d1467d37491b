"""Model choice, published totals, revenue and driver lifts on small made-up tables with known answers."""

import datetime as dt

from panelcast.operators import drivers, policies

SUNDAY = dt.date(2023, 1, 1)


def week(n):
    return SUNDAY + dt.timedelta(days=7 * n)


def test_published_forecasts_are_complete_and_add_up(spark):
    good, negative, gap = "A_1_1_TX_1", "A_2_1_TX_1", "odd"
    values = {(good, "Naive"): [1.0, 1.0], (good, "MA4"): [2.0, 2.0], (negative, "Naive"): [3.0, 3.0], (negative, "MA4"): [4.0, -1.0],
              (gap, "Naive"): [-1.0, 1.0], (gap, "MA4"): [None, 1.0]}
    forecasts = spark.createDataFrame([(s, week(i), m, v) for (s, m), vs in values.items() for i, v in enumerate(vs)], "unique_id string, ds date, model string, y_pred double")
    classes = spark.createDataFrame([(s, "Smooth") for s in (good, negative, gap)], "unique_id string, demand_class string")
    folds = spark.createDataFrame([(good, "MA4", 1.0, 10.0), (good, "Naive", 2.0, 10.0)], "unique_id string, model string, abs_error double, sum_actual double")
    ranking = policies.rank_models(folds, classes, ("Naive", "MA4", "SN52", "CrostonClassic"))
    assert [r.model for r in ranking.orderBy("rank").collect()] == ["MA4", "Naive", "CrostonClassic", "SN52"]
    rows = policies.with_group_totals(policies.choose_forecasts(forecasts, classes, ranking)).collect()
    chosen = {r.node: r.model for r in rows if r.level == "series"}
    assert chosen == {good: "MA4", negative: "Naive", gap: None}
    for level in ("series", "dept", "cat", "total"):
        assert sum(r.y_pred or 0 for r in rows if r.level == level and r.ds == week(0)) == 5.0


def test_untested_models_rank_last_with_naive_first(spark):
    classes = spark.createDataFrame([("a", "Lumpy")], "unique_id string, demand_class string")
    folds = spark.createDataFrame([], "unique_id string, model string, abs_error double, sum_actual double")
    ranking = policies.rank_models(folds, classes, ("MA4", "Naive", "SN52"))
    assert [r.model for r in ranking.orderBy("rank").collect()] == ["Naive", "MA4", "SN52"]


def test_picks_use_earlier_cutoffs_only_and_break_ties_by_name(spark):
    models, cuts = ["B", "C"], [week(0), week(1), week(2)]
    rows = [("a", cuts[0], 10.0, [1.0, -1.0]), ("a", cuts[1], 10.0, [5.0, 0.0]), ("a", cuts[2], 10.0, [0.0, 9.0]), ("b", cuts[2], 10.0, [2.0, 3.0])]
    errors = spark.createDataFrame([(*r, 0.0) for r in rows], "unique_id string, cutoff date, actual double, errors array<double>, median_error double")
    classes = spark.createDataFrame([("a", c, "Smooth") for c in cuts], "unique_id string, cutoff date, demand_class string")
    picks = policies.pick_models(errors, classes, models, cuts)
    found = {(r.policy, r.cutoff): r.model for r in picks.collect()}
    assert found == {(p, c): m for p in ("global", "class", "series") for c, m in ((cuts[1], "B"), (cuts[2], "C"))}
    result = {(r.policy, r.cutoff): r for r in policies.selection_policies(errors, classes, picks, models, anchor="B").collect()}
    # series b has neither a class nor earlier weeks, so it takes the pick made for all
    last = result["series", cuts[2]]
    assert (last.n_series, last.wmape, last.bias, last.fva) == (2, 0.6, 0.6, -0.5)


def test_a_day_is_compared_with_days_that_lack_its_driver(spark):
    days = [SUNDAY + dt.timedelta(days=i) for i in range(42)]
    events = {days[14]: ("Fair", "Fair"), days[21]: ("Fête", "Fair")}
    calendar = spark.createDataFrame([(d, 1, *events.get(d, (None, None)), 0, 0, int(d == days[3])) for d in days],
                                     "date date, wm_yr_wk int, event_name_1 string, event_name_2 string, snap_CA int, snap_TX int, snap_WI int")
    sales = {days[0]: 1.0, days[7]: 3.0, days[14]: 10.0, days[21]: 6.0, days[28]: None, days[3]: 5.0}
    daily = spark.createDataFrame([("A_1_1_WI_1", d, y) for d, y in sales.items()], "unique_id string, ds date, y double")
    prices = spark.createDataFrame([], "store_id string, item_id string, wm_yr_wk int, sell_price double")
    found = {(r.driver, r.event_name): (r.n, r.units, r.expected_units, r.lift) for r in drivers.demand_drivers(daily, calendar, prices).collect()}
    # the benefit day has no neighbour with sales
    assert found == {("event", "Fair"): (2, 16.0, 4.0, 3.0), ("event", "Fête"): (1, 6.0, 2.0, 2.0)}
