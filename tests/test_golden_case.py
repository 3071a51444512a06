"""The hand-worked marketplace: delivered filter, zero fills, competition and imputation."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from forkcast.operators import features, profiling, recommend, reports
from forkcast.operators.encoding import LabelDictionaries

from . import golden


@pytest.fixture(scope="module")
def frames(spark):
    return golden.tables(spark)


@pytest.fixture(scope="module")
def master(frames):
    restaurants, _, orders, reviews = frames
    return features.master_features(restaurants, orders, reviews).cache()


def test_master_matches_hand_worked_values(master):
    cols = [
        "avg_rating",
        "total_orders",
        "competition_density",
        "cuisine_popularity_score",
        "popularity_norm",
        "competition_norm",
        "demand_supply_gap",
        "avg_order_value",
        "city_encoded",
        "area_encoded",
        "cuisine_encoded",
        "type_encoded",
    ]
    got = {r["restaurant_id"]: tuple(r[c] for c in cols) for r in master.collect()}
    assert set(got) == set(golden.EXPECTED_MASTER)
    for rid, want in golden.EXPECTED_MASTER.items():
        assert got[rid] == pytest.approx(want), rid


def test_flags_become_integers_and_inactive_restaurants_compete(master):
    row = master.where("restaurant_id = 2").first()
    assert (row["has_online_ordering"], row["has_table_booking"], row["is_active"]) == (1, 1, 0)
    assert row["competition_density"] == 3


def test_order_facts_multiply_reviews_and_drop_unknown_restaurants(frames):
    restaurants, _, orders, reviews = frames
    facts = reports.order_facts(orders, restaurants, reviews)
    ids = sorted(r["order_id"] for r in facts.collect())
    assert ids == [101, 102, 103, 104, 105, 105]


def test_foreign_keys(frames):
    restaurants, diners, orders, reviews = frames
    got = {r["relation"]: (r["n_valid"], r["n_total"]) for r in profiling.foreign_key_check(diners, restaurants, orders, reviews).collect()}
    assert got == {"orders_customers": (5, 6), "orders_restaurants": (5, 6), "reviews_orders": (6, 7)}


def test_price_summary_interpolates_quartiles(frames):
    restaurants = frames[0]
    rows = profiling.describe_numeric({"restaurants": restaurants}).where("column_name = 'avg_price_for_two'").collect()
    r = rows[0]
    assert r["n"] == 6
    assert r["mean"] == pytest.approx(566.6666667)
    assert r["std"] == pytest.approx(216.0246899)
    assert (r["p25"], r["p50"], r["p75"]) == pytest.approx((425.0, 550.0, 675.0))


def test_rating_means_round_to_two_decimals(frames):
    r = profiling.rating_means(frames[3]).first()
    assert (r["food"], r["delivery"], r["overall"]) == (3.43, 2.86, 3.14)


def test_time_slots_keep_day_order_and_null_for_unused(frames):
    rows = reports.orders_by_time_slot(frames[2]).orderBy("position").collect()
    assert [(r["slot"], r["n"]) for r in rows] == [
        ("Breakfast", 1),
        ("Lunch", 1),
        ("Snacks", None),
        ("Dinner", 3),
        ("Late Night", None),
    ]


def test_monthly_orders_skip_empty_months(frames):
    got = {r["year_month"]: r["n"] for r in reports.monthly_orders(frames[2]).collect()}
    assert got == {"2021-01": 2, "2021-03": 3, "2021-04": 1}


def test_rating_by_cuisine_is_over_reviews(frames):
    restaurants, _, _, reviews = frames
    got = {r["cuisine_type"]: r["avg_rating"] for r in reports.avg_rating_by_cuisine(reviews, restaurants).collect()}
    assert got == pytest.approx({"Pizza": 4.0, "Chinese": 3.0})


def test_request_context_is_weighted_by_restaurant(spark, master):
    dicts = LabelDictionaries.fit(master)
    loc = spark.createDataFrame([(1, "Chinese", "Cafe", 500.0, "Yes", "yes")], "request_id long, cuisine_type string, restaurant_type string, avg_price_for_two double, online_ordering string, table_booking string")
    r = recommend.location_request_features(loc, master, dicts).first()
    assert (r["competition_density"], r["cuisine_popularity_score"], r["demand_supply_gap"], r["avg_order_value"]) == pytest.approx((2.5, 2.75, -0.0625, 325.0))
    assert (r["has_online_ordering"], r["has_table_booking"]) == (1, 0)
    cui = spark.createDataFrame([(1, "Delhi", "Alpha", 500.0)], "request_id long, city string, area string, budget double")
    r = recommend.cuisine_request_features(cui, master, dicts).first()
    assert (r["competition_density"], r["cuisine_popularity_score"], r["demand_supply_gap"], r["avg_order_value"]) == pytest.approx((2.5, 3.25, 0.0625, 200.0))


def test_context_falls_back_to_whole_table_means(spark, master):
    dicts = LabelDictionaries.fit(master)
    only_pizza_missing = master.where("cuisine_type <> 'Pizza'")
    loc = spark.createDataFrame([(7, "Pizza", "Cafe", 500.0, "No", None)], "request_id long, cuisine_type string, restaurant_type string, avg_price_for_two double, online_ordering string, table_booking string")
    r = recommend.location_request_features(loc, only_pizza_missing, dicts).first()
    means = only_pizza_missing.agg(F.avg("competition_density"), F.avg("avg_order_value")).first()
    assert (r["competition_density"], r["avg_order_value"]) == pytest.approx((means[0], means[1]))


def test_area_scorecard_tiers(master):
    got = {r["area"]: (r["area_city"], r["avg_rating"], r["competition"], r["gap"], r["tier"]) for r in recommend.area_scorecard(master).collect()}
    assert got["Alpha"] == ("Pune", pytest.approx(2.625), 2, pytest.approx(0.0625), "Moderate Opportunity")
    assert got["Beta"] == ("Delhi", pytest.approx(2.0), 1, pytest.approx(0.5), "Strong Opportunity")
    assert got["Gamma"] == ("Delhi", pytest.approx(0.0), 1, pytest.approx(0.0), "High Competition")


def test_market_scorecard_covers_empty_markets(spark, master):
    dicts = LabelDictionaries.fit(master)
    dishes = spark.createDataFrame([("Pizza", "Margherita")], "cuisine_type string, dishes string")
    cards = {(r["area"], r["cuisine_type"]): r for r in recommend.market_scorecard(master, dicts, dishes).collect()}
    assert len(cards) == 3 * 3
    beta_pizza = cards[("Beta", "Pizza")]
    assert (beta_pizza["competition"], beta_pizza["gap"], beta_pizza["tier"], beta_pizza["dishes"]) == (0, 0.0, "Saturated Market", "Margherita")
    assert cards[("Alpha", "Thai")]["dishes"] == "Various dishes"


def test_area_quick_stats(master):
    r = recommend.area_quick_stats(master).where("area = 'Alpha'").first()
    assert (r["n_restaurants"], r["avg_rating"], r["avg_order_value"], r["total_orders"]) == (4, 2.625, 200.0, 3)
    assert (r["rating_text"], r["value_text"], r["orders_text"]) == ("2.6", "₹200", "3")


def test_master_does_not_depend_on_partitioning(spark, sf0001):
    from forkcast.sources.tables import read_table

    r, o, v = (read_table(spark, sf0001, t) for t in ("restaurants", "food_orders", "reviews"))
    a = features.master_features(r, o, v)
    b = features.master_features(r.repartition(5), o.repartition(7, "order_date"), v.repartition(3))
    rows_a = sorted(tuple(r) for r in a.collect())
    rows_b = sorted(tuple(r) for r in b.collect())
    assert len(rows_a) == len(rows_b)
    for x, y in zip(rows_a, rows_b):
        # sums may be added in another order, so doubles agree to rounding only
        assert [v for v in x if not isinstance(v, float)] == [v for v in y if not isinstance(v, float)]
        assert [v for v in x if isinstance(v, float)] == pytest.approx([v for v in y if isinstance(v, float)], rel=1e-12, abs=1e-12)
