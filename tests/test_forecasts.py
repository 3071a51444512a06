"""Order forecasts, expected orders of new sites, and the audit of recommendations."""

from __future__ import annotations

import statistics
from collections import Counter, defaultdict

import pytest

from forkcast.operators import forecast
from forkcast.operators.features import market_competition
from forkcast.plans import forecasts, serving, training
from forkcast.sources.output import latest_published
from forkcast.sources.tables import read_table


def test_market_forecast_against_counts(spark, odd):
    orders, restaurants = read_table(spark, odd, "food_orders").collect(), read_table(spark, odd, "restaurants").collect()
    homes = defaultdict(set)
    for r in restaurants:
        if r["area"] is not None and r["cuisine_type"] is not None:
            homes[r["restaurant_id"]].add((r["area"], r["cuisine_type"]))
    counts = Counter((*home, o["order_date"][:7]) for o in orders if o["order_status"] == "Delivered" and o["order_date"] for home in homes[o["restaurant_id"]])
    rows = forecasts.run_forecast_market_orders(spark, odd).collect()
    expected = {(*home, month) for found in homes.values() for home in found for month in ("2023-10", "2023-11", "2023-12")}
    assert len(rows) == len(expected) and {(r["area"], r["cuisine_type"], r["year_month"]) for r in rows} == expected
    for r in rows:
        market, month = (r["area"], r["cuisine_type"]), r["year_month"]
        assert r["actual_orders"] == counts[*market, month]
        assert r["baseline_orders"] == counts[*market, month.replace("2023", "2022")]
        assert r["predicted_orders"] >= 0
    missed = {name: sum(abs(r[name] - r["actual_orders"]) for r in rows) for name in ("predicted_orders", "baseline_orders")}
    assert missed["predicted_orders"] <= missed["baseline_orders"]
    coming = latest_published(spark, forecasts.output_dir(spark, odd, "order_forecast"))
    assert {r["year_month"]: r["count"] for r in coming.groupBy("year_month").count().collect()} == dict.fromkeys(("2024-01", "2024-02", "2024-03"), len(expected) // 3)


def test_forecast_follows_season_growth_and_share(spark):
    first = forecast.month_number("2023-10")
    # Twice as many orders as a year earlier; each October has three times those of other months.
    months = [(area, "Thai", first - back, n * (1 if back > 12 else 2) * (3 if back % 12 == 0 else 1)) for back in range(1, 25) for area, n in (("A", 100), ("B", 300))]
    schema = "area string, cuisine_type string, month int, n_orders long"
    known = spark.createDataFrame(months, schema)
    later = spark.createDataFrame([("A", "Thai", first + k, 10**6) for k in range(3)], schema)
    markets = spark.createDataFrame([("A", "Thai"), ("B", "Thai"), ("C", "Thai")], "area string, cuisine_type string")

    def predicted(table):
        rows = forecast.fit_order_forecast(table, first).predict(markets).collect()
        return {(r["area"], r["month"] - first): r["expected_orders"] for r in rows}

    found = predicted(known)
    # The October before counts as it was, 1200 x 2, and doubles again.
    assert found["A", 0] == pytest.approx(4800 / 4) and found["B", 0] == pytest.approx(4800 * 3 / 4)
    assert found["A", 1] == pytest.approx(1600 / 4) and found["C", 1] == 0
    assert predicted(known.unionByName(later)) == found
    assert set(predicted(known.limit(0)).values()) == {0}


def test_a_malformed_date_stops_the_forecast(spark, sf0001):
    restaurants = read_table(spark, sf0001, "restaurants")
    cancelled = (restaurants.first()["restaurant_id"], "03/10/2023", "Cancelled")
    orders = spark.createDataFrame([cancelled], "restaurant_id long, order_date string, order_status string")
    with pytest.raises(Exception, match="order_date"):
        forecast.market_months(orders, restaurants).collect()


def test_site_demand_uses_concept_and_site_alone(spark, sf0001):
    rows = {r["restaurant_id"]: r for r in forecasts.run_train_demand_model(spark, sf0001).collect()}
    store = training.ensure_master_store(spark, sf0001)
    split = serving.run_train_test_split(spark, sf0001).join(store.master(spark).drop("area_encoded", "cuisine_encoded"), "restaurant_id").collect()
    middle = statistics.median(r["total_orders"] for r in split if not r["is_test"])
    test = [r for r in split if r["is_test"]]
    assert {r["restaurant_id"]: r["total_orders"] for r in test} == {k: r["actual_orders"] for k, r in rows.items()}
    assert {r["baseline_orders"] for r in rows.values()} == {middle} and all(r["predicted_orders"] >= 0 for r in rows.values())
    missed = {name: sum(abs(r[name] - r["actual_orders"]) for r in rows.values()) for name in ("predicted_orders", "baseline_orders")}
    assert missed["predicted_orders"] <= 1.1 * missed["baseline_orders"]
    options = latest_published(spark, forecasts.output_dir(spark, sf0001, "site_demand"))
    rejected = latest_published(spark, forecasts.output_dir(spark, sf0001, "rejected_location_requests")).select("request_id").distinct().count()
    n_requests = read_table(spark, sf0001, "location_requests").count()
    assert options.count() == (n_requests - rejected) * serving.run_areas_by_city(spark, sf0001).count()
    assert options.where("expected_orders is null or expected_orders < 0").isEmpty()


def test_audit_against_every_option(spark, sf0001):
    tables = {name: read_table(spark, sf0001, name) for name in ("restaurants", "food_orders", "reviews", "location_requests", "cuisine_requests")}
    gaps = {(r["area"], r["cuisine_type"]): r["demand_supply_gap"] for r in market_competition(*list(tables.values())[:3]).collect()}
    labels = {c: {r[c] for r in tables["restaurants"].collect()} - {None} for c in ("area", "cuisine_type")}
    expected = {}
    for kind, answers, given, other in (
        ("location", serving.run_recommend_locations, "cuisine_type", "area"), ("cuisine", serving.run_recommend_cuisines, "area", "cuisine_type"),
    ):
        asked = {r["request_id"]: r[given] for r in tables[f"{kind}_requests"].collect()}
        chosen = defaultdict(list)
        for r in answers(spark, sf0001).collect():
            chosen[r["request_id"]].append(r[other])
        for request, picked in chosen.items():
            gap = {x: gaps.get((x, asked[request]) if other == "area" else (asked[request], x), 0.0) for x in labels[other]}
            best = sorted(gap.values(), reverse=True)[: len(picked)]
            expected[kind, request] = [len(picked), *(statistics.fmean(v) for v in ([gap[x] for x in picked], best, gap.values()))]
    found = {(r["request_kind"], r["request_id"]): list(r[2:]) for r in serving.run_audit_recommendations(spark, sf0001).collect()}
    assert found.keys() == expected.keys()
    for key, values in found.items():
        assert values == pytest.approx(expected[key], abs=1e-12)
