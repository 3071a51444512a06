"""Precomputed answers for all concepts and sites, and the job that explores all tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from forkcast.plans import exploration, reports, serving, training
from forkcast.sources.tables import read_table


@pytest.fixture(scope="module")
def store(spark, sf0001):
    return training.ensure_models(spark, sf0001)


def answers(rows, ids, columns):
    # Means may be added up in another order, so doubles agree but for rounding.
    found = (tuple(round(r[c], 9) if isinstance(r[c], float) else r[c] for c in (*ids, *columns)) for r in rows.collect())
    return sorted(found, key=repr)


def test_every_concept_gets_the_answer_to_its_request(spark, sf0001, store):
    restaurants = read_table(spark, sf0001, "restaurants").collect()
    concepts = sorted({(r["cuisine_type"], r["restaurant_type"]) for r in restaurants if r["cuisine_type"] and r["restaurant_type"]})
    asked = [(n, *concept, 500.0, "Yes", "Yes") for n, concept in enumerate(concepts)]
    requests = spark.createDataFrame(asked, "request_id long, cuisine_type string, restaurant_type string, avg_price_for_two double, online_ordering string, table_booking string")
    ids, columns = ("cuisine_type", "restaurant_type"), ("rank", "area", "confidence_pct", "area_city", "gap", "tier")
    one_by_one = serving.recommend_locations(spark, requests, store).join(requests.select("request_id", *ids), "request_id")
    found = answers(serving.run_location_opportunity_map(spark, sf0001), ids, columns)
    assert found == answers(one_by_one, ids, columns)
    assert {row[:2] for row in found} == set(concepts)


def test_every_site_gets_the_answer_to_its_request(spark, sf0001, store):
    sites = sorted({(r["city"], r["area"]) for r in read_table(spark, sf0001, "restaurants").collect() if r["city"] and r["area"]})
    requests = spark.createDataFrame([(n, *site, 500.0) for n, site in enumerate(sites)], "request_id long, city string, area string, budget double")
    dishes = read_table(spark, sf0001, "dish_catalog")
    ids, columns = ("city", "area"), ("rank", "cuisine_type", "confidence_pct", "competition", "gap", "tier", "dishes")
    one_by_one = serving.recommend_cuisines(spark, requests, store, dishes).drop("area").join(requests.select("request_id", *ids), "request_id")
    found = answers(serving.run_cuisine_opportunity_map(spark, sf0001), ids, columns)
    assert found == answers(one_by_one, ids, columns)
    assert {row[:2] for row in found} == set(sites)


def test_exploration_stores_what_each_step_returns(spark, sf0001, store, tmp_path):
    rows = exploration.exploration_report(spark, sf0001, str(tmp_path / "report")).collect()
    assert [(r["section"], r["step"]) for r in rows] == [step[:2] for step in exploration.STEPS]
    paths = {r["step"]: r["path"] for r in rows}
    assert all(spark.read.parquet(r["path"]).count() == r["n_rows"] > 0 for r in rows)
    stored, fresh = spark.read.parquet(paths["top_cuisines"]), reports.run_top_cuisines(spark, sf0001)
    assert stored.exceptAll(fresh).isEmpty() and fresh.exceptAll(stored).isEmpty()
    assert spark.read.parquet(paths["order_status_counts"]).agg(F.sum("n")).first()[0] == read_table(spark, sf0001, "food_orders").where("order_status is not null").count()
