"""Demand reports on a few orders."""

from __future__ import annotations

import re

from forkcast.operators import demand
from forkcast.operators.demand import area_diner_profile, demand_by_segment


def test_segments_count_each_diner_once_without_copying_visits(spark, capsys):
    restaurants = spark.createDataFrame(
        [(1, "Pune", "Alpha", "Thai"), (2, "Pune", "Beta", None), (3, "Pune", "Alpha", "Thai")],
        "restaurant_id long, city string, area string, cuisine_type string",
    )
    orders = spark.createDataFrame(
        [(1, 7, 10.0), (2, 7, None), (3, 7, 5.0), (3, 8, 1.0), (2, None, None)], "restaurant_id long, customer_id long, total_amount double"
    ).selectExpr("*", "'Delivered' AS order_status", "monotonically_increasing_id() AS order_id")
    found = demand_by_segment(orders, restaurants)
    rows = {tuple(r)[:4]: tuple(r)[4:] for r in found.collect()}
    assert rows["total", None, None, None] == rows["city", "Pune", None, None] == (5, 2, 16.0)
    assert rows["area", None, "Alpha", None] == rows["cuisine_type", None, None, "Thai"] == (3, 2, 16.0)
    assert rows["cuisine_type", None, None, None] == rows["city+area+cuisine_type", "Pune", "Beta", None] == (2, 1, None)
    assert len(rows) == found.count() == 14
    found.explain()
    assert "Expand" not in capsys.readouterr().out


def test_partitions_of_diners_follow_the_number_of_orders(spark, monkeypatch, capsys):
    monkeypatch.setattr(demand, "ORDERS_PER_PARTITION", 2)
    restaurants = spark.createDataFrame([(1, "Alpha"), (2, "Beta"), (3, "Alpha")], "restaurant_id long, area string")
    diners = spark.createDataFrame([(c, 20 + c, c % 2 == 0) for c in range(10)], "customer_id long, age int, is_premium_user boolean")
    # Diner 0 orders twice in Alpha, diner 1 has one order there twice, and nobody returns to Beta.
    visits = [(100, 1, 0), (101, 3, 0), (102, 1, 1), (102, 1, 1), (103, 2, None), (104, 9, 3)] + [(200 + c, 2, c) for c in range(10)] * 2
    orders = spark.createDataFrame(visits, "order_id long, restaurant_id long, customer_id long").selectExpr("*", "'Delivered' AS order_status")
    found = area_diner_profile(orders, restaurants, diners)
    assert sorted(map(tuple, found.collect())) == [("Alpha", 2, 20.5, 50.0, 50.0), ("Beta", 10, 24.5, 50.0, 0.0)]
    capsys.readouterr()
    found.explain()
    assert re.search(r"hashpartitioning\(customer_id#\w+, 13\)", capsys.readouterr().out)
