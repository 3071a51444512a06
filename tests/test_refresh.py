"""Tables that change or come as folders, and outputs that other processes read."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from forkcast.operators import features, models, reports
from forkcast.plans import serving, streams
from forkcast.plans.refresh import add_delivery, current_master, market_moves
from forkcast.sources.output import latest_published, publish, write_table
from forkcast.sources.tables import LOCATION_REQUESTS, RESTAURANTS, read_table

from . import golden


def test_stored_answers_follow_a_changed_table(spark, tmp_path):
    data = str(tmp_path / "data")
    golden.write_tables(spark, data)

    def counted():
        return sum(r["n_restaurants"] for r in serving.run_area_quick_stats(spark, data).collect())

    before = counted()
    added = spark.createDataFrame([(golden.RESTAURANT_ROWS[0][0] + 1000, *golden.RESTAURANT_ROWS[0][1:])], RESTAURANTS)
    added.coalesce(1).write.mode("append").parquet(f"{data}/restaurants.parquet")
    assert counted() == before + 1


def test_streams_read_tables_that_are_folders_and_go_on_where_they_stopped(spark, tmp_path):
    data = str(tmp_path / "data")
    golden.write_tables(spark, data)

    def months(rows):
        return {r["year_month"]: r["n"] for r in rows.collect()}

    first = months(streams.run_monthly_orders_stream(spark, data))
    assert first and first == months(reports.monthly_orders(read_table(spark, data, "food_orders")))
    read_table(spark, data, "food_orders").limit(1).write.mode("append").parquet(f"{data}/food_orders.parquet")
    again = months(streams.run_monthly_orders_stream(spark, data))
    assert again == months(reports.monthly_orders(read_table(spark, data, "food_orders")))
    assert sum(again.values()) == sum(first.values()) + 1


def test_streamed_answers_all_come_from_the_newest_forest(spark, tmp_path):
    data = str(tmp_path / "data")
    golden.write_tables(spark, data)
    asked = spark.createDataFrame([(1, "Chinese", "Cafe", 450.0, "Yes", "No"), (2, "Thai", "Diner", 300.0, "No", "No")], LOCATION_REQUESTS)
    asked.coalesce(1).write.parquet(f"{data}/location_requests.parquet")

    def rows(answers):
        return sorted(map(tuple, answers.select(*serving.LOCATION_COLUMNS).collect()), key=repr)

    first = rows(streams.run_recommend_locations_stream(spark, data))
    assert first and first == rows(serving.run_recommend_locations(spark, data))
    added = spark.createDataFrame([(golden.RESTAURANT_ROWS[0][0] + 1000, *golden.RESTAURANT_ROWS[0][1:])], RESTAURANTS)
    added.coalesce(1).write.mode("append").parquet(f"{data}/restaurants.parquet")
    again = rows(streams.run_recommend_locations_stream(spark, data))
    assert again != first and again == rows(serving.run_recommend_locations(spark, data))


def test_a_failed_write_can_be_repeated_and_is_not_what_readers_find(spark, tmp_path):
    broken = spark.range(3).select(F.raise_error(F.lit("made to fail")).cast("long").alias("id"))
    with pytest.raises(Exception, match="made to fail"):
        write_table(broken, str(tmp_path / "table"))
    write_table(spark.range(3), str(tmp_path / "table"))
    assert spark.read.parquet(str(tmp_path / "table")).count() == 3
    with pytest.raises(FileNotFoundError):
        latest_published(spark, str(tmp_path / "out"))
    for n in (2, 4):
        publish(spark.range(n), str(tmp_path / "out"))
    with pytest.raises(Exception, match="made to fail"):
        publish(broken, str(tmp_path / "out"))
    assert latest_published(spark, str(tmp_path / "out")).count() == 4


def test_training_rows_are_bounded_by_a_repeatable_draw(spark):
    rows = spark.range(20_000).select(F.col("id").alias("restaurant_id"))
    spec = models.LOCATION.__class__(**{**models.LOCATION.__dict__, "max_rows": 5_000})
    drawn = models.training_sample(rows, spec, 20_000)
    assert 4_500 < drawn.count() < 5_500
    assert drawn.exceptAll(models.training_sample(rows.repartition(7), spec, 20_000)).isEmpty()
    assert models.training_sample(rows, models.LOCATION, 20_000) is rows


def test_master_follows_deliveries(spark, sf0001, tmp_path):
    restaurants, orders, reviews = (read_table(spark, sf0001, name) for name in ("restaurants", "food_orders", "reviews"))
    folder, parts = str(tmp_path / "refresh"), {name: F.pmod(F.xxhash64("order_id"), F.lit(3)) == k for k, name in enumerate("abc")}

    def handed_in(name: str):
        return add_delivery(spark, folder, name, restaurants, orders.where(parts[name]), reviews.where(parts[name]))

    def rows(master):
        # Sums are added in another order, so doubles agree but for rounding.
        return sorted(tuple(round(x, 6) if isinstance(x, float) else x for x in r) for r in master.collect())

    first = handed_in("a")
    assert rows(first) == rows(features.master_features(restaurants, orders.where(parts["a"]), reviews.where(parts["a"])))
    handed_in("b")
    last = handed_in("c")
    assert rows(last) == rows(features.master_features(restaurants, orders, reviews))
    handed_in("b")  # handed in again
    assert rows(current_master(spark, folder)) == rows(last)
    moves = market_moves(first, last).collect()
    late = orders.where(~parts["a"] & (F.col("order_status") == "Delivered"))
    known = restaurants.where(F.col("area").isNotNull() & F.col("cuisine_type").isNotNull())
    assert sum(r["orders_added"] for r in moves) == late.join(known, "restaurant_id").count()
    gaps = {(r["area"], r["cuisine_type"]): r["demand_supply_gap"] for r in features.market_competition(restaurants, orders, reviews).collect()}
    assert {(r["area"], r["cuisine_type"]): r["gap_after"] for r in moves} == pytest.approx(gaps)
