"""Source validation on made-up rows that break each rule."""

from __future__ import annotations

from forkcast.operators.validation import all_faulty_keys, offending_rows, validation_summary

from . import golden


def test_every_reason_is_found(spark):
    restaurants, diners, orders, reviews = golden.tables(spark)
    restaurants = restaurants.unionByName(
        spark.createDataFrame([(1, "One again", "Pune", "Alpha", None, "Cafe", 400.0, True, False, True)], restaurants.schema)
    )
    orders = orders.unionByName(
        spark.createDataFrame(
            [
                (101, 1, 1, "2021-01-05", "Lunch", "Delivered", "UPI", 100.0, 0.0, 30.0),
                (107, 1, None, "2021-13-01", "Lunch", "Delivered", "UPI", 1.0, 0.0, None),
                (108, None, 1, None, "Lunch", "Delivered", "UPI", 1.0, 0.0, None),
            ],
            orders.schema,
        )
    )
    got = {(r["table_name"], r["row_key"], r["reason"]): r["n"] for r in validation_summary(offending_rows(restaurants, diners, orders, reviews)).collect()}
    assert got == {
        ("restaurants", 1, "repeated_key"): 2,
        ("restaurants", 1, "missing_training_field"): 1,
        ("food_orders", 101, "repeated_key"): 2,
        ("food_orders", 106, "unknown_customer"): 1,
        ("food_orders", 106, "unknown_restaurant"): 1,
        ("food_orders", 107, "missing_restaurant"): 1,
        ("food_orders", 107, "bad_date"): 1,
        ("food_orders", 108, "bad_date"): 1,
        ("reviews", 999, "unknown_restaurant"): 1,
        ("reviews", 999, "unknown_order"): 1,
    }


def test_rows_stay_in_place_once_faulty_keys_are_stored(spark, tmp_path, capsys):
    tables, keys = golden.tables(spark), {}
    for name, found in all_faulty_keys(*tables).items():
        found.write.parquet(str(tmp_path / name))
        keys[name] = spark.read.parquet(str(tmp_path / name))
    expected = offending_rows(*tables)
    for name, rows in offending_rows(*tables, keys).items():
        assert sorted(map(str, rows.collect())) == sorted(map(str, expected[name].collect()))
        capsys.readouterr()
        rows.explain()
        assert "hashpartitioning" not in capsys.readouterr().out


def test_quarantine_is_written_per_table_and_reason(spark, tmp_path):
    from forkcast.plans.quality import validate_sources

    data = str(tmp_path / "data")
    golden.write_tables(spark, data)
    summary = validate_sources(spark, data, str(tmp_path / "q")).collect()
    assert {(r["table_name"], r["reason"]) for r in summary} == {
        ("food_orders", "unknown_customer"),
        ("food_orders", "unknown_restaurant"),
        ("reviews", "unknown_restaurant"),
        ("reviews", "unknown_order"),
    }
    rows = spark.read.parquet(str(tmp_path / "q" / "food_orders")).collect()
    assert {r["reason"] for r in rows} == {"unknown_customer", "unknown_restaurant"}
    assert all(r["order_id"] == 106 and r["total_amount"] == 50.0 for r in rows)


def test_master_build_stops_without_delivered_orders(spark, tmp_path):
    import pytest

    from forkcast.plans.training import NoDeliveredOrdersError, build_master_store
    from forkcast.sources.store import MarketStore
    from forkcast.sources.tables import FOOD_ORDERS

    data = str(tmp_path / "data")
    golden.write_tables(spark, data)
    cancelled = [r[:5] + ("Cancelled",) + r[6:] for r in golden.ORDER_ROWS]
    spark.createDataFrame(cancelled, FOOD_ORDERS).coalesce(1).write.mode("overwrite").parquet(f"{data}/food_orders.parquet")
    with pytest.raises(NoDeliveredOrdersError, match="no delivered order"):
        build_master_store(spark, data, MarketStore(str(tmp_path / "store")))


def test_training_stops_without_eligible_rows(spark, tmp_path):
    import pytest

    from forkcast.plans.training import NoTrainingRowsError, train_market_models
    from forkcast.sources.store import MarketStore
    from forkcast.sources.tables import RESTAURANTS

    data = str(tmp_path / "data")
    golden.write_tables(spark, data)
    untyped = [r[:5] + (None,) + r[6:] for r in golden.RESTAURANT_ROWS]
    spark.createDataFrame(untyped, RESTAURANTS).coalesce(1).write.mode("overwrite").parquet(f"{data}/restaurants.parquet")
    with pytest.raises(NoTrainingRowsError, match="eligible"):
        train_market_models(spark, data, MarketStore(str(tmp_path / "store")))
