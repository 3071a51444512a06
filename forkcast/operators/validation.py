"""Source validation: every row that breaks a rule the jobs rely on, with its reason.

Reasons:

* ``repeated_key``: restaurants, diners or food_orders rows whose key value
  occurs more than once in the table.
* ``unknown_customer``: orders whose non-null customer_id is not a diner.
* ``missing_restaurant``: orders with a null restaurant_id.
* ``unknown_restaurant``: orders or reviews whose non-null restaurant_id is
  not a restaurant.
* ``unknown_order``: reviews whose order_id is not an order.
* ``bad_date``: orders whose order_date is not a valid ``yyyy-MM-dd`` date,
  null included.
* ``missing_training_field``: restaurants lacking a field the forests need.

The faulty keys are found first, on key columns alone.  Once they are stored, Spark
knows how few they are and can flag whole rows without shuffling them; every flagged
row is emitted once per reason.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forkcast.functions.scalar import is_date_text

# Fields a restaurant needs to be used in training.
TRAINING_FIELDS = ("cuisine_type", "restaurant_type", "avg_price_for_two", "has_online_ordering", "has_table_booking")

# Key column of each table; also the row key of the validation report.
ROW_KEYS = {"restaurants": "restaurant_id", "diners": "customer_id", "food_orders": "order_id", "reviews": "order_id"}


def faulty_keys(parent: DataFrame, key: str, *children: DataFrame) -> DataFrame:
    """(key, copies): non-null key values that ``parent`` has more than once, or that only ``children`` have (no copies)."""
    keys = parent.select(key, F.lit(1).alias("copies"))
    for child in children:
        keys = keys.unionByName(child.select(key, F.lit(0).alias("copies")))
    return keys.where(F.col(key).isNotNull()).groupBy(key).agg(F.sum("copies").alias("copies")).where(F.col("copies") != 1)


def all_faulty_keys(restaurants: DataFrame, diners: DataFrame, food_orders: DataFrame, reviews: DataFrame) -> dict[str, DataFrame]:
    """The faulty keys of each table that others refer to."""
    return {
        "restaurants": faulty_keys(restaurants, "restaurant_id", food_orders, reviews),
        "diners": faulty_keys(diners, "customer_id", food_orders),
        "food_orders": faulty_keys(food_orders, "order_id", reviews),
    }


def _flag(df: DataFrame, keys: DataFrame, key: str, copies: str) -> DataFrame:
    return df.join(keys.withColumnRenamed("copies", copies), key, "left")


def _emit(df: DataFrame, columns: list[str], reasons: list[F.Column]) -> DataFrame:
    found = F.filter(F.array(*reasons), lambda r: r.isNotNull())
    return df.select(*columns, F.explode(found).alias("reason"))


def _when(cond: F.Column, reason: str) -> F.Column:
    return F.when(F.coalesce(cond, F.lit(False)), F.lit(reason))


def offending_rows(
    restaurants: DataFrame, diners: DataFrame, food_orders: DataFrame, reviews: DataFrame, keys: Mapping[str, DataFrame] | None = None
) -> dict[str, DataFrame]:
    """Per table: its offending rows, whole, with a ``reason`` column (one row per reason).

    ``keys`` are the stored :func:`all_faulty_keys` of the tables; without them they are found on the way.
    """
    keys = keys or all_faulty_keys(restaurants, diners, food_orders, reviews)

    r = _flag(restaurants, keys["restaurants"], "restaurant_id", "_restaurants")
    missing = F.lit(False)
    for c in TRAINING_FIELDS:
        missing = missing | F.col(c).isNull()
    out_r = _emit(r, restaurants.columns, [_when(F.col("_restaurants") > 1, "repeated_key"), _when(missing, "missing_training_field")])

    d = _flag(diners, keys["diners"], "customer_id", "_diners")
    out_d = _emit(d, diners.columns, [_when(F.col("_diners") > 1, "repeated_key")])

    o = _flag(food_orders, keys["food_orders"], "order_id", "_orders")
    o = _flag(o, keys["diners"], "customer_id", "_diners")
    o = _flag(o, keys["restaurants"], "restaurant_id", "_restaurants")
    out_o = _emit(
        o,
        food_orders.columns,
        [
            _when(F.col("_orders") > 1, "repeated_key"),
            _when(F.col("_diners") == 0, "unknown_customer"),
            _when(F.col("restaurant_id").isNull(), "missing_restaurant"),
            _when(F.col("_restaurants") == 0, "unknown_restaurant"),
            _when(~F.coalesce(is_date_text(F.col("order_date")), F.lit(False)), "bad_date"),
        ],
    )

    v = _flag(reviews, keys["restaurants"], "restaurant_id", "_restaurants")
    v = _flag(v, keys["food_orders"], "order_id", "_orders")
    out_v = _emit(v, reviews.columns, [_when(F.col("_restaurants") == 0, "unknown_restaurant"), _when(F.col("_orders") == 0, "unknown_order")])

    return {"restaurants": out_r, "diners": out_d, "food_orders": out_o, "reviews": out_v}


def validation_summary(offending: dict[str, DataFrame]) -> DataFrame:
    """(table_name, row_key, reason, n) from the offending rows of each table."""
    frames = [
        rows.groupBy(F.col(ROW_KEYS[name]).cast("long").alias("row_key"), "reason")
        .agg(F.count(F.lit(1)).alias("n"))
        .select(F.lit(name).alias("table_name"), "row_key", "reason", "n")
        for name, rows in offending.items()
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
