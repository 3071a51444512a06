"""Declared schemas and readers for the marketplace tables.

Jobs read the source tables with declared column types, so a file whose
types drift fails at the scan instead of producing silently retyped columns.
Profiling reads tables as stored, because it reports what the files hold.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from forkcast.session import path_exists
from forkcast.sources.csv_io import read_csv_source

RESTAURANTS = T.StructType(
    [
        T.StructField("restaurant_id", T.LongType()),
        T.StructField("restaurant_name", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("area", T.StringType()),
        T.StructField("cuisine_type", T.StringType()),
        T.StructField("restaurant_type", T.StringType()),
        T.StructField("avg_price_for_two", T.DoubleType()),
        T.StructField("has_online_ordering", T.BooleanType()),
        T.StructField("has_table_booking", T.BooleanType()),
        T.StructField("is_active", T.BooleanType()),
    ]
)

DINERS = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("is_premium_user", T.BooleanType()),
    ]
)

FOOD_ORDERS = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("restaurant_id", T.LongType()),
        T.StructField("order_date", T.StringType()),
        T.StructField("order_time_slot", T.StringType()),
        T.StructField("order_status", T.StringType()),
        T.StructField("payment_mode", T.StringType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("discount_applied", T.DoubleType()),
        T.StructField("delivery_time_mins", T.DoubleType()),
    ]
)

REVIEWS = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("restaurant_id", T.LongType()),
        T.StructField("food_rating", T.DoubleType()),
        T.StructField("delivery_rating", T.DoubleType()),
        T.StructField("overall_rating", T.DoubleType()),
    ]
)

LOCATION_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("cuisine_type", T.StringType()),
        T.StructField("restaurant_type", T.StringType()),
        T.StructField("avg_price_for_two", T.DoubleType()),
        T.StructField("online_ordering", T.StringType()),
        T.StructField("table_booking", T.StringType()),
    ]
)

CUISINE_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("city", T.StringType()),
        T.StructField("area", T.StringType()),
        T.StructField("budget", T.DoubleType()),
    ]
)

DISH_CATALOG = T.StructType(
    [
        T.StructField("cuisine_type", T.StringType()),
        T.StructField("dishes", T.StringType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "restaurants": RESTAURANTS,
    "diners": DINERS,
    "food_orders": FOOD_ORDERS,
    "reviews": REVIEWS,
    "location_requests": LOCATION_REQUESTS,
    "cuisine_requests": CUISINE_REQUESTS,
    "dish_catalog": DISH_CATALOG,
}

# The four tables every profiling report covers, in report order.
SOURCE_TABLES = ("restaurants", "diners", "food_orders", "reviews")


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` (a Parquet file or folder) under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def stored_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Where table ``name`` lies: as Parquet or, if only that exists, as ``<name>.csv``."""
    parquet, csv = table_path(data_dir, name), f"{data_dir.rstrip('/')}/{name}.csv"
    return csv if not path_exists(spark, parquet) and path_exists(spark, csv) else parquet


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, from Parquet or from a CSV export."""
    path = stored_path(spark, data_dir, name)
    if path.endswith(".csv"):
        return read_csv_source(spark, path, SCHEMAS[name])
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def read_stored(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with the schema stored in its files (for profiling)."""
    return spark.read.parquet(table_path(data_dir, name))


@dataclass(frozen=True)
class Sources:
    """The four source tables of the marketplace."""

    restaurants: DataFrame
    diners: DataFrame
    food_orders: DataFrame
    reviews: DataFrame


def load_sources(spark: SparkSession, data_dir: str, *, stored: bool = False) -> Sources:
    """Load the four source tables, declared (default) or as stored."""
    reader = read_stored if stored else read_table
    return Sources(*(reader(spark, data_dir, name) for name in SOURCE_TABLES))
