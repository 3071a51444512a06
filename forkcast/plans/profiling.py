"""Profiling reports over a folder of source tables, read as stored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forkcast.operators import profiling
from forkcast.sources.tables import SOURCE_TABLES, read_stored


def _stored(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: read_stored(spark, data_dir, name) for name in SOURCE_TABLES}


def run_table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column counts of the four source tables."""
    return profiling.table_shape(_stored(spark, data_dir))


def run_schema_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position, type and non-null count of every column."""
    return profiling.schema_info(_stored(spark, data_dir))


def run_describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics with exact interpolated quartiles of every numeric column."""
    return profiling.describe_numeric(_stored(spark, data_dir))


def run_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column."""
    return profiling.null_counts(_stored(spark, data_dir))


def run_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows repeating an earlier row in every column, per table."""
    return profiling.duplicate_rows(_stored(spark, data_dir))


def run_distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct cities and restaurant types, null included."""
    return profiling.distinct_values(read_stored(spark, data_dir, "restaurants"))


def run_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact number of distinct cuisines and areas."""
    return profiling.distinct_counts(read_stored(spark, data_dir, "restaurants"))


def run_value_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Range of diner age and of order amount."""
    return profiling.value_range(
        [
            ("diners", read_stored(spark, data_dir, "diners"), "age"),
            ("food_orders", read_stored(spark, data_dir, "food_orders"), "total_amount"),
        ]
    )


def run_premium_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Premium diners against all diners."""
    return profiling.premium_users(read_stored(spark, data_dir, "diners"))


def run_rating_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean food, delivery and overall rating to two decimals."""
    return profiling.rating_means(read_stored(spark, data_dir, "reviews"))


def run_delivery_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of orders that were delivered."""
    return profiling.delivery_rate(read_stored(spark, data_dir, "food_orders"))


def run_foreign_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Child rows whose reference exists in the parent table."""
    t = _stored(spark, data_dir)
    return profiling.foreign_key_check(t["diners"], t["restaurants"], t["food_orders"], t["reviews"])


def run_approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct counts of six key and label columns."""
    t = _stored(spark, data_dir)
    return profiling.approx_distinct_counts(
        [
            ("restaurants", t["restaurants"], "cuisine_type"),
            ("restaurants", t["restaurants"], "area"),
            ("food_orders", t["food_orders"], "customer_id"),
            ("food_orders", t["food_orders"], "restaurant_id"),
            ("reviews", t["reviews"], "order_id"),
            ("reviews", t["reviews"], "restaurant_id"),
        ]
    )


def run_approx_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of price, amount, delivery time and rating."""
    t = _stored(spark, data_dir)
    return profiling.approx_quantiles(
        [
            ("restaurants", t["restaurants"], "avg_price_for_two"),
            ("food_orders", t["food_orders"], "total_amount"),
            ("food_orders", t["food_orders"], "delivery_time_mins"),
            ("reviews", t["reviews"], "overall_rating"),
        ]
    )


def run_table_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five rows of each source table in key order, as JSON text."""
    keys = {"restaurants": "restaurant_id", "diners": "customer_id", "food_orders": "order_id", "reviews": "order_id"}
    return profiling.table_preview(_stored(spark, data_dir), keys)
