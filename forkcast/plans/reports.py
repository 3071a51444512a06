"""Descriptive reports over a folder of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forkcast.operators import reports
from forkcast.sources.tables import read_table
from forkcast.sources.typed import typed_orders


def run_restaurants_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restaurants per city."""
    return reports.restaurants_per_city(read_table(spark, data_dir, "restaurants"))


def run_top_cuisines(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ten most common cuisines."""
    return reports.top_cuisines(read_table(spark, data_dir, "restaurants"), k)


def run_avg_price_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean price for two per city."""
    return reports.avg_price_by_city(read_table(spark, data_dir, "restaurants"))


def run_restaurant_type_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of each restaurant type."""
    return reports.restaurant_type_share(read_table(spark, data_dir, "restaurants"))


def run_order_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per status."""
    return reports.order_status_counts(read_table(spark, data_dir, "food_orders"))


def run_orders_by_time_slot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per time slot in day order."""
    return reports.orders_by_time_slot(read_table(spark, data_dir, "food_orders"))


def run_monthly_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per calendar month."""
    return reports.monthly_orders(read_table(spark, data_dir, "food_orders"))


def run_rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty-bin histogram of overall ratings."""
    return reports.rating_histogram(read_table(spark, data_dir, "reviews"))


def run_rating_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kernel density curve of overall ratings."""
    return reports.rating_density(read_table(spark, data_dir, "reviews"))


def run_avg_rating_by_cuisine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean review rating per cuisine."""
    return reports.avg_rating_by_cuisine(read_table(spark, data_dir, "reviews"), read_table(spark, data_dir, "restaurants"))


def _facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.order_facts(
        read_table(spark, data_dir, "food_orders"),
        read_table(spark, data_dir, "restaurants"),
        read_table(spark, data_dir, "reviews"),
    )


def run_order_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders with restaurant price and review rating."""
    return _facts(spark, data_dir)


def run_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise Pearson correlations over the order facts."""
    return reports.correlation_matrix(_facts(spark, data_dir))


def run_top_areas_by_orders(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ten busiest areas."""
    return reports.top_areas_by_orders(read_table(spark, data_dir, "food_orders"), read_table(spark, data_dir, "restaurants"), k)


def run_payment_mode_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of orders per payment mode."""
    return reports.payment_mode_share(read_table(spark, data_dir, "food_orders"))


def run_typed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders with missing tokens nulled and the date parsed."""
    return typed_orders(read_table(spark, data_dir, "food_orders"))
