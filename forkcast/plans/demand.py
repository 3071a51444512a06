"""Demand reports over a folder of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forkcast.operators import demand
from forkcast.plans import training
from forkcast.sources.tables import read_table


def _orders_and_restaurants(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "food_orders"), read_table(spark, data_dir, "restaurants")


def run_demand_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered orders, diners and order value by city, area and cuisine, with every subtotal."""
    return demand.demand_by_segment(*_orders_and_restaurants(spark, data_dir))


def run_comparable_restaurants(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the city's restaurants near each request's budget do, by cuisine."""
    master = training.ensure_master_store(spark, data_dir).master(spark)
    return demand.comparable_restaurants(read_table(spark, data_dir, "cuisine_requests"), master)


def run_unmet_cuisine_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cuisines that an area's diners order only in other areas."""
    return demand.unmet_cuisine_demand(*_orders_and_restaurants(spark, data_dir))


def run_closest_competitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five restaurants of each restaurant's market that share most of its diners."""
    return demand.closest_competitors(*_orders_and_restaurants(spark, data_dir))


def run_area_diner_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number, age, premium share and loyalty of each area's diners."""
    return demand.area_diner_profile(*_orders_and_restaurants(spark, data_dir), read_table(spark, data_dir, "diners"))


def run_backtest_market_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether markets with a wide gap before 2023 grew more in 2023."""
    orders, restaurants = _orders_and_restaurants(spark, data_dir)
    return demand.backtest_market_gap(restaurants, orders, read_table(spark, data_dir, "reviews"))
