"""Market feature reports over a folder of source tables.

Each ``run_*`` function takes a session and the folder holding the tables and
returns the report as a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forkcast.operators import features
from forkcast.operators.encoding import label_dictionaries
from forkcast.plans.training import default_store
from forkcast.sources.output import write_table
from forkcast.sources.tables import read_table


def _three(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        read_table(spark, data_dir, "restaurants"),
        read_table(spark, data_dir, "food_orders"),
        read_table(spark, data_dir, "reviews"),
    )


def run_restaurant_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean overall rating and review count per reviewed restaurant."""
    return features.restaurant_ratings(read_table(spark, data_dir, "reviews"))


def run_restaurant_order_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered orders per restaurant."""
    return features.restaurant_order_counts(read_table(spark, data_dir, "food_orders"))


def run_market_competition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Supply, demand and demand-supply gap per (area, cuisine) market."""
    return features.market_competition(*_three(spark, data_dir))


def run_area_order_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean delivered order value per area."""
    return features.area_order_value(read_table(spark, data_dir, "food_orders"), read_table(spark, data_dir, "restaurants"))


def run_delivered_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delivered orders, unchanged."""
    return features.delivered_orders(read_table(spark, data_dir, "food_orders"))


def run_top_gap_markets(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` markets with the widest demand-supply gap."""
    return features.top_gap_markets(features.market_competition(*_three(spark, data_dir)), k)


def run_label_dictionaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four label dictionaries as (column_name, code, label), written where the jobs load them."""
    store = default_store(spark, data_dir)
    write_table(label_dictionaries(read_table(spark, data_dir, "restaurants")), store.dictionaries_path)
    return spark.read.parquet(store.dictionaries_path)
