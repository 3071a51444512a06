"""Streaming jobs over the table files of a data folder, run until the files are processed.

Progress and results lie in one folder per table folder, so a later process goes on
where an earlier one stopped.  Answers to requests have a folder per store of forests, so
all of them come from the same forest: once the tables change and new forests are
trained, every request is answered anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forkcast.plans import training
from forkcast.session import is_folder, shared_dir
from forkcast.sources.store import MarketStore
from forkcast.sources.tables import read_table, table_path
from forkcast.streaming import jobs


def _arriving(spark: SparkSession, data_dir: str, name: str) -> dict[str, str | None]:
    """Where a table's files arrive: its own folder, or ``data_dir`` if it is a single file."""
    path = table_path(data_dir, name)
    if is_folder(spark, path):
        return {"source": path, "file_glob": None}
    return {"source": data_dir, "file_glob": path.rpartition("/")[2]}


def _answers_dir(spark: SparkSession, data_dir: str, name: str, store: MarketStore) -> str:
    """The folder of the answers that ``store`` gives; every store's own folder has a new name."""
    return shared_dir(spark, data_dir, "streams", name, store.root.rstrip("/").rpartition("/")[2])


def run_monthly_orders_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the order files of ``data_dir`` into the month-count table."""
    out = shared_dir(spark, data_dir, "streams", "monthly_orders")
    return jobs.monthly_orders_stream(spark, out_dir=out, **_arriving(spark, data_dir, "food_orders"))


def run_restaurant_ratings_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the review files of ``data_dir`` into the per-restaurant ratings table."""
    out = shared_dir(spark, data_dir, "streams", "restaurant_ratings")
    return jobs.restaurant_ratings_stream(spark, out_dir=out, **_arriving(spark, data_dir, "reviews"))


def run_recommend_locations_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the location-request files of ``data_dir`` through the stored location forest."""
    store = training.ensure_models(spark, data_dir)
    out = _answers_dir(spark, data_dir, "recommend_locations", store)
    return jobs.recommend_locations_stream(spark, store=store, out_dir=out, **_arriving(spark, data_dir, "location_requests"))


def run_recommend_cuisines_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the cuisine-request files of ``data_dir`` through the stored cuisine forest."""
    store = training.ensure_models(spark, data_dir)
    out = _answers_dir(spark, data_dir, "recommend_cuisines", store)
    dishes = read_table(spark, data_dir, "dish_catalog")
    return jobs.recommend_cuisines_stream(spark, store=store, dish_catalog=dishes, out_dir=out, **_arriving(spark, data_dir, "cuisine_requests"))
