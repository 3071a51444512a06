"""A first look at all tables as one batch job.

Profiles the four tables, checks their keys, computes every descriptive
report, builds and exports the master table, trains the forests (or reuses
the stored ones) and diagnoses them.  Every step's result is written as a
Parquet table under the output folder; the job returns one row per step with
its row count and location.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from forkcast.plans import export, profiling, reports, serving, training
from forkcast.session import work_dir
from forkcast.sources.output import write_table

Step = tuple[str, str, Callable[[SparkSession, str], DataFrame]]

STEPS: list[Step] = [
    ("profile", "table_shape", profiling.run_table_shape),
    ("profile", "schema_info", profiling.run_schema_info),
    ("profile", "describe_numeric", profiling.run_describe_numeric),
    ("profile", "null_counts", profiling.run_null_counts),
    ("profile", "duplicate_rows", profiling.run_duplicate_rows),
    ("profile", "distinct_values", profiling.run_distinct_values),
    ("profile", "distinct_counts", profiling.run_distinct_counts),
    ("profile", "value_range", profiling.run_value_range),
    ("profile", "premium_users", profiling.run_premium_users),
    ("profile", "rating_means", profiling.run_rating_means),
    ("profile", "delivery_rate", profiling.run_delivery_rate),
    ("keys", "foreign_key_check", profiling.run_foreign_key_check),
    ("reports", "restaurants_per_city", reports.run_restaurants_per_city),
    ("reports", "top_cuisines", reports.run_top_cuisines),
    ("reports", "avg_price_by_city", reports.run_avg_price_by_city),
    ("reports", "restaurant_type_share", reports.run_restaurant_type_share),
    ("reports", "order_status_counts", reports.run_order_status_counts),
    ("reports", "orders_by_time_slot", reports.run_orders_by_time_slot),
    ("reports", "monthly_orders", reports.run_monthly_orders),
    ("reports", "rating_histogram", reports.run_rating_histogram),
    ("reports", "rating_density", reports.run_rating_density),
    ("reports", "avg_rating_by_cuisine", reports.run_avg_rating_by_cuisine),
    ("reports", "correlation_matrix", reports.run_correlation_matrix),
    ("reports", "top_areas_by_orders", reports.run_top_areas_by_orders),
    ("reports", "payment_mode_share", reports.run_payment_mode_share),
    ("features", "master", lambda s, d: training.ensure_master_store(s, d).master(s)),
    ("features", "master_csv", export.run_export_master_csv),
    ("models", "model_summary", lambda s, d: training.model_summary(s, training.ensure_models(s, d))),
    ("models", "feature_importance", serving.run_feature_importance),
    ("models", "most_common_test_areas", serving.run_most_common_test_areas),
    ("models", "location_confusion_matrix", serving.run_location_confusion_matrix),
    ("models", "cuisine_classification_report", serving.run_cuisine_classification_report),
]


def exploration_report(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Run every step, write its table under ``out_dir``; one (section, step, n_rows, path) row each."""
    done = []
    for section, name, step in STEPS:
        path = f"{out_dir}/{name}"
        write_table(step(spark, data_dir), path)
        done.append((section, name, spark.read.parquet(path).count(), path))
    return spark.createDataFrame(done, "section string, step string, n_rows bigint, path string")


def run_exploration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exploration job over ``data_dir``, written into the session's shared work folder."""
    return exploration_report(spark, data_dir, work_dir(spark, data_dir, "exploration"))
