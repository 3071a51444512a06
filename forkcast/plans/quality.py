"""Source validation job: quarantine offending rows and summarise them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forkcast.operators.validation import all_faulty_keys, offending_rows, validation_summary
from forkcast.session import new_id, work_dir
from forkcast.sources.output import write_table
from forkcast.sources.tables import load_sources


def validate_sources(spark: SparkSession, data_dir: str, quarantine_dir: str) -> DataFrame:
    """Write offending rows, whole, to ``<quarantine_dir>/<table>/reason=<reason>``; return the summary.

    The source tables are only read.  The summary is computed from the
    written quarantine, so the key checks run once.
    """
    src = load_sources(spark, data_dir)
    tables = (src.restaurants, src.diners, src.food_orders, src.reviews)
    keys, written = {}, {}
    folder = work_dir(spark, data_dir, "faulty-keys", new_id())
    for name, found in all_faulty_keys(*tables).items():
        write_table(found, f"{folder}/{name}")
        keys[name] = spark.read.schema(found.schema).parquet(f"{folder}/{name}")
    for name, rows in offending_rows(*tables, keys).items():
        path = f"{quarantine_dir}/{name}"
        write_table(rows, path, partition_by=["reason"])
        written[name] = spark.read.schema(rows.schema).parquet(path)
    return validation_summary(written)


def run_validate_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the tables in ``data_dir`` into the session's shared work folder."""
    return validate_sources(spark, data_dir, work_dir(spark, data_dir, "quarantine"))
