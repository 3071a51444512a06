"""Export the master table as CSV and read it back to confirm the round trip."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forkcast.operators.features import MASTER_SCHEMA
from forkcast.plans import training
from forkcast.session import work_dir
from forkcast.sources.csv_io import read_csv, write_csv


def export_master_csv(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write master (from the store, built if missing) to ``out_dir`` as CSV; return the files read back."""
    store = training.ensure_master_store(spark, data_dir)
    master = store.master(spark)
    write_csv(master, out_dir)
    return read_csv(spark, out_dir, MASTER_SCHEMA)


def run_export_master_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export master into the session's shared work folder and read it back."""
    return export_master_csv(spark, data_dir, work_dir(spark, data_dir, "exports", "master_csv"))
