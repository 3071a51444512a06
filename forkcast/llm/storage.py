"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from forkcast.session import RUN_ID, checkpoint_base
from forkcast.sources.tables import table_path


# Where each table written by ``stored`` lies.
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def new_folder(spark: SparkSession, name: str) -> str:
    """A path under ``spark.checkpoint.dir`` that nothing has used before."""
    return f"{checkpoint_base(spark)}/forkcast-llm/{RUN_ID}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str, spent: Sequence[DataFrame] = ()) -> DataFrame:
    """Write ``df`` once and read it back.

    Later stages then start from files that survive a lost executor, instead
    of repeating the work behind ``df``.  ``spent`` are tables from this function
    that only ``df`` still needed; their files go once ``df`` is written.
    """
    spark = df.sparkSession
    path = new_folder(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    for table in spent:
        _remove(spark, _folders.pop(table))
    table = spark.read.schema(df.schema).parquet(path)
    _folders[table] = path
    return table


def _remove(spark: SparkSession, folder: str) -> None:
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A corpus table (a Parquet file or folder) of ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))
