"""Writing outputs without removing anything this run did not make.

A folder is replaced only if this process wrote it earlier (a job rebuilt in
the same run); any other existing folder makes the write fail instead of
being deleted, so a path passed in by a caller, or left by an earlier run,
is never removed.  Default work folders carry a per-run id (see
:mod:`forkcast.session`), so they are always new.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from forkcast.session import new_id, path_exists

_MADE: set[str] = set()


def _key(path: str) -> str:
    return path.rstrip("/")


def _claimed(spark: SparkSession, path: str) -> str:
    """The key of ``path``, noted as made here if nothing is there yet: a failed write can then be repeated."""
    key = _key(path)
    if key not in _MADE and not path_exists(spark, key):
        _MADE.add(key)
    return key


def made_here(path: str) -> bool:
    """Whether this process wrote ``path``."""
    return _key(path) in _MADE


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by: Sequence[str] = (), rows_per_file: int = 0) -> None:
    """Write ``df`` to ``path``; replaces only a folder this process made.

    ``rows_per_file`` starts a new file after so many rows of a partition; 0 never does.
    """
    key = _claimed(df.sparkSession, path)
    writer = df.write.mode("overwrite" if key in _MADE else "errorifexists").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    # Always given: a session's own limit would cut files at other rows than the caller means, such as CSV with a header.
    writer.option("maxRecordsPerFile", rows_per_file).save(key)


def publish(df: DataFrame, folder: str) -> str:
    """Write ``df`` into a new folder under ``folder`` for other processes to find; returns its path."""
    path = f"{folder}/run={new_id()}"
    write_table(df, path)
    return path


def published(spark: SparkSession, folder: str) -> list[str]:
    """Folders completely published under ``folder`` (which may hold wildcards), latest last."""
    done = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/run=*/_SUCCESS")
    found = done.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(done) or []
    return sorted((status.getPath().getParent().toString() for status in found), key=lambda path: path.rpartition("/")[2])


def latest_published(spark: SparkSession, folder: str) -> DataFrame:
    """What was last published under ``folder``; a write that broke off doesn't count."""
    found = published(spark, folder)
    if not found:
        raise FileNotFoundError(f"nothing has been published under {folder}")
    return spark.read.parquet(found[-1])


def save_model(model, path: str) -> None:
    """Save a ``pyspark.ml`` model to ``path``; replaces only a folder this process made."""
    key = _claimed(SparkSession.active(), path)
    writer = model.write()
    if key in _MADE:
        writer = writer.overwrite()
    writer.save(key)
