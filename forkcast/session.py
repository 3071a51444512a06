"""Session helpers: building a session and finding the shared work folder.

Jobs write intermediate tables, models and outputs under the folder the
cluster names in ``spark.checkpoint.dir``; that folder is shared by all
executors, so written tables survive the loss of any executor.  Only a local
session without that setting gets a private temporary folder.
"""

from __future__ import annotations

import hashlib
import tempfile
import time
import uuid
from collections.abc import Sequence
from functools import cache
from pathlib import Path

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

import forkcast


def new_id() -> str:
    """A name that nothing else has and that sorts by the time it was made."""
    return f"{time.strftime('%Y%m%d%H%M%S', time.gmtime())}{time.time_ns() % 10**9:09d}-{uuid.uuid4().hex[:8]}"


# Id of this run (process): default work folders and stream attempts carry it,
# so a run never replaces what another run wrote.
RUN_ID = new_id()


def build_session(master: str = "local[*]", app_name: str = "forkcast", shuffle_partitions: int = 8) -> SparkSession:
    """A session configured for the library's jobs (adaptive execution on, UI off)."""
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        # Streaming state (one row per restaurant for the rating stream) lives
        # in RocksDB on local disk instead of the executor heap.
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
        .getOrCreate()
    )


def checkpoint_base(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Uses ``spark.checkpoint.dir`` when the session names one.  A local session
    without it gets a fresh temporary folder; any other session must set it.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if base:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(base)
        return base.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    base = tempfile.mkdtemp(prefix="forkcast-")
    spark.conf.set("spark.checkpoint.dir", base)
    spark.sparkContext.setCheckpointDir(base)
    return base


@cache
def code_fingerprint() -> str:
    """Hash of the library's source and SQL files: changes whenever the code does."""
    root = Path(forkcast.__file__).resolve().parent
    digest = hashlib.sha1(forkcast.__version__.encode())
    for path in sorted(root.rglob("*")):
        if path.suffix in (".py", ".sql"):
            digest.update(str(path.relative_to(root)).encode())
            digest.update(path.read_bytes())
    return digest.hexdigest()[:12]


def _tag(data_dir: str) -> str:
    return hashlib.sha1(f"{code_fingerprint()}|{data_dir.rstrip('/')}".encode()).hexdigest()[:16]


def folders_with(spark: SparkSession, data_dir: str, relative: str) -> list[str]:
    """Folders of any run for ``data_dir`` that hold a file matching ``relative``, latest first."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path("/".join([checkpoint_base(spark), "forkcast", _tag(data_dir), "*", relative]))
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern) or []
    folders = {status.getPath().getParent().toString() for status in found}
    return sorted(folders, key=lambda folder: folder.rpartition("/")[2], reverse=True)


def files_version(spark: SparkSession, paths: Sequence[str]) -> str:
    """A short hash of the names, sizes and modification times of all files under ``paths``.

    The files are listed by Spark and summed up on the cluster, without reading them.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(list(paths))
    seen = F.xxhash64("path", "modificationTime", "length").cast("decimal(38,0)")
    return hashlib.sha1(str(files.agg(F.count("*"), F.sum(seen)).first()).encode()).hexdigest()[:16]


def shared_dir(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """A folder for ``data_dir`` that every run finds again: stream progress and published outputs."""
    name = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:16]
    return "/".join([checkpoint_base(spark), "forkcast-shared", name, *parts])


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, on whichever file system holds it."""
    hpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return bool(hpath.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(hpath).isDirectory())


def work_dir(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """A folder of this run for outputs derived from the tables in ``data_dir``.

    The folder depends on the data folder, the library code and the run, so
    stored models and feature tables are reused by the jobs of one run, for
    the data and code they came from, and no run touches another's outputs.
    """
    return "/".join([checkpoint_base(spark), "forkcast", _tag(data_dir), RUN_ID, *parts])


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with its file system, so that equal places have equal names."""
    hpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(hpath).toString()


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whichever file system holds it."""
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def write_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, used to flag a store as complete."""
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        fs.create(hpath, False).close()


def modification_time(spark: SparkSession, path: str) -> int:
    """Modification time of a file or folder in milliseconds, or -1 if it is missing."""
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return -1
    return int(fs.getFileStatus(hpath).getModificationTime())
