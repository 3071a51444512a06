"""The market store: master table, serving feature table, dictionaries and models.

A training job writes everything into one store folder and writes a marker
file last; a serving job loads from a store only when its marker is present,
and otherwise stops with a clear error naming what is missing.  All parts
are Parquet tables on the shared file system.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from forkcast.operators.encoding import LabelDictionaries
from forkcast.operators.forest import Forest
from forkcast.session import modification_time, path_exists, qualified, write_marker
from forkcast.sources.output import write_table


# Forests loaded in this process, by path and the modification time of their
# folder, so serving jobs that run one after another load a model once.
_LOADED: dict[tuple[str, int], Forest] = {}


def _version(spark: SparkSession, path: str) -> tuple[str, int]:
    """A stored forest's full path, however it was given, and when it was saved."""
    return qualified(spark, path), modification_time(spark, path)


class MissingArtifactError(RuntimeError):
    """A stored table or model that a job needs is missing or unreadable."""


@dataclass(frozen=True)
class MarketStore:
    """Paths of the stored parts under ``root``."""

    root: str

    @property
    def master_path(self) -> str:
        return f"{self.root}/master"

    @property
    def feature_table_path(self) -> str:
        return f"{self.root}/feature_table"

    @property
    def dictionaries_path(self) -> str:
        return f"{self.root}/dictionaries"

    def model_path(self, name: str) -> str:
        return f"{self.root}/models/{name}"

    def marker(self, part: str) -> str:
        return f"{self.root}/_{part}_COMPLETE"

    def is_complete(self, spark: SparkSession, part: str) -> bool:
        return path_exists(spark, self.marker(part))

    def mark_complete(self, spark: SparkSession, part: str) -> None:
        write_marker(spark, self.marker(part))

    # -- tables -------------------------------------------------------------
    def _read(self, spark: SparkSession, path: str, what: str) -> DataFrame:
        if not path_exists(spark, path):
            raise MissingArtifactError(f"stored {what} not found at {path}; run the training job first")
        return spark.read.parquet(path)

    def master(self, spark: SparkSession) -> DataFrame:
        return self._read(spark, self.master_path, "master table")

    def feature_table(self, spark: SparkSession) -> DataFrame:
        return self._read(spark, self.feature_table_path, "feature table")

    def dictionaries(self, spark: SparkSession) -> LabelDictionaries:
        return LabelDictionaries(self._read(spark, self.dictionaries_path, "label dictionaries"))

    # -- models -------------------------------------------------------------
    def save_model(self, spark: SparkSession, name: str, model: Forest) -> None:
        """Save a forest; later loads in this process reuse the saved object."""
        path = self.model_path(name)
        write_table(model.trees, path)
        _LOADED[_version(spark, path)] = model

    def load_model(self, spark: SparkSession, name: str, fresh: bool = False) -> Forest:
        """Load a stored forest; ``fresh`` always reads it back from storage."""
        path = self.model_path(name)
        if not path_exists(spark, path):
            raise MissingArtifactError(f"stored {name} model not found at {path}; run the training job first")
        key = _version(spark, path)
        if fresh or key not in _LOADED:
            try:
                _LOADED[key] = Forest.load(spark.read.parquet(path))
            except Exception as exc:
                raise MissingArtifactError(f"stored {name} model at {path} cannot be read: {exc}") from exc
        return _LOADED[key]
