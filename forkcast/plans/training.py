"""Batch jobs that build the master table and train the market forests.

``build_master_store`` writes the master table, the serving feature table
and the four label dictionaries into a :class:`MarketStore`.
``train_market_models`` splits master, fits both forests, writes them with
their hold-out predictions and reports hold-out accuracy.  Later jobs load
these parts instead of recomputing them; a store part is used only once its
completion marker exists.

Master is written to the store and read back before training, which cuts the
lineage of the feature plan: a lost executor during the fits recomputes from
the stored table, not from the raw orders.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forkcast.operators.encoding import label_dictionary_table
from forkcast.operators.evaluation import accuracy
from forkcast.operators.features import feature_table, master_from_base, restaurant_base
from forkcast.operators.relational import attach_scalars
from forkcast.operators.models import (
    CUISINE,
    LOCATION,
    class_probabilities,
    fit_forest,
    train_test_split,
)
from forkcast.session import files_version, folders_with, new_id, work_dir
from forkcast.sources.output import write_table
from forkcast.sources.store import MarketStore
from forkcast.sources.tables import read_table, stored_path


class NoDeliveredOrdersError(RuntimeError):
    """No delivered order matches a restaurant, so order values are undefined."""


class NoTrainingRowsError(RuntimeError):
    """No master row has every field the forests need."""


# The tables that the store's parts are computed from.
STORE_SOURCES = ("restaurants", "food_orders", "reviews")


def _versioned(spark: SparkSession, data_dir: str) -> str:
    """Folder name of the stores made from the tables as they are now."""
    return "store-" + files_version(spark, [stored_path(spark, data_dir, name) for name in STORE_SOURCES])


def default_store(spark: SparkSession, data_dir: str) -> MarketStore:
    """A new, empty store for the tables in ``data_dir`` under the session's shared folder.

    Every build gets a folder of its own, so a build that breaks off leaves earlier
    stores as they were.
    """
    return MarketStore(work_dir(spark, data_dir, _versioned(spark, data_dir), new_id()))


def build_master_store(spark: SparkSession, data_dir: str, store: MarketStore) -> DataFrame:
    """Build master from declared-schema reads and store it with the feature table and dictionaries."""
    restaurants = read_table(spark, data_dir, "restaurants")
    base = restaurant_base(restaurants, read_table(spark, data_dir, "food_orders"), read_table(spark, data_dir, "reviews"))
    base_path = f"{store.root}/stage/base"
    # Restaurants with their sums are stored first: the order and review tables are
    # then read exactly once, however many parts of master use them.
    with ThreadPoolExecutor(max_workers=2) as pool:
        written = [pool.submit(write_table, base, base_path), pool.submit(write_table, label_dictionary_table(restaurants), store.dictionaries_path)]
        for done in written:
            done.result()
    base = spark.read.parquet(base_path)
    if base.where("total_orders > 0").isEmpty():
        raise NoDeliveredOrdersError("no delivered order matches a restaurant; order values cannot be computed")
    write_table(master_from_base(base, store.dictionaries(spark)), store.master_path)
    master = spark.read.parquet(store.master_path)
    write_table(feature_table(master), store.feature_table_path)
    store.mark_complete(spark, "master")
    return master


def complete_store(spark: SparkSession, data_dir: str, part: str) -> MarketStore | None:
    """The latest store of any run whose ``part`` is complete and came from this code and the tables as they are now."""
    found = folders_with(spark, data_dir, f"{_versioned(spark, data_dir)}/*/_{part}_COMPLETE")
    return MarketStore(found[0]) if found else None


def ensure_master_store(spark: SparkSession, data_dir: str, store: MarketStore | None = None) -> MarketStore:
    """A store for ``data_dir`` with master built (built now, in a new store, if none exists)."""
    if store is None:
        store = complete_store(spark, data_dir, "master") or default_store(spark, data_dir)
    if not store.is_complete(spark, "master"):
        build_master_store(spark, data_dir, store)
    return store


def split_path(store: MarketStore) -> str:
    return f"{store.root}/split"


def predictions_path(store: MarketStore, name: str) -> str:
    return f"{store.root}/predictions/{name}"


def train_market_models(spark: SparkSession, data_dir: str, store: MarketStore | None = None, fits_at_once: int = 2) -> DataFrame:
    """Split master, fit both forests, store them with hold-out scores; one summary row per model.

    Without ``store`` the job builds a new one.  ``fits_at_once`` (1 or 2) changes the time
    and memory it takes, not the forests.
    """
    store = ensure_master_store(spark, data_dir, store or default_store(spark, data_dir))
    master = store.master(spark)
    dicts = store.dictionaries(spark)
    write_table(train_test_split(master), split_path(store))
    split = spark.read.parquet(split_path(store))
    train = split.where(~F.col("is_test"))
    test = split.where(F.col("is_test"))
    n_train = train.count()
    if n_train == 0:
        raise NoTrainingRowsError("no master row is eligible for training")

    def fit_and_score(spec):
        model = fit_forest(train, spec, dicts.size(spec.target), n_train)
        # Hold-out scores come from the fitted model before it is saved, so a
        # later round-trip check compares the stored model against them.
        scored = class_probabilities(model, test, spec, keep=("restaurant_id", spec.code_column))
        write_table(
            scored.select(
                "restaurant_id",
                F.col(spec.code_column).cast("int").alias("actual_code"),
                "predicted_code",
                "probabilities",
            ),
            predictions_path(store, spec.name),
        )
        store.save_model(spark, spec.name, model)

    # The two fits are independent Spark jobs; side by side they keep the cores
    # busy while each waits on its per-level driver work.
    with ThreadPoolExecutor(max_workers=fits_at_once) as pool:
        for done in [pool.submit(fit_and_score, spec) for spec in (LOCATION, CUISINE)]:
            done.result()
    store.mark_complete(spark, "models")
    return model_summary(spark, store)


def model_summary(spark: SparkSession, store: MarketStore) -> DataFrame:
    """(model, n_train, n_test, n_classes, accuracy) from the stored split and predictions."""
    dicts = store.dictionaries(spark)
    split = spark.read.parquet(split_path(store))
    sizes = split.agg(
        F.count_if(~F.col("is_test")).cast("long").alias("n_train"),
        F.count_if(F.col("is_test")).cast("long").alias("n_test"),
    )
    frames = []
    for spec in (LOCATION, CUISINE):
        acc = accuracy(spark.read.parquet(predictions_path(store, spec.name))).select("accuracy")
        frames.append(
            attach_scalars(sizes, acc).select(
                F.lit(spec.name).alias("model"),
                "n_train",
                "n_test",
                F.lit(dicts.size(spec.target)).cast("int").alias("n_classes"),
                F.coalesce(F.col("accuracy"), F.lit(0.0)).alias("accuracy"),
            )
        )
    return frames[0].unionByName(frames[1])


def ensure_models(spark: SparkSession, data_dir: str, store: MarketStore | None = None) -> MarketStore:
    """A store for ``data_dir`` with both forests trained (trained now, in a new store, if none exists)."""
    if store is None:
        found = complete_store(spark, data_dir, "models")
        if found is not None:
            return found
        store = default_store(spark, data_dir)
    store = ensure_master_store(spark, data_dir, store)
    if not store.is_complete(spark, "models"):
        train_market_models(spark, data_dir, store)
    return store
