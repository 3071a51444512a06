"""The two market forests: split, fit, score and evaluate.

* The **location** forest predicts a restaurant's area code from its concept
  (cuisine, format, price, online and booking flags) and its market context.
* The **cuisine** forest predicts the cuisine code from the site (city, area),
  price and market context.

Accuracy on the hold-out rows is high because the market context features
are computed from the target itself (the order value is constant within an
area, market statistics identify the cuisine).  It measures how well the
forest recovers where restaurants are, not how good a recommendation is.

A forest is fitted for the full dictionary size, so it scores every code of
its dictionary, including codes absent from training, and position in the
probability vector equals the code.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forkcast.operators.forest import Forest, grow_forest
from forkcast.operators.recommend import most_probable_code
from forkcast.session import checkpoint_base

# Context features shared by both forests, in model order.
CONTEXT = ["competition_density", "cuisine_popularity_score", "demand_supply_gap", "avg_order_value"]

# Master columns that must be non-null for a restaurant to be used in training.
ELIGIBLE_COLUMNS = [
    "city",
    "area",
    "cuisine_type",
    "restaurant_type",
    "avg_price_for_two",
    "has_online_ordering",
    "has_table_booking",
    "avg_order_value",
]


@dataclass(frozen=True)
class ForestSpec:
    """What a forest predicts, from which inputs, and how it is grown."""

    name: str
    target: str
    code_column: str
    features: tuple[str, ...]
    features_per_split: int
    num_trees: int = 100
    max_depth: int = 30
    max_bins: int = 32
    seed: int = 42
    # Training rows used at most, about; bounds the trees, which grow with the rows.
    max_rows: int = 200_000


# Features tried per split follow floor(sqrt(#features)): 3 of 9 and 2 of 7.
LOCATION = ForestSpec(
    "location",
    "area",
    "area_encoded",
    ("cuisine_encoded", "type_encoded", "avg_price_for_two", "has_online_ordering", "has_table_booking", *CONTEXT),
    3,
)
CUISINE = ForestSpec(
    "cuisine",
    "cuisine_type",
    "cuisine_encoded",
    ("city_encoded", "area_encoded", "avg_price_for_two", *CONTEXT),
    2,
)
SPECS = {"location": LOCATION, "cuisine": CUISINE}


def train_test_split(master: DataFrame, seed: int = 42, test_parts: int = 1, of_parts: int = 5) -> DataFrame:
    """Eligible master rows with ``is_test``: the ceil(n * test_parts / of_parts) smallest hashes.

    The hash is the hex MD5 of ``'<seed>:<restaurant_id>'``, ties by smaller
    id, so the split depends on neither row order nor partitioning.  Rows are
    ranked within 4096 hash-prefix buckets (balanced, since the hash is
    uniform) and each bucket's offset is added, instead of ranking the whole
    table in one partition.
    """
    cond = F.lit(True)
    for c in ELIGIBLE_COLUMNS:
        cond = cond & F.col(c).isNotNull()
    eligible = master.where(cond).withColumn(
        "_h", F.md5(F.concat(F.lit(f"{seed}:"), F.col("restaurant_id").cast("string")))
    ).withColumn("_b", F.substring("_h", 1, 3))
    counts = eligible.groupBy("_b").agg(F.count(F.lit(1)).alias("_bn"))
    offsets = counts.select(
        "_b",
        F.coalesce(F.sum("_bn").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
        F.sum("_bn").over(Window.partitionBy()).alias("_total"),
    )
    ranked = eligible.join(F.broadcast(offsets), "_b").withColumn(
        "_rank", F.row_number().over(Window.partitionBy("_b").orderBy("_h", "restaurant_id")) + F.col("_before")
    )
    n_test = F.floor((F.col("_total") * test_parts + (of_parts - 1)) / of_parts)
    return ranked.withColumn("is_test", F.col("_rank") <= n_test).drop("_h", "_b", "_before", "_total", "_rank")


def split_table(split: DataFrame) -> DataFrame:
    """(restaurant_id, is_test, area_encoded, cuisine_encoded)."""
    return split.select("restaurant_id", "is_test", "area_encoded", "cuisine_encoded")


def assemble(df: DataFrame, spec: ForestSpec, keep: tuple[str, ...] = ("restaurant_id",)) -> DataFrame:
    """The ordered feature array of ``spec``, keeping the ``keep`` columns."""
    return df.select(*keep, F.array(*[F.col(c).cast("double") for c in spec.features]).alias("features"))


# Training rows per partition, and the least number of partitions.
ROWS_PER_PARTITION = 25_000
MIN_PARTITIONS = 8


def training_partitions(n_rows: int) -> int:
    """Partitions for ``n_rows`` training rows; depends on the data only, not on the cluster."""
    return max(MIN_PARTITIONS, -(-n_rows // ROWS_PER_PARTITION))


def training_sample(train: DataFrame, spec: ForestSpec, n_rows: int) -> DataFrame:
    """``train``, or about ``spec.max_rows`` of its rows drawn by a hash of restaurant and seed."""
    if n_rows <= spec.max_rows:
        return train
    draw = F.pmod(F.xxhash64("restaurant_id", F.lit(spec.seed)), F.lit(1 << 30))
    return train.where(draw < int((1 << 30) * spec.max_rows / n_rows))


def fit_forest(train: DataFrame, spec: ForestSpec, n_classes: int, n_rows: int | None = None) -> Forest:
    """Fit the forest of ``spec`` on training rows; labels are codes below ``n_classes``.

    ``n_rows`` (counted if not given) sets the sample.  A restaurant and the seed decide in
    which trees it is used, so the forest depends on neither row order nor partitioning.
    """
    if n_classes < 1:
        raise ValueError(f"the {spec.target} dictionary is empty; nothing to train")
    checkpoint_base(train.sparkSession)
    n_rows = train.count() if n_rows is None else n_rows
    rows = assemble(
        training_sample(train, spec, n_rows),
        spec,
        keep=(F.xxhash64("restaurant_id", F.lit(spec.seed)).alias("key"), F.col(spec.code_column).alias("label")),
    )
    trees = grow_forest(rows, n_classes, spec.num_trees, spec.features_per_split, spec.max_depth, spec.max_bins, spec.seed)
    # Grown here, once, and kept where every task finds it.
    return Forest(trees.checkpoint())


def class_probabilities(model: Forest, df: DataFrame, spec: ForestSpec, keep: tuple[str, ...]) -> DataFrame:
    """``keep`` columns plus ``probabilities`` (array, position = code) and ``predicted_code``."""
    out = assemble(df, spec, keep=keep).select(*keep, model.probabilities(F.col("features")).alias("probabilities"))
    return out.withColumn("predicted_code", most_probable_code(F.col("probabilities")).cast("int"))


def probability_rows(scored: DataFrame, code_name: str) -> DataFrame:
    """(restaurant_id, <code_name>, probability): one row per class."""
    return scored.select("restaurant_id", F.posexplode("probabilities").alias(code_name, "probability")).withColumn(
        code_name, F.col(code_name).cast("int")
    )


def feature_importance_rows(spark, models: dict[str, Forest]) -> DataFrame:
    """(model, feature, importance, rank) from each forest's impurity importances."""
    rows = []
    for name, model in models.items():
        spec = SPECS[name]
        imp = model.importances
        total = float(imp.sum())
        for f, v in zip(spec.features, imp):
            rows.append((name, f, float(v) / total if total > 0 else 0.0))
    df = spark.createDataFrame(rows, "model string, feature string, importance double")
    w = Window.partitionBy("model").orderBy(F.col("importance").desc(), F.col("feature").asc())
    return df.withColumn("rank", F.row_number().over(w).cast("int"))
