"""Jobs over the market store: scorecards, request encoding, forests and recommendations.

Each ``run_*`` function takes a session and the folder of source tables.  It
uses the store built for those tables (building master or training the
forests first when the store lacks them), so the forests are fitted once and
every later job only loads and scores them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forkcast.operators import evaluation, models, openings, recommend
from forkcast.operators.encoding import LabelDictionaries
from forkcast.operators.models import CUISINE, LOCATION
from forkcast.plans import training
from forkcast.session import new_id, shared_dir, work_dir
from forkcast.sources.output import publish, write_table
from forkcast.sources.store import MarketStore
from forkcast.sources.tables import read_table

# Settings of a precomputed request: the interface's defaults.
DEFAULT_PRICE = 500.0
DEFAULT_FLAG = "Yes"


def run_build_master_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store master, the feature table and the dictionaries; returns master."""
    return training.build_master_store(spark, data_dir, training.default_store(spark, data_dir))


def run_train_market_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and store both forests; one accuracy row per model."""
    return training.train_market_models(spark, data_dir)


def run_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out accuracy of both forests side by side, in percent."""
    store = training.ensure_models(spark, data_dir)
    summary = training.model_summary(spark, store)
    return summary.select("model", (F.col("accuracy") * F.lit(100.0)).alias("accuracy_pct"))


def run_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seeded 80/20 hold-out split of eligible restaurants."""
    store = training.ensure_master_store(spark, data_dir)
    return models.split_table(models.train_test_split(store.master(spark)))


def _predictions(spark: SparkSession, data_dir: str, name: str) -> tuple[MarketStore, DataFrame, LabelDictionaries]:
    store = training.ensure_models(spark, data_dir)
    return store, spark.read.parquet(training.predictions_path(store, name)), store.dictionaries(spark)


def _decoded(pred: DataFrame, dicts: LabelDictionaries, target: str, suffix: str) -> DataFrame:
    names = {"actual_code": f"actual_{suffix}", "predicted_code": f"predicted_{suffix}"}
    return dicts.decode(pred, target, names).select("restaurant_id", *[x for pair in names.items() for x in pair])


def run_train_location_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out predictions of the stored location forest."""
    _, pred, dicts = _predictions(spark, data_dir, "location")
    return _decoded(pred, dicts, "area", "area")


def run_train_cuisine_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out predictions of the stored cuisine forest."""
    _, pred, dicts = _predictions(spark, data_dir, "cuisine")
    return _decoded(pred, dicts, "cuisine_type", "cuisine")


def run_location_test_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of every area code for every hold-out restaurant."""
    _, pred, _ = _predictions(spark, data_dir, "location")
    return models.probability_rows(pred, "area_code")


def run_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impurity importances of both stored forests, ranked per model."""
    store = training.ensure_models(spark, data_dir)
    loaded = {name: store.load_model(spark, name) for name in ("location", "cuisine")}
    return models.feature_importance_rows(spark, loaded)


def run_most_common_test_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent true areas among the hold-out rows."""
    store = training.ensure_master_store(spark, data_dir)
    split = models.train_test_split(store.master(spark))
    return evaluation.most_common_test_areas(split, store.dictionaries(spark))


def run_location_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts of the location forest over the ten most common hold-out areas."""
    store, pred, dicts = _predictions(spark, data_dir, "location")
    split = spark.read.parquet(training.split_path(store))
    classes = evaluation.most_common_test_areas(split, dicts)
    return evaluation.confusion_matrix(pred, classes, dicts, "area")


def run_cuisine_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-cuisine precision, recall and F1 with accuracy and averages."""
    _, pred, dicts = _predictions(spark, data_dir, "cuisine")
    return evaluation.classification_report(pred, dicts, "cuisine_type")


def run_model_roundtrip_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both stored forests and compare their hold-out scores with those taken before saving."""
    store = training.ensure_models(spark, data_dir)
    split = spark.read.parquet(training.split_path(store))
    test = split.where(F.col("is_test"))
    frames = []
    for spec in (LOCATION, CUISINE):
        loaded = store.load_model(spark, spec.name, fresh=True)
        after = models.class_probabilities(loaded, test, spec, keep=("restaurant_id",)).select(
            "restaurant_id", F.col("predicted_code").alias("_code_after"), F.col("probabilities").alias("_p_after")
        )
        before = spark.read.parquet(training.predictions_path(store, spec.name))
        both = before.join(after, "restaurant_id", "full_outer")
        same_p = F.coalesce(
            (F.size("probabilities") == F.size("_p_after"))
            & F.aggregate(
                F.zip_with("probabilities", "_p_after", lambda x, y: F.abs(x - y) <= F.lit(1e-12)),
                F.lit(True),
                lambda acc, ok: acc & ok,
            ),
            F.lit(False),
        )
        frames.append(
            both.agg(
                F.count(F.lit(1)).alias("n_test"),
                F.count_if(F.coalesce(F.col("predicted_code") == F.col("_code_after"), F.lit(False))).alias("n_same_prediction"),
                F.count_if(same_p).alias("n_same_probabilities"),
            ).select(
                F.lit(spec.name).alias("model"),
                F.col("n_test").cast("long"),
                F.col("n_same_prediction").cast("long"),
                F.col("n_same_probabilities").cast("long"),
            )
        )
    return frames[0].unionByName(frames[1])


# -- serving without forests ------------------------------------------------


def rejected_requests_dir(spark: SparkSession, data_dir: str, name: str = "rejected_requests") -> str:
    """The lasting folder of rejected requests; ``sources.output.latest_published`` reads the latest ones."""
    return shared_dir(spark, data_dir, "outputs", name)


def _write_rejected(spark: SparkSession, data_dir: str, rejected: DataFrame, name: str) -> None:
    """Publish rejected requests where other processes find them (see :func:`rejected_requests_dir`)."""
    publish(rejected, rejected_requests_dir(spark, data_dir, name))


def run_areas_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (city, area) pairs among restaurants."""
    return recommend.areas_by_city(read_table(spark, data_dir, "restaurants"))


def _features(spark: SparkSession, data_dir: str) -> tuple[MarketStore, DataFrame, LabelDictionaries]:
    store = training.ensure_master_store(spark, data_dir)
    return store, store.feature_table(spark), store.dictionaries(spark)


def run_location_request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Location-model inputs for the location requests; rejected requests are written."""
    store, features, dicts = _features(spark, data_dir)
    requests = read_table(spark, data_dir, "location_requests")
    _write_rejected(spark, data_dir, recommend.rejected_requests(requests, "location", recommend.LOCATION_FIELDS, dicts), "rejected_location_requests")
    return recommend.location_request_features(requests, features, dicts)


def run_cuisine_request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cuisine-model inputs for the cuisine requests; rejected requests are written."""
    store, features, dicts = _features(spark, data_dir)
    requests = read_table(spark, data_dir, "cuisine_requests")
    _write_rejected(spark, data_dir, recommend.rejected_requests(requests, "cuisine", recommend.CUISINE_FIELDS, dicts), "rejected_cuisine_requests")
    return recommend.cuisine_request_features(requests, features, dicts)


def run_rejected_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests that cannot be scored, with the offending field; also written to the store."""
    store, _, dicts = _features(spark, data_dir)
    rejected = recommend.all_rejected_requests(
        read_table(spark, data_dir, "location_requests"), read_table(spark, data_dir, "cuisine_requests"), dicts
    )
    return spark.read.parquet(publish(rejected, rejected_requests_dir(spark, data_dir)))


def run_area_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """City, rating, competition, gap and tier per area."""
    _, features, _ = _features(spark, data_dir)
    return recommend.area_scorecard(features)


def run_market_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Competition, gap, tier and dishes for every area and cuisine label."""
    _, features, dicts = _features(spark, data_dir)
    return recommend.market_scorecard(features, dicts, read_table(spark, data_dir, "dish_catalog"))


def run_area_quick_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restaurant count, rating, order value and orders per area, with display texts."""
    _, features, _ = _features(spark, data_dir)
    return recommend.area_quick_stats(features)


# -- recommendations --------------------------------------------------------


def score_locations(
    requests: DataFrame,
    model,
    dicts: LabelDictionaries,
    features: DataFrame,
    scorecard: DataFrame,
    ids: tuple[str, ...] = ("request_id",),
    k: int = 5,
) -> DataFrame:
    """Top-k areas for each valid location request under ``model``, with the area scorecard."""
    inputs = recommend.location_request_features(requests, features, dicts, ids=ids)
    scored = models.class_probabilities(model, recommend.with_full_context(inputs, features), LOCATION, keep=ids)
    top = recommend.explode_top_k(scored, list(ids), k=k)
    return recommend.attach_area_scorecard(top, dicts, scorecard)


def recommend_locations(
    spark: SparkSession, requests: DataFrame, store: MarketStore, ids: tuple[str, ...] = ("request_id",), k: int = 5
) -> DataFrame:
    """Top-k areas for each valid location request under the stored forest."""
    features = store.feature_table(spark)
    return score_locations(
        requests,
        store.load_model(spark, "location"),
        store.dictionaries(spark),
        features,
        recommend.area_scorecard(features),
        ids,
        k,
    )


def score_cuisines(
    requests: DataFrame,
    model,
    dicts: LabelDictionaries,
    features: DataFrame,
    scorecard: DataFrame,
    ids: tuple[str, ...] = ("request_id", "area"),
    k: int = 5,
) -> DataFrame:
    """Top-k cuisines for each valid cuisine request under ``model``, with the market scorecard."""
    inputs = recommend.cuisine_request_features(requests, features, dicts, ids=ids)
    scored = models.class_probabilities(model, recommend.with_full_context(inputs, features), CUISINE, keep=ids)
    top = recommend.explode_top_k(scored, list(ids), k=k)
    return recommend.attach_market_scorecard(top, dicts, scorecard, "area")


def recommend_cuisines(
    spark: SparkSession,
    requests: DataFrame,
    store: MarketStore,
    dish_catalog: DataFrame,
    ids: tuple[str, ...] = ("request_id", "area"),
    k: int = 5,
) -> DataFrame:
    """Top-k cuisines for each valid cuisine request, with the market scorecard and dishes."""
    dicts = store.dictionaries(spark)
    features = store.feature_table(spark)
    card = recommend.market_scorecard(features, dicts, dish_catalog)
    return score_cuisines(requests, store.load_model(spark, "cuisine"), dicts, features, card, ids, k)


LOCATION_COLUMNS = ["request_id", "rank", "area", "confidence_pct", "area_city", "avg_rating", "competition", "gap", "tier"]
CUISINE_COLUMNS = ["request_id", "rank", "cuisine_type", "confidence_pct", "competition", "gap", "tier", "dishes"]


def run_recommend_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five ranked areas per location request; rejected requests are written."""
    store = training.ensure_models(spark, data_dir)
    requests = read_table(spark, data_dir, "location_requests")
    dicts = store.dictionaries(spark)
    _write_rejected(spark, data_dir, recommend.rejected_requests(requests, "location", recommend.LOCATION_FIELDS, dicts), "rejected_location_requests")
    return recommend_locations(spark, requests, store).select(*LOCATION_COLUMNS)


def run_recommend_cuisines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five ranked cuisines per cuisine request; rejected requests are written."""
    store = training.ensure_models(spark, data_dir)
    requests = read_table(spark, data_dir, "cuisine_requests")
    dicts = store.dictionaries(spark)
    _write_rejected(spark, data_dir, recommend.rejected_requests(requests, "cuisine", recommend.CUISINE_FIELDS, dicts), "rejected_cuisine_requests")
    dishes = read_table(spark, data_dir, "dish_catalog")
    return recommend_cuisines(spark, requests, store, dishes).select(*CUISINE_COLUMNS)


def run_audit_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gaps of each request's recommended markets beside the widest and the mean gap it could have had."""
    store = training.ensure_models(spark, data_dir)
    dicts, gaps = store.dictionaries(spark), openings.market_gaps(store.feature_table(spark))
    areas = recommend_locations(spark, read_table(spark, data_dir, "location_requests"), store, ids=("request_id", "cuisine_type"))
    dishes = read_table(spark, data_dir, "dish_catalog")
    cuisines = recommend_cuisines(spark, read_table(spark, data_dir, "cuisine_requests"), store, dishes)
    # One after the other, and stored: only one forest is at work, and each scores its requests once.
    path = work_dir(spark, data_dir, "audit", new_id())
    write_table(openings.audited(areas, gaps, dicts, "location", "cuisine_type"), f"{path}/location")
    write_table(openings.audited(cuisines, gaps, dicts, "cuisine", "area"), f"{path}/cuisine")
    return spark.read.parquet(f"{path}/location", f"{path}/cuisine")


def run_location_opportunity_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top five areas for every existing (cuisine, format) concept at default settings."""
    store = training.ensure_models(spark, data_dir)
    restaurants = read_table(spark, data_dir, "restaurants")
    concepts = (
        restaurants.where(F.col("cuisine_type").isNotNull() & F.col("restaurant_type").isNotNull())
        .select("cuisine_type", "restaurant_type")
        .distinct()
        .select(
            "cuisine_type",
            "restaurant_type",
            F.lit(DEFAULT_PRICE).alias("avg_price_for_two"),
            F.lit(DEFAULT_FLAG).alias("online_ordering"),
            F.lit(DEFAULT_FLAG).alias("table_booking"),
        )
    )
    out = recommend_locations(spark, concepts, store, ids=("cuisine_type", "restaurant_type"))
    return out.select("cuisine_type", "restaurant_type", "rank", "area", "confidence_pct", "area_city", "gap", "tier")


def run_cuisine_opportunity_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top five cuisines for every existing (city, area) site at the default budget."""
    store = training.ensure_models(spark, data_dir)
    sites = recommend.areas_by_city(read_table(spark, data_dir, "restaurants")).withColumn("budget", F.lit(DEFAULT_PRICE))
    dishes = read_table(spark, data_dir, "dish_catalog")
    out = recommend_cuisines(spark, sites, store, dishes, ids=("city", "area"))
    return out.select("city", "area", "rank", "cuisine_type", "confidence_pct", "competition", "gap", "tier", "dishes")
