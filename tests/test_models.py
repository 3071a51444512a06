"""Forest invariants, the hold-out split and the serving jobs on the smallest tables."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from forkcast.operators import models
from forkcast.operators.encoding import LabelDictionaries
from forkcast.plans import serving, training


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def store(spark, small):
    return training.ensure_models(spark, small)


def names(dicts: LabelDictionaries, column: str) -> dict[int, str]:
    return {r["code"]: r["label"] for r in dicts.labels(column).collect()}


def test_split_is_exact_disjoint_and_order_free(spark, small):
    master = training.ensure_master_store(spark, small).master(spark)
    a = models.split_table(models.train_test_split(master)).collect()
    b = models.split_table(models.train_test_split(master.repartition(7).orderBy(F.rand(3)))).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    n = len(a)
    n_test = sum(r["is_test"] for r in a)
    assert n_test == math.ceil(0.2 * n)
    assert len({r["restaurant_id"] for r in a}) == n


def test_summary_reports_both_models(spark, small, store):
    rows = {r["model"]: r for r in training.model_summary(spark, store).collect()}
    dicts = store.dictionaries(spark)
    assert set(rows) == {"location", "cuisine"}
    assert rows["location"]["n_classes"] == dicts.size("area")
    assert rows["cuisine"]["n_classes"] == dicts.size("cuisine_type")
    for r in rows.values():
        assert 0.0 <= r["accuracy"] <= 1.0 and r["n_train"] > 0 and r["n_test"] > 0


def test_probabilities_cover_the_full_dictionary_and_sum_to_one(spark, small, store):
    dicts = store.dictionaries(spark)
    probs = serving.run_location_test_probabilities(spark, small)
    per = probs.groupBy("restaurant_id").agg(F.count(F.lit(1)).alias("k"), F.sum("probability").alias("s")).collect()
    assert all(r["k"] == dicts.size("area") and abs(r["s"] - 1.0) < 1e-9 for r in per)
    w = Window.partitionBy("restaurant_id").orderBy(F.col("probability").desc(), F.col("area_code").desc())
    best = probs.withColumn("r", F.row_number().over(w)).where("r = 1").select("restaurant_id", "area_code")
    preds = serving.run_train_location_model(spark, small).select("restaurant_id", F.col("predicted_code").alias("area_code"))
    assert best.exceptAll(preds).count() == 0 and preds.exceptAll(best).count() == 0


def test_predictions_decode_to_dictionary_labels(spark, small, store):
    cuisines = names(store.dictionaries(spark), "cuisine_type")
    for r in serving.run_train_cuisine_model(spark, small).collect():
        assert cuisines[r["predicted_code"]] == r["predicted_cuisine"]
        assert cuisines[r["actual_code"]] == r["actual_cuisine"]


def test_feature_importances_sum_to_one(spark, small, store):
    rows = serving.run_feature_importance(spark, small).collect()
    for name, n in (("location", 9), ("cuisine", 7)):
        mine = sorted((r for r in rows if r["model"] == name), key=lambda r: r["rank"])
        assert len(mine) == n
        assert abs(sum(r["importance"] for r in mine) - 1.0) < 1e-9
        assert all(r["importance"] >= 0 for r in mine)
        assert [r["rank"] for r in mine] == list(range(1, n + 1))
        assert all(a["importance"] >= b["importance"] for a, b in zip(mine, mine[1:]))


def test_roundtrip_scores_are_identical(spark, small, store):
    for r in serving.run_model_roundtrip_check(spark, small).collect():
        assert r["n_test"] == r["n_same_prediction"] == r["n_same_probabilities"] > 0


def test_confusion_grid_and_report(spark, small, store):
    cm = serving.run_location_confusion_matrix(spark, small).collect()
    top = serving.run_most_common_test_areas(spark, small).collect()
    m = len(top)
    assert len(cm) == m * m
    for t in top:
        assert sum(c["n"] for c in cm if c["actual_code"] == t["area_code"]) <= t["n"]
    report = {r["label"]: r for r in serving.run_cuisine_classification_report(spark, small).collect()}
    preds = serving.run_train_cuisine_model(spark, small).collect()
    acc = sum(p["actual_code"] == p["predicted_code"] for p in preds) / len(preds)
    assert report["accuracy"]["f1"] == pytest.approx(acc)
    assert report["accuracy"]["support"] == report["macro avg"]["support"] == len(preds)


def test_recommendations_are_ranked_per_request(spark, small, store):
    areas, cuisines = (names(store.dictionaries(spark), c) for c in ("area", "cuisine_type"))
    rows = serving.run_recommend_locations(spark, small).collect()
    by_req: dict[int, list] = {}
    for r in rows:
        by_req.setdefault(r["request_id"], []).append(r)
    assert by_req
    for recs in by_req.values():
        recs.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in recs] == list(range(1, min(5, len(areas)) + 1))
        assert all(a["confidence_pct"] >= b["confidence_pct"] for a, b in zip(recs, recs[1:]))
        assert all(r["area"] in areas.values() and r["tier"] for r in recs)
    cuis = serving.run_recommend_cuisines(spark, small).collect()
    assert all(r["cuisine_type"] in cuisines.values() and r["dishes"] for r in cuis)


def test_missing_model_stops_serving_with_clear_error(spark, tmp_path):
    from forkcast.sources.store import MarketStore, MissingArtifactError

    with pytest.raises(MissingArtifactError, match="location model"):
        MarketStore(str(tmp_path / "empty")).load_model(spark, "location")


def _toy(spark, labels):
    rows = []
    for i, lab in enumerate(labels):
        rows.append((i, lab, lab, i % 3, 100.0 * (i % 5), i % 2, 0, 1.0, 2.0, 0.1 * lab, 50.0))
    cols = "restaurant_id long, area_encoded int, cuisine_encoded int, type_encoded int, avg_price_for_two double, has_online_ordering int, has_table_booking int, competition_density double, cuisine_popularity_score double, demand_supply_gap double, avg_order_value double"
    return spark.createDataFrame(rows, cols)


def test_separable_problem_is_learned_and_absent_class_keeps_its_slot(spark):
    train = _toy(spark, [0, 2] * 20)
    model = models.fit_forest(train, models.LOCATION, n_classes=3)
    scored = models.class_probabilities(model, _toy(spark, [0, 2, 0, 2]), models.LOCATION, keep=("restaurant_id", "area_encoded")).collect()
    for r in scored:
        assert len(r["probabilities"]) == 3
        assert r["probabilities"][1] == 0.0
        assert r["predicted_code"] == r["area_encoded"]
    dicts = LabelDictionaries.fit(spark.createDataFrame([("b",), ("c",), ("a",)], "area string"), ["area"])
    decoded = dicts.decode(spark.createDataFrame([(0,), (2,), (3,), (None,)], "c int"), "area", {"c": "n"}).collect()
    assert {r["c"]: r["n"] for r in decoded} == {0: "a", 2: "c", 3: None, None: None}


def test_many_classes_fit(spark):
    train = _toy(spark, list(range(120)) * 2)
    model = models.fit_forest(train, models.LOCATION, n_classes=120)
    assert model.numClasses == 120


def test_recommendations_equal_a_brute_force_ranking(spark, small, store):
    from forkcast.operators import recommend
    from forkcast.sources.tables import read_table

    dicts = store.dictionaries(spark)
    features = store.feature_table(spark)
    inputs = recommend.location_request_features(read_table(spark, small, "location_requests"), features, dicts)
    scored = models.class_probabilities(store.load_model(spark, "location"), inputs, models.LOCATION, keep=("request_id",)).collect()
    areas = names(dicts, "area")
    cards = {r["area"]: r for r in recommend.area_scorecard(features).collect()}
    want = set()
    for r in scored:
        order = sorted(range(len(r["probabilities"])), key=lambda c: (-r["probabilities"][c], -c))[:5]
        for rank, code in enumerate(order, start=1):
            area = areas[code]
            card = cards.get(area)
            want.add((r["request_id"], rank, area, r["probabilities"][code] * 100.0, card["area_city"] if card else None, card["tier"] if card else None))
    got = {(r["request_id"], r["rank"], r["area"], r["confidence_pct"], r["area_city"], r["tier"]) for r in serving.run_recommend_locations(spark, small).collect()}
    assert got == want


def test_cuisine_recommendations_equal_a_brute_force_ranking(spark, small, store):
    from forkcast.operators import recommend
    from forkcast.sources.tables import read_table

    dicts, features = store.dictionaries(spark), store.feature_table(spark)
    requests = read_table(spark, small, "cuisine_requests")
    inputs = recommend.cuisine_request_features(requests, features, dicts, ids=("request_id", "area"))
    inputs = recommend.with_full_context(inputs, features)
    scored = models.class_probabilities(store.load_model(spark, "cuisine"), inputs, models.CUISINE, keep=("request_id", "area")).collect()
    markets = {(r["area"], r["cuisine_type"]): r["demand_supply_gap"] for r in features.collect()}
    dishes = {r["cuisine_type"]: r["dishes"] for r in read_table(spark, small, "dish_catalog").collect()}
    cuisines, want = names(dicts, "cuisine_type"), set()
    for r in scored:
        order = sorted(range(len(r["probabilities"])), key=lambda c: (-r["probabilities"][c], -c))[:5]
        for rank, code in enumerate(order, start=1):
            gap = markets.get((r["area"], cuisines[code])) or 0.0
            want.add((r["request_id"], rank, cuisines[code], r["probabilities"][code] * 100.0, round(gap, 9), dishes.get(cuisines[code], "Various dishes")))
    rows = serving.run_recommend_cuisines(spark, small).collect()
    assert want and {(r["request_id"], r["rank"], r["cuisine_type"], r["confidence_pct"], round(r["gap"], 9), r["dishes"]) for r in rows} == want


def test_comparison_states_the_share_of_right_predictions(spark, small, store):
    got = {r["model"]: r["accuracy_pct"] for r in serving.run_model_comparison(spark, small).collect()}
    for name, rows in (("location", serving.run_train_location_model(spark, small)), ("cuisine", serving.run_train_cuisine_model(spark, small))):
        right = [r["actual_code"] == r["predicted_code"] for r in rows.collect()]
        assert got.pop(name) == pytest.approx(100 * sum(right) / len(right))
    assert not got


def test_forests_are_loaded_once_however_the_path_is_written(spark, store):
    path = store.root.removeprefix("file:")
    assert type(store)(path).load_model(spark, "cuisine") is type(store)(f"file:{path}").load_model(spark, "cuisine")
