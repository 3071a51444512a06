"""Streaming jobs: batch-split input, restarts and back-filled rows give the batch answer."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from forkcast.operators import features, reports
from forkcast.sources.tables import FOOD_ORDERS, REVIEWS
from forkcast.streaming import jobs

from . import golden


def _drop_files(spark, rows, schema, folder, start):
    """Write each chunk of rows as one new Parquet file in ``folder``, as an upstream job would."""
    os.makedirs(folder, exist_ok=True)
    arrow_schema = pa.schema([(f.name, _ARROW[type(f.dataType).__name__]) for f in schema.fields])
    for i, chunk in enumerate(rows):
        table = pa.Table.from_pylist([dict(zip(schema.names, r)) for r in chunk], schema=arrow_schema)
        pq.write_table(table, f"{folder}/part{start + i:03d}.parquet")


_ARROW = {"LongType": pa.int64(), "StringType": pa.string(), "DoubleType": pa.float64(), "IntegerType": pa.int32(), "BooleanType": pa.bool_()}


def test_monthly_counts_survive_restart_and_backfill(spark, tmp_path):
    src, out = str(tmp_path / "orders"), str(tmp_path / "monthly")
    rows = golden.ORDER_ROWS
    _drop_files(spark, [rows[:2], rows[2:4], rows[2:4]], FOOD_ORDERS, src, 0)
    first = {r["year_month"]: r["n"] for r in jobs.monthly_orders_stream(spark, src, out, files_per_batch=1).collect()}
    assert first == {"2021-01": 2, "2021-03": 4}
    # a back-filled order for an old month arrives after a restart
    late = [(200, 1, 1, "2021-01-31", "Lunch", "Failed", "UPI", 5.0, 0.0, None), (201, 1, 1, "NA", "Lunch", "Failed", "UPI", 5.0, 0.0, None)]
    _drop_files(spark, [rows[4:], late], FOOD_ORDERS, src, 10)
    again = {r["year_month"]: r["n"] for r in jobs.monthly_orders_stream(spark, src, out, files_per_batch=1).collect()}
    every = spark.read.schema(FOOD_ORDERS).parquet(src)
    assert again == {r["year_month"]: r["n"] for r in reports.monthly_orders(every).collect()}
    assert again == {"2021-01": 3, "2021-03": 5, "2021-04": 1}
    # rerunning with nothing new counts nothing twice
    assert {r["year_month"]: r["n"] for r in jobs.monthly_orders_stream(spark, src, out).collect()} == again


def test_malformed_date_stops_the_stream(spark, tmp_path):
    src, out = str(tmp_path / "orders"), str(tmp_path / "monthly")
    bad = [(1, 1, 1, "01/02/2021", "Lunch", "Delivered", "UPI", 5.0, 0.0, None)]
    _drop_files(spark, [bad], FOOD_ORDERS, src, 0)
    with pytest.raises(Exception, match="order_date"):
        jobs.monthly_orders_stream(spark, src, out)


def test_ratings_upsert_only_changed_restaurants(spark, tmp_path):
    src, out = str(tmp_path / "reviews"), str(tmp_path / "ratings")
    rows = golden.REVIEW_ROWS
    _drop_files(spark, [rows[:3], rows[3:5]], REVIEWS, src, 0)
    jobs.restaurant_ratings_stream(spark, src, out, files_per_batch=1)
    before = spark.read.parquet(f"{out}/table").where("restaurant_id = 1").agg(F.max("batch_id")).first()[0]
    _drop_files(spark, [rows[5:], [(300, 3, None, None, None)]], REVIEWS, src, 10)
    got = {r["restaurant_id"]: (r["n_reviews"], r["avg_rating"]) for r in jobs.restaurant_ratings_stream(spark, src, out).collect()}
    every = spark.read.schema(REVIEWS).parquet(src)
    want = {r["restaurant_id"]: (r["n_reviews"], r["avg_rating"]) for r in features.restaurant_ratings(every).collect()}
    assert set(got) == set(want)
    for key, (n, avg) in want.items():
        assert got[key][0] == n and got[key][1] == pytest.approx(avg)
    after = spark.read.parquet(f"{out}/table").where("restaurant_id = 1").agg(F.max("batch_id")).first()[0]
    assert before == after


def test_request_stream_scores_each_request_once(spark, tmp_path, data_root):
    import os as _os

    from forkcast.plans import serving, training
    from forkcast.sources.tables import LOCATION_REQUESTS, read_table

    small = _os.path.join(data_root, "sf0.001")
    store = training.ensure_models(spark, small)
    requests = [tuple(r) for r in read_table(spark, small, "location_requests").orderBy("request_id").collect()]
    # one made-up request with an unknown cuisine label
    requests.append((99, "Martian", "Cafe", 500.0, "Yes", "No"))
    src, out = str(tmp_path / "requests"), str(tmp_path / "scored")
    half = len(requests) // 2
    _drop_files(spark, [requests[:half]], LOCATION_REQUESTS, src, 0)
    jobs.recommend_locations_stream(spark, src, store, out, files_per_batch=1)
    _drop_files(spark, [requests[half:]], LOCATION_REQUESTS, src, 10)
    got = [tuple(r) for r in jobs.recommend_locations_stream(spark, src, store, out, files_per_batch=1).collect()]
    assert len(got) == len(set(got))
    every = spark.read.schema(LOCATION_REQUESTS).parquet(src)
    want = {tuple(r) for r in serving.recommend_locations(spark, every, store).select(*serving.LOCATION_COLUMNS).collect()}
    assert set(got) == want
    assert 99 not in {r[0] for r in got}
    rejected = spark.read.parquet(f"{out}/rejected").collect()
    assert [(r["request_id"], r["field"], r["value"]) for r in rejected] == [(99, "cuisine_type", "Martian")]


def test_cuisine_request_stream_equals_batch_answers(spark, tmp_path, data_root):
    import os as _os

    from forkcast.plans import serving, training
    from forkcast.sources.tables import CUISINE_REQUESTS, read_table

    small = _os.path.join(data_root, "sf0.001")
    store = training.ensure_models(spark, small)
    dishes = read_table(spark, small, "dish_catalog")
    requests = [tuple(r) for r in read_table(spark, small, "cuisine_requests").orderBy("request_id").collect()]
    src, out = str(tmp_path / "requests"), str(tmp_path / "scored")
    _drop_files(spark, [requests[:2], requests[2:]], CUISINE_REQUESTS, src, 0)
    got = [tuple(r) for r in jobs.recommend_cuisines_stream(spark, src, store, dishes, out, files_per_batch=1).collect()]
    assert len(got) == len(set(got))
    every = spark.read.schema(CUISINE_REQUESTS).parquet(src)
    want = {tuple(r) for r in serving.recommend_cuisines(spark, every, store, dishes).select(*serving.CUISINE_COLUMNS).collect()}
    assert set(got) == want
