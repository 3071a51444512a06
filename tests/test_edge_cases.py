"""Edge cases: constant columns, bin edges, ties, tier boundaries, malformed dates, CSV text."""

from __future__ import annotations

import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from forkcast.functions.scalar import AREA_TIERS, opportunity_tier, round_half_even
from forkcast.operators import features, profiling, recommend, reports
from forkcast.operators.quantiles import exact_quantiles
from forkcast.sources.csv_io import read_csv, write_csv


def test_equal_density_everywhere_scales_to_zero(spark):
    base = spark.createDataFrame(
        [(1, "A", "x", 2.0, 3), (2, "B", "x", 1.0, 1), (3, "B", None, 5.0, 9)],
        "restaurant_id long, area string, cuisine_type string, avg_rating double, total_orders long",
    )
    rows = features.market_stats(base).collect()
    assert {r["competition_norm"] for r in rows} == {0.0}
    assert len(rows) == 2


def test_null_group_keys_are_not_reported(spark):
    df = spark.createDataFrame([("a",), (None,), ("a",)], "city string")
    assert {tuple(r) for r in reports.restaurants_per_city(df).collect()} == {("a", 2)}


def test_constant_column_has_null_correlations(spark):
    facts = spark.createDataFrame(
        [(1.0, 5.0, 1.0, 2.0, 3.0), (2.0, 5.0, 3.0, 2.5, None), (3.0, 5.0, 2.0, 4.0, 4.0)],
        "total_amount double, discount_applied double, delivery_time_mins double, avg_price_for_two double, overall_rating double",
    )
    r = {(x["col_a"], x["col_b"]): x["r"] for x in reports.correlation_matrix(facts).collect()}
    assert len(r) == 25
    assert r[("discount_applied", "total_amount")] is None
    assert r[("discount_applied", "discount_applied")] is None
    assert r[("total_amount", "total_amount")] == 1.0
    assert r[("total_amount", "delivery_time_mins")] == pytest.approx(0.5)
    # pairwise deletion: rating pairs use only the two rows with a rating
    assert r[("total_amount", "overall_rating")] == pytest.approx(1.0)
    assert r[("overall_rating", "total_amount")] == r[("total_amount", "overall_rating")]


def test_maximum_lands_in_last_bin_and_counts_add_up(spark):
    reviews = spark.createDataFrame([(1.0,), (1.5,), (5.0,), (5.0,), (None,)], "overall_rating double")
    bins = reports.rating_histogram(reviews).orderBy("bin").collect()
    assert len(bins) == 20
    assert bins[19]["n"] == 2 and bins[0]["n"] == 1
    assert sum(b["n"] for b in bins) == 4
    assert bins[0]["bin_lo"] == 1.0 and bins[19]["bin_hi"] == pytest.approx(5.0)


def test_single_value_histogram_widens_range(spark):
    reviews = spark.createDataFrame([(3.0,), (3.0,)], "overall_rating double")
    bins = reports.rating_histogram(reviews).orderBy("bin").collect()
    assert bins[0]["bin_lo"] == 2.5 and bins[19]["bin_hi"] == pytest.approx(3.5)
    assert sum(b["n"] for b in bins) == 2
    assert reports.rating_density(reviews).count() == 0


def test_density_matches_direct_sum(spark):
    values = [1.0, 2.0, 2.0, 4.5]
    reviews = spark.createDataFrame([(v,) for v in values], "overall_rating double")
    rows = reports.rating_density(reviews).orderBy("point").collect()
    assert len(rows) == 200
    n = len(values)
    mean = sum(values) / n
    sd = math.sqrt(sum((v - mean) ** 2 for v in values) / (n - 1))
    h = sd * n ** -0.2
    x = rows[57]["x"]
    want = sum(math.exp(-(((x - v) / h) ** 2) / 2) for v in values) / (n * h * math.sqrt(2 * math.pi))
    assert rows[57]["density"] == pytest.approx(want)
    assert rows[57]["scaled"] == pytest.approx(want * n * 3.5 / 20)


def test_tied_probabilities_rank_higher_code_first(spark):
    df = spark.createDataFrame([(1, [0.25, 0.5, 0.25])], "id long, probabilities array<double>")
    top = recommend.explode_top_k(df, ["id"], k=5).orderBy("rank").collect()
    assert [(r["rank"], r["code"]) for r in top] == [(1, 1), (2, 2), (3, 0)]
    assert [r["confidence_pct"] for r in top] == [50.0, 25.0, 25.0]
    best = df.select(recommend.most_probable_code(F.col("probabilities")).alias("c")).first()["c"]
    assert best == 1
    tie = spark.createDataFrame([([0.5, 0.5],)], "probabilities array<double>")
    assert tie.select(recommend.most_probable_code(F.col("probabilities"))).first()[0] == 1


def test_tier_boundaries_are_strict(spark):
    df = spark.createDataFrame([(0.1,), (0.0,), (0.1000001,), (-1.0,), (0.05,)], "gap double")
    got = [r[0] for r in df.select(opportunity_tier("gap", AREA_TIERS)).collect()]
    assert got == ["Moderate Opportunity", "High Competition", "Strong Opportunity", "High Competition", "Moderate Opportunity"]


def test_rounding_uses_the_stored_binary_value(spark):
    df = spark.createDataFrame([(2.675,), (2.665,), (0.125,), (None,)], "x double")
    got = [r[0] for r in df.select(round_half_even("x", 2)).collect()]
    assert got == [round(2.675, 2), round(2.665, 2), round(0.125, 2), None]


def test_exact_quantiles_interpolate(spark):
    df = spark.createDataFrame([("a", float(v)) for v in (4, 1, 3, 2)] + [("b", 7.0)] + [("c", None)], "k string, v double")
    got = {r["k"]: (r["q0"], r["q1"], r["q2"]) for r in exact_quantiles(df, ["k"], "v", [0.25, 0.5, 0.75], partitions=3).collect()}
    assert got == {"a": (1.75, 2.5, 3.25), "b": (7.0, 7.0, 7.0)}


def test_exact_quantiles_with_a_hot_value(spark):
    import numpy as np

    vals = [5.0] * 300 + [float(i) for i in range(200)]
    df = spark.createDataFrame([("k", v) for v in vals], "k string, v double")
    q = exact_quantiles(df, ["k"], "v", [0.1, 0.5, 0.9], partitions=4).first()
    assert (q["q0"], q["q1"], q["q2"]) == pytest.approx(tuple(np.quantile(vals, [0.1, 0.5, 0.9])))


def test_exact_quantiles_of_long_columns(spark):
    import numpy as np

    rng = np.random.default_rng(5)
    columns = {"ids": np.arange(40_000) * 7.0, "skewed": np.floor(rng.exponential(3, 30_000)), "wide": rng.normal(0, 1e9, 20_001), None: np.full(9_000, -2.0)}
    probs = [0.0, 0.0003, 0.25, 0.5, 0.75, 0.999, 1.0]
    df = spark.createDataFrame([(k, float(v)) for k, values in columns.items() for v in rng.permutation(values)], "k string, v double")
    for row in exact_quantiles(df, ["k"], "v", probs).collect():
        assert row[1:] == pytest.approx(tuple(np.quantile(columns.pop(row["k"]), probs)))
    assert not columns


def test_duplicate_rows_treat_nulls_as_equal(spark):
    df = spark.createDataFrame([(1, None), (1, None), (1, None), (2, "x")], "a long, b string")
    r = profiling.duplicate_rows({"t": df}).first()
    assert (r["n_rows"], r["n_duplicates"]) == (4, 2)


def test_duplicate_rows_are_counted_without_moving_their_text(spark, capsys):
    df = spark.createDataFrame([(None, 5, "a"), (5, None, "a"), (5, None, "a"), (5, 5, ""), (5, 5, None)], "x int, y int, words string")
    found = profiling.duplicate_rows({"t": df})
    assert (found.first()["n_rows"], found.first()["n_duplicates"]) == (5, 1)
    found.explain()
    assert "hashpartitioning(_digest" in (plan := capsys.readouterr().out) and "hashpartitioning(x" not in plan


def test_csv_round_trip_keeps_every_text(spark):
    # The names are made up for the test; they carry the characters CSV must survive.
    names = ["  Urban Table ", 'Say "Hi"', "Rice, Roti & Oven", "CAFÉ Ünïcode 東京", "line\nbreak", "", None, "plain"]
    df = spark.createDataFrame([(i, n, float(i) / 3) for i, n in enumerate(names)], "id long, name string, x double")
    folder = tempfile.mkdtemp(prefix="csv-", dir=os.environ.get("TMPDIR", "/tmp")) + "/out"
    write_csv(df.repartition(3), folder)
    back = {r["id"]: (r["name"], r["x"]) for r in read_csv(spark, folder, df.schema).collect()}
    assert back == {i: (n, float(i) / 3) for i, n in enumerate(names)}
    text = "".join(open(os.path.join(folder, f), encoding="utf-8").read() for f in sorted(os.listdir(folder)) if f.startswith("part-"))
    assert '"  Urban Table "' in text and '"Say ""Hi"""' in text and '"Rice, Roti & Oven"' in text
    assert ',"",' in text and "\n6,,2.0\n" in text
    assert all(open(os.path.join(folder, f), encoding="utf-8").readline() == "id,name,x\n" for f in os.listdir(folder) if f.startswith("part-"))


def test_preview_is_the_first_rows_by_key(spark, sf0001):
    from forkcast.plans.profiling import run_table_preview
    from forkcast.sources.tables import read_stored

    got = run_table_preview(spark, sf0001).where("table_name = 'food_orders'").orderBy("rank").collect()
    assert [r["rank"] for r in got] == [1, 2, 3, 4, 5]
    import json

    ids = [json.loads(r["row_json"])["order_id"] for r in got]
    all_ids = sorted(r["order_id"] for r in read_stored(spark, sf0001, "food_orders").select("order_id").collect())
    assert ids == all_ids[:5]


def test_csv_source_nulls_tokens_and_casts_by_name(spark, tmp_path):
    from forkcast.sources.csv_io import read_csv_source
    from forkcast.sources.tables import DINERS

    # A made-up export: columns out of order, missing-value tokens, doubled quotes.
    path = tmp_path / "diners.csv"
    path.write_text('is_premium_user,customer_id,age\nTrue,1,25\nFalse,2,NA\n,3,\nnull,"4",40\n')
    got = {r["customer_id"]: (r["age"], r["is_premium_user"]) for r in read_csv_source(spark, str(path), DINERS).collect()}
    assert got == {1: (25, True), 2: (None, False), 3: (None, None), 4: (40, None)}
