"""Hard negatives against a search of all pairs."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from forkcast.llm import hard_negatives as module
from forkcast.llm.hard_negatives import hard_negatives, leading, whole_vectors

SCHEMA = "id long, label int, vector array<double>, score int, levels string"


def brute_force(rows: list[tuple], every: int) -> list[tuple]:
    found = []
    for anchor, label, vector in rows:
        if anchor % every:
            continue
        near = sorted((-sum(a * b for a, b in zip(vector, v, strict=True)), i, other == label) for i, other, v in rows if i != anchor)
        for level, positive, _ in [x for x in near if x[2]][:5]:
            fits = [(i, -s) for s, i, same in near if not same and 50 * -level <= 100 * -s <= 95 * -level]
            found += [(anchor, positive, rank, i, -level, s) for rank, (i, s) in enumerate(fits[:3], 1)]
    return sorted(found)


def test_negatives_against_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(module, "LEAST_ROWS", 40)  # so that the rows are shared out over several slices
    rng = random.Random(7)
    # Few different vectors: many ties, and scores of zero and below.
    rows = [(i, rng.randrange(3), [rng.randrange(-3, 9) * (1.0 if i < 150 else 1e8) for _ in range(2)]) for i in range(300)]
    df = spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA)
    assert sorted(map(tuple, hard_negatives(df, F.col("id") % 10 == 0).collect())) == brute_force(rows, 10)


def test_first_of_equal_scores_lead():
    scores = np.array([[5, 7, 7, 7, 1], [1, 1, 1, 1, 1]])
    fits = np.array([[True, False, True, True, True], [False, True, True, False, False]])
    assert np.argwhere(leading(scores, fits, 1)).tolist() == [[0, 2], [1, 1]]
    assert np.argwhere(leading(scores, fits, 3)).tolist() == [[0, 0], [0, 2], [0, 3], [1, 1], [1, 2]]


def test_odd_vectors_take_no_part(spark):
    rows = [
        (0, 1, [10.0, 0.0]), (0, 1, [10.0, 0.0]), (1, 1, [10.0, 0.0]), (2, 2, [9.0, 0.0]),
        (3, None, [9.0, 0.0]), (4, 2, None), (5, 2, [9.0, None]), (None, 2, [9.0, 0.0]), (6, 2, [9.0]), (7, 2, [1e30, 0.0]), (8, 2, []),
    ]
    df = spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA)
    assert [tuple(r) for r in hard_negatives(df, F.col("id") == 0).collect()] == [(0, 1, 1, 2, 100, 90)]
    assert hard_negatives(df.limit(0), F.lit(True)).count() == 0


def test_components_are_rounded_down(spark):
    rows = [(1, 1, [0.5, -0.001]), (2, 1, [float("nan"), 1.0]), (3, 1, [float("inf"), 1.0]), (4, 1, [None, 1.0]), (5, 1, None)]
    found = whole_vectors(spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>")).orderBy("id").collect()
    assert [r.vector for r in found] == [[128.0, -1.0], None, None, None, None]
