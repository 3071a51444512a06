"""Forests that grow tree by tree on the cluster."""

from __future__ import annotations

from itertools import product

import numpy as np
from pyspark.sql import functions as F

from forkcast.operators import forest


def gini(labels: np.ndarray, weights: np.ndarray) -> float:
    total = weights.sum()
    return total - (np.bincount(labels, weights) ** 2).sum() / total


def test_a_root_takes_the_best_of_all_cuts():
    rng = np.random.default_rng(5)
    bins, labels, weights = rng.integers(0, 6, (200, 3)).astype(np.uint8), rng.integers(0, 7, 200), rng.integers(1, 4, 200)
    labels[bins[:, 1] > 2] = 3
    tree = forest.grow_tree(bins, labels, weights, 7, 3, 1, rng)
    left = {(f, cut): gini(labels[on], weights[on]) + gini(labels[~on], weights[~on]) for f, cut in product(range(3), range(5)) for on in [bins[:, f] <= cut]}
    assert (tree["feature"][0], tree["cut"][0]) == min(left, key=left.get)
    shares = forest.class_shares(bins, [tree], 7)
    on = bins[:, tree["feature"][0]] <= tree["cut"][0]
    np.testing.assert_allclose(shares[on][0], np.bincount(labels[on], weights[on], 7) / weights[on].sum())


def test_a_full_tree_tells_apart_all_rows_that_differ():
    bins = np.array(list(product(range(5), repeat=3)), np.uint8)
    labels = np.random.default_rng(1).integers(0, 9, len(bins))
    tree = forest.grow_tree(bins, labels, np.ones(len(bins), np.int64), 9, 3, 30, np.random.default_rng(2))
    assert (forest.class_shares(bins, [tree], 9).argmax(axis=1) == labels).mean() > 0.95


def _rows(spark, n: int):
    return spark.range(n).select(
        F.xxhash64("id").alias("key"), F.array((F.col("id") % 50).cast("double"), F.lit(1.0)).alias("features"), (F.col("id") % 50 * 1000).alias("label")
    )


def test_trees_take_no_room_for_classes_they_do_not_hold(spark):
    trees = forest.grow_forest(_rows(spark, 500), 50_000, 4, 2, 30, 32, 42).collect()
    assert len(trees) == 4
    for tree in trees:
        assert len(tree["codes"]) <= 50 and len(tree["feature"]) < 100


def test_row_order_and_partitions_do_not_change_a_forest(spark):
    one, other = (forest.grow_forest(rows, 50_000, 3, 1, 30, 32, 42).collect() for rows in (_rows(spark, 300), _rows(spark, 300).repartition(5)))
    assert sorted(one) == sorted(other)


def test_cuts_lie_between_values_and_a_constant_has_none(spark):
    assert forest.cut_points(_rows(spark, 100).where("features[0] < 4"), 32) == [[0.5, 1.5, 2.5], []]
    assert len(forest.cut_points(_rows(spark, 5000), 10)[0]) == 9
