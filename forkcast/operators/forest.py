"""A random forest of classifiers whose trees grow side by side on the cluster.

Features are cut into a few bins.  Each tree draws its own bootstrap sample and is grown
by one task, level by level and for all nodes of a level at once, so its work follows
the rows that are still undecided and not nodes times classes times bins.  A forest is
a table with one row per tree; leaves list only the classes that they hold.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property
from math import exp, factorial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TREE = (
    "tree int, classes int, cuts array<array<double>>, feature array<tinyint>, cut array<tinyint>, child array<int>, "
    "first array<int>, codes array<int>, weights array<int>, importance array<double>"
)
# Chances that a row is drawn at most 0, 1, 2... times into a bootstrap sample of a large table.
DRAWN = np.cumsum([exp(-1) / factorial(times) for times in range(12)])
LEAST_GAIN = 1e-9  # below it, a split only reflects rounding


def cut_points(rows: DataFrame, max_bins: int) -> list[list[float]]:
    """Where to cut each place of ``features`` into at most ``max_bins`` bins of about equally many rows.

    A feature with no more values than bins is cut between all of them.
    """
    counts = rows.select(F.posexplode("features").alias("feature", "value")).groupBy("feature", "value").agg(F.count(F.lit(1)).alias("n"))
    by_feature = Window.partitionBy("feature")
    in_order = by_feature.orderBy("value")
    ranked = counts.select(
        "feature",
        ((F.col("value") + F.lead("value").over(in_order)) / 2).alias("middle"),
        F.count(F.lit(1)).over(by_feature).alias("distinct"),
        F.floor(F.sum("n").over(in_order) * max_bins / F.sum("n").over(by_feature)).alias("bin"),
    ).withColumn("bin_before", F.coalesce(F.lag("bin").over(by_feature.orderBy(F.col("middle").asc_nulls_last())), F.lit(0)))
    chosen = F.when((F.col("distinct") <= max_bins) | (F.col("bin") > F.col("bin_before")), F.col("middle"))
    return [row["at"] for row in ranked.groupBy("feature").agg(F.sort_array(F.collect_set(chosen)).alias("at")).orderBy("feature").collect()]


def _matrix(features: pa.Array) -> np.ndarray:
    """A row per list of ``features``; all lists are equally long."""
    flat = features.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    if np.isnan(flat).any():
        raise ValueError("a forest cannot use rows with a missing feature")
    return flat.reshape(len(features), -1)


def _binned(rows: np.ndarray, cuts: list[np.ndarray]) -> np.ndarray:
    """For each value, the number of cuts below it."""
    return np.stack([np.searchsorted(at, column) for at, column in zip(cuts, rows.T, strict=True)], axis=1).astype(np.uint8)


def _times_drawn(keys: np.ndarray, tree: int) -> np.ndarray:
    """How often each row is in the bootstrap sample of ``tree``; decided by its key alone."""
    mixed = keys + np.uint64((tree + 1) * 0x9E3779B97F4A7C15 % 2**64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed = (mixed ^ (mixed >> np.uint64(shift))) * np.uint64(factor)
    return np.searchsorted(DRAWN, (mixed >> np.uint64(11)) / 2.0**53, side="right").astype(np.uint8)


def grow_tree(bins: np.ndarray, labels: np.ndarray, weights: np.ndarray, classes: int, tries: int, max_depth: int, rng: np.random.Generator) -> dict:
    """A tree over binned rows, by Gini impurity; each node tries ``tries`` features drawn at random.

    Inner nodes send rows whose bin of ``feature`` is at most ``cut`` to ``child``, others to the node
    after it.  A leaf's feature is -1; its classes and their weights start at ``first``.
    """
    width, n_bins = bins.shape[1], int(bins.max(initial=0)) + 1
    feature, cut, child = [np.full(1, -1, np.int8)], [np.zeros(1, np.int8)], [np.zeros(1, np.int32)]
    importance, leaf = np.zeros(width), np.zeros(len(labels), np.int64)
    rows, node, first, count = np.arange(len(labels)), np.zeros(len(labels), np.int64), 0, 1
    for _ in range(max_depth):
        y, w = labels[rows], weights[rows]
        tried = rng.random((count, width)).argsort(axis=1)[:, :tries]
        best, best_feature, best_cut = np.full(count, LEAST_GAIN), np.full(count, -1), np.zeros(count, np.int64)
        for column in tried.T:
            # In the order of node, class and bin, a class's weight so far is what lies left of a cut.
            order = np.sort((((node * classes + y) * n_bins + bins[rows, column[node]]) << 4) + w)
            drawn, place = order & 15, order >> 4
            group, bin_ = np.divmod(place, n_bins)
            starts = np.flatnonzero(np.diff(group, prepend=-1))
            sizes, sums = np.diff(starts, append=len(order)), np.add.reduceat(drawn, starts)
            left = np.cumsum(drawn) - drawn - np.repeat(np.cumsum(sums) - sums, sizes)
            right = np.repeat(sums, sizes) - left
            cell = group // classes * n_bins + bin_
            n, squares, lost = (
                np.bincount(cell, values, count * n_bins).reshape(count, n_bins).cumsum(axis=1)
                for values in (drawn, drawn * (2 * left + drawn), drawn * (2 * right - drawn))
            )
            n_all, all_squares = n[:, -1:], squares[:, -1:]
            cuttable = (n > 0) & (n < n_all)
            gain = squares / np.maximum(n, 1) + (all_squares - lost) / np.maximum(n_all - n, 1) - all_squares / np.maximum(n_all, 1)
            gain[~cuttable] = 0
            at = gain.argmax(axis=1)
            gain = gain[np.arange(count), at]
            won = gain > best
            best[won], best_feature[won], best_cut[won] = gain[won], column[won], at[won]
        split = best_feature >= 0
        importance += np.bincount(best_feature[split], best[split], width)
        after = first + count + 2 * (np.cumsum(split) - 1)
        feature[-1], cut[-1], child[-1] = best_feature.astype(np.int8), best_cut.astype(np.int8), np.where(split, after, 0).astype(np.int32)
        moved = split[node]
        rows, node = rows[moved], node[moved]
        if not len(rows):
            break
        node = after[node] - first - count + (bins[rows, best_feature[node]] > best_cut[node])
        first, count = first + count, 2 * int(split.sum())
        leaf[rows] = first + node
        # Rows of nodes that hold one class are done.
        held = np.zeros(count, np.int64)
        held[node] = labels[rows]
        undecided = (np.bincount(node, labels[rows] != held[node], count) > 0)[node]
        rows, node = rows[undecided], node[undecided]
        feature.append(np.full(count, -1, np.int8))
        cut.append(np.zeros(count, np.int8))
        child.append(np.zeros(count, np.int32))
        if not len(rows):
            break
    held, at = np.unique(leaf * classes + labels, return_inverse=True)
    return {
        "feature": np.concatenate(feature),
        "cut": np.concatenate(cut),
        "child": np.concatenate(child),
        "first": np.searchsorted(held, np.arange(first + count + 1) * classes).astype(np.int32),
        "codes": (held % classes).astype(np.int32),
        "weights": np.bincount(at, weights).astype(np.int32),
        "importance": importance / max(importance.sum(), LEAST_GAIN),
    }


def grow_forest(rows: DataFrame, classes: int, trees: int, tries: int, max_depth: int, max_bins: int, seed: int) -> DataFrame:
    """A table of ``trees`` trees fitted to ``rows`` (key, features, label)."""
    points = cut_points(rows, max_bins)

    def bagged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cuts = [np.array(at, np.float64) for at in points]
        for batch in batches:
            bins = _binned(_matrix(batch["features"]), cuts)
            keys, labels = batch["key"].to_numpy().view(np.uint64), batch["label"].to_numpy()
            for tree in range(trees):
                times = _times_drawn(keys, tree)
                drawn = times > 0
                sample = np.column_stack([bins[drawn], times[drawn]])
                yield pa.RecordBatch.from_pydict({"tree": pa.array([tree], pa.int32()), "sample": [sample.tobytes()], "labels": [labels[drawn].tobytes()]})

    def grown(parts: pa.Table) -> pa.Table:
        tree = parts["tree"][0].as_py()
        labels = np.frombuffer(b"".join(parts["labels"].to_pylist()), np.int32).astype(np.int64)
        sample = np.frombuffer(b"".join(parts["sample"].to_pylist()), np.uint8).reshape(len(labels), -1)
        found = grow_tree(sample[:, :-1], labels, sample[:, -1].astype(np.int64), classes, tries, max_depth, np.random.default_rng([seed, tree]))
        about = {"tree": pa.array([tree], pa.int32()), "classes": pa.array([classes], pa.int32()), "cuts": pa.array([points], pa.list_(pa.list_(pa.float64())))}
        return pa.table(about | {name: [values] for name, values in found.items()})

    samples = rows.select("key", "features", F.col("label").cast("int")).mapInArrow(bagged, "tree int, sample binary, labels binary")
    return samples.repartition(trees, "tree").groupBy("tree").applyInArrow(grown, TREE)


class Forest:
    """A fitted forest over its table of trees; tasks that score rows share one copy of it."""

    def __init__(self, trees: DataFrame) -> None:
        self.trees = trees
        self._shared: Broadcast | None = None

    @classmethod
    def load(cls, trees: DataFrame) -> Forest:
        """A stored forest, read now, so that a damaged one fails here."""
        forest = cls(trees)
        forest.share()
        return forest

    @cached_property
    def numClasses(self) -> int:
        """Number of classes, under the name that ``pyspark.ml`` models give it."""
        return self.trees.select("classes").first()[0]

    @cached_property
    def importances(self) -> np.ndarray:
        """Mean decrease in impurity by feature, as a share of each tree's."""
        return np.array([row[0] for row in self.trees.orderBy("tree").select("importance").collect()]).mean(axis=0)

    def share(self) -> Broadcast:
        """The trees as arrays, broadcast; their size is bounded by the rows that they were fitted on."""
        if self._shared is not None:
            return self._shared
        table = self.trees.orderBy("tree").drop("importance", "tree", "classes", "cuts").toArrow()
        trees = [{name: table[name][at].values.to_numpy() for name in table.column_names} for at in range(table.num_rows)]
        cuts = [np.array(at, np.float64) for at in self.trees.select("cuts").first()[0]]
        self._shared = self.trees.sparkSession.sparkContext.broadcast((cuts, trees))
        return self._shared

    def probabilities(self, features: Column) -> Column:
        """Mean share of each class in the leaves that a row of ``features`` falls into."""
        shared, classes = self.share(), self.numClasses

        @F.arrow_udf("array<double>")
        def score(features: pa.Array) -> pa.Array:
            cuts, trees = shared.value
            total = class_shares(_binned(_matrix(features), cuts), trees, classes)
            return pa.ListArray.from_arrays(np.arange(len(features) + 1, dtype=np.int32) * classes, total.ravel())

        return score(features)


def class_shares(bins: np.ndarray, trees: list[dict], classes: int) -> np.ndarray:
    """The mean over ``trees`` of the class shares in each row's leaf."""
    total = np.zeros(len(bins) * classes)
    for tree in trees:
        node, moving = np.zeros(len(bins), np.int64), np.arange(len(bins))
        while True:
            moving = moving[tree["feature"][node[moving]] >= 0]
            if not len(moving):
                break
            at = node[moving]
            node[moving] = tree["child"][at] + (bins[moving, tree["feature"][at]] > tree["cut"][at])
        start, size = tree["first"][node], tree["first"][node + 1] - tree["first"][node]
        row = np.repeat(np.arange(len(bins)), size)
        held = np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size) + np.repeat(start, size)
        weights = tree["weights"][held]
        total[row * classes + tree["codes"][held]] += weights / np.bincount(row, weights, len(bins))[row]
    return total.reshape(len(bins), classes) / max(1, len(trees))
