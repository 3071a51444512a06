"""Mine hard negatives: rows of other labels that lie nearly as close to an anchor as its positives.

Anchors meet all other rows in blocks.  A block passes on only the pairs that can still
count: its closest rows of the anchor's label and then, once the positives are known, the
first rows in each positive's window.  These pairs are shuffled by anchor and sorted by
(anchor, descending score, id), and one pass over the sorted pairs opens a window at each
positive and gives out the negatives that fall into it, so no anchor's pairs are ever held
together.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forkcast.llm.storage import stored

SLICE = 1 << 21  # numbers in the candidates that a task holds, and scores it finds at once
LEAST_ROWS = 1 << 12  # smaller slices aren't worth a task
EXACT = 2.0**53  # whole numbers up to here are exact in double precision
_PAIR = "anchor_id long, score long, other boolean, id long"


def windows(positive: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lowest and highest score of a negative: 50 to 95 hundredths of the positive's score."""
    return -(-positive // 2), positive - -(-positive // 20)


def leading(scores: np.ndarray, fits: np.ndarray, count: int) -> np.ndarray:
    """Where the ``count`` highest scores that fit lie in each row; of equal ones the first columns lead."""
    values = np.where(fits, scores, np.iinfo(np.int64).min)
    if values.shape[1] > count:
        least = np.partition(values, -count, axis=1)[:, -count, None]
        above, level = values > least, values == least
        fits = fits & (above | (level & (np.cumsum(level, axis=1) <= count - above.sum(axis=1, keepdims=True))))
    return fits


def products(anchors: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Inner products of whole-numbered vectors, exact up to 2**63."""
    longest = np.sqrt((anchors * anchors).sum(axis=1).max(initial=0) * (vectors * vectors).sum(axis=1).max(initial=0))
    if longest < EXACT:
        return (anchors @ vectors.T).astype(np.int64)
    return anchors.astype(np.int64) @ vectors.astype(np.int64).T


def _ids(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("id").to_numpy()


def _labels(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("label").to_numpy()


def _vectors(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("vector").flatten().to_numpy().reshape(batch.num_rows, -1)


def _met(rows: DataFrame, asking: DataFrame, slices: int, other: bool, choose: Callable[..., np.ndarray]) -> DataFrame:
    """Pairs that ``choose`` takes when the anchors meet all rows, slice by slice.

    In a slice the candidates come first and are held; the anchors then stream past.
    """
    sliced = rows.withColumns({"slice": F.pmod(F.xxhash64("id"), F.lit(slices)).cast("int"), "asks": F.lit(False)})
    everywhere = asking.withColumns({"slice": F.explode(F.sequence(F.lit(0), F.lit(slices - 1))), "asks": F.lit(True)})

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here, parts, held = None, [], []
        for batch in batches:
            keys = list(zip(*(batch.column(k).to_pylist() for k in ("slice", "size", "asks")), strict=True))
            changes = [i for i in range(1, len(keys)) if keys[i] != keys[i - 1]]
            for start, end in pairwise([0, *changes, len(keys)] if keys else []):
                some, (*key, asks) = batch.slice(start, end - start), keys[start]
                if key != here:
                    here, parts, held = key, [], []
                if not asks:
                    parts.append(some)
                    continue
                if not parts:
                    continue
                if not held:
                    held = [np.concatenate([read(part) for part in parts]) for read in (_ids, _labels, _vectors)]
                ids, labels, vectors = held
                step = max(1, SLICE // len(ids))
                for at in range(0, some.num_rows, step):
                    anchors = some.slice(at, step)
                    scores, own = products(_vectors(anchors), vectors), _ids(anchors)
                    same = _labels(anchors)[:, None] == labels
                    row, column = np.nonzero(choose(scores, ~same if other else same & (own[:, None] != ids), anchors))
                    columns = [own[row], scores[row, column], np.full(len(row), other), ids[column]]
                    yield pa.record_batch([pa.array(c) for c in columns], ["anchor_id", "score", "other", "id"])

    met = sliced.unionByName(everywhere, allowMissingColumns=True).repartitionById(slices, F.col("slice"))
    return met.sortWithinPartitions("slice", "size", "asks", "id").mapInArrow(compared, _PAIR)


def _in_order(pairs: DataFrame) -> DataFrame:
    """Each anchor's pairs together, by descending score and id; of equal scores the anchor's label comes first."""
    return pairs.repartition("anchor_id").sortWithinPartitions("anchor_id", F.desc("score"), "other", "id")


def _first_positives(pairs: DataFrame, count: int) -> DataFrame:
    """The first ``count`` pairs of each anchor."""

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor, seen = None, 0
        for batch in batches:
            takes = []
            for now in batch.column("anchor_id").to_pylist():
                anchor, seen = now, seen + 1 if now == anchor else 1
                takes.append(seen <= count)
            yield batch.filter(pa.array(takes, pa.bool_()))

    return _in_order(pairs).mapInArrow(first, _PAIR)


def _mined(pairs: DataFrame, count: int) -> DataFrame:
    """One pass over the sorted pairs: positives open windows, negatives fill those that they fall into."""
    names = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]

    def mined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor, opened = None, []
        for batch in batches:
            rows = []
            for now, score, other, one in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if now != anchor:
                    anchor, opened = now, []
                if not other:
                    opened.append([one, score, *map(int, windows(np.int64(score))), 0])
                    continue
                for window in opened:
                    positive, level, low, high, taken = window
                    if low <= score <= high and taken < count:
                        window[4] += 1
                        rows.append((anchor, positive, taken + 1, one, level, score))
                opened = [w for w in opened if w[4] < count and w[2] <= score]
            columns = zip(*rows, strict=True) if rows else [[]] * len(names)
            kinds = [pa.int32() if name == "rank" else pa.int64() for name in names]
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    return _in_order(pairs).mapInArrow(mined, "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")


def hard_negatives(vectors: DataFrame, anchor: Column, positives: int = 5, negatives: int = 3) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``vectors`` has (id, label, vector) with whole numbers in ``vector``; ``anchor`` says which
    rows are anchors.  An anchor's positives are its closest rows of the same label; for each,
    the closest rows of other labels follow whose score is 50 to 95 hundredths of the
    positive's.  Closeness is the inner product, ties go to the smaller id.

    Rows with a null in one of these columns or in the vector take no part, nor do vectors
    whose squared length reaches 2**62, as their scores need not fit a long.  Vectors of
    different lengths are not compared.  Of rows that share an id one counts, the one with
    the smallest label and vector.
    """
    row = F.struct(F.col("label").cast("long").alias("label"), F.col("vector").cast("array<double>").alias("vector"), F.coalesce(anchor, F.lit(False)).alias("asks"))
    length = F.aggregate("row.vector", F.lit(0.0), lambda total, x: total + x * x)
    usable = vectors.select(F.col("id").cast("long").alias("id"), row.alias("row")).filter(F.col("id").isNotNull() & F.col("row.label").isNotNull() & (length < 2.0**62))
    rows = usable.groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*", F.size("row.vector").alias("size")).filter("size > 0")
    rows = stored(rows, "whole-vectors")
    count, numbers = rows.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    slices = max(1, -(-numbers // SLICE), min(vectors.sparkSession.sparkContext.defaultParallelism, count // LEAST_ROWS))
    asking, rows = rows.filter("asks").drop("asks"), rows.drop("asks")
    closest = _met(rows, asking, slices, False, lambda scores, fits, _: leading(scores, fits, positives))
    found = stored(_first_positives(closest, positives), "positives")

    def in_windows(scores: np.ndarray, fits: np.ndarray, anchors: pa.RecordBatch) -> np.ndarray:
        """The first rows of each window of an anchor."""
        levels = anchors.column("levels").to_pylist()
        taken = np.zeros(scores.shape, bool)
        for k in range(positives):
            some = np.flatnonzero([len(x) > k for x in levels])
            low, high = windows(np.array([levels[i][k] for i in some], np.int64)[:, None])
            taken[some] |= leading(scores[some], fits[some] & (scores[some] >= low) & (scores[some] <= high), negatives)
        return taken

    levels = found.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list("score").alias("levels"))
    near = _met(rows, asking.join(levels, "id"), slices, True, in_windows)
    return _mined(found.unionByName(near), negatives)


def whole_vectors(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """(id, label, vector) with each component times ``scale``, rounded down; the vector is null if a component isn't finite."""
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    scaled = F.transform(vector, lambda x: F.floor(x * scale).cast("double"))
    return embeddings.select(F.col("vec_id").alias("id"), "label", F.when(finite, scaled).alias("vector"))
