"""Audit how corpus filters interact: what each one removes, in every order they can run in.

Each filter keeps sorted lists of the ids that fail it, one for each part of the corpus and
range of ids.  Which documents a filter still finds after others is the difference between
its list and the union of theirs.  The lists are merged by galloping, range by range, and
only the sizes leave a range; their sums tell the result of every order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forkcast.llm.storage import read_corpus, stored
from forkcast.llm.texts import slices

FILTERS = {
    "A": "under 100 words",
    "B": "fewer than 80 different words in 100",
    "C": "more than 10 capital letters (A-Z) in 100 characters",
    "D": "holds one of # $ % & * |",
    "E": "same text as a document with a smaller id",
}
CAPITALS, SYMBOLS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"#$%&*|"
RANGE_BITS = 14  # ids whose lists are merged at once, as a power of two
STRETCH = 1024
PARTS_HELD = 1000  # parts whose sums a task keeps before it passes them on


def gallop(ids: np.ndarray, start: int, target: int) -> int:
    """The first place from ``start`` on whose id is not below ``target``, by doubling steps."""
    step = 1
    while start + step < len(ids) and ids[start + step] < target:
        start, step = start + step, 2 * step
    return start + int(np.searchsorted(ids[start : start + step + 1], target))


def members(ids: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Which of the sorted ``ids`` are in the sorted list ``other``; both skip what the other lacks."""
    found, at, there = np.zeros(len(ids), bool), 0, 0
    while at < len(ids) and there < len(other):
        at = gallop(ids, at, other[there])
        stretch = ids[at : at + STRETCH]
        if len(stretch):
            end = gallop(other, there, stretch[-1])
            near = other[there : end + 1]
            found[at : at + STRETCH] = near[np.minimum(np.searchsorted(near, stretch), len(near) - 1)] == stretch
            at, there = at + STRETCH, end
    return found


def newly_failing(lists: list[np.ndarray], marked: list[np.ndarray]) -> np.ndarray:
    """[filter, set of earlier filters as bits] -> (all its failing, those no earlier filter has, and how many of them are in each ``marked`` list)."""
    sizes = np.zeros((len(lists), 1 << len(lists), 2 + len(marked)), np.int64)
    for own, ids in enumerate(lists):
        held = [members(ids, other) for other in lists]
        wanted = [members(ids, other) for other in marked]
        for before in range(1 << len(lists)):
            if not before >> own & 1:
                new = ~np.logical_or.reduce([np.zeros(len(ids), bool), *(held[k] for k in range(len(lists)) if before >> k & 1)])
                sizes[own, before] = [len(ids), new.sum(), *((new & x).sum() for x in wanted)]
    return sizes


def checked_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "lang") -> DataFrame:
    """(doc_id, part, a, b, c, d, same): whether each document fails the filters A to D, and a digest of its text."""

    def checked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fails, digests = [], []
            for text, length in zip(batch.column("text"), batch.column("length").to_pylist(), strict=True):
                data, count, different = text.as_py(), 0, set()
                for piece in slices(data):
                    words = piece.split()
                    count += len(words)
                    different.update(words)
                capitals = len(data) - len(data.translate(None, CAPITALS))
                fails.append((count < 100, 100 * len(different) < 80 * count, 100 * capitals > 10 * length, len(data.translate(None, SYMBOLS)) < len(data)))
                digests.append(hashlib.blake2b(data, digest_size=16).digest())
            columns = [pa.array([f[k] for f in fails], pa.bool_()) for k in range(4)]
            yield pa.record_batch([batch.column("doc_id"), batch.column("part"), *columns, pa.array(digests, pa.binary())], ["doc_id", "part", *"abcd", "same"])

    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    part = F.coalesce(F.col(part_col).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), part.alias("part"), text.cast("binary").alias("text"), F.length(text).alias("length"))
    return rows.filter("doc_id is not null").mapInArrow(checked, "doc_id long, part string, a boolean, b boolean, c boolean, d boolean, same binary")


def posting_lists(checked: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, id_range, every, first, a, b, c, d, good, toxic): sorted ids of each part and range.

    ``first`` has the documents that hold a text first, ``every`` all of them.  ``good`` and
    ``toxic`` have the labelled ids of the range, whatever their part.
    """

    def ids(condition: str) -> F.Column:
        return F.array_sort(F.collect_set(F.when(F.expr(condition), F.col("doc_id"))))

    id_range = F.shiftright("doc_id", RANGE_BITS).alias("id_range")
    first = checked.groupBy("same").agg(F.min(F.struct("doc_id", "part")).alias("at")).select("at.*", F.lit(True).alias("first"))
    rows = checked.drop("same").unionByName(first, allowMissingColumns=True)
    lists = rows.groupBy("part", id_range).agg(ids("true").alias("every"), *[ids(k).alias(k) for k in ("first", *"abcd")])
    marked = labels.select(F.col("doc_id").cast("long").alias("doc_id"), "quality", "toxic").filter("quality = 1 or toxic = 1")
    return lists.join(marked.groupBy(id_range).agg(ids("quality = 1").alias("good"), ids("toxic = 1").alias("toxic")), "id_range", "left")


def _sizes(lists: DataFrame) -> DataFrame:
    """(part, filter, before, documents, failing, removed, good_lost, toxic_lost) over all ranges."""
    names = ["part", "filter", "before", "documents", "failing", "removed", "good_lost", "toxic_lost"]

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, list] = {}

        def told() -> Iterator[pa.RecordBatch]:
            for part, (documents, sizes) in sums.items():
                own, before = np.nonzero([[not s >> f & 1 for s in range(sizes.shape[1])] for f in range(len(sizes))])
                columns = [[part] * len(own), own, before, np.full(len(own), documents), *sizes[own, before].T]
                yield pa.record_batch([pa.array(c) for c in columns], names)
            sums.clear()

        for batch in batches:
            for row in range(batch.num_rows):
                every, first, good, toxic, *lists = (
                    batch.column(k)[row].values.to_numpy() if batch.column(k)[row].is_valid else np.zeros(0, np.int64) for k in ("every", "first", "good", "toxic", *"abcd")
                )
                found = sums.setdefault(batch.column("part")[row].as_py(), [0, 0])
                found[0] += len(every)
                found[1] = found[1] + newly_failing([*lists, every[~members(every, first)]], [good, toxic])
            if len(sums) > PARTS_HELD:
                yield from told()
        yield from told()

    found = lists.mapInArrow(merged, "part string, filter long, before long, documents long, failing long, removed long, good_lost long, toxic_lost long")
    return found.groupBy(*names[:3]).agg(*[F.sum(name).alias(name) for name in names[3:]])


def _orders(spark: SparkSession) -> DataFrame:
    """(filter_order, step, filter, before): the steps of every order, with the filters before each as bits."""
    rows = [("".join(order), step + 1, "ABCDE".index(name), sum(1 << "ABCDE".index(k) for k in order[:step])) for order in permutations("ABCDE") for step, name in enumerate(order)]
    columns = [pa.array(x, kind) for x, kind in zip(zip(*rows, strict=True), [pa.string(), pa.int32(), pa.int64(), pa.int64()], strict=True)]
    return spark.createDataFrame(pa.table(columns, ["filter_order", "step", "filter", "before"]))


def filter_audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row for each part (the language), order of the five ``FILTERS`` and step of that order.

    Counts of documents: ``kept`` after the step; ``removed`` by it; ``redundant``, which fail its
    filter but went earlier; ``unique_fails``, which fail no other filter; ``good_lost`` and
    ``toxic_lost``, the removed ones that ``labels`` marks as good or toxic.  ``shapley`` sums what
    the filter removes over all orders.

    A null text is an empty one and a null language an empty name.  Rows that share an id
    count once in a part and fail what any of them fails; rows without an id don't count.
    """
    lists = posting_lists(stored(checked_texts(docs), "checked-texts"), labels)
    own = Window.partitionBy("part", "filter")
    size = F.bit_count("before")
    weight = F.element_at(F.array(*[F.lit(factorial(k) * factorial(4 - k)) for k in range(5)]), size + 1)
    sizes = _sizes(lists).withColumns({
        "unique_fails": F.max(F.when(size == 4, F.col("removed"))).over(own),
        "shapley": F.sum(weight * F.col("removed")).over(own),
    })
    so_far = Window.partitionBy("part", "filter_order").orderBy("step")
    return sizes.join(F.broadcast(_orders(docs.sparkSession)), ["filter", "before"]).select(
        "part", "filter_order", "step", (F.col("documents") - F.sum("removed").over(so_far)).alias("kept"), "removed",
        (F.col("failing") - F.col("removed")).alias("redundant"), "unique_fails", "good_lost", "toxic_lost", "shapley",
    )


def run_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each of the five filters removes from each language, in every order."""
    return filter_audit(read_corpus(spark, data_dir, "documents"), read_corpus(spark, data_dir, "labels"))
