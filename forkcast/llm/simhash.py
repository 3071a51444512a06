"""Near-duplicate documents by SimHash fingerprints, compared exactly in tiles.

Every document gets a 64-bit fingerprint: a bit is set if more than half of its
word-shingle hashes have it.  Equal fingerprints are merged first.  The distinct
ones are laid out in tiles of equal population counts: two fingerprints within
``max_distance`` bits differ by at most that much in the summed population counts
of their four quarters, so all other tile pairs are skipped unseen.  The remaining
pairs of tiles are compared value by value with exclusive-or and bit counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from forkcast.llm.components import connected_components
from forkcast.llm.storage import read_corpus, stored

HASH_SEED = 42
TILE = 1024  # fingerprints in a tile, about
_SLICE = 1 << 16  # hashes whose bits are counted at once


def fingerprint(text: bytes, shingle_words: int) -> int:
    """SimHash of a UTF-8 text as a signed 64-bit integer; 0 without words.

    ``bytes.lower`` and ``bytes.split`` know ASCII letters and white space only.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle_words:
        found = np.array([xxh64_intdigest(joined, HASH_SEED)], np.uint64)
    else:
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        ends = np.cumsum(sizes + 1) - 1
        spans = zip((ends - sizes).tolist(), ends[shingle_words - 1 :].tolist(), strict=False)
        found = np.array([xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in spans], np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(found), _SLICE):
        part = found[at : at + _SLICE].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(found), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle_words: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, fp) of every row of ``docs``; a null text counts as empty."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.binary())
            values = (fingerprint(x.as_py() or b"", shingle_words) for x in texts)
            yield pa.record_batch([batch.column(0), pa.array(values, pa.int64())], ["doc_id", "fp"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(hashed, "doc_id long, fp long")


def _counts_key(fp: Column) -> Column:
    """Population counts of the four 16-bit quarters as digits of one number, with room for a neighbour's digits."""
    key = F.lit(0)
    for quarter in range(4):
        ones = F.bit_count(F.shiftrightunsigned(fp, 16 * quarter).bitwiseAND(F.lit(0xFFFF)))
        key = key * 64 + ones + 16
    return key.cast("long")


def _steps(max_distance: int) -> list[int]:
    """Differences of two counts keys within reach, one of each opposite pair."""
    reach = range(-max_distance, max_distance + 1)
    near = (d for d in product(reach, repeat=4) if sum(map(abs, d)) <= max_distance)
    return sorted(k for k in (((a * 64 + b) * 64 + c) * 64 + d for a, b, c, d in near) if k >= 0)


def _spanning(values: np.ndarray, links: Iterator[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """At most one edge per value that joins the same values as all ``links`` together."""
    root = np.arange(len(values))
    for left, right in links:
        while len(left):
            a, b = root[left], root[right]
            apart = a != b
            left, right, a, b = left[apart], right[apart], a[apart], b[apart]
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while (root != root[root]).any():
                root = root[root]
    moved = np.flatnonzero(root != np.arange(len(values)))
    return values[moved], values[root[moved]]


def tile_links(left: np.ndarray, right: np.ndarray, same: bool, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Edges that join all fingerprints of two tiles within ``max_distance`` bits of each other."""

    def hits() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for at in range(0, len(left), 256):
            apart = np.bitwise_count(left[at : at + 256, None] ^ right[None, :])
            row, column = np.nonzero(apart <= max_distance)
            yield row + at, column + (0 if same else len(left))

    return _spanning(left if same else np.concatenate([left, right]), hits())


def near_links(distinct: DataFrame, max_distance: int) -> DataFrame:
    """(a, b) edges between distinct fingerprints; they connect all that lie within ``max_distance`` bits."""
    if not 0 <= max_distance <= 15:
        raise ValueError("max_distance must be from 0 to 15 bits")
    keyed = distinct.select("fp", _counts_key(F.col("fp")).alias("key"))
    pieces = keyed.groupBy("key").agg(F.ceil(F.count("*") / TILE).alias("pieces"))
    tiles = (
        keyed.join(pieces, "key")
        .groupBy("key", F.pmod(F.xxhash64("fp"), "pieces").alias("piece"))
        .agg(F.collect_list("fp").alias("fps"))
    )
    tiles = stored(tiles, "tiles")
    steps = F.array(*[F.lit(k).cast("long") for k in _steps(max_distance)])
    sent = tiles.select("key", "piece", "fps", F.explode(steps).alias("step"))
    sent = sent.select((F.col("key") + F.col("step")).alias("other_key"), "step", "piece", "fps")
    others = tiles.select(F.col("key").alias("other_key"), F.col("piece").alias("other_piece"), F.col("fps").alias("others"))
    pairs = sent.join(others, "other_key").filter("step > 0 or piece <= other_piece")
    pairs = pairs.select("fps", "others", F.expr("step = 0 and piece = other_piece").alias("same"))

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left, right, same in zip(*batch.columns, strict=True):
                a, b = (x.values.to_numpy(zero_copy_only=False).view(np.uint64) for x in (left, right))
                edges = tile_links(a, b, same.as_py(), max_distance)
                if len(edges[0]):
                    yield pa.record_batch([pa.array(x.view(np.int64)) for x in edges], ["a", "b"])

    return pairs.mapInArrow(compared, "a long, b long")


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(doc_id, fingerprint, component_id), one row for each row of ``docs``.

    Documents whose fingerprints differ in ``max_distance`` bits or fewer are linked;
    ``component_id`` is the smallest doc_id that links lead to, the document's own
    included.  Null and empty texts have fingerprint zero and are linked like any
    other; repeated rows stay repeated; a null doc_id stays null, and a group of
    such rows alone has a null component_id.
    """
    prints = stored(fingerprints(docs, shingle_words, id_col, text_col), "fingerprints")
    distinct = stored(prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    roots = connected_components(near_links(distinct, max_distance))
    rooted = distinct.join(roots, F.col("fp") == F.col("node"), "left").select("fp", "first_id", F.coalesce("root", "fp").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = rooted.select("fp", "root").join(smallest, "root").select("fp", "component_id")
    return prints.join(groups, "fp").select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def first_of_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row of ``docs`` for each group of near duplicates, that of its smallest doc_id, with all its columns.

    Of rows that share that doc_id the first in text order stays.  Rows without a doc_id
    belong to no one's group and stay.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_distance, id_col, text_col)
    rows = groups.groupBy("doc_id").agg(F.count("*").alias("rows"), F.min(F.col("doc_id") == F.col("component_id")).alias("first"))
    rows = stored(rows.filter("doc_id is not null and (rows > 1 or not first)"), "repeated-documents")
    own = docs[id_col].cast("long")
    single = docs.join(rows.select("doc_id").alias("repeated"), own == F.col("repeated.doc_id"), "left_anti")
    shared = docs.join(rows.filter("first").select("doc_id").alias("repeated"), own == F.col("repeated.doc_id"), "left_semi")
    place = F.row_number().over(Window.partitionBy(id_col).orderBy(text_col))
    numbered = shared.select(F.struct("*").alias("row"), place.alias("place")).filter("place = 1")
    return single.union(numbered.select(*[F.col("row")[c].alias(c) for c in docs.columns]))


def run_near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicate_groups(read_corpus(spark, data_dir, "documents"))
