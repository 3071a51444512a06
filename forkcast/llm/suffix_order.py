"""Order of all suffixes of many strings, by the difference-cover method.

A symbol stands for the next ``REACH`` places of its string, so three symbols that far
apart name the beginning of a suffix.  Suffixes at places that are not multiples of three
are sorted by these triples.  Their order numbers are the symbols of strings a third as
long, whose suffixes are ordered the same way.  Each remaining suffix starts one place
before a suffix that has its rank already, which orders them too; two joint sorts, run as
one, then merge the groups.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forkcast.llm.storage import stored

REACH = 8
_END = np.iinfo(np.int64).min  # what lies past the end of a string
_PLACES = 1 << 18  # places handled at once, and the rest of the string that holds the last
# Neighbouring rows of a side stay in order wherever ``side`` stands; first, it would slow the sort.
_KEYS = ["a", "side", "b", "c"]
_ROW = "piece long, at int, known long, a long, side int, b long, c long"


def portions(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """The batches, cut where the lists or strings in ``column`` get too much to handle at once."""
    for batch in batches:
        ends = batch.column(column).offsets.to_numpy() if pa.types.is_list(batch.schema.field(column).type) else byte_ends(batch.column(column))
        parts = (ends[:-1] - ends[0]) // _PLACES
        cuts = np.flatnonzero(parts[1:] != parts[:-1]) + 1
        for a, b in pairwise([0, *cuts.tolist(), batch.num_rows]):
            if a < b:
                yield batch.slice(a, b - a)


def byte_ends(texts: pa.BinaryArray) -> np.ndarray:
    """0 and the end of each text, if they are laid end to end."""
    return np.cumsum([0, *map(len, texts.to_pylist())])


def packed(texts: list[bytes]) -> np.ndarray:
    """Symbols of all texts, end to end: the next ``REACH`` bytes of a place as one number, in the order of the bytes."""
    sizes = np.array([len(text) for text in texts])
    data = np.frombuffer(b"".join([text + bytes(REACH - 1) for text in texts]), np.uint8)
    at = np.arange(sizes.sum()) + np.repeat(np.arange(len(sizes)) * (REACH - 1), sizes)
    joined = np.lib.stride_tricks.sliding_window_view(data, REACH)[at]
    return (joined.view(">u8").reshape(-1).astype(np.uint64) ^ np.uint64(1 << 63)).view(np.int64)


def lists(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    """``values`` cut into lists of the given sizes."""
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), pa.array(values, pa.int64()))


class _Places:
    """The places of many strings, end to end, with their symbols and, once found, the order of their suffixes."""

    def __init__(self, batch: pa.RecordBatch) -> None:
        ends = batch.column("symbols").offsets.to_numpy()
        sizes, starts = np.diff(ends), ends[:-1] - ends[0]
        self.symbols = batch.column("symbols").flatten().to_numpy()
        self.piece, self.stop = np.repeat(batch.column("piece").to_numpy(), sizes), np.repeat(starts + sizes, sizes)
        self.at = np.arange(len(self.symbols)) - np.repeat(starts, sizes)
        self.known = np.zeros(len(self.symbols), np.int64)
        if "known" in batch.schema.names:
            sizes = np.diff(batch.column("known").offsets.to_numpy())
            within = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            self.known[np.repeat(starts, sizes) + within] = batch.column("known").flatten().to_numpy()

    def ahead(self, values: np.ndarray, places: np.ndarray, by: int) -> np.ndarray:
        """Values ``by`` places on in the same string."""
        there = places + by
        return np.where(there < self.stop[places], values[np.minimum(there, len(values) - 1)], _END)


def _rows(strings: DataFrame, make: Callable[[_Places], Iterator[tuple[np.ndarray, int, list[np.ndarray]]]]) -> DataFrame:
    """Rows to sort: the places, side and three keys that ``make`` yields."""

    def made(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, "symbols"):
            every = _Places(batch)
            for places, side, (a, b, c) in make(every):
                columns = [every.piece[places], every.at[places].astype(np.int32), every.known[places], a, np.full(len(places), side, np.int32), b, c]
                yield pa.record_batch([pa.array(column) for column in columns], ["piece", "at", "known", *_KEYS])

    return strings.mapInArrow(made, _ROW)


def _ordered(rows: DataFrame, spent: Sequence[DataFrame] = ()) -> DataFrame:
    """Rows in the order of their keys, stored, with the number of smaller ones in the same task and side: all, and the sampled."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, before, total = None, np.zeros(4, np.int64), np.zeros(4, np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = np.stack([batch.column(name).to_numpy().astype(np.int64) for name in _KEYS])
            side, sampled = keys[1], batch.column("at").to_numpy() % 3 > 0
            new = np.concatenate([[last is None or (keys[:, 0] != last).any()], (keys[:, 1:] != keys[:, :-1]).any(axis=0)])
            groups = np.array([(side == s) & (sampled == k) for s in (0, 1) for k in (False, True)])
            so_far = total[:, None] + np.concatenate([np.zeros((4, 1), np.int64), np.cumsum(groups, axis=1)], axis=1)
            heads = np.concatenate([before[:, None], so_far[:, np.flatnonzero(new)]], axis=1)
            found, every = heads[:, np.cumsum(new)], np.arange(batch.num_rows)
            last, before, total = keys[:, -1], heads[:, -1], so_far[:, -1]
            part = np.full(batch.num_rows, TaskContext.get().partitionId(), np.int32)
            own = batch.select(["piece", "at", "known", "side"]).columns
            counts = [pa.array(found[2 * side + k, every]) for k in (0, 1)]
            yield pa.record_batch([*own, pa.array(part), *counts], ["piece", "at", "known", "side", "part", "others", "sampled"])

    ordered = rows.repartitionByRange(*_KEYS).sortWithinPartitions(*_KEYS)
    return stored(ordered.mapInArrow(counted, "piece long, at int, known long, side int, part int, others long, sampled long"), "ordered", spent)


def _smaller(local: DataFrame) -> DataFrame:
    """(piece, at, known, side, others, sampled): how many rows on the same side have smaller keys."""
    is_sampled = F.col("at") % 3 > 0
    sums = local.groupBy("side", "part").agg(F.count_if(~is_sampled).alias("n_others"), F.count_if(is_sampled).alias("n_sampled"))
    earlier = Window.partitionBy("side").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select("side", "part", *[F.coalesce(F.sum(f"n_{k}").over(earlier), F.lit(0)).alias(f"before_{k}") for k in ("others", "sampled")])
    counts = [(F.col(k) + F.col(f"before_{k}")).alias(k) for k in ("others", "sampled")]
    return local.join(F.broadcast(offsets), ["side", "part"]).select("piece", "at", "known", "side", *counts)


def _gathered(rows: DataFrame, name: str) -> DataFrame:
    """(piece, values by place) from (piece, at, value) rows; values of one place are added, places without one hold 0."""

    def whole(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        piece, at, value = [np.concatenate([part.column(k).to_numpy() for part in parts]) for k in range(3)]
        starts = np.flatnonzero(np.concatenate([[True], piece[1:] != piece[:-1]]))
        sizes = np.maximum.reduceat(at, starts).astype(np.int64) + 1
        values = np.zeros(sizes.sum(), np.int64)
        np.add.at(values, np.repeat(np.cumsum(sizes) - sizes, np.diff([*starts, len(piece)])) + at, value)
        return pa.record_batch([pa.array(piece[starts]), lists(values, sizes)], ["piece", name])

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []  # the rows of the latest piece so far
        for batch in batches:
            if not batch.num_rows:
                continue
            piece = batch.column("piece").to_numpy()
            cut = int(np.searchsorted(piece, piece[-1]))
            if cut or (held and held[0].column("piece")[0].as_py() != piece[0]):
                yield whole([*held, batch.slice(0, cut)])
                held = []
            held.append(batch.slice(cut))
        if held:
            yield whole(held)

    by_piece = rows.select("piece", "at", "value").repartition("piece").sortWithinPartitions("piece")
    return by_piece.mapInArrow(placed, f"piece long, {name} array<long>")


def suffix_ranks(strings: DataFrame, depth: int) -> DataFrame:
    """(piece, ranks): for every suffix of every string how many suffixes of all strings are smaller.

    ``strings`` has (piece, symbols), a unique number and an array of numbers that order
    the next ``REACH`` places.  Suffixes that agree in their first ``depth`` places may
    count as equal, and a string counts as followed by zero bytes.
    """

    def triples(every: _Places) -> Iterator[tuple[np.ndarray, int, list[np.ndarray]]]:
        places = np.flatnonzero(every.at % 3)
        yield places, 0, [every.ahead(every.symbols, places, k * REACH) for k in range(3)]

    by_triple = _ordered(_rows(strings, triples))
    names, spent = _smaller(by_triple).select("piece", "at", (F.col("sampled") + 1).alias("value")), by_triple
    if depth > 3 * REACH:
        third = F.col("piece") * 2 + F.col("at") % 3 - 1
        shorter = _gathered(names.select(third.alias("piece"), F.floor(F.col("at") / 3).cast("int").alias("at"), "value"), "symbols")
        spent = suffix_ranks(stored(shorter, "names", [by_triple]), -(-depth // 3))
        ranks = spent.select("piece", F.posexplode("ranks").alias("at", "value"))
        side = F.pmod("piece", F.lit(2))
        names = ranks.select(F.floor(F.col("piece") / 2).alias("piece"), (F.col("at") * 3 + side + 1).cast("int").alias("at"), (F.col("value") + 1).alias("value"))
    with_known = strings.join(_gathered(names, "known"), "piece", "left").withColumn("known", F.coalesce("known", F.array().cast("array<long>")))
    known = stored(with_known, "sampled", [spent])

    def against(every: _Places) -> Iterator[tuple[np.ndarray, int, list[np.ndarray]]]:
        for side, other in ((0, 2), (1, 1)):
            places = np.flatnonzero(every.at % 3 != other)
            following = every.ahead(every.symbols if side else every.known, places, 1)
            last = every.ahead(every.known, places, 2) if side else np.zeros(len(places), np.int64)
            yield places, side, [every.symbols[places], following, last]

    own = F.when(F.col("side") == 0, F.col("others") + F.col("sampled")).otherwise(F.col("sampled"))
    value = F.when(F.col("at") % 3 == 0, own).otherwise(F.col("known") - 1 + F.col("others"))
    by_both = _ordered(_rows(known, against), [known])
    merged = _smaller(by_both).select("piece", "at", value.alias("value"))
    return stored(_gathered(merged, "ranks"), "suffix-ranks", [by_both])
