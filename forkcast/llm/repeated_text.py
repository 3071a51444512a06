"""Cut long passages that occur more than once, found in the order of all suffixes.

Texts that hold a common passage share an anchor within it (:mod:`.anchors`), so only
the surroundings of repeated anchors are looked at, and of equal surroundings one stands
for all.  They are cut into pieces, in which a hash stands for the middle that all strings
of a piece share; again only repeated middles count.  The suffixes of the pieces are sorted
over the cluster (:mod:`.suffix_order`); equal passages start neighbouring suffixes, whose
first bytes are then compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_digest, xxh64_intdigest

from forkcast.llm.anchors import anchors, gram_hashes
from forkcast.llm.storage import read_corpus, stored
from forkcast.llm.suffix_order import byte_ends, lists, packed, portions, suffix_ranks

LENGTH = 200


def _merged(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Maximal runs covered by stretches, which may touch and overlap."""
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], np.maximum.accumulate(ends[order])
    new = np.flatnonzero(np.concatenate([[True], starts[1:] > ends[:-1]])[: len(starts)])
    return starts[new], ends[np.concatenate([new[1:], [len(starts)]])[: len(new)] - 1]


def _shared(spots: DataFrame, name: str) -> DataFrame:
    """The spots whose ``hash`` lies elsewhere too, with ``copied`` and ``open``.

    All strings that start from ``first`` to ``last`` lie in the spot's surroundings.
    ``copied``: these occur again as a whole.  ``open``: the hash also has other
    surroundings, which may share a string with these; of equal ones a single one is open.
    """
    # Copies of a text share all spots; what counts is whether a hash also lies elsewhere.
    every, spot = stored(spots, name), F.xxhash64("key", "first")
    ends = [F.min(spot).alias("least"), F.max(spot).alias("most")]
    again = every.groupBy("hash").agg(*ends, (F.min("around") < F.max("around")).alias("differ")).filter("least < most")
    # Once written, the hashes have a known size, and few of them spare the shuffle of all spots.
    common = stored(again.select("hash", "differ"), f"common-{name}")
    met = stored(every.join(common, "hash"), f"met-{name}", [every, common])
    # Written too, so that the join is free to split a surrounding that very many spots share.
    alike = stored(met.groupBy("hash", "around").agg(*ends), f"alike-{name}")
    told = met.join(alike, ["hash", "around"])
    told = told.withColumns({"copied": F.col("least") < F.col("most"), "open": F.col("differ") & (spot == F.col("least"))})
    return stored(told.drop("least", "most", "differ", "around").filter("copied or open").distinct(), f"repeated-{name}", [met, alike])


def _anchored(texts: DataFrame, length: int) -> DataFrame:
    """(key, place, first, last, hash, around) of all anchors."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text in zip(*batch.columns, strict=True):
                data = text.as_py()
                places, hashes, first, last = anchors(data, length, length // 2)
                around = np.array([xxh64_intdigest(data[a : b + length]) for a, b in zip(first.tolist(), last.tolist(), strict=True)], np.uint64)
                columns = [pa.array([key.as_py()] * len(places), pa.binary()), *[pa.array(x.view(np.int64)) for x in (places, first, last, hashes, around)]]
                yield pa.record_batch(columns, ["key", "place", "first", "last", "hash", "around"])

    return texts.mapInArrow(found, "key binary, place long, first long, last long, hash long, around long")


def _pieces(texts: DataFrame, meetings: DataFrame, length: int, step: int) -> DataFrame:
    """(key, first, last, hash, around, data): surroundings cut into pieces that hold up to ``step + 1`` strings each.

    Such strings have all but their ends in common.  In ``data`` eight bytes of its hash stand
    for this middle, so a string is ``step + 8`` bytes long there and equal if it was before.
    """
    reach = length - length // 2

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text, spots in zip(*batch.columns, strict=True):
                data, rows = text.as_py(), []
                for place, first, last in zip(*[spots.values.field(k).to_pylist() for k in range(3)], strict=True):
                    left = place - reach
                    for low in range(left + (first - left) // (step + 1) * (step + 1), last + 1, step + 1):
                        a, b, high = max(low, first), min(low + step, last), low + step
                        middle = xxh64_digest(data[high : low + length], low - left)
                        piece = data[a:high] + middle + data[low + length : b + length]
                        rows.append((key.as_py(), a, b, int.from_bytes(middle, "big", signed=True), xxh64_intdigest(piece) - (1 << 63), piece))
                columns = [pa.array(x, kind) for x, kind in zip(zip(*rows, strict=True), [pa.binary(), *[pa.int64()] * 4, pa.binary()], strict=True)]
                yield pa.record_batch(columns, ["key", "first", "last", "hash", "around", "data"])

    by_text = meetings.filter("open").groupBy("key").agg(F.collect_list(F.struct("place", "first", "last")).alias("spots"))
    kinds = "key binary, first long, last long, hash long, around long, data binary"
    return texts.join(stored(by_text, "open-spots"), "key").select("key", "text", "spots").mapInArrow(cut, kinds)


def _equal_neighbours(pieces: DataFrame, length: int) -> DataFrame:
    """(piece, at) of the strings that start a suffix with the same first ``length`` bytes as one next to it."""

    def symbols(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, "data"):
            data = batch.column("data").to_pylist()
            yield pa.record_batch([batch.column("piece"), lists(packed(data), np.array([len(x) for x in data]))], ["piece", "symbols"])

    ranks = suffix_ranks(pieces.select("piece", "data").mapInArrow(symbols, "piece long, symbols array<long>"), length)

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, "data"):
            ends = byte_ends(batch.column("data"))
            counts = np.maximum(np.diff(ends) - length + 1, 0)
            at = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            places = np.repeat(ends[:-1], counts) + at
            # Only neighbours are compared, so 64 bits tell prefixes apart.
            heads = gram_hashes(np.frombuffer(b"".join(batch.column("data").to_pylist()), np.uint8), length)[places].view(np.int64)
            order = batch.column("ranks").flatten().to_numpy()[places]
            columns = [np.repeat(batch.column("piece").to_numpy(), counts), at.astype(np.int32), order, heads]
            yield pa.record_batch([pa.array(x) for x in columns], ["piece", "at", "rank", "head"])

    rows = pieces.join(ranks, "piece").select("piece", "data", "ranks").mapInArrow(prefixes, "piece long, at int, rank long, head long")

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows equal to a neighbour, and the first and last of the task, whose neighbours lie elsewhere."""
        held, part = None, TaskContext.get().partitionId()

        def told(batch: pa.Table, equal: np.ndarray, edge: int) -> pa.RecordBatch:
            columns = [*batch.select(["piece", "at", "rank", "head"]).columns, pa.array(equal), pa.array(np.full(len(equal), edge, np.int32)), pa.array(np.full(len(equal), part, np.int32))]
            return pa.record_batch(columns, ["piece", "at", "rank", "head", "equal", "edge", "part"])

        for batch in batches:
            if not batch.num_rows:
                continue
            if held is None:
                yield told(batch.slice(0, 1), np.array([False]), 0)
            else:
                batch = pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0]
            heads = batch.column("head").to_numpy()
            next_same = heads[1:] == heads[:-1]
            equal = np.concatenate([next_same, [False]]) | np.concatenate([[False], next_same])
            yield told(batch.filter(pa.array(equal)), equal[equal], -1)
            held = batch.slice(batch.num_rows - 1, 1)
        if held is not None:
            yield told(held, np.array([False]), 1)

    ordered = rows.repartitionByRange("rank", "head").sortWithinPartitions("rank", "head")
    kinds = "piece long, at int, rank long, head long, equal boolean, edge int, part int"
    found = stored(ordered.mapInArrow(compared, kinds), "equal-neighbours")
    line = Window.orderBy("part", "edge")  # two rows for each task of the sort
    across = (F.col("head") == F.lag("head").over(line)) & (F.col("edge") == 0) | (F.col("head") == F.lead("head").over(line)) & (F.col("edge") == 1)
    edges = found.filter("edge >= 0").withColumn("equal", F.coalesce(across, F.lit(False)))
    return found.filter("edge < 0").union(edges.filter("equal")).select("piece", "at").distinct()


def repeated_spans(texts: DataFrame, length: int = LENGTH) -> DataFrame:
    """(key, spans): the parts of each text covered by strings of ``length`` bytes that start anywhere else too.

    ``texts`` has (key, text), the same key for equal texts only, and text as bytes.  Spans
    come in any order, may overlap, and may reach past the end of the text.
    """
    step = (length - length // 2) // 5
    meetings = _shared(_anchored(texts, length), "anchors")
    cut = _shared(_pieces(texts, meetings, length, step), "pieces")
    pieces = stored(cut.filter("open").select("key", "first", "data").withColumn("piece", F.monotonically_increasing_id()), "open-pieces")
    single = _equal_neighbours(pieces, step + 8).join(pieces.select("piece", "key", "first"), "piece")
    found = single.select("key", (F.col("first") + F.col("at")).alias("start")).withColumn("end", F.col("start") + length)
    copied = [spots.filter("copied").select("key", F.col("first").alias("start"), (F.col("last") + length).alias("end")) for spots in (meetings, cut)]
    # Every string of a text that occurs again does so too.
    sizes = texts.groupBy("key").agg(F.count("*").alias("n"), F.max(F.length("text")).cast("long").alias("end"))
    whole = sizes.filter((F.col("n") > 1) & (F.col("end") >= length)).select("key", F.lit(0).cast("long").alias("start"), "end")
    return found.union(copied[0]).union(copied[1]).union(whole).groupBy("key").agg(F.collect_list(F.struct("start", "end")).alias("spans"))


def without_repeats(docs: DataFrame, length: int = LENGTH, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, kept, n_bytes, n_spans), one row for each row of ``docs``.

    Every byte covered by a ``length``-byte string that also starts elsewhere in the
    corpus, its own text included, is cut; ``kept`` is what remains of the UTF-8 text.  Strings
    never cross documents and are judged on the input, so no copy stays.  A null text is an
    empty one.
    """
    data = F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary")
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), data.alias("text")).withColumn("key", F.unhex(F.md5("text")))
    spans = repeated_spans(rows.select("key", "text"), length)

    def remaining(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, counts = [], []
            for text, found in zip(batch.column(1), batch.column(2), strict=True):
                data, parts, at = text.as_py(), [], 0
                if found.is_valid:
                    for start, end in zip(*_merged(*[found.values.field(k).to_numpy() for k in (0, 1)]), strict=True):
                        parts.append(data[at:start])
                        at = end
                kept.append(b"".join([*parts, data[at:]]))
                counts.append((len(data), len(parts)))
            columns = [batch.column(0), pa.array(kept, pa.binary()), *[pa.array([c[i] for c in counts], pa.int64()) for i in (0, 1)]]
            yield pa.record_batch(columns, ["doc_id", "kept", "n_bytes", "n_spans"])

    found = rows.join(spans, "key", "left").select("doc_id", "text", "spans")
    return found.mapInArrow(remaining, "doc_id long, kept binary, n_bytes long, n_spans long")


def run_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats in long passages, and the checksum of the rest."""
    found = without_repeats(read_corpus(spark, data_dir, "documents"))
    removed = F.col("n_bytes") - F.length("kept")
    return found.select("doc_id", "n_bytes", removed.cast("long").alias("n_removed"), "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
