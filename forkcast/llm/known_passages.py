"""Cut passages that an earlier document holds already, by relative Lempel-Ziv parsing.

Documents are cut into pieces of PIECE words, which are both what is parsed and the reference
blocks it is parsed against.  A piece meets every earlier block that first held one of its
anchors (:mod:`.anchors`); equal windows share an anchor, so the blocks hold most of what
repeats.  The piece is parsed greedily into factors, stretches of words copied from an
indexed block, and factors of a window's length are known passages.  Windows that cross the
end of a factor are looked up one by one.  What is left are windows whose anchor is known from
another passage; these few are compared with each other by their digests.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest, xxh32_intdigest

from forkcast.llm.anchors import anchors, gram_hashes
from forkcast.llm.storage import read_corpus, stored
from forkcast.llm.texts import slices

WINDOW = 50
PIECE = 1024  # windows that start in a piece
PIECES = 100  # pieces whose anchors are found at once


def pieces_of(text: bytes, window: int) -> Iterator[list[bytes]]:
    """The words of a text in pieces; each window lies whole in the piece that it starts in."""
    words: list[bytes] = []
    for portion in slices(text):
        words += portion.split()
        while len(words) >= PIECE + window:
            yield words[: PIECE + window - 1]
            words = words[PIECE:]
    if len(words) >= window:
        yield words


class Reference:
    """Indexed blocks of words, as numbers."""

    def __init__(self, words: np.ndarray) -> None:
        self.words = words
        self.index: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def places(self, words: np.ndarray, size: int) -> np.ndarray:
        """A place in the blocks for each run of ``size`` words, or -1; its words are still to be compared."""
        if len(words) < size or len(self.words) < size:
            return np.full(max(0, len(words) - size + 1), -1)
        if size not in self.index:
            hashes = gram_hashes(self.words, size)
            order = np.argsort(hashes, kind="stable")
            self.index[size] = hashes[order], order
        (hashes, order), wanted = self.index[size], gram_hashes(words, size)
        at = np.minimum(np.searchsorted(hashes, wanted), len(hashes) - 1)
        return np.where(hashes[at] == wanted, order[at], -1)


def factors(words: np.ndarray, reference: Reference, least: int) -> list[tuple[int, int]]:
    """(start, end) of the stretches that greedy parsing copies from the reference, ``least`` words or longer."""
    places = reference.places(words, least)
    known, found, at = np.flatnonzero(places >= 0), [], 0
    while (following := np.searchsorted(known, at)) < len(known):
        at = int(known[following])
        there = reference.words[places[at] : places[at] + len(words) - at]
        differ = words[at : at + len(there)] != there
        size = int(differ.argmax()) if differ.any() else len(there)
        if size >= least:
            found.append((at, at + size))
        at += max(1, size)
    return found


def known_windows(words: np.ndarray, reference: Reference, window: int) -> np.ndarray:
    """Whether each window of ``words`` lies in the reference.

    If a window does, half of it starts a factor or lies in one, so it is within a factor or
    crosses the end of one.
    """
    known = np.zeros(len(words) - window + 1, bool)
    crossing = np.zeros(len(known), bool)
    for start, end in factors(words, reference, window // 2):
        known[start : max(start, end - window + 1)] = True
        crossing[max(0, end - window + 1) : end] = True
    open_ends = np.flatnonzero(crossing & ~known)
    if len(open_ends):
        places = reference.places(words, window)[open_ends]
        open_ends, places = open_ends[places >= 0], places[places >= 0]
        reach = np.arange(window)
        known[open_ends] = (words[open_ends[:, None] + reach] == reference.words[places[:, None] + reach]).all(axis=1)
    return known


def _pieces(texts: DataFrame, window: int) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, doc, text in zip(*batch.columns, strict=True):
                found = [b" ".join(words) for words in pieces_of(text.as_py(), window)]
                if found:
                    columns = [pa.array([row.as_py()] * len(found)), pa.array([doc.as_py()] * len(found)), pa.array(range(len(found)), pa.int32()), pa.array(found, pa.binary())]
                    yield pa.record_batch(columns, ["row", "doc", "part", "words"])

    return texts.select("row", "doc", "text").mapInArrow(cut, "row long, doc long, part int, words binary")


def _anchored(pieces: DataFrame, window: int) -> DataFrame:
    """(hash, at, last): each anchor of a piece, with the windows that have it: from ``at.first`` to ``last``."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, PIECES):
                some = batch.slice(start, PIECES)
                # The pieces are laid end to end; windows across their ends are then cut off.
                codes = [np.fromiter(map(xxh32_intdigest, words.as_py().split(b" ")), np.uint32).astype(np.uint8) for words in some.column("words")]
                ends = np.cumsum([0, *map(len, codes)])
                places, hashes, first, last = anchors(np.concatenate(codes).tobytes(), window, window // 3)
                piece = np.searchsorted(ends, places, "right") - 1
                first, last = np.maximum(first, ends[piece]), np.minimum(last, ends[piece + 1] - window)
                whole = first <= last
                piece = piece[whole]
                row, doc, part = (some.column(k).to_numpy()[piece] for k in ("row", "doc", "part"))
                first, last = ((x[whole] - ends[piece]).astype(np.int32) for x in (first, last))
                at = pa.StructArray.from_arrays([pa.array(x) for x in (doc, row, part, first)], ["doc", "row", "part", "first"])
                yield pa.record_batch([pa.array(hashes[whole].view(np.int64)), at, pa.array(last)], ["hash", "at", "last"])

    return pieces.mapInArrow(found, "hash long, at struct<doc:bigint,row:bigint,part:int,first:int>, last int")


def _parsed(asked: DataFrame, window: int) -> DataFrame:
    """(row, doc, starts, ends, left, digests): stretches of known windows in each piece, and the windows left open with their digests."""

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts, ends, left, digests = [], [], [], []
            for part, text, spots, blocks in zip(*(batch.column(k) for k in ("part", "words", "spots", "blocks")), strict=True):
                data, numbers = text.as_py(), defaultdict(count().__next__)
                words = data.split(b" ")
                own = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
                known = np.zeros(len(own) - window + 1, bool)
                if blocks.is_valid:
                    # No word has the number that stands between two blocks.
                    joined = [np.fromiter(map(numbers.__getitem__, block.split(b" ")), np.int64) for block in blocks.as_py()]
                    known = known_windows(own, Reference(np.concatenate([x for block in joined for x in (block, [-1])])), window)
                change = np.zeros(len(known) + 1, np.int64)
                np.add.at(change, spots.values.field(0).to_numpy(), 1)
                np.add.at(change, spots.values.field(1).to_numpy() + 1, -1)
                opened = np.flatnonzero((np.cumsum(change[:-1]) > 0) & ~known)
                sizes = np.fromiter(map(len, words), np.int64, len(words))
                word_ends, before = np.cumsum(sizes + 1) - 1, part.as_py() * PIECE
                spans = zip((word_ends - sizes)[opened].tolist(), word_ends[opened + window - 1].tolist(), strict=True)
                digests.append([xxh3_128_digest(data[a:b]) for a, b in spans])
                left.append(opened + before)
                turns = np.diff(known.astype(np.int8), prepend=0, append=0)
                starts.append(np.flatnonzero(turns > 0) + before)
                ends.append(np.flatnonzero(turns < 0) + before + window - 1)
            places = [pa.array(x, pa.list_(pa.int64())) for x in (starts, ends, left)]
            yield pa.record_batch([batch.column("row"), batch.column("doc"), *places, pa.array(digests, pa.list_(pa.binary()))], ["row", "doc", "starts", "ends", "left", "digests"])

    return asked.mapInArrow(parsed, "row long, doc long, starts array<long>, ends array<long>, left array<long>, digests array<binary>")


def known_spans(texts: DataFrame, window: int = WINDOW) -> DataFrame:
    """(row, starts, ends): stretches of windows of words that a text with a smaller ``doc`` holds too.

    ``texts`` has (row, doc, text), with a different ``row`` in each row.  Stretches may overlap.
    """
    pieces = stored(_pieces(texts, window), "pieces")
    spots = stored(_anchored(pieces, window), "anchors")
    shared = spots.groupBy("hash").agg(F.min("at").alias("source"), F.max("at.doc").alias("latest")).filter("source.doc < latest").drop("latest")
    # Written first, so that Spark knows its size and is free to split anchors that very many pieces share.
    shared = stored(shared, "shared-anchors")
    met = spots.join(shared, "hash").filter("at != source")
    block = F.when(F.col("source.doc") < F.col("at.doc"), F.struct(F.col("source.row").alias("row"), F.col("source.part").alias("part")))
    by_piece = met.groupBy("at.row", "at.part").agg(F.collect_list(F.struct("at.first", "last")).alias("spots"), F.collect_set(block).alias("sources"))
    by_piece = stored(by_piece, "pieces-with-shared-anchors", [spots, shared])
    wanted = by_piece.select("row", "part", F.explode("sources").alias("source"))
    # Most pieces neither repeat nor are repeated; the others are picked once and then joined twice.
    needed = by_piece.select("row", "part").union(wanted.select("source.*")).distinct()
    pieces = stored(pieces.join(needed, ["row", "part"], "left_semi"), "pieces-to-compare", [pieces])
    held = pieces.select(F.struct("row", "part").alias("source"), "words")
    blocks = wanted.join(held, "source").groupBy("row", "part").agg(F.collect_list("words").alias("blocks"))
    asked = pieces.join(by_piece, ["row", "part"]).join(blocks, ["row", "part"], "left").select("row", "doc", "part", "words", "spots", "blocks")
    parsed = stored(_parsed(asked, window), "parsed-pieces", [pieces, by_piece])
    left = parsed.select("row", "doc", F.explode(F.arrays_zip("left", "digests")).alias("open")).select("row", "doc", F.col("open.left").alias("start"), F.col("open.digests").alias("digest"))
    earliest = left.groupBy("digest").agg(F.min("doc").alias("earliest"), F.max("doc").alias("latest")).filter("earliest < latest").drop("latest")
    again = left.join(stored(earliest, "repeated-windows"), "digest").filter("doc > earliest")
    return parsed.select("row", "starts", "ends").union(again.select("row", F.array("start"), F.array(F.col("start") + window)))


def without_known_passages(docs: DataFrame, window: int = WINDOW, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, kept, n_words, n_removed), one row for each row of ``docs``.

    A word is cut if it lies in ``window`` consecutive words that also start in a document with
    a smaller id; ``kept`` joins the others with single spaces, as UTF-8.  Words are what stands between ASCII white
    space.  Windows never cross documents and are judged on the input.  A null text has no
    words; rows with the same id don't cut each other; a null id counts as the largest.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary")
    ids = F.col(id_col).cast("long")
    rows = docs.select(F.monotonically_increasing_id().alias("row"), ids.alias("doc_id"), F.coalesce(ids, F.lit(2**63 - 1)).alias("doc"), text.alias("text"))
    texts = stored(rows, "texts")
    lists = [F.flatten(F.collect_list(name)).alias(name) for name in ("starts", "ends")]
    spans = known_spans(texts, window).filter(F.size("starts") > 0).groupBy("row").agg(*lists)

    def remaining(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, counts = [], []
            for text, starts, ends in zip(*(batch.column(k) for k in ("text", "starts", "ends")), strict=True):
                change = np.zeros(ends.values.to_numpy().max() + 1 if ends.is_valid else 1, np.int64)
                if ends.is_valid:
                    np.add.at(change, starts.values.to_numpy(), 1)
                    np.add.at(change, ends.values.to_numpy(), -1)
                gone, parts, at, removed = np.cumsum(change) > 0, [], 0, 0
                for portion in slices(text.as_py()):
                    words = portion.split()
                    cut = gone[at : at + len(words)]
                    removed += int(cut.sum())
                    at += len(words)
                    stay = [word for word, out in zip(words, cut.tolist(), strict=False) if not out] + words[len(cut) :]
                    if stay:
                        parts.append(b" ".join(stay))
                kept.append(b" ".join(parts))
                counts.append((at, removed))
            columns = [batch.column("doc_id"), pa.array(kept, pa.binary()), *(pa.array([c[k] for c in counts], pa.int64()) for k in range(2))]
            yield pa.record_batch(columns, ["doc_id", "kept", "n_words", "n_removed"])

    found = texts.join(spans, "row", "left").select("doc_id", "text", "starts", "ends")
    return found.mapInArrow(remaining, "doc_id long, kept binary, n_words long, n_removed long")


def run_known_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats passages of earlier ones, and the checksum of the rest."""
    found = without_known_passages(read_corpus(spark, data_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
