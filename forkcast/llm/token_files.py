"""Token-id files: documents encoded in id order into compact binary blocks.

Documents are sorted by id over the cluster and encoded in place; each file row
holds one segment: the packed ids of consecutive documents (:mod:`.id_blocks`) with
the documents' ids and lengths.  The files are Parquet tables, which any file system
that Spark knows can hold and which are committed whole or not at all.
"""

from __future__ import annotations

import json
import os
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, count, islice
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from forkcast.llm.id_blocks import pack, unpack
from forkcast.llm.storage import new_folder, read_corpus
from forkcast.llm.texts import slices

SEGMENT_IDS = 1 << 18  # a segment ends with the document that reaches so many ids
CHARS = 1 << 20  # texts of so many characters are encoded together, about
WORDS = 4096  # different words that the tokenizer gets at once
KNOWN_WORDS = 1 << 18  # bounds a worker's memory; the known words then start anew
# Byte-level tokenizers split before a space that stands between other characters,
# but treat runs of white space as one piece.  The pattern begins with the space, which
# is found much faster than any white space.
_SPACE_RUN = re.compile(r" (?:\s(?<=\s \s)|$)")
_SCHEMA = "part int, segment int, ids_before long, n_ids long, doc_ids array<long>, lengths array<long>, payload binary"


Encoded = tuple[np.ndarray, np.ndarray]


def _joined(parts: list[Encoded]) -> Encoded:
    ids, sizes = zip(*parts, strict=True)
    return np.concatenate(ids), np.concatenate(sizes)


class WordEncoder:
    """The ids of texts exactly as the tokenizer gives them, each different word encoded once.

    A byte-level tokenizer never joins characters across the space before a word, so
    a text's ids are its words' ids in turn.  For any other kind of tokenizer, and for
    texts with runs of white space, the whole text is encoded.
    """

    def __init__(self, definition: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already uses every core
        self.tokenizer = Tokenizer.from_str(definition)
        parts = json.loads(definition)
        split = parts.get("pre_tokenizer") or {}
        plain = not parts.get("normalizer") and not parts.get("truncation") and not parts.get("padding")
        added = "".join(t["content"] for t in parts.get("added_tokens") or [] if not (t["lstrip"] or t["rstrip"] or t["single_word"]))
        self.by_word = (
            plain
            and split.get("type") == "ByteLevel"
            and split.get("use_regex", True)
            and not split.get("add_prefix_space")
            and len(added) == sum(len(t["content"]) for t in parts.get("added_tokens") or [])
            and " " not in added
        )
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.begins_word = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        self.forget()
        self.begins_word[[i for token, i in vocabulary.items() if token.startswith("\u0120")]] = True  # a space at byte level

    def _encoded(self, texts: list[str]) -> Encoded:
        """All ids of the texts, end to end, and how many each text has."""
        found = [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return np.fromiter(chain.from_iterable(found), np.uint32), np.fromiter(map(len, found), np.int64, len(found))

    def _words(self, words: list[str]) -> Encoded:
        """The same for words with a space before each."""
        joined = " " + " ".join(words)
        # Words that begin or end with other white space could make a run of it here.
        if not _SPACE_RUN.search(joined):
            ids, _ = self._encoded([joined])
            starts = np.flatnonzero(self.begins_word[ids])
            if len(starts) == len(words) and starts[0] == 0:
                return ids, np.diff(starts, append=len(ids))
        return self._encoded([" " + word for word in words])

    def ids(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text as unsigned 32-bit integers."""
        wholes, rests = [], []
        for text in texts:
            first, _, rest = text.partition(" ") if self.by_word and not _SPACE_RUN.search(text) else (text, "", "")
            wholes.append(first)
            rests.append(rest or None)
        words = pc.split_pattern(pa.array(rests, pa.string()), " ")
        counts = words.value_lengths().fill_null(0).to_numpy()
        # Only the different words become Python strings.
        coded = words.flatten().dictionary_encode()
        if len(self.numbers) > KNOWN_WORDS:
            self.forget()
        before = len(self.numbers)
        different = coded.dictionary.to_numpy(zero_copy_only=False)
        numbers = np.fromiter(map(self.numbers.__getitem__, different), np.int64, len(different))
        codes = numbers[coded.indices.to_numpy()]
        new = list(islice(self.numbers, before, None))
        self.known = _joined([self.known, *(self._words(new[at : at + WORDS]) for at in range(0, len(new), WORDS))])
        table, sizes = _joined([self.known, self._encoded(wholes)])
        # Each text is its beginning, then its words.
        starts = np.cumsum([0, *counts[:-1]])
        order = np.insert(codes, starts, len(self.numbers) + np.arange(len(texts)))
        lengths = sizes[order]
        ends, begins = np.cumsum(lengths), (np.cumsum(sizes) - sizes)[order]
        found = table[np.repeat(begins - ends + lengths, lengths) + np.arange(ends[-1])]
        return np.split(found, (ends - lengths)[(starts + np.arange(len(texts)))[1:]])

    def forget(self) -> None:
        """Start the known words anew."""
        self.numbers: defaultdict[str, int] = defaultdict(count().__next__)
        self.known = np.zeros(0, np.uint32), np.zeros(0, np.int64)

    def encoded(self, texts: Iterable[str]) -> Iterator[np.ndarray]:
        """Ids of each text, a bounded part of them at a time."""
        held, size = [], 0
        for text in texts:
            if len(text) > CHARS and self.by_word and not _SPACE_RUN.search(text):
                if held:
                    yield from self.ids(held)
                yield np.concatenate([self.ids([part])[0] for part in slices(text)])
                held, size = [], 0
                continue
            held.append(text)
            size += len(text)
            if size > CHARS:
                yield from self.ids(held)
                held, size = [], 0
        if held:
            yield from self.ids(held)


@lru_cache(maxsize=2)
def _encoder(definition: str) -> WordEncoder:
    """The encoder that a worker process keeps between its tasks."""
    return WordEncoder(definition)


def write_token_ids(
    docs: DataFrame, path: str, tokenizer_file: str, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Encode every row of ``docs`` and write the ids to ``path`` in ascending id order.

    ``end_id`` follows each document.  A null text is an empty one; rows that share an
    id stand side by side, ordered by text; a null id comes first.  The tokenizer file
    is read here and sent along, so executors need no copy of it.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    end = np.array([end_id], np.uint32)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = _encoder(definition.value), TaskContext.get().partitionId()
        segment, before = 0, 0
        doc_ids, lengths, ids, held = [], [], [], 0

        def row() -> pa.RecordBatch:
            values = np.concatenate(ids)
            columns = [[part], [segment], [before], [len(values)], [doc_ids], [lengths], [pack(values)]]
            kinds = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
            names = ["part", "segment", "ids_before", "n_ids", "doc_ids", "lengths", "payload"]
            return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

        for batch in batches:
            texts = (text.as_py() or "" for text in batch.column(1))
            for doc_id, found in zip(batch.column(0).to_pylist(), encoder.encoded(texts), strict=True):
                ids += [found, end]
                doc_ids.append(doc_id)
                lengths.append(len(found) + 1)
                held += lengths[-1]
                if held >= SEGMENT_IDS:
                    yield row()
                    segment, before = segment + 1, before + held
                    doc_ids, lengths, ids, held = [], [], [], 0
        if lengths:
            yield row()

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(encoded, _SCHEMA).write.parquet(path)


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of each document, read from the files at ``path``.

    ``start`` counts the ids of all documents before it; the checksum is over the
    document's ids as little-endian unsigned 32-bit integers.
    """
    segments = spark.read.schema(_SCHEMA).parquet(path)
    parts = segments.groupBy("part").agg(F.sum("n_ids").alias("part_ids"))
    before = F.sum("part_ids").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = parts.select("part", F.coalesce(before, F.lit(0)).alias("part_start"))
    placed = segments.join(starts, "part").select((F.col("part_start") + F.col("ids_before")).alias("start"), "doc_ids", "lengths", "payload")

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, doc_ids, lengths, payload in zip(*batch.columns, strict=True):
                ids = unpack(payload.as_py()).astype("<u4")
                sizes = lengths.values.to_numpy()
                ends = np.cumsum(sizes)
                sums = [crc32(ids[a:b]) for a, b in zip(ends - sizes, ends, strict=True)]
                columns = [doc_ids.values, pa.array(start.as_py() + ends - sizes), lengths.values, pa.array(sums, pa.int64())]
                yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids_crc32"])

    return placed.mapInArrow(decoded, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_file_index(docs: DataFrame, tokenizer_file: str, end_id: int = 2) -> DataFrame:
    """Write ``docs`` as token-id files in the shared folder and return their index."""
    path = new_folder(docs.sparkSession, "token-ids")
    write_token_ids(docs, path, tokenizer_file, end_id)
    return token_index(docs.sparkSession, path)


def run_token_files(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each document's ids lie in the token files, with their checksum."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return token_file_index(read_corpus(spark, data_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"))
