"""Find benchmark items in documents, small edits included.

An item may differ in ``budget`` characters.  Cut into ``budget + 1`` pieces, an
edited copy still holds one of them unchanged, so a search for all pieces at once
finds every place worth a look.  The text around a hit is then compared with the
whole item by Myers' bit-parallel edit distance.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forkcast.llm.storage import read_corpus
from forkcast.llm.texts import kept_rows

ERROR_RATE = 0.05
BLOCK_CHARS = 1 << 20  # characters of items searched in one pass over the documents
_BLANKS = dict.fromkeys(map(ord, "\t\n\r\v\f "), " ")


def normal(text: str) -> str:
    """Lower case with plain spaces; every character keeps its place."""
    lowered = text.lower()
    if len(lowered) != len(text):
        lowered = "".join(low if len(low := c.lower()) == 1 else c for c in text)
    return lowered.replace("\n", " ") if lowered.isascii() and "\t" not in lowered and "\r" not in lowered else lowered.translate(_BLANKS)


def best_end(item: str, text: str) -> tuple[int, int]:
    """(distance, end) of the part of ``text`` nearest to ``item`` in edits; the earliest end of equals.

    One bit per character of the item holds a column of the edit table, so a character
    of the text costs a few operations on whole numbers.
    """
    masks: dict[str, int] = defaultdict(int)
    for i, char in enumerate(item):
        masks[char] |= 1 << i
    full, top = (1 << len(item)) - 1, 1 << (len(item) - 1)
    up, down, distance = full, 0, len(item)
    best = (distance, 0)
    for end, char in enumerate(text, 1):
        match = masks.get(char, 0)
        level = (((match & up) + up) ^ up) | match | down
        right_up, right_down = down | (full & ~(level | up)), up & level
        distance += bool(right_up & top) - bool(right_down & top)
        right_up, right_down = (right_up << 1) & full, (right_down << 1) & full
        up, down = right_down | (full & ~((match | down) | right_up)), right_up & (match | down)
        best = min(best, (distance, end))
    return best


@lru_cache(maxsize=2)
def _automaton(items: tuple[tuple[object, str, int], ...]) -> ahocorasick.Automaton:
    """Finds all pieces of all items; a hit names (item's place, start of the piece) of each item that has it."""
    pieces: dict[str, list[tuple[int, int]]] = defaultdict(list)
    for place, (_, text, budget) in enumerate(items):
        cuts = [len(text) * i // (budget + 1) for i in range(budget + 2)]
        for a, b in zip(cuts, cuts[1:], strict=False):
            pieces[text[a:b]].append((place, a))
    automaton = ahocorasick.Automaton()
    for piece, owners in pieces.items():
        automaton.add_word(piece, (len(piece), owners))
    automaton.make_automaton()
    return automaton


def matches(text: str, items: tuple[tuple[object, str, int], ...]) -> Iterator[tuple[object, int, int, int]]:
    """(item id, start, end, distance) of the items in ``text``, the nearest place of each stretch of hits."""
    text = normal(text)
    windows: dict[int, list[list[int]]] = defaultdict(list)
    for last, (size, owners) in _automaton(items).iter(text):
        for place, offset in owners:
            _, item, budget = items[place]
            start = last + 1 - size - offset - budget
            end = start + len(item) + 2 * budget
            own = windows[place]
            if own and start <= own[-1][1] and end >= own[-1][0]:
                own[-1] = [min(start, own[-1][0]), max(end, own[-1][1])]
            else:
                own.append([start, end])
    for place, spans in windows.items():
        name, item, budget = items[place]
        for a, b in spans:
            a = max(a, 0)
            distance, end = best_end(item, text[a:b])
            if distance <= budget:
                _, size = best_end(item[::-1], text[a : a + end][::-1])
                yield name, a + end - size, a + end, distance


def _blocks(items: DataFrame, id_col: str, text_col: str, error_rate: float) -> Iterator[tuple[tuple[object, str, int], ...]]:
    """Items with their budgets, in blocks of about BLOCK_CHARS characters."""
    block, held = [], 0
    rows = items.select(F.col(id_col).cast("long").alias("item_id"), F.col(text_col).cast("string").alias("text"))
    for item_id, text in rows.filter("length(text) > 0").distinct().orderBy("item_id", "text").toLocalIterator():
        text = normal(text)
        if not text.strip():
            continue
        block.append((item_id, text, int(error_rate * len(text))))
        held += len(text)
        if held >= BLOCK_CHARS:
            yield tuple(block)
            block, held = [], 0
    if block or not held:
        yield tuple(block)


def benchmark_matches(
    docs: DataFrame, items: DataFrame, error_rate: float = ERROR_RATE, id_col: str = "doc_id", text_col: str = "text", item_id_col: str = "item_id"
) -> DataFrame:
    """(doc_id, item_id, start, end, distance) for every item found in a document.

    Characters are compared in lower case and with plain spaces; up to ``error_rate`` of
    an item's characters may be inserted, deleted or replaced.  ``start`` and ``end`` are
    characters of the text.  Null and empty texts and null and blank items match nothing; repeated rows
    are reported as often.  Items are searched in blocks of bounded size, so any number
    of them can be given.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))

    def searched(block) -> DataFrame:
        def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                hits = [(doc.as_py(), *m) for doc, text in zip(*batch.columns, strict=True) if len(block.value) for m in matches(text.as_py() or "", block.value)]
                columns = zip(*hits, strict=True) if hits else [[]] * 5
                yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], ["doc_id", "item_id", "start", "end", "distance"])

        return rows.mapInArrow(found, "doc_id long, item_id long, start long, end long, distance long")

    result = None
    for items_of_block in _blocks(items, item_id_col, "text", error_rate):
        part = searched(spark.sparkContext.broadcast(items_of_block))
        result = part if result is None else result.union(part)
    return result


def uncontaminated(docs: DataFrame, items: DataFrame, error_rate: float = ERROR_RATE, text_col: str = "text", item_id_col: str = "item_id") -> DataFrame:
    """The rows of ``docs`` whose text holds no benchmark item, with all their columns."""

    def without(docs: DataFrame, block) -> DataFrame:
        return kept_rows(docs, text_col, lambda texts: [next(matches(x.as_py() or "", block.value), None) is None for x in texts])

    for block in _blocks(items, item_id_col, "text", error_rate):
        if block:
            docs = without(docs, docs.sparkSession.sparkContext.broadcast(block))
    return docs


def run_benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in a document."""
    return benchmark_matches(read_corpus(spark, data_dir, "documents"), read_corpus(spark, data_dir, "benchmark"))
