"""Language of a text, by known words first and shorter and shorter character n-grams for the rest."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forkcast.llm.storage import read_corpus
from forkcast.llm.texts import slices

TRAINING_DOCS = 20_000
KNOWN_WORDS = 100_000
LONGEST = 5  # characters in an n-gram
UNDETERMINED = "und"
_LETTERS = re.compile(r"[^\W\d_]+")
_REMEMBERED = 500_000


def words(text: str) -> Counter[str]:
    """Runs of letters in lower case, with their counts."""
    found: Counter[str] = Counter()
    for part in slices(text):
        found.update(_LETTERS.findall(part.lower()))
    # The pattern also takes number signs such as circled digits and fractions.
    for word in [word for word in found if not word.isalpha()]:
        n = found.pop(word)
        for run in "".join(c if c.isalpha() else " " for c in word).split():
            found[run] += n
    return found


def _grams(word: str, size: int) -> list[str]:
    """Character n-grams of a word, its ends marked by spaces."""
    marked = f" {word} "
    return [marked[i : i + size] for i in range(len(marked) - size + 1)]


@dataclass
class LanguageModel:
    """Per-language log frequencies; ``rows`` maps a word, or an n-gram by size, to its line of ``logs``."""

    languages: list[str]
    word_rows: dict[str, int]
    gram_rows: list[dict[str, int]]
    logs: np.ndarray
    seen: dict[str, list[int]] = field(default_factory=dict)

    def evidence(self, word: str) -> list[int]:
        """Lines that speak for a word: its own, or those of its longest known n-grams."""
        row = self.word_rows.get(word)
        if row is not None:
            return [row]
        for size in range(LONGEST, 0, -1):
            known = self.gram_rows[size - 1]
            if found := [known[g] for g in _grams(word, size) if g in known]:
                return found
        return []

    def predict(self, text: str | None) -> tuple[str, float]:
        """Most likely language and its probability; (``und``, 0) without letters or languages."""
        counts = words(text or "")
        if not counts or not self.languages:
            return UNDETERMINED, 0.0
        lines, weights = [], []
        if len(self.seen) > _REMEMBERED:
            self.seen.clear()
        for word, n in counts.items():
            found = self.seen.get(word)
            if found is None:
                found = self.seen[word] = self.evidence(word)
            lines += found
            weights += [n / len(found)] * len(found)
        total = np.array(weights) @ self.logs[lines] if lines else np.zeros(len(self.languages))
        chances = np.exp(total - total.max())
        best = int(chances.argmax())
        return self.languages[best], float(chances[best] / chances.sum())


def build_model(counts: dict[str, dict[str, int]]) -> LanguageModel:
    """A model from the count of each word by language."""
    languages = sorted({name for by in counts.values() for name in by})
    column = {name: i for i, name in enumerate(languages)}
    tables: list[dict[str, np.ndarray]] = [defaultdict(lambda: np.zeros(len(languages))) for _ in range(LONGEST + 1)]
    for word, by in counts.items():
        for name, n in by.items():
            tables[0][word][column[name]] += n
        for size in range(1, LONGEST + 1):
            for gram in _grams(word, size):
                tables[size][gram] += tables[0][word]
    rows, logs = [], []
    for table in tables:
        rows.append({key: i + sum(map(len, logs)) for i, key in enumerate(table)})
        if table:
            values = np.array(list(table.values())) + 0.1
            logs.append(np.log(values / values.sum(axis=0)))
    return LanguageModel(languages, rows[0], rows[1:], np.concatenate(logs) if logs else np.zeros((0, 0)))


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept out of training: the CRC-32 of its id as text leaves 2 modulo 4."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def _share(counts: dict[str, int], total: int) -> dict[str, float]:
    """Share of each language's documents to read, so that small languages are read whole and the others give equally many."""
    shares, left = {}, total
    for done, (lang, n) in enumerate(sorted(counts.items(), key=lambda item: (item[1], item[0]))):
        taken = min(n, max(1, left // (len(counts) - done)))
        shares[lang], left = taken / n, left - taken
    return shares


def learn_languages(docs: DataFrame, max_docs: int = TRAINING_DOCS, max_words: int = KNOWN_WORDS) -> LanguageModel:
    """Learn from (doc_id, text, lang) rows with a language.

    About ``max_docs`` documents at most are read, drawn by a hash of their id, and so many
    words at most are kept; each language has its part of both, however rare it is.
    """
    docs = docs.filter("lang is not null and text is not null")
    shares = _share({row["lang"]: row["count"] for row in docs.groupBy("lang").count().collect()}, max_docs)
    if not shares:
        return build_model({})
    drawn = F.broadcast(docs.sparkSession.createDataFrame(list(shares.items()), "lang string, share double"))
    docs = docs.join(drawn, "lang").filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < F.col("share") * (1 << 30))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[str, Counter[str]] = defaultdict(Counter)
            for text, lang in zip(*batch.columns, strict=True):
                found[lang.as_py()].update(words(text.as_py()))
            for lang, by in found.items():
                yield pa.record_batch([pa.array([lang] * len(by), pa.string()), pa.array(by.keys(), pa.string()), pa.array(by.values(), pa.int64())], ["lang", "word", "n"])

    counts = docs.select("text", "lang").mapInArrow(counted, "lang string, word string, n long").groupBy("word", "lang").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "word"))
    by_word = counts.withColumn("place", place).groupBy("word").agg(F.min("place").alias("place"), F.map_from_entries(F.sort_array(F.collect_list(F.struct("lang", "n")))).alias("by"))
    kept = by_word.filter(F.col("place") <= max(1, max_words // len(shares))).select("word", "by").orderBy("word").toPandas()
    return build_model(dict(zip(kept["word"], kept["by"].map(dict), strict=True)))


def predicted_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """(doc_id, held_out, lang_pred, score), one row for each row of ``docs``.

    The model learns from the documents that have a language and are not held out.
    ``lang_pred`` is ``und`` with score 0 for null texts and texts without letters.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"), F.col(lang_col).cast("string").alias("lang"))
    model = docs.sparkSession.sparkContext.broadcast(learn_languages(rows.filter(~held_out())))

    def named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.value.predict(x.as_py()) for x in batch.column(1)]
            names, scores = pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())
            yield pa.record_batch([batch.column(0), names, scores], ["doc_id", "lang_pred", "score"])

    found = rows.select("doc_id", "text").mapInArrow(named, "doc_id long, lang_pred string, score double")
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def run_predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from those that name one."""
    return predicted_languages(read_corpus(spark, data_dir, "documents"))
