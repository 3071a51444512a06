"""Document quality by boosted trees over text statistics."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forkcast.llm.boosting import Trees, fit_trees
from forkcast.llm.storage import read_corpus
from forkcast.llm.texts import kept_rows

TRAINING_ROWS = 50_000
_CLASSES = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "lower": b"abcdefghijklmnopqrstuvwxyz",
    "digit": b"0123456789",
    "stop": b".,;:?'\"-",
    "shout": b"!",
    "space": b" \t\r",
    "line": b"\n",
    "wide": bytes(range(128, 256)),
    "bar": b"|",
    "code": b"{}[]()<>=_/\\",
    "symbol": b"#$%&*+@^`~",
}
_CLASS_OF = np.array([[byte in chars for chars in _CLASSES.values()] for byte in range(256)], np.float64)


def statistics(text: str | None) -> list[float]:
    """Shape of a text: shares of character classes, word and line lengths, and how much repeats."""
    raw = (text or "").encode()
    shares = np.bincount(np.frombuffer(raw, np.uint8), minlength=256) @ _CLASS_OF / max(len(raw), 1)
    words = raw.split()
    lines = [x for x in raw.split(b"\n") if x]
    counts, pairs = Counter(words), set(zip(words, words[1:], strict=False))
    n = max(len(words), 1)
    return [
        *shares.tolist(),
        np.log1p(len(raw)),
        sum(map(len, words)) / n,
        max(map(len, words), default=0),
        len(counts) / n,
        max(counts.values(), default=0) / n,
        len(pairs) / max(len(words) - 1, 1),
        len(words) / max(len(lines), 1),
        len(set(lines)) / max(len(lines), 1),
        sum(map(bytes.isupper, words)) / n,
        sum(map(bytes.isalpha, words)) / n,
    ]


def _measured(texts: pa.Array) -> np.ndarray:
    return np.array([statistics(x.as_py()) for x in texts], np.float64).reshape(len(texts), len(statistics(None)))


def learn_quality(docs: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS) -> Trees:
    """Trees for the quality of (doc_id, text) rows, learned from (doc_id, label) rows.

    About ``max_rows`` labels at most are used, drawn by a hash of their id so that every
    run draws the same ones; labels other than 0 and 1 don't count.
    """
    labels = labels.filter(F.col("label").isin(0, 1))
    total = labels.count()
    if total > max_rows:
        labels = labels.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int((1 << 30) * max_rows / total))

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pa.array(_measured(batch.column(1)).tolist(), pa.list_(pa.float64()))
            yield pa.record_batch([batch.column(0), rows, batch.column(2)], ["doc_id", "features", "label"])

    known = docs.join(F.broadcast(labels), "doc_id").select("doc_id", "text", "label")  # max_rows bounds the broadcast
    sample = known.mapInArrow(measured, "doc_id long, features array<double>, label int").toPandas()
    order = sorted(zip(sample["doc_id"], map(tuple, sample["features"]), sample["label"], strict=True))
    rows = np.array([x[1] for x in order], np.float64).reshape(len(order), len(statistics(None)))
    return fit_trees(rows, np.array([x[2] for x in order], np.float64))


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept out of training: the CRC-32 of its id as text leaves 1 modulo 3."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def _rows(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))


def _training_labels(labels: DataFrame) -> DataFrame:
    return labels.select("doc_id", F.col("quality").cast("int").alias("label")).filter(~held_out())


def quality_scores(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, held_out, score, predicted), one row for each row of ``docs``.

    ``labels`` (doc_id, quality 0 or 1) covers some documents; those held out are never
    learned from.  Null and empty texts are scored like any other, by statistics that are
    all zero.  Without usable labels every document gets the same score.
    """
    rows = _rows(docs, id_col, text_col)
    model = learn_quality(rows, _training_labels(labels))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([batch.column(0), pa.array(model.score(_measured(batch.column(1))))], ["doc_id", "score"])

    found = rows.mapInArrow(scored, "doc_id long, score double")
    return found.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def good_documents(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text scores 0.5 or more, with all their columns."""
    model = learn_quality(_rows(docs, id_col, text_col), _training_labels(labels))
    return kept_rows(docs, text_col, lambda texts: model.score(_measured(texts)) >= 0.5)


def run_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones."""
    return quality_scores(read_corpus(spark, data_dir, "documents"), read_corpus(spark, data_dir, "labels"))
