"""Small helpers for work on texts inside tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import AnyStr

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def slices(text: AnyStr, size: int = 1 << 20) -> Iterator[AnyStr]:
    """Consecutive parts of a text, each cut before a space once ``size`` characters (or bytes) are reached."""
    start, space = 0, " " if isinstance(text, str) else b" "
    while start < len(text):
        end = text.find(space, start + size)
        end = len(text) if end < 0 else end
        yield text[start:end]
        start = end


def kept_rows(docs: DataFrame, text_col: str, keep: Callable[[pa.Array], np.ndarray]) -> DataFrame:
    """The rows of ``docs`` for which ``keep``, given a batch of texts, answers true."""
    place = docs.columns.index(text_col)

    def filtered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(keep(batch.column(place)), pa.bool_()))

    return docs.mapInArrow(filtered, docs.schema)
