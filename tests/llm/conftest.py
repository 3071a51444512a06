"""Small documents for the corpus operators, made up for these tests."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, key string, size int, fp long, row string, keys int"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Null and empty texts, repeated rows and texts, a null id and source, a long text, and columns named like internal ones."""
    prose = "the quick brown fox jumps over the lazy dog while seven grey geese watch from the frozen lake near town"
    rows = [
        (1, prose, "en", "a"),
        (2, prose, "en", "a"),
        (3, prose + " again", "en", None),
        (4, None, None, "b"),
        (5, "", "en", "b"),
        (6, " \n\t ", None, "b"),
        (7, "1234 5678 !!", "en", "c"),
        (8, "Ünïcode — 日本語 <|endoftext|> \x00 ß İ\n" + prose, "de", "c"),
        (9, "der schnelle braune fuchs springt über den faulen hund am see " * 400, "de", "c"),
        (9, "der schnelle braune fuchs springt über den faulen hund am see " * 400, "de", "c"),
        (None, "a row without an id", "en", "a"),
    ]
    return spark.createDataFrame([(*r, 0, "k", 1, 2, "r", 3) for r in rows], SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
