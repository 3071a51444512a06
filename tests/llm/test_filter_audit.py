"""Counts of the filter audit against filters that run one after the other."""

from __future__ import annotations

import random
import re
from itertools import permutations

import numpy as np

from forkcast.llm.filter_audit import filter_audit, members


def failing(docs: list[tuple]) -> dict:
    """doc_id -> (part, letters of the filters that it fails)."""
    found, seen = {}, set()
    for doc_id, text, part in sorted(docs):
        text = text or ""
        words = re.findall("[^\x20\x09-\x0d]+", text)
        tests = {
            "A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": re.search("[#$%&*|]", text) is not None, "E": text in seen,
        }
        found[doc_id] = part or "", {k for k, fails in tests.items() if fails}
        seen.add(text)
    return found


def test_audit_against_filters_in_turn(spark):
    rng = random.Random(6)
    texts = [None, "", "é" * 9 + "A", "# " + "a b " * 60, " ".join(map(str, range(120))), " ".join(map(str, range(120))) + " $", "WORDS " * 101, "x y z"]
    docs = [(i * 999, rng.choice(texts), rng.choice(["en", "de", None])) for i in range(200)]
    labels = [(i * 999, rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(150)]
    rows = filter_audit(spark.createDataFrame(docs, "doc_id long, text string, lang string"), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()
    found = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in rows}
    assert len(found) == len(rows) == 3 * 120 * 5
    fails, good, toxic = failing(docs), {i for i, q, _ in labels if q == 1}, {i for i, _, t in labels if t == 1}
    for part in ("", "de", "en"):
        here = {i: f for i, (p, f) in fails.items() if p == part}
        removed_by = dict.fromkeys("ABCDE", 0)
        expected = {}
        for order in permutations("ABCDE"):
            left = set(here)
            for step, name in enumerate(order, 1):
                all_failing = {i for i, f in here.items() if name in f}
                out = left & all_failing
                left -= out
                removed_by[name] += len(out)
                only = sum(f == {name} for f in here.values())
                expected[part, "".join(order), step] = len(left), len(out), len(all_failing - out), only, len(out & good), len(out & toxic)
        assert all(found[key] == (*counts, removed_by[key[1][key[2] - 1]]) for key, counts in expected.items())


def test_lists_skip_what_the_other_lacks():
    rng = np.random.default_rng(1)
    for size in (0, 1, 5, 3000):
        ids, other = (np.unique(rng.integers(0, 9000, n)) for n in (size, 2000))
        assert (members(ids, other) == np.isin(ids, other)).all() and (members(other, ids) == np.isin(other, ids)).all()


def test_audit_of_odd_documents(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    rows = filter_audit(odd_docs, labels).filter("filter_order = 'EABCD' and step = 1").collect()
    # Two rows share an id and one has none: they count as one document.
    assert sum(r.kept + r.removed for r in rows) == odd_docs.count() - 2
    # The copy of the first text goes, and the empty text that follows a null one.
    assert {r.part: r.removed for r in rows} == {"en": 2, "": 0, "de": 0}
    assert filter_audit(no_docs, labels).count() == 0
