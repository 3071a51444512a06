"""Passages that earlier documents hold already."""

from __future__ import annotations

import random

import numpy as np

from forkcast.llm.known_passages import Reference, factors, known_windows, without_known_passages


def brute_force(docs: list[tuple], window: int) -> dict:
    """doc_id -> (kept, n_words, n_removed), every window looked up in every smaller id."""
    words = {doc_id: (text or "").encode().split() for doc_id, text in docs}
    first: dict[tuple, int] = {}
    for doc_id in sorted(words, reverse=True):
        first |= {tuple(words[doc_id][k : k + window]): doc_id for k in range(len(words[doc_id]) - window + 1)}
    found = {}
    for doc_id, own in words.items():
        gone = set()
        for k in range(len(own) - window + 1):
            if first[tuple(own[k : k + window])] < doc_id:
                gone.update(range(k, k + window))
        found[doc_id] = (b" ".join(w for k, w in enumerate(own) if k not in gone), len(own), len(gone))
    return found


def by_id(rows) -> dict:
    return {r.doc_id: (bytes(r.kept), r.n_words, r.n_removed) for r in rows}


def test_factors_are_copied_greedily():
    reference = Reference(np.array([1, 2, 3, 4, -1, 3, 4, 5, 6]))
    assert factors(np.array([9, 1, 2, 3, 4, 5, 6, 9]), reference, 2) == [(1, 5), (5, 7)]
    # 3 4 5 6 crosses the end of the first factor.
    assert known_windows(np.array([9, 1, 2, 3, 4, 5, 6, 9]), reference, 4).tolist() == [False, True, False, True, False]


def test_passages_against_brute_force(spark):
    rng = random.Random(3)
    passages = [[rng.choice("abc") for _ in range(n)] for n in (4, 6, 9, 15)]
    docs = []
    for i in range(120):
        parts = [rng.choice([*passages, [rng.choice("abcde") for _ in range(4)]]) for _ in range(rng.randint(0, 9))]
        docs.append((i, rng.choice([" ", "\n\t "]).join(word for part in parts for word in part)))
    rows = without_known_passages(spark.createDataFrame(docs, "doc_id long, text string"), 8).collect()
    assert len(rows) == len(docs) and by_id(rows) == brute_force(docs, 8)


def test_texts_of_megabytes_are_cut_piece_by_piece(spark):
    rng = random.Random(4)
    long = " ".join(str(rng.randrange(10**6)) for _ in range(400_000))
    docs = [(1, long), (2, "start " + long[1_000_000:1_900_000] + " end"), (3, "x" * 1_500_000)]
    rows = by_id(without_known_passages(spark.createDataFrame(docs, "doc_id long, text string")).collect())
    assert rows[1] == (long.encode(), 400_000, 0) and rows[3] == (docs[2][1].encode(), 1, 0)
    # The words at both ends of the copy are cut in two there.
    assert rows[2][1] - rows[2][2] <= 4 and rows[2][0].startswith(b"start") and rows[2][0].endswith(b"end")


def test_passages_of_odd_documents(odd_docs, no_docs):
    rows = without_known_passages(odd_docs, 10).collect()
    assert len(rows) == odd_docs.count()
    kept = {(r.doc_id, r.n_words, r.n_removed) for r in rows}
    # Equal ids don't cut each other; a row without an id comes last.
    assert {(1, 20, 0), (2, 20, 20), (3, 21, 20), (4, 0, 0), (5, 0, 0), (6, 0, 0), (9, 4400, 0), (None, 5, 0)} <= kept
    assert without_known_passages(no_docs).count() == 0
