"""Line dedup, decontamination, repeated passages and language."""

from __future__ import annotations

import random

import numpy as np
import pytest

from forkcast.llm.anchors import anchors
from forkcast.llm.decontamination import benchmark_matches, best_end, uncontaminated
from forkcast.llm.language import build_model, learn_languages, predicted_languages, words
from forkcast.llm.repeated_text import without_repeats


def words_apart(a: list, b: list) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def test_edit_distance_against_the_full_table():
    rng = random.Random(3)
    for _ in range(2000):
        item = "".join(rng.choice("ab") for _ in range(rng.randint(1, 9)))
        text = "".join(rng.choice("abc") for _ in range(rng.randint(0, 14)))
        distances = [min(words_apart(list(item), list(text[a:b])) for a in range(b + 1)) for b in range(len(text) + 1)]
        assert best_end(item, text) == (min(distances), distances.index(min(distances)))


def test_edited_benchmark_items_are_found(spark, odd_docs, no_docs):
    item = "which of the seven rivers named in the old atlas reaches the sea first after leaving the high plain"
    edited = item.replace("seven", "sevn").replace("old ", "old  ").upper()
    docs = spark.createDataFrame([(1, f"x {item} y"), (2, f"some\n{edited}\nmore"), (3, item[:50]), (4, None)], "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (8, None), (9, ""), (10, " \n")], "item_id long, text string")
    found = {r.doc_id: r for r in benchmark_matches(docs, items).collect()}
    assert set(found) == {1, 2}
    assert (found[1].item_id, found[1].start, found[1].end, found[1].distance) == (7, 2, 2 + len(item), 0)
    assert found[2].distance == 2
    assert {r.doc_id for r in uncontaminated(docs, items).collect()} == {3, 4}
    assert uncontaminated(odd_docs, items).count() == odd_docs.count()
    assert uncontaminated(odd_docs, items.limit(0)).columns == odd_docs.columns
    assert benchmark_matches(no_docs, items).count() == 0


def test_equal_strings_share_an_anchor():
    rng = random.Random(4)
    passage = bytes(rng.choice(b"abcd") for _ in range(40))
    places = []
    for before in (0, 13, 77):
        text = bytes(rng.choice(b"abcd") for _ in range(before)) + passage + bytes(rng.choice(b"abcd") for _ in range(30))
        places.append({int(p) - before for p in anchors(text, 40, 20)[0] if before <= p <= before + 20})
    assert set.intersection(*places)


def test_repeated_passages_against_brute_force(spark, odd_docs, no_docs):
    rng = random.Random(5)
    passages = ["".join(rng.choice("ab ") for _ in range(n)) for n in (30, 45, 70)]
    texts = ["".join(rng.choice([*passages, "".join(rng.choice("cdé") for _ in range(25))]) for _ in range(rng.randint(0, 4))) for _ in range(12)]
    texts += [texts[3], None, "z" * 90]
    data, length = [(t or "").encode() for t in texts], 40
    starts = [b[i : i + length] for b in data for i in range(len(b) - length + 1)]
    expected = {}
    for i, b in enumerate(data):
        cut = np.zeros(len(b), bool)
        for k in range(len(b) - length + 1):
            if starts.count(b[k : k + length]) > 1:
                cut[k : k + length] = True
        expected[i] = (np.frombuffer(b, np.uint8)[~cut].tobytes(), len(b), int((np.diff(cut.astype(int), prepend=0) == 1).sum()))
    rows = without_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), length).collect()
    assert {r.doc_id: (bytes(r.kept), r.n_bytes, r.n_spans) for r in rows} == expected
    assert without_repeats(odd_docs).count() == odd_docs.count()
    assert without_repeats(no_docs).count() == 0


def test_unseen_words_fall_back_to_shorter_pieces():
    model = build_model({"house": {"en": 5}, "hause": {"de": 5}, "the": {"en": 9}, "der": {"de": 9}})
    assert model.predict("the the house")[0] == "en"
    assert model.predict("hausen")[0] == "de"
    assert model.predict("12 !")[0] == "und" and model.predict(None) == ("und", 0.0)
    assert model.predict("① ② ½")[0] == "und" and words("½house² ①") == {"house": 1}


def test_rare_languages_are_learned(spark):
    # Made-up words: one language has a single document among thousands.
    common = [(i, f"alpha beta gamma{i % 50} delta{i % 70} epsilon", "xx") for i in range(3000)]
    docs = spark.createDataFrame([*common, (9000, "uno dos tres cuatro", "yy")], "doc_id long, text string, lang string")
    model = learn_languages(docs, max_docs=300, max_words=60)
    assert model.languages == ["xx", "yy"]
    assert model.predict("dos tres")[0] == "yy" and model.predict("alpha delta1")[0] == "xx"


@pytest.mark.parametrize("name", ["odd_docs", "no_docs"])
def test_language_of_odd_documents(request, name):
    docs = request.getfixturevalue(name)
    rows = predicted_languages(docs).collect()
    assert len(rows) == docs.count()
    by_id = {r.doc_id: r.lang_pred for r in rows}
    assert all(by_id[i] == "und" for i in (4, 5, 6, 7) if i in by_id)
    assert by_id.get(9, "de") == "de"


def test_held_out_language_accuracy(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    rows = predicted_languages(docs).filter("held_out").join(docs.select("doc_id", "lang"), "doc_id").filter("lang is not null").collect()
    assert sum(r.lang == r.lang_pred for r in rows) > 0.97 * len(rows)
