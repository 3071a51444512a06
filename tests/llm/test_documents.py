"""SimHash groups, quality, mixing, token files, neighbours, revisits and the pipeline."""

from __future__ import annotations

import os
import re
from collections import defaultdict
from datetime import datetime, timedelta
from itertools import count
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

import corpus_pipeline
from forkcast.llm.components import connected_components
from forkcast.llm.id_blocks import pack, unpack
from forkcast.llm.mixing import mixed_documents, mixed_sizes
from forkcast.llm.quality import quality_scores
from forkcast.llm.revisits import canonical_url, resolve_revisits
from forkcast.llm.simhash import fingerprint, first_of_groups, near_duplicate_groups
from forkcast.llm.token_files import WordEncoder, token_file_index


def test_components_of_a_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(30)]
    star = [(100, i) for i in range(101, 160)] + [(5, 5), (None, 3)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(chain + star, "a long, b long")).collect()))
    assert found == {**dict.fromkeys(range(31), 0), **dict.fromkeys(range(100, 160), 100)}


def test_simhash_groups_against_all_pairs(spark, sf001):
    rows = near_duplicate_groups(spark.read.parquet(f"{sf001}/documents.parquet")).toPandas()
    prints, ids = np.array([int(x, 16) for x in rows["fingerprint"]], np.uint64), rows["doc_id"].to_numpy()
    near, groups = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 2, ids.copy()
    while True:
        new = np.array([groups[n].min() for n in near])
        if (new == groups).all():
            break
        groups = new
    assert (groups == rows["component_id"]).all()


def test_fingerprints_by_counting_bits():
    rng = np.random.default_rng(2)
    texts = [" ".join(rng.choice(["Ab", "c", "É", "d9"], n)) for n in (0, 1, 2, 3, 4, 9, 60)]
    for text in [*texts, "A\tB\x0b\n c ", "x " * 600_000]:
        own = [w for w in re.split("[\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text)) if w]
        hashes = [xxh64_intdigest(" ".join(own[i : i + 3]), 42) for i in range(max(1, len(own) - 2))] if own else []
        bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert fingerprint(text.encode(), 3) % 2**64 == bits


def test_simhash_of_odd_documents(odd_docs, no_docs):
    rows = near_duplicate_groups(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    by_id = {r.doc_id: r for r in rows}
    assert by_id[2].component_id == 1 and by_id[4].fingerprint == "0" * 16 and by_id[6].component_id == 4
    kept = first_of_groups(odd_docs)
    assert kept.columns == odd_docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert ids.count(9) == 1 and ids.count(None) == 1 and 2 not in ids and 1 in ids
    assert first_of_groups(no_docs).count() == 0


def test_quality_on_held_out_documents(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    rows = quality_scores(spark.read.parquet(f"{sf001}/documents.parquet"), labels).filter("held_out").join(labels, "doc_id").collect()
    assert sum(r.predicted == r.quality for r in rows) > 0.95 * len(rows)


def test_quality_of_odd_documents(spark, odd_docs, no_docs):
    none = spark.createDataFrame([], "doc_id long, quality int")
    some = spark.createDataFrame([(1, 1), (1, 1), (4, 0), (9, None), (None, 1), (77, 0)], "doc_id long, quality int")
    for labels in (none, some):
        rows = quality_scores(odd_docs, labels).collect()
        assert len(rows) == odd_docs.count() and all(0 <= r.score <= 1 for r in rows)
    assert quality_scores(no_docs, some).count() == 0


def test_mix_meets_its_targets(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    rows = mixed_sizes(docs).join(docs.select("doc_id", "source"), "doc_id").toPandas()
    sources = rows.groupby("source").agg(size=("size", "sum"), source_size=("source_size", "first"), target=("target", "first"), taken=("taken", "sum"))
    assert (sources["size"] == sources["source_size"]).all()
    assert abs(sources["target"].sum() - 1.5 * sources["size"].sum()) < 1e-3
    assert (abs(sources["taken"] - sources["target"]) < 0.01 * sources["target"]).all()
    assert (rows["taken"] <= 2 * rows["size"]).all()


def test_mix_of_odd_documents(odd_docs, no_docs):
    rows = sorted(map(tuple, mixed_sizes(odd_docs).collect()), key=str)
    assert len(rows) == odd_docs.count() and rows == sorted(map(tuple, mixed_sizes(odd_docs).collect()), key=str)
    assert mixed_documents(odd_docs).columns == odd_docs.columns
    assert mixed_documents(no_docs).count() == 0


def test_id_blocks_round_trip():
    rng = np.random.default_rng(0)
    for count in (0, 1, 255, 256, 257, 3000):
        for most in (1, 2, 50_000, 2**32):
            ids = np.where(rng.random(count) < 0.9, rng.integers(0, min(most, 500), count), rng.integers(0, most, count)).astype(np.uint32)
            payload = pack(ids)
            assert (unpack(payload) == ids).all() and len(unpack(payload)) == count
            assert (unpack(payload, 100, 300) == ids[100:300]).all()


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_words_encode_like_whole_texts(tokenizer_file):
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    encoder, whole, rng = WordEncoder(definition), Tokenizer.from_str(definition), np.random.default_rng(1)
    pieces = ["a", "b'", " ", "\n", "\t", "é", "7", "!", "　", " the", "<|endoftext|>"]
    texts = ["".join(rng.choice(pieces, rng.integers(0, 12))) for _ in range(20_000)]
    texts.append(" ".join(texts) + " word" * (1 << 19))  # so long that it is encoded in parts, if it has no runs of white space
    texts.append(" ".join(str(rng.integers(10**6)) for _ in range(300_000)))
    for text, ids in zip(texts, encoder.encoded(texts), strict=True):
        assert ids.tolist() == whole.encode(text, add_special_tokens=False).ids, repr(text[:50])


def test_repeated_words_are_looked_up_once(tokenizer_file):
    asked = []

    class Asked(defaultdict):
        def __getitem__(self, word):
            asked.append(word)
            return super().__getitem__(word)

    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    encoder, whole = WordEncoder(definition), Tokenizer.from_str(definition)
    encoder.numbers = Asked(count().__next__)
    texts = ["one two two three", "four two three", "five"]
    assert [ids.tolist() for ids in encoder.ids(texts)] == [whole.encode(text, add_special_tokens=False).ids for text in texts]
    assert sorted(asked) == ["three", "two"]


def test_token_files_of_odd_documents(odd_docs, no_docs, tokenizer_file):
    whole = Tokenizer.from_file(tokenizer_file)
    rows = sorted(token_file_index(odd_docs, tokenizer_file).collect(), key=lambda r: r.start)
    docs = sorted(odd_docs.select("doc_id", "text").collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0))
    at = 0
    for row, doc in zip(rows, docs, strict=True):
        ids = np.array([*whole.encode(doc.text or "", add_special_tokens=False).ids, 2], "<u4")
        assert tuple(row) == (doc.doc_id, at, len(ids), crc32(ids))
        at += len(ids)
    assert token_file_index(no_docs, tokenizer_file).count() == 0


def test_repeated_crawl_records_do_not_multiply(spark):
    day, schema = datetime(2024, 5, 1), "record_id long, url string, crawled timestamp, status int, headers map<string,string>, body string, response string, page int"
    records = [(1, "http://a.example/", day, 200, {"etag": "x"}, "b", "r", 1), (2, "http://a.example/", day + timedelta(1), 304, {"etag": "x"}, None, "r", 1)] * 2
    rows = resolve_revisits(spark.createDataFrame(records, schema)).collect()
    assert [(r.record_id, r.state, r.response_id, r.body) for r in rows] == [(2, "resolved", 1, "b")] * 2
    assert resolve_revisits(spark.createDataFrame([], schema)).count() == 0


def test_revisits_take_the_latest_earlier_page(spark):
    day = datetime(2024, 5, 1, 12)
    url, schema = "HTTP://Example.org:80/a?b=2&a=1#top", "record_id long, url string, crawled timestamp, status int, headers map<string,string>, body string"
    records = [
        (1, url, day, 200, {"etag": '"x"', "content-type": "text/html", "age": "1"}, "first"),
        (2, "http://example.org/a?a=1&b=2", day + timedelta(days=3), 200, {"etag": '"y"'}, "second"),
        (3, url, day + timedelta(hours=1), 304, {"etag": 'W/"x"', "age": "9", "content-type": "no"}, None),
        (4, url, day + timedelta(days=9), 304, {"etag": '"x"'}, None),
        (5, url, day + timedelta(days=3), 304, None, None),
        (6, url, day, 304, {}, None),
        (7, None, None, 304, {}, None),
    ]
    found = {r.record_id: r for r in resolve_revisits(spark.createDataFrame(records, schema)).collect()}
    assert {i: (r.state, r.response_id) for i, r in found.items()} == {
        3: ("resolved", 1), 4: ("changed", None), 5: ("unchecked", 1), 6: ("missing", None), 7: ("missing", None),
    }
    assert found[3].headers == {"etag": 'W/"x"', "age": "9", "content-type": "text/html"} and found[3].body == "first"
    urls = spark.createDataFrame([("https://A.b:443",), ("https://a.b/#x",)], "u string").select(canonical_url(F.col("u"))).distinct()
    assert urls.count() == 1


def test_pipeline_stages_keep_columns_and_shrink(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    counts = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, sf001)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and counts[-1] > 0.7 * counts[0]
    assert corpus_pipeline.run(spark, sf001).columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
