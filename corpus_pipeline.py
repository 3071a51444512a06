"""From raw documents to token files: a corpus for training, stage by stage.

Each stage takes what the one before it kept, written as Parquet and read again, and
returns the columns of ``documents``; the last one returns the index of the files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from forkcast.llm.decontamination import uncontaminated
from forkcast.llm.mixing import mixed_documents
from forkcast.llm.quality import good_documents
from forkcast.llm.simhash import first_of_groups
from forkcast.llm.storage import read_corpus, stored
from forkcast.llm.token_files import token_file_index


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return good_documents(docs, read_corpus(spark, data_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return first_of_groups(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark item."""
    return uncontaminated(docs, read_corpus(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or drop documents so that each source gets its share of the words."""
    return mixed_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write the token files and return where each document lies in them."""
    return token_file_index(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality", keep_good_documents),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = read_corpus(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
