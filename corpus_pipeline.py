"""From raw documents to shuffled token files, in five stages.

Junk is rejected, near copies are reduced to one, documents that hold benchmark
items go, sources are mixed towards their target weights, and what is left is
written as token files. Each stage takes ``(spark, docs, sf_dir)`` and works on
everything the stage before it kept.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from flicksift.llm.decontamination import without_benchmark_items
from flicksift.llm.jobs import END_ID, GOOD_SCORE, read, training_labels
from flicksift.llm.mixing import mix_sources
from flicksift.llm.quality import good_documents, train_quality
from flicksift.llm.simhash import one_of_each_group
from flicksift.llm.storage import saved
from flicksift.llm.token_files import token_positions, write_token_files
from flicksift.session import new_run_dir, ship_code

ship_code()


def reject_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    model = train_quality(docs, training_labels(read(spark, sf_dir, "labels")))
    return good_documents(docs, model, GOOD_SCORE)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return one_of_each_group(docs, shingle_words=3, max_bits=3)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return without_benchmark_items(docs, read(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mix_sources(docs).select(docs.columns)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every document, repeats included, in the token files."""
    folder = new_run_dir(spark, "token-files")
    write_token_files(docs, folder, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), END_ID)
    return token_positions(spark, folder)


STAGES = [
    ("quality classifier", reject_junk),
    ("SimHash near-dedup", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("mixing sources to target weights", mix),
    ("token-ID / binary output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``, each stage's result stored before the next one reads it."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.split(" ")[0].lower())
    return docs
