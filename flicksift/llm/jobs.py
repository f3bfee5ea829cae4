"""The corpus operators applied to the tables of a data folder.

Each job is a function ``(spark, data_dir) -> DataFrame`` over whole tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flicksift.llm.decontamination import benchmark_passages
from flicksift.llm.embeddings import embedding_groups
from flicksift.llm.mixing import mix_sources
from flicksift.llm.quality import quality_scores, train_quality
from flicksift.llm.repeats import without_repeats
from flicksift.llm.sharding import assign_shards
from flicksift.llm.simhash import simhash_groups
from flicksift.llm.token_alignment import align_tokens, with_link_counts
from flicksift.llm.token_files import token_positions, write_token_files
from flicksift.llm.word_windows import without_repeated_words
from flicksift.session import new_run_dir
from flicksift.sources.tables import table_path

END_ID = 2
GOOD_SCORE = 0.7


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def training_labels(labels: DataFrame) -> DataFrame:
    """Three quarters of the labels; the rest, by crc32 of the doc_id's text, is held out."""
    return labels.where(~_held_out())


def _held_out():
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copies of benchmark items in the documents, one row each."""
    return benchmark_passages(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def tokenized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as token files, read them back and return each one's place and checksum."""
    folder = new_run_dir(spark, "token-files")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_token_files(read(spark, data_dir, "documents"), folder, tokenizer, END_ID)
    return token_positions(spark, folder)


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents with large sources damped and small ones repeated, shuffled."""
    return mix_sources(read(spark, data_dir, "documents"))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's place among 40 shards of equal bytes."""
    placed = assign_shards(read(spark, data_dir, "documents"), 40)
    return placed.select(
        "doc_id", "size", F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of embeddings with a cosine of at least 0.95."""
    return embedding_groups(read(spark, data_dir, "embeddings"), 0.95)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learned from the labels that aren't held out."""
    docs = read(spark, data_dir, "documents")
    model = train_quality(docs, training_labels(read(spark, data_dir, "labels")))
    return quality_scores(docs, model).select(
        "doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted")
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-copy group of every document."""
    groups = simhash_groups(read(spark, data_dir, "documents"), 3, 3)
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 50 bytes that an earlier one has."""
    cut = without_repeats(read(spark, data_dir, "documents"), 50)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_word_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without windows of 50 words that an earlier one has."""
    cut = without_repeated_words(read(spark, data_dir, "documents"), 50)
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def aligned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers correspond in every document, and how usual their links are."""
    paths = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    aligned = align_tokens(read(spark, data_dir, "documents"), *paths)
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    return with_link_counts(aligned.withColumn("groups_sha256", digest).drop("groups")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )
