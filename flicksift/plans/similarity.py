"""Similarity jobs over a data folder holding the raw tables.

Each function takes ``(spark, data_dir)`` and reads ``<data_dir>/<table>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flicksift.operators import similarity as sim
from flicksift.session import materialize
from flicksift.sources.tables import read_table

INDEX_SCHEMA = "item_id bigint, rank int, neighbor_id bigint, sim double"


def load_item_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return sim.item_vectors(read_table(spark, data_dir, "item_factors"))


def neighbor_index(spark: SparkSession, data_dir: str, index_dir: str | None = None) -> DataFrame:
    """The index ``item_id, rank, neighbor_id, sim`` that ``similarity_index_job`` stored
    in ``index_dir``; without one, built from the saved item factors."""
    if index_dir is not None:
        return spark.read.schema(INDEX_SCHEMA).parquet(f"{index_dir}/index")
    return materialize(sim.neighbor_index(load_item_vectors(spark, data_dir)))


def item_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_item_vectors(spark, data_dir)


def item_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    return sim.item_similarity(load_item_vectors(spark, data_dir))


def neighbor_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return sim.neighbor_lists(item_similarity(spark, data_dir))


def similarity_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return sim.similarity_lookup(neighbor_index(spark, data_dir))


def top_k_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return sim.top_k_neighbors(item_similarity(spark, data_dir))


def approx_item_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    return sim.approx_item_similarity(load_item_vectors(spark, data_dir))
