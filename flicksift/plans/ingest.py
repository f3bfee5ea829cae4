"""Ingest jobs: typed tables and quarantines from the raw files in a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flicksift.session import new_run_dir
from flicksift.sources import catalog, list_store, ratings
from flicksift.sources.rating_lines import valid_rating_events
from flicksift.sources.tables import RATINGS, read_table


def ratings_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the typed ratings and the quarantine of unusable rows; returns the ratings as stored."""
    root = new_run_dir(spark, "ratings")
    raw = read_table(spark, data_dir, "ratings")
    ratings.rating_row_rejects(raw).write.parquet(f"{root}/quarantine")
    ratings.ratings_ingest(raw).write.parquet(f"{root}/ratings")
    return spark.read.parquet(f"{root}/ratings")


def rating_row_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return ratings.rating_row_rejects(read_table(spark, data_dir, "ratings"))


def holdout_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    return ratings.holdout_ingest(read_table(spark, data_dir, "holdout_ratings"))


def catalog_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.catalog_ingest(
        read_table(spark, data_dir, "movies"), read_table(spark, data_dir, "links")
    )


def list_import(spark: SparkSession, data_dir: str) -> DataFrame:
    return list_store.list_import(read_table(spark, data_dir, "list_store"))


def list_store_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return list_store.list_store_rejects(read_table(spark, data_dir, "list_store"))


def training_set_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the next rating file, with the stream's ratings folded in, and return it as stored."""
    refreshed = ratings.current_ratings(
        read_table(spark, data_dir, "ratings"), valid_rating_events(read_table(spark, data_dir, "rating_events"))
    )
    path = f"{new_run_dir(spark, 'training-set')}/ratings.parquet"
    refreshed.write.parquet(path)
    return spark.read.schema(RATINGS).parquet(path)
