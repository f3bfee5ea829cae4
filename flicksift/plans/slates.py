"""Slate jobs over the request log, the list store and the catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flicksift.operators import slates as sl
from flicksift.sources.catalog import slate_details
from flicksift.sources.tables import read_table


def _details(spark: SparkSession, data_dir: str) -> DataFrame:
    return slate_details(read_table(spark, data_dir, "movies"), read_table(spark, data_dir, "links"))


def tier_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return sl.tier_lookup(
        read_table(spark, data_dir, "api_requests"), read_table(spark, data_dir, "list_store")
    )


def tiered_slate(spark: SparkSession, data_dir: str) -> DataFrame:
    return sl.tiered_slate(tier_lookup(spark, data_dir))


def slate_serving_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer every logged slate request: first 20 entries, enriched."""
    enriched = sl.enrich_slate(tiered_slate(spark, data_dir), _details(spark, data_dir))
    return enriched.select(
        "request_id", "tier", "position", "item_id", "title", "imdb_key", "list_length"
    )


def slates_all_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched offline and nearline slates for every user with a stored list."""
    lists = sl.store_lists(read_table(spark, data_dir, "list_store"))
    slate = sl.tiered_slate(lists, id_col="user_id")
    enriched = sl.enrich_slate(slate, _details(spark, data_dir))
    return enriched.select(
        "user_id", "tier", "position", "item_id", "title", "imdb_key", "list_length"
    )


def exploration_list(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Forty uniform ids per user who asked for the online slate."""
    requests = read_table(spark, data_dir, "api_requests")
    users = (
        requests.where((F.col("route") == "/api/online") & F.col("user_param").isNotNull())
        .select("user_param")
        .distinct()
    )
    return sl.exploration_list(users, seed)
