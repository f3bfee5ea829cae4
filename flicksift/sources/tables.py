"""Declared schemas of the recommender's raw tables, and a reader for them.

Nothing is inferred: each table is read with the schema below, so a file
with a missing or retyped column fails at scan time instead of flowing on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RATINGS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("rated_at", T.LongType()),
])

MOVIES = T.StructType([
    T.StructField("movie_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("genres", T.StringType()),
])

LINKS = T.StructType([
    T.StructField("movie_id", T.LongType()),
    T.StructField("imdb_id", T.StringType()),
    T.StructField("tmdb_id", T.StringType()),
])

# The hold-out file puts the movie before the user.
HOLDOUT_RATINGS = T.StructType([
    T.StructField("movie_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("rating", T.DoubleType()),
])

ITEM_FACTORS = T.StructType([
    T.StructField("item_id", T.LongType()),
    T.StructField("features", T.ArrayType(T.FloatType())),
])

USER_FACTORS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("features", T.ArrayType(T.FloatType())),
])

RATING_EVENTS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("sent_at", T.TimestampType()),
    T.StructField("line", T.StringType()),
])

LIST_STORE = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
])

API_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("route", T.StringType()),
    T.StructField("user_param", T.StringType()),
    T.StructField("movie_param", T.StringType()),
    T.StructField("rating_param", T.StringType()),
])

SCHEMAS = {
    "ratings": RATINGS,
    "movies": MOVIES,
    "links": LINKS,
    "holdout_ratings": HOLDOUT_RATINGS,
    "item_factors": ITEM_FACTORS,
    "user_factors": USER_FACTORS,
    "rating_events": RATING_EVENTS,
    "list_store": LIST_STORE,
    "api_requests": API_REQUESTS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table (``<data_dir>/<name>.parquet``) with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
