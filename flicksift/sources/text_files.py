"""The source text files: ratings, hold-out ratings, catalogue and links as comma-separated text.

Text that holds a comma, a double quote or a line break stands in double
quotes, with inner quotes doubled. An empty field is null, two double quotes are
an empty text. A record is checked against all declared columns, whichever of
them are used, and a malformed one fails the job that reads it. (A bare count
reads no record.)
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RATINGS = "user_id bigint, movie_id bigint, rating double, rated_at bigint"
HOLDOUT_RATINGS = "movie_id bigint, user_id bigint, rating double"
MOVIES = "movie_id bigint, title string, genres string"
LINKS = "movie_id bigint, imdb_id string, tmdb_id string"


def read_text_table(spark: SparkSession, path: str, schema: str, header: bool = True) -> DataFrame:
    """A file or folder of comma-separated text with the columns of ``schema``, in order."""
    return (
        spark.read.schema(schema)
        .option("header", header).option("enforceSchema", True)
        .option("mode", "FAILFAST").option("columnPruning", False)
        .option("multiLine", True).option("escape", '"')
        # Told apart from an empty text, which would otherwise be read as null too.
        .option("nullValue", "\u0000")
        .csv(path)
    )


def movie_report(ratings: DataFrame, holdout: DataFrame, movies: DataFrame, links: DataFrame) -> DataFrame:
    """Every movie with its texts, external ids, numbers of usable ratings and their mean."""
    usable = "rating is not null and not isnan(rating)"
    rated = ratings.where(usable).groupBy("movie_id").agg(
        F.count("*").alias("n_ratings"), F.avg("rating").alias("mean_rating")
    )
    held = holdout.where(usable).groupBy("movie_id").count().withColumnRenamed("count", "n_holdout")
    return (
        movies.join(links, "movie_id", "left").join(rated, "movie_id", "left").join(held, "movie_id", "left")
        .selectExpr(
            "movie_id", "title", "genres", "imdb_id", "tmdb_id", "coalesce(n_ratings, 0L) as n_ratings",
            "mean_rating", "coalesce(n_holdout, 0L) as n_holdout",
        )
    )
