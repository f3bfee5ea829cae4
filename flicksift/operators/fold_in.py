"""Vectors for users whom a trained factor model doesn't know yet."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flicksift.functions.vectors import as_double_vector
from flicksift.operators.als import REG
from flicksift.session import sized_broadcast

SCHEMA = "user_id bigint, n_ratings bigint, features array<double>"


def _solve(rank: int, reg: float):
    lower = np.tril_indices(rank)

    def run(batches):
        for batch in batches:
            n = batch.column("n_ratings").to_numpy()
            products = batch.column("products").flatten().to_numpy().reshape(len(n), -1)
            system = np.zeros((len(n), rank, rank))
            system[:, lower[0], lower[1]] = system[:, lower[1], lower[0]] = products
            system += reg * n[:, None, None] * np.eye(rank)
            target = batch.column("target").flatten().to_numpy().reshape(len(n), rank, 1)
            vectors = np.linalg.solve(system, target).ravel()
            ends = np.arange(len(n) + 1, dtype=np.int32) * rank
            yield pa.RecordBatch.from_arrays(
                [batch.column("user_id"), batch.column("n_ratings"), pa.ListArray.from_arrays(ends, vectors)],
                names=["user_id", "n_ratings", "features"],
            )

    return run


def fold_in_users(ratings: DataFrame, item_factors: DataFrame, reg: float = REG) -> DataFrame:
    """``user_id, n_ratings, features`` for the users of ``ratings``, given fixed item vectors.

    With Y the vectors of a user's rated items, a row for each rating, their vector
    ``x`` solves ``(Y'Y + reg * n I) x = Y'r``, as in training. Spark adds up Y'Y and
    Y'r before any shuffle, so a task gets one small system for each user, however much
    they rated. Ratings of unknown items don't count; a user with no others has no row.
    """
    rank = item_factors.agg(F.max(F.size("features"))).first()[0]
    if not rank:
        return ratings.sparkSession.createDataFrame([], SCHEMA)
    vectors = sized_broadcast(item_factors.select("item_id", as_double_vector(F.col("features")).alias("y")))
    y = [F.col("y")[i] for i in range(rank)]
    sums = ratings.join(vectors, "item_id").groupBy("user_id").agg(
        F.count("*").alias("n_ratings"),
        F.array(*(F.sum(y[i] * y[j]) for i in range(rank) for j in range(i + 1))).alias("products"),
        F.array(*(F.sum(y[i] * F.col("rating")) for i in range(rank))).alias("target"),
    )
    return sums.mapInArrow(_solve(rank, reg), SCHEMA)
