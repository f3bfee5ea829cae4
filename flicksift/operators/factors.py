"""Scoring with a saved factor model: predictions, errors and top-N lists.

Factor tables are ``user_id|item_id bigint, features array<float>``; every
product widens the floats to double first. Predictions are unclamped dot
products; an id without a vector gives no prediction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flicksift.functions.vectors import as_double_vector, dot

from flicksift.operators.blocks import DEFAULT_BLOCK_ROWS, blocked_top_k
from flicksift.session import sized_broadcast

TOP_N = 100


def _vectors(factors: DataFrame, id_col: str, alias: str) -> DataFrame:
    return factors.select(F.col(id_col), as_double_vector(F.col("features")).alias(alias))


def _item_side(item_factors: DataFrame, alias: str) -> DataFrame:
    return sized_broadcast(_vectors(item_factors, "item_id", alias))


def score_pairs(
    pairs: DataFrame, user_factors: DataFrame, item_factors: DataFrame
) -> DataFrame:
    """``pairs`` (with ``user_id, item_id``) plus ``prediction``; unknown ids drop out.

    The item side is broadcast when its size is within bounds, so rows of
    a very popular movie are not gathered into one join task.
    """
    scored = pairs.join(_vectors(user_factors, "user_id", "_u"), "user_id").join(
        _item_side(item_factors, "_i"), "item_id"
    )
    return scored.withColumn("prediction", dot(F.col("_u"), F.col("_i"))).drop("_u", "_i")


def predict_ratings(
    ratings: DataFrame, user_factors: DataFrame, item_factors: DataFrame
) -> DataFrame:
    """One prediction per distinct rated ``(user_id, item_id)``."""
    pairs = ratings.select("user_id", "item_id").distinct()
    return score_pairs(pairs, user_factors, item_factors).select(
        "user_id", "item_id", "prediction"
    )


def rating_residuals(
    ratings: DataFrame, user_factors: DataFrame, item_factors: DataFrame
) -> DataFrame:
    """Each rating row with its prediction and ``err = rating - prediction``.

    A pair rated ``n`` times gives ``n`` rows (each row meets its two vectors
    once), never ``n * n``.
    """
    scored = score_pairs(
        ratings.select("user_id", "item_id", "rating"), user_factors, item_factors
    )
    return scored.select(
        "user_id", "item_id", "rating", "prediction",
        (F.col("rating") - F.col("prediction")).alias("err"),
    )


def training_mse(residuals: DataFrame) -> DataFrame:
    """``n, mse`` over residual rows; ``mse`` is null when there are none."""
    return residuals.agg(
        F.count("*").alias("n"), F.avg(F.col("err") * F.col("err")).alias("mse")
    )


def holdout_rmse(
    holdout: DataFrame, user_factors: DataFrame, item_factors: DataFrame
) -> DataFrame:
    """``n_scored, n_cold, rmse`` of hold-out rows ``user_id, item_id, rating``.

    A row is scored when both ids have vectors, cold otherwise.
    """
    users = _vectors(user_factors, "user_id", "_u")
    items = _item_side(item_factors, "_i")
    rows = holdout.select("user_id", "item_id", "rating").join(users, "user_id", "left").join(
        items, "item_id", "left"
    )
    scored = F.col("_u").isNotNull() & F.col("_i").isNotNull()
    err = F.col("rating") - dot(F.col("_u"), F.col("_i"))
    return rows.agg(
        F.count_if(scored).alias("n_scored"),
        F.count_if(~scored).alias("n_cold"),
        F.sqrt(F.avg(F.when(scored, err * err))).alias("rmse"),
    )


def _dims(user_factors: DataFrame, item_factors: DataFrame):
    u = user_factors.agg(F.count("*").alias("n"), F.max(F.size("features")).alias("d")).first()
    i = item_factors.agg(F.count("*").alias("n"), F.max(F.size("features")).alias("d")).first()
    return int(u["n"]), int(i["n"]), int(max(u["d"] or 0, i["d"] or 0))


def recommend_lists(
    user_factors: DataFrame,
    item_factors: DataFrame,
    n: int = TOP_N,
    *,
    exclude: DataFrame | None = None,
    block_rows: int = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """Each user's best ``n`` items by dot product, best first:
    ``user_id, best array<struct<id, score>>``.

    Ties go to the lower item id. ``exclude`` (``user_id, item_id``) removes
    those pairs before ranking: each user's vector carries the items to leave out.
    """
    n_users, n_items, dim = _dims(user_factors, item_factors)
    left = _vectors(user_factors, "user_id", "v").withColumnRenamed("user_id", "id")
    if exclude is not None:
        barred = exclude.groupBy(F.col("user_id").alias("id")).agg(F.collect_set("item_id").alias("barred"))
        left = left.join(barred, "id", "left")
    right = _vectors(item_factors, "item_id", "v").withColumnRenamed("item_id", "id")
    return blocked_top_k(
        left, right, n, dim=dim, left_rows=n_users, right_rows=n_items,
        barred=None if exclude is None else "barred", block_rows=block_rows,
    ).withColumnRenamed("id", "user_id")


def recommend_top_n(
    user_factors: DataFrame,
    item_factors: DataFrame,
    n: int = TOP_N,
    *,
    exclude: DataFrame | None = None,
    block_rows: int = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """The lists of :func:`recommend_lists` with a row for each entry:
    ``user_id, rank, item_id, score``."""
    lists = recommend_lists(user_factors, item_factors, n, exclude=exclude, block_rows=block_rows)
    return lists.select("user_id", F.posexplode("best").alias("pos", "e")).select(
        "user_id", (F.col("pos") + 1).alias("rank"), F.col("e.id").alias("item_id"), "e.score"
    )


def best_picks(user_factors: DataFrame, item_factors: DataFrame) -> DataFrame:
    """Each user's single best item: ``user_id, item_id, score``."""
    return recommend_top_n(user_factors, item_factors, 1).select("user_id", "item_id", "score")


def ranked_picks(picks: DataFrame, k: int, ascending: bool) -> DataFrame:
    """The first ``k`` picks by score (then user id), with ``rank`` 1 to k.

    ``orderBy(...).limit(k)`` runs as a per-partition top-k and a final merge,
    so only ``k`` rows per partition move.
    """
    score = F.asc("score") if ascending else F.desc("score")
    top = picks.orderBy(score, F.asc("user_id")).limit(k)
    w = Window.orderBy(score, F.asc("user_id"))
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), "user_id", "item_id", "score"
    )


def global_pick_list(picks: DataFrame, k: int = 100, ascending: bool = True) -> DataFrame:
    """The ``k`` lowest-scoring top picks, worst first (``ascending``)."""
    return ranked_picks(picks, k, ascending)


def top_users_by_best_pick(picks: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` users whose best pick scores highest."""
    return ranked_picks(picks, k, ascending=False)
