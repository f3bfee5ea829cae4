"""Offline jobs: train the factor model, evaluate it, and build the neighbour index.

Every job writes its artifacts (model directory, text export, neighbour
lists, index) under a fresh run folder, by default inside the session's
shared checkpoint folder, and reads them back, so the returned DataFrame
reflects what was actually stored.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flicksift.functions.vectors import as_double_vector, dot
from flicksift.operators import als
from flicksift.operators import factors as fx
from flicksift.operators import similarity as sim
from flicksift.session import materialize, new_run_dir, sized_broadcast
from flicksift.sources import model_store, ratings, similarity_text
from flicksift.sources.tables import read_table


def _training(spark: SparkSession, data_dir: str) -> DataFrame:
    return ratings.training_ratings(read_table(spark, data_dir, "ratings"))


def _with_vectors(rows: DataFrame, users: DataFrame, items: DataFrame) -> DataFrame:
    """``rows`` with the vectors ``_u`` and ``_i`` of both ids, null where there is none.

    Items go to the rows if they fit, so rows aren't shuffled again with a vector on each.
    """
    u, i = users.select("user_id", F.col("features").alias("_u")), items.select("item_id", F.col("features").alias("_i"))
    joined = rows.join(u, "user_id", "left").join(sized_broadcast(i), "item_id", "left")
    return joined.withColumns({side: as_double_vector(F.col(side)) for side in ("_u", "_i")})


def train_and_save(spark: SparkSession, data_dir: str, out_dir: str | None = None, seed: int = 42):
    """Train on the usable rating rows and save the model; returns
    ``(training rows, user factors, item factors, model dir)`` as stored."""
    train = _training(spark, data_dir)
    trained = als.als_train(train, seed=seed)
    path = model_store.save_factors(*trained, out_dir or new_run_dir(spark, "als-model"))
    users, items = model_store.load_factors(spark, path)
    return train, users, items, path


def als_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trained factors of both sides: ``side, id, features``."""
    _, users, items, _ = train_and_save(spark, data_dir)
    return model_store.factor_rows(users, items)


def offline_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save, and report ``n_ratings, n_users, n_items, mse`` on the training rows."""
    train, users, items, _ = train_and_save(spark, data_dir)
    rows = _with_vectors(train, users, items)
    err = F.col("rating") - dot(F.col("_u"), F.col("_i"))
    # The model has one vector for each distinct training user and item.
    return rows.agg(F.count("*").alias("n_ratings"), F.avg(err * err).alias("mse")).select(
        "n_ratings", F.lit(users.count()).alias("n_users"), F.lit(items.count()).alias("n_items"), "mse"
    )


def als_holdout_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, then ``n_scored, n_cold, rmse, mean_rmse`` on the hold-out rows,
    where ``mean_rmse`` predicts the mean training rating for the same rows."""
    train, users, items, _ = train_and_save(spark, data_dir)
    holdout = ratings.holdout_ingest(read_table(spark, data_dir, "holdout_ratings"))
    mean = train.agg(F.avg("rating")).first()[0]
    rows = _with_vectors(holdout, users, items)
    scored = F.col("_u").isNotNull() & F.col("_i").isNotNull()
    err = F.col("rating") - dot(F.col("_u"), F.col("_i"))
    base = F.col("rating") - F.lit(mean)
    return rows.agg(
        F.count_if(scored).alias("n_scored"),
        F.count_if(~scored).alias("n_cold"),
        F.sqrt(F.avg(F.when(scored, err * err))).alias("rmse"),
        F.sqrt(F.avg(F.when(scored, base * base))).alias("mean_rmse"),
    )


def train_and_index_job(spark: SparkSession, data_dir: str, run_tag: str = "alsAndCos") -> DataFrame:
    """Train, save, and export every trained item pair with cosine >= 0.6 as text."""
    _, _, items, _ = train_and_save(spark, data_dir)
    edges = sim.item_similarity(sim.item_vectors(items))
    folder = similarity_text.similarity_export(edges, new_run_dir(spark, "similarity"), run_tag)
    return similarity_text.read_export_lines(spark, folder)


def model_store_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the saved factor tables as one model directory and load them back."""
    path = model_store.save_factors(
        read_table(spark, data_dir, "user_factors"),
        read_table(spark, data_dir, "item_factors"),
        new_run_dir(spark, "model"),
    )
    return model_store.factor_rows(*model_store.load_factors(spark, path))


def similarity_export(spark: SparkSession, data_dir: str, run_tag: str = "export") -> DataFrame:
    """Export the saved factors' edge set as text and read the lines back."""
    edges = sim.item_similarity(sim.item_vectors(read_table(spark, data_dir, "item_factors")))
    folder = similarity_text.similarity_export(edges, new_run_dir(spark, "similarity"), run_tag)
    return similarity_text.read_export_lines(spark, folder)


def model_selection(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    ranks: tuple[int, ...] = (5, 10, 20),
    regs: tuple[float, ...] = (0.01, 0.1),
    seed: int = 42,
) -> DataFrame:
    """Train one model per rank and regularization and compare their hold-out errors:
    ``rank, reg, n_scored, n_cold, rmse, best``.

    The ratings are prepared once for all of them. Every model is saved under
    ``candidates``, the one with the lowest error (on a tie the smaller rank, then the
    smaller regularization) also under ``model``.
    """
    root = out_dir or new_run_dir(spark, "model-selection")
    table = als.training_table(ratings.training_ratings(read_table(spark, data_dir, "ratings")))
    holdout = materialize(ratings.holdout_ingest(read_table(spark, data_dir, "holdout_ratings")))
    errors = {}
    for rank, reg in product(ranks, regs):
        path = f"{root}/candidates/rank-{rank}-reg-{reg}"
        model_store.save_factors(*als.als_train(table, rank=rank, reg=reg, seed=seed), path)
        errors[rank, reg] = path, fx.holdout_rmse(holdout, *model_store.load_factors(spark, path)).first()
    best = min(errors, key=lambda setting: (errors[setting][1].rmse is None, errors[setting][1].rmse or 0.0, setting))
    model_store.save_factors(*model_store.load_factors(spark, errors[best][0]), f"{root}/model")
    return spark.createDataFrame(
        [(*setting, found.n_scored, found.n_cold, found.rmse, setting == best) for setting, (_, found) in errors.items()],
        "rank int, reg double, n_scored bigint, n_cold bigint, rmse double, best boolean",
    )


def build_index(
    spark: SparkSession,
    item_factors: DataFrame,
    out_dir: str,
    run_tag: str = "index",
    k: int = sim.INDEX_TOP_K,
) -> dict[str, str]:
    """Write the edge text export, the full neighbour lists and the top-``k``
    index under ``out_dir``; returns the three paths."""
    lists = f"{out_dir}/neighbor_lists"
    sim.complete_lists(sim.item_vectors(item_factors)).write.mode("errorifexists").parquet(lists)
    # The lists are complete and in order, so the other two forms are read off them.
    stored = item_factors.sparkSession.read.parquet(lists)
    text = similarity_text.similarity_export(sim.list_edges(stored), out_dir, run_tag)
    index = f"{out_dir}/index"
    sim.list_edges(stored, k).write.mode("errorifexists").parquet(index)
    return {"text": text, "lists": lists, "index": index}


def similarity_index_job(spark: SparkSession, data_dir: str, index_dir: str | None = None) -> DataFrame:
    """Build the neighbour index from saved item factors and return it as stored.

    The nearline jobs load it when they get the same ``index_dir``.
    """
    paths = build_index(spark, read_table(spark, data_dir, "item_factors"), index_dir or new_run_dir(spark, "index"))
    return spark.read.parquet(paths["index"]).select("item_id", "rank", "neighbor_id", "sim")


def neighbor_lists_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full neighbour lists, saved as nested Parquet and reloaded (order kept)."""
    out = new_run_dir(spark, "neighbor-lists")
    lists = sim.complete_lists(sim.item_vectors(read_table(spark, data_dir, "item_factors")))
    lists.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def end_to_end_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """One refresh from the rating file to enriched slates for all users.

    Trains and saves the model, builds the neighbour index from the trained
    item vectors, computes every user's offline top-100, replays the rating
    stream through the nearline job with that index, upserts both tiers into a
    new version of the list store, and assembles the enriched slates of every
    user in it: ``user_id, tier, position, item_id, title, imdb_key, list_length``.
    """
    from flicksift.operators import slates as sl
    from flicksift.sources import list_store
    from flicksift.sources.catalog import slate_details
    from flicksift.streaming import nearline_stream
    from flicksift.streaming.source import read_line_table, run_to_end

    root = new_run_dir(spark, "refresh")
    _, users, items, _ = train_and_save(spark, data_dir, f"{root}/model")
    paths = build_index(spark, items, f"{root}/index")
    index = spark.read.parquet(paths["index"])
    offline_rows = list_store.pack_offline_lists(fx.recommend_lists(users, items, fx.TOP_N))
    sinks = nearline_stream.NearlineSinks(f"{root}/stream")
    lines = read_line_table(spark, data_dir)
    run_to_end(nearline_stream.start_nearline_stream(lines, index, sinks))
    nearline_rows = list_store.list_export(
        nearline_stream.current_lists(spark, sinks).withColumn("tier", F.lit("nearline"))
    ).select("key", "value")
    store = list_store.upsert(read_table(spark, data_dir, "list_store"), offline_rows.unionByName(nearline_rows))
    store.write.mode("errorifexists").parquet(f"{root}/list_store")
    stored = spark.read.parquet(f"{root}/list_store")
    slate = sl.tiered_slate(sl.store_lists(stored), id_col="user_id")
    details = slate_details(read_table(spark, data_dir, "movies"), read_table(spark, data_dir, "links"))
    return sl.enrich_slate(slate, details).select(
        "user_id", "tier", "position", "item_id", "title", "imdb_key", "list_length"
    )
