"""Item-to-item cosine similarity over factor vectors, and the neighbour index.

The edge set holds every ordered pair of distinct items whose vectors have
cosine ``>= min_sim`` (0.6 by default); it is symmetric and loop-free. The
index keeps each item's best ``k`` (100) neighbours by similarity, then
neighbour id; after that cut, ``a`` may list ``b`` while ``b`` does not list ``a``.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flicksift.functions.vectors import as_double_vector, dot, l2_norm
from flicksift.operators.blocks import DEFAULT_BLOCK_ROWS, blocked_cosine_pairs, blocked_top_k, grouped_cosine_pairs
from flicksift.session import materialize

INDEX_MIN_SIM = 0.6
INDEX_TOP_K = 100
# Complete lists may be long, so a task builds only so many together.
COMPLETE_LISTS_AT_ONCE = 256


def item_vectors(item_factors: DataFrame) -> DataFrame:
    """``item_id, features array<double>, norm double`` from saved float factors."""
    vec = as_double_vector(F.col("features"))
    return item_factors.select(
        "item_id", vec.alias("features")
    ).withColumn("norm", l2_norm(F.col("features")))


def _usable(vectors: DataFrame) -> DataFrame:
    # An all-zero (or non-finite) vector has no direction and takes part in no pair.
    return vectors.where((F.col("norm") > 0) & ~F.isnan("norm") & (F.col("norm") != float("inf")))


def pair_cosine(pairs: DataFrame, vectors: DataFrame) -> DataFrame:
    """Cosine of given pairs ``item_id, other_id``; ``vectors`` from :func:`item_vectors`.

    Pairs with a missing vector give no row; a zero vector gives a null sim
    (never NaN, never an error).
    """
    a = vectors.select(F.col("item_id"), F.col("features").alias("fa"), F.col("norm").alias("na"))
    b = vectors.select(F.col("item_id").alias("other_id"), F.col("features").alias("fb"), F.col("norm").alias("nb"))
    scored = pairs.select("item_id", "other_id").join(a, "item_id").join(b, "other_id")
    sim = F.try_divide(dot(F.col("fa"), F.col("fb")), F.col("na") * F.col("nb"))
    return scored.select(
        "item_id", "other_id",
        F.when((F.col("na") > 0) & (F.col("nb") > 0), sim).alias("sim"),
    )


def _measured(vectors: DataFrame) -> tuple[DataFrame, int, int]:
    """The usable vectors as ``id, v``, their number and their length."""
    usable = _usable(vectors).select(F.col("item_id").alias("id"), F.col("features").alias("v"))
    stats = usable.agg(F.count("*").alias("n"), F.max(F.size("v")).alias("dim")).first()
    return usable, stats["n"], stats["dim"] or 0


def item_similarity(
    vectors: DataFrame, min_sim: float = INDEX_MIN_SIM, *, block_rows: int = DEFAULT_BLOCK_ROWS
) -> DataFrame:
    """All ordered pairs ``item_id, neighbor_id, sim`` with cosine ``>= min_sim``.

    Computed as a blocked matrix product (see :mod:`flicksift.operators.blocks`):
    no pair below the threshold is ever a row, and both directions of a pair
    carry the identical value.
    """
    usable, n, dim = _measured(vectors)
    return blocked_cosine_pairs(usable, min_sim, dim=dim, rows=n, block_rows=block_rows)


def top_k_neighbors(edges: DataFrame, k: int = INDEX_TOP_K) -> DataFrame:
    """The index: each item's best ``k`` neighbours, ``item_id, rank, neighbor_id, sim``.

    ``row_number() <= k`` lets Spark apply a partial per-item limit before the
    shuffle, so an item with a huge neighbour set does not ship all of it.
    """
    w = Window.partitionBy("item_id").orderBy(F.desc("sim"), F.asc("neighbor_id"))
    return (
        edges.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("item_id", F.col("rank").cast("int"), "neighbor_id", "sim")
    )


def neighbor_index(
    vectors: DataFrame, k: int = INDEX_TOP_K, min_sim: float = INDEX_MIN_SIM, *, block_rows: int = DEFAULT_BLOCK_ROWS
) -> DataFrame:
    """The index straight from vectors: what is cut from it never leaves the task that compared it."""
    usable, n, dim = _measured(vectors)
    best = blocked_top_k(
        usable, usable, k, dim=dim, left_rows=n, right_rows=n, min_sim=min_sim, block_rows=block_rows
    )
    return best.select(F.col("id").alias("item_id"), F.posexplode("best").alias("pos", "e")).select(
        "item_id", (F.col("pos") + 1).alias("rank"), F.col("e.id").alias("neighbor_id"), F.col("e.score").alias("sim")
    )


def complete_lists(
    vectors: DataFrame, min_sim: float = INDEX_MIN_SIM, *, block_rows: int = DEFAULT_BLOCK_ROWS
) -> DataFrame:
    """The :func:`neighbor_lists` of all edges straight from vectors, without shuffling an edge."""
    usable, n, dim = _measured(vectors)
    lists = blocked_top_k(
        usable, usable, max(n, 1), dim=dim, left_rows=n, right_rows=n, min_sim=min_sim,
        block_rows=block_rows, left_block_rows=min(block_rows, COMPLETE_LISTS_AT_ONCE),
    )
    entry = "array<struct<neighbor_id: bigint, sim: double>>"
    return lists.where(F.size("best") > 0).select(F.col("id").alias("item_id"), F.col("best").cast(entry).alias("neighbors"))


def list_edges(lists: DataFrame, k: int | None = None) -> DataFrame:
    """The entries of neighbour lists, or each list's first ``k``: ``item_id, rank, neighbor_id, sim``."""
    entries = F.col("neighbors") if k is None else F.slice("neighbors", 1, k)
    return lists.select("item_id", F.posexplode(entries).alias("pos", "e")).select(
        "item_id", (F.col("pos") + 1).alias("rank"), "e.neighbor_id", "e.sim"
    )


def neighbor_lists(edges: DataFrame) -> DataFrame:
    """Each item's full neighbour list, best first, as ``array<struct<neighbor_id, sim>>``."""
    entry = F.struct(F.negative("sim").alias("_key"), F.col("neighbor_id"), F.col("sim"))
    return (
        edges.groupBy("item_id")
        .agg(F.array_sort(F.collect_list(entry)).alias("_sorted"))
        .select(
            "item_id",
            F.transform(
                "_sorted",
                lambda e: F.struct(e["neighbor_id"].alias("neighbor_id"), e["sim"].alias("sim")),
            ).alias("neighbors"),
        )
    )


def similarity_lookup(index: DataFrame, default: float = 0.0) -> DataFrame:
    """For each index row ``a -> b``, the sim of ``b -> a`` in the index, or ``default``."""
    back = index.select(
        F.col("neighbor_id").alias("item_id"),
        F.col("item_id").alias("neighbor_id"),
        F.col("sim").alias("sim_back"),
    )
    return index.select("item_id", "neighbor_id", "sim").join(
        back, ["item_id", "neighbor_id"], "left"
    ).select(
        "item_id", "neighbor_id", "sim", F.coalesce("sim_back", F.lit(default)).alias("sim_back")
    )


def _bucket_rows(planes: np.ndarray):
    """Each vector once per hash table ``t``, with the bucket ``sig`` its signs give there
    and, in ``sigs``, its buckets in all tables."""
    weights = 1 << np.arange(planes.shape[1])

    def run(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = np.array(batch.column("v").to_pylist())
            buckets = np.stack([(vectors @ directions.T > 0) @ weights for directions in planes], axis=1)
            ends = np.arange(0, buckets.size + 1, len(planes), dtype=np.int32)
            sigs = pa.ListArray.from_arrays(ends, pa.array(buckets.ravel(), pa.int16()))
            for t, bucket in enumerate(buckets.T):
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), batch.column("v"), pa.array([t] * len(bucket), pa.int32()), pa.array(bucket, pa.int16()), sigs],
                    names=["id", "v", "t", "sig", "sigs"],
                )

    return run


def approx_item_similarity(
    vectors: DataFrame,
    min_sim: float = INDEX_MIN_SIM,
    *,
    tables: int = 50,
    bits: int = 8,
    seed: int = 7,
    block_rows: int = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """Most pairs with cosine ``>= min_sim``, found without scoring all pairs.

    Each of ``tables`` hash tables assigns an item the signs of its dot
    products with ``bits`` (at most 15) random directions; only items sharing a bucket in
    some table are compared, with the exact blocked kernel, so every returned
    edge is a true edge with its exact similarity. Two items at angle ``t``
    share a bucket of one table with probability ``(1 - t/pi) ** bits``; with
    50 tables of 8 bits, pairs at cosine 0.6 are found with probability about
    0.96 and pairs at 0.9 almost surely. Work per table is the sum of squared
    bucket sizes instead of the square of the item count.
    """
    usable = _usable(vectors).select(F.col("item_id").alias("id"), F.col("features").alias("v"))
    first = usable.select(F.size("v").alias("d")).first()
    if first is None:
        return vectors.sparkSession.createDataFrame([], "item_id bigint, neighbor_id bigint, sim double")
    dim = int(first["d"])
    planes = np.random.default_rng(seed).normal(size=(tables, bits, dim))
    # Written once: bucket sizes and both sides of the comparison read it.
    keyed = materialize(
        usable.mapInArrow(_bucket_rows(planes), "id bigint, v array<double>, t int, sig smallint, sigs array<smallint>")
    )
    return grouped_cosine_pairs(keyed, min_sim, block_rows=block_rows)
