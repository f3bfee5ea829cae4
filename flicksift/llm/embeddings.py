"""Near-duplicate embeddings by exact cosine, compared tile by tile.

Unit vectors are rotated to their principal axes, so that the leading
dimensions carry most of each dot product. Two tiles are compared on a few
leading dimensions first. What the remaining ones can still add is at most the
product of the two vectors' suffix norms, so most pairs are settled early: once
no pair of a tile can reach the threshold, the tile is done, and once few can,
only those are finished.

Equal vectors are one row with a count, tiles are ranges of the first principal
coordinate, and only tiles whose ranges are near enough to hold a link meet.
Every tile pair returns link counts and the links that tie groups together, not
its pairs. The basis is fitted on a bounded sample; it affects speed only.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flicksift.llm.components import connected_components, unite
from flicksift.llm.storage import saved

TILE_ROWS = 4096
SAMPLE_VALUES = 1_000_000
MOST_TASKS = 20_000
# Cosines this near the threshold are computed again from the vectors as given.
ROUNDING = 1e-9


def near_pairs(a: np.ndarray, b: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``i, j, cosine`` of the rows of two unit matrices that reach ``threshold``."""
    dims = a.shape[1]
    score = np.zeros((len(a), len(b)))
    done = 0
    for cut in [c for c in (8, 16, 32, 64, 128, 256, 512) if c < dims]:
        score += a[:, done:cut] @ b[:, done:cut].T
        done = cut
        rest_a = np.sqrt((a[:, cut:] ** 2).sum(axis=1))
        rest_b = np.sqrt((b[:, cut:] ** 2).sum(axis=1))
        i, j = np.nonzero(score >= threshold - rest_a[:, None] * rest_b[None, :])
        if len(i) * dims < score.size:
            cosine = np.einsum("ij,ij->i", a[i], b[j])
            keep = cosine >= threshold
            return i[keep], j[keep], cosine[keep]
    score += a[:, done:] @ b[:, done:].T
    i, j = np.nonzero(score >= threshold)
    return i, j, score[i, j]


def _rows(tile: pa.StructScalar | pa.ListScalar, dims: int):
    members = tile.values
    vectors = b"".join(members.field("vector").to_pylist())
    return (
        members.field("id").to_numpy(),
        members.field("copies").to_numpy(),
        np.frombuffer(vectors, dtype=np.float64).reshape(-1, dims),
    )


def _compare_tiles(basis: np.ndarray, threshold: float):
    dims = len(basis)

    def unit(x):
        scaled = x / np.abs(x).max(axis=1, keepdims=True)
        return scaled / np.sqrt((scaled**2).sum(axis=1, keepdims=True))

    def compare(left, right, same):
        (ids_a, copies_a, given_a), (ids_b, copies_b, given_b) = left, right
        plain_a, plain_b = unit(given_a), unit(given_b)
        turned_a, turned_b = plain_a @ basis, plain_b @ basis
        n = len(ids_a)
        counts_a, counts_b = np.zeros(n, np.int64), np.zeros(len(ids_b), np.int64)
        root = np.arange(n + len(ids_b))
        for at in range(0, n, 512):
            i, j, cosine = near_pairs(turned_a[at : at + 512], turned_b, threshold - ROUNDING)
            i = i + at
            unsure = np.flatnonzero(np.abs(cosine - threshold) <= ROUNDING)
            cosine[unsure] = np.einsum("ij,ij->i", plain_a[i[unsure]], plain_b[j[unsure]])
            keep = (cosine >= threshold) & ((i < j) if same else True)
            i, j = i[keep], j[keep]
            np.add.at(counts_a, i, copies_b[j])
            np.add.at(counts_b, j, copies_a[i])
            unite(root, i, j if same else j + n)
        ids = np.concatenate([ids_a, ids_b])
        counts = np.concatenate([counts_a, counts_b])
        linked = np.flatnonzero(counts)
        return ids[linked], ids[root[linked]] if not same else ids[root[linked % n]], counts[linked]

    def run(batches):
        for batch in batches:
            for k in range(batch.num_rows):
                left = _rows(batch.column("left")[k], dims)
                right = _rows(batch.column("right")[k], dims)
                same = batch.column("tile")[k].as_py() == batch.column("other")[k].as_py()
                found = compare(left, right, same)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, pa.int64()) for x in found], names=["id", "linked_to", "links"]
                )

    return run


def _principal_axes(sample: np.ndarray) -> np.ndarray:
    """Orthogonal basis of the sample's second moments, strongest axis first."""
    _, axes = np.linalg.eigh(sample.T @ sample)
    return np.ascontiguousarray(axes[:, ::-1])


def _links_of_length(vectors: DataFrame, dims: int, rows: int, threshold: float) -> DataFrame:
    """``id, linked_to, links`` among distinct vectors of one length."""
    spark = vectors.sparkSession
    sample = np.array([
        r.vector for r in vectors.orderBy(F.xxhash64("id")).limit(max(1, SAMPLE_VALUES // dims)).select("vector").collect()
    ])
    sample /= np.abs(sample).max(axis=1, keepdims=True)
    sample /= np.sqrt((sample**2).sum(axis=1, keepdims=True))
    basis = _principal_axes(sample)
    axis = basis[:, 0]
    ranges = min(len(sample), math.ceil(rows / TILE_ROWS))
    bounds = np.quantile(sample @ axis, np.linspace(0, 1, ranges + 1)[1:-1]) if ranges > 1 else np.array([])

    def place(batches):
        for batch in batches:
            x = np.array(batch.column("vector").to_pylist(), dtype=np.float64).reshape(-1, dims)
            x /= np.abs(x).max(axis=1, keepdims=True)
            first = x @ axis / np.sqrt((x**2).sum(axis=1))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.searchsorted(bounds, first, side="right"), pa.int32()),
                    batch.column("id"), batch.column("copies"),
                    pa.array([np.array(v, dtype=np.float64).tobytes() for v in batch.column("vector").to_pylist()], pa.binary()),
                ],
                names=["range", "id", "copies", "vector"],
            )

    placed = saved(vectors.mapInArrow(place, "range int, id bigint, copies bigint, vector binary"), "placed-vectors")
    sizes = dict(placed.groupBy("range").count().collect())
    # A range that got more rows than a tile holds is cut into several tiles.
    cuts = [max(1, math.ceil(sizes.get(r, 0) / (2 * TILE_ROWS))) for r in range(ranges)]
    starts = np.concatenate([[0], np.cumsum(cuts)]).tolist()
    # cos >= t needs first coordinates at most sqrt(2 - 2t) apart.
    reach = math.sqrt(max(0.0, 2 - 2 * threshold)) + ROUNDING
    upper = np.append(bounds, np.inf)
    last = [starts[int(np.searchsorted(bounds, upper[r] + reach, side="right")) + 1] - 1 for r in range(ranges)]
    plan = spark.createDataFrame(
        [(r, starts[r], cuts[r], last[r]) for r in range(ranges)], "range int, start int, cuts int, last int"
    )
    tiles = saved(
        placed.join(F.broadcast(plan), "range")
        .withColumn("tile", (F.col("start") + F.pmod(F.xxhash64("id"), F.col("cuts"))).cast("int"))
        .groupBy("tile").agg(
            F.first("last").alias("last"), F.collect_list(F.struct("id", "copies", "vector")).alias("members")
        ),
        "tiles",
    )
    pairs = sum(last[r] - t + 1 for r in range(ranges) for t in range(starts[r], starts[r + 1]))
    reached_from = [next(s for s in range(ranges) if last[s] >= starts[r]) for r in range(ranges)]
    back = spark.createDataFrame(
        [(t, starts[reached_from[r]]) for r in range(ranges) for t in range(starts[r], starts[r + 1])],
        "tile int, first int",
    )
    pairs = min(pairs, MOST_TASKS)
    left = tiles.select("tile", F.explode(F.sequence("tile", "last")).alias("other"), F.col("members").alias("left"))
    right = tiles.join(F.broadcast(back), "tile").select(
        F.explode(F.sequence("first", "tile")).alias("tile"), F.col("tile").alias("other"),
        F.col("members").alias("right"),
    )
    both = left.repartition(pairs, "tile", "other").join(right.repartition(pairs, "tile", "other"), ["tile", "other"])
    return both.mapInArrow(_compare_tiles(basis, threshold), "id bigint, linked_to bigint, links bigint")


def embedding_groups(vectors: DataFrame, threshold: float = 0.95) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors``.

    ``vec_id`` links with every other vector whose cosine, in double precision,
    is at least ``threshold``. ``component_id`` is the smallest vec_id reachable
    over links and ``kept`` marks that vector. A vector that is null, empty,
    zero or holds null, NaN or infinite components links with nothing, as does
    one without a vec_id; vectors of different length never link. Other columns
    are not read.
    """
    rows = vectors.select(
        F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>").alias("vector")
    )
    finite = ~F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0)
    rows = saved(rows.select("vec_id", F.when(usable, F.col("vector")).alias("vector")), "vectors")
    distinct = saved(
        rows.where("vector is not null").groupBy("vector")
        .agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")),
        "distinct-vectors",
    )
    lengths = distinct.groupBy(F.size("vector").alias("dims")).count().collect()
    found = None
    for dims, count in lengths:
        part = _links_of_length(distinct.where(F.size("vector") == dims), dims, count, threshold)
        found = part if found is None else found.unionByName(part)
    if found is None:
        return rows.select(
            "vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"),
            F.lit(True).alias("kept"),
        )
    found = saved(found, "vector-links")
    groups = connected_components(found.select("id", "linked_to"))
    totals = found.groupBy("id").agg(F.sum("links").alias("links"))
    judged = saved(
        distinct.join(totals, "id", "left").join(groups.withColumnRenamed("node", "id"), "id", "left")
        .select(
            "vector",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "id").alias("component_id"),
        ),
        "judged-vectors",
    )
    return rows.join(judged, "vector", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0).cast("bigint")).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
    ).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
