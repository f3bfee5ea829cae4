"""Blocked all-pairs products of two vector tables.

Scoring every user against every item, or every item against every item, is
quadratic. Emitting one row per pair would shuffle the quadratic volume, so
the vectors are grouped into blocks of a bounded number of rows, and each task
multiplies a left block with one right block after the other in numpy. Only
what survives leaves the task: each left row's best ``k`` over all right
blocks, or the pairs above a similarity threshold.

The left side is dealt out once. The right side is broadcast when it is small
enough (checked from its row count and dimension); otherwise it is sent to
every left block, and the blocks are made wider so that few are needed.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_BLOCK_ROWS = 2048
# Blocks of a right side that is not broadcast, and of the left side that it is sent to.
WIDE_RIGHT_ROWS = 16 * 1024
WIDE_LEFT_ROWS = 64 * 1024
MAX_TASKS = 20_000
# Upper bound, in bytes of vector payload, for broadcasting one side.
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
# Scores that a task holds at a time.
SCORES_AT_ONCE = 1 << 20
# Those that are only compared with a floor, few enough for a core's own cache.
CELLS_AT_ONCE = 1 << 18
FAR_LONGER = 1000


def block_count(n_rows: int, block_rows: int) -> int:
    return max(1, math.ceil(n_rows / max(1, block_rows)))


def vector_blocks(vectors: DataFrame, n_blocks: int, block_col: str, extra: str | None = None) -> DataFrame:
    """Group ``id bigint, v array<double>`` rows into ``n_blocks`` blocks by id hash.

    Ids are unique, so hashing spreads rows evenly and every block holds about
    ``rows / n_blocks`` members. ``extra`` names an ``array<bigint>`` column carried
    with each member (the ids it must not be paired with).
    """
    members = F.struct("id", "v", (F.col(extra) if extra else F.lit(None).cast("array<bigint>")).alias("extra"))
    # Work grows with the pairs, not with the bytes: an explicit number of
    # partitions keeps small blocks from being merged into one task.
    return (
        vectors.withColumn(block_col, F.pmod(F.xxhash64("id"), F.lit(n_blocks)).cast("int"))
        .repartition(min(MAX_TASKS, n_blocks), block_col)
        .groupBy(block_col)
        .agg(F.collect_list(members).alias("members"))
    )


def pair_blocks(left: DataFrame, right: DataFrame, partners: F.Column, n_left: int, broadcast_right: bool) -> DataFrame:
    """Each left block with its ``partners`` (right block ids): ``lb, rb, l, r``.

    All rows of a left block are in one partition.
    """
    l = left.withColumnRenamed("members", "l")
    r = right.withColumnRenamed("members", "r")
    if broadcast_right:
        return l.withColumn("rb", F.explode(partners)).join(F.broadcast(r), "rb").select("lb", "rb", "l", "r")
    tasks = min(MAX_TASKS, n_left)
    meetings = left.sparkSession.range(n_left).select(F.col("id").cast("int").alias("lb")).withColumn("rb", F.explode(partners))
    sent = r.join(F.broadcast(meetings), "rb").repartition(tasks, "lb")
    return sent.join(l.repartition(tasks, "lb").hint("shuffle_hash"), "lb").select("lb", "rb", "l", "r")


def _unpack(col: pa.ListArray):
    """Per-row (ids, matrix, extra) from a list<struct<id, v, extra>> column."""
    if isinstance(col, pa.ChunkedArray):
        col = col.combine_chunks()
    offsets = col.offsets.to_numpy()
    offsets = offsets - offsets[0]
    members = col.flatten()
    ids_arr, vec_arr, extra = members.flatten()
    ids = ids_arr.to_numpy(zero_copy_only=False)
    lengths = np.diff(vec_arr.offsets.to_numpy())
    flat = vec_arr.flatten().to_numpy(zero_copy_only=False).astype(np.float64, copy=False)
    dim = int(lengths[0]) if len(lengths) else 0
    if len(lengths) and not (lengths == dim).all():
        raise ValueError("all vectors must have the same length")
    mat = flat.reshape(len(ids), dim) if len(ids) else np.zeros((0, dim))
    for a, b in zip(offsets[:-1], offsets[1:]):
        yield ids[a:b], mat[a:b], extra.slice(a, b - a)


def _norms(m: np.ndarray) -> np.ndarray:
    return np.sqrt((m * m).sum(axis=1))


def _pair_scores(lm, rm, rows, cols, cosine: bool) -> np.ndarray:
    """Scores of single pairs. A matrix product may round the same pair differently
    from place to place; here equal vectors score equally, in both directions."""
    out = np.empty(len(rows))
    for a in range(0, len(rows), SCORES_AT_ONCE):
        x, y = lm[rows[a:a + SCORES_AT_ONCE]], rm[cols[a:a + SCORES_AT_ONCE]]
        score = (x * y).sum(axis=1)
        out[a:a + SCORES_AT_ONCE] = score / (_norms(x) * _norms(y)) if cosine else score
    return out


def _true_cells(flags: np.ndarray) -> np.ndarray:
    """Flat positions of the few true cells of ``flags``, looked for eight cells at a time."""
    flat = flags.ravel()
    whole = len(flat) // 8 * 8
    eights = np.flatnonzero(flat[:whole].view(np.uint64))
    at, cell = np.nonzero(flat[:whole].reshape(-1, 8)[eights])
    return np.concatenate([eights[at] * 8 + cell, whole + np.flatnonzero(flat[whole:])])


class _Best:
    """The best pairs so far of each row of one left block, by (score desc, right id asc).

    Which pairs can be among them is told from single-precision products of scaled
    vectors, with room for every rounding; only those pairs are scored exactly.
    """

    def __init__(self, ids, vectors, barred, k, min_sim):
        self.ids, self.vectors, self.k, self.min_sim = ids, vectors, k, min_sim
        self.cosine = min_sim is not None
        sizes = _norms(vectors)
        self.finite = np.isfinite(sizes)
        sizes = np.where(self.finite & (sizes > 0), sizes, 1)
        self.directions = np.where(self.finite[:, None], vectors / sizes[:, None], 0).astype(np.float32)
        self.sizes = np.ones(len(ids)) if self.cosine else sizes
        lengths = barred.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        self.barred_from = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
        self.barred = barred.flatten().to_numpy(zero_copy_only=False).copy()
        # No pair below a row's floor can be among its best.
        self.floor = np.full(len(ids), -np.inf if min_sim is None else min_sim)
        self.full = np.zeros(len(ids), bool)
        self.rows, self.others, self.scores = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        self.new, self.n_new = [], 0

    def _barred_cells(self, rows, right_ids, order):
        """Positions ``(row, column)`` of barred pairs among ``rows``."""
        lengths = self.barred_from[rows + 1] - self.barred_from[rows]
        at_row = np.repeat(np.arange(len(rows)), lengths)
        within = np.arange(len(at_row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        flat = self.barred[self.barred_from[rows][at_row] + within]
        at = np.minimum(np.searchsorted(right_ids, flat, sorter=order), len(order) - 1)
        hit = right_ids[order[at]] == flat
        return at_row[hit], order[at[hit]]

    def add(self, right_ids, right):
        sizes = _norms(right)
        # A vector far longer than most would leave the others no precision: it is always looked at.
        usual = sizes <= FAR_LONGER * np.median(sizes[sizes > 0]) if (sizes > 0).any() else sizes == 0
        # Longest first: the end of the block can't reach the floor of most rows.
        by_size = np.argsort(-np.where(usual, sizes, np.inf), kind="stable")
        right_ids, right, sizes, usual = right_ids[by_size], right[by_size], sizes[by_size], usual[by_size]
        longest = sizes[usual].max(initial=0) or 1.0
        scale = np.where(usual & (sizes > 0), sizes, 1) if self.cosine else longest
        reach = np.where(usual, 1.0 if self.cosine else sizes / longest, np.inf)
        directions = np.where(usual[:, None], right / np.reshape(scale, (-1, 1)), 0).astype(np.float32)
        # Several times what single precision can be off for vectors no longer than 1.
        slack = (right.shape[1] + 4) * 2.0 ** -22
        floors = np.where(self.finite, self.floor / self.sizes / (1.0 if self.cosine else longest) - slack, -np.inf)
        order = np.argsort(right_ids) if len(self.barred) else None
        by_floor = np.argsort(-floors, kind="stable")
        step = max(1, CELLS_AT_ONCE // len(right_ids))
        for a in range(0, len(self.ids), step):
            some = by_floor[a:a + step]
            floor = floors[some]
            width = int(np.count_nonzero(reach >= floor[-1]))
            if not width:
                continue
            scores = self.directions[some] @ directions[:width].T
            scores[:, ~usual[:width]] = -np.inf
            barred = self._barred_cells(some, right_ids, order) if order is not None else None
            if barred:
                barred = tuple(x[barred[1] < width] for x in barred)
                scores[barred] = -np.inf
            if not self.cosine and self.k < width and not self.full[some].all():
                kth = np.partition(scores, width - self.k, axis=1)[:, width - self.k]
                floor = np.where(self.finite[some], np.maximum(floor, kth - slack), floor)
            wanted = scores >= floor.astype(np.float32)[:, None]
            wanted[:, ~usual[:width]] = True
            if barred:
                wanted[barred] = False
            rows, cols = np.divmod(_true_cells(wanted), width)
            rows = some[rows]
            if self.cosine:
                other = self.ids[rows] != right_ids[cols]
                rows, cols = rows[other], cols[other]
            exact = _pair_scores(self.vectors, right, rows, cols, self.cosine)
            if self.cosine:
                near = exact >= self.min_sim
                rows, cols, exact = rows[near], cols[near], exact[near]
            self.new.append((rows, right_ids[cols], exact))
            self.n_new += len(rows)
        if self.n_new >= len(self.ids) * self.k:
            self.cut()

    def cut(self):
        rows, others, scores = (np.concatenate(x) for x in zip((self.rows, self.others, self.scores), *self.new))
        order = np.lexsort((others, -scores, rows))
        rows = rows[order]
        starts = np.searchsorted(rows, np.arange(len(self.ids) + 1))
        kept = np.arange(len(rows)) - starts[rows] < self.k
        self.rows, self.others, self.scores = rows[kept], others[order][kept], scores[order][kept]
        self.new, self.n_new = [], 0
        self.full = np.diff(starts) >= self.k
        self.floor[self.full] = scores[order][starts[:-1][self.full] + self.k - 1]

    def batch(self) -> pa.RecordBatch:
        self.cut()
        offsets = np.searchsorted(self.rows, np.arange(len(self.ids) + 1)).astype(np.int32)
        best = pa.StructArray.from_arrays([pa.array(self.others, pa.int64()), pa.array(self.scores)], ["id", "score"])
        return pa.RecordBatch.from_arrays(
            [pa.array(self.ids, pa.int64()), pa.ListArray.from_arrays(offsets, best)], ["id", "best"]
        )


def _best_kernel(k: int, min_sim: float | None):
    def run(batches):
        blocks = {}
        for batch in batches:
            lefts, rights = _unpack(batch.column("l")), _unpack(batch.column("r"))
            for lb, left, (right_ids, right, _) in zip(batch.column("lb").to_pylist(), lefts, rights):
                if lb not in blocks:
                    # Rows of a block come together, but nothing depends on it.
                    blocks[lb] = _Best(*(x.copy() if isinstance(x, np.ndarray) else x for x in left), k, min_sim)
                blocks[lb].add(right_ids, right)
        while blocks:
            yield blocks.popitem()[1].batch()
    return run


def _cosine_kernel(min_sim: float):
    """Pairs of each block pair, a few rows of the left block at a time.

    Members' ``extra`` are their buckets in all hash tables where blocks come from such
    tables: a pair counts only in the first table ``t`` that puts both in one bucket.
    """
    def run(batches):
        for batch in batches:
            tables = batch.column("t").to_pylist() if "t" in batch.schema.names else [0] * batch.num_rows
            lefts, rights = _unpack(batch.column("l")), _unpack(batch.column("r"))
            same = np.equal(batch.column("lb").to_numpy(), batch.column("rb").to_numpy())
            for t, one, (aid, am, ax), (bid, bm, bx) in zip(tables, same, lefts, rights):
                ad, bd = am / _norms(am)[:, None], bm / _norms(bm)[:, None]
                if t:
                    ax, bx = (x.flatten().to_numpy().reshape(len(x), -1)[:, :t] for x in (ax, bx))
                step = max(1, SCORES_AT_ONCE // len(bid))
                for start in range(0, len(aid), step):
                    hit = ad[start:start + step] @ bd.T >= min_sim - 1e-12
                    if one:
                        # Same block: each unordered pair once (i < j).
                        hit = np.triu(hit, k=1 + start)
                    i, j = np.divmod(np.flatnonzero(hit), len(bid))
                    i += start
                    if t:
                        for x, y in zip(ax.T, bx.T):
                            apart = x[i] != y[j]
                            i, j = i[apart], j[apart]
                    s = _pair_scores(am, bm, i, j, True)
                    near = s >= min_sim
                    i, j, s = i[near], j[near], s[near]
                    # Mirrored, so both directions carry the identical value.
                    for a, b in ((aid[i], bid[j]), (bid[j], aid[i])):
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(s, pa.float64())],
                            names=["item_id", "neighbor_id", "sim"],
                        )
    return run


def _payload_bytes(n_rows: int, dim: int) -> int:
    return n_rows * (dim * 8 + 16)


def blocked_top_k(
    left: DataFrame,
    right: DataFrame,
    k: int,
    *,
    dim: int,
    left_rows: int,
    right_rows: int,
    barred: str | None = None,
    min_sim: float | None = None,
    block_rows: int = DEFAULT_BLOCK_ROWS,
    left_block_rows: int | None = None,
    broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
) -> DataFrame:
    """Each left id's best right ids: ``id, best array<struct<id, score>>``.

    ``left`` and ``right`` have ``id bigint, v array<double>``. ``best`` holds up to
    ``k`` entries by (score desc, id asc). Scores are dot products or, with
    ``min_sim``, cosines of at least that much between different ids. ``barred``
    names an ``array<bigint>`` column of ``left`` with right ids to leave out.
    A task holds the lists of ``left_block_rows`` ids at a time (default: as many as suit ``k`` up to about 100).
    """
    small = _payload_bytes(right_rows, dim) <= broadcast_bytes
    wide = block_rows if small else max(block_rows, min(WIDE_LEFT_ROWS, left_rows // 64))
    n_left = block_count(left_rows, left_block_rows or wide)
    n_right = block_count(right_rows, block_rows if small else max(block_rows, WIDE_RIGHT_ROWS))
    pairs = pair_blocks(
        vector_blocks(left, n_left, "lb", barred), vector_blocks(right, n_right, "rb"),
        F.sequence(F.lit(0), F.lit(n_right - 1)), n_left, small,
    )
    return pairs.mapInArrow(_best_kernel(k, min_sim), "id bigint, best array<struct<id: bigint, score: double>>")


def blocked_cosine_pairs(
    vectors: DataFrame,
    min_sim: float,
    *,
    dim: int,
    rows: int,
    block_rows: int = DEFAULT_BLOCK_ROWS,
    broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
) -> DataFrame:
    """Ordered pairs of distinct ids with cosine ``>= min_sim``, both directions.

    ``vectors`` has ``id bigint, v array<double>`` with unique ids and no
    all-zero vector. Output: ``item_id, neighbor_id, sim``.
    """
    small = _payload_bytes(rows, dim) <= broadcast_bytes
    n = block_count(rows, block_rows if small else max(block_rows, WIDE_RIGHT_ROWS))
    blocks = vector_blocks(vectors, n, "lb")
    # Each block meets itself and the half of the others that follow it in a circle,
    # so every pair of blocks meets once and all have the same work.
    last = F.when(F.col("lb") < F.lit(n / 2), n // 2).otherwise((n - 1) // 2)
    partners = F.transform(F.sequence(F.lit(0), last), lambda j: ((F.col("lb") + j) % n).cast("int"))
    pairs = pair_blocks(blocks, blocks.withColumnRenamed("lb", "rb"), partners, n, small)
    return pairs.mapInArrow(_cosine_kernel(min_sim), "item_id bigint, neighbor_id bigint, sim double")


def grouped_cosine_pairs(
    rows: DataFrame,
    min_sim: float,
    *,
    block_rows: int = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """Cosine pairs ``>= min_sim`` among rows that share a bucket ``sig`` of a hash table ``t``.

    ``rows`` has ``id, v, t, sig`` and ``sigs``, the row's buckets in all tables. A
    pair that shares several buckets is returned once. Each bucket is cut into
    sub-blocks of at most about ``block_rows`` rows and only sub-block pairs of one
    bucket are multiplied, so a very large one is spread over many tasks.
    """
    bucket = ["t", "sig"]
    sizes = rows.groupBy(*bucket).agg(F.ceil(F.count("*") / F.lit(block_rows)).cast("int").alias("_nsub"))
    cut = rows.join(sizes, bucket).withColumn("lb", F.pmod(F.xxhash64("id"), F.col("_nsub")).cast("int"))
    blocks = cut.groupBy(*bucket, "lb", "_nsub").agg(
        F.collect_list(F.struct("id", "v", F.col("sigs").alias("extra"))).alias("members")
    )
    left = blocks.withColumnRenamed("members", "l").withColumn(
        "rb", F.explode(F.sequence(F.col("lb"), F.col("_nsub") - 1))
    ).drop("_nsub")
    right = blocks.select(*bucket, F.col("lb").alias("rb"), F.col("members").alias("r"))
    pairs = left.join(right, [*bucket, "rb"])
    return pairs.select("t", "lb", "rb", "l", "r").mapInArrow(
        _cosine_kernel(min_sim), "item_id bigint, neighbor_id bigint, sim double"
    )
