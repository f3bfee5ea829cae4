"""Similarity and top-N operators against brute-force numpy on small tables,
with block sizes small enough to force many blocks."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from flicksift.operators import blocks
from flicksift.operators import factors as fx
from flicksift.operators import nearline as nl
from flicksift.operators import similarity as sim
from flicksift.operators.sequence import dense_index, ordinal_within_key, ranged_ordinal_within_key
from flicksift.session import measured_bytes


def _factors(spark, ids, vecs, id_col):
    rows = [(int(i), [float(x) for x in v]) for i, v in zip(ids, vecs)]
    return spark.createDataFrame(rows, f"{id_col} bigint, features array<float>")


def test_cosine_threshold_geometry(spark):
    items = _factors(spark, [1, 2, 3, 4], [(1, 0), (3, 4), (0, 1), (0, 0)], "item_id")
    edges = {(r["item_id"], r["neighbor_id"]): r["sim"] for r in sim.item_similarity(sim.item_vectors(items)).collect()}
    assert edges == {(1, 2): pytest.approx(0.6), (2, 1): pytest.approx(0.6), (2, 3): pytest.approx(0.8), (3, 2): pytest.approx(0.8)}


def test_blocked_similarity_equals_brute_force(spark):
    rng = np.random.default_rng(3)
    vecs = rng.normal(size=(120, 4)).astype(np.float32)
    vecs[5] = 0
    ids = np.arange(1000, 1120)
    items = _factors(spark, ids, vecs, "item_id")
    got = sim.item_similarity(sim.item_vectors(items), block_rows=16).toPandas()
    v = vecs.astype(np.float64)
    n = np.sqrt((v * v).sum(1))
    expect = set()
    for a in range(len(ids)):
        for b in range(len(ids)):
            if a != b and n[a] > 0 and n[b] > 0 and v[a] @ v[b] / (n[a] * n[b]) >= 0.6:
                expect.add((ids[a], ids[b]))
    assert set(zip(got.item_id, got.neighbor_id)) == expect
    back = got.set_index(["item_id", "neighbor_id"]).sim
    assert all(back[(a, b)] == back[(b, a)] for a, b in expect)


def test_top_k_ties_keep_lower_id(spark):
    edges = spark.createDataFrame([(1, 5, 0.9), (1, 3, 0.8), (1, 2, 0.8), (1, 4, 0.7)], "item_id bigint, neighbor_id bigint, sim double")
    got = [r["neighbor_id"] for r in sim.top_k_neighbors(edges, 2).orderBy("rank").collect()]
    assert got == [5, 2]
    lookup = sim.similarity_lookup(sim.top_k_neighbors(edges, 2)).collect()
    assert all(r["sim_back"] == 0.0 for r in lookup)


def test_index_from_vectors_equals_cut_edges(spark):
    vecs = np.random.default_rng(5).normal(size=(150, 3)).astype(np.float32)
    vecs[40] = vecs[41] = vecs[90]  # exact ties
    vectors = sim.item_vectors(_factors(spark, range(150), vecs, "item_id"))
    direct = sim.neighbor_index(vectors, 4, block_rows=16).collect()
    cut = sim.top_k_neighbors(sim.item_similarity(vectors, block_rows=16), 4).collect()
    assert len(direct) > 400
    assert sorted(direct) == sorted(cut)


def test_complete_lists_hold_all_edges_in_order(spark, capsys):
    vecs = np.random.default_rng(5).normal(size=(150, 3)).astype(np.float32)
    vecs[40] = vecs[41] = vecs[90]  # exact ties
    vectors = sim.item_vectors(_factors(spark, range(150), vecs, "item_id"))
    lists = sim.complete_lists(vectors, block_rows=16)
    edges = sim.item_similarity(vectors, block_rows=16)
    lists.explain()
    assert "Exchange" not in capsys.readouterr().out.split("MapInArrow")[0]  # no edge is shuffled
    assert sorted(lists.collect()) == sorted(sim.neighbor_lists(edges).collect())
    assert sorted(sim.list_edges(lists, 4).collect()) == sorted(sim.top_k_neighbors(edges, 4).collect())


def test_seen_items_are_left_out_without_shuffling_candidates(spark, capsys):
    events = spark.createDataFrame([(1, 7, 10), (2, 7, 11)], "seq bigint, user_id bigint, item_id bigint")
    history = spark.createDataFrame([(1, 10), (2, 10), (2, 11)], "seq bigint, item_id bigint")
    index = spark.createDataFrame(
        [(10, 11, 0.9), (10, 12, 0.8), (11, 10, 0.9), (11, 13, 0.7)], "item_id bigint, neighbor_id bigint, sim double"
    )
    got = nl.exclude_seen(events, history, index)
    assert sorted(got.collect()) == [(1, 7, 11), (1, 7, 12), (2, 7, 13)]
    got.explain()
    assert "LeftAnti" not in capsys.readouterr().out


@pytest.mark.parametrize("exclude", [False, True])
def test_blocked_top_n_equals_brute_force(spark, exclude):
    rng = np.random.default_rng(11)
    u = rng.normal(size=(50, 3)).astype(np.float32)
    i = rng.normal(size=(70, 3)).astype(np.float32)
    i[7] = i[8]  # exact score ties between two items
    users = _factors(spark, range(1, 51), u, "user_id")
    items = _factors(spark, range(101, 171), i, "item_id")
    rated = pd.DataFrame({"user_id": rng.integers(1, 51, 300), "item_id": rng.integers(101, 171, 300)})
    excl = spark.createDataFrame(rated) if exclude else None
    got = fx.recommend_top_n(users, items, 5, exclude=excl, block_rows=8).toPandas()
    scores = u.astype(np.float64) @ i.astype(np.float64).T
    seen = set(zip(rated.user_id, rated.item_id)) if exclude else set()
    for uid in range(1, 51):
        cand = [(-scores[uid - 1, j], 101 + j) for j in range(70) if (uid, 101 + j) not in seen]
        want = [iid for _, iid in sorted(cand)[:5]]
        have = got[got.user_id == uid].sort_values("rank").item_id.tolist()
        assert have == want


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_only_final_lists_leave_the_tasks(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(blocks, "WIDE_RIGHT_ROWS", 8)
    rng = np.random.default_rng(4)
    u, i = rng.normal(size=(90, 3)), rng.normal(size=(75, 3))
    i[60] = i[3]  # equal scores in different blocks
    left = spark.createDataFrame([(k, x.tolist()) for k, x in enumerate(u)], "id bigint, v array<double>")
    right = spark.createDataFrame([(k, x.tolist()) for k, x in enumerate(i)], "id bigint, v array<double>")
    lists = blocks.blocked_top_k(
        left, right, 6, dim=3, left_rows=90, right_rows=75, block_rows=8, broadcast_bytes=broadcast_bytes
    ).collect()
    assert sorted(r.id for r in lists) == list(range(90))  # one list each, not one per pair of blocks
    for r in lists:
        want = np.lexsort((np.arange(75), -(u[r.id] * i).sum(axis=1)))[:6]
        assert [e.id for e in r.best] == want.tolist()


def test_similar_pairs_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr(blocks, "WIDE_RIGHT_ROWS", 8)
    v = np.random.default_rng(6).normal(size=(70, 3))
    vectors = spark.createDataFrame([(k, x.tolist()) for k, x in enumerate(v)], "id bigint, v array<double>")
    got = blocks.blocked_cosine_pairs(vectors, 0.6, dim=3, rows=70, block_rows=8, broadcast_bytes=0).collect()
    d = v / np.linalg.norm(v, axis=1)[:, None]
    want = {(a, b) for a, b in zip(*np.nonzero(d @ d.T >= 0.6)) if a != b}
    assert len(got) == len(want) and {(r.item_id, r.neighbor_id) for r in got} == want


def test_mse_example(spark):
    users = _factors(spark, [1], [(1.0,)], "user_id")
    items = _factors(spark, [10, 11], [(3.0,), (4.0,)], "item_id")
    r = spark.createDataFrame([(1, 10, 4.0), (1, 11, 2.0), (2, 10, 1.0)], "user_id bigint, item_id bigint, rating double")
    row = fx.training_mse(fx.rating_residuals(r, users, items)).first()
    assert row["n"] == 2 and row["mse"] == pytest.approx(2.5)


def test_ordinal_within_hot_key(spark):
    rng = np.random.default_rng(5)
    n = 3000
    df = pd.DataFrame({
        "user_id": np.where(rng.random(n) < 0.5, 7, rng.integers(1, 50, n)),
        "ts": rng.integers(0, 100, n),
        "seq": np.arange(n),
    })
    want = df.sort_values(["user_id", "ts", "seq"]).assign(idx=lambda d: d.groupby("user_id").cumcount() + 1)
    sdf = spark.createDataFrame(df)
    for got in (
        ranged_ordinal_within_key(sdf, "user_id", ["ts", "seq"]).toPandas(),
        ordinal_within_key(sdf, "user_id", ["ts", "seq"], max_rows_per_task=100).toPandas(),
        ordinal_within_key(sdf, "user_id", ["ts", "seq"]).toPandas(),
    ):
        merged = got.merge(want, on=["user_id", "ts", "seq"], suffixes=("", "_w"))
        assert len(merged) == n and (merged.idx == merged.idx_w).all()


def test_split_ordinal_keeps_every_row_and_column(spark):
    n = 200_000
    events = spark.range(n).select(
        F.when(F.col("id") % 2 == 0, 7).otherwise(F.col("id") % 1000).alias("user_id"),
        (n - F.col("id")).alias("seq"), (F.col("id") % 97).alias("item_id"), (F.col("id") / 3).alias("rating"),
    )
    got = ranged_ordinal_within_key(events, "user_id", ["seq"]).toPandas()
    want = events.toPandas().sort_values(["user_id", "seq"])
    want["idx"] = want.groupby("user_id").cumcount() + 1
    got = got.sort_values(["user_id", "seq"])
    assert len(got) == n
    assert (got.to_numpy() == want.to_numpy()).all()


def test_dense_index_numbers_distinct_ids(spark):
    ids = spark.createDataFrame([(2**40 + k % 500,) for k in range(3000)] + [(None,)], "id bigint").repartition(7)
    rows = dense_index(ids).collect()
    assert sorted(r.idx for r in rows) == list(range(500)) and len({r.id for r in rows}) == 500


def test_approx_similarity_returns_only_true_edges_and_most_of_them(spark):
    rng = np.random.default_rng(9)
    centers = rng.normal(size=(6, 5))
    vecs = (centers[rng.integers(0, 6, 300)] + 0.45 * rng.normal(size=(300, 5))).astype(np.float32)
    items = _factors(spark, range(1, 301), vecs, "item_id")
    vectors = sim.item_vectors(items)
    exact = {(r["item_id"], r["neighbor_id"]): r["sim"] for r in sim.item_similarity(vectors).collect()}
    approx = {(r["item_id"], r["neighbor_id"]): r["sim"] for r in sim.approx_item_similarity(vectors, block_rows=32).collect()}
    assert set(approx) <= set(exact)
    assert all((b, a) in approx for a, b in approx)
    assert all(abs(approx[k] - exact[k]) <= 1e-9 * abs(exact[k]) for k in approx)
    assert len(approx) >= 0.9 * len(exact)
    strong = [k for k, v in exact.items() if v >= 0.9]
    assert sum(k in approx for k in strong) >= 0.99 * len(strong)


def test_few_pairs_are_scored_for_the_best_item_of_each_user(monkeypatch):
    rng = np.random.default_rng(8)
    users, items = rng.normal(size=(300, 6)), rng.normal(size=(6000, 6))
    items[7], items[8], items[50:60] = 0, items[8] * 1e9, items[60]
    users[3] *= 1e-9
    scored, compared, exact, cells = [], [], blocks._pair_scores, blocks._true_cells
    monkeypatch.setattr(blocks, "_pair_scores", lambda l, r, rows, *a: scored.append(len(rows)) or exact(l, r, rows, *a))
    monkeypatch.setattr(blocks, "_true_cells", lambda flags: compared.append(flags.size) or cells(flags))
    best = blocks._Best(np.arange(300), users, pa.array([None] * 300, pa.list_(pa.int64())), 1, None)
    for a in range(0, 6000, 500):
        best.add(np.arange(a, a + 500), items[a:a + 500])
    products = (users[:, None] * items[None]).sum(axis=2)
    assert [x[0]["id"] for x in best.batch().column("best").to_pylist()] == products.argmax(axis=1).tolist()
    assert sum(scored) < 300 * 30
    # Items too short to be anyone's best aren't even compared.
    assert sum(compared) < 300 * 6000 * 0.8


def test_float_vectors_count_four_bytes_an_element(spark):
    vectors = _factors(spark, [1, 2], [[0.5] * 10] * 2, "item_id")
    assert measured_bytes(vectors) == 2 * (8 + 8 + 8 + 40)
