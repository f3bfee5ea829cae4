"""Evidence from neighbour lists, held against a plain loop over the same rows."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from flicksift.operators import nearline as nl


def _tables(spark):
    draw = random.Random(5)
    index = {i: {n: draw.choice([0.65, 0.7, 0.8, 0.9]) for n in draw.sample(range(40), draw.randint(1, 9)) if n != i} for i in range(30)}
    # Item 3 is rated most, some items more than once by the same user, some aren't in the index.
    events = [(s, s % 7, draw.choice([3, 3, draw.randrange(35)]), float(draw.randint(1, 5)), s // 7 + 1) for s in range(210)]
    edges = [(i, n, sim) for i, nbs in index.items() for n, sim in nbs.items()]
    return (
        index, events, spark.createDataFrame(edges, "item_id bigint, neighbor_id bigint, sim double"),
        spark.createDataFrame(events, "seq bigint, user_id bigint, item_id bigint, rating double, idx bigint"),
    )


def _expected(index, events, max_history):
    out = []
    for seq, user, rated, _, idx in events:
        history = [e for e in events if e[1] == user and idx - max_history <= e[4] <= idx]
        seen = {e[2] for e in history}
        for pos, (_, _, item, rating, _) in enumerate(history, 1):
            both = index.get(rated, {}).keys() & index.get(item, {}).keys() - seen
            out += [(seq, c, pos, index[item][c], rating) for c in both if index[item][c] > 0.7]
    return sorted(out)


def test_evidence_is_counted_where_it_is_built(spark):
    _, _, edges, ordered = _tables(spark)
    evidence = nl.candidate_evidence(ordered, nl.recent_ratings(ordered), nl.neighbor_lists(edges))

    def shuffles(df):
        return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")

    assert shuffles(nl.rank_scores(nl.candidate_scores(evidence))) == shuffles(evidence) > 0


def test_candidates_of_an_item_rated_in_many_events(spark, monkeypatch):
    # Nothing is small enough to be sent to the events, and small partitions stay apart.
    monkeypatch.setattr(nl, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(nl, "EVENTS_AT_ONCE", 20)
    index, events, edges, ordered = _tables(spark)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = nl.candidate_items(ordered, edges).withColumn("task", F.spark_partition_id()).collect()
        unseen = nl.exclude_seen(ordered, nl.recent_ratings(ordered, None, 10), edges).collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    expected = {(seq, c, sim) for seq, _, rated, _, _ in events for c, sim in index.get(rated, {}).items()}
    assert len(found) == len(expected) and {(r.seq, r.candidate_id, r.sim) for r in found} == expected
    assert len({r.task for r in found if r.item_id == 3}) > 1
    seen = {e[0]: {o[2] for o in events if o[1] == e[1] and e[4] - 10 <= o[4] <= e[4]} for e in events}
    assert sorted((r.seq, r.candidate_id) for r in unseen) == sorted((s, c) for s, c, _ in expected if c not in seen[s])
