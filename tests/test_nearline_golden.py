"""Hand-worked nearline scoring case: a small directed index and one user
with a stored list, checked in both the true-history and the feedback form."""

from __future__ import annotations

import datetime as dt

import pytest

from flicksift.operators import nearline as nl
from flicksift.sources.list_store import list_import

INDEX = [
    (10, [(20, 0.9), (30, 0.8), (11, 0.75), (40, 0.7)]),
    (11, [(20, 0.8), (10, 0.75), (30, 0.75)]),
    (12, [(20, 0.95), (30, 0.65)]),
    (13, [(20, 0.85)]),
    (20, [(30, 0.72)]),
    (30, [(20, 0.72)]),
]
T0 = dt.datetime(2026, 12, 1, tzinfo=dt.timezone.utc)


def _index(spark):
    rows = [(a, r + 1, b, s) for a, nbs in INDEX for r, (b, s) in enumerate(nbs)]
    return spark.createDataFrame(rows, "item_id bigint, rank int, neighbor_id bigint, sim double")


def _events(spark, lines):
    rows = [(i, T0 + dt.timedelta(seconds=i), None, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "seq bigint, arrived_at timestamp, sent_at timestamp, line string")


def _scores(df):
    return {(r["item_id"]): round(r["score"], 6) for r in df.collect()}


def test_first_event_with_history_entries(spark):
    # History is the stored list turned into prior events: (11,5.0) (12,2.0) (13,1.0), then 10 rated 3.0.
    ev = spark.createDataFrame(
        [(1, 1, 11, 5.0, 1), (2, 1, 12, 2.0, 2), (3, 1, 13, 1.0, 3), (4, 1, 10, 3.0, 4)],
        "seq bigint, user_id bigint, item_id bigint, rating double, idx bigint",
    )
    target = ev.where("seq = 4")
    hist = nl.recent_ratings(ev, target)
    index = _index(spark)
    got = _scores(nl.score_events(target, hist, index, exclude=False))
    assert got == {30: 4.075, 20: 2.3625, 11: 2.25}
    seen_removed = _scores(nl.score_events(target, hist, index, exclude=True))
    assert seen_removed == {30: 4.075, 20: 2.3625}
    assert 40 not in got  # 0.7 is not above the evidence threshold


def test_second_event_true_history(spark):
    ev = spark.createDataFrame(
        [(1, 1, 11, 5.0, 1), (2, 1, 12, 2.0, 2), (3, 1, 13, 1.0, 3), (4, 1, 10, 3.0, 4), (5, 1, 12, 4.0, 5)],
        "seq bigint, user_id bigint, item_id bigint, rating double, idx bigint",
    )
    target = ev.where("seq = 5")
    got = _scores(nl.score_events(target, nl.recent_ratings(ev, target), _index(spark), exclude=False))
    assert got == pytest.approx({30: 4.075, 20: 3.234963}, abs=1e-6)
