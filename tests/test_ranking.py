"""Ranking measures on cases worked by hand."""

from __future__ import annotations

from math import log2

import pytest

from flicksift.operators.ranking import ranking_quality


def test_measures(spark):
    # User 1 likes three items: one at rank 1, one at rank 3, one that is in no list. User 2 has no list.
    relevant = spark.createDataFrame([(1, 10), (1, 30), (1, 99), (2, 10)], "user_id bigint, item_id bigint")
    lists = spark.createDataFrame([(1, 1, 10), (1, 2, 20), (1, 3, 30), (3, 1, 10)], "user_id bigint, rank int, item_id bigint")
    two, three = sorted(ranking_quality(relevant, lists, (2, 3)).collect())
    assert two[:2] == (2, 2) and three[:2] == (3, 2)
    assert two[2:] == pytest.approx((1 / 2, 1 / 2 / 2, 1 / 3 / 2, 1 / (1 + 1 / log2(3)) / 2))
    assert three[2:] == pytest.approx((1 / 2, 2 / 3 / 2, 2 / 3 / 2, 1.5 / (1.5 + 1 / log2(3)) / 2))


def test_no_users(spark):
    relevant = spark.createDataFrame([], "user_id bigint, item_id bigint")
    lists = spark.createDataFrame([(1, 1, 10)], "user_id bigint, rank int, item_id bigint")
    assert [tuple(r) for r in ranking_quality(relevant, lists, (2,)).collect()] == [(2, 0, None, None, None, None)]
