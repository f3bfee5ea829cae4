"""Poisson mixing and shards of equal bytes."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from flicksift.llm.mixing import mix_sources, poisson_table
from flicksift.llm.sharding import assign_shards


@pytest.mark.parametrize("rate", [0.0, 0.3, 2.5, 64.0])
def test_poisson_table(spark, rate):
    table = spark.range(1).select(poisson_table(F.lit(rate)).alias("t")).first().t
    for k in (0, 1, 2, int(rate)):
        if k < len(table):
            terms = [math.exp(-rate + j * math.log(rate) - math.lgamma(j + 1)) if rate else float(j == 0) for j in range(k + 1)]
            assert table[k] == pytest.approx(sum(terms), abs=1e-9)
    assert table[-1] == pytest.approx(1)


def test_sources_reach_their_weights(spark):
    rows = [(i, "x" * 99, "big" if i % 10 else "small", i) for i in range(20000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, copy int")
    mixed = mix_sources(docs, {"big": 1.0, "small": 1.0})
    assert sorted(mixed.columns) == sorted(docs.columns)
    got = mixed.select("doc_id", "source", "copy").collect()
    by_source = Counter(r.source for r in got)
    assert by_source["big"] == pytest.approx(10000, rel=0.05)
    assert by_source["small"] == pytest.approx(10000, rel=0.05)
    copies = defaultdict(list)
    for r in got:
        copies[r.doc_id].append(r.copy)
    assert all(sorted(c) == list(range(1, len(c) + 1)) for c in copies.values())
    of_small = Counter(len(copies[i]) for i in range(0, 20000, 10))
    for k in range(3, 8):
        expected = 2000 * math.exp(-5) * 5**k / math.factorial(k)
        assert of_small[k] == pytest.approx(expected, abs=5 * math.sqrt(expected))
    order = [r.doc_id for r in got]
    assert abs(sum(a < b for a, b in zip(order, order[1:])) / len(order) - 0.5) < 0.05
    assert got == mix_sources(docs.repartition(7), {"big": 1.0, "small": 1.0}).select("doc_id", "source", "copy").collect()


def test_mixing_odd_rows(spark):
    rows = [(None, None, None), (1, "", "a"), (1, "", "a"), (3, "t", None)] * 50
    rows += [(10 + k, "text " * 200, "b") for k in range(50)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    kept = mix_sources(docs, flatten=0.0, epochs=3.0)
    assert {r.source for r in kept.select("source").distinct().collect()} == {None, "a", "b"}
    assert mix_sources(docs.limit(0)).count() == 0
    assert {r.source for r in mix_sources(docs, {"a": 2.0}).collect()} == {"a"}
    with pytest.raises(ValueError):
        mix_sources(docs, {"other": 1.0})


def test_shards_are_equal_and_gapless(spark):
    rows = [(i, "é" * (i * 37 % 500), "x") for i in range(5000)]
    rows += [(5000 + i, "the same text in a third of all rows", "x") for i in range(2500)]
    rows += [(None, None, "x"), (7, None, "x"), (7, None, "x"), (8000, "long " * 2000, "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, slot string")
    got = assign_shards(docs, 10).collect()
    assert len(got) == len(rows)
    sizes, slots = Counter(), defaultdict(list)
    for r in got:
        assert r["size"] == len((r.text or "").encode()) + 16
        sizes[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
    share = sum(sizes.values()) / 10
    assert set(sizes) == set(range(10))
    assert all(abs(s - share) <= 10016 for s in sizes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert assign_shards(docs.limit(0), 10).count() == 0
    assert [r.shard for r in assign_shards(docs.limit(1), 3).collect()] == [1]
