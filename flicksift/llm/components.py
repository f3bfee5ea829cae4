"""Connected components of a graph given as a table of links.

The graph is contracted in rounds: every node moves to its smallest neighbour
and on to that neighbour's own choice, links are rewritten between the nodes
that remain, and repeated links and loops disappear. Chains shorten by more
than half in each round and stars vanish in one. A node with very many links is
only ever reduced by ``min`` or joined from stored tables, where adaptive
execution splits its rows. Once the links left fit a fixed bound, one task
finishes them in memory.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flicksift.llm.storage import saved

# 16 bytes each: what one task takes over from the distributed rounds.
LINKS_IN_ONE_TASK = 2_000_000


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node that has a link.

    ``links`` has two bigint columns, in any order and with repeats. The
    component is its smallest node. Links with a null end and loops are ignored.
    """
    a, b = links.columns
    live = saved(_distinct_links(links.select(F.col(a).alias("a"), F.col(b).alias("b"))), "links")
    labels = None
    while live.count() > LINKS_IN_ONE_TASK:
        step, live = _contract(live)
        labels = _follow(labels, step)
    rest = live.coalesce(1).mapInArrow(_components_in_memory, "node bigint, target bigint")
    return _follow(labels, rest)


def _contract(live: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One round: where each node moves, and the links between the nodes that remain."""
    both = live.union(live.select("b", "a"))
    step = saved(
        both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("node"), F.least("a", "m").alias("next")),
        "steps",
    )
    after = step.select(F.col("node").alias("next"), F.col("next").alias("target"))
    moves = saved(step.join(after, "next").select("node", "target"), "moves")
    at_a = moves.select(F.col("node").alias("a"), F.col("target").alias("ta"))
    at_b = moves.select(F.col("node").alias("b"), F.col("target").alias("tb"))
    moved = live.join(at_a, "a").join(at_b, "b").select(F.col("ta").alias("a"), F.col("tb").alias("b"))
    return moves, saved(_distinct_links(moved), "links")


def _follow(labels: DataFrame | None, moves: DataFrame) -> DataFrame:
    if labels is None:
        return moves.withColumnRenamed("target", "component")
    further = saved(moves.withColumnRenamed("node", "component"), "moves")
    return saved(
        labels.join(further, "component", "left").select("node", F.coalesce("target", "component").alias("component")),
        "labels",
    )


def _distinct_links(links: DataFrame) -> DataFrame:
    return (
        links.where("a <> b")
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )


def _components_in_memory(batches):
    ends = [np.stack([b.column(0).to_numpy(), b.column(1).to_numpy()]) for b in batches]
    if ends:
        nodes, places = np.unique(np.concatenate(ends, axis=1), return_inverse=True)
        root = np.arange(len(nodes))
        unite(root, *places.reshape(2, -1))
        yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(nodes[root])], names=["node", "target"])


def unite(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge, in place, the groups of ``a[i]`` and ``b[i]`` for every i.

    ``root[k]`` is the smallest index in k's group, before and after the call.
    """
    while True:
        ra, rb = root[a], root[b]
        differ = ra != rb
        if not differ.any():
            return
        a, b, ra, rb = a[differ], b[differ], ra[differ], rb[differ]
        np.minimum.at(root, np.maximum(ra, rb), np.minimum(ra, rb))
        while not np.array_equal(up := root[root], root):
            root[:] = up
