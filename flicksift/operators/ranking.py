"""How well ranked lists find what users turned out to like."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _gain(rank: Column) -> Column:
    return 1 / F.log2(rank + 1)


def _largest_gain(places: Column) -> Column:
    """The gain of a list whose first ``places`` entries are all hits."""
    return F.aggregate(F.sequence(F.lit(1), places), F.lit(0.0), lambda total, rank: total + _gain(rank))


def ranking_quality(relevant: DataFrame, lists: DataFrame, cuts: tuple[int, ...]) -> DataFrame:
    """``k, users, hit_rate, precision, recall, ndcg``, one row for each length in ``cuts``.

    ``relevant`` has the distinct ``user_id, item_id`` that should be found, ``lists`` the
    ranked items of ``user_id, item_id, rank``. Measures are means over the users of
    ``relevant``, with or without a list, and null when there are none. One aggregate per
    user serves all lengths.
    """
    found = relevant.join(lists.select("user_id", "item_id", "rank"), ["user_id", "item_id"], "left")
    within = {k: F.col("rank") <= k for k in cuts}
    users = found.groupBy("user_id").agg(
        F.count("*").cast("int").alias("relevant"),
        *(F.count_if(hit).alias(f"hits_{k}") for k, hit in within.items()),
        *(F.coalesce(F.sum(F.when(hit, _gain(F.col("rank")))), F.lit(0.0)).alias(f"gain_{k}") for k, hit in within.items()),
    )
    measures = [
        F.struct(
            F.lit(k).alias("k"),
            F.count("*").alias("users"),
            F.avg((F.col(f"hits_{k}") > 0).cast("double")).alias("hit_rate"),
            F.avg(F.col(f"hits_{k}") / k).alias("precision"),
            F.avg(F.col(f"hits_{k}") / F.col("relevant")).alias("recall"),
            F.avg(F.col(f"gain_{k}") / _largest_gain(F.least("relevant", F.lit(k)))).alias("ndcg"),
        )
        for k in cuts
    ]
    return users.agg(F.array(*measures).alias("rows")).select(F.inline("rows"))
