"""Position of each row within its key, computed without sending a whole key
to one task.

A plain ``row_number() over (partition by key order by ...)`` gathers every
row of a key into one task; when one user sends a third of all events, that
task does a third of the work alone. Here rows are first range-partitioned on
``(key, order...)`` from a sample, which splits even a single hot key across
many partitions. Each partition numbers its own rows per key, a small table of
per-(partition, key) counts gives each slice its offset, and a join adds it.
No group is larger than one range partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flicksift.session import materialize

# A key with at most this many rows is numbered by one task with a plain
# window; a larger key is split across tasks (see ranged_ordinal_within_key).
MAX_ROWS_PER_TASK = 2_000_000


def ordinal_within_key(
    df: DataFrame,
    key: str,
    order: list[str],
    name: str = "idx",
    max_rows_per_task: int = MAX_ROWS_PER_TASK,
) -> DataFrame:
    """Add ``name`` (bigint, from 1): the row's position within ``key`` by ``order``.

    ``order`` must make rows of a key distinct (e.g. ends with a unique id).
    One aggregate (partial counts before the shuffle) finds the largest key;
    when it fits ``max_rows_per_task`` a single window suffices, otherwise the
    range-split form below keeps every task bounded.
    """
    largest = df.groupBy(key).count().agg(F.max("count")).first()[0] or 0
    if largest <= max_rows_per_task:
        w = Window.partitionBy(key).orderBy(*order)
        return df.withColumn(name, F.row_number().over(w).cast("bigint"))
    return ranged_ordinal_within_key(df, key, order, name)


def ranged_ordinal_within_key(
    df: DataFrame, key: str, order: list[str], name: str = "idx"
) -> DataFrame:
    """The range-split form of :func:`ordinal_within_key`, for very large keys.

    The slices are stored once: counts and rows must come from the same split,
    and a range exchange that runs twice may draw its boundaries differently.
    """
    ranged = materialize(
        df.repartitionByRange(F.col(key), *[F.col(c) for c in order]).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    local_w = Window.partitionBy("_slice", key).orderBy(*order)
    local = ranged.withColumn("_local", F.row_number().over(local_w))
    counts = local.groupBy(key, "_slice").agg(F.count("*").alias("_n"))
    before = Window.partitionBy(key).orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).select(
        key, "_slice", "_offset"
    )
    return local.join(offsets, [key, "_slice"]).select(
        *df.columns, (F.col("_local") + F.col("_offset")).cast("bigint").alias(name)
    )


def dense_index(ids: DataFrame, name: str = "idx") -> DataFrame:
    """The distinct values of a one-column table, numbered from 0 without gaps.

    Every partition numbers its own values; only one row for each partition
    passes through the window that adds the offsets.
    """
    (key,) = ids.columns
    cut = materialize(ids.where(F.col(key).isNotNull()).distinct().withColumn("_part", F.spark_partition_id()))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = cut.groupBy("_part").agg(F.count("*").alias("_n")).select(
        "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    local = F.row_number().over(Window.partitionBy("_part").orderBy(key))
    return cut.withColumn("_local", local).join(F.broadcast(offsets), "_part").select(
        key, (F.col("_offset") + F.col("_local") - 1).alias(name)
    )
