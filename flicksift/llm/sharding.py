"""Dividing documents into shards of equal size by sampled splitters.

Documents are ordered by a key that starts with a hash of the text and ends
with one of the doc_id: equal texts lie side by side, yet a text with very many
copies still spans many key values. A sample drawn in proportion to size gives
the key quantiles that bound ranges of about equal bytes. Each range's exact
bytes are then summed, and a range that would overfill its shard is divided at
the very record where the shard is full. Shards therefore differ from an equal
share by less than one record.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RANGE_BYTES = 256 * 1024 * 1024
RANGES_PER_SHARD = 8
MOST_RANGES = 100_000
SAMPLES_PER_RANGE = 10
RECORD_OVERHEAD = 16


def assign_shards(docs: DataFrame, shards: int = 40) -> DataFrame:
    """Add ``size``, ``shard`` (from 0) and ``slot`` (place in the shard, gapless from 0).

    A record's size is its text's UTF-8 bytes plus 16 for the fields around it;
    a null text has none. Input columns with the added names are replaced.
    Memory on the driver is bounded by ``MOST_RANGES`` times a few numbers.
    """
    size = (F.coalesce(F.octet_length("text"), F.lit(0)) + RECORD_OVERHEAD).cast("bigint")
    key = F.shiftleft(F.xxhash64("text"), 24).bitwiseOR(F.xxhash64("doc_id").bitwiseAND(F.lit(0xFFFFFF)))
    sized = docs.select(F.struct(*docs.columns).alias("doc"), size.alias("size"), key.alias("key"))
    total = sized.agg(F.sum("size")).first()[0] or 1
    ranges = min(MOST_RANGES, max(shards * RANGES_PER_SHARD, math.ceil(total / RANGE_BYTES)))

    chance = F.shiftrightunsigned(F.xxhash64("key", "doc.doc_id", F.lit("sample")), 11) * F.lit(2.0**-53)
    drawn = sized.where(chance < F.col("size") * F.lit(ranges * SAMPLES_PER_RANGE / total)).select("key")
    keys = np.sort(drawn.toPandas()["key"].to_numpy(dtype=np.int64))
    splitters = keys[[len(keys) * k // ranges for k in range(1, ranges)]] if len(keys) else keys

    @F.pandas_udf("int")
    def range_of(key: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(splitters, key.to_numpy(), side="right").astype(np.int32))

    ranged = sized.withColumn("range", range_of("key"))
    sums = ranged.groupBy("range").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")).toPandas()
    sums = sums.sort_values("range")
    before = docs.sparkSession.createDataFrame(
        [
            (int(r), int(b), int(n))
            for r, b, n in zip(
                sums["range"], sums["bytes"].cumsum() - sums["bytes"], sums["rows"].cumsum() - sums["rows"]
            )
        ],
        "range int, bytes_before bigint, rows_before bigint",
    )
    order = Window.partitionBy("range").orderBy("key", "doc.doc_id")
    placed = (
        ranged.join(F.broadcast(before), "range")
        .withColumn("end", F.col("bytes_before") + F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("row", F.col("rows_before") + F.row_number().over(order) - 1)
        # A record belongs to the shard that holds its middle byte.
        .withColumn("middle", F.col("end") - F.col("size") / 2)
        .withColumn("shard", F.least(F.floor(F.col("middle") * shards / F.lit(total)), F.lit(shards - 1)).cast("int"))
    )
    firsts = {r.shard: r.first for r in placed.groupBy("shard").agg(F.min("row").alias("first")).collect()}
    first_row = F.array(*[F.lit(firsts.get(s, 0)).cast("bigint") for s in range(shards)])
    rest = [c for c in docs.columns if c not in ("size", "shard", "slot")]
    return placed.select(
        *[F.col("doc")[c].alias(c) for c in rest], "size", "shard",
        (F.col("row") - first_row[F.col("shard")]).alias("slot"),
    )
