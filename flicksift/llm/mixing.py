"""Mixing sources to target weights by Poisson replication.

A source that should make up twice its present share is repeated twice on
average. Each document's number of copies is a Poisson variable whose mean is
its source's repetition rate. It comes from a hash of the document, not from a
random state, so a recomputed task makes the same copies and every document is
decided on its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flicksift.llm.storage import saved

# A table of rates within both bounds goes to every task; a larger one is joined.
BROADCAST_SOURCES = 10_000
BROADCAST_NAME_BYTES = 1_000_000
# A Poisson variable with a larger mean is the sum of several with smaller ones.
LARGEST_MEAN = 64.0


def source_rates(docs: DataFrame, weights: dict[str, float] | None, flatten: float, epochs: float) -> DataFrame:
    """``source, rate``: how often each source's documents repeat on average.

    A source's size is the UTF-8 bytes of its texts plus one for each document.
    Its weight is the one given, 0 if ``weights`` lacks it, or by default its
    size to the power ``flatten``: 1 keeps the present mix, 0 makes all equal.
    """
    size = F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("double")
    sizes = saved(docs.groupBy("source").agg(size.alias("size")), "source-sizes")
    if weights is None:
        weight = F.pow("size", F.lit(float(flatten)))
    else:
        weight = F.lit(0.0)
        for name, value in weights.items():
            weight = F.when(F.col("source") == name, F.lit(float(value))).otherwise(weight)
    weighed = sizes.withColumn("weight", weight)
    total = weighed.agg(F.sum("size").alias("size"), F.sum("weight").alias("weight")).first()
    if total.size is None:
        return weighed.select("source", F.lit(0.0).alias("rate"))
    if not total.weight:
        raise ValueError("no source of these documents has a weight")
    return weighed.select(
        "source", (F.lit(epochs * total.size / total.weight) * F.col("weight") / F.col("size")).alias("rate")
    )


def poisson_table(rate: Column) -> Column:
    """P(X <= k) for k = 0, 1, ... up to where the rest is beyond double precision."""
    most = (F.ceil(rate + 12 * F.sqrt(rate)) + 30).cast("int")
    start = F.struct((-rate).alias("log_p"), F.exp(-rate).alias("below"), F.array(F.exp(-rate)).alias("table"))

    def add(state, k):
        log_p = state["log_p"] + F.log(rate) - F.log(k.cast("double"))
        below = state["below"] + F.exp(log_p)
        return F.struct(log_p.alias("log_p"), below.alias("below"), F.concat(state["table"], F.array(below)).alias("table"))

    table = F.aggregate(F.sequence(F.lit(1), most), start, add, lambda s: s["table"])
    return F.when(rate > 0, table).otherwise(F.array(F.lit(1.0)))


def mix_sources(
    docs: DataFrame,
    weights: dict[str, float] | None = None,
    *,
    flatten: float = 0.7,
    epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Repeat documents so that sources approach their weights, in a global random order.

    Returns the columns of ``docs`` and ``copy``, from 1 for each document (an
    input column of that name is replaced). The whole comes to about ``epochs``
    times the input's size. Documents may come out several times or not at all.
    A null source is a source of its own, which only the default weights can
    name; a null text counts as empty. Equal rows get equal numbers of copies.
    """
    rates = source_rates(docs, weights, flatten, epochs)
    parts = F.greatest(F.ceil(F.col("rate") / LARGEST_MEAN), F.lit(1)).cast("int")
    rates = rates.select(
        F.col("source").alias("of"), parts.alias("parts"), poisson_table(F.col("rate") / parts).alias("table")
    )
    extent = rates.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("of")), F.lit(0))).first()
    if extent[0] <= BROADCAST_SOURCES and extent[1] <= BROADCAST_NAME_BYTES:
        rates = F.broadcast(rates)

    def drawn(part):
        # The upper 53 bits of a hash make a uniform number in [0, 1).
        uniform = F.shiftrightunsigned(F.xxhash64("hash", part), 11) * F.lit(2.0**-53)
        return F.size(F.filter("table", lambda below: below <= uniform))

    copies = F.aggregate(F.sequence(F.lit(1), F.col("parts")), F.lit(0), lambda n, part: n + drawn(part))
    rest = [c for c in docs.columns if c != "copy"]
    return (
        docs.select(F.struct(*docs.columns).alias("doc"))
        .join(rates, F.col("doc.source").eqNullSafe(F.col("of")))
        .withColumn("hash", F.xxhash64(F.lit(seed), "doc.doc_id", "doc.text"))
        .withColumn("copies", copies)
        .where("copies > 0")
        .select("doc", "hash", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
        .withColumn("place", F.xxhash64("hash", F.lit("place"), "copy"))
        .repartitionByRange("place").sortWithinPartitions("place")
        .select(*[F.col("doc")[c].alias(c) for c in rest], "copy")
    )
