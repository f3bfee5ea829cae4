"""Near-duplicate documents by SimHash, found through shared fingerprint bytes.

Two 64-bit fingerprints that differ in at most d bits agree in at least 8 - d
of their 8 bytes. The inverted index posts every distinct fingerprint under
each choice of 8 - d byte positions with the bytes found there, so two
fingerprints meet exactly when their count of equal positional bytes reaches
that minimum. Pairs that meet are verified by their bit distance.

A posting holds fingerprints that agree in 8 - d bytes and differ only in the
other d, so for d = 3 it can't exceed 2^24 entries, however many documents
there are. Within a posting only the links that tie its groups together are
returned, never all pairs.
"""

from __future__ import annotations

import math
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flicksift.llm.components import connected_components, unite
from flicksift.llm.storage import saved

HASH_SEED = 42
POSTINGS_PER_TASK = 500_000
# Above this many fingerprints in one posting, neighbours are looked up by
# flipping bits instead of being compared one by one.
COMPARED_DIRECTLY = 4096


def fingerprint(text: bytes, shingle_words: int) -> int:
    """SimHash of the text's word shingles; A-Z count as a-z. No words: 0."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    starts = list(accumulate((len(w) + 1 for w in words), initial=0))
    if len(words) <= shingle_words:
        hashes = [xxhash.xxh64_intdigest(joined, HASH_SEED)]
    else:
        hash_of = xxhash.xxh64_intdigest
        hashes = [
            hash_of(joined[s : e - 1], HASH_SEED)
            for s, e in zip(starts, starts[shingle_words:])
        ]
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 16):
        block = np.array(hashes[at : at + (1 << 16)], dtype="<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * ones > len(hashes), bitorder="little")
    return int(bits.view("<i8")[0])


def _fingerprint_batches(shingle_words: int):
    def run(batches):
        for batch in batches:
            values = [fingerprint(t.as_py() or b"", shingle_words) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(values, pa.int64())], names=["doc_id", "fingerprint"]
            )

    return run


def _flips(varying: int, max_bits: int) -> np.ndarray:
    """Every mask of at most ``max_bits`` of the varying bits."""
    bits = [1 << k for k in range(64) if varying >> k & 1]
    return np.array([sum(c) for n in range(max_bits + 1) for c in combinations(bits, n)], dtype=np.uint64)


def posting_groups(values: np.ndarray, max_bits: int) -> np.ndarray:
    """For each distinct fingerprint of a posting, the index of its group's first member."""
    root = np.arange(len(values))
    if len(values) <= COMPARED_DIRECTLY:
        for at in range(0, len(values), 256):
            distance = np.bitwise_count(values[at : at + 256, None] ^ values[None, :])
            i, j = np.nonzero(distance <= max_bits)
            unite(root, i + at, j)
        return root
    flips = _flips(int(np.bitwise_or.reduce(values ^ values[0])), max_bits)
    order = np.argsort(values)
    ordered = values[order]
    for at in range(0, len(values), 256):
        wanted = values[at : at + 256, None] ^ flips[None, :]
        place = np.minimum(np.searchsorted(ordered, wanted), len(values) - 1)
        i, j = np.nonzero(ordered[place] == wanted)
        unite(root, i + at, order[place[i, j]])
    return root


def _verify_postings(max_bits: int):
    columns = ("positions", "shared", "fingerprint", "first_id")

    def run(batches):
        read = [[b.column(c).to_numpy(zero_copy_only=False) for c in columns] for b in batches]
        if not read:
            return
        positions, shared, values, ids = (np.concatenate(c) for c in zip(*read))
        order = np.lexsort((shared, positions))
        positions, shared, ids = positions[order], shared[order], ids[order]
        values = values[order].view(np.uint64)
        starts = np.flatnonzero(
            np.r_[True, (positions[1:] != positions[:-1]) | (shared[1:] != shared[:-1])]
        )
        sizes = np.diff(np.r_[starts, len(ids)])
        two = starts[sizes == 2]
        two = two[np.bitwise_count(values[two] ^ values[two + 1]) <= max_bits]
        a, b = [ids[two]], [ids[two + 1]]
        for start, size in zip(starts[sizes > 2], sizes[sizes > 2]):
            root = posting_groups(values[start : start + size], max_bits)
            tied = np.flatnonzero(root != np.arange(size))
            a.append(ids[start + root[tied]])
            b.append(ids[start + tied])
        links = np.unique(np.stack([np.concatenate(a), np.concatenate(b)], axis=1), axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(links[:, 0]), pa.array(links[:, 1])], names=["a", "b"])

    return run


def simhash_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``doc_id, fingerprint bigint, component_id`` for every row of ``docs``.

    ``component_id`` is the smallest doc_id reachable over fingerprints that
    differ in at most ``max_bits`` bits. Null and empty texts have fingerprint
    0 and link like any other. Fingerprints whose smallest doc_id is the same, which
    takes a repeated doc_id, count as linked. A row without a doc_id belongs to no group (null). Other columns are not read.
    """
    if not 0 <= max_bits < 8:
        raise ValueError("max_bits must be from 0 to 7: a shared byte is needed")
    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary").alias("text"))
    prints = saved(
        texts.mapInArrow(_fingerprint_batches(shingle_words), "doc_id bigint, fingerprint bigint"),
        "fingerprints",
    )
    firsts = saved(
        prints.where("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")),
        "distinct-fingerprints",
    )
    choices = [
        int(np.array(sum(0xFF << 8 * k for k in kept), dtype=np.uint64).view(np.int64))
        for kept in combinations(range(8), 8 - max_bits)
    ]
    posting = F.explode(F.array(*[
        F.struct(F.lit(k).alias("positions"), F.col("fingerprint").bitwiseAND(F.lit(mask)).alias("shared"))
        for k, mask in enumerate(choices)
    ]))
    tasks = max(
        firsts.sparkSession.sparkContext.defaultParallelism,
        math.ceil(firsts.count() * len(choices) / POSTINGS_PER_TASK),
    )
    links = (
        firsts.select("fingerprint", "first_id", posting.alias("p"))
        .select("p.positions", "p.shared", "fingerprint", "first_id")
        .repartition(tasks, "positions", "shared")
        .mapInArrow(_verify_postings(max_bits), "a bigint, b bigint")
    )
    groups = connected_components(links)
    found = saved(
        firsts.join(groups.withColumnRenamed("node", "first_id"), "first_id", "left")
        .select("fingerprint", F.coalesce("component", "first_id").alias("component_id")),
        "fingerprint-groups",
    )
    return prints.join(found, "fingerprint", "left").select(
        "doc_id", "fingerprint", F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id")
    )


def one_of_each_group(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """The rows of ``docs`` without near copies: of each group the smallest doc_id stays.

    Rows without a doc_id all stay, since they belong to no group. Where a doc_id
    stands on texts of several groups, the row that stays is one of its own group.
    """
    groups = simhash_groups(docs, shingle_words, max_bits)
    stay = saved(
        groups.where("doc_id is not null").groupBy("doc_id")
        .agg(F.min("component_id").alias("lowest"), F.max("component_id").alias("highest"))
        .where("highest = doc_id"),
        "first-of-groups",
    )
    kept = docs.join(stay.where("lowest = doc_id"), "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(*docs.columns)
    in_several = stay.where("lowest < doc_id")
    if not in_several.isEmpty():
        print_of = F.udf(lambda text: fingerprint(bytes(text or b""), shingle_words), "bigint")
        own = groups.where("doc_id = component_id").select("doc_id", "fingerprint")
        kept = kept.unionByName(
            docs.join(in_several, "doc_id", "left_semi").select(*docs.columns)
            .select(F.struct("*").alias("row"), "doc_id", print_of(F.col("text").cast("binary")).alias("fingerprint"))
            .join(own, ["doc_id", "fingerprint"], "left_semi").select("row.*").dropDuplicates(["doc_id"])
        )
    return kept.unionByName(docs.where("doc_id is null")).select(*docs.columns)
