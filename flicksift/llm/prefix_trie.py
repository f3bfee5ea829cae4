"""The trie of what conversations have in common from their start.

A node stands for one sequence of first turns; every conversation that begins with
it is a member. Training on the trie instead of on each conversation saves the
tokens of the turns that members share.

Conversations that are equal as a whole collapse into one weighted sequence first,
so only distinct ones are cut into prefixes. A sequence that is a proper prefix of
another is no leaf. Everything a node reports is then a sum over the weighted
prefixes, which Spark adds up before it shuffles them, however common a beginning is.

A sequence is known by the exclusive or of hashes of its turns, each taken with its
position. The number of a prefix follows from that of its parent, and a conversation
of any length is cut into stretches whose numbers are put together afterwards.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flicksift.llm.storage import saved
from flicksift.operators.sequence import ordinal_within_key

TURNS_AT_ONCE = 1000
IDS_AT_ONCE = 100_000
NODE = ["a", "b"]


class PrefixTrie(NamedTuple):
    """``nodes`` has a row for each node, ``ends`` one for each conversation with the node it ends at.

    Both name a node by ``a`` and ``b``; in ``nodes``, ``conv_id`` and ``depth`` do so too.
    """

    nodes: DataFrame
    ends: DataFrame


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> PrefixTrie:
    """Build the trie of ``turns`` (``conv_id, turn, role, text``).

    Columns of ``nodes``: ``conv_id`` (the smallest member), ``depth`` (0 for the
    root, which has no turn), ``parent_conv_id`` (the parent's smallest member, null
    for the root), ``n_convs`` (members), ``n_children``, ``n_leaves`` (nodes without
    children in the subtree, itself included) and ``saved_bytes``: the text bytes
    that members beyond the first share, summed over the subtree.

    ``conversations`` has all conv_ids, so that those without a turn become members
    of the root. Turns are ordered by ``turn``, nulls first; those that share one
    are ordered by a hash of their content. A null role or text is an empty one, a
    repeated row is a turn of its own, rows without a conv_id are left out, other
    columns are not read. Without conversations there are no nodes.
    """
    turns = saved(_numbered(turns), "turns")
    whole = turns.groupBy("conv_id").agg(F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"), F.count("*").alias("n_turns"))
    if conversations is not None:
        known = conversations.select(F.col("conv_id").cast("bigint")).where("conv_id is not null").distinct()
        whole = known.join(whole, "conv_id", "left").na.fill(0)
    ends = saved(whole, "ends")
    sequences = saved(
        ends.groupBy(NODE).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("weight"), F.max("n_turns").alias("n_turns")),
        "sequences",
    )
    prefixes = saved(_prefixes(turns, sequences), "prefixes")
    nodes = saved(
        prefixes.groupBy(NODE).agg(
            F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.sum("weight").alias("n_convs"),
            F.max("n_bytes").alias("n_bytes"), F.max("parent_a").alias("parent_a"), F.max("parent_b").alias("parent_b"),
        ),
        "nodes",
    )
    parents = nodes.select(F.col("a").alias("parent_a"), F.col("b").alias("parent_b"), F.col("conv_id").alias("parent_conv_id"))
    children = nodes.where("depth > 0").groupBy("parent_a", "parent_b").agg(F.count("*").alias("n_children")).toDF(*NODE, "n_children")
    described = (
        nodes.join(parents, ["parent_a", "parent_b"], "left")
        .join(children, NODE, "left").join(_subtree_totals(prefixes, sequences, nodes), NODE)
        .select(
            *NODE, "conv_id", "depth", "parent_conv_id", "n_convs",
            F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves", "saved_bytes",
        )
    )
    return PrefixTrie(described, ends.select(*NODE, "conv_id"))


def _numbered(turns: DataFrame) -> DataFrame:
    """``conv_id, depth, a, b, n_bytes``: every turn's place, from 1, and two hashes of its place and content."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    slim = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("bigint"), "turn", F.xxhash64(role, text).alias("x"),
        F.xxhash64(F.lit("second"), text, role).alias("y"), F.octet_length(text).cast("bigint").alias("n_bytes"),
    )
    placed = ordinal_within_key(slim, "conv_id", ["turn", "x", "y"], "depth")
    return placed.select(
        "conv_id", "depth", F.xxhash64("depth", "x", "y").alias("a"), F.xxhash64("y", "x", "depth").alias("b"), "n_bytes"
    )


def _prefixes(turns: DataFrame, sequences: DataFrame) -> DataFrame:
    """Every prefix of every distinct sequence, the empty one included, with the sequence's weight."""
    firsts = turns.join(sequences.select("conv_id", "weight", "n_turns"), "conv_id")
    own = firsts.withColumns({"turn_a": F.col("a"), "turn_b": F.col("b")})
    reached = _running(own, NODE, F.bit_xor, lambda x, y: x.bitwiseXOR(y), F.col("depth"))
    root = sequences.select(
        "conv_id", F.lit(0).cast("bigint").alias("depth"), *(F.lit(0).cast("bigint").alias(c) for c in (*NODE, "n_bytes")),
        "weight", "n_turns", *(F.lit(None).cast("bigint").alias(f"parent_{c}") for c in NODE),
    )
    return root.unionByName(reached.select(
        "conv_id", "depth", *NODE, "n_bytes", "weight", "n_turns",
        *(F.col(c).bitwiseXOR(F.col(f"turn_{c}")).alias(f"parent_{c}") for c in NODE),
    ))


def _subtree_totals(prefixes: DataFrame, sequences: DataFrame, nodes: DataFrame) -> DataFrame:
    """``a, b, saved_bytes, n_leaves`` summed over each node's subtree.

    A node belongs to its smallest member alone. What a member's nodes save from
    some depth on counts for its prefix of that depth, so no node counts twice.
    """
    beginnings = prefixes.where("depth < n_turns").select(NODE).distinct()
    leaves = sequences.join(beginnings, NODE, "left_anti").select("conv_id", F.col("n_turns").alias("depth"), F.lit(1).alias("n_leaves"))
    saving = nodes.select("conv_id", "depth", ((F.col("n_convs") - 1) * F.col("n_bytes")).alias("saved_bytes"))
    own = (
        prefixes.select("conv_id", "depth", *NODE)
        .join(saving, ["conv_id", "depth"], "left").join(leaves, ["conv_id", "depth"], "left").na.fill(0)
    )
    names = ["saved_bytes", "n_leaves"]
    return _running(own, names, F.sum, lambda x, y: x + y, -F.col("depth")).groupBy(NODE).agg(*(F.sum(c).alias(c) for c in names))


def _running(rows: DataFrame, names: list[str], total, combined, order: Column) -> DataFrame:
    """Replace columns by their running totals over each conversation's rows in ``order``.

    Long conversations are cut into stretches. All but their first add what came
    before, so no task needs a whole conversation.
    """
    rows = rows.withColumns({"at": order, "stretch": F.floor(order / TURNS_AT_ONCE)})
    so_far = Window.partitionBy("conv_id", "stretch").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("conv_id").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (
        rows.groupBy("conv_id", "stretch").agg(*(total(c).alias(c) for c in names))
        .select("conv_id", "stretch", *(total(c).over(before).alias(f"earlier_{c}") for c in names))
        .where(F.col(f"earlier_{names[0]}").isNotNull())
    )
    within = rows.withColumns({c: total(c).over(so_far) for c in names})
    return within.join(earlier, ["conv_id", "stretch"], "left").withColumns(
        {c: combined(F.col(c), F.coalesce(f"earlier_{c}", F.lit(0))) for c in names}
    )


def end_list_digests(ends: DataFrame) -> DataFrame:
    """``a, b, ends_sha256``: the SHA-256 of the decimal conv_ids that end at a node, ascending and joined by commas.

    A hash like this has to read its list in order. Sorted stretches of it are
    joined to text in many tasks first; one task then only feeds them to the hash.
    """
    stretches = (
        ends.select(*NODE, "conv_id").repartitionByRange(*NODE, "conv_id").sortWithinPartitions(*NODE, "conv_id")
        .mapInArrow(_joined_ids, "a bigint, b bigint, first bigint, ids binary")
    )
    return (
        stretches.repartition(*NODE).sortWithinPartitions(*NODE, "first")
        .mapInArrow(_hashed_lists, "a bigint, b bigint, ends_sha256 string")
    )


def _joined_ids(batches):
    for batch in batches:
        rows, last = [], None
        for node, conv_id in zip(zip(*(batch.column(c).to_pylist() for c in NODE)), batch.column("conv_id").to_pylist()):
            if node != last or len(rows[-1][3]) >= IDS_AT_ONCE:
                rows.append((*node, conv_id, []))
                last = node
            rows[-1][3].append(conv_id)
        yield pa.RecordBatch.from_pylist(
            [{"a": a, "b": b, "first": first, "ids": ",".join(map(str, ids)).encode()} for a, b, first, ids in rows],
            pa.schema([("a", pa.int64()), ("b", pa.int64()), ("first", pa.int64()), ("ids", pa.binary())]),
        )


def _hashed_lists(batches):
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("ends_sha256", pa.string())])
    node, digest = None, None
    for batch in batches:
        done = []
        for *current, ids in zip(*(batch.column(c) for c in (*NODE, "ids"))):
            current = [c.as_py() for c in current]
            if current != node:
                if node is not None:
                    done.append((*node, digest.hexdigest()))
                node, digest = current, hashlib.sha256(ids.as_py())
            else:
                digest.update(b"," + ids.as_py())
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in done], schema)
    if node is not None:
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, (*node, digest.hexdigest())))], schema)


def trie_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of :func:`prefix_trie` with a digest of the conversations that end at each."""
    nodes, ends = prefix_trie(turns, conversations)
    no_ends = F.lit(hashlib.sha256(b"").hexdigest())
    return nodes.join(end_list_digests(ends), NODE, "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
        F.col("saved_bytes").alias("saved_tokens"), F.coalesce("ends_sha256", no_ends).alias("ends_sha256"),
    )
