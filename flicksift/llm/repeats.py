"""Removing passages that already stand in an earlier document, to the byte.

Suffixes are put into buckets by the bytes they start with. The bucket of a
longer beginning is made from the bucket at its offset and the one at a later
offset, and each length reuses the buckets of half that length. Bucket numbers
are hashes of the bytes themselves, so equal strings get equal numbers in any
task without being compared there.

Holding every suffix of a corpus is too much to shuffle. The first sorting
therefore only takes anchors: of the q-grams inside each string of the wanted
length, the one with the smallest bucket number. Equal strings have equal
anchors, so what no anchor shares can't repeat. Each anchor comes with the
bucket of its surroundings, everything a string around it can cover:

* surroundings that an earlier document has as well are removed whole;
* where only the q-gram is shared, a passage begins or ends nearby, and the
  strings around these anchors are sorted by their full length next.

Long copies thus cost a few numbers for every 50 bytes, and only their edges are
looked at byte by byte. Sorting happens in groups by bucket number, whose count
grows with the input. What a few documents already settle among themselves is
spread over all groups, so a passage that most documents hold doesn't fill one.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flicksift.llm.storage import saved

ROWS_PER_GROUP = 500_000
DOCS_AT_ONCE = 1000
# An anchor has 96 bits: 44 for the bucket of its q-gram and 52 for its surroundings.
# Different q-grams in one bucket only cost a closer look, but different surroundings
# with one number would remove text that repeats nowhere.
OTHER_BITS = 20
# So many different surroundings of a q-gram are sent to its group from DOCS_AT_ONCE documents.
SURROUNDINGS_SENT = 8
OPEN, REPEATS, EDGE = 0, 1, 2
ODD_A, ODD_B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def mix(numbers: np.ndarray) -> np.ndarray:
    """Spread every bit of the numbers over all others."""
    numbers = (numbers ^ (numbers >> np.uint64(31))) * ODD_A
    numbers = (numbers ^ (numbers >> np.uint64(29))) * ODD_B
    return numbers ^ (numbers >> np.uint64(32))


BYTE_NUMBERS = mix(np.arange(1, 257, dtype=np.uint64))
FACTORS = mix(np.arange(1001, 1065, dtype=np.uint64)) | np.uint64(1)


def pair(first: np.ndarray, later: np.ndarray, level: int) -> np.ndarray:
    """Bucket numbers of strings from those of their two parts; each level has its own factor."""
    return first * FACTORS[level] + later


class Suffixes:
    """Bucket numbers of one text's suffixes by beginnings of any length."""

    def __init__(self, text: bytes, length: int):
        self.size, self.length = len(text), length
        self.q = max(1, length // 2 - 1)
        self.window = length - self.q + 1
        self.by_length = {1: BYTE_NUMBERS[np.frombuffer(text, dtype=np.uint8)]}
        span = 1
        while 2 * span <= length:
            known = self.by_length[span]
            self.by_length[2 * span] = pair(known[:-span], known[span:], span.bit_length())
            span *= 2
        self.strings = self.buckets(length)
        self.grams = mix(self.buckets(self.q))
        self.anchor_of = self._smallest_in_window()
        self.anchors = self.anchor_of[np.r_[True, self.anchor_of[1:] != self.anchor_of[:-1]]]
        self.first = np.maximum(self.anchors - self.window + 1, 0)
        self.last = np.minimum(self.anchors, self.size - length)
        where = ((self.last - self.first) * length + self.anchors - self.first).astype(np.uint64)
        around = mix(mix(pair(self.strings[self.first], self.strings[self.last], 0)) + where)
        bucket = self.grams[self.anchors] >> np.uint64(OTHER_BITS) << np.uint64(OTHER_BITS)
        self.shared = (bucket | around >> np.uint64(64 - OTHER_BITS)).view(np.int64)
        self.around = around.astype(np.uint32).view(np.int32)

    def buckets(self, length: int) -> np.ndarray:
        """By the first ``length`` bytes, put together from powers of two."""
        count, done, result = self.size - length + 1, 0, None
        for span in sorted(self.by_length, reverse=True):
            if length - done >= span:
                part = self.by_length[span][done : done + count]
                result = part if result is None else pair(result, part, 32 + span.bit_length())
                done += span
        return result

    def _smallest_in_window(self) -> np.ndarray:
        """For every string, where its q-gram with the smallest number starts (the leftmost)."""
        value, place, span = self.grams, np.arange(len(self.grams)), 1
        while span < self.window:
            step = min(span, self.window - span)
            right = value[step:] < value[:-step]
            place = np.where(right, place[step:], place[:-step])
            value = np.where(right, value[step:], value[:-step])
            span += step
        return place


def _compared(doc_id: np.ndarray, shared: np.ndarray, around: np.ndarray):
    """The sorted order of anchors, and in that order what they have in common.

    These are: the same anchor stands before it in the same document; an earlier
    document has the same surroundings; how many other surroundings of its bucket
    come before; how many its bucket has.
    """
    order = np.lexsort((doc_id, around, shared))
    doc_id, shared, around = doc_id[order], shared[order], around[order]
    bucket = shared >> OTHER_BITS
    new_bucket = np.r_[True, bucket[1:] != bucket[:-1]][: len(order)]
    new_class = np.r_[True, (shared[1:] != shared[:-1]) | (around[1:] != around[:-1])][: len(order)]
    again = ~new_class & np.r_[False, doc_id[1:] == doc_id[:-1]][: len(order)]
    class_of, bucket_of = np.cumsum(new_class) - 1, np.cumsum(new_bucket) - 1
    repeats = doc_id > doc_id[new_class][class_of]
    before = class_of - class_of[new_bucket][bucket_of]
    return order, again, repeats, before, np.bincount(bucket_of[new_class])[bucket_of]


def _grouped(groups: int, doc_ids: list, shared: list, around: list):
    """Rows of packed numbers, one for each group and state that has any.

    An anchor is settled if an earlier document of these has its surroundings, or
    if enough others of its bucket are sent to show that it is an edge.
    """
    doc_id, bucket, other = (np.concatenate(x) for x in (doc_ids, shared, around))
    order, again, repeats, before, _ = _compared(doc_id, bucket, other)
    state = np.empty(len(order), dtype=np.int32)
    state[order] = np.where(again, -1, np.where(repeats, REPEATS, np.where(before >= SURROUNDINGS_SENT, EDGE, OPEN)))
    once = state >= 0
    doc_id, bucket, other, state = doc_id[once], bucket[once], other[once], state[once]
    # Anchors have the smallest bucket numbers around, so these are spread anew.
    dealt_by = mix(np.where(state == OPEN, bucket >> OTHER_BITS, doc_id ^ bucket).view(np.uint64))
    group = ((dealt_by >> np.uint64(32)) * np.uint64(groups) >> np.uint64(32)).astype(np.int32)
    order = np.lexsort((state, group))
    group, state, doc_id, bucket, other = group[order], state[order], doc_id[order], bucket[order], other[order]
    starts = np.flatnonzero(np.r_[True, (group[1:] != group[:-1]) | (state[1:] != state[:-1])][: len(order)])
    packed = [[part.tobytes() for part in np.split(x, starts[1:])] for x in (doc_id, bucket, other)]
    if not len(starts):
        packed = [[], [], []]
    return pa.RecordBatch.from_arrays(
        [pa.array(group[starts]), pa.array(state[starts]), *(pa.array(p, pa.binary()) for p in packed)],
        names=["part", "state", "doc_ids", "shared", "around"],
    )


PACKED = "part int, state int, doc_ids binary, shared binary, around binary"


def _anchors(length: int, groups: int):
    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, DOCS_AT_ONCE):
                docs = batch.slice(at, DOCS_AT_ONCE)
                columns = [], [], []
                for doc_id, text in zip(docs.column("doc_id").to_pylist(), docs.column("text")):
                    suffixes = Suffixes(text.as_py(), length)
                    found = np.full(len(suffixes.shared), doc_id), suffixes.shared, suffixes.around
                    for column, values in zip(columns, found):
                        column.append(values)
                yield _grouped(groups, *columns)

    return run


def _sort_group(table: pa.Table) -> pa.Table:
    """Which documents have a bucket's strings second, and which have only part of them in common.

    ``repeats``: an earlier document has the same surroundings. Otherwise the
    document is the first with its surroundings, in a bucket that has others.
    """
    doc_id, shared, around = (
        np.frombuffer(b"".join(table.column(name).to_pylist()), dtype=kind)
        for name, kind in (("doc_ids", np.int64), ("shared", np.int64), ("around", np.int32))
    )
    sizes = [len(ids.as_py()) // 8 for ids in table.column("doc_ids")]
    state = np.repeat(table.column("state").to_numpy(), sizes)
    still_open = np.flatnonzero(state == OPEN)
    order, _, repeats, _, classes = _compared(doc_id[still_open], shared[still_open], around[still_open])
    state[still_open[order]] = np.where(repeats, REPEATS, np.where(classes > 1, EDGE, OPEN))
    told = state != OPEN
    return pa.table({
        "doc_id": doc_id[told], "mark": _marks(shared[told], around[told]), "repeats": state[told] == REPEATS,
    })


def _sorted(packed: DataFrame) -> DataFrame:
    return packed.groupBy("part").applyInArrow(_sort_group, "doc_id bigint, mark bigint, repeats boolean")


def _marks(shared: np.ndarray, around: np.ndarray) -> np.ndarray:
    """One number for a bucket and its surroundings, to find them again in their document."""
    return (mix(shared.view(np.uint64)) + around.astype(np.uint64)).view(np.int64)


def _edge_strings(length: int, groups: int):
    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, DOCS_AT_ONCE):
                docs = batch.slice(at, DOCS_AT_ONCE)
                columns = [], [], []
                for doc_id, text, marks in zip(docs.column("doc_id").to_pylist(), docs.column("text"), docs.column("edges")):
                    suffixes = Suffixes(text.as_py(), length)
                    edge = np.isin(_marks(suffixes.shared, suffixes.around), _numbers(marks))
                    changes = np.r_[True, suffixes.anchor_of[1:] != suffixes.anchor_of[:-1]]
                    found = mix(suffixes.strings[edge[np.cumsum(changes) - 1]]).view(np.int64)
                    for column, values in zip(columns, (np.full(len(found), doc_id), found, np.zeros(len(found), np.int32))):
                        column.append(values)
                yield _grouped(groups, *columns)

    return run


def _numbers(marks: pa.ListScalar) -> np.ndarray:
    return marks.values.to_numpy() if marks.is_valid else np.zeros(0, dtype=np.int64)


def _cut(length: int):
    def run(batches):
        for batch in batches:
            rows = []
            columns = (batch.column(c) for c in ("doc_id", "text", "whole", "strings"))
            for doc_id, text, whole, strings in zip(*columns):
                text = text.as_py() or b""
                removed = np.zeros(len(text) + 1, dtype=np.int64)
                if whole.is_valid or strings.is_valid:
                    suffixes = Suffixes(text, length)
                    known = np.isin(_marks(suffixes.shared, suffixes.around), _numbers(whole))
                    np.add.at(removed, suffixes.first[known], 1)
                    np.add.at(removed, suffixes.last[known] + length, -1)
                    found = mix(suffixes.strings).view(np.int64)
                    starts = np.flatnonzero(np.isin(_marks(found, np.zeros(len(found), np.int32)), _numbers(strings)))
                    np.add.at(removed, starts, 1)
                    np.add.at(removed, starts + length, -1)
                gone = np.cumsum(removed[:-1]) > 0
                spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                kept = np.frombuffer(text, np.uint8)[~gone].tobytes() if spans else text
                rows.append((doc_id.as_py(), len(text), int(gone.sum()), spans, kept))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()))],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
            )

    return run


def without_repeats(docs: DataFrame, length: int = 50) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` (the remaining bytes) for every row.

    A byte goes if a string of ``length`` bytes that covers it also starts in a
    document with a smaller doc_id. Strings are those of the input, may overlap
    and never cross documents. A null text is an empty one. Rows without a
    doc_id stay whole and repeat nothing for others, and rows that share one
    aren't compared with each other. Other columns are not read.
    """
    if length < 2:
        raise ValueError("the repeated strings need at least two bytes")
    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary").alias("text"))
    long_enough = texts.where((F.octet_length("text") >= length) & F.col("doc_id").isNotNull())
    total = long_enough.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # An anchor is expected every (window + 1) / 2 bytes, about a quarter of the length.
    groups = max(1, math.ceil(total * 4 / length / ROWS_PER_GROUP))
    marks = saved(_sorted(long_enough.mapInArrow(_anchors(length, groups), PACKED)), "shared-anchors")

    edges = marks.where("not repeats").groupBy("doc_id").agg(F.collect_list("mark").alias("edges"))
    edge_strings = long_enough.join(edges, "doc_id").mapInArrow(_edge_strings(length, groups), PACKED)
    repeated = saved(_sorted(edge_strings).where("repeats").select("doc_id", "mark"), "repeated-strings")

    whole = marks.where("repeats").groupBy("doc_id").agg(F.collect_list("mark").alias("whole"))
    strings = repeated.groupBy("doc_id").agg(F.collect_list("mark").alias("strings"))
    return texts.join(whole, "doc_id", "left").join(strings, "doc_id", "left").mapInArrow(
        _cut(length), "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"
    )
