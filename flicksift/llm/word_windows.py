"""Removing word passages that already stand in an earlier document.

Every window of a fixed number of consecutive words gets a Rabin-Karp hash: a
polynomial of its words' numbers, taken for all windows of a text at once from
one running sum. Spark brings equal hashes together and finds the first document
of each; a later document loses the words under such a window. Overlapping
windows merge into the longest intervals that can go.

There are about as many windows as words, so their hashes travel packed: a task
collects those of many documents, settles what repeats among them, and sends the
rest sorted and compressed, one row for each partition. A passage that many
documents share thus reaches its partition once for each such load, not once for
each document. There Spark sorts the unpacked rows, on disk where they don't fit.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flicksift.llm.repeats import mix

WORDS_AT_ONCE = 1_500_000
BYTES_AT_ONCE = 1 << 20
SPACE = re.compile(rb"[\x20\x09-\x0D]")
# Bases of the two polynomials, any odd numbers: one hash tells windows apart, the other deals them out.
BASES = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93


def words_of(text: bytes) -> Iterator[list[bytes]]:
    """A text's words, in one list for about every megabyte."""
    at = 0
    while at < len(text):
        gap = SPACE.search(text, at + BYTES_AT_ONCE)
        end = gap.start() if gap else len(text)
        yield text[at:end].split()
        at = end


def word_numbers(text: bytes) -> np.ndarray:
    parts = [np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)) for words in words_of(text)]
    return np.concatenate(parts) if parts else np.zeros(0, np.uint64)


class Rolling:
    """Rabin-Karp hashes, modulo 2^64, of all windows of ``length`` numbers."""

    def __init__(self, length: int, base: int):
        self.length = length
        self.base, self.inverse = np.uint64(base), np.uint64(pow(base, -1, 2**64))
        self.up = self.down = np.ones(1, np.uint64)

    def __call__(self, numbers: np.ndarray) -> np.ndarray:
        if len(self.up) < len(numbers):
            self.up, self.down = (
                np.cumprod(np.r_[np.uint64(1), np.full(len(numbers), x)]) for x in (self.base, self.inverse)
            )
        sums = np.r_[np.uint64(0), np.cumsum(numbers * self.up[: len(numbers)])]
        windows = sums[self.length :] - sums[: -self.length]
        return mix(windows * self.down[: len(windows)])


def _pack(numbers: np.ndarray) -> bytes:
    """Byte by byte of significance, so that what neighbours share compresses."""
    return zstandard.compress(numbers.view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def _unpack(packed: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(8, -1).T.copy().view(np.uint64).ravel()


PACKED = "part int, settled boolean, hashes binary, doc_ids binary"


def _packed_rows(doc_id: np.ndarray, hashes: np.ndarray, dealt_by: np.ndarray, partitions: int) -> pa.RecordBatch:
    """One load of windows, given in doc_id order, as rows for ``partitions`` partitions.

    A window that an earlier document of the load has is settled and may go to any
    partition; of the others, the first document stands for the load.
    """
    order = np.argsort(hashes, kind="stable")
    doc_id, hashes, dealt_by = doc_id[order], hashes[order], dealt_by[order]
    new = np.r_[True, hashes[1:] != hashes[:-1]]
    new_pair = new | np.r_[True, doc_id[1:] != doc_id[:-1]]
    settled = new_pair & (doc_id != doc_id[new][np.cumsum(new) - 1])
    sent = new | settled
    doc_id, hashes, dealt_by, settled = doc_id[sent], hashes[sent], dealt_by[sent], settled[sent]
    dealt_by = np.where(settled, mix(hashes ^ doc_id.view(np.uint64)), dealt_by)
    row = ((dealt_by >> np.uint64(32)) * np.uint64(partitions) >> np.uint64(32)).astype(np.int64) * 2 + settled
    order = np.argsort(row, kind="stable")
    starts = np.flatnonzero(np.r_[True, np.diff(row[order]) > 0])
    packed = []
    for of_row in np.split(order, starts[1:]):
        packed.append((_pack(np.diff(hashes[of_row], prepend=np.uint64(0))), _pack(doc_id[of_row])))
    rows = row[order][starts]
    return pa.RecordBatch.from_arrays(
        [
            pa.array((rows // 2).astype(np.int32)), pa.array(rows % 2 == 1),
            pa.array([h for h, _ in packed], pa.binary()), pa.array([d for _, d in packed], pa.binary()),
        ],
        names=["part", "settled", "hashes", "doc_ids"],
    )


def _hashed_windows(length: int, partitions: int):
    def run(batches):
        told_apart_by, dealt_by = (Rolling(length, base) for base in BASES)

        def rows(load: list[tuple[int, np.ndarray]]) -> pa.RecordBatch:
            load.sort(key=lambda part: part[0])
            numbers = np.concatenate([n for _, n in load])
            owner = np.repeat(np.arange(len(load)), [len(n) for _, n in load])
            whole = owner[: len(owner) - length + 1] == owner[length - 1 :]
            doc_id = np.array([d for d, _ in load], np.int64)[owner[: len(whole)][whole]]
            return _packed_rows(doc_id, told_apart_by(numbers)[whole], dealt_by(numbers)[whole], partitions)

        load, size = [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                numbers = word_numbers(text.as_py())
                for at in range(0, len(numbers) - length + 1, WORDS_AT_ONCE):
                    load.append((doc_id, numbers[at : at + WORDS_AT_ONCE + length - 1]))
                    size += len(load[-1][1])
                    if size >= WORDS_AT_ONCE:
                        yield rows(load)
                        load, size = [], 0
        if load:
            yield rows(load)

    return run


def _unpacked(batches):
    for batch in batches:
        for settled, hashes, doc_ids in zip(*(batch.column(c).to_pylist() for c in ("settled", "hashes", "doc_ids"))):
            found = np.cumsum(_unpack(hashes)).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(found), settled)), pa.array(found), pa.array(_unpack(doc_ids).view(np.int64))],
                names=["settled", "hash", "doc_id"],
            )


def _not_the_first(batches):
    """Of rows sorted by hash and doc_id, those whose hash an earlier document has, and all settled ones."""
    last_hash, first_doc = None, None
    for batch in batches:
        if not batch.num_rows:
            continue
        settled, hashes, doc_id = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("settled", "hash", "doc_id"))
        new = np.r_[last_hash is None or hashes[0] != last_hash, hashes[1:] != hashes[:-1]]
        starts = np.r_[first_doc if first_doc is not None else 0, doc_id[new]]
        first = starts[np.cumsum(new)]
        last_hash, first_doc = hashes[-1], first[-1]
        later = settled | (doc_id != first)
        yield pa.RecordBatch.from_arrays([pa.array(doc_id[later]), pa.array(hashes[later])], names=["doc_id", "hash"])


def _kept_words(length: int):
    def run(batches):
        rolling = Rolling(length, BASES[0])

        def covered(text: bytes, repeated: np.ndarray) -> np.ndarray:
            numbers = word_numbers(text)
            change = np.zeros(len(numbers) + 1, np.int32)
            for at in range(0, len(numbers) - length + 1, WORDS_AT_ONCE):
                hashes = rolling(numbers[at : at + WORDS_AT_ONCE + length - 1]).view(np.int64)
                starts = at + np.flatnonzero(np.isin(hashes, repeated))
                change[starts] += 1
                change[starts + length] -= 1
            return np.cumsum(change[:-1]) > 0

        for batch in batches:
            n_words, n_removed, kept = [], [], []
            for text, repeated in zip(batch.column("text"), batch.column("repeated")):
                text = text.as_py() or b""
                gone = covered(text, repeated.values.to_numpy()) if repeated.is_valid else None
                left, seen = [], 0
                for words in words_of(text):
                    left.append(b" ".join(words if gone is None else compress(words, ~gone[seen : seen + len(words)])))
                    seen += len(words)
                n_words.append(seen)
                n_removed.append(0 if gone is None else int(gone.sum()))
                kept.append(b" ".join(filter(None, left)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.binary())],
                names=["doc_id", "n_words", "n_removed", "kept"],
            )

    return run


def without_repeated_words(docs: DataFrame, length: int = 50) -> DataFrame:
    """``doc_id, n_words, n_removed, kept`` (the remaining words, joined by a space) for every row.

    Words are separated by ASCII white space. A word goes if a window of ``length``
    words that covers it also starts in a document with a smaller doc_id. Windows
    are those of the input, may overlap and never cross documents. A null text has
    no words. Rows without a doc_id stay whole and repeat nothing for others, and
    rows that share one aren't compared with each other. Other columns are not read.

    Windows count as equal if their 64-bit hashes are and a second hash deals them to
    the same partition.
    """
    if length < 1:
        raise ValueError("a window needs at least one word")
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary").alias("text"))
    # n words take at least 2n - 1 bytes.
    long_enough = texts.where((F.octet_length("text") >= 2 * length - 1) & F.col("doc_id").isNotNull())
    windows = (
        long_enough.mapInArrow(_hashed_windows(length, partitions), PACKED)
        .repartitionById(partitions, "part")
        .mapInArrow(_unpacked, "settled boolean, hash bigint, doc_id bigint")
        .sortWithinPartitions("settled", "hash", "doc_id")
    )
    repeated = windows.mapInArrow(_not_the_first, "doc_id bigint, hash bigint").groupBy("doc_id").agg(
        F.collect_list("hash").alias("repeated")
    )
    return texts.join(repeated, "doc_id", "left").mapInArrow(
        _kept_words(length), "doc_id bigint, n_words bigint, n_removed bigint, kept binary"
    )
