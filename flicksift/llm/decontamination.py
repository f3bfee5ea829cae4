"""Finding passages of benchmark items in training documents, edited copies included.

Seeds are word n-grams of each test item. Wherever a document holds one, the
item is aligned with the words around it by the Smith-Waterman recurrence, unless
too few of its words stand there at all. Items travel to the tasks in blocks of
bounded size; the corpus is read once for each block and no text is shuffled.

Every n-gram of an item is a seed, and n is at most the longest run of words that
is sure to stay intact in a copy with as many words changed as the wanted
similarity allows. Such a copy therefore always holds a seed.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flicksift.llm.storage import saved

SEED_WORDS = 5
MISMATCH, GAP = -1, -2
BLOCK_BYTES = 8 * 1024 * 1024
WORD = re.compile(r"\w+")
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
SLOT_BITS = 22


def words_of(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


def gram_slots(words: np.ndarray, n: int) -> np.ndarray:
    """A hash of ``SLOT_BITS`` bits for each run of ``n`` words."""
    numbers = words.astype(np.uint64)
    count = len(words) - n + 1
    total = numbers[:count].copy()
    for k in range(1, n):
        total *= MULTIPLIER
        total += numbers[k : count + k]
    return (total * MULTIPLIER) >> np.uint64(64 - SLOT_BITS)


def align(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Best local alignment: words matched, and where it starts and ends in the passage.

    A local alignment stops short of a changed word near either end of the item,
    so equal words beyond it, at the same offset, are added.
    """
    score = np.zeros((len(item) + 1, len(passage) + 1), dtype=np.int32)
    slope = -GAP * np.arange(len(passage) + 1, dtype=np.int32)
    for i, word in enumerate(item, 1):
        row = np.maximum(score[i - 1] + GAP, 0)
        row[1:] = np.maximum(row[1:], score[i - 1, :-1] + np.where(passage == word, 1, MISMATCH))
        score[i] = np.maximum.accumulate(row + slope) - slope
    i, j = np.unravel_index(int(score.argmax()), score.shape)
    beyond = np.flatnonzero(item[i : i + len(passage) - j] == passage[j : j + len(item) - i])
    end, matched = int(j + beyond[-1] + 1 if len(beyond) else j), len(beyond)
    while score[i, j] > 0:
        same = item[i - 1] == passage[j - 1]
        if score[i, j] == score[i - 1, j - 1] + (1 if same else MISMATCH):
            matched += int(same)
            i, j = i - 1, j - 1
        elif score[i, j] == score[i - 1, j] + GAP:
            i -= 1
        else:
            j -= 1
    reach = min(i, j)
    before = np.flatnonzero(item[i - reach : i] == passage[j - reach : j])
    start = j - reach + before[0] if len(before) else j
    return matched + len(before), int(start), end


class TestItems:
    """A block of items as word numbers, and the n-grams that occur in them."""

    def __init__(self, items: list[tuple[object, str]], least: float, seed_words: int):
        self.numbers: dict[str, int] = {}
        self.items = []
        places = defaultdict(list)
        for item_id, text in items:
            words = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in words_of(text)]
            if not words:
                continue
            needed = max(1, math.ceil(least * len(words) - 1e-9))
            n = min(seed_words, math.ceil(needed / (len(words) - needed + 1)))
            for at in range(len(words) - n + 1):
                places[tuple(words[at : at + n])].append((len(self.items), at))
            self.items.append((item_id, np.array(words, dtype=np.int64), needed))
        self.places = dict(places)
        self.lengths = sorted({len(gram) for gram in places})
        self.taken = np.zeros(1 << SLOT_BITS, dtype=bool)
        for gram in places:
            self.taken[gram_slots(np.array(gram, dtype=np.int64), len(gram))] = True

    def hits(self, text: str | None) -> tuple[np.ndarray, list[tuple[int, tuple]]]:
        """The text's word numbers, 0 for words of no item, and where known n-grams begin."""
        words = np.array(list(map(self.numbers.get, words_of(text), repeat(0))), dtype=np.int64)
        found = []
        for n in self.lengths:
            if len(words) < n:
                continue
            for at in np.flatnonzero(self.taken[gram_slots(words, n)]).tolist():
                gram = tuple(words[at : at + n].tolist())
                if gram in self.places:
                    found.append((at, gram))
        return words, found

    def passages(self, text: str | None, known: dict) -> list[tuple[object, float, int, int]]:
        """``item_id, similarity, first word, word after the last`` of the copies in a text."""
        words, hits = self.hits(text)
        starts = defaultdict(set)
        for at, gram in hits:
            for k, place in self.places[gram]:
                starts[k].add(at - place)
        found = []
        for k, begins in starts.items():
            item_id, item, needed = self.items[k]
            slack = len(item) // 4 + 1
            reached = -math.inf
            copies = []
            for begin in sorted(begins):
                if begin <= reached:
                    continue
                reached = begin + slack
                low = max(0, begin - slack)
                passage = words[low : reached + len(item) + slack]
                key = (k, passage.tobytes())
                if key not in known:
                    there = set(passage.tolist())
                    enough = sum(word in there for word in item.tolist()) >= needed
                    known[key] = align(item, passage) if enough else (0, 0, 0)
                matched, first, end = known[key]
                if matched < needed:
                    continue
                copy = (matched, low + first, low + end)
                if copies and copy[1] < copies[-1][2]:
                    # Neighbouring stretches of text reach the same copy, one of them maybe cut off.
                    copies[-1] = max(copies[-1], copy, key=lambda c: c[0])
                else:
                    copies.append(copy)
            found += [(item_id, matched / len(item), first, end) for matched, first, end in copies]
        return found


def _item_blocks(benchmark: DataFrame, least: float, seed_words: int):
    """The items in blocks small enough to send to every task."""
    items = benchmark.select(F.col("item_id").cast("bigint"), F.col("text").cast("string"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = math.ceil(size / BLOCK_BYTES)
    for k in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).distinct()
        yield TestItems([tuple(r) for r in part.collect()], least, seed_words)


def benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, least: float = 0.8, seed_words: int = SEED_WORDS
) -> DataFrame:
    """``doc_id, item_id, similarity, first_word, end_word`` for each copy of an item in ``docs``.

    Similarity is the share of the item's words that the best alignment matches.
    Case and punctuation don't count. Null and empty texts and items match
    nothing; every row is judged on its own, so repeated rows repeat their
    findings. Other columns are not read.
    """
    schema = "doc_id bigint, item_id bigint, similarity double, first_word bigint, end_word bigint"
    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    found = docs.sparkSession.createDataFrame([], schema)
    for block in _item_blocks(benchmark, least, seed_words):

        def find(batches, block=block):
            for batch in batches:
                known = {}
                rows = [
                    (doc_id.as_py(), *passage)
                    for doc_id, text in zip(batch.column("doc_id"), batch.column("text"))
                    for passage in block.passages(text.as_py(), known)
                ]
                columns = list(zip(*rows)) or [[]] * 5
                kinds = [pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.int64()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, kinds)],
                    names=["doc_id", "item_id", "similarity", "first_word", "end_word"],
                )

        found = found.unionByName(texts.mapInArrow(find, schema))
    return found


def without_benchmark_items(
    docs: DataFrame, benchmark: DataFrame, least: float = 0.8, seed_words: int = SEED_WORDS
) -> DataFrame:
    """The rows of ``docs``, all columns, that hold no copy of a benchmark item."""
    for k, block in enumerate(_item_blocks(benchmark, least, seed_words)):
        if k:
            docs = saved(docs, "documents-without-items")

        def clean(batches, block=block):
            for batch in batches:
                known = {}
                keep = [not block.passages(text.as_py(), known) for text in batch.column("text")]
                yield batch.filter(pa.array(keep, pa.bool_()))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs
