"""Which tokens of one tokenizer stand for which tokens of another.

Both token sequences of a text cover the same bytes. Where a token of each ends at
the same byte, the text is cut; the tokens between two cuts form a group. Vectors or
statistics learned for one vocabulary can then be carried over to the other: a pair
of ids that shares a group in many documents stands for the same text.

The cuts are found by walking along both lists of end positions. As long as tokens
match one to one, the lists agree at a constant index shift, so stretches of doubling
length are compared and jumped at once. Only where they differ are single ends
compared; the next cut gives the new shift.
"""

from __future__ import annotations

import re
from array import array
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate
from struct import pack
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flicksift.llm.storage import saved
from flicksift.llm.worker import kept_by_worker

# Neither kind of tokenizer joins what a single space parts, so such pieces are encoded and aligned once.
BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")
CHARS_AT_ONCE = 1 << 20
# What the words seen lately may take in a Python worker; as much again may hold older ones.
KNOWN_BYTES = 110_000_000
BYTES_PER_WORD = 350
BYTES_PER_LETTER = 15
# Marks that often end a word, and how many of them are looked up apart from it.
CLOSING_MARKS = ".,;:!?"
LONGEST_ENDING = 3
# A pair that more than this share of all rows has is counted as frequent; there are at most as many such pairs.
FREQUENT_PAIRS = 100_000


def cuts(ends_a: list[int], ends_b: list[int]) -> tuple[list[int], list[int]]:
    """For each group, how many tokens of either sequence end with it or before.

    Both lists ascend and end at the same byte.
    """
    cuts_a, cuts_b = [], []
    i = j = 0
    while i < len(ends_a):
        if ends_a[i] == ends_b[j]:
            i, j, step = i + 1, j + 1, 2
            cuts_a.append(i)
            cuts_b.append(j)
            while step and i < len(ends_a) and ends_a[i] == ends_b[j]:
                if ends_a[i : i + step] == ends_b[j : j + step]:
                    # Past the common end both stretches are cut short alike.
                    step = min(step, len(ends_a) - i)
                    cuts_a.extend(range(i + 1, i + step + 1))
                    cuts_b.extend(range(j + 1, j + step + 1))
                    i, j, step = i + step, j + step, 2 * step
                else:
                    step //= 2
        else:
            while (end_a := ends_a[i]) != (end_b := ends_b[j]):
                if end_a < end_b:
                    i += 1
                else:
                    j += 1
            i, j = i + 1, j + 1
            cuts_a.append(i)
            cuts_b.append(j)
    return cuts_a, cuts_b


def byte_level_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte.

    Printable Latin-1 letters stand for themselves, the other bytes for those from U+0100 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + n): b for n, b in enumerate(others)}


class AlignedWords(dict):
    """By word: its numbers of tokens and groups, its groups as text, and its links with how often they occur.

    The numbers stand once for each part that was aligned on its own: the word and the marks that end it.
    A word that one of the tokenizers doesn't give back byte for byte has None.
    """

    def __init__(self, tokenizer_json: str, piece_model: bytes):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        super().__init__()
        self.a = Tokenizer.from_str(tokenizer_json)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_proto=piece_model)
        letters = byte_level_letters()
        # Special tokens may use other letters, but never stand for text here.
        self.bytes_a = {i: bytes(letters.get(c, 0) for c in token) for token, i in self.a.get_vocab().items()}
        self.bytes_b = [self._piece_bytes(i) for i in range(self.b.get_piece_size())]
        # Byte-level tokenizers always part letters from marks. The other one does unless it has a piece with both.
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        joined = {mark for piece in pieces for letter, mark in zip(piece, piece[1:]) if letter.isalpha()}
        self.closing = "".join(mark for mark in CLOSING_MARKS if mark not in joined)
        self.endings: dict[str, tuple[bytes, str, bytes] | None] = {}
        self.older, self.size = {}, 0

    def _piece_bytes(self, i: int) -> bytes:
        piece = self.b.id_to_piece(i)
        return bytes([int(piece[1:-1], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()

    def learn(self, words: set[str]) -> None:
        """Make all of ``words`` known. Once there are too many, those not seen for long are forgotten."""
        if self.size > KNOWN_BYTES:
            self.older, self.size = dict(self), 0
            self.clear()
        missing = [word for word in words if word not in self]
        self.size += sum(map(len, missing)) * BYTES_PER_LETTER + BYTES_PER_WORD * len(missing)
        new, ended = {}, []
        for word in missing:
            stem = word.rstrip(self.closing)
            if word in self.older:
                self[word] = self.older[word]
            elif 0 < len(word) - len(stem) <= LONGEST_ENDING and stem[-1:].isalpha():
                ended.append((word, stem))
                if stem in self.older:
                    self[stem] = self.older[stem]
                elif stem not in self:
                    new[stem] = None
            else:
                new[word] = None
        for word, b in zip(new, self.b.encode(list(new), num_threads=1)):
            # Encoding a few words as a batch would mostly wait for its threads.
            text = f" {word}"
            self[word] = self.aligned(text, self.a.encode(text, add_special_tokens=False).ids, b)
        for word, stem in ended:
            of_stem, of_ending = self[stem], self._ending(word[len(stem) :])
            self[word] = of_stem and of_ending and (
                of_stem[0] + of_ending[0], f"{of_stem[1]};{of_ending[1]}", of_stem[2] + of_ending[2]
            )

    def _ending(self, marks: str) -> tuple[bytes, str, bytes] | None:
        """The alignment of marks that follow a letter."""
        if marks not in self.endings:
            after_letter = self.b.encode(f"a{marks}")[1:]
            self.endings[marks] = self.aligned(marks, self.a.encode(marks, add_special_tokens=False).ids, after_letter)
        return self.endings[marks]

    def aligned(self, text: str, a: list[int], b: list[int]) -> tuple[bytes, str, bytes] | None:
        parts_a, parts_b = [self.bytes_a[i] for i in a], [self.bytes_b[i] for i in b]
        if not b"".join(parts_a) == b"".join(parts_b) == text.encode():
            return None
        ends_a, ends_b = list(accumulate(map(len, parts_a))), list(accumulate(map(len, parts_b)))
        if ends_a == ends_b:
            links = [n for x, y in zip(a, b) for n in (x << 32 | y, 1)]
            groups = ";".join([f"{x}|{y}" for x, y in zip(a, b)])
            return pack("4q", len(a), len(a), len(a), len(a)), groups, pack(f"{len(links)}q", *links)
        groups, links = [], []
        i = j = 0
        for to_i, to_j in zip(*cuts(ends_a, ends_b)):
            if to_i - i == to_j - j == 1:
                x, y = a[i], b[j]
                groups.append(f"{x}|{y}")
                links += (x << 32 | y, 1)
            elif to_i - i == 1:
                x, group_b = a[i], b[j:to_j]
                groups.append(f"{x}|{','.join(map(str, group_b))}")
                for y in group_b:
                    links += (x << 32 | y, 1)
            else:
                group_a, group_b = a[i:to_i], b[j:to_j]
                groups.append(f"{','.join(map(str, group_a))}|{','.join(map(str, group_b))}")
                links += self._links(group_a, group_b)
            i, j = to_i, to_j
        return pack("4q", len(a), len(b), len(groups), sum(links[1::2])), ";".join(groups), pack(f"{len(links)}q", *links)

    @staticmethod
    def _links(group_a: list[int], group_b: list[int]) -> list[int]:
        """Each pair of ids with how often it occurs; ids that repeat in a large group don't multiply its rows."""
        if len(group_a) + len(group_b) < 10:
            return [n for x in group_a for y in group_b for n in (x << 32 | y, 1)]
        times_b = Counter(group_b).items()
        return [n for x, times in Counter(group_a).items() for y, more in times_b for n in (x << 32 | y, times * more)]


def _stretches(text: str) -> Iterator[str]:
    """A long text in parts, cut between words."""
    at = 0
    while at < len(text):
        gap = BETWEEN_WORDS.search(text, at + CHARS_AT_ONCE)
        yield text[at : gap.start() if gap else len(text)]
        at = gap.end() if gap else len(text)


SCHEMA = pa.schema([
    ("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()), ("n_links", pa.int64()),
    ("groups", pa.string()), ("pairs", pa.list_(pa.int64())), ("times", pa.list_(pa.int64())),
])


def _align(tokenizer_json: str, piece_model: bytes):
    key = "aligned words", crc32(tokenizer_json.encode()), crc32(piece_model)

    def aligned_text(words: AlignedWords, text: str):
        """Sums over the text's words, or zeros if one of them has no alignment."""
        counts, groups, links = np.zeros(4, np.int64), [], np.zeros((0, 2), np.int64)
        for stretch in _stretches(text):
            parts = BETWEEN_WORDS.split(stretch)
            words.learn(set(parts))
            found = [words[part] for part in parts]
            if None in found:
                return np.zeros(4, np.int64), "", links[:0, 0], links[:0, 0]
            of_word, text_of, links_of = zip(*found)
            counts = counts + np.frombuffer(b"".join(of_word), np.int64).reshape(-1, 4).sum(axis=0)
            groups.append(";".join(text_of))
            both = np.concatenate([links, np.frombuffer(b"".join(links_of), np.int64).reshape(-1, 2)])
            pairs, place = np.unique(both[:, 0], return_inverse=True)
            links = np.stack([pairs, np.bincount(place, both[:, 1]).astype(np.int64)], axis=1)
        return counts, ";".join(groups), links[:, 0], links[:, 1]

    def run(batches):
        words = kept_by_worker(key, lambda: AlignedWords(tokenizer_json, piece_model))
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                docs = batch.slice(at, 500)
                rows = [aligned_text(words, text or "") for text in docs.column("text").to_pylist()]
                counts = np.array([row[0] for row in rows])
                ends = np.cumsum([0, *(len(row[2]) for row in rows)]).astype(np.int32)
                lists = (pa.ListArray.from_arrays(ends, np.concatenate([row[k] for row in rows])) for k in (2, 3))
                yield pa.RecordBatch.from_arrays(
                    [docs.column("doc_id"), *(pa.array(counts[:, k]) for k in range(4)), pa.array([row[1] for row in rows]), *lists],
                    schema=SCHEMA,
                )

    return run


def align_tokens(docs: DataFrame, byte_level_path: str, piece_model_path: str) -> DataFrame:
    """Align both tokenizers' tokens in every text of ``docs``, which get a space in front.

    ``byte_level_path`` is a byte-level BPE of the tokenizers library (A),
    ``piece_model_path`` a sentencepiece model that adds the space itself (B).
    Special tokens' strings are ordinary text. Result, a row for each row:
    ``doc_id``; ``n_a``, ``n_b``, ``n_groups``; ``n_links``, the pairs of an A and a
    B token in one group; ``groups``, as ``a1,a2|b1;a3|b2,b3``; ``pairs``, the distinct
    linked ids as ``a << 32 | b``, with the ``times`` that each occurs.

    A text that is null or empty, or that a tokenizer changes, has zeros and no
    groups. Other columns are not read.
    """
    with open(byte_level_path, encoding="utf-8") as f:
        tokenizer_json = f.read()
    with open(piece_model_path, "rb") as f:
        piece_model = f.read()
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        _align(tokenizer_json, piece_model),
        "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string, pairs array<bigint>, times array<bigint>",
    )


def with_link_counts(aligned: DataFrame) -> DataFrame:
    """Replace ``pairs`` and ``times`` by what the links of each row are worth in the whole table.

    A pair's count is the number of rows that have it. ``count_sum`` adds it up over
    the row's links; ``n_best`` are the links whose count is the highest that their A
    id reaches, ties included. Other columns stay as they are.
    """
    stored = saved(aligned.withColumn("row", F.monotonically_increasing_id()), "aligned-tokens")
    held = stored.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select(
        "row", F.col("link.pairs").alias("pair"), F.col("link.times").alias("times")
    )
    of_a = Window.partitionBy(F.shiftright("pair", 32))
    counts = saved(
        held.groupBy("pair").count().select("pair", "count", (F.col("count") == F.max("count").over(of_a)).alias("best")),
        "pair-counts",
    )
    rows_of_pairs = counts.agg(F.sum("count")).first()[0] or 0
    is_frequent = F.col("count") > rows_of_pairs / FREQUENT_PAIRS
    frequent = F.broadcast(counts.where(is_frequent))
    rare = held.join(frequent.select("pair"), "pair", "left_anti").join(counts.where(~is_frequent), "pair")
    worth = (
        held.join(frequent, "pair").unionByName(rare).groupBy("row")
        .agg(F.sum(F.when(F.col("best"), F.col("times"))).alias("n_best"), F.sum(F.col("times") * F.col("count")).alias("count_sum"))
    )
    return stored.drop("pairs", "times").join(worth, "row", "left").drop("row").na.fill(0, ["n_best", "count_sum"])
