"""Documents as token ids in seekable Zstandard files.

Each file holds one independent Zstandard frame per document, with the
document's ids as little-endian unsigned 32-bit integers and a checksum of its
content. It ends in a seek table, a skippable frame that lists every frame's
compressed size, content size and content checksum, so a reader fetches and
decompresses only the documents it was asked for, and any Zstandard tool can
still unpack the whole file.

``index`` beside the files is a Parquet table of ``doc_id, file, frame``. It is
written last and names the files that count: what a failed or repeated task
attempt left behind is never read.
"""

from __future__ import annotations

import re
import struct
import uuid
from zlib import crc32

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flicksift.llm.storage import saved
from flicksift.llm.worker import kept_by_worker

SKIPPABLE_MAGIC = 0x184D2A5E
SEEK_TABLE_MAGIC = 0x8F92EAB1
HAS_CHECKSUMS = 0x80
ENTRY = np.dtype([("compressed", "<u4"), ("content", "<u4"), ("checksum", "<u4")])
FOOTER = "<IBI"
FOOTER_BYTES = struct.calcsize(FOOTER)
# What the known words of one Python worker may take, and what an entry takes besides its letters and ids.
KNOWN_BYTES = 160_000_000
BYTES_PER_WORD = 190
LONG_WORD = 200
# Lower-case letters that need no normalising.
LETTERS = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system that holds ``uri`` and the path inside it."""
    if uri.startswith("file:"):
        uri = "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(uri)


class WordIds(dict):
    """Token ids by word, as bytes, filled as words turn up.

    Tokenizers that drop white space encode each word on its own, and a word's
    closing punctuation apart from the word, so both are looked up again and
    again instead of being encoded in every text. Very long ones are not kept.
    """

    def __init__(self, tokenizer):
        super().__init__()
        self.size = 0
        self.tokenizer = tokenizer
        self.model = tokenizer.model
        self.letters = self._letters_as_given()
        self.is_plain = re.compile(f"[{LETTERS}]+" if self.letters else "(?!)").fullmatch

    def _letters_as_given(self) -> dict[int, str]:
        """How the model spells each letter, if words of letters reach it whole; else nothing."""
        normalizer, splitter = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        if normalizer is None or splitter is None or normalizer.normalize_str(LETTERS) != LETTERS:
            return {}
        spelled = {ord(c): splitter.pre_tokenize_str(c)[0][0] for c in LETTERS}
        whole = [piece for piece, _ in splitter.pre_tokenize_str(LETTERS)]
        return spelled if whole == [LETTERS.translate(spelled)] else {}

    def of_letters(self, word: str) -> bytes:
        """A word of plain letters goes straight to the model, past the normalizer and splitter."""
        if not word.isascii():
            word = word.translate(self.letters)
        ids = [token.id for token in self.model.tokenize(word)]
        return struct.pack(f"<{len(ids)}I", *ids)

    def encoded(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        if len(word) > LONG_WORD:
            return self.encoded(word)
        stem = word.rstrip(PUNCTUATION)
        if stem != word and stem.isalpha():
            ids = self[stem.lower() if stem.isascii() else stem] + self[word[len(stem) :]]
        elif self.is_plain(word):
            ids = self.of_letters(word)
        else:
            ids = self.encoded(word)
        self.size += BYTES_PER_WORD + len(word) + len(ids)
        if self.size > KNOWN_BYTES:
            self.clear()
            self.size = 0
        self[word] = ids
        return ids

    def of_text(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


def _write_files(tokenizer_json: str, end_id: int, folder: str, word_by_word: bool):
    end = np.array([end_id], dtype="<u4").tobytes()
    known_as = "word ids", crc32(tokenizer_json.encode())

    def run(batches):
        from tokenizers import Tokenizer

        words = kept_by_worker(known_as, lambda: WordIds(Tokenizer.from_str(tokenizer_json)))
        encode = words.of_text if word_by_word else words.encoded
        packer = zstandard.ZstdCompressor(level=3, write_checksum=True)
        store, path = open_store(folder)
        name = f"{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.zst"
        out, entries = None, []
        for batch in batches:
            if out is None:
                out = store.open_output_stream(f"{path}/{name}", compression=None)
            first = len(entries)
            for text in batch.column("text"):
                ids = encode(text.as_py() or "") + end
                frame = packer.compress(ids)
                entries.append((len(frame), len(ids), xxhash.xxh64_intdigest(ids) & 0xFFFFFFFF))
                out.write(frame)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array([name] * batch.num_rows, pa.string()),
                    pa.array(range(first, len(entries)), pa.int64()),
                ],
                names=["doc_id", "file", "frame"],
            )
        if out is not None:
            out.write(seek_table(entries))
            out.close()

    return run


def seek_table(entries: list[tuple[int, int, int]]) -> bytes:
    table = np.array(entries, dtype=ENTRY).tobytes() + struct.pack(FOOTER, len(entries), HAS_CHECKSUMS, SEEK_TABLE_MAGIC)
    return struct.pack("<II", SKIPPABLE_MAGIC, len(table)) + table


class FrameReader:
    """Random access to the frames of one file."""

    def __init__(self, store: fs.FileSystem, path: str):
        self.file = store.open_input_file(path)
        size = self.file.size()
        frames, _, magic = struct.unpack(FOOTER, self.file.read_at(FOOTER_BYTES, size - FOOTER_BYTES))
        if magic != SEEK_TABLE_MAGIC:
            raise ValueError(f"{path} has no seek table")
        length = frames * ENTRY.itemsize
        self.entries = np.frombuffer(self.file.read_at(length, size - FOOTER_BYTES - length), dtype=ENTRY)
        self.starts = np.cumsum(self.entries["compressed"], dtype=np.int64) - self.entries["compressed"]
        self.first_ids = (np.cumsum(self.entries["content"], dtype=np.int64) - self.entries["content"]) // 4
        self.unpacker = zstandard.ZstdDecompressor()

    def read(self, frame: int) -> bytes:
        entry = self.entries[frame]
        ids = self.unpacker.decompress(self.file.read_at(int(entry["compressed"]), int(self.starts[frame])))
        if xxhash.xxh64_intdigest(ids) & 0xFFFFFFFF != entry["checksum"]:
            raise ValueError(f"frame {frame} does not match its checksum")
        return ids


def _read_frames(folder: str):
    def run(batches):
        store, path = open_store(folder)
        name, reader = None, None
        for batch in batches:
            starts, found = [], []
            for file, frame in zip(batch.column("file").to_pylist(), batch.column("frame").to_pylist()):
                if file != name:
                    name, reader = file, FrameReader(store, f"{path}/{file}")
                starts.append(int(reader.first_ids[frame]))
                found.append(reader.read(frame))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("file"), pa.array(starts, pa.int64()), pa.array(found, pa.binary())],
                names=["doc_id", "file", "start_in_file", "ids"],
            )

    return run


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_path: str, end_id: int, word_by_word: bool = True
) -> None:
    """Encode every text of ``docs`` and write the files of ``folder`` in doc_id order.

    Each document's ids are followed by ``end_id``; a null text is an empty one.
    Rows without a doc_id come first, rows that repeat one stay side by side.
    Other columns are not written. ``word_by_word`` looks known words up and must
    be off for a tokenizer whose ids depend on white space. The tokenizer file is
    read by the calling program alone.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        tokenizer_json = f.read()
    store, path = open_store(folder)
    store.create_dir(path, recursive=True)
    index = (
        docs.select(F.col("doc_id").cast("bigint"), "text")
        .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
        .mapInArrow(_write_files(tokenizer_json, end_id, folder, word_by_word), "doc_id bigint, file string, frame bigint")
    )
    index.write.parquet(f"{folder}/index")


def read_token_files(spark: SparkSession, folder: str, wanted: DataFrame | None = None) -> DataFrame:
    """``doc_id, file, start_in_file, ids`` of all documents or of ``wanted``'s doc_ids.

    ``ids`` is binary, four bytes an id. ``start_in_file`` counts the ids before
    the document in its file.
    """
    index = spark.read.schema("doc_id bigint, file string, frame bigint").parquet(f"{folder}/index")
    if wanted is not None:
        index = index.join(wanted.select("doc_id").distinct(), "doc_id", "left_semi").sortWithinPartitions("file", "frame")
    return index.mapInArrow(_read_frames(folder), "doc_id bigint, file string, start_in_file bigint, ids binary")


def token_positions(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document, read back from the files.

    ``start`` counts the ids of all documents before it over all files, whose
    names sort in doc_id order.
    """
    read = saved(
        read_token_files(spark, folder).select(
            "doc_id", "file", "start_in_file",
            F.expr("length(ids) div 4").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"),
        ),
        "token-positions",
    )
    # One row a file: small enough for a single ordered window.
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = read.groupBy("file").agg(F.sum("n_tokens").alias("n")).select(
        "file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before")
    )
    return read.join(F.broadcast(files), "file").select(
        "doc_id", (F.col("before") + F.col("start_in_file")).alias("start"), "n_tokens", "ids_crc32"
    )
