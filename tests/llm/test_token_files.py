"""Token files: exact round trip, requested documents only, damaged files."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
import zstandard
from tokenizers import Tokenizer

from flicksift.llm.token_files import read_token_files, token_positions, write_token_files

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
TEXTS = [
    "The quick, brown fox!! isn't \"here\".", None, "", "  a\tb\r\nc  ", "ÉTÉ naïve ΣΟΦΟΣ, İstanbul; x́.", "don'. '. 's.",
    "\x1cone\x1dtwo three four", "<|endoftext|> 12,345.67 $$$ %%% a$$$b", "日本語。テスト", "word " * 3000, "a≠b", "it's.'",
]


def test_round_trip(spark, workdir):
    rows = [(20 - i, t, "x") for i, t in enumerate(TEXTS)] + [(None, "no id", "x"), (20, "again", "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, file string").repartition(5)
    folder = f"{workdir}/tokens"
    write_token_files(docs, folder, TOKENIZER, 2)
    plain = Tokenizer.from_file(TOKENIZER)
    ids = {i: np.array(plain.encode(t or "", add_special_tokens=False).ids + [2], "<u4").tobytes() for i, t, _ in rows[1:-1]}
    got = {r.doc_id: bytes(r.ids) for r in read_token_files(spark, folder).collect() if r.doc_id != 20}
    assert got == ids

    places = sorted(token_positions(spark, folder).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in places] == sorted((r[0] for r in rows), key=lambda i: (i is not None, i))
    end = 0
    for r in places:
        assert r.start == end
        end += r.n_tokens
        if r.doc_id != 20:
            assert r.ids_crc32 == zlib.crc32(ids[r.doc_id])

    wanted = spark.createDataFrame([(15,), (12,), (999,)], "doc_id bigint")
    some = {r.doc_id: bytes(r.ids) for r in read_token_files(spark, folder, wanted).collect()}
    assert some == {15: ids[15], 12: ids[12]}


def test_files_are_plain_zstandard_and_checked(spark, workdir):
    folder = f"{workdir}/tokens"
    write_token_files(spark.createDataFrame([(1, "some words")], "doc_id bigint, text string"), folder, TOKENIZER, 2)
    (name,) = [n for n in os.listdir(folder) if n.endswith(".zst")]
    data = open(f"{folder}/{name}", "rb").read()
    ids = zstandard.ZstdDecompressor().decompress(data)
    assert np.frombuffer(ids, "<u4")[-1] == 2
    with open(f"{folder}/{name}", "r+b") as f:
        f.seek(10)
        f.write(bytes([data[10] ^ 255]))
    with pytest.raises(Exception):
        read_token_files(spark, folder).collect()


def test_empty_table(spark, workdir):
    write_token_files(spark.createDataFrame([], "doc_id bigint, text string"), f"{workdir}/none", TOKENIZER, 2)
    assert token_positions(spark, f"{workdir}/none").count() == 0
