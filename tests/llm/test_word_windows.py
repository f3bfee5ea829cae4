"""Removed word windows against a brute-force search for every window."""

from __future__ import annotations

import re

import numpy as np
import pytest

from flicksift.llm import word_windows
from flicksift.llm.word_windows import without_repeated_words


def plain_cut(docs: dict[int, bytes], length: int) -> dict[int, tuple[int, int, bytes]]:
    seen, result = set(), {}
    for doc_id in sorted(docs):
        words = re.findall(rb"[^\x20\x09-\x0D]+", docs[doc_id])
        windows = [tuple(words[p : p + length]) for p in range(len(words) - length + 1)]
        gone = [False] * len(words)
        for p, window in enumerate(windows):
            if window in seen:
                gone[p : p + length] = [True] * length
        seen.update(windows)
        result[doc_id] = len(words), sum(gone), b" ".join(w for w, g in zip(words, gone) if not g)
    return result


def result_of(df) -> dict:
    return {r.doc_id: (r.n_words, r.n_removed, bytes(r.kept)) for r in df.collect()}


# Small loads and pieces make the test's short texts cross their borders.
@pytest.mark.parametrize("length,words_at_once,bytes_at_once", [(50, 1_500_000, 1 << 20), (5, 40, 16), (1, 7, 3)])
def test_matches_brute_force(spark, monkeypatch, length, words_at_once, bytes_at_once):
    monkeypatch.setattr(word_windows, "WORDS_AT_ONCE", words_at_once)
    monkeypatch.setattr(word_windows, "BYTES_AT_ONCE", bytes_at_once)
    rng = np.random.default_rng(length)
    vocabulary = ["a", "be", "é", " ", " x", "tion.", "The", "the"]
    gaps = [" ", "\n", "\t ", "\x0b", "\x0c\r"]

    def make(n):
        return "".join(w + g for w, g in zip(rng.choice(vocabulary, n), rng.choice(gaps, n)))

    shared = [make(n) for n in (3, 20, 49, 50, 51, 120)]
    texts = [make(int(rng.integers(0, 60))) + shared[int(rng.integers(6))] + make(int(rng.integers(0, 60))) for _ in range(80)]
    docs = {int(i): t for i, t in zip(rng.permutation(200) - 50, texts + texts[:9] + [shared[5] * 3, "", " \n"])}
    df = spark.createDataFrame(list(docs.items()), "doc_id bigint, text string").repartition(5)
    assert result_of(without_repeated_words(df, length)) == plain_cut({i: t.encode() for i, t in docs.items()}, length)


def test_a_passage_that_most_documents_share_stays_in_the_first(spark):
    passage = " ".join(f"w{i}" for i in range(60))
    df = spark.range(1, 400).selectExpr("id as doc_id", f"concat('own', id, ' {passage} end', id) as text").repartition(7)
    found = result_of(without_repeated_words(df, 50))
    assert found.pop(1)[:2] == (62, 0)
    assert {(n, removed) for n, removed, _ in found.values()} == {(62, 60)}


def test_odd_rows(spark):
    text = " ".join("abcdefgh")
    rows = [(None, text, 1), (None, text, 2), (3, text, 3), (3, text, 4), (4, None, 5), (5, text, 6), (6, "x" * 3_000_000, 7)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, hash int")
    found = [(r.doc_id, r.n_words, r.n_removed) for r in without_repeated_words(df, 4).collect()]
    assert sorted(found, key=str) == sorted(
        [(None, 8, 0), (None, 8, 0), (3, 8, 0), (3, 8, 0), (4, 0, 0), (5, 8, 8), (6, 1, 0)], key=str
    )
    assert without_repeated_words(df.limit(0), 4).count() == 0
