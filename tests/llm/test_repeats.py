"""Removed passages against a brute-force search for every string."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from flicksift.llm.repeats import Suffixes, _anchors, without_repeats


def plain_cut(docs: dict[int, bytes], length: int) -> dict[int, tuple[int, int, bytes]]:
    seen, result = set(), {}
    for doc_id in sorted(docs):
        text = docs[doc_id]
        strings = [text[p : p + length] for p in range(len(text) - length + 1)]
        gone = np.zeros(len(text), dtype=bool)
        for p, s in enumerate(strings):
            if s in seen:
                gone[p : p + length] = True
        seen.update(strings)
        spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
        result[doc_id] = int(gone.sum()), spans, bytes(b for b, g in zip(text, gone) if not g)
    return result


@pytest.mark.parametrize("length,rows_per_group", [(50, 500_000), (50, 200), (7, 500)])
def test_matches_brute_force(spark, monkeypatch, length, rows_per_group):
    monkeypatch.setattr("flicksift.llm.repeats.ROWS_PER_GROUP", rows_per_group)
    rng = np.random.default_rng(length)
    parts = ["the ", "of ", "and ", "tion", "er", "é", "in", "\n", ". ", "re"]

    def make(n):
        return "".join(rng.choice(parts, n))

    lines = [make(n) for n in (12, 18, 20, 25, 40, 90)]
    texts = [make(int(rng.integers(0, 150))) for _ in range(60)]
    for k in range(120):
        body = texts[int(rng.integers(60))]
        at = int(rng.integers(0, len(body) + 1))
        texts.append(body[:at] + rng.choice(["", "X", lines[k % 6]]) + body[at + int(rng.integers(0, 3)) :])
        texts.append(make(9) + lines[k % 6] + make(int(rng.integers(0, 30))) + lines[(k + 1) % 6])
    texts += ["", "word " * 400, "word " * 30 + "end", "a" * 300, "a" * 49, "a" * 50, "a" * 51, texts[70], texts[70]]
    ids = rng.permutation(len(texts)).tolist()
    docs = {i: t.encode() for i, t in zip(ids, texts)}
    rows = [(i, t, "x") for i, t in zip(ids, texts)]
    table = spark.createDataFrame(rows + [(None, texts[70], "x"), (10_000, None, "x")], "doc_id bigint, text string, shared string")
    got = {r.doc_id: (r.n_removed, r.n_spans, bytes(r.kept)) for r in without_repeats(table, length).collect()}
    assert got.pop(None) == (0, 0, texts[70].encode())
    assert got.pop(10_000) == (0, 0, b"")
    assert got == plain_cut(docs, length)


def test_empty_table(spark):
    assert without_repeats(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


def test_different_surroundings_of_a_common_passage_stay_apart():
    rng = np.random.default_rng(4)
    sample = rng.bytes(20_000)
    trial = Suffixes(sample, 50)
    at = int(trial.grams.argmin())
    common = np.frombuffer(sample[at : at + trial.q], np.uint8)
    numbers = []
    for _ in range(20):
        texts = rng.integers(0, 256, (15_000, 100), dtype=np.uint8)
        texts[:, 40 : 40 + trial.q] = common
        suffixes = Suffixes(texts.tobytes(), 50)
        chosen = suffixes.anchors % 100 == 40
        numbers.append(np.stack([suffixes.shared[chosen], suffixes.around[chosen]], axis=1))
    numbers = np.concatenate(numbers)
    assert len(numbers) > 290_000
    assert len(np.unique(numbers, axis=0)) == len(numbers)


def test_what_most_documents_hold_does_not_fill_one_group():
    rng = np.random.default_rng(9)
    common = rng.bytes(400)
    texts = [rng.bytes(60) + common + rng.bytes(60) for _ in range(900)] + [b"-" * 100_000]
    docs = pa.record_batch({"doc_id": list(range(len(texts))), "text": pa.array(texts, pa.binary())})
    (packed,) = _anchors(50, 100)([docs])
    sizes = np.zeros(100)
    for part, ids in zip(packed.column("part").to_pylist(), packed.column("doc_ids").to_pylist()):
        sizes[part] += len(ids) // 8
    assert sizes.max() < 2 * sizes.mean()
