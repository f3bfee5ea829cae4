"""Token groups and link counts against whole-text encoding and plain loops."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import pytest

from flicksift.llm import token_alignment
from flicksift.llm.token_alignment import align_tokens, byte_level_letters, cuts, with_link_counts

PATHS = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
TEXTS = [
    "The quick brown fox, isn't it?", "The quick brown fox, isn't it?", "", None, " ", "\n\n a  b \n  c\t d   ", "Łódź und Grüße  ",
    "日本語のテキスト 한국어 🙂🙂 x", "=" * 300 + " " * 70 + "-" * 33, "a <|endoftext|> b </s> <unk>", "low▁line", "ﬁ ① x ​",
    "x\u0000y \x1c z \x85", "tion ing " * 400 + "don't", "\r\n1234567 89", "é é",
]


def test_cuts():
    draw = random.Random(1)
    for _ in range(300):
        n = draw.randrange(1, 60)
        a, b = (sorted({n, *draw.sample(range(1, n + 1), draw.randrange(n))} | set(range(1, n // 2))) for _ in "ab")
        common = sorted(set(a) & set(b))
        assert cuts(a, b) == ([a.index(c) + 1 for c in common], [b.index(c) + 1 for c in common])


def plain_groups(text: str | None) -> list[tuple[list[int], list[int]]]:
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a, b = Tokenizer.from_file(PATHS[0]), SentencePieceProcessor(model_file=PATHS[1])
    a.encode_special_tokens = True
    letters = byte_level_letters()
    ids_a, ids_b = a.encode(f" {text or ''}", add_special_tokens=False).ids, b.encode(text or "")
    parts_a = [bytes(letters[c] for c in a.id_to_token(i)) for i in ids_a]
    parts_b = [
        bytes([int(b.id_to_piece(i)[1:-1], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids_b
    ]
    if not text or not b"".join(parts_a) == b"".join(parts_b) == f" {text}".encode():
        return []
    owner_a, owner_b = ({sum(map(len, parts[: k + 1])): k + 1 for k in range(len(parts))} for parts in (parts_a, parts_b))
    groups, i, j = [], 0, 0
    for end in sorted(owner_a.keys() & owner_b.keys()):
        groups.append((ids_a[i : owner_a[end]], ids_b[j : owner_b[end]]))
        i, j = owner_a[end], owner_b[end]
    return groups


@pytest.mark.parametrize("frequent,chars", [(100_000, 1 << 20), (20, 5)])
def test_matches_plain_alignment(spark, monkeypatch, frequent, chars):
    monkeypatch.setattr(token_alignment, "FREQUENT_PAIRS", frequent)
    monkeypatch.setattr(token_alignment, "CHARS_AT_ONCE", chars)
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id bigint, text string").selectExpr("*", "text as row")
    found = {r.doc_id: r for r in with_link_counts(align_tokens(docs.repartition(3), *PATHS)).collect()}
    assert len(found) == len(TEXTS)
    groups = [plain_groups(text) for text in TEXTS]
    links = [Counter((x, y) for a, b in g for x in a for y in b) for g in groups]
    counts = Counter(pair for held in links for pair in held)
    highest = defaultdict(int)
    for (x, _), n in counts.items():
        highest[x] = max(highest[x], n)
    for doc_id, (group, held) in enumerate(zip(groups, links)):
        row = found[doc_id]
        assert row.groups == ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in group), TEXTS[doc_id]
        assert (row.n_a, row.n_b, row.n_groups) == (sum(len(a) for a, _ in group), sum(len(b) for _, b in group), len(group))
        assert row.n_links == sum(held.values())
        assert row.n_best == sum(n for pair, n in held.items() if counts[pair] == highest[pair[0]])
        assert row.count_sum == sum(n * counts[pair] for pair, n in held.items())


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert with_link_counts(align_tokens(docs, *PATHS)).count() == 0


def test_closing_marks(spark):
    """Words with marks after them, looked up apart from each other, and marks that stand alone."""
    texts = ["ends. ends, ends ends?! , ... x..... é; 5. don't. Word", "new.\nLine end.", "²,", "end ."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    for row in align_tokens(docs.coalesce(1), *PATHS).collect():
        groups = plain_groups(texts[row.doc_id])
        assert row.groups == ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)
        assert row.n_groups == len(groups)
