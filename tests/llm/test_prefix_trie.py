"""The trie against one built turn by turn in plain Python."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from flicksift.llm import prefix_trie as trie

TURNS = "conv_id bigint, turn bigint, role string, text string"


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members = defaultdict(list)
    for c in sorted(conversations):
        for d in range(len(conversations[c]) + 1):
            members[tuple(conversations[c][:d])].append(c)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)

    def subtree(node):
        yield node
        for child in children[node]:
            yield from subtree(child)

    rows = set()
    for node, convs in members.items():
        below = list(subtree(node))
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        ends = ",".join(str(c) for c in convs if len(conversations[c]) == len(node))
        rows.add((
            convs[0], len(node), members[node[:-1]][0] if node else None, len(convs), len(children[node]),
            sum(not children[n] for n in below), saved, hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return rows


@pytest.mark.parametrize("turns_at_once", [1000, 2])
def test_matches_a_plain_trie(spark, monkeypatch, turns_at_once):
    monkeypatch.setattr(trie, "TURNS_AT_ONCE", turns_at_once)
    monkeypatch.setattr(trie, "IDS_AT_ONCE", 3)
    # Chat turns made up for the test.
    draw = random.Random(turns_at_once)
    said = [("user", "hé"), ("user", "more"), ("assistant", "hé"), ("", "")]
    conversations = {c: [draw.choice(said[: 1 + d % 4]) for d in range(draw.randrange(7))] for c in range(-5, 90)}
    rows = [(c, t, role, text) for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    draw.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id bigint")
    found = trie.trie_report(spark.createDataFrame(rows, TURNS).repartition(3), ids).collect()
    assert {tuple(r) for r in found} == plain_trie(conversations)
    assert len(found) == len({(r.conv_id, r.depth) for r in found})


def test_odd_rows(spark):
    # Chat turns made up for the test: null turn, role and text, a repeated row, no conversation.
    rows = [
        (1, 5, "user", "b", 0), (1, None, None, "a", 1), (2, 1, "", "a", 2), (2, 2, "user", "b", 3),
        (3, 1, None, "a", 4), (3, 1, None, "a", 5), (None, 1, "user", "a", 6), (4, 1, "user", None, 7),
    ]
    df = spark.createDataFrame(rows, TURNS + ", depth int")
    expected = {1: [("", "a"), ("user", "b")], 2: [("", "a"), ("user", "b")], 3: [("", "a")] * 2, 4: [("user", "")]}
    assert {tuple(r) for r in trie.trie_report(df).collect()} == plain_trie(expected)
    assert trie.trie_report(df.limit(0)).count() == 0
