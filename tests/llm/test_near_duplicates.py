"""SimHash groups and embedding groups against brute force."""

from __future__ import annotations

import numpy as np
import pytest
import xxhash

from flicksift.llm.components import connected_components, unite
from flicksift.llm.embeddings import embedding_groups, near_pairs
from flicksift.llm.simhash import one_of_each_group, posting_groups, simhash_groups


def groups_of(ids, linked) -> dict:
    """Smallest id reachable from each id, by repeated relabelling."""
    label = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a in ids:
            for b in ids:
                if label[b] < label[a] and linked(a, b):
                    label[a] = label[b]
                    changed = True
    return label


def plain_fingerprint(text: str | None) -> int:
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        lowered = lowered.replace(c, " ")
    words = [w for w in lowered.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_match_brute_force(spark):
    rng = np.random.default_rng(5)
    vocabulary = [f"w{k}" for k in range(300)] + ["Été", "STRASSE", "naïve x"]
    texts = []
    for _ in range(30):
        words = rng.choice(vocabulary, 120).tolist()
        texts.append(" ".join(words))
        for _ in range(3):
            edited = list(words)
            edited[int(rng.integers(120))] = "changed"
            texts.append("\n".join(edited))
    texts += ["", None, " \t\n", "one", "ONE", "one two", texts[0], texts[0].upper(), "x " * 5000]
    rows = [(i * 3 + 1, t, "extra") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, fingerprint string")
    got = {r.doc_id: r for r in simhash_groups(docs).collect()}
    prints = {i: plain_fingerprint(t) for i, t, _ in rows}
    assert {i: r.fingerprint & (2**64 - 1) for i, r in got.items()} == prints
    expected = groups_of(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    assert {i: r.component_id for i, r in got.items()} == expected
    assert len(set(expected.values())) < len(rows) - 20

    kept = one_of_each_group(docs, 3, 3)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(expected.values()))


def test_simhash_odd_ids_and_empty_table(spark):
    docs = spark.createDataFrame(
        [(None, "a b c d"), (None, "a b c d"), (4, "a b c d"), (4, "a b c d"), (9, "a b c d")], "doc_id bigint, text string"
    )
    assert sorted(r.component_id or 0 for r in simhash_groups(docs).collect()) == [0, 0, 4, 4, 4]
    assert sorted(r.doc_id or 0 for r in one_of_each_group(docs).collect()) == [0, 0, 4]
    assert simhash_groups(docs.limit(0)).count() == 0


def test_repeated_id_keeps_the_text_of_its_own_group(spark):
    texts = ["one two three four five", "six seven eight nine ten"]
    rows = [(1, texts[0])] + [(k, t) for k in range(5, 25) for t in (texts[0], f"{texts[1]} {k} {k * k} {k + 7}")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(1)
    groups = {(r.doc_id, r.component_id) for r in simhash_groups(docs).collect()}
    kept = one_of_each_group(docs).collect()
    assert sorted(r.doc_id for r in kept) == sorted(d for d, c in groups if d == c)
    assert len(kept) > 10
    assert [r.doc_id for r in kept if r.text == texts[0]] == [1]


def test_large_posting_equals_direct_comparison(monkeypatch):
    rng = np.random.default_rng(1)
    values = np.unique(rng.integers(0, 1 << 24, 3000, dtype=np.uint64) << np.uint64(16))
    direct = posting_groups(values, 3)
    monkeypatch.setattr("flicksift.llm.simhash.COMPARED_DIRECTLY", 10)
    assert np.array_equal(posting_groups(values, 3), direct)


@pytest.mark.parametrize("in_one_task", [1000, 20])
def test_components_of_chain_star_and_loops(spark, monkeypatch, in_one_task):
    monkeypatch.setattr("flicksift.llm.components.LINKS_IN_ONE_TASK", in_one_task)
    chain = [(k, k + 1) for k in range(1, 40)]
    star = [(1000, k) for k in range(1001, 1200)] + [(1100, 999)]
    links = spark.createDataFrame(chain + star + [(7, 7), (8, None)], "x bigint, y bigint")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {k: 1 for k in range(1, 41)} | {k: 999 for k in range(999, 1200)}


def test_unite():
    root = np.arange(6)
    unite(root, np.array([5, 1, 3]), np.array([4, 3, 5]))
    assert root.tolist() == [0, 1, 2, 1, 1, 1]


def cosine(a, b) -> float:
    return float(np.dot(a, b) / (np.linalg.norm(a) * np.linalg.norm(b)))


def test_near_pairs_finds_all():
    rng = np.random.default_rng(2)
    x = rng.normal(size=(300, 40)) * np.linspace(3, 0.1, 40)
    x[150:] = x[:150] + rng.normal(size=(150, 40)) * 0.2
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    i, j, _ = near_pairs(x, x, 0.95)
    assert set(zip(i.tolist(), j.tolist())) == set(zip(*(k.tolist() for k in np.nonzero(x @ x.T >= 0.95))))


@pytest.mark.parametrize("tile_rows", [4096, 16])
def test_embedding_groups_match_brute_force(spark, monkeypatch, tile_rows):
    monkeypatch.setattr("flicksift.llm.embeddings.TILE_ROWS", tile_rows)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(40, 12))
    vectors = [c + rng.normal(size=12) * s for c in centres for s in (0.02, 0.1, 0.15, 0.2)]
    vectors += [vectors[0], vectors[0], vectors[0] * 7, -vectors[0]]
    rows = [(i + 10, [float(x) for x in v], 1) for i, v in enumerate(vectors)]
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [0.0] * 12, [nan] * 12, [inf] + [1.0] * 11, [None] + [1.0] * 11, [1.0, 2.0], [2.0, 4.0]]
    rows += [(1000 + i, v, 1) for i, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, n_links int")
    got = {r.vec_id: r for r in embedding_groups(table).collect()}
    good = {i: np.array(v) for i, v, _ in rows if i < 1000 or i >= 1006}

    def linked(a, b):
        return len(good[a]) == len(good[b]) and cosine(good[a], good[b]) >= 0.95

    links = {a: sum(linked(a, b) for b in good if b != a) for a in good} | {i: 0 for i in range(1000, 1006)}
    labels = groups_of(list(good), linked) | {i: i for i in range(1000, 1006)}
    assert {i: r.n_links for i, r in got.items()} == links
    assert {i: r.component_id for i, r in got.items()} == labels
    assert all(r.kept == (i == labels[i]) for i, r in got.items())
    assert embedding_groups(table.limit(0)).count() == 0
