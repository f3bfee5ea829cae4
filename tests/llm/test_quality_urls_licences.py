"""Quality scores on held-out texts, URL rules and licences against plain Python."""

from __future__ import annotations

import numpy as np

from flicksift.llm.decontamination import align, benchmark_passages, without_benchmark_items
from flicksift.llm.licences import scan_licences
from flicksift.llm.quality import good_documents, quality_scores, train_quality
from flicksift.llm.url_rules import judge_urls


def prose(rng, words: int) -> str:
    return " ".join("".join(rng.choice(list("aeioulnrst"), rng.integers(2, 9))) for _ in range(words)).capitalize() + "."


def test_quality_on_held_out_texts(spark):
    rng = np.random.default_rng(4)
    rows = []
    for i in range(600):
        text = prose(rng, int(rng.integers(20, 200)))
        kind = i % 6
        if kind == 1:
            text = " | ".join(text.split())
        elif kind == 2:
            text = text.upper().replace(" ", "!! ")
        elif kind == 3:
            text = " ".join(text.split()[:2] * 60)
        rows.append((i, text, int(kind not in (1, 2, 3)), "x"))
    docs = spark.createDataFrame([(i, t, x) for i, t, _, x in rows], "doc_id bigint, text string, score string")
    labels = spark.createDataFrame([(i, q) for i, _, q, _ in rows if i < 400] + [(5000, 1), (1, None)], "doc_id bigint, quality int")
    model = train_quality(docs, labels)
    scores = {r.doc_id: r.score for r in quality_scores(docs, model).collect()}
    right = [(scores[i] >= 0.7) == bool(q) for i, _, q, _ in rows if i >= 400]
    assert sum(right) / len(right) > 0.97
    kept = good_documents(docs, model)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, s in scores.items() if s >= 0.7}
    odd = spark.createDataFrame([(None, None), (1, ""), (1, ""), (2, "\n" * 9), (3, "word " * 100000)], "doc_id bigint, text string")
    assert all(0 <= r.score <= 1 for r in quality_scores(odd, model).collect())
    assert quality_scores(odd.limit(0), model).count() == 0


def test_quality_without_labels_of_both_kinds(spark):
    docs = spark.createDataFrame([(1, "Some text."), (2, None)], "doc_id bigint, text string")
    for known, score in (([], 1), ([(1, 1)], 1), ([(1, 0)], 0)):
        labels = spark.createDataFrame(known, "doc_id bigint, quality int")
        model = train_quality(docs, labels)
        assert [round(r.score, 6) for r in quality_scores(docs, model).collect()] == [score, score]
        assert good_documents(docs, model).count() == 2 * score
        assert quality_scores(docs.limit(0), train_quality(docs.limit(0), labels)).count() == 0


def plain_judgement(url, rules):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    ends = [rest.index(c) for c in "/?#" if c in rest]
    host = rest[: min(ends, default=len(rest))]
    path = rest[len(host) :].split("?")[0].split("#")[0]
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fits = []
    for rule, verdict in rules:
        name, slash, begin = rule.partition("/")
        if (host == name or host.endswith("." + name)) and path.startswith(slash + begin):
            fits.append((len(rule), len(name), rule, verdict))
    return (host, path, *(max(fits)[2:] if fits else (None, "allow")))


def test_url_rules_match_plain_python(spark):
    rules = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block"), ("org", "block"), ("a.net/x", "allow")]
    rules += [(f"site{k}.io/p{k}", "block") for k in range(500)]
    hosts = ["example.com", "WWW.Example.com", "m.www.example.com", "notexample.com", "b.net", "a.net", "x.org", "org", "site7.io", "a.site77.io", "", "net", "É.net"]
    tails = ["", "/", "/en", "/en/", "/en/1?x=/es/", "/es/a#b", "?q=/en/", "#/es/", "/x", "/xy", "/p7", "/p77/q", "/p8", "\n/en/"]
    urls = [f"http://{h}{t}" for h in hosts for t in tails]
    urls += [None, "", "example.com/en/", "://", "a://b://c.org/", urls[3], urls[3], "https://m.example.com/en/" + "a" * 20000]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id bigint, url string, rule string")
    listed = spark.createDataFrame([*rules, rules[0], (None, "block")], "rule string, verdict string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, listed).collect()}
    assert got == {i: plain_judgement(u, rules) for i, u in enumerate(urls)}
    assert judge_urls(pages.limit(0), listed).count() == 0
    assert {r.verdict for r in judge_urls(pages, listed.limit(0)).collect()} == {"allow"}


def test_licences_and_inheritance(spark):
    apache = "Licensed under the Apache License, Version 2.0"
    templates = [("Apache-2.0", apache), ("MIT", "Released under the MIT License"), ("GPL-3.0", "GNU General Public License version 3")]
    files = [
        ("a/LICENSE", apache + "."), ("a/x.py", "code\nmore code"), ("a/b/y.py", "# Released under the MIT License.\ncode"),
        ("a/b/z.py", "code " * 5000), ("a/b/c/COPYING.txt", "GNU General Public\nLicense, version 3"), ("a/b/c/d/w.py", None),
        ("top.py", ""), ("ab/x.py", "the License of the version"), (None, "released under the mit license"), (None, None), ("a/x.py", "code\nmore code"),
    ]
    table = spark.createDataFrame([(p, t, 1) for p, t in files], "path string, text string, license int")
    got = sorted(((r.path, r.license, r.declared_in) for r in scan_licences(table, spark.createDataFrame(templates, "license string, text string")).collect()), key=str)
    assert got == sorted([
        ("a/LICENSE", "Apache-2.0", "a/LICENSE"), ("a/x.py", "Apache-2.0", "a"), ("a/x.py", "Apache-2.0", "a"), ("a/b/y.py", "MIT", "a/b/y.py"),
        ("a/b/z.py", "Apache-2.0", "a"), ("a/b/c/COPYING.txt", "GPL-3.0", "a/b/c/COPYING.txt"), ("a/b/c/d/w.py", "GPL-3.0", "a/b/c"),
        ("top.py", None, None), ("ab/x.py", None, None), (None, "MIT", None), (None, None, None),
    ], key=str)


def test_benchmark_copies_are_found_and_clean_text_is_not(spark):
    rng = np.random.default_rng(6)
    items = [(k, prose(rng, n)) for k, n in enumerate([15, 20, 37, 59, 120, 3, 0])] + [(50, None)]
    docs, expected = [], set()
    for k, text in items[:6]:
        words = (text or "").split()
        for edits in (0, len(words) // 10):
            copy = list(words)
            for at in rng.choice(len(words), edits, replace=False):
                copy[at] = "altered"
            doc_id = len(docs)
            docs.append((doc_id, prose(rng, 300) + " " + " ".join(copy).upper() + "\n" + prose(rng, 50), "x"))
            expected.add((doc_id, k))
        docs.append((len(docs), prose(rng, 400), "x"))
        docs.append((len(docs), prose(rng, 99) + " ".join(words[: len(words) // 2]), "x"))
    docs += [(900, None, "x"), (901, "", "x"), (902, items[2][1] + " " + items[2][1], "x"), (None, items[2][1], "x")]
    table = spark.createDataFrame(docs, "doc_id bigint, text string, item_id string")
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    got = benchmark_passages(table, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in got} == expected | {(902, 2), (None, 2)}
    assert sorted((r.first_word, r.end_word) for r in got if r.doc_id == 902) == [(0, 37), (37, 74)]
    clean = without_benchmark_items(table, benchmark)
    assert clean.columns == table.columns
    assert {r.doc_id for r in clean.collect()} == {d for d, _, _ in docs} - {r.doc_id for r in got}
    assert benchmark_passages(table, benchmark.limit(0)).count() == benchmark_passages(table.limit(0), benchmark).count() == 0


def test_copies_with_a_fifth_of_the_words_changed_are_found(spark):
    rng = np.random.default_rng(8)
    items = [(k, " ".join(f"w{n}" for n in rng.integers(0, 4000, 5 + k))) for k in range(60)]
    docs = []
    for k, text in items:
        words = text.split()
        edits = len(words) // 5
        evenly = [(n + 1) * (len(words) + 1) // (edits + 1) - 1 for n in range(edits)]
        for places in (evenly, *(rng.choice(len(words), edits, replace=False) for _ in range(5))):
            copy = list(words)
            for at in places:
                copy[at] = "altered"
            docs.append((len(docs), prose(rng, 40) + " " + " ".join(copy) + " " + prose(rng, 40)))
    table = spark.createDataFrame(docs, "doc_id bigint, text string")
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    found = {(r.doc_id, r.item_id) for r in benchmark_passages(table, benchmark).collect()}
    assert found == {(d, d // 6) for d, _ in docs}
    assert without_benchmark_items(table, benchmark).count() == 0


def test_alignment_spans_gaps():
    assert align(np.array([1, 2, 3, 4, 5, 6, 7]), np.array([0, 1, 2, 3, 9, 4, 5, 6, 7, 0])) == (7, 1, 9)
