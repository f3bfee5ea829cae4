"""Rating lines, the rating file quarantine, the list store and slates."""

from __future__ import annotations

import datetime as dt
from flicksift.sources import list_store
from flicksift.sources.rating_lines import rating_line_rejects, valid_rating_events

T0 = dt.datetime(2026, 12, 1, tzinfo=dt.timezone.utc)


def _lines(spark, lines):
    return spark.createDataFrame(
        [(i, T0, None, s) for i, s in enumerate(lines)],
        "seq bigint, arrived_at timestamp, sent_at timestamp, line string",
    )


def test_rating_line_rules(spark):
    # Stream lines below, well-formed and malformed, are made up for the test.
    accepted = ["1 10 4.5", "1 10 4.5  ", "1 10 4.5\t", "1 10 4.5 \r", "1 10 9.0", "1 10 1e1", "+1 -10 -2"]
    arity = ["", "1 10", "1 10 4 5", "Q 1", "1  10 4", " 1 10 4", "1\t10\t4"]
    typed = ["a 10 4", "1.5 10 4", "1 10 NaN", "1 10 Infinity", "1 10 4,5", "1 10 undefined",
             "99999999999999999999 1 1", "1 10 1e400"]
    df = _lines(spark, accepted + arity + typed)
    valid = {r["seq"]: r for r in valid_rating_events(df).collect()}
    assert sorted(valid) == list(range(len(accepted)))
    assert valid[5]["rating"] == 10.0 and valid[6]["user_id"] == 1 and valid[6]["item_id"] == -10
    reasons = {r["line"]: r["reason"] for r in rating_line_rejects(df).collect()}
    assert all(reasons[s] == "arity" for s in arity)
    assert all(reasons[s] == "type" for s in typed)


def test_list_import_export_roundtrip(spark):
    # Store rows, including the broken entries and the session key, are made up for the test.
    store = spark.createDataFrame(
        [
            ("1", "30,4.075|20,2.3625|20,1.0E-4|"),
            ("1_offline", "30|20|NaN|30"),
            ("2", ""),
            ("3", "5,NaN|6|x,1.0|7,2.5"),
            ("session:abc", "ff"),
        ],
        "key string, value string",
    )
    rows = list_store.list_import(store)
    got = {(r["user_id"], r["tier"], r["rank"]): (r["item_id"], r["score"]) for r in rows.collect()}
    assert got[(1, "nearline", 3)] == (20, 1e-4)
    assert got[(1, "offline", 3)] == (30, None)
    assert got[(3, "nearline", 1)] == (7, 2.5)
    assert not any(k[0] == 2 for k in got)
    rejects = {(r["key"], r["position"]): r["entry"] for r in list_store.list_store_rejects(store).collect()}
    assert rejects == {("1", 4): "", ("1_offline", 3): "NaN", ("3", 1): "5,NaN", ("3", 2): "6", ("3", 3): "x,1.0"}
    packed = list_store.list_export(rows)
    again = list_store.list_import(packed.select("key", "value"))
    assert sorted(again.collect()) == sorted(rows.collect())
    offline = {r["key"]: r["value"] for r in packed.collect()}["1_offline"]
    assert offline == "30|20|30"
