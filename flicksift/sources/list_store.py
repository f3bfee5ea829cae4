"""The key/value store of published lists, as a table of ``key, value`` rows.

* Key ``<user>`` holds the nearline list, ``item,score|item,score|...``.
* Key ``<user>_offline`` holds the offline list, ``item|item|...``.
* Other keys (sessions and the like) are not lists and are ignored.

Unpacking is done with array functions inside each row (``filter`` and
``posexplode``), so reading the store needs no shuffle. Entries that do not
decode are dropped on import and listed by :func:`list_store_rejects`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NEARLINE_KEY = r"^[0-9]+\z"
OFFLINE_KEY = r"^[0-9]+_offline\z"
OFFLINE_SUFFIX = "_offline"
NEARLINE_ENTRY = r"^[0-9]+,[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?\z"
OFFLINE_ENTRY = r"^[0-9]+\z"


def _list_rows(store: DataFrame) -> DataFrame:
    is_offline = F.col("key").rlike(OFFLINE_KEY)
    return store.where(F.col("key").rlike(NEARLINE_KEY) | is_offline).select(
        "key",
        "value",
        F.when(is_offline, F.lit("offline")).otherwise(F.lit("nearline")).alias("tier"),
        F.regexp_extract("key", r"^([0-9]+)", 1).try_cast("bigint").alias("user_id"),
    )


def _pieces(value: Column) -> Column:
    """The value split on ``|``, empty pieces kept; an empty value has none."""
    return F.when(value == "", F.array().cast("array<string>")).otherwise(
        F.split(value, r"\|", -1)
    )


def _entry_ok(tier: Column):
    def ok(piece: Column) -> Column:
        score = F.substring_index(piece, ",", -1).try_cast("double")
        nearline_ok = piece.rlike(NEARLINE_ENTRY) & ~F.isnan(score) & (F.abs(score) != float("inf"))
        return F.when(tier == "offline", piece.rlike(OFFLINE_ENTRY)).otherwise(
            F.coalesce(nearline_ok, F.lit(False))
        )

    return ok


def list_import(store: DataFrame) -> DataFrame:
    """``user_id, tier, rank, item_id, score`` for every decodable list entry.

    ``rank`` numbers the kept entries in stored order; offline rows have a
    null score. A repeated item is kept at each of its positions.
    """
    rows = _list_rows(store)
    kept = F.filter(_pieces(F.col("value")), _entry_ok(F.col("tier")))
    exploded = rows.select("user_id", "tier", F.posexplode(kept).alias("_pos", "_entry"))
    item = F.substring_index("_entry", ",", 1).try_cast("bigint")
    score = F.when(
        F.col("tier") == "nearline", F.substring_index("_entry", ",", -1).try_cast("double")
    )
    return exploded.select(
        "user_id", "tier", (F.col("_pos") + 1).cast("int").alias("rank"),
        item.alias("item_id"), score.alias("score"),
    )


def list_store_rejects(store: DataFrame) -> DataFrame:
    """``key, position, entry`` for each stored piece that does not decode."""
    rows = _list_rows(store)
    exploded = rows.select("key", "tier", F.posexplode(_pieces(F.col("value"))).alias("_pos", "entry"))
    ok = _entry_ok(F.col("tier"))(F.col("entry"))
    return exploded.where(~ok).select(
        "key", (F.col("_pos") + 1).cast("int").alias("position"), "entry"
    )


def store_key(user_id: Column, tier: Column) -> Column:
    return F.concat(
        user_id.cast("string"), F.when(tier == "offline", F.lit(OFFLINE_SUFFIX)).otherwise(F.lit(""))
    )


def list_export(lists: DataFrame) -> DataFrame:
    """Pack ``user_id, tier, rank, item_id, score`` rows into ``key, value, n_entries``.

    Offline entries are the item id; nearline entries are ``item,score`` with
    the score printed so that it reads back as the same double.
    """
    entry = F.when(F.col("tier") == "offline", F.col("item_id").cast("string")).otherwise(
        F.concat_ws(",", F.col("item_id").cast("string"), F.col("score").cast("string"))
    )
    packed = lists.groupBy("user_id", "tier").agg(
        F.array_sort(F.collect_list(F.struct(F.col("rank"), entry.alias("e")))).alias("_l")
    )
    return packed.select(
        store_key(F.col("user_id"), F.col("tier")).alias("key"),
        F.array_join(F.transform("_l", lambda x: x["e"]), "|").alias("value"),
        F.size("_l").cast("int").alias("n_entries"),
    )


def pack_offline(ranked: DataFrame) -> DataFrame:
    """``key, value`` offline rows from ``user_id, rank, item_id`` top-N rows."""
    return list_export(ranked.withColumn("tier", F.lit("offline")).withColumn("score", F.lit(None).cast("double"))).select(
        "key", "value"
    )


def pack_offline_lists(lists: DataFrame) -> DataFrame:
    """``key, value`` offline rows from whole lists ``user_id, best array<struct<id, ...>>``; empty ones have none."""
    return lists.where(F.size("best") > 0).select(
        store_key(F.col("user_id"), F.lit("offline")).alias("key"),
        F.array_join(F.transform("best", lambda e: e["id"].cast("string")), "|").alias("value"),
    )


def upsert(store: DataFrame, updates: DataFrame) -> DataFrame:
    """The store with each updated key's value replaced whole; other keys untouched."""
    upd = updates.select("key", "value")
    return store.select("key", "value").join(upd.select("key"), "key", "left_anti").unionByName(upd)


def write_bulk_load(kv: DataFrame, path: str) -> None:
    """Write ``key, value`` rows as a bulk-load file set for the store."""
    kv.select("key", "value").write.mode("errorifexists").parquet(path)
