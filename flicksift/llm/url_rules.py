"""Allowing or blocking URLs by a list of host and path rules.

A URL can only fit rules made of one of its host's suffixes and the beginning of
its path. Each such key is looked up in a blocked Bloom filter of the listed
rules: one hash picks a 64-bit block, others pick the bits that must be set
there. Keys that pass are joined with the exact rules, which removes the false
positives. The filter's size is bounded; a list too long for it lets more keys
through to the exact join and changes no result.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flicksift.llm.storage import saved

MOST_BLOCKS = 1 << 16
BLOCK_BITS = 64
RULES_PER_BLOCK = 4


def url_host(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(_after_scheme(url), r"^([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def _block(key: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks))


def _bits(key: Column) -> Column:
    """Four bits of a block, from a second hash of the key."""
    second = F.xxhash64(key, F.lit("bits"))
    mask = F.lit(0).cast("bigint")
    for k in range(4):
        bit = F.shiftrightunsigned(second, 6 * k).bitwiseAND(F.lit(BLOCK_BITS - 1)).cast("int")
        mask = mask.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("bigint"), bit))
    return mask


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` for each row's ``url``.

    ``rules`` has ``rule`` (a host, or a domain for all its hosts, then a path
    beginning such as ``/`` or ``/en/``) and ``verdict``. The longest fitting
    rule decides; of equally long ones that with the longer host, and of
    contradicting entries of one rule the alphabetically last verdict. Null
    rules are ignored. A URL that fits none, null and malformed ones included,
    gets ``otherwise`` and a null rule. Input columns with the added names are
    replaced.
    """
    listed = saved(
        rules.where("rule is not null").groupBy("rule").agg(F.max("verdict").alias("verdict"))
        .withColumn("path_length", F.length("rule") - F.length(F.substring_index("rule", "/", 1))),
        "url-rules",
    )
    # Path beginnings are only tried at lengths that some rule has.
    lengths = sorted(r[0] for r in listed.select("path_length").distinct().collect())
    blocks = min(MOST_BLOCKS, max(1, listed.count() // RULES_PER_BLOCK))
    bloom = listed.groupBy(_block(F.col("rule"), blocks).alias("block")).agg(F.bit_or(_bits(F.col("rule"))).alias("set"))

    rest = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    labels = F.split("host", r"\.")
    suffixes = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), ".")
    )
    beginnings = F.array_compact(F.array(*[
        F.when(F.length("path") >= n, F.substring("path", 1, n)) for n in lengths
    ])) if lengths else F.array().cast("array<string>")
    keys = (
        pages.select("url").where("url is not null").distinct()
        .select("url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
        .select("url", F.explode(suffixes).alias("suffix"), beginnings.alias("beginnings"))
        .select("url", F.length("suffix").alias("host_length"), F.explode(
            F.transform("beginnings", lambda b: F.concat("suffix", b))
        ).alias("rule"))
    )
    possible = (
        keys.withColumn("block", _block(F.col("rule"), blocks)).join(F.broadcast(bloom), "block")
        .where(F.col("set").bitwiseAND(_bits(F.col("rule"))) == _bits(F.col("rule")))
    )
    best = F.max(F.struct(F.length("rule"), F.col("host_length"), F.col("rule"), F.col("verdict")))
    judged = saved(
        possible.join(listed, "rule").groupBy("url").agg(best.alias("best"))
        .select(F.col("url").alias("judged_url"), F.col("best.rule").alias("found_rule"), F.col("best.verdict").alias("found_verdict")),
        "judged-urls",
    )
    url = F.col("page.url")
    return (
        pages.select(F.struct(*pages.columns).alias("page"))
        .join(judged, url == F.col("judged_url"), "left")
        .select(
            *[F.col("page")[c].alias(c) for c in rest],
            F.coalesce(url_host(url), F.lit("")).alias("host"), F.coalesce(url_path(url), F.lit("")).alias("path"),
            F.col("found_rule").alias("rule"), F.coalesce("found_verdict", F.lit(otherwise)).alias("verdict"),
        )
    )
