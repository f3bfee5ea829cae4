"""Licence of every file, from its own text or the nearest directory above it.

Every line of a file, and the whole text of a licence file, is compared with the
licence templates by the cosine of sparse TF-IDF vectors. Only terms that a
template has are counted over the corpus; any other word weighs as one that no
document has. A text can only reach the threshold if it shares one of the
template's key terms, the heaviest ones without which the rest is too light, so
only lines with such a term are scored.

A file that declares nothing takes the licence of the nearest directory at or
above its own that holds a licence file, found by joining the ancestors of each
directory with the directories that have one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flicksift.llm.storage import saved

# Usual wording of licence statements in file headers and footers.
STATEMENTS = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("MIT", "Released under the MIT License"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
]
LICENCE_FILE = r"(?i)^(licen[cs]e|copying|unlicense)([._-].*)?$"


def _terms(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda t: t != "")


def _weight(times: Column, idf: Column) -> Column:
    return (1 + F.log(times)) * idf


def _counted(units: DataFrame, *keys: str) -> DataFrame:
    return units.select(*keys, F.explode(_terms(F.col("text"))).alias("term")).groupBy(*keys, "term").agg(
        F.count("*").alias("times")
    )


def scan_licences(files: DataFrame, templates: DataFrame | None = None, least: float = 0.8) -> DataFrame:
    """``path, license, similarity, declared_in`` for every row of ``files`` (``path, text``).

    ``templates`` has ``license, text``, one or more texts a licence; by default
    the usual statements above.
    ``declared_in`` is the file's own path or the directory whose licence file
    decides. Of several licences the most similar counts, then the first by
    name. Files without a licence have nulls, and so have those with a null path
    and no licence of their own. Repeated rows are repeated in the result; other
    columns are not read.
    """
    if templates is None:
        templates = files.sparkSession.createDataFrame(STATEMENTS, "license string, text string")
    name = F.regexp_extract("path", r"([^/]*)$", 1)
    known = files.select(F.col("path").cast("string"), F.col("text").cast("string")).select(
        F.xxhash64("path", "text").alias("file"), "path", "text",
        F.regexp_replace("path", r"/?[^/]*$", "").alias("dir"),
        F.coalesce(name.rlike(LICENCE_FILE), F.lit(False)).alias("is_licence"),
    )
    template_terms = saved(
        _counted(templates.where("license is not null").select("license", "text", F.xxhash64("license", "text").alias("template")).distinct(), "template", "license"),
        "template-terms",
    )
    vocabulary = template_terms.select("term").distinct()
    n_files = known.count()
    unseen = F.log(F.lit(n_files + 1.0)) + 1
    counts = (
        known.select(F.explode(F.array_distinct(_terms(F.col("text")))).alias("term"))
        .join(F.broadcast(vocabulary), "term").groupBy("term").agg(F.count("*").alias("files"))
    )
    idf = saved(
        vocabulary.join(counts, "term", "left")
        .select("term", (unseen - F.log(1 + F.coalesce("files", F.lit(0)))).alias("idf")),
        "term-weights",
    )
    weighed = template_terms.join(idf, "term").withColumn("weight", _weight(F.col("times"), F.col("idf")))
    lighter = Window.partitionBy("template").orderBy("weight", "term").rowsBetween(Window.unboundedPreceding, 0)
    weighed = saved(
        weighed.withColumn("norm", F.sqrt(F.sum(F.col("weight") ** 2).over(Window.partitionBy("template"))))
        .withColumn("is_key", F.sqrt(F.sum(F.col("weight") ** 2).over(lighter)) >= F.col("norm") * least * (1 - 1e-9)),
        "template-weights",
    )
    keys = weighed.where("is_key").select("term").distinct()
    units = known.select("file", F.explode(F.split("text", "\n")).alias("text")).unionByName(
        known.where("is_licence and text is not null").select("file", "text")
    )
    candidates = saved(
        units.select("file", "text", F.explode(F.array_distinct(_terms(F.col("text")))).alias("term"))
        .join(F.broadcast(keys), "term").select("file", "text").distinct()
        .withColumn("unit", F.xxhash64("text")),
        "licence-lines",
    )
    # The same line in many files is scored once.
    terms = (
        _counted(candidates.select("unit", "text").distinct(), "unit").join(idf, "term", "left")
        .withColumn("own_weight", _weight(F.col("times"), F.coalesce("idf", unseen))).drop("times", "idf")
    )
    terms = saved(terms, "line-weights")
    norms = terms.groupBy("unit").agg(F.sqrt(F.sum(F.col("own_weight") ** 2)).alias("own_norm"))
    similar = (
        terms.join(F.broadcast(weighed.select("term", "template", "license", "weight", "norm")), "term")
        .groupBy("unit", "template", "license", "norm").agg(F.sum(F.col("own_weight") * F.col("weight")).alias("dot"))
        .join(norms, "unit")
        .withColumn("similarity", F.least(F.col("dot") / (F.col("norm") * F.col("own_norm")), F.lit(1.0)))
        .where(F.col("similarity") >= least)
    )
    best = F.min(F.struct((-F.col("similarity")).alias("distance"), F.col("license")))
    by_line = saved(similar.groupBy("unit").agg(best.alias("best")), "licence-of-lines")
    own = saved(
        candidates.join(by_line, "unit").groupBy("file").agg(F.min("best").alias("own")), "licence-of-files"
    )
    held = (
        known.where("is_licence").join(own, "file").groupBy("dir").agg(F.min("own").alias("held"))
        .withColumnRenamed("dir", "above")
    )
    parts = F.split("dir", "/")
    above = F.transform(
        F.sequence(F.lit(0), F.when(F.col("dir") == "", 0).otherwise(F.size(parts))),
        lambda n: F.struct(n.alias("depth"), F.array_join(F.slice(parts, F.lit(1), n), "/").alias("above")),
    )
    inherited = saved(
        known.select("dir").where("dir is not null").distinct()
        .select("dir", F.explode(above).alias("a")).select("dir", "a.depth", "a.above").distinct()
        .join(held, "above").groupBy("dir").agg(F.max_by(F.struct("above", "held"), "depth").alias("nearest")),
        "licence-of-directories",
    )
    return (
        known.select("file", "path", "dir").join(own, "file", "left").join(inherited, "dir", "left")
        .select(
            "path",
            F.coalesce("own.license", "nearest.held.license").alias("license"),
            (-F.coalesce("own.distance", "nearest.held.distance")).alias("similarity"),
            F.when(F.col("own").isNotNull(), F.col("path")).otherwise(F.col("nearest.above")).alias("declared_in"),
        )
    )
