"""Nearline re-scoring: what a user should see next, given what they just rated.

For an event ``(u, m, r)`` with history ``H`` (the user's previous valid
events, at most ``max_history`` of them, plus the event itself):

* candidates are ``m``'s neighbours in the top-k index, minus items in ``H``;
* evidence for candidate ``c`` is ``sim(h -> c) * rate`` for every history
  entry ``(h, rate)`` whose index list holds ``c`` with ``sim > min_sim`` (0.7);
* ``score(c) = mean(evidence) + log2(max(up, 1)) - log2(max(down, 1))``, where
  ``up`` counts evidence with ``rate >= like_at`` (3.0) and ``down`` the rest.

Most evidence is what the rated item itself says about its neighbours. It is built
where the item's list is, from one row for each event, and everything that is
counted or ranked per event stays there. Other history items say something about
few of these neighbours; :mod:`flicksift.operators.shared_neighbors` finds them.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flicksift.operators.sequence import ordinal_within_key
from flicksift.operators.shared_neighbors import shared_neighbors
from flicksift.session import BROADCAST_BYTES, materialize, measured_bytes, sized_broadcast
from flicksift.sources.rating_lines import EVENT_ORDER

MAX_HISTORY = 100
EVIDENCE_MIN_SIM = 0.7
LIKE_AT = 3.0
SCORE_DIGITS = 6
# Events of one item whose candidates or evidence one task builds.
EVENTS_AT_ONCE = 10_000
# What places an event's evidence: with these, it is grouped without being shuffled.
EVENT_KEYS = ("rated_id", "part", "seq", "user_id")


def order_events(events: DataFrame) -> DataFrame:
    """Add ``idx``: the event's position among its user's events, from 1.

    The result is written to the shared checkpoint folder: every later step
    reads it, and recomputing it would repeat the range sampling and shuffles.
    """
    return materialize(ordinal_within_key(events, "user_id", list(EVENT_ORDER), "idx"))


def latest_events(ordered: DataFrame) -> DataFrame:
    """Each user's last event in event order."""
    last = ordered.groupBy("user_id").agg(F.max("idx").alias("idx"))
    return ordered.join(last, ["user_id", "idx"], "left_semi")


def recent_ratings(
    ordered: DataFrame, targets: DataFrame | None = None, max_history: int = MAX_HISTORY
) -> DataFrame:
    """History of each target event: ``seq, user_id, pos, item_id, rating`` and the event's own item, ``rated_id``.

    ``ordered`` holds all events with ``idx`` (see :func:`order_events`);
    ``targets`` (default: all of them) are the events to build history for.
    Entries are the ``max_history`` previous events of the user and the event
    itself, ``pos`` 1 being the oldest. Events are cut into chunks of
    ``max_history`` per user, and an event meets only its own chunk and the
    one before, so the join groups stay small even for a very active user.
    """
    k = max_history
    chunk = F.floor((F.col("idx") - 1) / k)
    tgt = (targets if targets is not None else ordered).select(
        "seq", "user_id", "idx", F.col("item_id").alias("rated_id"), chunk.alias("chunk")
    )
    entries = ordered.select(
        "user_id",
        F.col("idx").alias("e_idx"),
        "item_id",
        "rating",
        F.explode(F.array(chunk, chunk + 1)).alias("chunk"),
    )
    joined = tgt.join(entries, ["user_id", "chunk"]).where(
        (F.col("e_idx") <= F.col("idx")) & (F.col("e_idx") >= F.col("idx") - k)
    )
    pos = F.col("e_idx") - F.greatest(F.col("idx") - k, F.lit(1)) + 1
    return joined.select("seq", "user_id", pos.cast("int").alias("pos"), "item_id", "rating", "rated_id")


def _often_rated(events: DataFrame) -> DataFrame:
    """Items with more than :data:`EVENTS_AT_ONCE` events: ``item_id, parts``, into which these are dealt."""
    counted = events.groupBy("item_id").agg(F.ceil(F.count("*") / EVENTS_AT_ONCE).alias("parts"))
    return F.broadcast(counted.where("parts > 1"))


def _with_part(rows: DataFrame) -> DataFrame:
    """The ``part`` of each event of an item with ``parts``, 0 where there are none."""
    return rows.withColumn("part", F.pmod(F.xxhash64("seq"), F.coalesce("parts", F.lit(1))))


def _each_part() -> F.Column:
    return F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1)).alias("part")


def _candidates(events: DataFrame, index: DataFrame, often: DataFrame, *carried: str) -> DataFrame:
    columns = ["seq", "user_id", "item_id", *carried]
    rows, keys = events.select(columns), ["item_id"]
    nb = index.select("item_id", F.col("neighbor_id").alias("candidate_id"), "sim")
    if measured_bytes(nb) <= BROADCAST_BYTES:
        nb = F.broadcast(nb)
    else:
        # An event gives up to a hundred rows, so one task can't take all events of a popular item.
        rows, keys = _with_part(rows.join(often, "item_id", "left")), ["item_id", "part"]
        nb = nb.join(often, "item_id", "left").select("item_id", "candidate_id", "sim", _each_part())
    return rows.join(nb, keys).select("seq", "user_id", "item_id", "candidate_id", "sim", *carried)


def candidate_items(events: DataFrame, index: DataFrame) -> DataFrame:
    """Each event's item expanded to its index neighbours: ``seq, user_id, item_id, candidate_id, sim``."""
    return _candidates(events, index, _often_rated(events))


def exclude_seen(events: DataFrame, history: DataFrame, index: DataFrame) -> DataFrame:
    """The :func:`candidate_items` whose item is not in the event's history: ``seq, user_id, candidate_id``.

    Events take their few seen items along to the index, so candidates are never shuffled.
    """
    seen = history.groupBy("seq").agg(F.collect_set("item_id").alias("seen"))
    candidates = _candidates(events.join(seen, "seq"), index, _often_rated(events), "seen")
    return candidates.where(~F.array_contains("seen", F.col("candidate_id"))).select("seq", "user_id", "candidate_id")


def neighbor_lists(index: DataFrame) -> DataFrame:
    """The index with one row per item: ``item_id, neighbors array<struct<candidate_id, sim>>``."""
    entry = F.struct(F.col("neighbor_id").alias("candidate_id"), "sim")
    return materialize(index.groupBy("item_id").agg(F.collect_list(entry).alias("neighbors")))


def candidate_evidence(
    targets: DataFrame, history: DataFrame, lists: DataFrame, exclude: bool = True, min_sim: float = EVIDENCE_MIN_SIM
) -> DataFrame:
    """``candidate_id, pos, sim, rating, evidence`` and the :data:`EVENT_KEYS` for each history
    entry that speaks for a neighbour of the item rated in its event.

    With ``exclude``, candidates that are in the event's history have none.
    ``lists`` comes from :func:`neighbor_lists`. Events of an item that is rated very
    often are dealt out in parts, each of which gets the item's list.
    """
    n_events = targets.count()
    tasks = max(1, math.ceil(n_events / EVENTS_AT_ONCE))
    parts = _often_rated(targets).withColumnRenamed("item_id", "rated_id")
    own = F.col("item_id") == F.col("rated_id")
    linked = shared_neighbors(history.where(~own), lists, min_sim, n_events)
    rows = history.select("seq", "user_id", "rated_id", "pos", "rating", "item_id").unionByName(linked, allowMissingColumns=True)
    rows = _with_part(rows.join(parts, "rated_id", "left"))
    link = F.array(F.struct("candidate_id", "sim")).alias("links")
    events = rows.repartition(tasks, "rated_id", "part").groupBy(*EVENT_KEYS).agg(
        F.collect_set("item_id").alias("seen"),
        F.collect_list(F.when(own, F.struct("pos", "rating"))).alias("own"),
        F.collect_list(F.when(F.col("sim").isNotNull(), F.struct("pos", "rating", link))).alias("linked"),
    )
    dealt = lists.withColumnRenamed("item_id", "rated_id").join(parts, "rated_id", "left").select(
        "rated_id", _each_part(),
        F.filter("neighbors", lambda x: x["sim"] > min_sim).alias("strong"),
    )
    joined = events.join(dealt.repartition(tasks, "rated_id", "part").hint("shuffle_hash"), ["rated_id", "part"])
    from_own = F.transform("own", lambda x: F.struct(x["pos"].alias("pos"), x["rating"].alias("rating"), F.col("strong").alias("links")))
    found = joined.select(*EVENT_KEYS, "seen", F.inline(F.concat(from_own, "linked")))
    found = found.select(*EVENT_KEYS, "seen", "pos", "rating", F.inline("links"))
    if exclude:
        found = found.where(~F.array_contains("seen", F.col("candidate_id")))
    return found.select(
        *EVENT_KEYS, "candidate_id", "pos", "sim", "rating", (F.col("sim") * F.col("rating")).alias("evidence")
    )


def _votes(like_at: float):
    return (
        F.count_if(F.col("rating") >= like_at).alias("up"),
        F.count_if(F.col("rating") < like_at).alias("down"),
    )


def vote_counts(evidence: DataFrame, like_at: float = LIKE_AT) -> DataFrame:
    """``seq, candidate_id, up, down`` per candidate with evidence."""
    votes = evidence.groupBy(*EVENT_KEYS, "candidate_id").agg(*_votes(like_at))
    return votes.select("seq", "candidate_id", "up", "down")


def score_expr(total: str, n: str, up: str, down: str) -> F.Column:
    return (
        F.col(total) / F.col(n)
        + F.log2(F.greatest(F.col(up), F.lit(1)))
        - F.log2(F.greatest(F.col(down), F.lit(1)))
    )


def candidate_scores(
    evidence: DataFrame, like_at: float = LIKE_AT, digits: int | None = SCORE_DIGITS
) -> DataFrame:
    """``candidate_id, score`` and the :data:`EVENT_KEYS`; candidates without evidence are absent.

    One aggregate computes the mean, both counts and the score; ``digits``
    rounds the score (``None`` keeps it unrounded).
    """
    agg = evidence.groupBy(*EVENT_KEYS, "candidate_id").agg(
        F.sum("evidence").alias("_total"), F.count("*").alias("_n"), *_votes(like_at)
    )
    score = score_expr("_total", "_n", "up", "down")
    if digits is not None:
        score = F.round(score, digits)
    return agg.select(*EVENT_KEYS, "candidate_id", score.alias("score"))


def rank_scores(scores: DataFrame) -> DataFrame:
    """Rank each event's :func:`candidate_scores`: ``seq, user_id, rank, item_id, score``."""
    w = Window.partitionBy(*EVENT_KEYS).orderBy(F.desc("score"), F.asc("candidate_id"))
    return scores.withColumn("rank", F.row_number().over(w).cast("int")).select(
        "seq", "user_id", "rank", F.col("candidate_id").alias("item_id"), "score"
    )


def rank_by_user(rows: DataFrame) -> DataFrame:
    """Rank ``user_id, item_id, score`` rows per user by score, then item id."""
    w = Window.partitionBy("user_id").orderBy(F.desc("score"), F.asc("item_id"))
    return rows.select(
        "user_id", F.row_number().over(w).cast("int").alias("rank"), "item_id", "score"
    )


def score_events(
    targets: DataFrame,
    history: DataFrame,
    index: DataFrame,
    *,
    exclude: bool = True,
    lists: DataFrame | None = None,
    min_sim: float = EVIDENCE_MIN_SIM,
    like_at: float = LIKE_AT,
    digits: int | None = SCORE_DIGITS,
) -> DataFrame:
    """Ranked lists for ``targets`` given their ``history`` (see :func:`recent_ratings`).

    ``lists`` are the index's :func:`neighbor_lists` where they are at hand already.
    """
    lists = neighbor_lists(index) if lists is None else lists
    evidence = candidate_evidence(targets, history, lists, exclude, min_sim)
    return rank_scores(candidate_scores(evidence, like_at, digits))


def nearline_replay(
    events: DataFrame, index: DataFrame, max_history: int = MAX_HISTORY, **kw
) -> DataFrame:
    """Every valid event scored against its history: ``seq, user_id, rank, item_id, score``."""
    ordered = order_events(events)
    history = recent_ratings(ordered, None, max_history)
    return score_events(ordered, history, index, **kw)


def nearline_recommend(
    events: DataFrame, index: DataFrame, max_history: int = MAX_HISTORY, **kw
) -> DataFrame:
    """Each user's ranked list from their latest event:
    ``user_id, seq, rank, item_id, score``."""
    ordered = order_events(events)
    targets = latest_events(ordered)
    history = recent_ratings(ordered, targets, max_history)
    ranked = score_events(targets, history, index, **kw)
    return ranked.select("user_id", "seq", "rank", "item_id", "score")


def nearline_metrics(
    events: DataFrame, index: DataFrame, max_history: int = MAX_HISTORY
) -> DataFrame:
    """Per event: ``history_len``, ``neighbors`` (index neighbours of its item),
    ``unseen`` (after the seen filter) and ``scored`` candidate counts."""
    ordered = order_events(events)
    history = recent_ratings(ordered, None, max_history)
    pairs = index.select(F.col("item_id").alias("rated_id"), F.col("neighbor_id").alias("item_id"))
    evidence = candidate_evidence(ordered, history, neighbor_lists(index))
    seen = history.select("seq", "rated_id", "item_id").distinct().join(pairs, ["rated_id", "item_id"])
    scored = evidence.groupBy(*EVENT_KEYS).agg(F.count_distinct("candidate_id").cast("int").alias("scored"))

    out = ordered.select(
        "seq", "user_id", "item_id",
        F.least(F.col("idx"), F.lit(max_history + 1)).cast("int").alias("history_len"),
    )
    out = out.join(sized_broadcast(index.groupBy("item_id").agg(F.count("*").cast("int").alias("neighbors"))), "item_id", "left")
    out = out.join(seen.groupBy("seq").agg(F.count("*").cast("int").alias("seen")), "seq", "left")
    out = out.join(scored.select("seq", "scored"), "seq", "left")
    counts = {c: F.coalesce(c, F.lit(0)) for c in ("neighbors", "seen", "scored")}
    return out.select(
        "seq", "user_id", "history_len", counts["neighbors"].alias("neighbors"),
        (counts["neighbors"] - counts["seen"]).alias("unseen"), counts["scored"].alias("scored"),
    )
