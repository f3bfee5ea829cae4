"""Rating lines ``user movie rating`` as they arrive on the stream.

A line is valid when, after trailing spaces, tabs and carriage returns are
removed, it splits on single spaces into exactly three tokens: two 64-bit
integers and a finite decimal rating. The rating's range is not checked.
Invalid lines are not dropped silently; they go to a quarantine with the
reason ('arity' or 'type').

Event order, used by every nearline job, is ``(arrived_at, seq)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flicksift.functions.text import DECIMAL_TOKEN, INTEGER_TOKEN, strip_trailing_blanks

EVENT_ORDER = ("arrived_at", "seq")
# Three well-formed tokens: a line is matched once, its parts are then cut out without patterns.
RATING_LINE = r"\A" + " ".join(token.strip("^").removesuffix(r"\z") for token in (INTEGER_TOKEN, INTEGER_TOKEN, DECIMAL_TOKEN)) + r"\z"


def _typed(line: Column) -> dict[str, Column]:
    """The parts of a line that has the form of a rating; null where a number is out of range."""
    rating = F.split_part(line, F.lit(" "), F.lit(3)).try_cast("double")
    return {
        "user_id": F.split_part(line, F.lit(" "), F.lit(1)).try_cast("bigint"),
        "item_id": F.split_part(line, F.lit(" "), F.lit(2)).try_cast("bigint"),
        "rating": F.when(F.abs(rating) != float("inf"), rating),
    }


def parse_lines(lines: DataFrame) -> DataFrame:
    """``lines`` plus typed ``user_id, item_id, rating`` and a reject ``reason`` (null when valid)."""
    line = strip_trailing_blanks(F.col("line"))
    well_formed = line.rlike(RATING_LINE)
    typed = {name: F.when(well_formed, value) for name, value in _typed(line).items()}
    two_gaps = F.length(line) - F.length(F.translate(line, " ", "")) == 2
    complete = F.col("user_id").isNotNull() & F.col("item_id").isNotNull() & F.col("rating").isNotNull()
    return lines.withColumns(typed).withColumn(
        "reason", F.when(~complete, F.when(two_gaps, F.lit("type")).otherwise(F.lit("arity")))
    )


def valid_rating_events(lines: DataFrame) -> DataFrame:
    """Typed events ``seq, arrived_at, user_id, item_id, rating`` of the valid lines.

    ``lines`` has ``seq, arrived_at, line``; redelivered lines stay, each is
    one event. Works on batch and streaming DataFrames alike.
    """
    line = strip_trailing_blanks(F.col("line"))
    typed = [value.alias(name) for name, value in _typed(line).items()]
    return lines.where(line.rlike(RATING_LINE)).select("seq", "arrived_at", *typed).dropna(
        subset=["user_id", "item_id", "rating"]
    )


def rating_line_rejects(lines: DataFrame) -> DataFrame:
    """The quarantine: ``seq, arrived_at, line, reason`` for every invalid line."""
    return parse_lines(lines).where(F.col("reason").isNotNull()).select(
        "seq", "arrived_at", "line", "reason"
    )


def split_valid_and_rejects(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    return valid_rating_events(lines), rating_line_rejects(lines)
