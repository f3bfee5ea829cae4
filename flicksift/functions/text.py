"""Column expressions for the text formats the recommender reads and writes:
rating lines, packed list values and request parameters."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Trailing spaces, tabs and carriage returns that senders leave on a line.
TRAILING_BLANKS = " \t\r"

# An integer id token: optional sign, ASCII digits.
INTEGER_TOKEN = r"^[+-]?[0-9]+\z"

# A finite decimal: optional sign, digits, optional fraction, optional exponent.
DECIMAL_TOKEN = r"^[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?\z"

# Unsigned ASCII digits, as in store keys and list entries.
DIGITS = r"^[0-9]+\z"


def strip_trailing_blanks(col: Column) -> Column:
    return F.rtrim(col, F.lit(TRAILING_BLANKS))


def split_exact(col: Column, sep: str) -> Column:
    """Split on a literal separator keeping empty tokens (limit -1)."""
    return F.split(col, F.lit(_regex_quote(sep)), -1)


def to_integer(token: Column) -> Column:
    """The token as bigint, or null unless it is a 64-bit integer."""
    return F.when(token.rlike(INTEGER_TOKEN), token.try_cast("bigint"))


def to_finite_double(token: Column) -> Column:
    """The token as double, or null unless it is a finite decimal number."""
    value = F.when(token.rlike(DECIMAL_TOKEN), token.try_cast("double"))
    return F.when(~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))), value)


def to_id(token: Column) -> Column:
    """Unsigned digits as bigint, null otherwise (also on 64-bit overflow)."""
    return F.when(token.rlike(DIGITS), token.try_cast("bigint"))


def _regex_quote(text: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?()[]{}|\\" else ch for ch in text)
