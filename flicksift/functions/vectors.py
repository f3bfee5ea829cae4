"""Column expressions over factor vectors stored as ``array<double>``.

These stay inside the JVM (higher-order array functions), so a per-row dot
product never leaves Spark's execution engine.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_double_vector(col: Column) -> Column:
    """Widen a float vector to double, element by element (exact)."""
    return col.cast("array<double>")


def dot(a: Column, b: Column) -> Column:
    """Dot product of two equal-length double vectors."""
    return F.aggregate(
        F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, v: acc + v
    )


def l2_norm(v: Column) -> Column:
    """Euclidean norm; 0 for an all-zero vector."""
    return F.sqrt(F.aggregate(v, F.lit(0.0), lambda acc, x: acc + x * x))
