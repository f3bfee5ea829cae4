"""Session settings and the shared work folder.

Jobs that must cut lineage or leave files behind (model directories, text
exports, stream checkpoints) write under the folder the cluster names in
``spark.checkpoint.dir``. That folder is shared by every executor, so a lost
executor never takes written work with it.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Runtime SQL settings the operators rely on. AQE re-plans joins from runtime
# sizes, coalesces small shuffle partitions and splits skewed join partitions,
# which matters because one movie or one user may hold a large share of rows.
RECOMMENDED_SQL_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Rows may hold whole blocks of vectors, of which a Python worker gets only some at a time.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(32 * 1024 * 1024),
}

# Largest table that joins send to every executor.
BROADCAST_BYTES = 64 * 1024 * 1024


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings above to an existing session."""
    for key, value in RECOMMENDED_SQL_CONF.items():
        spark.conf.set(key, value)
    return spark


def shared_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, which every executor can reach.

    Raises when the session has none: a machine-local temporary folder would
    not survive the loss of the machine that wrote it.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
            root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by all executors"
        )
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, never-used folder under the shared root for one run's output."""
    return f"{shared_root(spark)}/flicksift/{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and return it with its
    lineage cut, so later stages reuse it and a lost executor does not force
    a recomputation from the raw tables."""
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def measured_bytes(df: DataFrame) -> int:
    """The bytes that the values of ``df`` take, added up in one aggregate."""

    def width(field: T.StructField) -> F.Column:
        value, kind = F.col(f"`{field.name}`"), field.dataType
        if isinstance(kind, T.ArrayType):
            inner = kind.elementType
            each = 8 * len(inner) if isinstance(inner, T.StructType) else 4 if isinstance(inner, (T.FloatType, T.IntegerType)) else 8
            return F.coalesce(F.size(value), F.lit(0)) * each + 8
        if isinstance(kind, (T.StringType, T.BinaryType)):
            return F.coalesce(F.octet_length(value), F.lit(0)) + 8
        return F.lit(8)

    total = sum((width(f) for f in df.schema), F.lit(8)).cast("bigint")
    return df.agg(F.sum(total)).first()[0] or 0


def sized_broadcast(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """``df`` marked for broadcast if its measured values fit ``max_bytes``.

    A larger one is shuffled, and adaptive execution splits the partitions of hot keys.
    """
    return F.broadcast(df) if measured_bytes(df) <= max_bytes else df


def read_written(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """What a job wrote under ``path``, or no rows if it never wrote there.

    Only a missing folder counts as empty; damaged files fail the reader.
    """
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def ship_code() -> None:
    """Pickle the library's own functions by value into each task.

    For clusters (and local sessions) whose Python workers do not have the
    package installed: the functions run inside ``mapInArrow`` and
    ``applyInPandasWithState`` then reach the workers with the task itself.
    """
    import flicksift
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(flicksift)
