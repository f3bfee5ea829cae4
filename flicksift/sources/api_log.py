"""The recommendation API's request log.

Rating submissions (``/api/rate``) become stream lines ``user movie rating``,
written exactly as the submitting service does: raw parameter text joined by
single spaces, with a missing parameter written as ``undefined``. Checking
the lines is the stream job's work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

RATE_ROUTE = "/api/rate"
MISSING = "undefined"

LANDING_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("line", T.StringType()),
])


def rating_submissions(requests: DataFrame) -> DataFrame:
    """``event_id, ts, line`` for each rate request."""
    params = [F.coalesce(F.col(c), F.lit(MISSING)) for c in ("user_param", "movie_param", "rating_param")]
    return requests.where(F.col("route") == RATE_ROUTE).select(
        F.col("request_id").alias("event_id"),
        F.col("requested_at").alias("ts"),
        F.concat_ws(" ", *params).alias("line"),
    )


def write_landing(submissions: DataFrame, landing_dir: str) -> None:
    """Append submissions to the landing folder the stream job reads."""
    submissions.write.mode("append").parquet(landing_dir)
