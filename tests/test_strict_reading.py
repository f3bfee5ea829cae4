"""Damaged or malformed files fail a job; only a missing folder is empty."""

from __future__ import annotations

from pathlib import Path

import pytest

from flicksift.session import read_written
from flicksift.sources.rating_lines import valid_rating_events

SCHEMA = "key string, value string, batch_id int"


def test_missing_folder_is_empty_and_damaged_file_raises(spark, workdir):
    assert read_written(spark, f"{workdir}/none", SCHEMA).collect() == []
    folder = f"{workdir}/lists"
    spark.createDataFrame([("1", "2,3.0")], "key string, value string").coalesce(1).write.parquet(f"{folder}/batch_id=0")
    assert [tuple(r) for r in read_written(spark, folder, SCHEMA).collect()] == [("1", "2,3.0", 0)]
    (part,) = Path(folder).glob("batch_id=0/part-*")
    Path(folder, "batch_id=0", f".{part.name}.crc").unlink()
    part.write_bytes(b"not parquet" * 9)
    with pytest.raises(Exception):
        read_written(spark, folder, SCHEMA).collect()


def test_line_break_does_not_end_a_token(spark):
    # Made-up lines with stray line breaks.
    lines = [(1, "1 10 4.5"), (2, "1 10 4.5\n"), (3, "12\r 34 4.0"), (4, "1 10\n 4.5")]
    table = spark.createDataFrame(lines, "seq bigint, line string").selectExpr("seq", "current_timestamp() as arrived_at", "line")
    assert [r.seq for r in valid_rating_events(table).collect()] == [1]
