"""Source text files and the refreshed rating file."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path

import pytest
from flicksift.sources.text_files import HOLDOUT_RATINGS, LINKS, MOVIES, RATINGS, movie_report, read_text_table


def test_text_survives_and_malformed_records_fail(spark, workdir):
    path = Path(workdir, "movies.csv")
    path.write_text('movieId,title,genres\n1,"Harbor, The ""Old"" (1999)",A|B\n2, é \\ ,""\n3,"two\nlines",\n')
    rows = read_text_table(spark, str(path), MOVIES).collect()
    assert [tuple(r) for r in rows] == [
        (1, 'Harbor, The "Old" (1999)', "A|B"), (2, " é \\ ", ""), (3, "two\nlines", None)
    ]
    path.write_text("movieId,imdbId,tmdbId\n1,0000012,7\nnot a number,2,3\n")
    with pytest.raises(Exception):
        read_text_table(spark, str(path), LINKS).select("movie_id").collect()


def test_movie_report(spark):
    ratings = spark.createDataFrame(
        [(1, 7, 4.0, 1), (1, 7, 4.0, 1), (2, 7, 1.0, 2), (3, 7, None, 3), (3, 7, float("nan"), 3), (1, 8, float("nan"), 1), (1, 9, 5.0, 1)],
        RATINGS,
    )
    holdout = spark.createDataFrame([(7, 1, 2.0), (7, 1, None), (8, 2, 3.5)], HOLDOUT_RATINGS)
    movies = spark.createDataFrame([(7, "Seven", "A|B"), (8, "Eight", "C")], MOVIES)
    links = spark.createDataFrame([(7, "0000012", None)], LINKS)
    report = movie_report(ratings, holdout, movies, links)
    assert [dict(report.dtypes)[c] for c in ("n_ratings", "mean_rating", "n_holdout")] == ["bigint", "double", "bigint"]
    assert sorted(map(tuple, report.collect())) == [
        (7, "Seven", "A|B", "0000012", None, 3, 3.0, 1), (8, "Eight", "C", None, None, 0, None, 1)
    ]
