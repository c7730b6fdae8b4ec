"""Titles as of a rating's arrival, worked by hand."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from starlens.plans.as_delivered import entries_in_force, with_entries_in_force

MOVIES = "movie_id long, title string, genres string, line_id long"
ENTRIES = "movie_id long, title string, genres string, file_name string, line_id long, received_at timestamp"


def at(hour: int, minute: int = 0) -> datetime:
    return datetime(2026, 7, 1, hour, minute)


def test_the_entry_that_had_arrived(spark):
    movies = spark.createDataFrame([(1, "first", "", 5), (3, "only", "Drama", 6)], MOVIES)
    delivered = spark.createDataFrame([
        (1, "july 2", "A", "movies-07-02", 10, at(10)),
        (1, "late july 1", "A", "movies-07-01", 11, at(12)),   # never displaces the later file's entry
        (1, "july 3", "A", "movies-07-03", 13, at(14)),
        (1, "july 3, later line", "A", "movies-07-03", 14, at(14)),
        (2, "new", "B", "movies-07-02", 12, at(10)),
    ], ENTRIES)
    asked = [(1, at(9), "first", None), (1, at(10), "july 2", "movies-07-02"), (1, at(13), "july 2", "movies-07-02"),
             (1, at(14), "july 3, later line", "movies-07-03"), (2, at(9, 59), None, None), (2, at(11), "new", "movies-07-02"),
             (3, at(20), "only", None), (4, at(20), None, None)]
    ratings = spark.createDataFrame([(i, m, t) for i, (m, t, _, _) in enumerate(asked)],
                                    "line_id long, movie_id long, received_at timestamp")
    found = with_entries_in_force(ratings, entries_in_force(movies, delivered)).orderBy("line_id").collect()
    assert [(r["title"], r["catalogue_file"]) for r in found] == [(t, f) for _, _, t, f in asked]


def test_a_hot_movie_is_joined_not_sorted(spark):
    """No window or aggregate runs over the ratings, so one movie's ratings need not meet in one task."""
    entries = spark.createDataFrame([], "movie_id long, since timestamp, until timestamp, file_name string, line_id long, "
                                        "title string, genres string")
    ratings = spark.range(10).select(F.col("id").alias("line_id"), F.lit(1).cast("long").alias("movie_id"),
                                     F.current_timestamp().alias("received_at"))
    plan = with_entries_in_force(ratings, entries)._jdf.queryExecution().optimizedPlan().toString()
    assert "Window" not in plan and "Aggregate" not in plan
