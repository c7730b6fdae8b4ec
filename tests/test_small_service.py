"""A few made-up ratings and movies, and what the jobs must return for them, worked by hand."""

from __future__ import annotations

from datetime import datetime, timedelta
from math import sqrt

import pytest
from pyspark.sql import functions as F

from starlens.plans.backtest import backtest_recommendations
from starlens.plans.splits import split_report
from starlens.streaming.ingest import CatalogueIngest
from starlens.streaming.source import read_stream
from starlens.streaming.titles import TitledDeliveries

LINES = "line_id long, file_name string, received_at timestamp, line string"
START = datetime(2026, 7, 1)


def lines(spark, rows):
    """Rows of (line_id, file name, hours after the start, line)."""
    return spark.createDataFrame([(i, f, START + timedelta(hours=h), text) for i, f, h, text in rows], LINES)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("tables")
    ratings = [(1, 1, 4.0, 100), (1, 1, 4.0, 100), (1, 2, 2.0, 100), (2, 1, 5.0, 100), (2, 1, 3.0, 50), (2, 9, 3.0, 100),
               (3, 2, 3.0, None), (3, None, 3.0, 5), (3, 1, 7.0, 5), (3, 3, None, 0)]
    spark.createDataFrame(ratings, "user_id long, movie_id long, rating double, rated_at long").write.parquet(f"{path}/ratings.parquet")
    movies = ["movieId::title::genres", "1::A::Drama", "2::B::Drama|War", "3::C::Drama", "4::D"]
    spark.createDataFrame(list(enumerate(movies)), "line_id long, line string").write.parquet(f"{path}/movie_lines.parquet")
    lines(spark, [(1, "r1", 0, "2::2::1::150"), (2, "r1", 0, "1::1::5::200"), (3, "r1", 0, "2::2::4::200"),
                  (4, "r1", 0, "9::1::3::200"), (5, "r1", 0, "2::2::4.2::900")]).write.parquet(f"{path}/rating_lines.parquet")
    lines(spark, [(1, "m1", 1, "1::A2::Drama"), (2, "m1", 1, "5::E::X"), (3, "m2", 2, "1::A2::Drama"), (4, "m3", 3, "1::A::Drama"),
                  (5, "m3", 3, "no id")]).write.parquet(f"{path}/catalogue_lines.parquet")
    return str(path)


def found(df) -> set:
    return {tuple(r) for r in df.collect()}


def test_only_user_two_can_be_recommended_something(spark, folder):
    # Of the rated catalogue movies, user 2 has not rated movie 2, and later gave it 4 stars.
    assert found(backtest_recommendations(spark, folder)) == {("predicted", 1, 1, 1, 1.0, 4.0), ("most_rated", 1, 1, 1, 1.0, 4.0)}


def test_late_catalogue_file_after_a_restart(spark, tmp_path):
    source, root = str(tmp_path / "source"), str(tmp_path / "table")
    first = spark.createDataFrame([(1, "A", "", 1)], "movie_id long, title string, genres string, line_id long")

    def run(rows):
        lines(spark, rows).write.mode("append").parquet(source)
        ingest = CatalogueIngest(spark, root)
        ingest.start_from(first)
        ingest.run(read_stream(spark, source, spark.read.parquet(source).schema)).awaitTermination()
        return {r["movie_id"]: r["title"] for r in ingest.table().collect()}, ingest.quarantine().count()

    assert run([(1, "m2", 0, "1::second::"), (2, "m2", 0, "x")]) == ({1: "second"}, 1)
    assert run([(3, "m1", 1, "1::first, late::"), (4, "m1", 1, "2::new::")]) == ({1: "second", 2: "new"}, 1)
    assert run([(5, "m3", 2, "1::third::")]) == ({1: "third", 2: "new"}, 1)


def test_titles_do_not_depend_on_which_stream_runs_ahead(spark, tmp_path):
    ratings = [(i, "r", h, f"{i}::{m}::4::1") for i, (h, m) in enumerate([(0, 1), (2, 1), (1, 2), (3, 2), (6, 2), (1, 3), (5, 4)])]
    ratings.append((9, "r", 1, "bad"))
    entries = [(1, "m2", 2, "1::A, new::"), (2, "m1", 4, "2::B, late::"), (3, "m3", 5, "2::B::"), (4, "m1", 4, "3::C::"), (5, "m1", 4, "?")]
    movies = spark.createDataFrame([(1, "A", "", 1)], "movie_id long, title string, genres string, line_id long")
    expected = {(0, "A", 0), (1, "A, new", 2), (2, "B, late", 4), (3, "B, late", 4), (4, "B", 6), (5, "C", 4)}

    def run(name, steps):
        for stream, rows in steps:
            source = str(tmp_path / name / stream)
            lines(spark, rows).coalesce(1).write.mode("append").parquet(source)
            titled = TitledDeliveries(spark, str(tmp_path / name / "out"))
            titled.start_from(movies)
            getattr(titled, stream).run(read_stream(spark, source, spark.read.parquet(source).schema)).awaitTermination()
            titled.release()
        hours = (F.col("released_at").cast("long") - F.lit(START).cast("timestamp").cast("long")) / 3600
        assert found(titled.table().select("line_id", "title", hours.cast("int"))) == expected, name
        assert [r["line_id"] for r in titled.waiting().collect()] == [6]
        assert found(titled.quarantine().select("stream", "line")) == {("ratings", "bad"), ("catalogue", "?")}

    run("ratings first", [("ratings", ratings), ("entries", entries)])
    run("in turns", [("entries", entries[2:]), ("ratings", ratings[:3]), ("entries", entries[:2]), ("ratings", ratings[3:])])
