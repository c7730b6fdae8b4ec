"""Parsing catalogue and rating lines, including malformed ones."""

from __future__ import annotations

import os
import tempfile

from starlens.sources.catalogue import parse_movie_lines, read_movie_text
from starlens.sources.deliveries import parse_rating_lines, read_rating_text
from starlens.sources.snapshot import clean_ratings

CATALOGUE = [
    (1, "1::Alpha (1995)::Comedy"),
    (2, '2::"Beta" Two: Return, The (1996)::Action'),
    (3, "3::Gamma::A::B"),
    (4, "4::Delta"),
    (5, "x::Bad::Drama"),
    (6, ""),
    (7, "movieId::title::genres"),
    (8, " 9 ::Padded::Drama"),
    (9, "12.5::Half::Drama"),
    (10, "1::Alpha again (1995)::Comedy|Drama"),
    (11, "13::Ünïcödé  spaced ::"),
]


def test_catalogue_lines(spark):
    lines = spark.createDataFrame(CATALOGUE, "line_id bigint, line string")
    movies, rejected = parse_movie_lines(lines)
    got = {r["movie_id"]: (r["title"], r["genres"], r["line_id"]) for r in movies.collect()}
    assert got == {
        1: ("Alpha again (1995)", "Comedy|Drama", 10),
        2: ('"Beta" Two: Return, The (1996)', "Action", 2),
        3: ("Gamma", "A::B", 3),
        4: ("Delta", "", 4),
        9: ("Padded", "Drama", 8),
        13: ("Ünïcödé  spaced ", "", 11),
    }
    assert sorted(r["line_id"] for r in rejected.collect()) == [5, 6, 7, 9]
    # every line is a winner, a loser to a higher line_id, or rejected
    assert movies.count() + rejected.count() + 1 == len(CATALOGUE)


# delivery lines made up for the test, with the usual defects
DELIVERIES = [
    (1, "4::10::3.5::1782866362"),
    (2, " 4 :: 11 :: 4 :: 1782866362 "),
    (3, "4::12::3,5::1782866362"),
    (4, "4::13::four::1782866362"),
    (5, "4:14:3:1782866362"),
    (6, "4::15::3"),
    (7, "4::16::3::1782866362::9"),
    (8, "userId::movieId::rating::timestamp"),
    (9, ""),
    (10, "4::x17::3::1782866362"),
    (11, "4::18::3::2026-07-01"),
    (12, "4::19::5.5::1782866362"),
    (13, "4::20::0::1782866362"),
    (14, "4::21::::1782866362"),
    (15, "4::22::05.0::1782866362"),
    (16, "4::10::3.5::1782866362"),
    (17, "99999999999999999999::1::3::1782866362"),
    (18, "4::23::\t3\t::1782866362\n"),
    (19, "4::24::.5::1782866362"),
    (20, "4::25::4.::1782866362"),
    (21, "4::26::+4::1782866362"),
]


def test_delivery_lines(spark):
    from pyspark.sql import functions as F

    lines = spark.createDataFrame(DELIVERIES, "line_id bigint, line string").select(
        "line_id", F.lit("ratings-2026-07-01.dat").alias("file_name"),
        F.to_timestamp(F.lit("2026-07-01 10:00:00")).alias("received_at"), "line")
    valid, rejected = parse_rating_lines(lines)
    got = {r["line_id"]: (r["user_id"], r["movie_id"], r["rating"], r["rated_at"]) for r in valid.collect()}
    assert got == {
        1: (4, 10, 3.5, 1782866362),
        2: (4, 11, 4.0, 1782866362),
        15: (4, 22, 5.0, 1782866362),
        16: (4, 10, 3.5, 1782866362),
        18: (4, 23, 3.0, 1782866362),
    }
    rejected_ids = {r["line_id"] for r in rejected.collect()}
    assert rejected_ids == {i for i, _ in DELIVERIES} - set(got)


def test_text_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    movies_path = os.path.join(folder, "movies.dat")
    ratings_path = os.path.join(folder, "ratings.dat")
    with open(movies_path, "w", encoding="utf-8") as f:
        f.write("\n".join(line for _, line in CATALOGUE[:4]) + "\n")
    with open(ratings_path, "w", encoding="utf-8") as f:
        f.write("1::1::5::100\n1::2::3::100\n2::1::4.5::101\n2::1::4::99\nbad line\n")
    movies, rejected = parse_movie_lines(read_movie_text(spark, movies_path))
    assert sorted((r["movie_id"], r["title"], r["genres"]) for r in movies.collect()) == [
        (1, "Alpha (1995)", "Comedy"),
        (2, '"Beta" Two: Return, The (1996)', "Action"),
        (3, "Gamma", "A::B"),
        (4, "Delta", ""),
    ]
    ratings, rejected = parse_rating_lines(read_rating_text(spark, ratings_path))
    assert ratings.count() == 4
    assert [(r["file_name"], r["line"]) for r in rejected.collect()] == [("ratings.dat", "bad line")]
    assert sorted(tuple(r) for r in clean_ratings(ratings).collect()) == [
        (1, 1, 5.0, 100), (1, 2, 3.0, 100), (2, 1, 4.5, 101)]


def test_clean_keeps_latest_then_highest(spark):
    rows = [
        (1, 1, 3.0, 10), (1, 1, 4.0, 10), (1, 1, 5.0, 5),   # tie on time: higher rating
        (1, 2, 2.0, None), (1, 2, 1.0, 0),                 # NULL time is oldest
        (1, 3, 2.0, None), (1, 3, 2.0, None),              # exact repeats collapse
        (1, 4, 6.0, 50), (1, 4, 0.0, 60), (1, 4, None, 70),  # nothing valid
        (1, None, 3.0, 1),
    ]
    df = spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating double, rated_at bigint")
    got = sorted(tuple(r) for r in clean_ratings(df).collect())
    assert got == [(1, 1, 4.0, 10), (1, 2, 1.0, 0), (1, 3, 2.0, None)]


def test_rating_lines_are_split_once(spark):
    lines = spark.createDataFrame([(1, "f", None, "1::2::3.5::4")], "line_id bigint, file_name string, received_at timestamp, line string")
    for part in parse_rating_lines(lines):
        plan = part._jdf.queryExecution().executedPlan().toString()
        assert plan.count("split(line") == 1
