"""The study of raw text files keeps rejected lines and counts every rating once."""

from __future__ import annotations

from starlens.plans.study import study_text_files
from starlens.sources.catalogue import load_movies, read_movie_text


def test_study_of_text_files(spark, tmp_path):
    # Made-up ratings: 12 users rate 10 movies each, one of them twice, plus two bad lines.
    lines = [f"{u}::{m}::{(u * m) % 9 / 2 + 0.5}::{100 + m}" for u in range(12) for m in range(10)]
    (tmp_path / "ratings.dat").write_text("\n".join([*lines, "3::3::5::900", "3::3::5.3::901", "no rating"]))
    (tmp_path / "movies.dat").write_text("\n".join(["id::title::genres", *[f"{m}::M{m}::Drama" for m in range(10)]]))
    out = study_text_files(spark, str(tmp_path / "ratings.dat"), str(tmp_path / "movies.dat"), str(tmp_path / "out"))
    rows = out.collect()
    assert [r["step"] for r in rows] == [1, 2, 3, 4, 5, 6]
    assert len({(r["n_fit"], r["n_scored"]) for r in rows[:5]}) == 1
    assert rows[5]["n_fit"] + rows[5]["n_scored"] == 120
    tables, = (tmp_path / "out").iterdir()
    rejected = spark.read.parquet(str(tables / "rejected_rating_lines"))
    assert {r["line"] for r in rejected.collect()} == {"3::3::5.3::901", "no rating"}
    assert [r["line"] for r in spark.read.parquet(str(tables / "rejected_movie_lines")).collect()] == ["id::title::genres"]
    latest = spark.read.parquet(str(tables / "rated")).filter("user_id = 3 AND movie_id = 3").first()
    assert (latest["rating"], latest["rated_at"], latest["title"]) == (5.0, 900, "M3")


def test_catalogue_lines_are_numbered_over_files_and_parts(spark, tmp_path):
    # made-up titles; the second file is larger, so Spark would read it first, and in several parts
    (tmp_path / "a.dat").write_text("1::early::\n2::early::")
    (tmp_path / "b.dat").write_text("\n".join(f"{i % 50}::title {i}::" for i in range(1, 4001)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8192")
    try:
        lines = read_movie_text(spark, str(tmp_path))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    rows = lines.orderBy("line_id").collect()
    assert [r["line_id"] for r in rows] == list(range(1, 4003))
    assert [r["line"] for r in rows[:4]] == ["1::early::", "2::early::", "1::title 1::", "2::title 2::"]
    assert rows[-1]["line"] == "0::title 4000::"
    assert {r["title"] for r in load_movies(lines).collect()} == {f"title {i}" for i in range(3951, 4001)}
