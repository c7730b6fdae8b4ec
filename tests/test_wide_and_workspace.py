"""The wide popular-movie table agrees with the long one; the workspace
writes each table once and resumes complete tables."""

from __future__ import annotations

import pytest

from starlens.plans.explore import column_names, occupancy, popular_movie_matrix, popular_movie_matrix_wide
from starlens.workspace import Workspace


def test_wide_matrix_holds_the_long_cells(spark, sf01):
    lo, hi = 1, 2000
    long_rows = popular_movie_matrix(spark, sf01, lo, hi).collect()
    wide = popular_movie_matrix_wide(spark, sf01, lo, hi)
    cells = {(r["user_id"], r["movie_id"]): r["rating"] for r in long_rows}
    assert wide.count() == len({u for u, _ in cells})
    assert len(wide.columns) - 1 >= len({m for _, m in cells})
    total = 0
    for row in wide.collect():
        for col in wide.columns[1:]:
            if row[col] is not None:
                total += 1
    assert total == len(cells)


def test_titles_that_clash_can_be_saved_together(spark, tmp_path):
    titles = ["Heat", "HEAT", "user_id", "User_ID", "heat [1]", None, "", "Ran", "ran [2]", "Élan", "a.b `c` (1999)"]
    lines = [(i, f"{i}::{t}::Drama") for i, t in enumerate(titles, 1) if t is not None]
    spark.createDataFrame(lines, "line_id long, line string").write.parquet(str(tmp_path / "movie_lines.parquet"))
    rows = [(7, i, 0.5 * (i % 10 + 1), i) for i in range(1, len(titles) + 1)]
    spark.createDataFrame(rows, "user_id long, movie_id long, rating double, rated_at long").write.parquet(
        str(tmp_path / "ratings.parquet"))
    popular_movie_matrix_wide(spark, str(tmp_path), 7, 7, k=20).write.parquet(str(tmp_path / "wide"))
    saved = spark.read.parquet(str(tmp_path / "wide"))
    assert saved.columns == ["user_id", "Heat [1] [1]", "HEAT [2]", "user_id [3]", "User_ID [4]", "heat [1]", "[6]", "[7]",
                             "Ran", "ran [2]", "Élan", "a.b `c` (1999)"]
    assert list(saved.first())[1:] == [r[2] for r in rows]
    assert column_names([(1, "A")]) == {1: "A"}


def test_every_cell_of_the_sampled_grid(spark):
    rated = {(1, 10), (1, 20), (2, 20), (3, 30)}
    clean = spark.createDataFrame([(u, m, 3.0) for u, m in rated], "user_id long, movie_id long, rating double")
    grid = {(r["user_id"], r["movie_id"]): r["rated"] for r in occupancy(clean, 10, 10).collect()}
    assert grid == {(u, m): int((u, m) in rated) for u in (1, 2, 3) for m in (10, 20, 30)}
    # With fewer places than movies, the movies are ones that the drawn users rated.
    few = occupancy(clean, 2, 1, seed=3).collect()
    movie, = {r["movie_id"] for r in few}
    users = {r["user_id"] for r in few}
    assert len(few) == len(users) == 2 and any((u, movie) in rated for u in users)
    assert {(r["user_id"], r["rated"]) for r in few} == {(u, int((u, movie) in rated)) for u in users}


def test_stage_writes_once_and_resumes(spark, tmp_path):
    ws = Workspace(spark, str(tmp_path / "ws"))
    df = spark.range(5)
    assert ws.stage(df, "t").count() == 5
    with pytest.raises(ValueError):
        ws.stage(df, "t")
    again = Workspace(spark, str(tmp_path / "ws"), resume=True)
    calls = []
    assert again.table("t", lambda: calls.append(1) or spark.range(9)).count() == 5
    assert calls == []
