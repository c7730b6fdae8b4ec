"""Joins of ratings with per-movie tables when one movie has most of the ratings."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starlens.operators import spread as spreading
from starlens.plans.model import fit_baseline, mean_and_spread


@pytest.fixture()
def ratings(spark, monkeypatch):
    """1,200 ratings of movie 1 and one each of 300 others, where a task should take 100."""
    monkeypatch.setattr(spreading, "TASK_ROWS", 100)
    rows = [(u, 1, 0.5 + u % 10 / 2) for u in range(1200)] + [(u, 2 + u, 3.0 + u % 3) for u in range(300)]
    return spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating double")


def test_popular_movie_is_cut_into_pieces(ratings):
    mu, n, spread = mean_and_spread(ratings)
    assert (n, spread.popular, spread.pieces) == (1500, (1,), 12)
    assert mu == pytest.approx(ratings.agg(F.avg("rating")).first()[0])
    table = ratings.groupBy("movie_id").agg(F.sum("rating").alias("t"))
    found = spread.join(ratings, table, "movie_id", "user_id")
    assert sorted(found.collect()) == sorted(ratings.join(table, "movie_id").select(*found.columns).collect())
    sizes = [r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect()]
    assert max(sizes) < 600  # not the 1,200 of the movie


def test_unknown_and_missing_keys_stay_in_a_left_join(spark, ratings):
    spread = mean_and_spread(ratings)[2]
    asked = spark.createDataFrame([(1, 1), (2, None), (3, 9999)], "user_id bigint, movie_id bigint")
    found = spread.join(asked, spark.createDataFrame([(1, "a")], "movie_id bigint, title string"), "movie_id", "user_id", "left")
    assert {r["user_id"]: r["title"] for r in found.collect()} == {1: "a", 2: None, 3: None}


def test_user_effects_are_those_of_one_task(spark, ratings, monkeypatch):
    cut = {r["user_id"]: r["b_u"] for r in fit_baseline(ratings, lam=3.0).users.collect()}
    monkeypatch.setattr(spreading, "TASK_ROWS", 10_000)
    whole = {r["user_id"]: r["b_u"] for r in fit_baseline(ratings, lam=3.0).users.collect()}
    assert cut == pytest.approx(whole)
    assert len(cut) == 1200
