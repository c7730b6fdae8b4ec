"""Inputs at the edge: slow convergence, near ties, far-off times and empty tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from starlens.plans.least_squares import fit_joint_biases
from starlens.workspace import Workspace

RATINGS = "user_id bigint, movie_id bigint, rating double, rated_at bigint"


def test_two_separate_audiences(spark):
    # 300 users rate the same 300 movies 4.5, 300 others rate 300 others 2.5.
    one = spark.range(300).select(F.col("id").alias("u")).crossJoin(spark.range(300).select(F.col("id").alias("m")))
    fit = one.select(F.col("u").alias("user_id"), F.col("m").alias("movie_id"), F.lit(4.5).alias("rating")).union(
        one.select(F.col("u") + 300, F.col("m") + 300, F.lit(2.5)))
    movies, users, _ = fit_joint_biases(fit, Workspace(spark), 3.0)
    for r in movies.collect():
        assert r["b_i"] == pytest.approx((1 if r["movie_id"] < 300 else -1) * 300 / 603, abs=1e-4)
    for r in users.collect():
        assert r["b_u"] == pytest.approx((1 if r["user_id"] < 300 else -1) * 300 / 603, abs=1e-4)
