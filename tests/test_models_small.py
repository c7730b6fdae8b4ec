"""Baselines on an eight-row table whose answers were worked out by hand
with exact fractions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starlens.plans.model import fit_baseline, rmse
from starlens.plans.tuning import best_lambda, grid_errors, lambda_curve

TRAIN = [(1, 10, 5.0), (1, 20, 3.0), (2, 10, 4.0), (2, 20, 2.0), (2, 30, 1.0), (3, 10, 3.0)]
TEST = [(1, 30, 2.0), (3, 20, 2.0)]
SCHEMA = "user_id bigint, movie_id bigint, rating double"

# lambda -> (b_i for movies 10, 20, 30), (b_u for users 1, 2, 3), rmse movie, rmse movie + user
EXPECTED = {
    0.0: ((1, -1 / 2, -2), (3 / 4, -1 / 6, -1), 0.790569, 0.395285),
    1.0: ((3 / 4, -1 / 3, -1), (19 / 36, -17 / 48, -3 / 8), 0.471405, 0.426391),
    3.0: ((1 / 2, -1 / 5, -1 / 2), (17 / 50, -3 / 10, -1 / 8), 0.667083, 0.761979),
}


@pytest.fixture(scope="module")
def tables(spark):
    return spark.createDataFrame(TRAIN, SCHEMA), spark.createDataFrame(TEST, SCHEMA)


@pytest.mark.parametrize("lam", sorted(EXPECTED))
def test_effects_match_hand_computed(tables, lam):
    train, _ = tables
    model = fit_baseline(train, ("movie", "user"), lam)
    assert model.mu == pytest.approx(3.0)
    b_i = {r["movie_id"]: r["b_i"] for r in model.movies.collect()}
    b_u = {r["user_id"]: r["b_u"] for r in model.users.collect()}
    movies, users, _, _ = EXPECTED[lam]
    assert [b_i[m] for m in (10, 20, 30)] == pytest.approx(list(movies))
    assert [b_u[u] for u in (1, 2, 3)] == pytest.approx(list(users))


@pytest.mark.parametrize("lam", sorted(EXPECTED))
def test_grid_matches_separate_fits(tables, lam):
    train, test = tables
    _, _, movie_rmse, movie_user_rmse = EXPECTED[lam]
    errs = {(r["model"], r["lambda"]): r["rmse"] for r in
            grid_errors(train, test, mean=True, movie_lambdas=[lam], movie_user_lambdas=[lam]).collect()}
    assert errs[("mean", None)] == pytest.approx(1.0)
    assert errs[("movie", lam)] == pytest.approx(movie_rmse, abs=1e-6)
    assert errs[("movie_user", lam)] == pytest.approx(movie_user_rmse, abs=1e-6)
    one = rmse(fit_baseline(train, ("movie", "user"), lam).predict(test)).first()
    assert one["rmse"] == pytest.approx(movie_user_rmse, abs=1e-6)
    assert one["n"] == 2 and one["n_unscored"] == 0


def test_unscored_rows_make_rmse_null(spark, tables):
    train, _ = tables
    # the held rows plus an unseen user (9) and an unseen movie (99)
    rows = TEST + [(9, 10, 4.0), (1, 99, 4.0)]
    scored = fit_baseline(train, ("movie", "user"), 0.0).predict(spark.createDataFrame(rows, SCHEMA))
    out = rmse(scored).first()
    assert (out["n"], out["n_unscored"], out["rmse"]) == (4, 2, None)


def test_best_lambda_ignores_null_scores(spark):
    curve = spark.createDataFrame([(0.0, None), (1.0, 1.0), (2.0, 1.0)], "lambda double, rmse double")
    assert tuple(best_lambda(curve).first()) == (1.0, 1.0)
    empty = spark.createDataFrame([(0.0, None)], "lambda double, rmse double")
    assert tuple(best_lambda(empty).first()) == (None, None)


def test_each_added_effect_lowers_the_error(tables):
    train, test = tables
    curve = {r["lambda"]: r["rmse"] for r in lambda_curve(train, test, ("movie", "user"), [0.0]).collect()}
    movie = {r["lambda"]: r["rmse"] for r in lambda_curve(train, test, ("movie",), [0.0]).collect()}
    assert curve[0.0] < movie[0.0] < 1.0


def test_shrinkage_never_grows_an_effect(tables):
    train, _ = tables
    plain = {r["movie_id"]: r["b_i"] for r in fit_baseline(train, ("movie",), 0.0).movies.collect()}
    for lam in (0.5, 3.0, 10.0):
        for r in fit_baseline(train, ("movie",), lam).movies.collect():
            assert abs(r["b_i"]) <= abs(plain[r["movie_id"]]) + 1e-12
            assert r["b_i"] * plain[r["movie_id"]] >= 0


def test_predictions_keep_rows_and_order_of_columns(tables):
    train, test = tables
    out = fit_baseline(train, ("movie", "user"), 0.0).predict(test.withColumn("extra", F.lit(1)))
    assert out.columns == ["user_id", "movie_id", "rating", "extra", "pred"]
    assert out.count() == 2
