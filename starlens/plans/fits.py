"""Jobs that fit the baselines on the clean ratings and predict deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.plans import inputs
from starlens.plans.model import Baseline, fit_baseline, global_mean, movie_effects
from starlens.workspace import Workspace


def snapshot_model(spark: SparkSession, tables_dir: str, lam: float) -> Baseline:
    """The movie + user model of the clean ratings, which are written once, as fitting reads them several times."""
    clean = inputs.clean(spark, tables_dir).select("user_id", "movie_id", "rating")
    return fit_baseline(Workspace(spark).stage(clean, "clean"), ("movie", "user"), lam)


def fit_global_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: mu (mean clean rating) and n (clean ratings)."""
    return inputs.clean(spark, tables_dir).agg(F.avg("rating").alias("mu"), F.count("*").alias("n"))


def fit_regularized_movie_effects(spark: SparkSession, tables_dir: str, lam: float = 3.0) -> DataFrame:
    """(movie_id, b_i, n_i) shrunk with penalty lam."""
    clean = inputs.clean(spark, tables_dir)
    mu, _ = global_mean(clean)
    return movie_effects(clean, mu, lam)


def fit_movie_effects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(movie_id, b_i, n_i): each movie's mean deviation from mu."""
    return fit_regularized_movie_effects(spark, tables_dir, 0.0)


def fit_movie_user_effects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(user_id, b_u, n_u): each user's mean residual after mu and b_i."""
    return snapshot_model(spark, tables_dir, 0.0).users


def effects_long(movies: DataFrame, users: DataFrame) -> DataFrame:
    """Movie and user effects in one table (effect_of, id, effect, n)."""
    m = movies.select(F.lit("movie").alias("effect_of"), F.col("movie_id").alias("id"),
                      F.col("b_i").alias("effect"), F.col("n_i").alias("n"))
    u = users.select(F.lit("user").alias("effect_of"), F.col("user_id").alias("id"),
                     F.col("b_u").alias("effect"), F.col("n_u").alias("n"))
    return m.unionByName(u)


def fit_regularized_movie_user_effects(spark: SparkSession, tables_dir: str, lam: float = 3.0) -> DataFrame:
    """Movie and user effects shrunk by one shared penalty, users built on
    the shrunk movie effects."""
    model = snapshot_model(spark, tables_dir, lam)
    return effects_long(model.movies, model.users)


def predict_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prediction mu + b_i + b_u (lambda 0, fitted on the clean snapshot) for
    every valid delivery line; NULL for an unknown movie or user."""
    model = snapshot_model(spark, tables_dir, 0.0)
    lines = inputs.deliveries(spark, tables_dir).select("line_id", "user_id", "movie_id", "rating")
    return model.predict(lines).select("line_id", "user_id", "movie_id", "rating", "pred")
