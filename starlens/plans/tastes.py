"""Which genres each user likes more or less than the baseline model expects."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.operators.spread import Spread
from starlens.plans import inputs
from starlens.plans.deliveries import delivery_holdout
from starlens.plans.model import fit_baseline
from starlens.workspace import Workspace, publish, publishes


def genre_list(genres: str | Column) -> Column:
    """The different names in a ``|``-separated text."""
    return F.array_distinct(F.filter(F.split(genres, r"\|"), lambda g: g != ""))


def genre_tastes(residuals: DataFrame, movies: DataFrame, lam: float, spread: Spread) -> DataFrame:
    """(user_id, genre, taste, n): a user's mean ``residual`` over a genre's movies, shrunk by ``lam``."""
    rated = spread.join(residuals, movies.select("movie_id", "genres"), "movie_id", "user_id")
    # A rating moves to its user once, and is copied for each genre only there.
    theirs = spread.by(rated.select("user_id", "genres", "residual"), "user_id").select(
        "user_id", F.explode(genre_list("genres")).alias("genre"), "residual")
    return theirs.groupBy("user_id", "genre").agg(
        (F.sum("residual") / (F.count("*") + F.lit(lam))).alias("taste"), F.count("*").alias("n"))


def with_taste(scored: DataFrame, tastes: DataFrame, movies: DataFrame) -> DataFrame:
    """``scored`` with ``pred``: ``baseline`` plus the user's mean taste over the movie's genres, 0 for unknown tastes."""
    genres = movies.select("movie_id", F.explode(genre_list("genres")).alias("genre"))
    liked = scored.select("user_id", "movie_id").join(genres, "movie_id").join(
        tastes.select("user_id", "genre", "taste"), ["user_id", "genre"], "left").groupBy("user_id", "movie_id").agg(
        F.avg(F.coalesce("taste", F.lit(0.0))).alias("liking"))
    return scored.join(liked, ["user_id", "movie_id"], "left").withColumn(
        "pred", F.col("baseline") + F.coalesce("liking", F.lit(0.0))).drop("liking")


@publishes
def genre_taste_on_deliveries(spark: SparkSession, tables_dir: str, lam: float = 3.0, out_dir: str | None = None) -> DataFrame:
    """The later delivered ratings with the baseline's prediction and the one that knows the user's taste.

    It writes ``genre_tastes``, the predictions as ``taste_predictions``, and the errors of both as ``taste_errors``."""
    ws = Workspace(spark)
    clean = ws.stage(inputs.clean(spark, tables_dir).select("user_id", "movie_id", "rating"), "clean")
    movies = inputs.movies(spark, tables_dir)
    model = fit_baseline(clean, ("movie", "user"), lam)
    model.movies = ws.stage(model.movies, "movie_effects")
    model.users = ws.stage(model.users, "user_effects")
    residuals = model.predict(clean).select("user_id", "movie_id", (F.col("rating") - F.col("pred")).alias("residual"))
    tastes = publish(genre_tastes(residuals, movies, lam, model.spread), out_dir, "genre_tastes")
    scoring = delivery_holdout(clean, inputs.deliveries(spark, tables_dir)).filter("warm")
    scored = model.predict(scoring.select("user_id", "movie_id", "rating"), "baseline")
    found = publish(with_taste(scored, tastes, movies), out_dir, "taste_predictions")
    errors = [F.sqrt(F.avg(F.pow(F.col("rating") - F.col(c), 2))).alias(f"rmse_{c}") for c in ("baseline", "pred")]
    publish(found.agg(F.count("*").alias("n"), *errors), out_dir, "taste_errors")
    return found
