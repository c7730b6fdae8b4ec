"""Additive baselines: rating ~ mu + b_i (movie) + b_u (user).

All models are one formula; the plain ones are lambda = 0:

    mu  = mean(rating)
    b_i = sum(rating - mu) / (n_i + lambda)          over the movie's rows
    b_u = sum(rating - mu - b_i) / (n_u + lambda)    over the user's rows

It is one pass, movies first and users second; it is not iterated to a joint
least-squares fit (see ``least_squares`` for that).

Movie effects come from the sufficient statistics (n_i, t_i = sum of
ratings): b_i = (t_i - n_i * mu) / (n_i + lambda). The statistics are one
partial aggregate, so a hot movie costs no more than any other. Where effects
are attached to single ratings, a hot movie's ratings are spread over tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlens.operators.spread import Spread, popular_keys, spread_of


def global_mean(fit: DataFrame) -> tuple[float | None, int]:
    """Mean rating and row count; two scalars from one aggregate."""
    row = fit.agg(F.avg("rating").alias("mu"), F.count("*").alias("n")).first()
    return row["mu"], int(row["n"])


def movie_stats(fit: DataFrame) -> DataFrame:
    """Per movie: n_i (rows) and t_i (sum of ratings)."""
    return fit.groupBy("movie_id").agg(
        F.count("*").alias("n_i"), F.sum("rating").alias("t_i"))


def mean_and_spread(fit: DataFrame) -> tuple[float | None, int, Spread]:
    """``global_mean`` and how to deal out ratings like these for joins, from one aggregate."""
    row = movie_stats(fit).agg(
        (F.sum("t_i") / F.sum("n_i")).alias("mu"), F.coalesce(F.sum("n_i"), F.lit(0)).alias("n"),
        F.coalesce(F.max("n_i"), F.lit(0)).alias("most"), popular_keys("movie_id", "n_i").alias("popular")).first()
    return row["mu"], row["n"], spread_of(fit, row["n"], row["most"], row["popular"])


def shrunk(total: Column, n: Column, mu: float, lam: float) -> Column:
    """(total - n * mu) / (n + lam): a mean residual shrunk toward zero."""
    return (total - n * F.lit(mu)) / (n + F.lit(float(lam)))


def movie_effects(fit: DataFrame, mu: float, lam: float = 0.0) -> DataFrame:
    """(movie_id, b_i, n_i) with penalty ``lam``."""
    return movie_stats(fit).select(
        "movie_id", shrunk(F.col("t_i"), F.col("n_i"), mu, lam).alias("b_i"), "n_i")


def user_effects(fit: DataFrame, movies: DataFrame, mu: float, spread: Spread, lam: float = 0.0) -> DataFrame:
    """(user_id, b_u, n_u): each user's mean residual after mu and b_i."""
    rated = fit.select("user_id", "movie_id", "rating")
    resid = spread.join(rated, movies.select("movie_id", "b_i"), "movie_id", "user_id").select(
        "user_id", (F.col("rating") - F.lit(mu) - F.col("b_i")).alias("r"))
    return spread.by(resid, "user_id").groupBy("user_id").agg(
        (F.sum("r") / (F.count("*") + F.lit(float(lam)))).alias("b_u"),
        F.count("*").alias("n_u"))


@dataclass
class Baseline:
    """A fitted baseline. ``movies``/``users`` are None for the models
    without that effect."""

    mu: float | None
    n: int
    lam: float
    spread: Spread
    movies: DataFrame | None = None
    users: DataFrame | None = None

    def predict(self, df: DataFrame, out: str = "pred") -> DataFrame:
        """``df`` plus ``pred`` = mu (+ b_i) (+ b_u), unclipped.

        The prediction is NULL when the row's movie or user was not in the
        fitting set. Effects are attached with left joins, one per effect.
        """
        pred = F.lit(self.mu).cast("double")
        x = df
        if self.movies is not None:
            x = self.spread.join(x, self.movies.select("movie_id", F.col("b_i").alias("_b_i")), "movie_id", "user_id", "left")
            pred = pred + F.col("_b_i")
        if self.users is not None:
            x = self.spread.join(x, self.users.select("user_id", F.col("b_u").alias("_b_u")), "user_id", how="left")
            pred = pred + F.col("_b_u")
        return x.withColumn(out, pred).drop("_b_i", "_b_u").select(*df.columns, out)


def fit_baseline(fit: DataFrame, effects: Sequence[str] = ("movie", "user"), lam: float = 0.0) -> Baseline:
    """Fit mu and the requested effects ('movie', 'user') with penalty lam."""
    if "user" in effects and "movie" not in effects:
        raise ValueError("user effects are fitted on top of movie effects")
    mu, n, spread = mean_and_spread(fit)
    model = Baseline(mu=mu, n=n, lam=lam, spread=spread)
    if "movie" in effects:
        model.movies = movie_effects(fit, mu, lam)
    if "user" in effects:
        model.users = user_effects(fit, model.movies, mu, spread, lam)
    return model


def rmse(scored: DataFrame, label: str = "rating", pred: str = "pred") -> DataFrame:
    """One row: n, n_unscored (NULL predictions) and rmse.

    rmse = sqrt(mean((label - pred)^2)); it is NULL when any prediction is
    NULL, instead of silently averaging over the scored rows only.
    """
    err = F.pow(F.col(label) - F.col(pred), 2)
    agg = scored.agg(
        F.count("*").alias("n"),
        F.sum(F.when(F.col(pred).isNull(), 1).otherwise(0)).cast("bigint").alias("n_unscored"),
        F.avg(err).alias("_mse"),
    )
    return agg.select(
        "n",
        F.coalesce("n_unscored", F.lit(0)).cast("bigint").alias("n_unscored"),
        F.when(F.coalesce("n_unscored", F.lit(0)) == 0, F.sqrt("_mse")).alias("rmse"),
    )
