"""Penalty search: the error of every model on a whole lambda grid in one plan.

Only b_i and the denominators depend on lambda, so the grid needs no loop:

1. per movie once: n_i and s_i = t_i - n_i * mu;
2. per user once, one column per lambda:
   U_u(lambda) = sum(rating - mu - s_i / (n_i + lambda)), and n_u;
3. on the scoring rows, one mean squared error per lambda and model, all in
   one aggregate, then one row per (model, lambda).

Passes over the data do not grow with the grid and no row is copied per
lambda. The results are equal to separate fits at each lambda.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starlens.functions.columns import lambda_grid
from starlens.plans.model import mean_and_spread, movie_stats

GRID = lambda_grid()


def _lam(x: float) -> str:
    return str(x).replace(".", "_").replace("-", "m")


@dataclass
class Predictions:
    """Rows to score with what several models predict for them.

    ``models`` names each prediction: (model, lambda, column). ``missing`` tells per model
    when a row has none.
    """

    n_fit: int
    rows: DataFrame
    models: list[tuple[str, float | None, Column]]
    missing: dict[str, Column]

    def squared_errors(self) -> list[Column]:
        """The sum of squared errors of each model, as aggregates ``sse_0``, ``sse_1``, ..."""
        return [F.sum(F.pow(F.col("rating") - pred, 2)).alias(f"sse_{k}") for k, (_, _, pred) in enumerate(self.models)]


def grid_predictions(
    fit: DataFrame,
    score: DataFrame,
    mean: bool = False,
    movie_lambdas: Sequence[float] = (),
    movie_user_lambdas: Sequence[float] = (),
) -> Predictions:
    """What the baselines fitted on ``fit`` predict for ``score``, from sums that all penalties share."""
    mu, n_fit, spread = mean_and_spread(fit)
    mu_c = F.lit(mu).cast("double")
    stats = movie_stats(fit.select("movie_id", "rating")).select(
        "movie_id", "n_i", (F.col("t_i") - F.col("n_i") * mu_c).alias("s_i"))
    x = score.select("user_id", "movie_id", "rating")
    if movie_lambdas or movie_user_lambdas:
        x = spread.join(x, stats, "movie_id", "user_id", "left")
    if movie_user_lambdas:
        fit_j = spread.join(fit.select("user_id", "movie_id", "rating"), stats, "movie_id", "user_id").drop("movie_id")
        # Ratings move to their user one by one: they are narrower than partial sums for every penalty.
        per_user = spread.by(fit_j, "user_id").groupBy("user_id").agg(
            F.count("*").alias("n_u"),
            *[F.sum(F.col("rating") - mu_c - F.col("s_i") / (F.col("n_i") + F.lit(l))).alias(f"u_{_lam(l)}")
              for l in movie_user_lambdas])
        x = spread.join(x, per_user, "user_id", how="left")

    def b_i(l: float) -> Column:
        return F.col("s_i") / (F.col("n_i") + F.lit(float(l)))

    models: list[tuple[str, float | None, Column]] = []
    missing = {}
    if mean:
        missing["mean"] = mu_c.isNull()
        models.append(("mean", None, mu_c))
    if movie_lambdas:
        missing["movie"] = F.col("n_i").isNull()
        models += [("movie", float(l), mu_c + b_i(l)) for l in movie_lambdas]
    if movie_user_lambdas:
        missing["movie_user"] = F.col("n_i").isNull() | F.col("n_u").isNull()
        models += [("movie_user", float(l), mu_c + b_i(l) + F.col(f"u_{_lam(l)}") / (F.col("n_u") + F.lit(float(l))))
                   for l in movie_user_lambdas]
    return Predictions(n_fit, x, models, missing)


def grid_errors(
    fit: DataFrame,
    score: DataFrame,
    mean: bool = False,
    movie_lambdas: Sequence[float] = (),
    movie_user_lambdas: Sequence[float] = (),
) -> DataFrame:
    """Fit on ``fit`` and score ``score`` for every requested model.

    Returns one row per (model, lambda): model is 'mean', 'movie' or
    'movie_user'; n_fit is the number of fitted rows, n that of scored rows,
    n_unscored the rows with no prediction (unknown movie or user), rmse NULL
    when n_unscored > 0.

    A row has no prediction for one penalty if it has none for any, so missing
    ones are counted once per model. That leaves one running sum per penalty,
    few enough for the aggregate to run as generated code.
    """
    found = grid_predictions(fit, score, mean, movie_lambdas, movie_user_lambdas)
    wide = found.rows.agg(
        F.count("*").alias("n"),
        *[F.count_if(c).alias(f"missing_{model}") for model, c in found.missing.items()],
        *found.squared_errors())
    rows = [
        F.struct(
            F.lit(model).alias("model"),
            F.lit(lam).cast("double").alias("lambda"),
            F.lit(found.n_fit).cast("bigint").alias("n_fit"),
            F.col("n").alias("n"),
            F.col(f"missing_{model}").alias("n_unscored"),
            F.when(F.col(f"missing_{model}") == 0, F.sqrt(F.col(f"sse_{k}") / F.col("n"))).alias("rmse"),
        )
        for k, (model, lam, _) in enumerate(found.models)
    ]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def lambda_curve(
    fit: DataFrame,
    score: DataFrame,
    effects: Sequence[str] = ("movie", "user"),
    lambdas: Sequence[float] = GRID,
) -> DataFrame:
    """(lambda, rmse) of the movie or movie + user model at every lambda."""
    if "user" in effects:
        errs = grid_errors(fit, score, movie_user_lambdas=lambdas)
    else:
        errs = grid_errors(fit, score, movie_lambdas=lambdas)
    return errs.select("lambda", "rmse")


def best_lambda(curve: DataFrame) -> DataFrame:
    """One row: the least non-NULL rmse and the smallest lambda having it.

    NULL scores are dropped first; when all are NULL the row is all NULL.
    """
    scored = curve.filter(F.col("rmse").isNotNull())
    return scored.agg(
        F.min_by("lambda", F.struct("rmse", "lambda")).alias("lambda"),
        F.min("rmse").alias("rmse"),
    )


def mark_best(curve: DataFrame) -> DataFrame:
    """The curve with ``is_best``, true on the row that ``best_lambda`` picks.

    The curve has one row per grid value, so a window over all of it is small.
    """
    best = F.min(F.when(F.col("rmse").isNotNull(), F.struct("rmse", "lambda"))).over(Window.partitionBy())
    return curve.withColumn(
        "is_best", F.coalesce(F.col("lambda") == best["lambda"], F.lit(False)))
