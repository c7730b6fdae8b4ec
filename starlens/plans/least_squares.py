"""Movie and user effects as the joint penalized least-squares solution.

With mu fixed, the effects minimize

    sum over ratings (rating - mu - b_i - b_u)^2 + lambda * (sum b_i^2 + sum b_u^2).

For given movie effects the best user effects are the one-pass formula on the
residuals. Putting that formula in leaves a linear system in the movie effects
alone, which is solved by conjugate gradients. One iteration is one join and
two grouped aggregates over the residuals and writes one row per movie, which cuts
the lineage: a lost executor recomputes only the current step.

The system's smallest eigenvalue is at least lambda, so the distance to the
solution is at most the length of the remaining residual over lambda. The loop
stops when that is below ``tol`` and raises an error if it never is.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.plans import inputs
from starlens.plans.fits import effects_long
from starlens.plans.model import global_mean
from starlens.workspace import Workspace


def _users(resid: DataFrame, value: Column, lam: float) -> DataFrame:
    """Per user the shrunk mean of ``value`` over the user's ratings."""
    return resid.groupBy("user_id").agg((F.sum(value) / (F.count("*") + F.lit(lam))).alias("b_u"),
                                        F.count("*").alias("n_u"))


def fit_joint_biases(
    fit: DataFrame, ws: Workspace, lam: float = 3.0, tol: float = 1e-5, max_iter: int = 1000
) -> tuple[DataFrame, DataFrame, int]:
    """(movies(movie_id, b_i, n_i), users(user_id, b_u, n_u), iterations).

    ``lam`` must be above 0. Residuals are hash-partitioned by user once and kept, so
    an iteration moves only per-movie partial sums across the network. An empty
    table gives empty effects.
    """
    if lam <= 0:
        raise ValueError("the joint solution needs a penalty above 0")
    mu, _ = global_mean(fit)
    staged = ws.stage(fit.select("user_id", "movie_id", (F.col("rating") - F.lit(mu)).alias("r")), "ls_residuals")
    resid = staged.repartition("user_id").persist(StorageLevel.MEMORY_AND_DISK)
    w = F.col("n_i") + F.lit(lam)
    start = resid.join(_users(resid, F.col("r"), lam), "user_id").groupBy("movie_id").agg(
        F.count("*").alias("n_i"), F.sum(F.col("r") - F.col("b_u")).alias("rest"))
    state = ws.stage(start.select("movie_id", "n_i", F.lit(0.0).alias("b_i"), "rest", (F.col("rest") / w).alias("way")),
                     "ls_movies_0")
    left = state.agg(F.sqrt(F.sum(F.col("rest") ** 2))).first()[0] or 0.0
    turn = 0
    while left / lam >= tol:
        turn += 1
        if turn > max_iter:
            raise RuntimeError(f"effects are still up to {left / lam:.2g} off after {max_iter} iterations")
        moved = resid.join(state.select("movie_id", "way"), "movie_id")
        back = moved.join(_users(moved, F.col("way"), lam), "user_id").groupBy("movie_id").agg(F.sum("b_u").alias("back"))
        step = ws.stage(state.join(back, "movie_id").withColumn("pull", w * F.col("way") - F.col("back")).drop("back"),
                        f"ls_step_{turn}")
        s = step.agg(F.sum(F.col("rest") ** 2 / w).alias("rest"), F.sum(F.col("way") * F.col("pull")).alias("bend")).first()
        size = s["rest"] / s["bend"]
        step = step.withColumn("b_i", F.col("b_i") + F.lit(size) * F.col("way")) \
            .withColumn("rest", F.col("rest") - F.lit(size) * F.col("pull"))
        t = step.agg(F.sum(F.col("rest") ** 2 / w).alias("rest"), F.sqrt(F.sum(F.col("rest") ** 2)).alias("left")).first()
        left = t["left"]
        state = step.withColumn("way", F.col("rest") / w + F.lit(t["rest"] / s["rest"]) * F.col("way")).drop("pull")
    movies = ws.stage(state.select("movie_id", "b_i", "n_i"), "ls_movies")
    users = ws.stage(_users(resid.join(movies, "movie_id"), F.col("r") - F.col("b_i"), lam), "ls_users")
    resid.unpersist()
    return movies, users, turn


def fit_biases_least_squares(spark: SparkSession, tables_dir: str, lam: float = 3.0) -> DataFrame:
    """Jointly fitted effects (effect_of, id, effect, n) with penalty lam."""
    ws = Workspace(spark)
    clean = ws.stage(inputs.clean(spark, tables_dir), "clean")
    movies, users, _ = fit_joint_biases(clean, ws, lam)
    return effects_long(movies, users)
