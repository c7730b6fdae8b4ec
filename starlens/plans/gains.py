"""Is one model's lower error on the later deliveries more than chance?"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.plans import inputs
from starlens.plans.deliveries import REG_LAMBDA, delivery_holdout
from starlens.plans.tuning import grid_predictions
from starlens.workspace import Workspace

NAMES = {("mean", None): "mean", ("movie", 0.0): "movie", ("movie_user", 0.0): "movie_user",
         ("movie", REG_LAMBDA): "movie_reg", ("movie_user", REG_LAMBDA): "movie_user_reg"}


def poisson_weight(*keys: str | Column) -> Column:
    """How often a hash of ``keys`` is drawn if it is drawn once on average: 0, 1, 2, ..."""
    chances = [math.exp(-1) / math.factorial(k) for k in range(14)]  # the rest is below the hash's steps
    steps = 1 << 32
    at = F.pmod(F.xxhash64(*keys), F.lit(steps))
    return sum((at >= int(sum(chances[:k + 1]) * steps)).cast("int") for k in range(len(chances)))


def gain_intervals(errors: DataFrame, models: list[str], draws: int = 1000, seed: int = 1) -> DataFrame:
    """(base, model, n_users, gain, gain_low, gain_high) for every two of ``models``, the earlier one being ``base``.

    ``errors`` has per ``user_id`` the number of scored rows ``n`` and a sum of squared errors
    ``sse_0``, ... per model. The interval is that of ``draws`` samples of users. Instead of drawing users
    one by one, each sample gives every user a Poisson weight from a hash, so all samples
    are added up in one pass, whose partial sums are all that moves.
    """
    sums = ["n", *(f"sse_{k}" for k in range(len(models)))]

    def gains() -> Column:
        rmse = [F.sqrt(F.try_divide(F.col(c), F.col("n"))) for c in sums[1:]]
        return F.array(*(rmse[i] - rmse[j] for i in range(len(models)) for j in range(i + 1, len(models))))

    total = errors.agg(F.count("*").alias("n_users"), *(F.sum(c).alias(c) for c in sums)).select("n_users", gains().alias("gain"))
    weight = poisson_weight(F.lit(seed), "draw", "user_id")
    drawn = errors.select("*", F.explode(F.sequence(F.lit(1), F.lit(draws))).alias("draw")).select(
        "draw", *sums, weight.alias("w")).where("w > 0").groupBy("draw").agg(*(F.sum(F.col("w") * F.col(c)).alias(c) for c in sums))
    pairs = [(a, b) for i, a in enumerate(models) for b in models[i + 1:]]
    gain = drawn.select(gains().alias("gain"))
    # one row of bounds, for one row of totals
    bounds = gain.agg(*(F.percentile(F.col("gain")[k], [0.025, 0.975]).alias(f"b{k}") for k in range(len(pairs)))).first()
    totals = total.first()

    def row(k: int) -> tuple:
        low, high = bounds[k] or (None, None)
        return (*pairs[k], totals["n_users"], totals["gain"][k], low and round(low, 9), high and round(high, 9))

    return errors.sparkSession.createDataFrame(
        [row(k) for k in range(len(pairs))],
        "base string, model string, n_users bigint, gain double, gain_low double, gain_high double")


def model_gain_intervals(spark: SparkSession, tables_dir: str, draws: int = 1000, seed: int = 1) -> DataFrame:
    """How much lower each baseline's error is than an earlier one's, with a 95 % interval over the scored users."""
    ws = Workspace(spark)
    clean = ws.stage(inputs.clean(spark, tables_dir).select("user_id", "movie_id", "rating"), "clean")
    scoring = delivery_holdout(clean, inputs.deliveries(spark, tables_dir)).filter("warm")
    lams = [0.0, REG_LAMBDA]
    found = grid_predictions(clean, scoring, mean=True, movie_lambdas=lams, movie_user_lambdas=lams)
    per_user = ws.stage(found.rows.groupBy("user_id").agg(F.count("*").alias("n"), *found.squared_errors()), "user_errors")
    given = [NAMES[model, lam] for model, lam, _ in found.models]
    in_order = list(NAMES.values())
    errors = per_user.select("user_id", "n", *(F.col(f"sse_{given.index(m)}").alias(f"sse_{k}") for k, m in enumerate(in_order)))
    return gain_intervals(errors, in_order, draws, seed)
