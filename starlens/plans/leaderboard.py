"""Scoring the baselines on the study's splits: sweeps, the best penalty,
the final validation score and the leaderboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.functions.columns import bin_index
from starlens.plans.model import fit_baseline
from starlens.plans.splits import Splits, scoring_splits
from starlens.plans.tuning import GRID, best_lambda as _best, grid_errors, lambda_curve, mark_best
from starlens.workspace import Workspace, publish, publishes

METHODS = {
    1: "Just the average",
    2: "MovieEffectModel",
    3: "Movie + User Effects Model",
    4: "Regularized Movie Effect Model",
    5: "Regularized Movie + User Effect Model",
    6: "Regularized Movie + User Effect Model",
}
FIXED_LAMBDA = 3.0


def rmse_train_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """n, n_unscored and rmse of the plain movie + user model, train -> test."""
    s = scoring_splits(spark, tables_dir)
    return grid_errors(s.train, s.test, movie_user_lambdas=[0.0]).select("n", "n_unscored", "rmse")


@publishes
def sweep_movie_lambda(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Test rmse of the shrunk movie-effect model at every lambda of the grid."""
    s = scoring_splits(spark, tables_dir)
    return publish(lambda_curve(s.train, s.test, ("movie",), GRID), out_dir, "movie_lambda_curve")


@publishes
def sweep_movie_user_lambda(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Test rmse of the shrunk movie + user model at every lambda of the grid."""
    s = scoring_splits(spark, tables_dir)
    return publish(lambda_curve(s.train, s.test, ("movie", "user"), GRID), out_dir, "movie_user_lambda_curve")


def best_lambda(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least test rmse of the movie + user sweep and its smallest lambda."""
    return _best(sweep_movie_user_lambda(spark, tables_dir))


@publishes
def final_validation_sweep(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Refit on dev at every lambda and score validation; best row marked.
    The lambda is chosen on validation itself, so its rmse is optimistic."""
    s = scoring_splits(spark, tables_dir)
    curve = mark_best(lambda_curve(s.dev, s.validation, ("movie", "user"), GRID))
    return publish(curve, out_dir, "validation_lambda_curve")


def final_score(splits: Splits, lam: float) -> DataFrame:
    """Fit on dev with a penalty chosen beforehand and score validation once."""
    errs = grid_errors(splits.dev, splits.validation, movie_user_lambdas=[lam])
    return errs.select("lambda", "n", "n_unscored", "rmse")


def final_validation_fixed_lambda(spark: SparkSession, tables_dir: str, lam: float | None = None) -> DataFrame:
    """Unbiased final score. Without ``lam`` the penalty is the best one on
    test, chosen before validation is looked at."""
    s = scoring_splits(spark, tables_dir)
    if lam is None:
        curve = lambda_curve(s.train, s.test, ("movie", "user"), GRID)
        lam = _best(curve).first()["lambda"]
        lam = 0.0 if lam is None else float(lam)
    return final_score(s, lam)


def _row(errs: DataFrame, step: int, eval_set: str, model: str, lam: float | None) -> DataFrame:
    picked = errs.filter((F.col("eval_set") == eval_set) & (F.col("model") == model))
    if lam is None and model != "mean":
        picked = _best(picked.select("lambda", "rmse"))
    elif lam is not None:
        picked = picked.filter(F.col("lambda") == lam)
    return picked.select(
        F.lit(step).cast("int").alias("step"),
        F.lit(METHODS[step]).alias("method"),
        F.lit(eval_set).alias("eval_set"),
        (F.lit(None).cast("double") if model == "mean" else F.col("lambda")).alias("lambda"),
        F.col("rmse"),
    )


def study_errors(splits: Splits, movie_lambdas=(0.0, FIXED_LAMBDA), grid=GRID) -> DataFrame:
    """Errors of all models the study compares, tagged with eval_set.

    All test errors (mean, movie, movie + user on the grid) come from one
    aggregate over test, and the validation curve from one over validation.
    """
    on_test = grid_errors(splits.train, splits.test, mean=True,
                          movie_lambdas=list(movie_lambdas), movie_user_lambdas=grid)
    on_validation = grid_errors(splits.dev, splits.validation, movie_user_lambdas=grid)
    return on_test.withColumn("eval_set", F.lit("test")).unionByName(
        on_validation.withColumn("eval_set", F.lit("validation")))


def leaderboard(splits: Splits, ws: Workspace, grid=GRID) -> DataFrame:
    """The six labelled error rows, in order. The few error rows are written
    once and the six rows read from them."""
    return leaderboard_rows(ws.stage(study_errors(splits, grid=grid), "errors"))


def leaderboard_rows(errs: DataFrame) -> DataFrame:
    """The six leaderboard rows from the study's error table."""
    rows = [
        _row(errs, 1, "test", "mean", None),
        _row(errs, 2, "test", "movie", 0.0),
        _row(errs, 3, "test", "movie_user", 0.0),
        _row(errs, 4, "test", "movie", FIXED_LAMBDA),
        _row(errs, 5, "test", "movie_user", None),
        _row(errs, 6, "validation", "movie_user", None),
    ]
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out.orderBy("step")


@publishes
def model_leaderboard(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The six labelled error rows comparing the baselines, in order."""
    ws = Workspace(spark)
    return publish(leaderboard(scoring_splits(spark, tables_dir, ws), ws), out_dir, "leaderboard")


def effects_gain_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leaderboard rows 1-3: how much movie and user effects improve on the
    average. Only the three models needed are scored."""
    ws = Workspace(spark)
    s = scoring_splits(spark, tables_dir, ws)
    errs = ws.stage(grid_errors(s.train, s.test, mean=True, movie_lambdas=[0.0], movie_user_lambdas=[0.0])
                    .withColumn("eval_set", F.lit("test")), "errors")
    rows = [
        _row(errs, 1, "test", "mean", None),
        _row(errs, 2, "test", "movie", 0.0),
        _row(errs, 3, "test", "movie_user", 0.0),
    ]
    return rows[0].unionByName(rows[1]).unionByName(rows[2]).orderBy("step")


def error_by_user_activity(spark: SparkSession, tables_dir: str, bins: int = 10) -> DataFrame:
    """Test error of the mean, movie and movie + user models (lambda 0) per
    band of user activity: bands are equal-width in log10 of the user's
    number of train ratings. Shows for which users the user effect pays off.

    One row per (band, model): band, lo_ratings and hi_ratings (the band's
    edges in ratings), model, n (test rows) and rmse.
    """
    ws = Workspace(spark)
    s = scoring_splits(spark, tables_dir, ws)
    train, test = s.train, s.test
    activity = train.groupBy("user_id").agg(F.count("*").alias("n_u"))
    bounds = activity.agg(F.min(F.log10("n_u")).alias("lo"), F.max(F.log10("n_u")).alias("hi")).first()
    lo, hi = bounds["lo"] or 0.0, bounds["hi"] or 0.0  # no user has a rating in an empty train set
    width = (hi - lo) / bins
    banded = test.join(activity, "user_id").withColumn(
        "band", bin_index(F.log10("n_u"), F.lit(lo), F.lit(hi), bins))
    # the plain movie model's b_i is the movie + user model's, so one fit
    # gives all three predictions
    model = fit_baseline(train, ("movie", "user"), 0.0)
    mu = F.lit(model.mu).cast("double")
    scored = (
        banded.select("user_id", "movie_id", "rating", "band")
        .join(model.movies.select("movie_id", "b_i"), "movie_id", "left")
        .join(model.users.select("user_id", "b_u"), "user_id", "left")
    )
    rows = [
        F.struct(F.lit("mean").alias("model"), mu.alias("pred")),
        F.struct(F.lit("movie").alias("model"), (mu + F.col("b_i")).alias("pred")),
        F.struct(F.lit("movie_user").alias("model"), (mu + F.col("b_i") + F.col("b_u")).alias("pred")),
    ]
    long = scored.select("band", "rating", F.explode(F.array(*rows)).alias("m")).select(
        "band", "rating", "m.model", "m.pred")
    return long.groupBy("band", "model").agg(
        F.count("*").alias("n"),
        F.sqrt(F.avg(F.pow(F.col("rating") - F.col("pred"), 2))).alias("rmse"),
    ).select(
        "band",
        F.pow(F.lit(10.0), F.lit(lo) + F.col("band") * F.lit(width)).alias("lo_ratings"),
        F.pow(F.lit(10.0), F.lit(lo) + (F.col("band") + 1) * F.lit(width)).alias("hi_ratings"),
        "model", "n", "rmse",
    )
