"""The whole movie-rating study as one restartable job.

load catalogue -> clean snapshot -> rated table -> outer holdout (dev,
validation) -> inner holdout (train, test) -> fits and lambda sweeps ->
final validation sweep -> leaderboard.

Every step writes its table under one folder. A rerun over the same inputs
and seeds finds that folder (its name is derived from them), reuses each
completed table and continues after the last one, so a job stopped at any
point restarts where it was and returns the same leaderboard. The published
tables are also the ones that later steps read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.plans import inputs
from starlens.plans.leaderboard import leaderboard_rows, study_errors
from starlens.plans.splits import INNER, OUTER, Splits
from starlens.plans.tuning import GRID, mark_best
from starlens.sources.catalogue import parse_movie_lines, read_movie_text
from starlens.sources.deliveries import parse_rating_lines, read_rating_text
from starlens.sources.snapshot import clean_ratings
from starlens.workspace import Workspace, fingerprint, input_fingerprint, read_table, shared_dir

TABLE_NAMES = [
    "movies", "rejected_movie_lines", "clean_ratings", "rated", "dev", "validation", "train", "test", "errors",
    "movie_lambda_curve", "movie_user_lambda_curve", "validation_lambda_curve", "leaderboard",
]


def run_study(ws: Workspace, movie_lines: DataFrame, ratings: DataFrame, outer=OUTER, inner=INNER, grid=GRID) -> None:
    """Run (or resume) the study of raw ratings, writing its tables to ``ws``."""
    movies = ws.table("movies", lambda: parse_movie_lines(movie_lines)[0])
    ws.table("rejected_movie_lines", lambda: parse_movie_lines(movie_lines)[1])
    clean = ws.table("clean_ratings", lambda: clean_ratings(ratings))
    rated = ws.table("rated", lambda: inputs.with_titles(clean, movies))
    splits = Splits(rated, ws, outer, inner, write_parts=True)
    errs = ws.table("errors", lambda: study_errors(splits, movie_lambdas=grid, grid=grid))
    on_test = errs.filter(F.col("eval_set") == "test")
    ws.table("movie_lambda_curve", lambda: on_test.filter(F.col("model") == "movie").select("lambda", "rmse"))
    ws.table("movie_user_lambda_curve",
             lambda: on_test.filter(F.col("model") == "movie_user").select("lambda", "rmse"))
    ws.table("validation_lambda_curve", lambda: mark_best(
        errs.filter(F.col("eval_set") == "validation").select("lambda", "rmse")))
    ws.table("leaderboard", lambda: leaderboard_rows(errs))


def _folder(spark: SparkSession, out_dir: str | None, name: str) -> Workspace:
    return Workspace(spark, f"{(out_dir or shared_dir(spark)).rstrip('/')}/{name}", resume=True)


def movie_rating_study(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the study and return its leaderboard.

    The tables go to a folder named after the inputs and seeds, below ``out_dir`` or
    the session's shared folder, so that reruns resume and changed inputs start afresh.
    """
    ws = _folder(spark, out_dir, f"movie_rating_study-{input_fingerprint(spark, tables_dir, OUTER, INNER, GRID)}")
    lines = read_table(spark, tables_dir, "movie_lines").select("line_id", "line")
    run_study(ws, lines, inputs.ratings(spark, tables_dir))
    return ws.read("leaderboard").orderBy("step")


def study_text_files(spark: SparkSession, ratings_path: str, movies_path: str, out_dir: str | None = None) -> DataFrame:
    """The study of two raw ``::`` text files, each a file or a folder of them.

    Malformed rating lines are written with their text as ``rejected_rating_lines``.
    The leaderboard also says how many ratings each row was fitted on and scored on.
    """
    made_from = fingerprint(spark, [ratings_path, movies_path], OUTER, INNER, GRID)
    ws = _folder(spark, out_dir, f"text_study-{made_from}")
    valid, rejected = parse_rating_lines(read_rating_text(spark, ratings_path))
    ws.table("rejected_rating_lines", lambda: rejected)
    run_study(ws, read_movie_text(spark, movies_path), valid)
    counts = ws.read("errors").groupBy("eval_set").agg(F.max("n_fit").alias("n_fit"), F.max("n").alias("n_scored"))
    return ws.read("leaderboard").join(counts, "eval_set").select(
        "step", "method", "eval_set", "lambda", "rmse", "n_fit", "n_scored").orderBy("step")
