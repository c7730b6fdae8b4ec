"""The nightly run: score a day's delivered ratings, merge them, refit.

Every delivery file is scored by two models: one fitted on the ratings known before
that file, and the one of the snapshot, which ages. A backlog of files is worked
off in steps of many files. A step does not refit the whole model per file: it
keeps for every rating the files between which it was the latest of its pair,
adds up movie counts and sums per file, and computes user effects only for
the users that a file has ratings of.

The results of a step are stored under a digest of the snapshot and of all files so
far. The files of a step are finished together, and a stopped run goes on behind the last
table that its step has written. A new file costs one file's work, and changed
inputs are never mistaken for finished ones.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starlens.operators.latest import latest_per_key, nulls_oldest
from starlens.plans import inputs
from starlens.plans.fits import effects_long
from starlens.plans.model import Baseline, fit_baseline
from starlens.plans.tables import MERGED_COLUMNS, merge_latest
from starlens.workspace import Workspace, input_fingerprint, read_table, shared_dir


def delivery_files(lines: DataFrame) -> list[tuple[str, str]]:
    """Name and digest of each delivery file in order of name: one short row per day."""
    line = F.xxhash64("line_id", "line").cast("decimal(38,0)")
    found = lines.groupBy("file_name").agg(F.count("*").alias("n"), F.sum(line).alias("digest"))
    return [(r["file_name"], f"{r['n']}:{r['digest']}") for r in found.orderBy("file_name").collect()]


def rating_versions(base: DataFrame, lines: DataFrame, first: int) -> DataFrame:
    """Every rating that was the latest of its user and movie before some file.

    ``lines`` are valid lines with the number of their file, ``at``, from ``first`` on. A
    version counts for the files ``since`` <= file < ``until``; the ones still valid
    after the last file have no ``until``. The order is that of merged deliveries.
    """
    # Of a file's lines for one pair only the latest can count; the others end in the tasks that read them.
    new = latest_per_key(lines, ["user_id", "movie_id", "at"], [F.col("rated_at"), F.col("line_id"), F.col("rating")],
                         ["rating", "rated_at", "line_id"]).withColumn("source", F.lit("delivery"))
    both = base.select(*MERGED_COLUMNS, F.lit(first - 1).alias("at")).unionByName(new.select(*MERGED_COLUMNS, "at"))
    rank = F.struct(*nulls_oldest("rated_at"), F.col("source") == "delivery", F.coalesce("line_id", F.lit(-1)), "rating")
    pair = Window.partitionBy("user_id", "movie_id").orderBy("at")
    so_far = pair.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        both.withColumn("rank", rank).withColumn("best", F.max("rank").over(so_far)).where("rank = best")
        .withColumn("until", F.lead("at").over(pair) + 1)
        .select(*MERGED_COLUMNS, (F.col("at") + 1).alias("since"), "until")
    )


def movie_effects_by_file(versions: DataFrame, first: int, end: int, lam: float) -> tuple[DataFrame, DataFrame]:
    """Means (at, n_base, mu) and movie effects (movie_id, at, mu, b_i) before each file from ``first`` to ``end`` - 1."""
    came = versions.select("movie_id", F.col("since").alias("at"), F.lit(1).alias("n"), F.col("rating").alias("t"))
    went = versions.where("until IS NOT NULL").select("movie_id", F.col("until").alias("at"), F.lit(-1), -F.col("rating"))
    steps = came.union(went).groupBy("movie_id", "at").agg(F.sum("n").alias("n"), F.sum("t").alias("t"))
    movie = Window.partitionBy("movie_id").orderBy("at")
    totals = steps.select("movie_id", "at", F.sum("n").over(movie).alias("n"), F.sum("t").over(movie).alias("t"),
                          F.coalesce(F.lead("at").over(movie), F.lit(end)).alias("next")).where(F.col("at") < end)
    daily = totals.select("movie_id", "n", "t", F.explode(F.sequence("at", F.least("next", F.lit(end)) - 1)).alias("at"))
    means = daily.groupBy("at").agg(F.sum("n").alias("n_base"), (F.sum("t") / F.sum("n")).alias("mu"))
    # one row per file of the step
    effects = daily.join(F.broadcast(means), "at").select(
        "movie_id", "at", "mu", ((F.col("t") - F.col("n") * F.col("mu")) / (F.col("n") + F.lit(lam))).alias("b_i"))
    return means, effects


def score_files(versions: DataFrame, lines: DataFrame, snapshot: Baseline, ws: Workspace, first: int, end: int,
                lam: float) -> DataFrame:
    """(at, n_valid, n_scored, n_base, rmse_fresh, rmse_snapshot) for each file from ``first`` to ``end`` - 1."""
    means, effects = movie_effects_by_file(versions, first, end, lam)
    effects = ws.stage(effects, f"movie_effects_{first}")
    known = lines.join(snapshot.users.select("user_id"), "user_id", "left_semi").join(
        snapshot.movies.select("movie_id"), "movie_id", "left_semi")
    known = ws.stage(known.select("user_id", "movie_id", "rating", "at"), f"scored_lines_{first}")
    asked = known.select("user_id", "at").distinct()
    theirs = versions.join(asked, "user_id").where("since <= at AND (until IS NULL OR at < until)")
    users = theirs.join(effects, ["movie_id", "at"]).groupBy("user_id", "at").agg(
        (F.sum(F.col("rating") - F.col("mu") - F.col("b_i")) / (F.count("*") + F.lit(lam))).alias("b_u"))
    scored = snapshot.predict(known, "old").join(effects, ["movie_id", "at"]).join(users, ["user_id", "at"])
    fresh = F.col("rating") - F.col("mu") - F.col("b_i") - F.col("b_u")
    errors = scored.groupBy("at").agg(
        F.count("*").alias("n_scored"), F.sqrt(F.avg(fresh * fresh)).alias("rmse_fresh"),
        F.sqrt(F.avg(F.pow(F.col("rating") - F.col("old"), 2))).alias("rmse_snapshot"))
    valid = lines.groupBy("at").agg(F.count("*").alias("n_valid"))
    files = lines.sparkSession.range(first, end).select(F.col("id").cast("int").alias("at"))
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_valid", "n_scored", "n_base")]
    return files.join(valid, "at", "left").join(errors, "at", "left").join(means, "at", "left").select(
        "at", *counts, "rmse_fresh", "rmse_snapshot")


def daily_model_refresh(spark: SparkSession, tables_dir: str, lam: float = 3.0, files_per_step: int = 64,
                        out_dir: str | None = None) -> DataFrame:
    """Per delivery file: valid and scored lines, ratings in the base before it, and the errors
    of the model refitted on that base and of the snapshot's model.

    Below ``out_dir`` or the session's shared folder it writes the rejected lines, the merged
    ratings and the effects refitted on them, after the last file.
    """
    made_from = input_fingerprint(spark, tables_dir, lam, tables=("ratings",))
    root = f"{(out_dir or shared_dir(spark)).rstrip('/')}/daily_model_refresh-{made_from}"
    ws = Workspace(spark, root, resume=True)
    files = delivery_files(read_table(spark, tables_dir, "rating_lines"))

    def upto(n: int) -> Workspace:
        """The tables as they are after the first ``n`` files."""
        return Workspace(spark, f"{root}/{n}-{hashlib.sha1(repr(files[:n]).encode()).hexdigest()[:16]}", resume=True)

    clean = ws.table("clean_ratings", lambda: inputs.clean(spark, tables_dir))
    snapshot = fit_baseline(clean, ("movie", "user"), lam)
    snapshot.movies = ws.table("snapshot_movie_effects", lambda: snapshot.movies)
    snapshot.users = ws.table("snapshot_user_effects", lambda: snapshot.users)
    numbers = spark.createDataFrame([(name, i) for i, (name, _) in enumerate(files)], "file_name string, at int")
    lines = inputs.deliveries(spark, tables_dir).join(F.broadcast(numbers), "file_name")

    done = next((n for n in range(len(files), 0, -1) if upto(n).exists("scores")), 0)
    while done < len(files):
        end = min(done + files_per_step, len(files))
        before, now = upto(done), upto(end)
        old = before.read("versions").where("until IS NULL") if done else merge_latest(clean, lines.limit(0))
        new = lines.where(F.col("at").between(done, end - 1))
        versions = now.table("versions", lambda: rating_versions(old, new, done))
        scores = score_files(versions, new, snapshot, now, done, end, lam)
        now.table("scores", lambda: before.read("scores").unionByName(scores) if done else scores)
        done = end

    last = upto(done)
    last.table("rejected_delivery_lines", lambda: inputs.rejected_delivery_lines(spark, tables_dir))
    if done:
        merged = last.table("merged_ratings", lambda: last.read("versions").where("until IS NULL").select(*MERGED_COLUMNS))
    else:
        merged = last.table("merged_ratings", lambda: merge_latest(clean, lines))
    model = fit_baseline(merged, ("movie", "user"), lam)
    last.table("effects", lambda: effects_long(model.movies, model.users))
    if not done:
        return spark.createDataFrame([], "file_name string, n_valid bigint, n_scored bigint, n_base bigint, "
                                         "rmse_fresh double, rmse_snapshot double")
    return last.read("scores").join(numbers, "at").select(
        "file_name", "n_valid", "n_scored", "n_base", "rmse_fresh", "rmse_snapshot")
