"""Approximate profiles for inputs too large for exact distinct counts,
ranks or quantiles. Each runs in bounded memory per task."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.plans import inputs


def approx_distinct_counts(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct users, movies and user-movie pairs
    of the raw snapshot (relative standard deviation ``rsd``)."""
    r = inputs.ratings(spark, tables_dir)
    pair = F.when(F.col("movie_id").isNotNull(), F.struct("user_id", "movie_id"))
    return r.agg(
        F.approx_count_distinct("user_id", rsd).alias("n_users"),
        F.approx_count_distinct("movie_id", rsd).alias("n_movies"),
        F.approx_count_distinct(pair, rsd).alias("n_pairs"),
    )


def frequent_movies(ratings: DataFrame, min_share: float, tracked: int = 10_000) -> DataFrame:
    """Movies with an estimated count of at least ``min_share`` of the rows that have one.

    One aggregate with a frequent-items sketch of ``tracked`` counters per task; an
    estimate is off by a few rows in ``tracked`` at most. ``1 / min_share`` movies qualify at most."""
    found = ratings.where("movie_id IS NOT NULL").agg(
        F.count("*").alias("total"), F.expr(f"approx_top_k(movie_id, {round(1 / min_share)}, {tracked})").alias("top"))
    return found.select("total", F.explode("top").alias("t")).where(
        F.col("t.count") >= F.lit(min_share) * F.col("total")).select(F.col("t.item").alias("movie_id"), F.col("t.count").alias("n"))


def approx_top_movies(spark: SparkSession, tables_dir: str, min_share: float = 0.01) -> DataFrame:
    """Movies holding about ``min_share`` or more of the raw snapshot's rated rows
    (repeats counted), with their estimated counts. Asks for a tenth less than
    ``min_share``, so that no movie above it is missed by an estimate that is low."""
    return frequent_movies(inputs.ratings(spark, tables_dir).select("movie_id"), 0.9 * min_share).orderBy(
        F.desc("n"), "movie_id").limit(round(1 / min_share))


def approx_rating_quartiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Quartiles of the clean ratings from a Greenwald-Khanna sketch; the rank
    error is at most n / accuracy, and each value occurs in the data."""
    clean = inputs.clean(spark, tables_dir)
    q = F.percentile_approx("rating", [0.25, 0.5, 0.75], accuracy)
    return clean.agg(q.alias("q")).select(*[F.col("q")[i].alias(f"q{i + 1}") for i in range(3)])
