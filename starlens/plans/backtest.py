"""Do recommendations find what users rate later? Predicted ratings against plain popularity.

Both lists are built from the snapshot alone and judged by the later deliveries.
Only users who later rated one of their candidates are judged, so lists are
made for them and nobody else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starlens.operators.topk import global_positions
from starlens.plans import inputs
from starlens.plans.model import movie_stats
from starlens.plans.recommend import first_places, recommend, with_reach
from starlens.workspace import Workspace

RECOMMENDERS = ("predicted", "most_rated")


def recommend_most_rated(clean: DataFrame, movies: DataFrame, ws: Workspace, who: DataFrame, n: int = 10) -> DataFrame:
    """(user_id, movie_id): for every user of ``who`` the n unrated catalogue movies
    with the most ratings, then the lower movie_id."""
    counts = movie_stats(clean).join(movies.select("movie_id"), "movie_id", "left_semi").select("movie_id", "n_i")
    ranked = global_positions(counts, [F.desc("n_i"), F.asc("movie_id")], ws.stage, "most_rated")
    rated = clean.join(who, "user_id", "left_semi").join(ranked, "movie_id").select("user_id", "pos")
    places = with_reach(who, rated, n, ranked.count()).select("user_id", first_places().alias("pos"))
    unrated = places.join(rated, ["user_id", "pos"], "left_anti")
    order = Window.partitionBy("user_id").orderBy("pos")
    best = unrated.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
    return best.join(ranked, "pos").select("user_id", "movie_id")


def judged_users(clean: DataFrame, movies: DataFrame, later: DataFrame) -> DataFrame:
    """Users of the snapshot who later rated a rated catalogue movie that was new to them."""
    return (
        later.select("user_id", "movie_id")
        .join(movies.select("movie_id"), "movie_id", "left_semi")
        .join(clean.select("movie_id").distinct(), "movie_id", "left_semi")
        .join(clean.select("user_id", "movie_id"), ["user_id", "movie_id"], "left_anti")
        .join(clean.select("user_id"), "user_id", "left_semi")
        .select("user_id").distinct()
    )


def backtest_recommendations(spark: SparkSession, tables_dir: str, n: int = 10, lam: float = 3.0) -> DataFrame:
    """Per recommender: judged users, movies recommended to them, hits (recommended movies
    they later rated), the share of users with a hit and the mean stars of the hits."""
    ws = Workspace(spark)
    clean = ws.stage(inputs.clean(spark, tables_dir), "clean")
    movies = ws.stage(inputs.movies(spark, tables_dir), "movies")
    later = ws.stage(inputs.latest_deliveries(inputs.deliveries(spark, tables_dir)), "later_ratings")
    who = ws.stage(judged_users(clean, movies, later), "judged_users")
    predicted = recommend(clean, movies, ws, n, lam, listed=who).select("user_id", "movie_id")
    popular = recommend_most_rated(clean, movies, ws, who, n)
    lists = predicted.withColumn("recommender", F.lit(RECOMMENDERS[0])).unionByName(
        popular.withColumn("recommender", F.lit(RECOMMENDERS[1])))
    hits = lists.join(later.select("user_id", "movie_id", "rating"), ["user_id", "movie_id"], "left")
    per_user = hits.groupBy("recommender", "user_id").agg(
        F.count("*").alias("n_listed"), F.count("rating").alias("n_hits"), F.sum("rating").alias("stars"))
    found = per_user.groupBy("recommender").agg(
        F.count("*").alias("n_users"), F.sum("n_listed").alias("n_recommended"), F.sum("n_hits").alias("n_hits"),
        F.avg((F.col("n_hits") > 0).cast("int")).alias("hit_rate"),
        (F.sum("stars") / F.nullif(F.sum("n_hits"), F.lit(0))).alias("mean_rating"))
    both = spark.createDataFrame([(name,) for name in RECOMMENDERS], "recommender string")
    return both.join(found, "recommender", "left").select(
        "recommender", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_users", "n_recommended", "n_hits")],
        "hit_rate", "mean_rating")
