"""Model diagnostics: the top movies by effect and the effect of shrinkage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.operators.topk import top_k
from starlens.plans import inputs
from starlens.plans.model import global_mean, movie_stats, shrunk
from starlens.workspace import publish, publishes


def _effects(spark: SparkSession, tables_dir: str, lam: float) -> DataFrame:
    clean = inputs.clean(spark, tables_dir)
    mu, _ = global_mean(clean)
    return movie_stats(clean).select(
        "movie_id", shrunk(F.col("t_i"), F.col("n_i"), mu, lam).alias("b_i"), "n_i")


def top_movies(effects: DataFrame, titles: DataFrame, k: int = 10) -> DataFrame:
    """Exactly the k movies with the highest b_i (rounded to 9 places,
    descending, then movie_id), with their titles and rank 1..k.

    The top-k runs before the title join, so only k rows meet the titles.
    """
    top = top_k(effects, k, "b_i", "movie_id")
    return top.join(titles.select("movie_id", "title"), "movie_id", "left").select(
        "rank", "movie_id", "title", "b_i", F.col("n_i").alias("n")).orderBy("rank")


def top_movies_by_effect(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k movies with the highest plain movie effect, with titles."""
    return top_movies(_effects(spark, tables_dir, 0.0), inputs.movies(spark, tables_dir), k).drop("n")


def top_movies_with_support(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k movies with the highest plain movie effect, with titles and support."""
    return top_movies(_effects(spark, tables_dir, 0.0), inputs.movies(spark, tables_dir), k)


def top_movies_regularized(spark: SparkSession, tables_dir: str, k: int = 10, lam: float = 3.0) -> DataFrame:
    """The k movies with the highest shrunk movie effect, with titles and support."""
    return top_movies(_effects(spark, tables_dir, lam), inputs.movies(spark, tables_dir), k)


def shrinkage_comparison(spark: SparkSession, tables_dir: str, lam: float = 3.0) -> DataFrame:
    """Per movie: the plain and the shrunk effect side by side, paired by
    movie_id from one aggregate, with n and sqrt(n)."""
    clean = inputs.clean(spark, tables_dir)
    mu, _ = global_mean(clean)
    t, n = F.col("t_i"), F.col("n_i")
    return movie_stats(clean).select(
        "movie_id",
        shrunk(t, n, mu, 0.0).alias("original"),
        shrunk(t, n, mu, lam).alias("regularized"),
        n.alias("n"),
        F.sqrt(n).alias("sqrt_n"),
    )


@publishes
def movie_effects_with_titles(
    spark: SparkSession, tables_dir: str, lam: float = 3.0, out_dir: str | None = None
) -> DataFrame:
    """All shrunk movie effects with title and genres: the movie score table."""
    effects = _effects(spark, tables_dir, lam)
    movies = inputs.movies(spark, tables_dir).select("movie_id", "title", "genres")
    scores = effects.join(movies, "movie_id", "left").select("movie_id", "title", "genres", "b_i", "n_i")
    return publish(scores, out_dir, "movie_scores")
