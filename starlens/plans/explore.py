"""Exploration jobs: profile, counts, popular movies, samples, histograms."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.operators.groups import filter_by_group_size
from starlens.operators.histogram import histogram
from starlens.operators.pivot import pivot_wide
from starlens.operators.sampling import sample_keys
from starlens.operators.topk import top_n_with_ties
from starlens.plans import inputs
from starlens.plans.model import global_mean, movie_effects

RATING_COLUMNS = ["user_id", "movie_id", "rating", "rated_at"]


def profile(rated: DataFrame) -> DataFrame:
    """Rows, columns, distinct users, movies and whole genre strings.

    A NULL genres string counts as one value of its own (the struct wrapper
    is never NULL). Spark evaluates the three distinct counts in one Expand.
    """
    return rated.agg(
        F.count("*").alias("n_rows"),
        F.lit(len(rated.columns)).cast("int").alias("n_columns"),
        F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("movie_id").alias("n_movies"),
        F.count_distinct(F.struct("genres")).alias("n_genres"),
    )


def dataset_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, columns, distinct users, movies and genre strings of the rated table."""
    return profile(inputs.rated(spark, tables_dir))


def count_by(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).agg(F.count("*").alias("n"))


def ratings_per_movie(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of clean ratings per rated movie."""
    return count_by(inputs.clean(spark, tables_dir), "movie_id")


def ratings_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of clean ratings per user."""
    return count_by(inputs.clean(spark, tables_dir), "user_id")


def star_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each star value occurs among the clean ratings."""
    return count_by(inputs.clean(spark, tables_dir), "rating")


def movie_rating_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per rated movie: title, number of clean ratings and their mean.

    Counting happens on the narrow ratings; titles join the per-movie result.
    """
    per_movie = inputs.clean(spark, tables_dir).groupBy("movie_id").agg(
        F.count("*").alias("n"), F.avg("rating").alias("mean_rating"))
    titles = inputs.movies(spark, tables_dir).select("movie_id", "title")
    return per_movie.join(titles, "movie_id", "left").select("movie_id", "title", "n", "mean_rating")


def most_rated(clean: DataFrame, k: int = 5) -> DataFrame:
    """(movie_id, n, rank) of the k most-rated movies, ties at the cut kept."""
    return top_n_with_ties(count_by(clean, "movie_id"), k).select("movie_id", "n", "rank")


def most_rated_movies_with_ties(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The k most-rated movies with their rank, every movie tied with the k-th kept."""
    return most_rated(inputs.clean(spark, tables_dir), k)


def ratings_of_top_movies(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """All clean ratings of the k most-rated movies, ties included."""
    clean = inputs.clean(spark, tables_dir)
    return clean.join(most_rated(clean, k).select("movie_id"), "movie_id", "left_semi").select(*RATING_COLUMNS)


def ratings_of_user_range(spark: SparkSession, tables_dir: str, lo: int = 34, hi: int = 38) -> DataFrame:
    """Clean ratings of users lo..hi; the range filter reaches the Parquet scan."""
    clean = inputs.clean(spark, tables_dir)
    return clean.filter(F.col("user_id").between(lo, hi)).select(*RATING_COLUMNS)


def active_user_ratings(spark: SparkSession, tables_dir: str, m: int = 100) -> DataFrame:
    """All clean ratings of users with at least m of them."""
    return filter_by_group_size(inputs.clean(spark, tables_dir), "user_id", m).select(*RATING_COLUMNS)


def popular_cells(rated: DataFrame, clean: DataFrame, lo: int, hi: int, k: int) -> DataFrame:
    top = most_rated(clean, k).select("movie_id")
    return (
        rated.filter(F.col("user_id").between(lo, hi))
        .join(top, "movie_id", "left_semi")
        .select("user_id", "movie_id", "title", "rating")
    )


def popular_movie_matrix(spark: SparkSession, tables_dir: str, lo: int = 34, hi: int = 38, k: int = 5) -> DataFrame:
    """Ratings users lo..hi gave the k most-rated movies, one row per cell."""
    return popular_cells(inputs.rated(spark, tables_dir), inputs.clean(spark, tables_dir), lo, hi, k)


def column_names(movies: list[tuple[int, str | None]], taken: Sequence[str] = ("user_id",)) -> dict[int, str]:
    """Column name per movie: its title, or title and id where the title alone
    would clash with another column, or is missing.

    Names that differ only in case clash, as Spark and Parquet take them for one column.
    """
    titles = Counter((title or "").lower() for _, title in movies)
    alone = {mid: title for mid, title in movies
             if title and titles[title.lower()] == 1 and title.lower() not in taken}
    used = {*taken, *(title.lower() for title in alone.values())}
    names = {}
    for mid, title in movies:
        name = alone.get(mid)
        if name is None:
            name = f"{title} [{mid}]" if title else f"[{mid}]"
            while name.lower() in used:
                name = f"{name} [{mid}]"
            used.add(name.lower())
        names[mid] = name
    return names


def popular_movie_matrix_wide(
    spark: SparkSession, tables_dir: str, lo: int = 34, hi: int = 38, k: int = 5
) -> DataFrame:
    """The popular-movie cells as a wide table: one row per user of the range
    who rated one of them, one column per movie that any of them rated, named
    by its title, NULL where the user did not rate it. Columns follow the movies' rank, then id."""
    clean = inputs.clean(spark, tables_dir)
    top = most_rated(clean, k)
    movies = inputs.movies(spark, tables_dir).select("movie_id", "title")
    cells = popular_cells(inputs.rated(spark, tables_dir), clean, lo, hi, k)
    listed = (top.join(cells.select("movie_id").distinct(), "movie_id", "left_semi")
              .join(movies, "movie_id", "left").orderBy("rank", "movie_id").collect())
    names = column_names([(r["movie_id"], r["title"]) for r in listed])
    return pivot_wide(cells, "user_id", "movie_id", "rating", names).orderBy("user_id")


def sample_users(spark: SparkSession, tables_dir: str, k: int = 100, seed: int = 1) -> DataFrame:
    """Exactly k distinct users, chosen by a seeded hash of their ids."""
    return sample_keys(inputs.clean(spark, tables_dir), "user_id", k, seed)


def occupancy(clean: DataFrame, n_users: int = 100, n_movies: int = 100, seed: int = 1) -> DataFrame:
    """Which cells are rated in a seeded sample of users by movies they rated.

    Users come from ``sample_keys``; movies are drawn with the same seed
    among those the sampled users rated. Both samples are bounded by their
    size parameters, so the grid (users x movies) is too.
    """
    users = sample_keys(clean, "user_id", n_users, seed)
    theirs = clean.join(F.broadcast(users), "user_id", "left_semi").select("user_id", "movie_id")
    picked = [r["movie_id"] for r in sample_keys(theirs, "movie_id", n_movies, seed).collect()]
    grid = users.select("user_id", F.explode(F.array(*[F.lit(m).cast("bigint") for m in picked])).alias("movie_id"))
    rated = theirs.filter(F.col("movie_id").isin(picked)).select("user_id", "movie_id", F.lit(1).alias("rated"))
    return grid.join(rated, ["user_id", "movie_id"], "left").select(
        "user_id", "movie_id", F.coalesce("rated", F.lit(0)).cast("int").alias("rated"))


def rating_occupancy_sample(
    spark: SparkSession, tables_dir: str, n_users: int = 100, n_movies: int = 100, seed: int = 1
) -> DataFrame:
    """Rated cells (0/1) of a seeded sample of users by movies they rated."""
    return occupancy(inputs.clean(spark, tables_dir), n_users, n_movies, seed)


def movie_popularity_histogram(spark: SparkSession, tables_dir: str, bins: int = 30) -> DataFrame:
    """Movies per bin of log10(number of ratings)."""
    counts = count_by(inputs.clean(spark, tables_dir), "movie_id")
    return histogram(counts, "n", bins, "n_movies", log10=True)


def user_activity_histogram(spark: SparkSession, tables_dir: str, bins: int = 30) -> DataFrame:
    """Users per bin of log10(number of ratings)."""
    counts = count_by(inputs.clean(spark, tables_dir), "user_id")
    return histogram(counts, "n", bins, "n_users", log10=True)


def active_user_mean_histogram(spark: SparkSession, tables_dir: str, m: int = 100, bins: int = 30) -> DataFrame:
    """Users with at least m ratings per bin of their raw mean rating."""
    clean = inputs.clean(spark, tables_dir)
    means = clean.groupBy("user_id").agg(F.count("*").alias("n"), F.avg("rating").alias("mean_rating"))
    return histogram(means.filter(F.col("n") >= m), "mean_rating", bins, "n_users")


def movie_effect_histogram(spark: SparkSession, tables_dir: str, bins: int = 10) -> DataFrame:
    """Movies per bin of their plain movie effect."""
    clean = inputs.clean(spark, tables_dir)
    mu, _ = global_mean(clean)
    return histogram(movie_effects(clean, mu, 0.0), "b_i", bins, "n_movies")

