"""The rating snapshot: validation, deduplication and a data-quality count."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlens.functions.columns import half_star
from starlens.operators.latest import latest_per_key

RATING_COLUMNS = ["user_id", "movie_id", "rating", "rated_at"]


def _valid() -> Column:
    return F.col("movie_id").isNotNull() & F.coalesce(half_star("rating"), F.lit(False))


def valid_rating_rows(ratings: DataFrame) -> DataFrame:
    """Rows with a movie, and a rating that is one of 0.5, 1, ..., 5."""
    return ratings.filter(_valid())


def rejected_rating_rows(ratings: DataFrame) -> DataFrame:
    """The complement of ``valid_rating_rows``: rows that cleaning drops."""
    return ratings.filter(~_valid())


def clean_ratings(ratings: DataFrame) -> DataFrame:
    """One latest valid rating per (user_id, movie_id).

    Latest means the greatest ``rated_at`` with NULL counted as oldest; on a
    tie the higher rating wins, so exact repeats collapse to one row. Rows of
    movies missing from the catalogue are kept.
    """
    valid = valid_rating_rows(ratings).select(*RATING_COLUMNS)
    return latest_per_key(
        valid,
        keys=["user_id", "movie_id"],
        order=[F.col("rated_at"), F.col("rating")],
        payload=["rating", "rated_at"],
    )


QUALITY_ISSUES = [
    "null_movie_id",
    "null_rating",
    "null_rated_at",
    "zero_rated_at",
    "off_scale",
    "repeated_row",
    "repeated_pair",
    "unknown_movie",
]


def rating_quality_report(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Count each kind of problem in a rating snapshot; one row per issue.

    Row-level issues come from one scan. Repeats come from the counts of
    identical rows and of (user_id, movie_id) pairs, each pre-aggregated in
    the map tasks; unknown movies from an anti-join with the parsed
    catalogue (broadcast when adaptive execution finds it small).
    """
    r = ratings.select(*RATING_COLUMNS)

    def count_if(cond):
        return F.count_if(cond)

    row_level = ["null_movie_id", "null_rating", "null_rated_at", "zero_rated_at", "off_scale"]
    row_issues = r.agg(
        count_if(F.col("movie_id").isNull()).alias("null_movie_id"),
        count_if(F.col("rating").isNull()).alias("null_rating"),
        count_if(F.col("rated_at").isNull()).alias("null_rated_at"),
        count_if(F.col("rated_at") == 0).alias("zero_rated_at"),
        count_if(F.col("rating").isNotNull() & ~half_star("rating")).alias("off_scale"),
    ).select(
        F.explode(
            F.array(*[F.struct(F.lit(i).alias("issue"), F.col(i).alias("n")) for i in row_level])
        ).alias("r")
    ).select("r.issue", "r.n")

    # Both counts aggregate partially before each shuffle, so a pair holding a
    # large share of all rows (repeats of one rating) collapses in every map
    # task instead of landing in one. The pair count reads the row count's
    # output. groupBy treats NULLs as equal, as the issue definition asks.
    per_row = r.groupBy(*RATING_COLUMNS).agg(F.count("*").alias("c"))
    repeated_row = per_row.agg(
        F.lit("repeated_row").alias("issue"),
        F.coalesce(F.sum(F.col("c") - 1), F.lit(0)).cast("bigint").alias("n"))
    per_pair = per_row.groupBy("user_id", "movie_id").agg(F.sum("c").alias("c"))
    repeated_pair = per_pair.agg(
        F.lit("repeated_pair").alias("issue"),
        F.coalesce(F.sum(F.when(F.col("movie_id").isNotNull(), F.col("c") - 1)), F.lit(0))
        .cast("bigint").alias("n"))
    # Counted per movie first, so a popular movie is one row in the join.
    per_movie = r.filter(F.col("movie_id").isNotNull()).groupBy("movie_id").agg(F.count("*").alias("c"))
    unknown = per_movie.join(movies.select("movie_id"), "movie_id", "left_anti").agg(
        F.lit("unknown_movie").alias("issue"), F.coalesce(F.sum("c"), F.lit(0)).cast("bigint").alias("n"))
    return row_issues.unionByName(repeated_row).unionByName(repeated_pair).unionByName(unknown)
