"""Typed inputs shared by the jobs: clean ratings, movies, the rated table
and parsed deliveries, each read from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.operators.latest import latest_per_key
from starlens.sources.catalogue import parse_catalogue_lines, parse_movie_lines
from starlens.sources.deliveries import parse_rating_lines
from starlens.sources.snapshot import clean_ratings
from starlens.workspace import read_table


def ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ratings").select("user_id", "movie_id", "rating", "rated_at")


def clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_ratings(ratings(spark, tables_dir))


LAST_SECOND = 253402300799  # of the year 9999


def with_time(rows: DataFrame) -> DataFrame:
    """Rows whose ``rated_at`` is a time: after 1970 began, and before the year 10000."""
    return rows.filter(F.col("rated_at").between(1, LAST_SECOND))


def utc_day(seconds: str = "rated_at") -> Column:
    """The UTC date of a number of seconds since 1970, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.col(seconds) / 86400).cast("int"))


def dated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean ratings with a known time."""
    return with_time(clean(spark, tables_dir))


def movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_movie_lines(read_table(spark, tables_dir, "movie_lines").select("line_id", "line"))[0]


def rejected_movie_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_movie_lines(read_table(spark, tables_dir, "movie_lines").select("line_id", "line"))[1]


def catalogue_deliveries(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Accepted entries and rejected lines of the later catalogue files."""
    return parse_catalogue_lines(read_table(spark, tables_dir, "catalogue_lines").select("line_id", "file_name", "line"))


def deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = read_table(spark, tables_dir, "rating_lines")
    return parse_rating_lines(lines.select("line_id", "file_name", "received_at", "line"))[0]


def rejected_delivery_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = read_table(spark, tables_dir, "rating_lines")
    return parse_rating_lines(lines.select("line_id", "file_name", "received_at", "line"))[1]


def with_titles(clean_df: DataFrame, movies_df: DataFrame) -> DataFrame:
    """The six-column rated table: each rating with its movie's title and
    genres, NULL for movies missing from the catalogue.

    Movies hold one row per id, so the left join never duplicates a rating.
    The movie side is small next to the ratings and AQE broadcasts it; a hot
    movie then causes no skewed partition.
    """
    return clean_df.join(movies_df.select("movie_id", "title", "genres"), "movie_id", "left").select(
        "user_id", "movie_id", "rating", "rated_at", "title", "genres")


def rated(spark: SparkSession, tables_dir: str) -> DataFrame:
    return with_titles(clean(spark, tables_dir), movies(spark, tables_dir))


def latest_deliveries(valid: DataFrame) -> DataFrame:
    """Per (user_id, movie_id), the valid delivery line with the latest
    rated_at, then the highest line_id."""
    return latest_per_key(
        valid,
        keys=["user_id", "movie_id"],
        order=[F.col("rated_at"), F.col("line_id")],
        payload=["rating", "rated_at", "line_id", "file_name"],
    )
