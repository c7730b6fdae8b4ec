"""The movie catalogue: raw ``movie_id::title::genres`` lines to typed movies.

The CSV reader is not used: a title may start with a quote or contain the
separator's characters, and everything after the second ``::`` belongs to
genres. Lines are cut with ``split(line, '::', 3)`` instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starlens.functions.columns import split_fixed, whole_number
from starlens.operators.latest import latest_per_key
from starlens.operators.topk import global_positions
from starlens.workspace import Workspace

MOVIE_COLUMNS = ["movie_id", "title", "genres", "line_id"]


def _cut(lines: DataFrame) -> DataFrame:
    id_text, title, genres = split_fixed("line", "::", 3)
    return lines.select(
        "*",
        whole_number(id_text).alias("movie_id"),
        title.alias("title"),
        genres.alias("genres"),
    )


def parse_movie_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse catalogue lines ``(line_id, line)``.

    Returns ``(movies, rejected)``. ``movies`` has one row per movie_id: the
    accepted line with the highest line_id. ``rejected`` holds the lines whose
    id is not a whole number (empty lines, headers, ``x12``, ``12.5``) with
    their line_id and text. Title and genres are kept byte for byte.
    """
    cut = _cut(lines)
    accepted = cut.filter(F.col("movie_id").isNotNull())
    movies = latest_per_key(
        accepted,
        keys=["movie_id"],
        order=[F.col("line_id")],
        payload=["title", "genres", "line_id"],
    )
    rejected = cut.filter(F.col("movie_id").isNull()).select("line_id", "line")
    return movies, rejected


def parse_catalogue_lines(lines: DataFrame, keep: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """Parse later catalogue deliveries ``(line_id, file_name, line)``.

    Returns every accepted line as ``(movie_id, title, genres, file_name, line_id)``
    with the columns to ``keep``, and the rejected ones with their text.
    """
    cut = _cut(lines)
    accepted = cut.filter(F.col("movie_id").isNotNull()).select(
        "movie_id", "title", "genres", "file_name", "line_id", *keep)
    return accepted, cut.filter(F.col("movie_id").isNull()).select("line_id", "file_name", "line")


def latest_entries(entries: DataFrame) -> DataFrame:
    """Per movie, the entry with the greatest file_name (none is least), then the highest line_id."""
    order = [F.col("file_name").isNotNull(), F.coalesce("file_name", F.lit("")), F.col("line_id")]
    return latest_per_key(entries, ["movie_id"], order, ["title", "genres", "file_name", "line_id"])


def entry_versions(movies: DataFrame, delivered: DataFrame) -> DataFrame:
    """Every version of every movie's entry, with the files between which it held.

    A movie's entries are its row of ``movies``, if any, then one per delivered
    file, by file name; the highest line_id counts within a file. Neighbours with
    the same title and genres are one version. A movie has at most one entry per
    file, which bounds the rows that are ordered together.
    """
    per_file = latest_per_key(delivered, ["movie_id", "file_name"], [F.col("line_id")], ["title", "genres", "line_id"])
    first = movies.select("movie_id", F.lit(None).cast("string").alias("file_name"), "title", "genres", "line_id")
    in_order = Window.partitionBy("movie_id").orderBy(F.asc_nulls_first("file_name"))
    text = F.struct("title", "genres")
    changed = first.unionByName(per_file).withColumn("before", F.lag(text).over(in_order)).filter(
        F.col("before").isNull() | (F.col("before") != text))
    return changed.select(
        "movie_id", F.row_number().over(in_order).alias("version"), "title", "genres",
        F.col("file_name").alias("since_file"), F.lead("file_name").over(in_order).alias("until_file"))


def load_movies(lines: DataFrame) -> DataFrame:
    """Typed movies ``(movie_id, title, genres, line_id)`` from catalogue lines."""
    return parse_movie_lines(lines)[0]


def read_movie_text(spark: SparkSession, path: str) -> DataFrame:
    """Read headerless ``::`` catalogue text, a file or a folder of them, as ``(line_id, line)``.

    ``line_id`` numbers the lines by file path and then by place, from 1, so the later of two
    lines with the same id wins, also when they stand in different files or a large file is
    read in parts. The numbered lines are written once.
    """
    lines = spark.read.text(path).select(
        F.col("value").alias("line"), F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("start"), F.monotonically_increasing_id().alias("row"))
    placed = global_positions(lines, [F.asc("file"), F.asc("start"), F.asc("row")], Workspace(spark).stage, "movie_text")
    return placed.select(F.col("pos").alias("line_id"), "line")
