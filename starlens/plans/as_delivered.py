"""Delivered ratings with the catalogue entry that was in force when each arrived."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starlens.plans import inputs
from starlens.sources.catalogue import parse_catalogue_lines
from starlens.workspace import publish, publishes, read_table

ENTRY = ["file_name", "line_id", "title", "genres"]


def dated_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted catalogue lines of the later deliveries, with the time each arrived."""
    lines = read_table(spark, tables_dir, "catalogue_lines").select("line_id", "file_name", "received_at", "line")
    return parse_catalogue_lines(lines, keep=("received_at",))[0]


def entries_in_force(movies: DataFrame, delivered: DataFrame) -> DataFrame:
    """Per movie, which entry was in force from ``since`` until before ``until``.

    A movie's row of ``movies`` holds from the start (``since`` is null) until the first delivered line.
    From then on it is the line with the greatest file_name of those that have arrived, then the
    highest line_id, so a late file of an earlier day changes nothing. Only arrival times are ordered
    together, of which a movie has at most one per file.
    """
    first = movies.select("movie_id", F.lit(None).cast("timestamp").alias("since"),
                          F.lit(None).cast("string").alias("file_name"), "line_id", "title", "genres")
    entries = first.unionByName(delivered.select("movie_id", F.col("received_at").alias("since"), *ENTRY))
    arrived = entries.groupBy("movie_id", "since").agg(F.max(F.struct(*ENTRY)).alias("entry"))
    in_time = Window.partitionBy("movie_id").orderBy(F.asc_nulls_first("since"))
    so_far = in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return arrived.select("movie_id", "since", F.lead("since").over(in_time).alias("until"),
                          F.max("entry").over(so_far).alias("entry")).select("movie_id", "since", "until", "entry.*")


def with_entries_in_force(ratings: DataFrame, entries: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Each rating with title, genres and catalogue_file as of its ``received_at``; null for unknown movies.

    ``also`` names further columns of ``entries`` to add.
    An ordinary join on the movie: the ratings of a hot movie are not gathered, Spark splits them over tasks.
    """
    e = entries.select(F.col("movie_id").alias("of"), "since", "until", "title", "genres",
                       F.col("file_name").alias("catalogue_file"), *also)
    at = F.col("received_at")
    holds = (F.col("since").isNull() | (F.col("since") <= at)) & (F.col("until").isNull() | (at < F.col("until")))
    return ratings.join(e, (F.col("movie_id") == F.col("of")) & holds, "left").select(
        *ratings.columns, "title", "genres", "catalogue_file", *also)


@publishes
def titles_as_delivered(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every valid delivered rating, repeats included, with its movie's entry at that time.

    It writes ``titled_deliveries``. ``catalogue_file`` is null where the entry is that of the first
    catalogue."""
    entries = entries_in_force(inputs.movies(spark, tables_dir), dated_entries(spark, tables_dir))
    ratings = inputs.deliveries(spark, tables_dir).select("line_id", "user_id", "movie_id", "rating", "received_at")
    return publish(with_entries_in_force(ratings, entries).drop("received_at"), out_dir, "titled_deliveries")
