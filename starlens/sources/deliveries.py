"""Rating lines ``user_id::movie_id::stars::seconds``: parsing and validation.

Later rating deliveries arrive as raw text lines. A line is valid only when
it has exactly four ``::``-separated fields, each a plain number after its
surrounding white space is removed, and the stars are on the half-star scale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.functions.columns import decimal_text, half_star, strip_ws, whole_number

DELIVERY_COLUMNS = [
    "line_id",
    "file_name",
    "received_at",
    "user_id",
    "movie_id",
    "rating",
    "rated_at",
]


def _fields(lines: DataFrame) -> DataFrame:
    """The lines with their number of fields and the typed fields.

    ``inline`` makes the fields columns of their own, so each is computed once per line. A plain
    ``select`` would be merged with the filters on it, which then split the line for every condition.
    """
    return lines.withColumn("_parts", F.split("line", "::", -1)).select(
        *lines.columns,
        F.inline(F.array(F.struct(
            F.size("_parts").alias("_n"),
            whole_number(F.get("_parts", F.lit(0))).alias("user_id"),
            whole_number(F.get("_parts", F.lit(1))).alias("movie_id"),
            decimal_text(F.get("_parts", F.lit(2))).alias("rating"),
            whole_number(F.get("_parts", F.lit(3))).alias("rated_at"),
        ))),
    )


def _is_valid() -> F.Column:
    return (
        (F.col("_n") == 4)
        & F.col("user_id").isNotNull()
        & F.col("movie_id").isNotNull()
        & F.col("rated_at").isNotNull()
        & F.coalesce(half_star("rating"), F.lit(False))
    )


def parse_rating_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split delivery lines ``(line_id, file_name, received_at, line)`` into
    ``(valid, rejected)``.

    ``valid`` has one typed row per valid line (re-delivered copies stay, each
    under its own line_id). ``rejected`` keeps line_id, file_name and text of
    every other line. The two partition the input by line_id.
    """
    f = _fields(lines)
    ok = _is_valid()
    valid = f.filter(ok).select(*DELIVERY_COLUMNS)
    rejected = f.filter(~ok).select("line_id", "file_name", "line")
    return valid, rejected


def read_rating_text(spark: SparkSession, path: str) -> DataFrame:
    """Read headerless ``::`` rating files as lines for ``parse_rating_lines``.

    ``received_at`` is the time of the file; ``line_id`` is unique, but has gaps.
    """
    return spark.read.text(path).select(
        F.monotonically_increasing_id().alias("line_id"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("received_at"),
        F.col("value").alias("line"),
    )


REJECTION_REASONS = [
    "empty_line",
    "field_count",
    "user_id",
    "movie_id",
    "stars_format",
    "stars_off_scale",
    "rated_at",
]


def rejection_reasons(lines: DataFrame) -> DataFrame:
    """Rejected delivery lines ``(line_id, file_name, reason)`` with the first
    check each fails: empty_line, field_count (not four '::' fields),
    user_id, movie_id, stars_format (not digits with an optional decimal
    part), stars_off_scale (a number off the half-star scale) or rated_at."""
    f = _fields(lines)
    stars_text = strip_ws(F.get(F.split(F.col("line"), "::", -1), 2))
    reason = (
        F.when(strip_ws("line") == "", "empty_line")
        .when(F.col("_n") != 4, "field_count")
        .when(F.col("user_id").isNull(), "user_id")
        .when(F.col("movie_id").isNull(), "movie_id")
        .when(decimal_text(stars_text).isNull(), "stars_format")
        .when(~F.coalesce(half_star("rating"), F.lit(False)), "stars_off_scale")
        .otherwise("rated_at")
    )
    return f.filter(~_is_valid()).select("line_id", "file_name", reason.alias("reason"))
