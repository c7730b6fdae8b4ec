"""Long to wide: one column per value of a key."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class DuplicateCellError(ValueError):
    """Raised when two rows land in one cell of a wide table."""


def pivot_wide(
    df: DataFrame,
    row: str,
    key: str,
    value: str,
    columns: Mapping[object, str],
) -> DataFrame:
    """One row per ``row`` value and one column per entry of ``columns``
    (key value -> column name), NULL where there is no row.

    The column list is passed explicitly, so Spark need not collect the key
    values. Two rows for one cell raise ``DuplicateCellError``
    instead of being silently aggregated.
    """
    dup = df.groupBy(row, key).count().filter(F.col("count") > 1).limit(1).collect()
    if dup:
        raise DuplicateCellError(f"two rows for cell ({dup[0][row]}, {dup[0][key]})")
    keys = list(columns)
    wide = df.groupBy(row).pivot(key, keys).agg(F.first(value))
    return wide.select(row, *[F.col(f"`{k}`").alias(columns[k]) for k in keys])
