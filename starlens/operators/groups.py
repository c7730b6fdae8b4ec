"""Filters on group size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keys_with_at_least(df: DataFrame, key: str, m: int) -> DataFrame:
    """Distinct ``key`` values that have at least m rows, with their count ``n``."""
    return df.groupBy(key).agg(F.count("*").alias("n")).filter(F.col("n") >= m)


def filter_by_group_size(df: DataFrame, key: str, m: int) -> DataFrame:
    """All rows of the groups of ``key`` with at least m rows.

    Counting is a partial aggregate, and the rows are kept with a semi-join,
    which never duplicates them. No group is gathered into one task; AQE
    splits a hot key's partition of the semi-join.
    """
    return df.join(keys_with_at_least(df, key, m).select(key), key, "left_semi")
