"""Seeded sampling of distinct keys without replacement."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.functions.columns import seeded_hash


def sample_keys(df: DataFrame, key: str, k: int, seed: int) -> DataFrame:
    """Exactly k distinct values of ``key`` (all, if fewer), chosen by a seeded
    hash of the value: the choice depends only on the seed and the values.

    The distinct step aggregates partially and the top-k keeps k rows per
    task, so nothing but the k chosen values reaches one place.
    """
    keys = df.select(key).filter(F.col(key).isNotNull()).distinct()
    return keys.orderBy(seeded_hash(seed, key), key).limit(k)
