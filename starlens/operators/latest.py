"""Keep one row per key: the greatest by an ordering (an upsert's winner).

The winner is the first row of ``row_number()`` over the key, ordered by the
ordering descending. Spark plans the ``= 1`` filter as a group limit on both
sides of the shuffle: each map task already keeps one row per key, so a key
with a large share of all rows (repeats, a hot pair) is collapsed before it
moves, and the rest is one sort-based pass with no struct building.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    payload: Sequence[str],
) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` tuple.

    In ``order`` a NULL counts as lowest. Plain columns are sorted as they are, while
    an expression adds a column to every row. Rows equal in the whole ``order``
    tuple are ranked by their payload too, so the result does not depend on row
    order or partitioning.
    """
    w = Window.partitionBy(*keys).orderBy(*[o.desc() for o in order], *[F.col(c).desc() for c in payload])
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).select(*keys, *payload)


def nulls_oldest(c: str) -> list[Column]:
    """Ordering fields that rank NULL below every value of a column."""
    return [F.col(c).isNotNull(), F.coalesce(F.col(c), F.lit(0))]
