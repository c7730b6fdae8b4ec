"""Rankings: top k with ties kept, and exactly k by a score."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_n_with_ties(counts: DataFrame, k: int, by: str = "n") -> DataFrame:
    """Rows whose rank by ``by`` (descending) is at most k, with ``rank``.

    rank = 1 + number of rows with a strictly larger value, so every row tied
    with the k-th is kept and the result can exceed k rows.

    The k-th largest value comes from a distributed top-k (each task keeps k
    rows). Ranks are computed over the at most k distinct values above the
    cut and joined back, so no step gathers the kept rows in one task.
    """
    kth = counts.select(by).orderBy(F.desc(by)).limit(k).agg(F.min(by).alias("v")).first()["v"]
    if kth is None:
        return counts.withColumn("rank", F.lit(None).cast("int")).limit(0)
    kept = counts.filter(F.col(by) >= F.lit(kth))
    per_value = kept.groupBy(by).agg(F.count("*").alias("_c"))
    larger = Window.orderBy(F.desc(by)).rowsBetween(Window.unboundedPreceding, -1)
    ranks = per_value.select(
        by, (1 + F.coalesce(F.sum("_c").over(larger), F.lit(0))).cast("int").alias("rank")
    )
    # at most k distinct values reach the cut, so the rank table is bounded by k
    return kept.join(F.broadcast(ranks), by)


def top_k(df: DataFrame, k: int, score: str, key: str, digits: int = 9) -> DataFrame:
    """Exactly the first k rows by ``score`` rounded to ``digits`` places,
    descending, then ``key`` ascending, with ``rank`` 1..k."""
    order = [F.desc(F.round(score, digits)), F.asc(key)]
    top = df.orderBy(*order).limit(k)
    # the window sees only the k rows that the distributed top-k kept
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def global_positions(df: DataFrame, order: list, stage, name: str = "positions") -> DataFrame:
    """``df`` with ``pos`` = 1, 2, ... in a total ``order``, computed without
    gathering the table in one task.

    Rows are range-partitioned by the order and sorted within partitions;
    ``monotonically_increasing_id`` then holds (partition, index). The table
    is written once (``stage``) so both uses see the same ids, and per
    partition row counts give each partition's offset.
    """
    sorted_ = df.repartitionByRange(*order).sortWithinPartitions(*order)
    tagged = stage(sorted_.withColumn("_mid", F.monotonically_increasing_id()), name)
    part = F.shiftright("_mid", 33)
    counts = tagged.groupBy(part.alias("_p")).agg(F.count("*").alias("_c"))
    before = Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    # one row per partition, so the offset table is bounded by the partition count
    offsets = counts.select("_p", F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_off"))
    local = F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))
    return (
        tagged.withColumn("_p", part)
        .join(F.broadcast(offsets), "_p")
        .withColumn("pos", (F.col("_off") + local + 1).cast("bigint"))
        .drop("_p", "_off", "_mid")
    )
