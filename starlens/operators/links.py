"""Groups of keys that are linked directly or through others."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def linked_groups(links: DataFrame, stage: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """(key, root) for every key of ``links`` (a, b), root being the smallest key of its group.

    In each round a key takes the smallest root among its neighbours, and then that
    root's own root, which doubles the distance roots travel. Rounds are written with
    ``stage``, and end when no root changes.
    """
    both = stage(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    roots = stage(both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("key"), F.least("a", "b").alias("root")),
                  "roots-0")
    turn = 0
    while True:
        turn += 1
        near = both.join(roots.withColumnRenamed("key", "b"), "b").groupBy(F.col("a").alias("key")).agg(
            F.min("root").alias("near"))
        taken = roots.join(near, "key").select("key", "root", F.least("root", "near").alias("low"))
        further = roots.select(F.col("key").alias("low"), F.col("root").alias("beyond"))
        found = stage(taken.join(further, "low").select(
            "key", F.least("low", "beyond").alias("root"), (F.least("low", "beyond") < F.col("root")).alias("moved")),
            f"roots-{turn}")
        roots = found.select("key", "root")
        if found.filter("moved").isEmpty():
            return roots
