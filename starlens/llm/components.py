"""Connected components of a large graph, as rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.workspace import Workspace


def connected(links: DataFrame, ws: Workspace) -> DataFrame:
    """For every node of ``links`` (``a``, ``b``) but the smallest of its component,
    a row ``node``, ``root`` with that smallest node.

    Every round hangs each node's neighbours on the smallest node it knows,
    first the larger ones, then the smaller ones, until nothing changes. Each
    round is written to shared storage, so a lost executor costs one round at most.
    """
    edges = ws.stage(links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
                     .distinct(), "links-0")
    before, turn = None, 0
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges
        before, turn = state, turn + 1
        both = edges.union(edges.select("root", "node")).toDF("node", "other")
        lowest = both.groupBy("node").agg(F.least("node", F.min("other")).alias("low"))
        larger = (both.join(lowest, "node").where("other > node")
                  .select(F.col("other").alias("node"), F.col("low").alias("root")).distinct())
        lowest = larger.groupBy("node").agg(F.min("root").alias("low"))
        smaller = (larger.join(lowest, "node")
                   .select(F.explode(F.array(F.struct("node", F.col("low").alias("root")),
                                             F.struct(F.col("root").alias("node"), F.col("low").alias("root")))))
                   .select("col.*").where("node <> root").distinct())
        edges = ws.stage(smaller, f"links-{turn}")
