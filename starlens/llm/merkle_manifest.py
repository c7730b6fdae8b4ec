"""A manifest that proves each row's place in a table: one tree of digests per group.

Leaves are digests of rows. Of a group's leaves, in order of id, every ``fanout``
neighbours have one parent, and so on up to the group's subroot; the subroots, in order
of the groups, are the leaves of a last tree that ends in the root. A parent is the
digest of its children's digests. Whoever keeps the root can check one row with the
digests beside its path, without the rest of the table.

A level is one aggregate: conditional ones put each parent's children into ``fanout``
slot columns. The slots together give the parent's digest, and the slots without a
child's own are its siblings. The way back down joins each level to the proofs
of the one above and spreads the slots into rows again.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlens.operators.topk import global_positions
from starlens.workspace import Workspace

Stage = Callable[[DataFrame, str], DataFrame]
NO_PROOF = "array<struct<before: string, after: string>>"


def row_digest(*values: str | Column) -> Column:
    """SHA-256 of values in order, each as its length in bytes, a colon and its text, or ``-`` if null."""
    def framed(value: str | Column) -> Column:
        text = (F.col(value) if isinstance(value, str) else value).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(framed, values)), 256)


def folded(leaf: str | Column, proof: str | Column) -> Column:
    """The root that a leaf and its proof lead to."""
    start = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(proof, start, lambda digest, step: F.sha2(F.concat(step["before"], digest, step["after"]), 256))


def siblings(proof: str | Column) -> Column:
    """The digests of a proof in one text, level by level from the leaf, left to right."""
    return F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), "")


def _rise(nodes: DataFrame, fanout: int, stage: Stage, name: str) -> tuple[list[DataFrame], DataFrame]:
    """All levels of some trees, and their last nodes.

    ``nodes`` has ``tree``, ``place`` (from 0), ``size`` (the tree's nodes on this level), ``digest``
    and ``row``, which only the lowest level keeps. A tree that has come down to one
    node is handed on as it is until the largest tree has.
    """
    widest = nodes.agg(F.max("size").alias("size")).first()["size"] or 0
    levels: list[DataFrame] = []
    while widest > 1 or not levels:
        carried = ["digest"] if levels else ["digest", "row"]
        slot = F.col("place") % fanout
        slots = [F.first(F.when(slot == i, F.col(c)), ignorenulls=True).alias(f"{c}{i}")
                 for i in range(fanout) for c in carried]
        parents = nodes.groupBy("tree", "size", F.floor(F.col("place") / fanout).alias("place")).agg(*slots)
        whole = F.sha2(F.concat_ws("", *(f"digest{i}" for i in range(fanout))), 256)
        level = stage(parents.withColumn("digest", F.when(F.col("size") == 1, F.col("digest0")).otherwise(whole)),
                      f"{name}-{len(levels)}")
        levels.append(level)
        nodes = level.select("tree", "place", F.ceil(F.col("size") / fanout).alias("size"), "digest")
        widest = -(-widest // fanout)
    return levels, nodes.select("tree", "digest")


def _descend(tops: DataFrame, levels: list[DataFrame], fanout: int, given: Sequence[str]) -> DataFrame:
    """Every lowest ``row`` with its ``leaf``, its ``proof`` and the ``given`` columns of its tree's top."""
    found = tops.withColumn("place", F.lit(0).cast("long"))
    for depth, level in reversed(list(enumerate(levels))):
        digests = [f"digest{i}" for i in range(fanout)]

        def child(i: int) -> Column:
            step = F.struct(F.concat_ws("", *digests[:i], F.lit("")).alias("before"),
                            F.concat_ws("", *digests[i + 1:], F.lit("")).alias("after"))
            proof = F.when(F.col("size") == 1, F.col("proof")).otherwise(F.concat(F.array(step), F.col("proof")))
            own = [F.col(f"row{i}").alias("row"), F.col(f"digest{i}").alias("leaf")] if depth == 0 else []
            return F.when(F.col(f"digest{i}").isNotNull(), F.struct(
                (F.col("place") * fanout + i).alias("place"), proof.alias("proof"), *own))

        children = F.filter(F.array(*map(child, range(fanout))), lambda c: c.isNotNull())
        found = found.join(level.drop("digest"), ["tree", "place"]).select("tree", *given, F.inline(children))
    return found


def build_manifest(rows: DataFrame, fields: Sequence[str], id_col: str = "doc_id", group_col: str = "source",
                   fanout: int = 3, keep: Sequence[str] = ()) -> DataFrame:
    """One row per row of ``rows``: its id, the ``keep`` columns, ``leaf``, ``subroot``, ``root`` and ``proof``.

    ``fields`` are the columns a leaf is made of. ``proof`` holds, for each level above the leaf, the
    digests before and after the node; ``folded(leaf, proof)`` gives the root. Groups are
    ordered by value, null first; a group's rows by id, null first, then by leaf, so repeated
    rows are leaves of their own. A group of one row has its leaf as subroot. An
    empty table has an empty manifest. Other columns of ``rows`` play no part.
    """
    stage = Workspace(rows.sparkSession).stage
    own = F.struct(F.col(f"`{id_col}`").alias(id_col), *(F.col(f"`{c}`").alias(c) for c in keep))
    leaves = rows.select(
        F.col(f"`{group_col}`").alias("group"), F.col(f"`{id_col}`").alias("id"),
        row_digest(*(F.col(f"`{c}`") for c in fields)).alias("digest"), own.alias("row"),
        F.monotonically_increasing_id().alias("given"))  # parts equal rows, so that they share no task
    order = [F.asc_nulls_first("group"), F.asc_nulls_first("id"), F.asc("digest"), F.asc("given")]
    placed = global_positions(leaves, order, stage, "leaves")
    groups = global_positions(placed.groupBy("group").agg(F.min("pos").alias("tree"), F.count("*").alias("size")),
                              [F.asc("tree")], stage, "groups").withColumnRenamed("pos", "number")
    nodes = placed.join(groups.withColumnRenamed("group", "named"), F.col("group").eqNullSafe(F.col("named"))).select(
        "tree", (F.col("pos") - F.col("tree")).alias("place"), "size", "digest", "row")
    levels, subroots = _rise(nodes, fanout, stage, "rows")

    count = groups.count()
    top_nodes = groups.join(subroots, "tree").select(
        F.lit(0).cast("long").alias("tree"), (F.col("number") - 1).alias("place"), F.lit(count).cast("long").alias("size"),
        "digest", F.struct("tree").alias("row"))
    top_levels, roots = _rise(top_nodes, fanout, stage, "groups-above")
    start = roots.select("tree", F.col("digest").alias("root"), F.array().cast(NO_PROOF).alias("proof"))
    tops = _descend(start, top_levels, fanout, ["root"]).select(
        F.col("row.tree").alias("tree"), "root", F.col("leaf").alias("subroot"), "proof")
    found = _descend(tops, levels, fanout, ["root", "subroot"])
    return found.select("row.*", "leaf", "subroot", "root", "proof")
