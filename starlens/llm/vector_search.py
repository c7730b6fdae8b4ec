"""Nearest vectors by inner product, with an adaptive scan over dimensions.

Vectors are assigned to the nearest of a set of centres, and a query looks at the
lists of the centres nearest to it. Within a list, vectors are turned by a
random rotation that spreads their length evenly over the columns, and are read one block of
columns at a time. After each block a hypothesis test on the distance so far
drops the candidates that are too far away, so most are never read to the end.
What is too far follows from a sample of the vectors. A list whose farthest member is certainly too
far is not looked at, which spares most of them where vectors form clusters. Queries that find too few
look at all lists, and then only what is certainly too far is dropped.

One more column makes all vectors equally long; the nearest by distance are
then those with the largest inner product.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starlens.workspace import Workspace

COLUMN_BLOCK = 16
TEST_WIDTH = 2.1
FOUND = ["query_id", "vec_id", "score"]


@dataclass
class Index:
    """The rotation, the length that all vectors are brought to, the centres, and
    the sample they were fitted on."""

    rotation: np.ndarray
    length: float
    centres: np.ndarray
    sample: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, length: float, lists: int, rounds: int = 8) -> Index:
        """Centres by k-means from random members of the sample."""
        rng = np.random.default_rng(23)
        rotation = np.linalg.qr(rng.normal(size=(sample.shape[1] + 1,) * 2))[0].astype(np.float32)
        index = cls(rotation, length, np.zeros((0, sample.shape[1] + 1), np.float32), sample)
        points = index.turned(sample, False)
        centres = points[rng.choice(len(points), min(lists, len(points)), replace=False)]
        for _ in range(rounds):
            nearest = (points @ centres.T - (centres ** 2).sum(1) / 2).argmax(1)
            sizes = np.bincount(nearest, minlength=len(centres))
            sums = np.zeros(centres.shape, np.float64)
            np.add.at(sums, nearest, points)
            centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres).astype(np.float32)
        index.centres = centres
        return index

    def turned(self, vectors: np.ndarray, queries: bool) -> np.ndarray:
        """Rotated vectors with the column that completes their length; 0 for queries."""
        lacking = np.zeros(len(vectors)) if queries else \
            np.sqrt(np.maximum(self.length ** 2 - (vectors.astype(np.float64) ** 2).sum(1), 0))
        return np.column_stack([vectors, lacking]).astype(np.float32) @ self.rotation

    def lists(self, vectors: np.ndarray, queries: bool, count: int) -> np.ndarray:
        """The ``count`` nearest centres of each vector."""
        near = self.turned(vectors, queries) @ self.centres.T - (self.centres ** 2).sum(1) / 2
        count = min(count, near.shape[1])
        return np.argpartition(-near, count - 1, axis=1)[:, :count]

    def reach(self, queries: np.ndarray, count: int) -> np.ndarray:
        """An inner product that at least ``count`` members of the sample reach with each query."""
        least = np.full(len(queries), -np.inf)
        if count <= len(self.sample):
            for i in range(0, len(queries), 256):
                least[i:i + 256] = -np.partition(-(queries[i:i + 256] @ self.sample.T), count - 1, axis=1)[:, count - 1]
        return least

    def off_centre(self, vectors: np.ndarray, lists: np.ndarray) -> np.ndarray:
        """How far each vector is from the centre of its list."""
        return np.linalg.norm(self.turned(vectors, False) - self.centres[lists], axis=1)

    def within_reach(self, queries: np.ndarray, lists: np.ndarray, radii: np.ndarray, reach: np.ndarray) -> np.ndarray:
        """Which of each query's ``lists`` may have members whose inner product is at least its ``reach``.

        ``radii`` are the greatest distances of members from their centres. Rounding is allowed for."""
        turned = self.turned(queries, True).astype(np.float64)
        size = (turned ** 2).sum(1)
        centres = self.centres.astype(np.float64)
        apart = size[:, None] + (centres ** 2).sum(1) - 2 * turned @ centres.T
        nearest = np.sqrt(np.maximum(np.take_along_axis(apart, lists, 1), 0)) - radii[lists]
        farthest = np.sqrt(np.maximum(size + self.length ** 2 - 2 * reach, 0))
        return nearest <= (farthest + 1e-3 * (self.length + np.sqrt(size)))[:, None]


def adaptive_scan(queries: np.ndarray, points: np.ndarray, bound: np.ndarray,
                  certain: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of query and point that may be nearer than the query's ``bound``, a squared
    distance, by turned vectors.

    The first block of columns is read for all pairs. A pair goes on only while its
    distance so far, scaled to all columns, could still be below the bound; with ``certain``,
    while the distance so far is below it.
    """
    size = points.shape[1]

    def part(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.maximum((a ** 2).sum(1)[:, None] + (b ** 2).sum(1) - 2 * a @ b.T, 0)

    def passes(distance: np.ndarray, seen: int, bound: np.ndarray) -> np.ndarray:
        if certain:
            return distance <= bound * (1 + 1e-5) + 1e-6
        slack = (1 + TEST_WIDTH / np.sqrt(seen)) ** 2 if seen < size else 1 + 1e-5
        return distance * (size / seen) <= bound * slack + 1e-6

    seen = min(COLUMN_BLOCK, size)
    first = part(queries[:, :seen], points[:, :seen])
    q, p = np.nonzero(passes(first, seen, bound[:, None]))
    distance = first[q, p]
    while seen < size:
        columns = slice(seen, min(seen + COLUMN_BLOCK, size))
        if 8 * len(q) > first.size:
            distance = distance + part(queries[:, columns], points[:, columns])[q, p]
        else:
            distance = distance + ((queries[q, columns] - points[p, columns]) ** 2).sum(1)
        seen = columns.stop
        left = passes(distance, seen, bound[q])
        q, p, distance = q[left], p[left], distance[left]
    return q, p


def matrix(vectors: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Equally long lists of numbers as the rows of a matrix."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = pa.concat_arrays(vectors.chunks) if vectors.num_chunks else pa.array([], vectors.type)
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def inner(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The inner product of each row of ``a`` with that of ``b``, in double precision."""
    return np.einsum("ij,ij->i", a.astype(np.float64), b.astype(np.float64))


def best_pairs(query: np.ndarray, point: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` pairs with the highest score of each query, ties to the smaller point."""
    order = np.lexsort((point, -score, query))
    ranked = query[order]
    starts = np.flatnonzero(np.concatenate(([True], ranked[1:] != ranked[:-1]))) if len(order) else order
    place = np.arange(len(order)) - np.repeat(starts, np.diff(np.append(starts, len(order))))
    return order[place < k]


def best_of_each(query: np.ndarray, point: np.ndarray, score: np.ndarray) -> np.ndarray:
    """Positions of the pair with the highest score of each query and point."""
    order = np.lexsort((-score, point, query))
    q, p = query[order], point[order]
    return order[np.concatenate(([True], (q[1:] != q[:-1]) | (p[1:] != p[:-1])))[:len(order)]]


def sound_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id`` and ``vector`` of the rows whose vector is not null, empty or zero and has only finite components."""
    component = F.col("vector")
    return vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector")).where(
        F.col("id").isNotNull() & (F.size("vector") > 0)
        & F.forall(component, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists(component, lambda x: x != 0))


def nearest_vectors(vectors: DataFrame, queries: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                    k: int = 20, probe_share: float = 0.6, rows_per_list: int = 1000, max_lists: int = 4096,
                    sample_rows: int = 20_000, block_rows: int = 4096, block_queries: int = 128) -> DataFrame:
    """For every row of ``queries`` its ``k`` nearest other rows of ``vectors``.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the inner product of the
    original vectors in double precision; ties go to the smaller id. Centres are fitted on
    about ``sample_rows`` vectors and every vector is indexed. The result is approximate: with more
    ``probe_share`` it misses fewer neighbours. Vectors that are null, empty, zero or not finite, and those
    whose length is not the most common one, take no part. Repeated rows count once, and an id with
    several vectors has the best score of them.
    """
    spark = vectors.sparkSession
    ws = Workspace(spark)
    schema = "query_id long, rank int, vec_id long, score double"
    sound = sound_vectors(vectors, id_col, vector_col)
    shapes = sound.groupBy(F.size("vector").alias("size")).agg(
        F.count("*").alias("rows"),
        F.max(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x)).alias("square"))
    shape = shapes.orderBy(F.desc("rows"), "size").first()
    if shape is None:
        return spark.createDataFrame([], schema)
    fits = F.size("vector") == shape["size"]
    # Of identical vectors only the k + 1 smallest ids can be in any result.
    copies = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    points = ws.stage(sound.where(fits).distinct().withColumn("copy", copies).where(F.col("copy") <= k + 1)
                      .select("id", "vector"), "vectors")
    rows = points.count()
    share = min(1.0, sample_rows / rows)
    # One vector of each id, so that as many ids as vectors reach what the sample reaches.
    by_id = F.min("vector").alias("vector")
    sample = points.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < int(share * (1 << 30))) \
        .groupBy("id").agg(by_id).toArrow()
    if not len(sample):
        sample = points.groupBy("id").agg(by_id).limit(sample_rows).toArrow()
    lists = max(1, min(max_lists, rows // rows_per_list))
    probes = math.ceil(probe_share * lists) + 1
    index = spark.sparkContext.broadcast(Index.fit(matrix(sample["vector"]), shape["square"] ** 0.5, lists))

    def assign(count: int, as_queries: bool, radii: np.ndarray | None = None):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                own = matrix(batch.column(1))
                near = index.value.lists(own, as_queries, count)
                rows = np.repeat(np.arange(len(near)), near.shape[1])
                chosen = near.ravel()
                if as_queries:
                    # More than asked for, as a query may be in the sample itself and some lists are not looked at.
                    reach = index.value.reach(own, 2 * (k + 1))
                    if radii is not None:
                        kept = index.value.within_reach(own, near, radii, reach).ravel()
                        rows, chosen = rows[kept], chosen[kept]
                columns = [pa.array(chosen.astype(np.int32)), *(c.take(pa.array(rows)) for c in batch.columns)]
                if as_queries:
                    columns.append(pa.array(reach[rows]))
                yield pa.RecordBatch.from_arrays(columns, ["list", "id", "vector", "reach"][:len(columns)])
        return run

    def scan(asked: pa.Table, held: pa.Table, certain: bool) -> pa.Table:
        q_ids, p_ids = asked["id"].to_numpy(), held["id"].to_numpy()
        q_all, p_all, reach = matrix(asked["vector"]), matrix(held["vector"]), asked["reach"].to_numpy()
        repeated = len(np.unique(q_ids)) < len(q_ids) or len(np.unique(p_ids)) < len(p_ids)
        found = []
        if len(q_ids) and len(p_ids):
            points = index.value.turned(p_all, False)
            for start in range(0, len(q_ids), block_queries):
                rows = slice(start, start + block_queries)
                turned = index.value.turned(q_all[rows], True)
                bound = (turned ** 2).sum(1) + index.value.length ** 2 - 2 * reach[rows]
                q, p = adaptive_scan(turned, points, bound, certain)
                q = q + start
                other = q_ids[q] != p_ids[p]
                q, p = q[other], p[other]
                score = inner(q_all[q], p_all[p])
                if repeated:
                    first = best_of_each(q_ids[q], p_ids[p], score)
                    q, p, score = q[first], p[first], score[first]
                best = best_pairs(q_ids[q], p_ids[p], score, k)
                found.append((q_ids[q][best], p_ids[p][best], score[best]))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64)] * 2 + [np.zeros(0)]
        return pa.table(dict(zip(FOUND, columns)))

    kind = vectors.schema[vector_col].dataType.simpleString()
    placed = ws.stage(points.mapInArrow(assign(1, False), f"list int, id long, vector {kind}"), "lists")
    wanted = sound_vectors(queries, id_col, vector_col).where(fits).distinct()

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            off = index.value.off_centre(matrix(batch.column(1)), batch.column(0).to_numpy())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(off.astype(np.float64))], ["list", "off"])

    # one number per list
    sizes = placed.select("list", "vector").mapInArrow(spread, "list int, off double").groupBy("list").agg(F.max("off").alias("off"))
    radii = np.zeros(lists)
    for row in sizes.collect():
        radii[row["list"]] = row["off"]

    def search(some: DataFrame, count: int, certain: bool, name: str) -> DataFrame:
        """What some queries find in the ``count`` lists nearest to them."""
        asked = some.mapInArrow(assign(count, True, None if certain else radii), f"list int, id long, vector {kind}, reach double")
        # Long lists, and lists that many queries look at, are cut into blocks that meet in pairs.
        sizes = placed.groupBy("list").agg(F.ceil(F.count("*") / block_rows).cast("int").alias("blocks"))
        turns = asked.groupBy("list").agg(F.ceil(F.count("*") / (32 * block_queries)).cast("int").alias("turns"))
        grid = F.broadcast(ws.stage(sizes.join(turns, "list"), f"{name}-grid"))  # at most max_lists rows
        blocks = placed.join(grid, "list").select(
            "list", F.pmod(F.hash("id"), "blocks").alias("block"),
            F.explode(F.sequence(F.lit(0), F.col("turns") - 1)).alias("turn"), "id", "vector")
        searches = asked.join(grid, "list").select(
            "list", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"),
            F.pmod(F.hash("id"), "turns").alias("turn"), "id", "vector", "reach")
        keys = ("list", "block", "turn")

        def pair(asked: pa.Table, held: pa.Table) -> pa.Table:
            return scan(asked, held, certain)

        pairs = searches.groupBy(*keys).cogroup(blocks.groupBy(*keys)) \
            .applyInArrow(pair, "query_id long, vec_id long, score double")
        return ws.stage(pairs.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")), name)

    pairs = search(wanted, probes, False, "near")
    filled = pairs.groupBy("query_id").count().where(F.col("count") >= k)
    short = ws.stage(wanted.join(filled, wanted["id"] == filled["query_id"], "left_anti"), "short")
    if not short.isEmpty():
        pairs = pairs.union(search(short, lists, True, "far"))
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    ranked = pairs.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")).withColumn("rank", place)
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
