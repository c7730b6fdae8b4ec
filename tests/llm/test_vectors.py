"""Vector search against brute force."""

from __future__ import annotations

import numpy as np

from starlens.llm import vector_search
from starlens.llm.vector_search import nearest_vectors


def brute(ids: np.ndarray, vectors: np.ndarray, query: int, k: int) -> list[tuple[int, float]]:
    scores = vectors.astype(np.float64) @ vectors[query].astype(np.float64)
    order = [i for i in np.lexsort((ids, -scores.round(12))) if i != query]
    return [(int(ids[i]), float(scores[i])) for i in order[:k]]


def test_recall_and_scores(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(3000, 24)).astype(np.float32) * rng.uniform(0.5, 2, size=(3000, 1)).astype(np.float32)
    vectors[1000:2000] = vectors[1000] + rng.normal(scale=1e-3, size=(1000, 24)).astype(np.float32)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    found: dict[int, list] = {}
    for r in nearest_vectors(table, table.where("vec_id % 20 = 0"), k=10, rows_per_list=300, block_rows=200,
                             block_queries=4).collect():
        found.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    assert len(found) == 150
    hits = 0
    for query, rows in found.items():
        rows.sort()
        assert [rank for rank, _, _ in rows] == list(range(1, 11))
        scores = {i: s for _, i, s in rows}
        for i, s in scores.items():
            assert s == np.dot(vectors[query].astype(np.float64), vectors[i].astype(np.float64)) or \
                abs(s - np.dot(vectors[query].astype(np.float64), vectors[i].astype(np.float64))) < 1e-9
        hits += len(scores.keys() & {i for i, _ in brute(np.arange(3000), vectors, query, 10)})
    assert hits / 1500 >= 0.9


def found_by(spark, vectors: np.ndarray, **options) -> dict[int, set[int]]:
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    found: dict[int, set[int]] = {}
    for r in nearest_vectors(table, table.where("vec_id % 20 = 0"), k=10, rows_per_list=100, **options).collect():
        found.setdefault(r["query_id"], set()).add(r["vec_id"])
    return found


def test_neighbours_come_from_the_lists(spark, monkeypatch):
    vectors = np.random.default_rng(6).normal(size=(3000, 24)).astype(np.float32)
    want = {q: {i for i, _ in brute(np.arange(3000), vectors, q, 10)} for q in range(0, 3000, 20)}
    found = found_by(spark, vectors, sample_rows=300)
    assert all(len(found[q]) == 10 for q in want)
    assert sum(len(found[q] & want[q]) for q in want) / 1500 >= 0.9
    # Few lists, and a sample of the whole table: the sample must not answer in their place,
    # and queries left short by their lists go on to the others.
    found = found_by(spark, vectors, probe_share=0.05)
    assert all(len(found[q]) == 10 for q in want)
    monkeypatch.setattr(vector_search, "adaptive_scan", lambda *_: (np.zeros(0, int), np.zeros(0, int)))
    assert found_by(spark, vectors) == {}


def test_lists_out_of_reach_are_spared():
    # made up for the test: vectors in clusters, and the same number without any
    rng = np.random.default_rng(10)
    clusters = rng.normal(size=(40, 16)) * 3
    share = {}
    for kind, vectors in (("clusters", clusters[rng.integers(0, 40, 4000)] + rng.normal(size=(4000, 16)) * 0.2),
                          ("none", rng.normal(size=(4000, 16)))):
        vectors = vectors.astype(np.float32)
        index = vector_search.Index.fit(vectors[::4], float(np.linalg.norm(vectors, axis=1).max()), 40)
        own = index.lists(vectors, False, 1)[:, 0]
        radii = np.zeros(40)
        np.maximum.at(radii, own, index.off_centre(vectors, own))
        queries = vectors[:200]
        reach = index.reach(queries, 22)
        near = index.lists(queries, True, 40)
        kept = np.zeros((200, 40), bool)
        np.put_along_axis(kept, near, index.within_reach(queries, near, radii, reach), 1)
        query, point = np.nonzero(queries.astype(np.float64) @ vectors.astype(np.float64).T >= reach[:, None])
        assert kept[query, own[point]].all()
        share[kind] = kept.mean()
    assert share["clusters"] < 0.3 <= share["none"]


def test_ties_and_odd_vectors(spark):
    rows = [(i, [1.0, 0.0]) for i in range(60)] + [
        (100, None), (101, []), (102, [0.0, 0.0]), (103, [float("nan"), 1.0]), (104, [float("inf"), 1.0]),
        (105, [1.0, None]), (106, [1.0, 2.0, 3.0]), (120, [0.5, 0.5]), (None, [1.0, 1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found: dict[int, list] = {}
    for r in nearest_vectors(table, table.where("vec_id % 20 = 0"), k=5).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append(r["vec_id"])
    assert found == {0: [1, 2, 3, 4, 5], 20: [0, 1, 2, 3, 4], 40: [0, 1, 2, 3, 4], 120: [0, 1, 2, 3, 4]}
    few = nearest_vectors(table.where("vec_id IN (0, 120)"), table.where("vec_id = 0"), k=5).collect()
    assert [(r["rank"], r["vec_id"]) for r in few] == [(1, 120)]
    assert nearest_vectors(table.limit(0), table).count() == 0


def test_repeated_rows_take_no_places(spark):
    # made up for the test: every row twice, one of them 40 times, and one id with many vectors
    rng = np.random.default_rng(9)
    vectors = rng.normal(size=(300, 8)).round(3)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] * 2 + [(7, vectors[7].tolist())] * 40
    rows += [(9, (vectors[0] * (1 + j / 100)).tolist()) for j in range(40)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found: dict[int, dict[int, float]] = {}
    for r in nearest_vectors(table, table.where("vec_id IN (0, 7, 20)"), k=10).collect():
        found.setdefault(r["query_id"], {})[r["vec_id"]] = r["score"]
    for query in (0, 7, 20):
        best: dict[int, float] = {}
        for i, v in rows:
            if i != query:
                best[i] = max(best.get(i, -np.inf), float(np.dot(vectors[query], v)))
        assert found[query].keys() == set(sorted(best, key=best.get)[-10:])
        assert all(abs(best[i] - score) < 1e-9 for i, score in found[query].items())
