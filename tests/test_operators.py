"""Edge cases of the general operators."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starlens.operators.groups import filter_by_group_size
from starlens.plans.approx import frequent_movies
from starlens.operators.histogram import histogram
from starlens.operators.pivot import DuplicateCellError, pivot_wide
from starlens.operators.sampling import sample_keys
from starlens.operators.topk import global_positions, top_k, top_n_with_ties
from starlens.plans.explore import column_names
from starlens.plans.tuning import mark_best
from starlens.workspace import Workspace


def test_top_n_with_ties_keeps_ties(spark):
    counts = spark.createDataFrame([(1, 3), (2, 2), (3, 2), (4, 1)], "movie_id bigint, n bigint")
    got = sorted(tuple(r) for r in top_n_with_ties(counts, 2).select("movie_id", "n", "rank").collect())
    assert got == [(1, 3, 1), (2, 2, 2), (3, 2, 2)]
    assert top_k(counts, 2, "n", "movie_id").count() == 2
    assert top_n_with_ties(counts, 10).count() == 4


def test_top_k_breaks_ties_by_key(spark):
    df = spark.createDataFrame([(5, 1.0), (3, 1.0 + 1e-12), (4, 2.0), (1, 0.5)], "movie_id bigint, b_i double")
    got = [(r["rank"], r["movie_id"]) for r in top_k(df, 3, "b_i", "movie_id").orderBy("rank").collect()]
    assert got == [(1, 4), (2, 3), (3, 5)]


def test_histogram_edges_and_single_value(spark):
    df = spark.createDataFrame([(float(x),) for x in [0, 1, 2, 3, 4, 10]], "x double")
    got = {r["bin"]: r["n"] for r in histogram(df, "x", 5).collect()}
    # width 2: a value on an edge goes up, the maximum stays in the last bin
    assert got == {0: 2, 1: 2, 2: 1, 4: 1}
    same = spark.createDataFrame([(2.0,), (2.0,)], "x double")
    rows = histogram(same, "x", 30).collect()
    assert [(r["bin"], r["n"]) for r in rows] == [(0, 2)]
    empty = spark.createDataFrame([], "x double")
    assert histogram(empty, "x", 10).count() == 0


def test_pivot_rejects_two_rows_per_cell(spark):
    df = spark.createDataFrame([(1, 10, 4.0), (1, 10, 5.0)], "user_id bigint, movie_id bigint, rating double")
    with pytest.raises(DuplicateCellError):
        pivot_wide(df, "user_id", "movie_id", "rating", {10: "a.b"})
    ok = spark.createDataFrame([(1, 10, 4.0), (2, 11, 5.0)], "user_id bigint, movie_id bigint, rating double")
    wide = pivot_wide(ok, "user_id", "movie_id", "rating", {10: "a.b", 11: "c"})
    assert wide.columns == ["user_id", "a.b", "c"]
    assert sorted(tuple(r) for r in wide.collect()) == [(1, 4.0, None), (2, None, 5.0)]


def test_column_names_suffix_collisions_and_missing():
    assert column_names([(1, "A"), (2, "A"), (3, None), (4, "B")]) == {
        1: "A [1]", 2: "A [2]", 3: "[3]", 4: "B"}


def test_sample_keys_exact_and_stable(spark):
    df = spark.range(1000).select((F.col("id") % 250).alias("user_id"))
    a = sorted(r[0] for r in sample_keys(df, "user_id", 100, 3).collect())
    b = sorted(r[0] for r in sample_keys(df.repartition(7), "user_id", 100, 3).collect())
    assert a == b and len(a) == 100 and len(set(a)) == 100
    assert sample_keys(df, "user_id", 1000, 3).count() == 250


def test_group_size_filter_keeps_whole_groups(spark):
    df = spark.createDataFrame([(1, i) for i in range(5)] + [(2, 1)], "user_id bigint, movie_id bigint")
    assert sorted(r[0] for r in filter_by_group_size(df, "user_id", 5).select("user_id").distinct().collect()) == [1]
    assert filter_by_group_size(df, "user_id", 5).count() == 5


def test_global_positions_match_sorting(spark):
    df = spark.range(0, 5000).select(F.col("id").alias("movie_id"), ((F.col("id") * 7919) % 101 / 7.0).alias("b_i"))
    order = [F.desc(F.round("b_i", 9)), F.asc("movie_id")]
    got = [r["movie_id"] for r in global_positions(df, order, Workspace(spark).stage).orderBy("pos").collect()]
    want = [r["movie_id"] for r in df.orderBy(*order).collect()]
    assert got == want


def test_heavy_hitters_find_every_frequent_value(spark):
    # value 0 holds 30% of rows, values 1..3 hold 5% each, the rest is a long tail
    n = 20000
    df = spark.range(n).select(
        F.when(F.col("id") % 100 < 30, 0)
        .when(F.col("id") % 100 < 45, F.col("id") % 3 + 1)
        .otherwise(F.col("id") + 1000).cast("bigint").alias("movie_id")).repartition(6)
    got = {r["movie_id"]: r["n"] for r in frequent_movies(df, 0.01).collect()}
    assert got.keys() == {0, 1, 2, 3}
    assert all(abs(got[k] - v) <= n / 1000 for k, v in {0: 6000, 1: 1000, 2: 1000, 3: 1000}.items())


def test_mark_best_picks_smallest_lambda_on_tie(spark):
    curve = spark.createDataFrame([(0.0, 2.0), (0.5, 1.0), (1.0, 1.0), (1.5, None)], "lambda double, rmse double")
    assert [r["lambda"] for r in mark_best(curve).filter("is_best").collect()] == [0.5]
