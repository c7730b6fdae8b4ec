"""Properties of the exact stratified holdout and of the two study splits."""

from __future__ import annotations

import math
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from starlens.functions.columns import seeded_hash
from starlens.operators.split import exact_quartiles, label_holdout, stratified_holdout, stratum_of, warm
from starlens.plans import inputs
from starlens.plans.splits import make_splits
from starlens.workspace import Workspace


@pytest.fixture(scope="module")
def clean(spark, sf01):
    return inputs.clean(spark, sf01).persist()


def flags(df):
    return {(r["user_id"], r["movie_id"]): r["held"] for r in df.select("user_id", "movie_id", "held").collect()}


def test_held_count_is_ceil_per_stratum(clean):
    labelled = stratified_holdout(clean, 0.1, 1)
    for r in labelled.groupBy("stratum").agg(F.count("*").alias("n"), F.sum(F.col("held").cast("int")).alias("h")).collect():
        assert r["h"] == math.ceil(Decimal("0.1") * r["n"])


def test_bucketed_cut_equals_plain_window(clean):
    n, q = exact_quartiles(clean)
    x = clean.withColumn("stratum", stratum_of("rating", q)).withColumn("_h", seeded_hash(7, "user_id", "movie_id"))
    w = Window.partitionBy("stratum").orderBy("_h", "user_id", "movie_id")
    brute = x.withColumn("rn", F.row_number().over(w)).withColumn(
        "held", F.col("rn") <= F.ceil(F.lit(Decimal("0.2")) * F.count("*").over(Window.partitionBy("stratum"))))
    expected = flags(brute)
    assert flags(stratified_holdout(clean, 0.2, 7)) == expected
    # buckets of one row need several cuts by further digits
    assert flags(stratified_holdout(clean, 0.2, 7, bucket_rows=1)) == expected


def test_text_keys_and_no_rows(spark):
    df = spark.createDataFrame([(str(k), k, k / 7) for k in range(40)], "name string, k int, x double")
    out = stratified_holdout(df, 0.5, 3, keys=("name", "k"), value="x")
    assert out.filter("held").count() == 20
    assert stratified_holdout(df.limit(0), 0.5, 3, keys=("name", "k"), value="x").count() == 0


def test_same_split_under_repartition_and_reorder(clean):
    a = flags(stratified_holdout(clean, 0.1, 3))
    shuffled = clean.repartition(13, "rating").orderBy(F.rand(5))
    assert flags(stratified_holdout(shuffled, 0.1, 3)) == a
    assert flags(stratified_holdout(clean, 0.1, 4)) != a


def test_tiny_share_still_holds_one_row_per_stratum(spark):
    rows = [(u, m, float(r)) for u, m, r in [(1, 1, 1), (1, 2, 2), (2, 1, 3), (2, 2, 4), (3, 1, 5)]]
    df = spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating double")
    held = stratified_holdout(df, 0.01, 1).filter("held")
    assert held.count() == df.select(stratum_of("rating", exact_quartiles(df)[1])).distinct().count()


def test_all_equal_values_make_one_stratum(spark):
    df = spark.createDataFrame([(u, 1, 4.0) for u in range(10)], "user_id bigint, movie_id bigint, rating double")
    out = stratified_holdout(df, 0.25, 1)
    assert [r["stratum"] for r in out.select("stratum").distinct().collect()] == [0]
    assert out.filter("held").count() == 3


def test_cold_rows_return_or_drop(spark):
    rows = [(1, 10, 5.0), (1, 20, 3.0), (2, 10, 4.0), (2, 20, 2.0), (2, 30, 1.0), (3, 10, 3.0),
            (1, 30, 2.0), (3, 20, 2.0), (9, 10, 4.0), (1, 99, 4.0)]
    df = spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating double")
    labelled = label_holdout(df, 0.5, 11)
    rows_out = labelled.collect()
    held = [r for r in rows_out if r["held"]]
    rest = [r for r in rows_out if not r["held"]]
    users = {r["user_id"] for r in rest}
    movies = {r["movie_id"] for r in rest}
    for r in held:
        assert r["user_seen"] == (r["user_id"] in users)
        assert r["movie_seen"] == (r["movie_id"] in movies)
    # user 9 and movie 99 occur once each, so they can never be warm when held
    for r in held:
        if r["user_id"] == 9 or r["movie_id"] == 99:
            assert not (r["user_seen"] and r["movie_seen"])


def test_study_splits_laws(spark, sf01):
    rated = inputs.rated(spark, sf01)
    s = make_splits(rated, Workspace(spark))
    n = rated.count()
    dev, val = s.dev, s.validation
    assert dev.count() + val.count() == n
    assert dev.join(val, ["user_id", "movie_id"]).count() == 0
    assert val.join(dev.select("user_id").distinct(), "user_id", "left_anti").count() == 0
    assert val.join(dev.select("movie_id").distinct(), "movie_id", "left_anti").count() == 0
    # rows without a title are split like any other
    assert s.outer.filter(F.col("title").isNull()).count() == rated.filter(F.col("title").isNull()).count()
    train, test = s.train, s.test
    dropped = s.inner.filter(F.col("held") & ~warm(s.inner)).count()
    assert train.count() + test.count() + dropped == dev.count()
    assert test.join(train.select("user_id").distinct(), "user_id", "left_anti").count() == 0
    assert test.join(train.select("movie_id").distinct(), "movie_id", "left_anti").count() == 0


def test_outer_parts_leave_the_inner_split_alone(spark, sf001):
    ws = Workspace(spark)
    s = make_splits(inputs.clean(spark, sf001), ws)
    assert s.validation.count() > 0
    assert ws.exists("outer_held") and not ws.exists("inner_held")


def test_rerun_gives_same_split(spark, sf001):
    a = make_splits(inputs.rated(spark, sf001), Workspace(spark))
    b = make_splits(inputs.rated(spark, sf001), Workspace(spark))
    key = ["user_id", "movie_id"]
    assert sorted(tuple(r) for r in a.validation.select(*key).collect()) == sorted(
        tuple(r) for r in b.validation.select(*key).collect())
    assert sorted(tuple(r) for r in a.test.select(*key).collect()) == sorted(
        tuple(r) for r in b.test.select(*key).collect())
