"""Streaming jobs: any batching gives the batch result, and a stopped or
crashed stream resumes without losing or repeating input."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from starlens.streaming.aggregates import VersionedResult, global_mean, movie_rating_counts
from starlens.streaming.ingest import DeliveryIngest
from starlens.streaming.source import read_stream
from starlens.workspace import read_table

LINE_COLUMNS = ["line_id", "file_name", "received_at", "line"]


def rows(df, cols=None):
    return sorted(tuple(r) for r in (df.select(*cols) if cols else df).collect())


def write_file(df, folder, name):
    """Write ``df`` as one Parquet file ``<folder>/<name>.parquet``."""
    tmp = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(tmp, "out"))
    part = [f for f in os.listdir(os.path.join(tmp, "out")) if f.endswith(".parquet")][0]
    os.makedirs(folder, exist_ok=True)
    os.replace(os.path.join(tmp, "out", part), os.path.join(folder, f"{name}.parquet"))


def slice_of(df, i, n):
    return df.filter(F.pmod("line_id", F.lit(n)) == i)


@pytest.fixture(scope="module")
def lines(spark, sf001):
    return read_table(spark, sf001, "rating_lines").select(*LINE_COLUMNS)


def test_small_delivery_rewrites_only_its_buckets(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rated = spark.createDataFrame([(u, 1, 3.0, 10) for u in range(100)],
                                  "user_id bigint, movie_id bigint, rating double, rated_at bigint")
    ingest = DeliveryIngest(spark, os.path.join(root, "table"), buckets=16)
    ingest.start_from(rated)
    before = ingest._files(-1)
    # A made-up delivery of one new rating and one bad line.
    line = spark.createDataFrame([(1, "f", None, "7::1::5::20"), (2, "f", None, "bad")],
                                 "line_id bigint, file_name string, received_at timestamp, line string")
    write_file(line, os.path.join(root, "source"), "f")
    ingest.run(read_stream(spark, os.path.join(root, "source"), line.schema)).awaitTermination()
    ingest.compact()
    after = ingest._files(0)
    assert before.keys() == after.keys() and sum(before[b] != after[b] for b in before) == 1
    assert ingest.table().count() == 100
    assert ingest.table().where("rating = 5").select("user_id", "line_id").collect() == [(7, 1)]


def test_running_aggregates_resume_without_double_counting(spark, sf001):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    source = os.path.join(root, "source")
    ratings = read_table(spark, sf001, "ratings")
    keyed = ratings.withColumn("line_id", F.xxhash64("user_id", "movie_id", "rating", "rated_at"))
    # the first run sees two slices; the third lands before the restart
    for i in (0, 1):
        write_file(slice_of(keyed, i, 3).drop("line_id"), source, f"r{i}")
    counts = VersionedResult(spark, os.path.join(root, "counts"))
    mean = VersionedResult(spark, os.path.join(root, "mean"))

    def run():
        stream = read_stream(spark, source, ratings.schema, max_files_per_trigger=1)
        counts.run(movie_rating_counts(stream)).awaitTermination()
        mean.run(global_mean(stream)).awaitTermination()

    run()
    write_file(slice_of(keyed, 2, 3).drop("line_id"), source, "r2")
    run()

    valid = (F.col("rating") >= 0.5) & (F.col("rating") <= 5)
    want_counts = ratings.filter(F.col("movie_id").isNotNull()).groupBy("movie_id").agg(
        F.count("*").alias("n_rows"), F.sum(valid.cast("int")).cast("bigint").alias("n_valid"),
        F.avg(F.when(valid, F.col("rating"))).alias("mean_rating"))
    got = {x[0]: x[1:] for x in rows(counts.table())}
    want = {x[0]: x[1:] for x in rows(want_counts)}
    assert got.keys() == want.keys()
    for k in got:
        assert got[k][:2] == want[k][:2]
        assert (got[k][2] is None and want[k][2] is None) or abs(got[k][2] - want[k][2]) < 1e-9
    (n, m), = [tuple(x) for x in mean.table().collect()]
    ok = ratings.filter(F.col("movie_id").isNotNull() & valid)
    assert n == ok.count()
    assert abs(m - ok.agg(F.avg("rating")).first()[0]) < 1e-9


def test_empty_stream_gives_empty_result(spark, sf001):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    source = os.path.join(root, "source")
    os.makedirs(source)
    schema = read_table(spark, sf001, "ratings").schema
    counts = VersionedResult(spark, os.path.join(root, "counts"))
    counts.run(movie_rating_counts(read_stream(spark, source, schema))).awaitTermination()
    out = counts.table()
    assert out.count() == 0
    assert out.columns == ["movie_id", "n_rows", "n_valid", "mean_rating"]
