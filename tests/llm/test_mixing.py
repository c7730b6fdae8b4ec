"""Source mixing: the Poisson distribution, target shares, and odd rows."""

from __future__ import annotations

from collections import Counter
from math import exp, lgamma, log

import pytest
from pyspark.sql import functions as F

from starlens.llm.source_mix import mix_sources, poisson_distribution
from tests.llm.rows import odd_texts, table


@pytest.mark.parametrize("mean", [0.0, 0.3, 4.0, 900.0])
def test_distribution(spark, mean):
    sums = spark.range(1).select(poisson_distribution(F.lit(mean)).alias("s")).first()["s"]
    total = 0.0
    for k, value in enumerate(sums):
        total += exp(k * log(mean) - mean - lgamma(k + 1)) if mean else float(k == 0)
        assert value == pytest.approx(total, abs=1e-9)
    assert sums[-1] == pytest.approx(1, abs=1e-9)


def test_target_shares(spark):
    docs = spark.range(30_000).select(F.col("id").alias("doc_id"), F.lit("t").alias("text"),
                                      F.when(F.col("id") % 3 > 0, "big").otherwise("small").alias("source"))
    weights = spark.createDataFrame([("big", 1.0), ("small", 3.0), ("absent", 9.0)], "source string, weight double")
    mixed = mix_sources(docs, weights, total=40_000).collect()
    shares = Counter(r["source"] for r in mixed)
    assert shares["big"] == pytest.approx(10_000, rel=0.05)
    assert shares["small"] == pytest.approx(30_000, rel=0.05)
    copies = Counter(r["doc_id"] for r in mixed if r["source"] == "small")
    assert Counter(copies.values())[3] == pytest.approx(10_000 * 27 / 6 * exp(-3), rel=0.1)
    ids = [r["doc_id"] for r in mixed]
    assert ids != sorted(ids)
    again = mix_sources(docs, weights, total=40_000).collect()
    assert Counter(again) == Counter(mixed)


def test_odd_rows_and_columns(spark):
    docs = table(spark, odd_texts() * 3).withColumn("chances", F.lit(1)).withColumn("draw", F.lit(2))
    mixed = mix_sources(docs, total=2000)
    assert mixed.columns == [*docs.columns, "copy"]
    rows = mixed.collect()
    assert 1500 < len(rows) < 2500
    again = mix_sources(docs.withColumn("Copy", F.lit("own")).withColumn("copy_", F.lit("too")))
    assert again.columns == [*docs.columns, "Copy", "copy_", "copy__"] and again.where("Copy = 'own' AND copy__ >= 1").count() > 0
    assert {r["source"] for r in rows} == {None, "s0", "s1", "s2"}
    assert mix_sources(docs.limit(0)).count() == 0
    weights = spark.createDataFrame([("s0", 1.0), ("s1", -2.0)], "source string, weight double")
    assert {r["source"] for r in mix_sources(docs, weights).collect()} == {"s0"}


def test_rows_without_an_id_and_repeated_rows_have_draws_of_their_own(spark):
    # made up for the test: no ids, one id for many texts, and one row repeated as a whole
    docs = spark.range(9000).select(
        F.when(F.col("id") % 3 > 0, 7).cast("long").alias("doc_id"),
        F.when(F.col("id") % 3 < 2, F.concat(F.lit("text "), "id")).otherwise("same").alias("text"), F.lit("s").alias("source"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        mixed = mix_sources(docs.repartition(5)).withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    kinds = Counter((r["doc_id"], r["text"] == "same") for r in mixed)
    assert len(kinds) == 3 and all(n == pytest.approx(3000, rel=0.1) for n in kinds.values())
    texts = Counter(r["text"] for r in mixed if r["doc_id"] is None)
    assert Counter(texts.values())[2] == pytest.approx(3000 * exp(-1) / 2, rel=0.2)
    tasks = Counter(r["task"] for r in mixed if r["text"] == "same")
    assert max(tasks.values()) < 2 * 3000 / 8
    again = mix_sources(docs.repartition(3)).collect()
    assert Counter((r["doc_id"], r["text"], r["copy"]) for r in again) == \
        Counter((r["doc_id"], r["text"], r["copy"]) for r in mixed)
