"""Laws of the two queries added beyond the study: activity bands partition
the test rows, and rejection reasons partition the rejected lines."""

from __future__ import annotations

from pyspark.sql import functions as F
from starlens.plans.leaderboard import error_by_user_activity
from starlens.plans.splits import study_splits


def test_bands_partition_the_test_rows(spark, sf001):
    out = error_by_user_activity(spark, sf001)
    n_test = study_splits(spark, sf001).test.count()
    per_model = {r["model"]: r["n"] for r in out.groupBy("model").agg(F.sum("n").alias("n")).collect()}
    assert per_model == {"mean": n_test, "movie": n_test, "movie_user": n_test}
    assert out.filter(F.col("lo_ratings") > F.col("hi_ratings")).count() == 0
