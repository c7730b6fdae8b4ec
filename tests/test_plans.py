"""Plan shapes that keep the jobs scalable."""

from __future__ import annotations

import re

import pytest

from starlens.jobs import all_jobs
from starlens.plans import inputs
from starlens.plans.explore import ratings_of_user_range
from starlens.plans.tuning import GRID, grid_errors, lambda_curve


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(all_jobs()))
def test_no_job_pairs_all_rows(spark, sf001, name):
    plan = physical(all_jobs()[name](spark, sf001))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


def test_latest_row_is_limited_before_the_shuffle(spark, sf001):
    plan = physical(inputs.clean(spark, sf001))
    before_shuffle = plan.split("Exchange hashpartitioning")[-1]
    assert "WindowGroupLimit" in before_shuffle and "Partial" in before_shuffle


def test_user_range_reaches_the_scan(spark, sf001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        plan = physical(ratings_of_user_range(spark, sf001, 34, 38))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    pushed = plan.split("PushedFilters: [")[1].split("]")[0]
    assert "GreaterThanOrEqual(user_id,34)" in pushed and "LessThanOrEqual(user_id,38)" in pushed


def test_whole_grid_is_one_aggregate_over_the_scoring_rows(spark, sf001):
    clean = inputs.clean(spark, sf001)
    plan = physical(lambda_curve(clean, clean))
    assert plan.count("Exchange SinglePartition") == 1


def test_errors_of_all_models_run_as_generated_code(spark, sf001):
    clean = inputs.clean(spark, sf001)
    errors = grid_errors(clean, clean, mean=True, movie_lambdas=GRID, movie_user_lambdas=GRID)
    errors.collect()
    final = physical(errors).split("== Initial Plan ==")[0]
    aggregates = [line for line in final.splitlines() if "HashAggregate" in line]
    assert aggregates and all("*(" in line for line in aggregates)
