"""Jobs given an output folder write their named tables; re-running them
leaves the tables as they are."""

from __future__ import annotations

import os

from starlens.plans.diagnostics import movie_effects_with_titles
from starlens.plans.leaderboard import model_leaderboard
from starlens.plans.splits import split_dev_validation
from starlens.workspace import input_fingerprint


def rows(spark, path):
    return sorted(tuple(r) for r in spark.read.parquet(path).collect())


def test_parameters_give_new_tables(spark, sf001, tmp_path):
    low, high = (movie_effects_with_titles(spark, sf001, lam=lam, out_dir=str(tmp_path)).agg({"b_i": "max"}).first()[0]
                 for lam in (0.5, 50.0))
    assert low > high


def test_fingerprint_sees_files_in_subfolders(spark, tmp_path):
    table = tmp_path / "ratings.parquet" / "day=1"
    table.mkdir(parents=True)
    (table / "a").write_text("x")
    first = input_fingerprint(spark, str(tmp_path))
    assert input_fingerprint(spark, str(tmp_path)) == first
    streamed = input_fingerprint(spark, str(tmp_path), tables=())
    (table / "b").write_text("y")
    assert input_fingerprint(spark, str(tmp_path)) != first
    assert input_fingerprint(spark, str(tmp_path), tables=()) == streamed
