"""The command line runs a job by name and writes its result."""

from __future__ import annotations

from starlens.__main__ import main


def test_run_writes_result(spark, sf001, tmp_path):
    out = str(tmp_path / "out")
    assert main(["star_distribution", sf001, out]) == 0
    assert spark.read.parquet(out).count() >= 1
