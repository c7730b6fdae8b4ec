"""Every job with a reference statement returns the same rows as that
statement run by DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest

from starlens.plans.reference_sql import names, reference_sql
from tests.compare import assert_same_rows, duckdb_rows
from tests.jobs import job

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", names())
def test_job_matches_reference_sql(spark, data_root, folder, name):
    tables_dir = os.path.join(data_root, folder)
    if not os.path.isdir(tables_dir):
        pytest.skip(f"no {folder} tables")
    df = job(name)(spark, tables_dir)
    rows = df.collect()
    cols, expected = duckdb_rows(tables_dir, reference_sql(name))
    assert_same_rows(rows, df.columns, cols, expected)
