"""Every job equals its reference SQL (run in DuckDB) on the small and the odd tables."""

from __future__ import annotations

import pytest

from forumlens.plans import jobs, writing_jobs
from forumlens.streaming import jobs as stream_jobs
from forumlens.streaming import profile as profile_streams
from forumlens.plans.reference_sql import load_reference_sql

from comparison import assert_same_rows, duckdb_result
from conftest import data_root

REFERENCE = load_reference_sql()


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE))
def test_job_matches_reference_sql(spark, name, tables):
    tables_dir = str(data_root() / tables)
    columns, rows = duckdb_result(tables_dir, REFERENCE[name])
    job = next(getattr(m, name) for m in (jobs, writing_jobs, stream_jobs, profile_streams) if hasattr(m, name))
    assert_same_rows(job(spark, tables_dir), columns, rows)
