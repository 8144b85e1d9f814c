"""Every job with a DuckDB statement gives the same rows as the statement."""

from __future__ import annotations

import pytest

from compare import diff
from registrolake.plans import jobs
from registrolake.plans.duckdb_sql import STATEMENTS


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_sql(spark, small_dir, name):
    problem = diff(getattr(jobs, f"run_{name}")(spark, small_dir), small_dir, STATEMENTS[name])
    assert problem is None, problem
