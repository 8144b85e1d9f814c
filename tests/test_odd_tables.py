"""The core jobs on the tables with NULLs, repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest

from compare import diff
from registrolake.plans import jobs
from registrolake.plans.duckdb_sql import STATEMENTS

CORE = ("bronze_companies", "bronze_partners", "silver_companies", "silver_partners",
        "gold_companies", "registry_report", "company_corrections",
        "document_merge_collisions", "late_deliveries", "dedup_keep_first", "append_if_absent")


@pytest.fixture(scope="module")
def odd_dir(data_root):
    folder = os.path.join(data_root, "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd tables next to the scale folders")
    return folder


@pytest.mark.parametrize("name", CORE)
def test_core_job_on_odd_tables(spark, odd_dir, name):
    problem = diff(getattr(jobs, f"run_{name}")(spark, odd_dir), odd_dir, STATEMENTS[name])
    assert problem is None, problem
