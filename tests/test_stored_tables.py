"""Reports build the stored tables that they read, and no others."""

from __future__ import annotations

import os

import pytest

from registrolake.plans import jobs
from registrolake.plans.warehouse import STAGES, Warehouse, backfill_run_schedule
from registrolake.sources.tables import path_exists, read_table


@pytest.fixture()
def own_data(small_dir, scratch) -> str:
    """A folder of its own, over which no run is stored yet."""
    for name in ("empresas_brutas", "socios_brutos", "execucoes"):
        os.symlink(f"{small_dir}/{name}.parquet", f"{scratch}/{name}.parquet")
    return scratch


def stored(wh) -> list[str]:
    return [name for name in STAGES if path_exists(wh.spark, wh.path(name))]


def test_the_timeline_loads_companies_only(spark, own_data):
    assert jobs.run_registry_timeline(spark, own_data).count()
    assert stored(jobs.registry_warehouse(spark, own_data, ())) == ["bronze.empresas"]
    # What is missing is added to the same tables.
    rows = jobs.run_stage_counts(spark, own_data).collect()
    assert [r["etapa"] for r in rows] == list(STAGES)
    wh = jobs.registry_warehouse(spark, own_data)
    assert [r["linhas_gravadas"] for r in rows] == [wh.read(name).count() for name in STAGES]


def test_an_as_of_read_of_companies_replays_companies_only(spark, own_data):
    assert jobs.run_read_layer(spark, own_data).count()
    replayed = jobs.replay_warehouse(spark, own_data, ())
    assert stored(replayed) == ["bronze.empresas", "silver.empresas"]
    # What is missing is added to the same tables, as if all had been filled at once.
    gold = jobs.run_backfill_run_schedule(spark, own_data)
    assert stored(replayed) == list(STAGES)
    whole = Warehouse(spark, f"{own_data}/whole")
    backfill_run_schedule(whole, *[read_table(spark, own_data, name) for name in (
        "empresas_brutas", "socios_brutos", "execucoes")])
    expected = whole.read("gold.empresas")
    assert gold.exceptAll(expected).isEmpty() and expected.exceptAll(gold).isEmpty()
