"""The set-based backfill stores the same tables as replaying the schedule run by run."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from registrolake.plans.warehouse import (
    STAGES, Warehouse, _incremental_base, backfill_run_schedule, replay_run_schedule,
)
from registrolake.sinks.append import LoadRejected
from registrolake.sources.tables import read_table


def test_rows_after_the_last_run_cannot_fail_the_backfill(spark, small_dir, scratch):
    runs = read_table(spark, small_dir, "execucoes").where("run_ts < '2024-04-01'")
    raw = [read_table(spark, small_dir, name) for name in ("empresas_brutas", "socios_brutos")]
    # Made up: every record that lands after the last run has lost its id.
    after = F.col("recebido_em") > F.lit("2024-04-01").cast("timestamp_ntz")
    broken = [t.withColumn("cnpj", F.when(~after, F.col("cnpj"))) for t in raw]
    wh = Warehouse(spark, os.path.join(scratch, "late"))
    counts = backfill_run_schedule(wh, *broken, runs)
    assert all(c.linhas_gravadas for c in counts)
    with pytest.raises(LoadRejected):
        backfill_run_schedule(Warehouse(spark, os.path.join(scratch, "lost")), raw[0],
                              raw[1].withColumn("cnpj", F.lit("NA")), runs)


def test_backfill_equals_replay(spark, small_dir, scratch):
    c = read_table(spark, small_dir, "empresas_brutas")
    p = read_table(spark, small_dir, "socios_brutos")
    runs = read_table(spark, small_dir, "execucoes")
    looped = Warehouse(spark, os.path.join(scratch, "loop"))
    replay_run_schedule(looped, c, p, runs)
    batched = Warehouse(spark, os.path.join(scratch, "batch"))
    backfill_run_schedule(batched, c, p, runs)
    for name in STAGES:
        a, b = looped.read(name), batched.read(name)
        assert a.count() == b.count(), name
        assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty(), name
    again = backfill_run_schedule(batched, c, p, runs)
    assert [s.linhas_gravadas for s in again] == [0] * 5
    for name, bronze in (("silver.empresas", "bronze.empresas"),
                         ("silver.socios", "bronze.socios")):
        assert _incremental_base(batched, name, bronze, "2026-02-01 00:00:00") == \
            _incremental_base(looped, name, bronze, "2026-02-01 00:00:00")
        assert _incremental_base(batched, name, bronze, "2026-02-01 00:00:00")[0] == \
            "2026-01-01 00:00:00"
