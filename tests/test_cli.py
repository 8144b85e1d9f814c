"""The command line runs a stored run and a named job in its own process."""

from __future__ import annotations

import json
import os
import subprocess
import sys

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def cli(*args: str) -> subprocess.CompletedProcess:
    env = dict(os.environ, PYTHONPATH=REPO)
    return subprocess.run([sys.executable, "-m", "registrolake", "--master", "local[2]", *args],
                          capture_output=True, text=True, env=env, timeout=600, cwd=REPO)


def test_cli_run_prints_stage_counts(small_dir, scratch):
    done = cli("run", "--data", small_dir, "--warehouse", os.path.join(scratch, "wh"),
               "--run-ts", "2026-01-01 00:00:00")
    assert done.returncode == 0, done.stderr[-2000:]
    counts = json.loads(done.stdout.strip().splitlines()[-1])
    assert [c["etapa"] for c in counts] == ["bronze.empresas", "bronze.socios",
                                           "silver.empresas", "silver.socios", "gold.empresas"]
    assert counts[-1]["linhas_gravadas"] == counts[2]["linhas_gravadas"] > 0


def test_cli_unknown_job_fails(small_dir, scratch):
    done = cli("job", "no_such_job", "--data", small_dir, "--out", os.path.join(scratch, "o"))
    assert done.returncode != 0
    assert "unknown job" in done.stderr


def test_cli_backfill_replay(small_dir, scratch):
    done = cli("replay", "--backfill", "--data", small_dir,
               "--warehouse", os.path.join(scratch, "wh"))
    assert done.returncode == 0, done.stderr[-2000:]
    counts = {c["etapa"]: c["linhas_gravadas"] for c in
              json.loads(done.stdout.strip().splitlines()[-1])}
    assert counts["gold.empresas"] == counts["silver.empresas"] > 0


def test_cli_prune(small_dir, scratch):
    old, new = os.path.join(scratch, "wh"), os.path.join(scratch, "pruned")
    for stamp in ("2025-12-01 00:00:00", "2025-12-31 00:00:00"):
        done = cli("run", "--data", small_dir, "--warehouse", old, "--run-ts", stamp)
        assert done.returncode == 0, done.stderr[-2000:]
    done = cli("prune", "--warehouse", old, "--into", new)
    assert done.returncode == 0, done.stderr[-2000:]
    report = json.loads(done.stdout.strip().splitlines()[-1])
    assert report["warehouse"] == new and report["bronze_warehouse"] == old
    assert {(d["table"], d["snapshot"]) for d in report["dropped"]} == {
        (name, "2025-12-01 00:00:00") for name in ("silver.empresas", "silver.socios", "gold.empresas")}
