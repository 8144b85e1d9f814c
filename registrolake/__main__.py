"""Command line: run one registry run, replay the run schedule, correct the stored tables, or
run one job.

    python -m registrolake run --data DIR --warehouse DIR --run-ts "2026-01-01 00:00:00"
    python -m registrolake run-zip --companies-zip Z --companies-member M \
        --partners-zip Z --partners-member M --warehouse DIR --run-ts TS
    python -m registrolake replay --data DIR --warehouse DIR [--backfill]
    python -m registrolake withdraw --data DIR --warehouse DIR --release 2025_06 --into NEW_DIR
    python -m registrolake prune --warehouse DIR --into NEW_DIR
    python -m registrolake job NAME --data DIR --out DIR

``withdraw`` and ``prune`` write corrected tables under a new folder and print where the tables
stand afterwards. A pruned warehouse shares the bronze tables of the old one: name the latter's
folder with ``--bronze-warehouse`` from then on.
"""

from __future__ import annotations

import argparse
import json
import logging
import sys

from registrolake.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="registrolake")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    parser.add_argument("--catalog", action="store_true",
                        help="also declare the layer tables over the warehouse in the session's "
                             "catalog (kept across sessions with a persistent metastore)")
    parser.add_argument("--bronze-warehouse", default=None,
                        help="root folder of the bronze tables, if not that of the others")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("run", help="run the five stages of one run")
    run.add_argument("--data", required=True, help="folder with the landing tables")
    run.add_argument("--warehouse", required=True, help="root folder of the layer tables")
    run.add_argument("--run-ts", required=True, help="run timestamp, 'yyyy-MM-dd HH:mm:ss'")
    run_zip = sub.add_parser("run-zip", help="run one run from the members of two ZIP archives")
    run_zip.add_argument("--companies-zip", required=True)
    run_zip.add_argument("--companies-member", required=True)
    run_zip.add_argument("--partners-zip", required=True)
    run_zip.add_argument("--partners-member", required=True)
    run_zip.add_argument("--warehouse", required=True)
    run_zip.add_argument("--run-ts", required=True)
    replay = sub.add_parser("replay", help="replay the run schedule in execucoes")
    replay.add_argument("--data", required=True)
    replay.add_argument("--warehouse", required=True)
    replay.add_argument("--backfill", action="store_true",
                        help="store the same tables with one job per table")
    withdraw = sub.add_parser("withdraw", help="take a faulty release out of all stored tables")
    withdraw.add_argument("--data", required=True, help="folder with the landed partner records")
    withdraw.add_argument("--warehouse", required=True)
    withdraw.add_argument("--release", required=True, help="release month, 'yyyy_MM'")
    withdraw.add_argument("--into", required=True, help="new root folder of the corrected tables")
    prune = sub.add_parser("prune", help="keep only the last silver and gold snapshot of each year")
    prune.add_argument("--warehouse", required=True)
    prune.add_argument("--into", required=True, help="new root folder of the kept snapshots")
    job = sub.add_parser("job", help="run one job and write its result as Parquet")
    job.add_argument("name")
    job.add_argument("--data", required=True)
    job.add_argument("--out", required=True)
    args = parser.parse_args(argv)

    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(levelname)s %(message)s")
    spark = build_session(args.master) if args.master else build_session()
    from registrolake.plans import jobs
    from registrolake.plans.corrections import prune_snapshots, withdraw_release
    from registrolake.plans.warehouse import (
        Warehouse, backfill_run_schedule, replay_run_schedule, run_registry_job,
    )
    from registrolake.sources.tables import read_table

    if args.command != "job":
        warehouse = Warehouse(spark, args.warehouse, args.bronze_warehouse)
    if args.command == "run":
        counts = run_registry_job(warehouse,
                                  read_table(spark, args.data, "empresas_brutas"),
                                  read_table(spark, args.data, "socios_brutos"), args.run_ts)
        print(json.dumps([c.__dict__ for c in counts]))
    elif args.command == "run-zip":
        from registrolake.schemas import COMPANY_LAYOUT, PARTNER_LAYOUT
        from registrolake.sources.zipped import read_zipped_records

        companies = read_zipped_records(spark, [(args.companies_zip, args.companies_member)],
                                        COMPANY_LAYOUT)
        partners = read_zipped_records(spark, [(args.partners_zip, args.partners_member)],
                                       PARTNER_LAYOUT)
        counts = run_registry_job(warehouse, companies, partners, args.run_ts)
        print(json.dumps([c.__dict__ for c in counts]))
    elif args.command == "replay":
        replay = backfill_run_schedule if args.backfill else replay_run_schedule
        counts = replay(warehouse, read_table(spark, args.data, "empresas_brutas"),
                        read_table(spark, args.data, "socios_brutos"),
                        read_table(spark, args.data, "execucoes"))
        print(json.dumps([c.__dict__ for c in counts]))
    elif args.command == "withdraw":
        warehouse, rows = withdraw_release(warehouse, read_table(spark, args.data, "socios_brutos"),
                                           args.release, args.into)
        print(json.dumps({"warehouse": warehouse.root, "bronze_warehouse": warehouse.bronze_root,
                          "withdrawn": rows}))
    elif args.command == "prune":
        warehouse, dropped = prune_snapshots(warehouse, args.into)
        print(json.dumps({"warehouse": warehouse.root, "bronze_warehouse": warehouse.bronze_root,
                          "dropped": [{"table": name, "snapshot": stamp, "rows": rows}
                                      for (name, stamp), rows in dropped.items()]}))
    if args.command in ("run", "run-zip", "replay") and args.catalog:
        from registrolake.schemas import create_layer_tables, refresh_layer_tables

        create_layer_tables(spark, warehouse.root, bronze_root=warehouse.bronze_root)
        refresh_layer_tables(spark)
    if args.command == "job":
        function = getattr(jobs, f"run_{args.name}", None)
        if function is None:
            parser.error(f"unknown job {args.name!r}")
        function(spark, args.data).write.mode("overwrite").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
