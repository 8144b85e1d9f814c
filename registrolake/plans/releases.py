"""Loading a release of the registry: delimited members, inspected before they are loaded."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registrolake.operators.layout import check_raw_lines, read_delimited
from registrolake.plans.warehouse import StageCount, Warehouse, run_registry_job
from registrolake.schemas import COMPANY_LAYOUT, PARTNER_LAYOUT
from registrolake.session import stored_copy
from registrolake.sources.zipped import read_zipped_csv

log = logging.getLogger(__name__)

# Position of a record inside a release; its lines carry no landing time.
RELEASE_ORDER = ("arquivo", "linha")


def accepted_members(split: DataFrame, prefix: str, layout: Sequence[str]) -> DataFrame:
    """Records of the members named ``prefix...`` that have no failing line, their fields
    named by ``layout``. Each other member is left out whole and named in the log."""
    failing = check_raw_lines(split).select("arquivo").distinct()
    for r in failing.where(F.col("arquivo").startswith(prefix)).toLocalIterator():
        log.warning("member %s rejected whole: it has failing lines", r["arquivo"])
    members = split.where(F.col("arquivo").startswith(prefix)).join(failing, "arquivo", "left_anti")
    return members.select("arquivo", F.col("num_linha").alias("linha"),
                          *[F.col("campos")[i].alias(n) for i, n in enumerate(layout)])


def load_release(wh: Warehouse, requests: Sequence[tuple[str, str]], run_ts) -> list[StageCount]:
    """Run the five stages of one run over the requested members of ZIP archives.

    ``requests`` lists (archive path, member name) pairs; a member that its archive lacks
    fails the run, naming it, before anything is written. Every member is decompressed and
    split once, into a scratch table that the checks and the loads read. Members with a
    failing line add nothing. Rerunning a ``run_ts`` adds no rows.
    """
    split = stored_copy(read_delimited(read_zipped_csv(wh.spark, requests)), "release")
    return run_registry_job(wh, accepted_members(split, "EMPRESAS", COMPANY_LAYOUT),
                            accepted_members(split, "SOCIOS", PARTNER_LAYOUT), run_ts,
                            keep=RELEASE_ORDER, order=RELEASE_ORDER)
