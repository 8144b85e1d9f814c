"""Run stamps and monthly partitions, independent of the clock and the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Partition label format: four-digit year, underscore, zero-padded month.
MONTH_LABEL = "yyyy_MM"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def run_ts_text(run_ts: str | dt.datetime) -> str:
    """Canonical 'yyyy-MM-dd HH:mm:ss[.ffffff]' text of a run timestamp."""
    if isinstance(run_ts, dt.datetime):
        if run_ts.tzinfo is not None:
            raise ValueError("run_ts must not carry a time zone")
        return run_ts.isoformat(sep=" ")
    return dt.datetime.fromisoformat(str(run_ts)).isoformat(sep=" ")


def run_ts_value(run_ts: str | dt.datetime) -> dt.datetime:
    """The run timestamp as a naive datetime."""
    return dt.datetime.fromisoformat(run_ts_text(run_ts))


def stamp_run(run_ts: str | dt.datetime) -> Column:
    """The run's processing timestamp as a TIMESTAMP_NTZ literal built from text."""
    return F.lit(run_ts_text(run_ts)).cast("timestamp_ntz")


def month_label(c: Column | str) -> Column:
    """Partition label 'yyyy_MM' of a timestamp."""
    return F.date_format(_col(c), MONTH_LABEL)


def month_label_of(run_ts: str | dt.datetime) -> str:
    """Partition label 'yyyy_MM' of a run timestamp, computed on the driver."""
    return run_ts_value(run_ts).strftime("%Y_%m")


def month_start(c: Column | str) -> Column:
    """First instant of the timestamp's month, as TIMESTAMP_NTZ."""
    c = _col(c)
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.lit(1), F.lit(0), F.lit(0), F.lit(0))


def month_end(c: Column | str) -> Column:
    """First instant of the following month: the exclusive end of the month range."""
    c = _col(c)
    next_month = F.add_months(F.make_date(F.year(c), F.month(c), F.lit(1)), 1)
    return F.make_timestamp_ntz(F.year(next_month), F.month(next_month), F.lit(1),
                                F.lit(0), F.lit(0), F.lit(0))


def month_bounds_of(run_ts: str | dt.datetime) -> tuple[dt.datetime, dt.datetime]:
    """Half-open month range [start, end) of a run timestamp, computed on the driver."""
    value = run_ts_value(run_ts)
    start = value.replace(day=1, hour=0, minute=0, second=0, microsecond=0)
    end = start.replace(year=start.year + 1, month=1) if start.month == 12 \
        else start.replace(month=start.month + 1)
    return start, end
