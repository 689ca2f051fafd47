"""Calendar helpers: month arithmetic on the driver and timestamp literals."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripzone import config


def as_date(value) -> _dt.date:
    """Accept a date, datetime or ISO 'YYYY-MM-DD' string; None is the day the job runs for."""
    if value is None:
        return config.run_date()
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))


def month_start(d) -> _dt.date:
    d = as_date(d)
    return _dt.date(d.year, d.month, 1)


def add_months(d: _dt.date, months: int) -> _dt.date:
    """First-of-month arithmetic (the day is reset to 1)."""
    d = month_start(d)
    idx = d.year * 12 + (d.month - 1) + months
    return _dt.date(idx // 12, idx % 12 + 1, 1)


def retention_cutoff(as_of, months: int) -> _dt.date:
    """First day of the month ``months`` before the as_of month."""
    return add_months(month_start(as_of), -months)


def staging_window(as_of, months: int) -> tuple[_dt.date, _dt.date]:
    """Half-open [cutoff, start of as_of month): the last complete months."""
    return retention_cutoff(as_of, months), month_start(as_of)


def parse_month(month: str) -> _dt.date:
    """'YYYY-MM' to the first day of that month."""
    y, m = str(month).split("-")
    return _dt.date(int(y), int(m), 1)


def month_label(d: _dt.date) -> str:
    return f"{d.year:04d}-{d.month:02d}"


def ntz(d) -> Column:
    """A TIMESTAMP_NTZ literal at midnight of a date (no time-zone conversion)."""
    d = as_date(d)
    return F.expr(f"TIMESTAMP_NTZ '{d.isoformat()} 00:00:00'")


def date_lit(d) -> Column:
    return F.expr(f"DATE '{as_date(d).isoformat()}'")


def month_text(ts: Column) -> Column:
    """'YYYY-MM' of a timestamp; null for null."""
    return F.date_format(ts, "yyyy-MM")
