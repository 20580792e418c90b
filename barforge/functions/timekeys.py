"""Time conversions and calendar keys. Every result is UTC (see ``session.use_utc``)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


#: The first and last millisecond of the years 1 to 9999.
CALENDAR_MS = (-62_135_596_800_000, 253_402_300_799_999)


def from_epoch_ms(col: Column) -> Column:
    """Epoch milliseconds -> TIMESTAMP; NULL outside the years 1 to 9999, as for a time given in nanoseconds."""
    return F.when(col.between(*CALENDAR_MS), F.timestamp_millis(col))


def as_utc_datetime(value: dt.datetime | str | int) -> dt.datetime:
    """Accept a naive/aware datetime, an ISO string or epoch milliseconds; return naive UTC."""
    if isinstance(value, int):
        return dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=value)
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if value.tzinfo is not None:
        value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def retention_cutoff(as_of: dt.datetime | str | int, keep: dt.timedelta = dt.timedelta(days=7)) -> dt.datetime:
    """``as_of - keep`` as a naive UTC datetime, fixed once per job (never read the clock in a plan)."""
    return as_utc_datetime(as_of) - keep


def ts_literal(value: dt.datetime) -> Column:
    """A UTC timestamp literal that does not depend on the Python process time zone."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp")
