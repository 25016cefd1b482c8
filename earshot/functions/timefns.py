"""Time conversions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole epoch seconds of 0001-01-01 00:00:00 and 9999-12-31 23:59:59 UTC.
MIN_EPOCH_SECOND = -62135596800
MAX_EPOCH_SECOND = 253402300799

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_to_utc_wall(seconds: str | Column) -> Column:
    """Epoch seconds as a zone-less UTC wall-clock timestamp."""
    return F.timestamp_add("SECOND", _col(seconds), F.expr(_EPOCH_NTZ))


def utc_wall_in_zone(ts: str | Column, tz: str) -> Column:
    """A UTC wall-clock timestamp shown as wall-clock time in zone tz."""
    if tz in ("UTC", "Etc/UTC", "Z", "+00:00"):
        return _col(ts)
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), _col(ts))


def utc_date(ts_ntz: str | Column) -> Column:
    """Calendar date of a zone-less timestamp."""
    return F.to_date(_col(ts_ntz))


def instant_epoch_seconds(ts: str | Column) -> Column:
    """Whole epoch seconds of an instant (TIMESTAMP with zone), rounded down."""
    return F.floor(F.unix_micros(_col(ts)) / F.lit(1_000_000)).cast("bigint")


def instant_utc_date(ts: str | Column) -> Column:
    """UTC calendar date of an instant, whatever the session zone."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int")
    return F.date_from_unix_date(days)
