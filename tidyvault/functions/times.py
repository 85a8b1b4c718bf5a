"""Arithmetic on timestamps without a time zone.

``date_trunc``, ``unix_micros`` and Python literals all apply a time zone conversion, which shifts
values around daylight saving transitions. These helpers avoid that conversion.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timedelta, timezone
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

Clock = Callable[[], datetime]


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime. This is the default clock."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def clock_starting_at(start: datetime) -> Clock:
    """Create a clock that returns ``start`` on its first call, then advances in whole seconds."""
    get_first_call_time = cache(utc_now)

    def now() -> datetime:
        origin = get_first_call_time()
        return start + timedelta(seconds=int((utc_now() - origin).total_seconds()))

    return now


def timestamp_literal(value: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end`` minus ``start`` in fractional seconds."""
    return (end - start).cast("decimal(18,6)").cast("double")


def hour_start(timestamp: Column) -> Column:
    """Truncate ``timestamp`` to the hour."""
    return timestamp.cast("date").cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(timestamp)
    )
