"""Elapsed-time helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_SECOND = 1_000_000


def _elapsed(start: Column, end: Column, unit_micros: int) -> Column:
    """Whole units from ``start`` to ``end``, truncated toward zero.

    Computed on instants (microseconds since the epoch), so daylight-saving
    changes of the session time zone never add or remove an hour.
    """
    delta = F.unix_micros(end) - F.unix_micros(start)
    whole = F.floor(F.abs(delta) / F.lit(unit_micros)).cast("bigint")
    return F.when(delta < 0, -whole).otherwise(whole)


def whole_hours(start: Column, end: Column) -> Column:
    return _elapsed(start, end, MICROS_PER_HOUR)


def whole_seconds(start: Column, end: Column) -> Column:
    return _elapsed(start, end, MICROS_PER_SECOND)


def week_start(time: Column) -> Column:
    """The Monday (UTC) that begins the week of an instant."""
    day = F.floor(F.unix_seconds(time) / F.lit(86_400)).cast("int")  # day 0 was a Thursday
    return F.date_from_unix_date(day - F.pmod(day + F.lit(3), F.lit(7)))
