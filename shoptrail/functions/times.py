"""Timestamp parsing, durations and UTC calendar periods, independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)

_DATE_AND_TIME = r"\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(?:\.\d+)?"
_ZONE = r" ?(?:UTC|Z|[+-]\d\d(?::?\d\d)?)"


def parse_event_time(text: Column) -> Column:
    """Parse an ISO timestamp, defaulting to UTC if it has no zone. Invalid input returns null.

    The regexes reject partial values that a plain cast would accept, such as ``2025`` or ``10:15``.
    """
    text_with_zone = F.when(text.rlike(rf"^ *{_DATE_AND_TIME}{_ZONE} *\z"), text).when(
        text.rlike(rf"^ *{_DATE_AND_TIME} *\z"), F.concat(F.rtrim(text), F.lit("Z"))
    )
    return text_with_zone.try_cast("timestamp")


def elapsed(start: Column | str, end: Column | str, unit: timedelta) -> Column:
    """Return the unrounded duration from ``start`` to ``end`` in the given ``unit``."""
    return (F.unix_micros(end) - F.unix_micros(start)) / (unit / MICROSECOND)


def duration_minutes(start: Column | str, end: Column | str) -> Column:
    """Return the unrounded duration from ``start`` to ``end`` in minutes."""
    return elapsed(start, end, MINUTE)


def shift_timestamp(time: Column | str, offset: timedelta) -> Column:
    """Add a fixed ``offset`` to a timestamp. Unlike interval arithmetic, this ignores DST."""
    return F.timestamp_micros(F.unix_micros(time) + offset // MICROSECOND)


def period_index(time: Column | str, duration: timedelta) -> Column:
    """Return the period index of ``time`` since the epoch. ``duration`` must be whole seconds."""
    return F.floor(F.unix_seconds(time) / (duration // SECOND))


def period_start(time: Column | str, duration: timedelta) -> Column:
    """Truncate ``time`` to the start of its period. ``duration`` must be whole seconds."""
    return F.timestamp_seconds(period_index(time, duration) * (duration // SECOND))


def utc_hour(time: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return period_start(time, HOUR)


def utc_date(time: Column | str) -> Column:
    """Return the UTC calendar date."""
    return F.date_from_unix_date(period_index(time, DAY).cast("int"))


def utc_week(time: Column | str) -> Column:
    """Return the start date (Monday) of the UTC week."""
    return F.trunc(utc_date(time), "week")
