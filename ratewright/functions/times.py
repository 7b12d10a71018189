"""Timestamp parsing and UTC calendar arithmetic, independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_DAY = 86_400

# Spark's casts also accept strings such as '2025' or '2025-12-1', so validate the format first.
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"[T ]\d\d:\d\d(:\d\d(\.\d+)?)?"
_ZONE_PATTERN = r"(Z|[+-]\d\d(:?\d\d)?)"
_DATETIME_PATTERN = f"{_DATE_PATTERN}{_TIME_PATTERN}"
_ZONED_DATETIME_PATTERN = f"{_DATETIME_PATTERN}{_ZONE_PATTERN}"
_ISO_TIMESTAMP_PATTERN = f"{_DATE_PATTERN}({_TIME_PATTERN}{_ZONE_PATTERN}?)?"


def _matches_pattern(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def parse_date(text: Column) -> Column:
    """Parse a date in strict YYYY-MM-DD format; null if invalid."""
    return F.when(_matches_pattern(text, _DATE_PATTERN), text.try_cast("date"))


def _add_missing_seconds(text: Column) -> Column:
    has_seconds = F.substring(text, 17, 1) == ":"
    return F.when(has_seconds, text).otherwise(F.overlay(text, F.lit(":00"), 17, 0))


def parse_zoned_timestamp(text: Column) -> Column:
    """Parse an ISO datetime that ends in Z or a UTC offset. Seconds are optional.

    Accepted offset formats are +01:00, +0100 and +01. Any other input returns null.
    """
    return F.when(
        _matches_pattern(text, _ZONED_DATETIME_PATTERN),
        _add_missing_seconds(text).try_cast("timestamp"),
    )


def assume_utc(text: Column) -> Column:
    """Append Z to an ISO datetime that has no time zone; leave other strings unchanged."""
    return F.when(
        _matches_pattern(text, _DATETIME_PATTERN), F.concat(text, F.lit("Z"))
    ).otherwise(text)


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO date or datetime into a timestamp, assuming UTC if it has no offset."""
    at_midnight = F.when(F.length(text) == 10, F.concat(text, F.lit("T00:00:00")))
    with_seconds = at_midnight.otherwise(_add_missing_seconds(text))
    zone_suffix = F.when(text.rlike(":.*[Z+-]"), "").otherwise("Z")
    timestamp = F.concat(with_seconds, zone_suffix).try_cast("timestamp")
    return F.when(_matches_pattern(text, _ISO_TIMESTAMP_PATTERN), timestamp)


def parse_date_as_utc_midnight(text: Column) -> Column:
    """Parse the date part of an ISO date or datetime as midnight UTC, ignoring time and offset."""
    day = F.substring(text, 1, 10).try_cast("date")
    return F.when(_matches_pattern(text, _ISO_TIMESTAMP_PATTERN), utc_midnight(day))


def utc_date(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(instant) / _SECONDS_PER_DAY).cast("int")
    )


def utc_week(instant: Column | str) -> Column:
    """Return the Monday of a timestamp's UTC week."""
    return F.trunc(utc_date(instant), "week")


def utc_month(instant: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return F.trunc(utc_date(instant), "month")


def utc_midnight(day: Column | str) -> Column:
    """Convert a date to a timestamp at midnight UTC."""
    return F.timestamp_seconds(F.unix_date(day).cast("long") * _SECONDS_PER_DAY)


def add_duration(instant: Column | str, duration: timedelta) -> Column:
    """Add a fixed duration to a timestamp. Unlike Spark's day intervals, this ignores DST."""
    return F.timestamp_micros(
        F.unix_micros(instant) + duration // timedelta(microseconds=1)
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from `start` to `end`, negative if `end` is earlier."""
    return (F.unix_micros(end) - F.unix_micros(start)) / 1e6


def weekdays_between(start: Column, end: Column) -> Column:
    """Count the weekdays (Monday to Friday) between two dates, excluding both endpoints."""
    return (_weekdays_before(end) - _weekdays_before(F.date_add(start, 1))).cast("int")


def _weekdays_before(day: Column) -> Column:
    weeks = F.floor((F.unix_date(day) - F.weekday(day)) / 7)
    return weeks * 5 + F.least(F.weekday(day), F.lit(5))


def lookback_start(as_of: datetime, days: int) -> datetime:
    """Return midnight UTC on the date `days` days before `as_of`."""
    return datetime.combine(
        as_of.astimezone(UTC).date() - timedelta(days=days), time(), UTC
    )
