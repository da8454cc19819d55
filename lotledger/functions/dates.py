"""Date expressions that are independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    regexp_extract,
    replace,
    unix_seconds,
)

_SECONDS_PER_DAY = 86_400


def parse_iso_date(timestamp_text: Column | str) -> Column:
    """Parse the leading yyyy-MM-dd date of an ISO 8601 string, or return null if it is invalid.

    Any UTC offset in the string is ignored, so the result is the sender's local date.
    """
    date_text = regexp_extract(
        timestamp_text, r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}", 0
    )
    return date_text.try_cast("date")


def format_report_date(day: Column) -> Column:
    """Format a date for the triage report, e.g. '2024 / 01 / 02'."""
    return replace(day.cast("string"), lit("-"), lit(" / "))


def utc_day(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(instant) / _SECONDS_PER_DAY).cast("int")
    )


def is_on_utc_day(instant: Column, day: date) -> Column:
    """Check whether a timestamp falls on a UTC date, using a range to allow predicate pushdown."""
    start = datetime.combine(day, time.min, timezone.utc)
    return (instant >= lit(start)) & (instant < lit(start + timedelta(days=1)))
