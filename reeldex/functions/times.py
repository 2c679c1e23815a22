"""Cursor and UTC timestamp helpers, all independent of the session time zone."""

import re
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    expr,
    format_string,
    hour,
    lit,
    minute,
    pmod,
    regexp_extract,
    second,
    timestamp_micros,
    unix_micros,
    when,
    zeroifnull,
)

MICROSECOND = timedelta(microseconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

MIN_TIMESTAMP = datetime.min.replace(tzinfo=UTC)
_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

# A cursor is an ISO 8601 date with an optional time (second precision or finer) and UTC offset.
_CURSOR_PATTERN = (
    r"((?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2})"
    r"(?:[T ]((?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]{1,6})?)"
    r"(?:Z|([+-])([01][0-9]|2[0-3]):([0-5][0-9]))?)?"
)


def from_micros(micros: int) -> datetime:
    """Convert epoch microseconds to a UTC datetime."""
    return _EPOCH + micros * MICROSECOND


def to_micros(timestamp: datetime) -> int:
    """Convert a datetime to epoch microseconds."""
    return (timestamp - _EPOCH) // MICROSECOND


def timestamp_literal(timestamp: datetime) -> Column:
    """Create a timestamp literal that, unlike ``lit``, is also exact before the year 1582."""
    return timestamp_micros(lit(to_micros(timestamp)))


def cursor_from_text(text: str | None) -> datetime | None:
    """Parse a saved cursor, or return None if it is missing or malformed."""
    if text is None or not re.fullmatch(_CURSOR_PATTERN, text):
        return None
    try:
        timestamp = datetime.fromisoformat(text)
        return (
            timestamp.astimezone(UTC)
            if timestamp.tzinfo
            else timestamp.replace(tzinfo=UTC)
        )
    except (ValueError, OverflowError):
        return None


def cursor_to_text(cursor: datetime | None) -> str | None:
    """Serialize a cursor as an ISO 8601 string in UTC."""
    return cursor and cursor.astimezone(UTC).isoformat(timespec="microseconds")


def parse_cursor(text: Column) -> Column:
    """Parse a column of saved cursors; malformed values become null and the offset defaults to UTC."""
    date, time, sign, hours, minutes = (
        regexp_extract(text, rf"\A{_CURSOR_PATTERN}\z", group) for group in range(1, 6)
    )
    time_of_day = when(time != "", time).otherwise("00:00:00")
    as_utc = concat(date, lit("T"), time_of_day, lit("Z")).try_cast("timestamp")
    offset_minutes = zeroifnull(hours.try_cast("long") * 60 + minutes.try_cast("long"))
    signed_offset = when(sign == "-", -offset_minutes).otherwise(offset_minutes)
    utc_micros = unix_micros(as_utc) - signed_offset * (MINUTE // MICROSECOND)
    return when(date != "", timestamp_micros(utc_micros))


def _to_utc_ntz(timestamp: Column) -> Column:
    """Convert a timestamp to a ``timestamp_ntz`` holding its UTC wall-clock time."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return epoch + unix_micros(timestamp) * expr("INTERVAL '0.000001' SECOND")


def utc_iso(timestamp: Column) -> Column:
    """An instant as ISO 8601 text in UTC, such as 2024-01-01T17:00:00.000000+00:00."""
    utc_ntz = _to_utc_ntz(timestamp)
    time = format_string(
        "T%02d:%02d:%02d.%06d+00:00",
        hour(utc_ntz),
        minute(utc_ntz),
        second(utc_ntz),
        pmod(unix_micros(timestamp), lit(1_000_000)),
    )
    return concat(utc_date(timestamp).cast("string"), time)


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return _to_utc_ntz(timestamp).cast("date")


def period_start(timestamp: Column, period: timedelta) -> Column:
    """Truncate a timestamp to the start of its UTC minute, hour or day."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros, lit(period // MICROSECOND)))
