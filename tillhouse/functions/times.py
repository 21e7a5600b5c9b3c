"""Strict timestamp parsing and date truncation, independent of the session time zone."""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    convert_timezone,
    date_from_unix_date,
    extract,
    floor,
    hour,
    lit,
    minute,
    pmod,
    replace,
    timestamp_add,
    timestamp_seconds,
    trunc,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
)

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

# yyyy-MM-ddTHH:mm:ss with optional fractional seconds, and the UTC offset that may follow it.
_LOCAL_TIMESTAMP_PATTERN = (
    r"^(?!0000)\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?"
)
_UTC_OFFSET_PATTERN = r"(?:Z|[+-]\d\d:\d\d)"


def iso_instant(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset; null for any other text.

    A plain cast is too lenient: it accepts dates without a time, padded text and zone names, and
    it interprets a timestamp without an offset in the session time zone.
    """
    has_offset = text.rlike(rf"{_LOCAL_TIMESTAMP_PATTERN}{_UTC_OFFSET_PATTERN}\z")
    is_naive = text.rlike(rf"{_LOCAL_TIMESTAMP_PATTERN}\z")
    return (
        when(has_offset, text)
        .when(is_naive, concat(text, lit("Z")))
        .try_cast("timestamp")
    )


def timestamp_literal(moment: datetime) -> Column:
    """Create a timestamp literal, raising ``ValueError`` for a naive datetime."""
    if moment.tzinfo is None:
        raise ValueError(f"{moment} has no time zone")
    return lit(moment.astimezone(timezone.utc))


def utc_wall_time(moment: Column | str) -> Column:
    """Convert a timestamp to UTC wall-clock time as ``timestamp_ntz``."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return timestamp_add("MICROSECOND", unix_micros(moment), epoch)


def wall_micros(wall_time: Column) -> Column:
    """Convert a ``timestamp_ntz``, interpreted as UTC, to microseconds since the Unix epoch."""
    days = unix_date(wall_time.cast("date")).cast("bigint")
    minutes = (days * 24 + hour(wall_time)) * 60 + minute(wall_time)
    return minutes * 60_000_000 + (extract(lit("SECOND"), wall_time) * 10**6).cast(
        "bigint"
    )


def utc_text(moment: Column | str) -> Column:
    """Format a timestamp as ``yyyy-MM-ddTHH:mm:ss`` in UTC, truncated to the second."""
    wall_time = utc_wall_time(timestamp_seconds(unix_seconds(moment)))
    return replace(wall_time.cast("string"), lit(" "), lit("T"))


def utc_date(moment: Column | str) -> Column:
    return date_from_unix_date(
        floor(unix_seconds(moment) / SECONDS_PER_DAY).cast("int")
    )


def utc_month(moment: Column | str) -> Column:
    """Return the first day of a timestamp's month in UTC."""
    return trunc(utc_date(moment), "month")


def utc_hour(moment: Column | str) -> Column:
    """Truncate a timestamp to the hour in UTC."""
    seconds = unix_seconds(moment)
    return timestamp_seconds(seconds - pmod(seconds, lit(SECONDS_PER_HOUR)))


def local_date(wall_time: Column | str, time_zone: str) -> Column:
    """Convert a UTC wall-clock time to a date in ``time_zone``, accounting for daylight saving."""
    return convert_timezone(lit("UTC"), lit(time_zone), wall_time).cast("date")
