"""Date, timestamp and duration expressions. All use UTC, regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    last_day,
    lit,
    pmod,
    struct,
    timestamp_micros,
    timestamp_millis,
    to_csv,
    try_multiply,
    unix_millis,
    when,
    year,
)

MILLIS_PER_DAY = 86_400_000

# Accepted input: zero-padded, with years from 0001 and times up to 23:59:59.
DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIME_PATTERN = r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"

# Display formats: 00:06:01, 00H:06M:01S and 2024-03-01 12:00:00+00:00.
CLOCK_FORMAT = "HH:mm:ss"
DURATION_FORMAT = "HH'H':mm'M':ss'S'"
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss'+00:00'"


def parse_date(text: Column) -> Column:
    """Parse a date in strict ``YYYY-MM-DD`` format. Return null if invalid."""
    return when(text.rlike(rf"\A{DATE_PATTERN}\z"), text.try_cast("date"))


def parse_instant(text: Column) -> Column:
    """Parse a UTC timestamp in strict ``YYYY-MM-DD HH:MM:SS`` format. Return null if invalid."""
    matches_format = text.rlike(rf"\A{DATE_PATTERN} {TIME_PATTERN}\z")
    return when(matches_format, concat(text, lit("Z")).try_cast("timestamp"))


def epoch_seconds_to_timestamp(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp, returning null on overflow."""
    return timestamp_micros(try_multiply(seconds.cast("bigint"), lit(1_000_000)))


def epoch_millis_to_date(millis: Column) -> Column:
    """Convert epoch milliseconds to a UTC date."""
    return date_from_unix_date(floor(millis / MILLIS_PER_DAY).try_cast("int"))


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return epoch_millis_to_date(unix_millis(timestamp))


def utc_year(timestamp: Column) -> Column:
    """Return the UTC year of a timestamp."""
    return year(utc_date(timestamp))


def utc_month_end(timestamp: Column) -> Column:
    """Return the last day of a timestamp's UTC month."""
    return last_day(utc_date(timestamp))


def format_utc_timestamp(timestamp: Column, pattern: str = TIMESTAMP_FORMAT) -> Column:
    """Format a timestamp as a string in UTC."""
    # date_format always uses the session time zone, whereas to_csv accepts an explicit one.
    text = to_csv(struct(timestamp), {"timeZone": "UTC", "timestampFormat": pattern})
    return when(timestamp.isNotNull(), text)


def format_clock(millis: Column) -> Column:
    """Format milliseconds as ``HH:MM:SS``, rounded down and wrapped at 24 hours."""
    return format_utc_timestamp(_time_of_day(millis), CLOCK_FORMAT)


def format_duration(millis: Column) -> Column:
    """Format milliseconds as ``00H:06M:01S``, rounded down and wrapped at 24 hours."""
    return format_utc_timestamp(_time_of_day(millis), DURATION_FORMAT)


def _time_of_day(millis: Column) -> Column:
    return timestamp_millis(pmod(millis, lit(MILLIS_PER_DAY)))
