"""Parsing, conversion and formatting of the dates and timestamps in the feeds.

Dates, months and formatted strings are derived from ``timestamp_ntz`` values in UTC,
so results don't depend on the session time zone.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sale timestamp, 'd-M-yyyy H.m', for the year 1900 onwards.
SALE_TIME_PATTERN = r"^\d\d?-\d\d?-(?:19|[2-9]\d)\d\d (?:[01]?\d|2[0-3])\.[0-5]?\d\z"
# The common zero-padded format, with day, month and year at fixed positions.
PADDED_SALE_TIME_PATTERN = r"^\d\d-\d\d-2\d\d\d (?:[01]?\d|2[0-3])\.[0-5]\d\z"
# Validity timestamp of a dimension row, 'yyyy-MM-dd HH:mm:ss' with up to six fractional digits.
VALIDITY_TIME_PATTERN = r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(?:\.\d{1,6})?\z"


def _to_iso_date(text: Column) -> Column:
    """Return the date part of a sale timestamp as a year-month-day string, or null if malformed.

    Nearly every job runs this on every line. Rearranging the string for a cast takes about half as
    long as parsing it with a pattern, and doesn't depend on the session's parser policy.
    """
    by_position = F.concat(
        F.substring(text, 7, 4), F.substring(text, 3, 4), F.substring(text, 1, 2)
    )
    by_separator = F.array_join(
        F.reverse(F.split(F.substring_index(text, " ", 1), "-")), "-"
    )
    return F.when(text.rlike(PADDED_SALE_TIME_PATTERN), by_position).when(
        text.rlike(SALE_TIME_PATTERN), by_separator
    )


def sale_date(text: Column) -> Column:
    """Parse the date of a sale timestamp, returning null for malformed input or an invalid date."""
    return _to_iso_date(text).try_cast("date")


def sale_clock(text: Column) -> Column:
    """Parse a sale timestamp as a minute-precision ``timestamp_ntz``; null exactly when ``sale_date`` is null."""
    time_of_day = F.replace(F.substring_index(text, " ", -1), F.lit("."), F.lit(":"))
    return F.concat(_to_iso_date(text), F.lit(" "), time_of_day).try_cast(
        "timestamp_ntz"
    )


def parse_validity_timestamp(text: Column) -> Column:
    """Parse an effective or expiration date as a UTC ``timestamp_ntz``, returning null if invalid."""
    return F.when(text.rlike(VALIDITY_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a ``timestamp`` to a ``timestamp_ntz`` in UTC."""
    return F.timestamp_add(
        "MICROSECOND",
        F.unix_micros(timestamp),
        F.lit("1970-01-01").cast("timestamp_ntz"),
    )


def to_utc_date(column_name: str) -> Column:
    """Return the UTC date of a timestamp column."""
    return F.to_date(to_utc_ntz(F.col(column_name)))


def from_utc_ntz(timestamp_ntz: Column) -> Column:
    """Convert a ``timestamp_ntz`` in UTC to a ``timestamp``."""
    return F.concat(timestamp_ntz.cast("string"), F.lit("Z")).cast("timestamp")


def timestamp_literal(value: datetime) -> Column:
    """Convert a datetime to a timestamp literal. Naive datetimes are treated as UTC."""
    return F.timestamp_micros(F.lit(to_epoch_micros(value)))


def to_epoch_micros(value: datetime) -> int:
    """Convert a datetime to microseconds since the Unix epoch. Naive datetimes are treated as UTC."""
    aware = value if value.tzinfo else value.replace(tzinfo=UTC)
    return (aware - datetime(1970, 1, 1, tzinfo=UTC)) // timedelta(microseconds=1)


def format_timestamp_seconds(timestamp_ntz: Column) -> Column:
    """Format as 'yyyy-MM-dd HH:mm:ss', truncating fractional seconds."""
    return F.substring(timestamp_ntz.cast("string"), 1, 19)


def format_timestamp_millis(timestamp_ntz: Column) -> Column:
    """Format as 'yyyy-MM-dd HH:mm:ss.SSS', padding or truncating fractional seconds."""
    return F.concat(
        format_timestamp_seconds(timestamp_ntz),
        F.lit("."),
        F.rpad(F.substring(timestamp_ntz.cast("string"), 21, 3), 3, "0"),
    )


def month_index(date_col: Column) -> Column:
    """Return the number of months since year 0, so consecutive calendar months differ by one."""
    return F.year(date_col) * 12 + F.month(date_col)
