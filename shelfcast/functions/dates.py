"""Sale date parsing, month arithmetic and UTC timestamp helpers."""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfcast.functions.numbers import as_column

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

# Matches exactly dd.MM.yyyy. Year 0000 is rejected because the calendar has no year 0.
_DATE_PATTERN = r"\A[0-9]{2}\.[0-9]{2}\.(?!0000)[0-9]{4}\z"


def parse_date(text: Column | str) -> Column:
    """Parse a strict dd.MM.yyyy date, returning null for other formats and invalid dates.

    Reordering the bytes and casting is faster than a format parser, and doesn't depend on the
    session's parser policy.
    """
    text = as_column(text)
    raw_bytes, dash = text.cast("binary"), F.lit(b"-")
    iso_date = F.concat(
        raw_bytes.substr(7, 4),
        dash,
        raw_bytes.substr(4, 2),
        dash,
        raw_bytes.substr(1, 2),
    )
    return F.when(text.rlike(_DATE_PATTERN), iso_date.cast("string").try_cast("date"))


def month_start(date: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date, "month")


def month_index(date: Column | str) -> Column:
    """Return a sequential month index for computing differences in calendar months."""
    return F.year(date) * 12 + F.month(date)


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def day_start(date: Column | str) -> Column:
    """Return the timestamp of midnight UTC on the given date."""
    return F.timestamp_seconds(F.unix_date(date).cast("bigint") * SECONDS_PER_DAY)


def epoch_hour(timestamp: Column | str) -> Column:
    """Convert a timestamp to whole hours since the Unix epoch."""
    return F.floor(F.unix_seconds(timestamp) / SECONDS_PER_HOUR)


def hour_start(hour: Column | str) -> Column:
    """Return the start timestamp of an epoch hour."""
    return F.timestamp_seconds(as_column(hour) * SECONDS_PER_HOUR)


def timestamp_literal(timestamp: dt.datetime) -> Column:
    """Create a timestamp literal, treating a naive datetime as UTC."""
    return F.lit(
        timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=dt.timezone.utc)
    )


def next_month_start(date: Column) -> Column:
    """Return the first day of the month after ``date``, or after today (UTC) if it is null."""
    return F.add_months(
        month_start(F.coalesce(date, to_utc_date(F.current_timestamp()))), 1
    )
