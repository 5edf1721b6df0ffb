"""Date and time helpers: an injectable clock, UTC dates and timestamp formatting."""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    current_timestamp,
    date_from_unix_date,
    dayofmonth,
    floor,
    lit,
    month,
    struct,
    to_csv,
    unix_seconds,
    when,
    year,
)

Clock = datetime | Column | None

# Timestamp display formats.
MINUTE_FORMAT = "dd/MM/yyyy hh:mm a"
DAY_FORMAT = "MM/dd/yyyy"
EXACT_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

_SECONDS_PER_DAY = 86_400


def now(clock: Clock = None) -> Column:
    """Return the current timestamp, unless ``clock`` overrides it with a datetime (UTC if naive) or a column.

    The current timestamp is evaluated once per query, or once per micro-batch in a stream.
    """
    if clock is None:
        return current_timestamp()
    if isinstance(clock, datetime):
        return lit(clock if clock.tzinfo else clock.replace(tzinfo=timezone.utc))
    return clock


def utc_date(stamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(stamp) / _SECONDS_PER_DAY).cast("int")
    )


def format_utc(stamp: Column, pattern: str) -> Column:
    """Format a timestamp in UTC.

    Uses ``to_csv`` because it accepts a time zone option. ``date_format`` always uses the session time
    zone, and shifting the timestamp first gives wrong results near daylight saving time transitions.
    """
    options = {"timeZone": "UTC", "timestampFormat": pattern, "sep": "\t"}
    return when(stamp.isNotNull(), to_csv(struct(stamp), options))


def completed_years(start: Column, end: Column) -> Column:
    """Return the number of full years between two dates, or null if ``end`` is before ``start``.

    In non-leap years, the anniversary of 29 February falls on 1 March.
    """

    def to_yyyymmdd(date_col: Column) -> Column:
        return (
            year(date_col).cast("long") * 10_000
            + month(date_col) * 100
            + dayofmonth(date_col)
        )

    return when(
        start <= end,
        floor((to_yyyymmdd(end) - to_yyyymmdd(start)) / 10_000).cast("int"),
    )
