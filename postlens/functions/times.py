"""Timestamp parsing and truncation in UTC, independent of the session time zone."""

from datetime import UTC, date, datetime, time

from pyspark.sql import Column
from pyspark.sql import functions as F

from postlens.functions.columns import ColumnOrName, as_column

_DATE_AND_TIME = r"(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d"
_FRACTION = r"(?:\.\d+)?"
_ZONE = r"(?:Z|[+-]\d\d:\d\d)"

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR


def to_utc(value: date) -> datetime:
    """Convert to a UTC datetime. Dates become midnight, and naive datetimes are assumed to be UTC."""
    if not isinstance(value, datetime):
        value = datetime.combine(value, time())
    return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)


def timestamp_literal(value: date) -> Column:
    """Build a timestamp literal; see `to_utc` for time zone handling."""
    return F.expr(f"TIMESTAMP_LTZ '{to_utc(value).isoformat()}'")


def parse_feed_time(text: ColumnOrName) -> Column:
    """Parse an ISO timestamp with optional fractional seconds and offset (default UTC). Return null if invalid."""
    text = as_column(text)
    naive_pattern = f"^{_DATE_AND_TIME}{_FRACTION}"
    with_offset = F.when(text.rlike(rf"{naive_pattern}{_ZONE}\z"), text)
    return with_offset.when(
        text.rlike(rf"{naive_pattern}\z"), F.concat(text, F.lit("Z"))
    ).try_cast("timestamp")


def parse_log_time(text: ColumnOrName) -> Column:
    """Parse yyyy-MM-ddTHH:mm:ss as UTC. Return null for any other format."""
    text = as_column(text)
    return F.when(
        text.rlike(rf"^{_DATE_AND_TIME}\z"), F.concat(text, F.lit("Z"))
    ).try_cast("timestamp")


def utc_day(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def truncate_to_utc_hour(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_seconds(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )


def utc_minute_text(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as 'yyyy-MM-dd HH:mm' in UTC."""
    minute_of_day = F.floor(
        F.pmod(F.unix_seconds(timestamp), F.lit(SECONDS_PER_DAY)) / 60
    )
    time_text = F.format_string(
        " %02d:%02d", F.floor(minute_of_day / 60), minute_of_day % 60
    )
    return F.concat(utc_day(timestamp).cast("string"), time_text)
