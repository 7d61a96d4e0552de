"""Time arithmetic and parsing. All expressions are independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstream.functions.columns import ColumnOrName, as_column, floor_div, floor_to
from tillstream.settings import BUSINESS_TIMEZONE

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_ISO_WITH_OFFSET = r"^\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)\z"
_SECONDS_POSITION = len("yyyy-MM-ddTHH:mm") + 1
_TIMESTAMP_WITHOUT_OFFSET = r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"
_LARGEST_EPOCH_MILLIS = (2**63 - 1) // 1000


def micros(duration: timedelta) -> int:
    """Convert a duration to integer microseconds."""
    return duration // timedelta(microseconds=1)


def interval_text(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark windows, watermarks and triggers."""
    return f"{micros(duration)} microseconds"


def time_bucket_index(time: ColumnOrName, bucket_size: timedelta) -> Column:
    """Return the index of the half-open bucket containing `time`, counted from the epoch."""
    return floor_div(F.unix_micros(time), micros(bucket_size))


def time_bucket_start(time: ColumnOrName, bucket_size: timedelta) -> Column:
    """Return the start of the half-open UTC bucket containing `time`."""
    return F.timestamp_micros(floor_to(F.unix_micros(time), micros(bucket_size)))


def bucket_start_from_index(
    bucket_index: ColumnOrName, bucket_size: timedelta
) -> Column:
    """Return the bucket start for an index from `time_bucket_index`."""
    return F.timestamp_micros(
        as_column(bucket_index).cast("long") * micros(bucket_size)
    )


def millis_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the milliseconds from `start` to `end`, negative if `end` is earlier."""
    return F.unix_millis(end) - F.unix_millis(start)


def earlier_of(first: ColumnOrName, second: ColumnOrName) -> Column:
    """Return the earlier of two timestamps, or null if either is null."""
    first = as_column(first)
    second = as_column(second)
    return F.when(first.isNotNull() & second.isNotNull(), F.least(first, second))


def business_date(time: ColumnOrName, zone: str = BUSINESS_TIMEZONE) -> Column:
    """Return the calendar date of a timestamp in `zone`."""
    return F.date_from_unix_date(
        time_bucket_index(F.from_utc_timestamp(time, zone), DAY).cast("int")
    )


def parse_iso_instant(text: Column) -> Column:
    """Parse an ISO-8601 timestamp with an offset or Z. Seconds and fractional seconds are optional.

    Timestamps without an offset are ambiguous and return null.
    """
    has_seconds = F.substring(text, _SECONDS_POSITION, 1) == ":"
    normalized = F.when(has_seconds, text).otherwise(
        F.overlay(text, F.lit(":00"), _SECONDS_POSITION, 0)
    )
    return F.when(text.rlike(_ISO_WITH_OFFSET), normalized.try_cast("timestamp"))


def parse_utc_clock(text: Column) -> Column:
    """Parse `yyyy-MM-dd HH:mm:ss` as UTC. Other formats and invalid timestamps return null."""
    return F.when(
        text.rlike(_TIMESTAMP_WITHOUT_OFFSET),
        F.concat(text, F.lit("Z")).try_cast("timestamp"),
    )


def from_epoch_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to an exact timestamp, or null if out of range."""
    in_range = millis.between(-_LARGEST_EPOCH_MILLIS, _LARGEST_EPOCH_MILLIS)
    return F.timestamp_millis(F.when(in_range, millis))
