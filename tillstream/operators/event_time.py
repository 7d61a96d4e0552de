"""Event-time watermarks for streams.

Spark's watermark starts at 1970, so the first pass would drop events from a till whose clock was
reset. Watermarked event times are therefore shifted about 100,000 years forward and tagged in the
column metadata. Windows, joins and jobs check this tag and return unshifted times.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.columns import ColumnOrName
from tillstream.functions.times import interval_text, micros

EVENT_TIME_SHIFT = timedelta(days=36_500_000)

_SHIFTED_METADATA_KEY = "tillstream.shifted"
# Timestamps are clamped to this value, around the year 190,000, so that shifting cannot overflow.
_MAX_EPOCH_MICROS = 6 * 10**18


def with_cutoff(rows: DataFrame, event_time: str, delay: timedelta) -> DataFrame:
    """Set a watermark so stateful operators drop rows more than `delay` behind the latest event.

    A batch has no late rows and is returned unchanged. On a stream, call `with_unshifted_times`
    before using the event time for anything other than a window, a join or a time difference.
    """
    if not rows.isStreaming:
        return rows
    event_us = F.unix_micros(unshift_time(rows, event_time))
    shifted_us = F.when(event_us > _MAX_EPOCH_MICROS, _MAX_EPOCH_MICROS).otherwise(
        event_us
    ) + micros(EVENT_TIME_SHIFT)
    shifted_df = rows.withColumn(event_time, F.timestamp_micros(shifted_us))
    tagged_df = shifted_df.withMetadata(event_time, {_SHIFTED_METADATA_KEY: True})
    return tagged_df.withWatermark(event_time, interval_text(delay))


def union_on_time_rows(
    watermarked_df: DataFrame, on_time_df: DataFrame, event_time: str
) -> DataFrame:
    """Union a `with_cutoff` result with rows that cannot be late, without moving its watermark."""
    if has_watermark(watermarked_df, event_time):
        shifted_us = F.unix_micros(event_time) + micros(EVENT_TIME_SHIFT)
        on_time_df = on_time_df.withColumn(event_time, F.timestamp_micros(shifted_us))
    return watermarked_df.unionByName(on_time_df)


def cutoff_after(newest_micros: int, delay: timedelta) -> int:
    """Compute the watermark from a stream's maximum event time, in epoch microseconds."""
    return (
        min(newest_micros, _MAX_EPOCH_MICROS) // 1000 - micros(delay) // 1000
    ) * 1000


def has_watermark(rows: DataFrame, col_name: str) -> bool:
    """Return whether a column is an event time from `with_cutoff`, or a window over one."""
    return _SHIFTED_METADATA_KEY in rows.schema[col_name].metadata


def shifted_back(time: ColumnOrName) -> Column:
    """Convert a shifted timestamp back to its original value."""
    return F.timestamp_micros(F.unix_micros(time) - micros(EVENT_TIME_SHIFT))


def unshift_time(rows: DataFrame, col_name: str) -> Column:
    """Return the unshifted value of a timestamp column, whether or not it has a watermark."""
    return shifted_back(col_name) if has_watermark(rows, col_name) else F.col(col_name)


def with_unshifted_times(rows: DataFrame) -> DataFrame:
    """Unshift every watermarked column. Call this after the last stateful operator."""
    unshifted_cols = {}
    for name, dtype in rows.dtypes:
        if has_watermark(rows, name):
            bounds = (
                shifted_back(f"{name}.{bound}").alias(bound)
                for bound in ("start", "end")
            )
            unshifted_cols[name] = (
                shifted_back(name) if dtype == "timestamp" else F.struct(*bounds)
            )
    return rows.withColumns(unshifted_cols) if unshifted_cols else rows


def unshift_watermark_ms(watermark_ms: int) -> int | None:
    """Return a checkpointed watermark in unshifted epoch milliseconds, or None before any event."""
    shift_ms = micros(EVENT_TIME_SHIFT) // 1000
    # A watermark set directly by `withWatermark` is not shifted, so it is far below this threshold.
    return (
        watermark_ms - shift_ms
        if watermark_ms > shift_ms // 2
        else watermark_ms or None
    )
